"""Test that streaming results match batch results despite out-of-order data and restarts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from clickloom.jobs.ingest import LogArchive
from clickloom.plans.scratch import materialize_to_parquet
from clickloom.queries import streams_sql
from clickloom.settings import RatePair
from clickloom.sources.tables import read_table, stream_table
from clickloom.sources.versions import IncrementalTable
from clickloom.streaming import scores, serving, traffic
from clickloom.streaming.landing import ingest_landing_folder, get_landing_archive
from clickloom.streaming.sink import STATE_STORE_SETTING, Sink
from tests.compare import assert_same_rows, run_sql
from tests.made_up import (
    EDGE_CASE_FILES,
    make_impression,
    make_edge_case_tables,
    write_files,
    write_tables,
)
from tests.stops import stopped_before_commit


def uncommit_last_batch(sink: Sink) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a batch was written."""
    commits_dir = Path(sink.folder, "checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


class StreamReplayHarness:
    """Replay edge-case tables in three parts, restarting the job for each, with two crashes."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.spark = spark
        self.data = base_dir / "data"
        self.sink = Sink(f"{base_dir}/sink")

    def stream(self, table_name: str):
        return stream_table(self.spark, str(self.data), table_name)

    def run(self, start) -> None:
        for part in range(3):
            write_tables(
                self.data,
                {name: rows[part::3] for name, rows in make_edge_case_tables().items()},
                part,
            )
            if part == 1:
                with stopped_before_commit():
                    start().awaitTermination()
            if part == 2:
                uncommit_last_batch(self.sink)
            start().awaitTermination()

    def check(self, expected_sql: str, actual_df=None) -> None:
        actual_df = self.sink.read(self.spark) if actual_df is None else actual_df
        assert_same_rows(actual_df, run_sql(expected_sql, str(self.data)))


@pytest.fixture
def replay(spark, tmp_path) -> StreamReplayHarness:
    return StreamReplayHarness(spark, tmp_path)


def test_late_rows_update_stored_hourly_ctr(replay):
    replay.run(
        lambda: traffic.track_hourly_ctr(replay.stream("train_log"), replay.sink)
    )
    replay.check(streams_sql.STREAM_HOURLY_SLOT_CTR)


def test_pooled_rates_match_batch(spark, replay):
    pair = RatePair("advert_id", "inner_slot_id")
    replay.run(
        lambda: traffic.track_pair_counts(replay.stream("train_log"), replay.sink, pair)
    )
    replay.check(
        streams_sql.STREAM_POOLED_RATES,
        traffic.read_current_rates(spark, replay.sink, pair),
    )


def test_sliding_window_rates_match_batch(spark, replay):
    pair = RatePair("campaign_id", "app_cate_id")
    sink = replay.sink
    replay.run(
        lambda: traffic.track_recent_pair_counts(replay.stream("train_log"), sink, pair)
    )
    rates_df = traffic.read_current_rates(spark, sink, pair).drop(
        "src_rows", "src_clicks"
    )
    replay.check(streams_sql.STREAM_RECENT_PAIR_RATES, rates_df)


def test_vocabulary_counts_rows_seen_before_tag_reaches_threshold(replay):
    replay.run(
        lambda: traffic.track_vocabulary(replay.stream("train_log"), replay.sink, 20)
    )
    replay.check(streams_sql.STREAM_TAG_VOCABULARY)


def test_unseen_categories_match_batch(spark, odd_dir, replay):
    train_df = read_table(spark, odd_dir, "train_log")
    replay.run(
        lambda: traffic.track_new_values(
            replay.stream("score_log"), replay.sink, train_df
        )
    )
    replay.check(streams_sql.STREAM_NEW_CATEGORIES)


def test_rate_features_match_batch(spark, odd_dir, replay):
    train_df = read_table(spark, odd_dir, "train_log")
    replay.run(
        lambda: serving.enrich_with_rates(
            replay.stream("score_log"), replay.sink, train_df
        )
    )
    replay.check(streams_sql.STREAM_RATE_FEATURES)


def test_ensemble_score_is_emitted_exactly_once(replay):
    replay.run(
        lambda: scores.emit_ensemble_scores(replay.stream("shadow_scores"), replay.sink)
    )
    replay.check(streams_sql.STREAM_FOLD_ENSEMBLE)
    assert "RocksDB" in replay.spark.conf.get(STATE_STORE_SETTING)
    assert (
        len(list(Path(replay.sink.folder, "checkpoint", "state").glob("[0-9]*"))) == 1
    )


def test_scores_and_clicks_join_in_either_arrival_order(spark, odd_dir, replay):
    table_names = ("shadow_scores", "train_log")
    skewed_ids = scores.find_skewed_ids(read_table(spark, odd_dir, "train_log"))
    assert list(skewed_ids) == [2**62 + 1] and skewed_ids[2**62 + 1] >= 8
    skew_hints = iter([skewed_ids])

    def start_query():
        streams = map(replay.stream, table_names)
        return scores.monitor_scores(
            *streams, replay.sink, crowded=next(skew_hints, None)
        )

    replay.run(start_query)
    replay.check(
        streams_sql.STREAM_SCORE_MONITOR, scores.read_hourly_losses(spark, replay.sink)
    )


def test_landing_files_are_archived_and_counted_exactly_once(spark, tmp_path):
    sink = Sink(f"{tmp_path}/sink")
    landing_dir = tmp_path / "landing"
    files = list(EDGE_CASE_FILES.items())

    def run_ingestion() -> None:
        ingest_landing_folder(spark, str(landing_dir), sink).awaitTermination()

    write_files(landing_dir, dict(files[:4]))
    run_ingestion()
    write_files(landing_dir, dict(files[4:]))
    with stopped_before_commit("sink/table"):
        run_ingestion()
    run_ingestion()
    uncommit_last_batch(sink)
    run_ingestion()

    batch_archive = LogArchive(spark, f"{tmp_path}/at_once")
    stream_archive = get_landing_archive(spark, sink)
    batch_archive.load(str(landing_dir))
    for read_rows in (LogArchive.accepted, LogArchive.quarantined):
        assert_same_rows(
            read_rows(stream_archive).drop("line_id"),
            read_rows(batch_archive).drop("line_id"),
        )
    line_ids_df = (
        stream_archive.accepted()
        .select("line_id")
        .union(stream_archive.quarantined().select("line_id"))
    )
    assert line_ids_df.count() == line_ids_df.distinct().count()
    assert sorted(sink.read(spark).collect()) == [
        (1762387200, 6, 1),
        (1762394400, 1, 0),
    ]


def test_late_files_with_old_mtime_are_ingested_and_lines_split_only_on_lf(
    spark, tmp_path
):
    landing_sink = Sink(f"{tmp_path}/landed")
    ctr_sink = Sink(f"{tmp_path}/tracked")
    header = "instance_id\ttime\tcreative_width\tcreative_height\tmake\tclick\r"
    for part, mtime in enumerate([1_700_000_000, 1_000_000_000]):
        landing_dir = write_files(
            tmp_path / "in", {f"{part}.tsv": [header, "1\t5\t1\t1\tm\rx\t1\r"]}
        )
        data_dir = write_tables(
            tmp_path / "data", {"train_log": [make_impression(part, click=1)]}, part
        )
        for path in (
            f"{landing_dir}/{part}.tsv",
            f"{data_dir}/train_log.parquet/part-{part}.parquet",
        ):
            os.utime(path, (mtime, mtime))
        ingest_landing_folder(spark, landing_dir, landing_sink).awaitTermination()
        traffic.track_hourly_ctr(
            stream_table(spark, data_dir, "train_log"), ctr_sink
        ).awaitTermination()
    assert landing_sink.read(spark).collect() == [(0, 2, 2)]
    assert_same_rows(
        ctr_sink.read(spark), run_sql(streams_sql.STREAM_HOURLY_SLOT_CTR, data_dir)
    )


def test_scratch_files_and_part_counts_stay_bounded_across_batches(spark, tmp_path):
    for part in range(11):
        write_tables(tmp_path / "data", {"train_log": [make_impression(part)]}, part)
    table = IncrementalTable(spark, f"{tmp_path}/t", max_parts=3)
    scratch_files = []
    part_counts = []

    def write_batch(batch_df, batch_id: int) -> None:
        assert not any(
            Path(path.removeprefix("file:")).exists() for path in scratch_files
        )
        materialized_df = materialize_to_parquet(batch_df)
        scratch_files.extend(materialized_df.inputFiles())
        table.add(materialized_df)
        part_counts.append(len(table.folder.latest().manifest["parts"]))

    reader = spark.readStream.schema("row_no bigint").option("maxFilesPerTrigger", 1)
    stream_df = reader.parquet(f"{tmp_path}/data/train_log.parquet")
    Sink(f"{tmp_path}/sink").start(stream_df, write_batch).awaitTermination()
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3] and len(scratch_files) == 11
    assert sorted(row.row_no for row in table.read().collect()) == list(range(11))

"""Tests for incremental ingestion and schema inference of TSV files."""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickloom.jobs.ingest import FileChangedError, LogArchive
from clickloom.sources.inferred import InferredTables
from tests.made_up import to_tsv_lines, write_files
from tests.stops import stopped_before_commit


@pytest.fixture(scope="module")
def log_rows(small_dir) -> list[dict]:
    rows = pq.read_table(f"{small_dir}/train_log.parquet").sort_by("row_no").to_pylist()
    # TSV cannot distinguish an empty string from null.
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


def test_each_line_is_ingested_exactly_once(spark, tmp_path, log_rows):
    archive = LogArchive(spark, f"{tmp_path}/archive")
    lines = to_tsv_lines(log_rows[:9])
    input_dir = write_files(tmp_path / "in", {"a.tsv": lines[:4]})
    with stopped_before_commit():
        archive.load(input_dir)
    assert archive.accepted().count() == 0
    assert archive.load(input_dir) and not archive.load(input_dir)

    write_files(
        tmp_path / "in", {"a.tsv": [*lines[:7], "junk"], "b.tsv": lines[:1] + lines[7:]}
    )
    assert archive.load(input_dir) and not archive.load(input_dir)
    loaded = archive.accepted().orderBy("file_name", "line_id").collect()
    assert [row.instance_id for row in loaded] == [
        row["instance_id"] for row in log_rows[:9]
    ]
    assert [row.line_text for row in archive.quarantined().collect()] == ["junk"]


def test_same_file_name_in_different_directories_is_tracked_separately(
    spark, tmp_path, log_rows
):
    archive = LogArchive(spark, f"{tmp_path}/archive")
    for day, rows in {"day1": log_rows[:3], "day2": log_rows[3:7]}.items():
        assert archive.load(
            write_files(tmp_path / "in" / day, {"part-0.tsv": to_tsv_lines(rows)})
        )
    assert not archive.load(f"{tmp_path}/in") and not archive.load(
        f"{tmp_path}/in/day2/part-0.tsv"
    )
    loaded = archive.accepted().select("line_id", "instance_id").collect()
    assert sorted(loaded) == [
        (i + 1, row["instance_id"]) for i, row in enumerate(log_rows[:7])
    ]


@pytest.mark.parametrize("replacement", [slice(3, 8), slice(0, 2)])
def test_rejects_replaced_or_truncated_file(spark, tmp_path, log_rows, replacement):
    archive = LogArchive(spark, f"{tmp_path}/archive")
    archive.load(write_files(tmp_path / "in", {"a.tsv": to_tsv_lines(log_rows[:3])}))
    with pytest.raises(FileChangedError, match="in/a.tsv"):
        archive.load(
            write_files(tmp_path / "in", {"a.tsv": to_tsv_lines(log_rows[replacement])})
        )
    assert archive.accepted().count() == 3


def test_schema_inference_preserves_all_columns_and_infers_types(spark, tmp_path):
    header = "id\trate\tflag\tID\tnone"
    lines = [header, "+7\t1E3\tTRUE\t1\tNA", header, "07\t.5\tfalse\tx"]
    lines += ["1\t2\t3\t4\t5\t6", "NULL\t1000"]
    tables = InferredTables(spark, f"{tmp_path}/tables")
    tables.load(
        write_files(tmp_path / "in", {"a.tsv": lines, "b.tsv": ["only"], "c.tsv": [""]})
    )
    assert sorted(tables.report().collect()) == [
        ("a.tsv", 0, "id", "bigint", 3, 1, 1),
        ("a.tsv", 1, "rate", "double", 3, 0, 2),
        ("a.tsv", 2, "flag", "boolean", 3, 1, 2),
        ("a.tsv", 3, "ID", "string", 3, 1, 2),
        ("a.tsv", 4, "none", "double", 3, 3, 0),
        ("b.tsv", 0, "only", "double", 0, 0, 0),
    ]
    typed = (
        tables.table("a.tsv")
        .orderBy("_line_id")
        .select("id", "rate", "flag", "ID_3", "none")
    )
    assert typed.collect() == [
        (7, 1000.0, True, "1", None),
        (7, 0.5, False, "x", None),
        (None, 1000.0, None, None, None),
    ]
    assert tables.table("b.tsv").isEmpty()

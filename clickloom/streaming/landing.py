"""Streaming ingestion of impression files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.clock import SECONDS_PER_HOUR, floor_to_period
from clickloom.jobs.ingest import LogArchive
from clickloom.sources.delimited import TEXT_OPTIONS, locate_lines, number_lines
from clickloom.sources.tables import DEFAULT_BATCH_BYTES, file_stream_reader
from clickloom.streaming.sink import Sink


def get_landing_archive(spark: SparkSession, sink: Sink) -> LogArchive:
    """Return the archive (typed table and quarantine) written by :func:`ingest_landing_folder`."""
    return LogArchive(spark, f"{sink.folder}/archive")


def ingest_landing_folder(
    spark: SparkSession, folder: str, sink: Sink, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> StreamingQuery:
    """Archive each new file and maintain hourly totals of accepted lines in the sink's table.

    Files must be fully written when they appear in the folder.
    """
    archive = get_landing_archive(spark, sink)
    totals = sink.table(spark, ["hour_start"])

    def update_hourly_totals() -> None:
        loads = archive.loads()
        n_processed = totals.progress().get("loads")
        if n_processed == len(loads):
            return
        counts_df = archive.accepted(loads[n_processed:]).select(
            floor_to_period(SECONDS_PER_HOUR).alias("hour_start"),
            F.lit(1).alias("impressions"),
            F.col("click").eqNullSafe(1).cast("int").alias("n_clicks"),
        )
        if n_processed:
            counts_df = counts_df.unionByName(totals.read())
        sum_exprs = (F.sum(name).alias(name) for name in ("impressions", "n_clicks"))
        totals.add(counts_df.groupBy("hour_start").agg(*sum_exprs), loads=len(loads))

    # Both steps are idempotent: the archive skips lines already ingested, and the totals track how
    # many loads they include. A replayed batch therefore completes whichever step was interrupted.
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive.load(number_lines(batch_df), folder)
        update_hourly_totals()

    update_hourly_totals()
    text_stream = file_stream_reader(spark, batch_bytes).text(folder, **TEXT_OPTIONS)
    return sink.start(locate_lines(text_stream, folder), ingest_batch)

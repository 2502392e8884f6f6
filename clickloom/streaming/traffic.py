"""Running statistics over a stream of raw impressions.

Each job is a streaming aggregation whose changed rows are upserted, so a late impression updates
the corresponding stored row. Counts are partially aggregated before the shuffle, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, floor_to_period
from clickloom.functions.values import is_clicked, is_labelled
from clickloom.operators.prepare import clean_impressions, filter_known_clicks
from clickloom.operators.rates import attach_parent_stats, pair_count_aggs
from clickloom.operators.tags import row_tokens
from clickloom.plans.reshape import VALUE_KEY, melt_values
from clickloom.plans.scratch import materialize, materialize_to_parquet
from clickloom.settings import CATEGORIES, RatePair
from clickloom.streaming.sink import Sink


def track_hourly_ctr(
    log: DataFrame, sink: Sink, key: str = "inner_slot_id"
) -> StreamingQuery:
    """Track impressions, clicks and click rate per key and event-time hour."""
    hourly_stats = (
        clean_impressions(log)
        .groupBy(key, floor_to_period(SECONDS_PER_HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("impressions"),
            F.count_if(is_labelled()).alias("labelled_rows"),
            F.count_if(is_clicked()).alias("n_clicks"),
        )
        .withColumn("click_rate", F.try_divide("n_clicks", "labelled_rows"))
    )
    return sink.write(hourly_stats, "update", [key, "hour_start"])


def track_pair_counts(log: DataFrame, sink: Sink, pair: RatePair) -> StreamingQuery:
    """Track row and click counts per value pair; :func:`read_current_rates` pools them."""
    keys = [pair.src, pair.dest]
    counts = (
        clean_impressions(filter_known_clicks(log))
        .groupBy(*keys)
        .agg(*pair_count_aggs())
    )
    return sink.write(counts, "update", keys)


def track_recent_pair_counts(
    log: DataFrame,
    sink: Sink,
    pair: RatePair,
    length: int = SECONDS_PER_DAY,
    slide: int = 6 * SECONDS_PER_HOUR,
) -> StreamingQuery:
    """Track pair counts over windows of ``length`` seconds that slide every ``slide`` seconds."""
    window = F.window(
        F.timestamp_seconds("time"), f"{length} seconds", f"{slide} seconds"
    )
    counts = (
        clean_impressions(filter_known_clicks(log))
        .groupBy(window, pair.src, pair.dest)
        .agg(*pair_count_aggs())
        .withColumn("window", F.unix_seconds("window.start"))
        .withColumnRenamed("window", "window_start")
    )
    return sink.write(counts, "update", ["window_start", pair.src, pair.dest])


def read_current_rates(spark: SparkSession, sink: Sink, pair: RatePair) -> DataFrame:
    """Return pooled rates from the tracked pair counts.

    Rates are computed on read, so an inactive pair still reflects its current ``src`` totals.
    """
    counts = sink.read(spark)
    parent_keys = [
        name for name in ("window_start", pair.src) if name in counts.columns
    ]
    rates = attach_parent_stats(counts, parent_keys).frame
    return rates.select(*counts.columns, "src_rows", "src_clicks", "rate")


def track_vocabulary(log: DataFrame, sink: Sink, min_rows: int) -> StreamingQuery:
    """Upsert tokens seen in at least ``min_rows`` impressions. Rarer ones stay in state only."""
    frequent_tokens = (
        row_tokens(log, keep=["time"])
        .groupBy("token")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .where(F.col("n_rows") >= min_rows)
    )
    return sink.write(frequent_tokens, "update", ["token"])


def track_new_values(
    log: DataFrame,
    sink: Sink,
    training_log: DataFrame,
    columns: Sequence[str] = CATEGORIES,
) -> StreamingQuery:
    """Track categorical values that appear in the stream but not in the static training log."""
    training_values = materialize_to_parquet(
        melt_values(clean_impressions(training_log), columns).distinct()
    )
    value_stats = (
        melt_values(clean_impressions(log), columns, keep=["row_no", "time"])
        .groupBy(*VALUE_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("row_no").alias("first_row_no"),
            F.min("time").alias("first_time"),
        )
    )

    # Join after aggregating to avoid skew: both sides have one row per value, even for hot keys.
    def filter_new_values(batch_df: DataFrame) -> DataFrame:
        return materialize(batch_df).join(training_values, list(VALUE_KEY), "left_anti")

    return sink.write(value_stats, "update", VALUE_KEY, filter_new_values)

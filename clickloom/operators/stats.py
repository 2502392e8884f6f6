"""Descriptive statistics for a log: counts, click rates and means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.clock import floor_to_period, to_utc_date, to_local_timestamp
from clickloom.functions.metrics import total_log_loss
from clickloom.functions.values import is_clicked, is_labelled
from clickloom.plans.lookup import lookup_join
from clickloom.plans.reshape import (
    VALUE_KEY,
    fill_missing_groups,
    literal_map,
    melt_values,
)
from clickloom.plans.scratch import materialize


def _click_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("impressions"),
        F.count_if(is_clicked()).alias("n_clicks"),
    ]


def _click_rate() -> Column:
    return F.col("n_clicks") / F.col("impressions")


def base_rate(df: DataFrame) -> float | None:
    """Return the click rate over all labelled rows, or ``None`` if there are none."""
    return df.where(is_labelled()).agg(F.avg("label")).first()[0]


def count_nulls(df: DataFrame) -> DataFrame:
    """Count nulls per column, omitting columns that have none."""
    null_counts = literal_map(
        {name: F.count_if(F.isnull(f"`{name}`")) for name in df.columns}
    )
    return (
        df.agg(null_counts.alias("nulls"), F.count("*").alias("total_rows"))
        .select(F.explode("nulls").alias("column_name", "null_rows"), "total_rows")
        .where(F.col("null_rows") > 0)
    )


def compute_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's distinct count, singleton count and most frequent value."""
    most_frequent = F.min(F.struct(-F.col("count"), "category_value"))
    report = (
        melt_values(df, columns)
        .groupBy(*VALUE_KEY)
        .count()
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(F.col("count") == 1).alias("single_values"),
            most_frequent["category_value"].alias("top_value"),
            F.max("count").alias("top_rows"),
        )
    )
    return fill_missing_groups(
        report, "column_name", columns, ("n_values", "single_values", "top_rows")
    )


def compute_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure each column's distribution drift between the existing and appended rows.

    ``distance`` is the total variation distance between the two distributions of values.
    """
    count_aggs = [
        F.count_if(~F.col("appended")).alias("before"),
        F.count_if("appended").alias("after"),
    ]
    n_before, n_after = df.agg(*count_aggs).first()
    freq_diff = F.try_divide("before", F.lit(n_before)) - F.try_divide(
        "after", F.lit(n_after)
    )
    is_new = F.col("before") == 0
    report = (
        melt_values(df, columns, keep=["appended"])
        .groupBy(*VALUE_KEY)
        .agg(*count_aggs)
        .groupBy("column_name")
        .agg(
            F.count_if(is_new).alias("new_values"),
            F.sum(F.when(is_new, F.col("after"))).alias("new_rows"),
            F.count_if(F.col("after") == 0).alias("gone_values"),
            (F.sum(F.abs(freq_diff)) / 2).alias("distance"),
        )
    )
    return fill_missing_groups(
        report, "column_name", columns, ("new_values", "new_rows", "gone_values")
    )


def value_click_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute impressions, clicks and the unsmoothed click rate per column and value."""
    return (
        melt_values(df.where(is_labelled()), columns, keep=["label"])
        .groupBy(*VALUE_KEY)
        .agg(*_click_count_aggs())
        .withColumn("click_rate", _click_rate())
    )


def daily_rates(df: DataFrame) -> DataFrame:
    """Compute each UTC date's click rate and a leave-one-day-out baseline.

    ``other_rate`` is the click rate over all other dates, and ``constant_loss`` is the mean log
    loss of predicting it for this date.
    """
    daily_counts = materialize(
        df.where(is_labelled())
        .groupBy(to_utc_date().alias("log_date"))
        .agg(*_click_count_aggs())
    )
    impressions = F.col("impressions")
    clicks = F.col("n_clicks")
    total_impressions, total_clicks = map(
        F.lit, daily_counts.agg(F.sum(impressions), F.sum(clicks)).first()
    )
    other_rate = F.try_divide(total_clicks - clicks, total_impressions - impressions)
    return daily_counts.withColumns(
        {
            "base_rate": _click_rate(),
            "other_rate": other_rate,
            "constant_loss": total_log_loss(impressions, clicks, other_rate)
            / impressions,
        }
    )


def hourly_traffic(df: DataFrame, time_zones: Sequence[str]) -> DataFrame:
    """Aggregate impressions and clicks by local day of month and hour in each time zone."""
    # Time zone offsets are whole minutes, so only one row per minute needs converting.
    minute_counts = (
        df.where(is_labelled())
        .groupBy(floor_to_period(60).alias("minute"))
        .agg(*_click_count_aggs())
    )
    local_ts = to_local_timestamp("minute", F.col("zone_name"))
    return (
        minute_counts.withColumn("zone_name", F.explode(F.lit(list(time_zones))))
        .groupBy(
            "zone_name",
            F.dayofmonth(local_ts).alias("day"),
            F.hour(local_ts).alias("hour"),
        )
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("n_clicks").alias("n_clicks"),
        )
        .withColumn("click_rate", _click_rate())
    )


def compute_group_means(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the row count and each column's mean per key, as ``<column>_mean_<key>``."""
    mean_aggs = (F.avg(column).alias(f"{column}_mean_{key}") for column in columns)
    return df.groupBy(key).agg(F.count("*").alias("group_rows"), *mean_aggs)


def attach_group_profile(df: DataFrame, profile: DataFrame, key: str) -> DataFrame:
    """Left join each row to its group's profile on ``key``."""
    return lookup_join(df, profile, [key], "left")

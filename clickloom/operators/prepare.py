"""Clean raw logs and combine them into one impression table.

DataFrames are unordered, but category codes depend on row order. A cleaned table therefore stores
the sort key ``(appended, row_no)``: rows with ``appended`` set come after all others.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.clock import to_local_timestamp
from clickloom.functions.values import is_labelled
from clickloom.schema import MISSING, ROW_KEY, SCORE_LOG, TRAIN_LOG
from clickloom.settings import MAKE_BUCKET, TAGS, FeatureSpec

ROW_ORDER = ("appended", "row_no")


class Holdout(NamedTuple):
    """A log with one day's labels masked, and the ground-truth clicks for that day."""

    rows: DataFrame
    truth: DataFrame


def with_log_metadata(
    log_df: DataFrame, log_name: str = TRAIN_LOG, appended: bool = False
) -> DataFrame:
    """Add the ``log_name`` column and the ``appended`` flag used for row ordering."""
    return log_df.withColumns(
        {"log_name": F.lit(log_name), "appended": F.lit(appended)}
    )


def union_logs(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Union the logs by column name, ordering the scoring log last and dropping its clicks."""
    appended_df = with_log_metadata(score_df.drop("click"), SCORE_LOG, appended=True)
    return with_log_metadata(train_df).unionByName(
        appended_df, allowMissingColumns=True
    )


def fill_missing(df: DataFrame, value: int = MISSING) -> DataFrame:
    """Cast booleans to integers and fill nulls with a sentinel so they form their own category."""
    boolean_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "boolean" and name not in ROW_ORDER
    ]
    int_casts = {name: F.col(name).cast("int") for name in boolean_cols}
    return df.withColumns(int_casts).fillna(value).fillna(str(value))


def derive_label(df: DataFrame, click: str = "click") -> DataFrame:
    """Replace the click column with ``label``, which is -1 unless the click is 0 or 1."""
    if click not in df.columns:
        return df.withColumn("label", F.lit(MISSING))
    label = F.when(F.col(click).isin(0, 1), F.col(click).cast("int")).otherwise(MISSING)
    return df.withColumn("label", label).drop(click)


def time_parts(df: DataFrame, column: str = "time", zone: str = "UTC") -> DataFrame:
    """Add ``day`` (of the month) and ``hour`` in the given time zone."""
    local_ts = to_local_timestamp(column, zone)
    return df.withColumns({"day": F.dayofmonth(local_ts), "hour": F.hour(local_ts)})


def category_prefix(df: DataFrame, column: str, separator: str = "_") -> DataFrame:
    """Add ``<column>_1``, the first level of a hierarchical code."""
    return df.withColumn(f"{column}_1", F.substring_index(column, separator, 1))


def clean_impressions(log_df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Apply all row-level cleaning steps to a log with metadata columns, or a union of logs."""
    return (
        log_df.transform(derive_label)
        .transform(fill_missing)
        .transform(category_prefix, "advert_industry_inner")
        .transform(time_parts, zone=zone)
    )


def filter_known_clicks(log_df: DataFrame) -> DataFrame:
    """Keep raw rows whose click is 0 or 1. The filter is pushed down to the Parquet scan."""
    return log_df.where(F.col("click").isin(0, 1))


def split_labelled(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into labelled rows for training and unlabelled rows for scoring."""
    return df.where(is_labelled()), df.where(~is_labelled())


def holdout_day(log_df: DataFrame, day: int, zone: str = "UTC") -> Holdout:
    """Clean a log's labelled rows, mask the labels of one day of the month and order that day last.

    This is not a time-based cutoff: later days remain in the training set.
    """
    cleaned_df = clean_impressions(with_log_metadata(filter_known_clicks(log_df)), zone)
    is_holdout = F.col("day") == day
    masked_cols = {
        "label": F.when(is_holdout, MISSING).otherwise(F.col("label")),
        "appended": is_holdout,
    }
    truth_df = cleaned_df.where(is_holdout).select(
        *ROW_KEY, "instance_id", F.col("label").alias("click")
    )
    return Holdout(cleaned_df.withColumns(masked_cols), truth_df)


def select_spec_columns(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Select a cleaned table's ID, ordering and label columns, plus those ``spec`` requires."""
    required_cols = [
        *ROW_KEY,
        *ROW_ORDER,
        "instance_id",
        "label",
        *spec.numerics,
        *spec.categories,
    ]
    for pair in spec.rate_pairs:
        required_cols += [pair.src, pair.dest, *pair.contexts]
    for chain in spec.preferences:
        required_cols += [chain.prop, *chain.keys]
    if spec.min_tag_rows is not None:
        required_cols.append(TAGS)
    return df.select(
        *dict.fromkeys(
            "make" if name == MAKE_BUCKET else name for name in required_cols
        )
    )

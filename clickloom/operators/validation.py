"""Data quality checks for the assumptions that training and scoring make about log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.values import is_clicked, is_labelled
from clickloom.operators.dictionary import first_seen_aggregates
from clickloom.operators.prepare import derive_label, union_logs
from clickloom.plans.lookup import lookup_join
from clickloom.schema import (
    ROW_KEY,
    SCORE_LOG,
    SCORE_LOG_SCHEMA,
    TRAIN_LOG,
    TRAIN_LOG_SCHEMA,
    validate_schema,
)


def find_violations(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Return one row per raw log row and violated rule. A schema mismatch raises an error."""
    validate_schema(train_df, TRAIN_LOG_SCHEMA, TRAIN_LOG)
    validate_schema(score_df, SCORE_LOG_SCHEMA, SCORE_LOG)
    logs_df = derive_label(union_logs(train_df, score_df)).select(
        *ROW_KEY, "appended", "instance_id", "label", "advert_industry_inner"
    )
    duplicate_ids = (
        logs_df.groupBy("instance_id")
        .agg(
            F.count("*").alias("copies"),
            (F.bool_or(is_clicked()) & F.bool_or(F.col("label") == 0)).alias(
                "disputed"
            ),
            *first_seen_aggregates(),
        )
        .where(F.col("copies") > 1)
    )
    is_first_occurrence = (F.col("appended") == F.col("first_appended")) & (
        F.col("row_no") == F.col("first_row_no")
    )
    rules = {
        "no_label": (F.col("log_name") == TRAIN_LOG) & ~is_labelled(),
        "repeated_id": ~is_first_occurrence,
        "conflicting_label": F.col("disputed") & is_labelled(),
        "no_industry": F.isnull("advert_industry_inner"),
    }
    violated_rules = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return (
        lookup_join(logs_df, duplicate_ids, ["instance_id"], "left")
        .select(*ROW_KEY, F.explode(violated_rules).alias("rule_name"), "instance_id")
        .where(F.col("rule_name").isNotNull())
    )

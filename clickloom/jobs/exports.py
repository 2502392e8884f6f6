"""Export prepared data for downstream tools. Output paths must not already exist."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickloom.functions.values import split_name
from clickloom.operators.features import fit_features
from clickloom.operators.prepare import ROW_ORDER, Holdout
from clickloom.operators.selection import (
    chi2_scores,
    select_percentile,
    selected_features,
)
from clickloom.plans.lookup import join_stats
from clickloom.plans.ranking import add_row_index
from clickloom.settings import FeatureSpec
from clickloom.sources.tables import write_splits, write_table


def write_by_split(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame with a label column, partitioned into ``train`` and ``score`` splits."""
    return write_table(df.withColumn("split", split_name()), path, partition_by="split")


def write_holdout(holdout: Holdout, path: str) -> Holdout:
    """Write the masked log, indexed by ``new_position``, and the held-out labels separately."""
    indexed_df = add_row_index(holdout.rows, ROW_ORDER, "new_position").frame
    masked_df = write_table(indexed_df, f"{path}/masked")
    return Holdout(masked_df, write_table(holdout.truth, f"{path}/truth"))


def write_selected_matrix(
    df: DataFrame, spec: FeatureSpec, percentile: int, path: str
) -> DataFrame:
    """Write the matrix of top chi-squared features by split, and the old-to-new index mapping."""
    features = fit_features(df, spec)
    selection = select_percentile(chi2_scores(features.label_totals(), df), percentile)
    write_table(
        join_stats(features.layout.catalog, selection, ["feature_idx"]),
        f"{path}/mapping",
    )
    cells = selected_features(features, selection).matrix().cells
    return write_splits(
        cells.withColumnRenamed("feature_idx", "selected_idx"), f"{path}/cells"
    )

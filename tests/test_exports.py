"""The exported feature matrix is partitioned into train and score splits."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from clickloom.jobs.exports import write_selected_matrix
from clickloom.queries.inputs import load_combined_logs
from clickloom.settings import FeatureSpec
from tests.compare import assert_same_rows


def test_writes_matrix_splits_without_partition_by(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    df = load_combined_logs(spark, small_dir)
    columns = ("log_name", "row_no", "label")
    write_selected_matrix(df, FeatureSpec(categories=("os",)), 100, str(tmp_path))
    for split, predicate in {"train": "label >= 0", "score": "label < 0"}.items():
        stored_df = spark.read.parquet(f"{tmp_path}/cells/split={split}")
        assert_same_rows(
            stored_df.select(*columns), df.where(predicate).select(*columns)
        )

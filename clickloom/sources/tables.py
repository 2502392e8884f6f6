"""Batch and streaming I/O for the Parquet tables in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from clickloom.functions.values import is_labelled
from clickloom.plans.together import run_concurrently
from clickloom.schema import (
    FOLD_SCORES_SCHEMA,
    LOG_LINES_SCHEMA,
    SCORE_LOG,
    SCORE_LOG_SCHEMA,
    TRAIN_LOG,
    TRAIN_LOG_SCHEMA,
    validate_schema,
)
from clickloom.sources import files

TABLE_SCHEMAS = {
    TRAIN_LOG: TRAIN_LOG_SCHEMA,
    SCORE_LOG: SCORE_LOG_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "shadow_scores": FOLD_SCORES_SCHEMA,
}

# Maximum input bytes per micro-batch when processing a backlog of files.
DEFAULT_BATCH_BYTES = 256 * 2**30

# By default, Spark skips files over a week older than the newest, such as a restored backlog.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate it against its declared schema."""
    return validate_schema(
        spark.read.parquet(table_path(data_dir, name)), TABLE_SCHEMAS[name], name
    )


def file_stream_reader(
    spark: SparkSession, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataStreamReader:
    """Return a stream reader that processes every file, regardless of age."""
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream a directory of Parquet files, or read a single file as a bounded stream."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        directory, separator, name = path.rpartition("/")
        path = f"{directory}{separator}{{{name}}}"
    return file_stream_reader(spark, batch_bytes).schema(schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream using its declared schema."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if ``path`` already exists."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_splits(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_table`, but partitioned into ``split=train`` and ``split=score``.

    Each partition is written separately because ``partitionBy`` would sort all rows in every task.
    """
    spark = df.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    split_predicates = {
        "train": is_labelled(),
        "score": ~is_labelled().eqNullSafe(True),
    }
    writes = (
        partial(df.where(predicate).write.parquet, f"{path}/split={name}")
        for name, predicate in split_predicates.items()
    )
    run_concurrently(spark, writes)
    return spark.read.schema(StructType([*df.schema]).add("split", "string")).parquet(
        path
    )

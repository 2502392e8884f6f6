"""Materialization of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.files import make_temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_setup_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not _LOCAL_MASTER.fullmatch(sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="clickloom-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid4().hex}"


def new_temp_path(spark: SparkSession) -> str:
    """Return an unused path in a new temporary subdirectory of the scratch directory."""
    return f"{make_temporary_folder(spark, get_scratch_dir(spark))}/rows"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint. Use for aggregates that are read in full."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table. Use for tables as large as the log."""
    spark = df.sparkSession
    path = new_temp_path(spark)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)

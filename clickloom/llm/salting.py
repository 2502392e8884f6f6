"""Salted shuffle join that mitigates skew by spreading hot keys across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_PER_SALT = 64
_HOT_KEYS_PER_PARTITION = 8


def salted_join(
    facts: DataFrame, dim: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join ``facts`` to a materialized dimension table that has one row per ``key``.

    The ``n_rows`` column of ``dim`` holds the fact count per key. Dimension rows for the hottest
    keys are replicated once per salt, and their facts are salted with a hash of ``spread_by`` and
    the input partition id. Only the hot key list is broadcast, with at most eight keys per shuffle
    partition, so any other key accounts for less than an eighth of a task.
    """
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = n_partitions * _HOT_KEYS_PER_PARTITION
    required_salts = F.least(F.ceil(F.col("n_rows") / _ROWS_PER_SALT), F.lit(limit))
    hot_keys = F.broadcast(
        dim.where(F.col("n_rows") > _ROWS_PER_SALT)
        .select(key, "n_rows")
        .orderBy(F.desc("n_rows"), key)
        .limit(limit)
        .select(key, required_salts.alias("_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    fact_salt = F.pmod(F.xxhash64(spread_by, F.spark_partition_id()), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_facts = (
        facts.join(hot_keys, key, "left").withColumn("_salt", fact_salt).drop("_salts")
    )
    salted_dim = (
        dim.join(hot_keys, key, "left").withColumn("_salt", all_salts).drop("_salts")
    )
    return salted_facts.join(salted_dim.hint("merge"), [key, "_salt"]).drop("_salt")

"""Exact deduplication using an extendible hash index on shared storage.

Each text is keyed by its hash. The directory maps a key's leading bits to a bucket, and doubles
until no bucket exceeds its capacity. Each bucket is a key range processed by a single task, which
chains the distinct texts that collide on a key and writes them to the index. Documents are matched
to groups by comparing bytes along the chain, so hash collisions never produce false duplicates.

Keys that occur in only one row need no comparison, so their text is not stored in the index.
Duplicates are aggregated before repartitioning by bucket, and joins on large groups are salted.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.documents import text_or_empty
from clickloom.llm.salting import salted_join
from clickloom.plans.lookup import lookup_join
from clickloom.plans.scratch import materialize, get_scratch_dir, materialize_to_parquet
from clickloom.sources import files
from clickloom.sources.tables import write_table

KEY_BITS = 63

# Caps the directory size. Buckets at this depth exceed their capacity instead of splitting.
MAX_DEPTH = 18


@dataclass(frozen=True)
class BucketDirectory:
    """Mapping from key prefix to bucket id. A bucket id is its prefix with a leading 1 bit."""

    buckets: list[int]

    @property
    def depth(self) -> int:
        return len(self.buckets).bit_length() - 1

    @classmethod
    def grow(cls, keys: DataFrame, capacity: int) -> BucketDirectory:
        """Double the directory until no bucket has over ``capacity`` of the distinct ``keys``."""
        max_depth_bucket = _prefix(F.col("key"), MAX_DEPTH) + 2**MAX_DEPTH
        ancestors = F.array(
            *(F.shiftright("finest", shift) for shift in range(1, MAX_DEPTH + 1))
        )
        bucket_sizes = (
            keys.groupBy(max_depth_bucket.alias("finest"))
            .agg(F.count("*").alias("n_keys"))
            .select(F.explode(ancestors).alias("bucket"), "n_keys")
            .groupBy("bucket")
            .agg(F.sum("n_keys").alias("n_keys"))
        )
        overfull = {
            row["bucket"]
            for row in bucket_sizes.where(F.col("n_keys") > capacity).collect()
        }
        buckets = [1]
        while overfull.intersection(buckets):
            buckets = [
                2 * b + bit if b in overfull else b for b in buckets for bit in (0, 1)
            ]
        return cls(buckets)

    def bucket_of(self, key: Column) -> Column:
        """Return the id of the bucket whose range contains ``key``."""
        bucket_ids = F.split(F.lit(",".join(map(str, self.buckets))), ",").cast(
            "array<int>"
        )
        return bucket_ids[_prefix(key, self.depth).cast("int")]


def find_exact_duplicates(
    docs: DataFrame,
    folder: str | None = None,
    capacity: int = 1024,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows with identical text form a group, and its largest id is kept. Null and empty texts share
    one group. Duplicate rows are each counted and returned, so every row with the largest id is
    marked as kept. ``keep_id`` is null only if all ids in the group are null.

    The index is written to a new ``folder`` (temporary by default) as ``directory.json`` and the
    ``buckets`` table. ``capacity`` is the number of keys per bucket. Lowering ``key_bits``
    lengthens the collision chains but never changes the result.
    """
    spark = docs.sparkSession
    folder = folder or files.make_temporary_folder(spark, get_scratch_dir(spark))
    text_hash = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - key_bits)
    keyed_docs = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.shiftleft(text_hash, KEY_BITS - key_bits).alias("key"),
    )
    key_counts = materialize(
        keyed_docs.groupBy("key").agg(F.count("*").alias("n_rows"))
    )
    entries = materialize_to_parquet(
        lookup_join(
            keyed_docs,
            key_counts.where(F.col("n_rows") > 1),
            ["key"],
            "left",
            usage=key_counts,
        ).select(
            "doc_id",
            "key",
            F.sha2("text", 256).alias("text_sha256"),
            F.when(F.col("n_rows").isNotNull(), F.col("text").cast("binary")).alias(
                "bytes"
            ),
        )
    )

    directory = BucketDirectory.grow(key_counts, capacity)
    index = write_table(_chain_collisions(entries, directory), f"{folder}/buckets")
    metadata = {"key_bits": key_bits, "buckets": directory.buckets}
    files.write_text_atomically(spark, f"{folder}/directory.json", json.dumps(metadata))

    matching_group = F.filter(
        "chain", lambda group: group["bytes"].eqNullSafe(F.col("bytes"))
    )
    return (
        salted_join(entries, index, "key", spread_by="doc_id")
        .select("doc_id", "text_sha256", F.inline(matching_group))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


def _prefix(key: Column, depth: int) -> Column:
    return F.shiftright(key, KEY_BITS - depth)


def _chain_collisions(entries: DataFrame, directory: BucketDirectory) -> DataFrame:
    """Return one row per key, partitioned by bucket, with a chain entry per distinct text."""
    return (
        entries.groupBy("key", "bytes")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .withColumn("bucket", directory.bucket_of(F.col("key")))
        .repartition("bucket")
        .groupBy("bucket", "key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("bytes", "keep_id", "group_size"))
            ).alias("chain"),
            F.sum("group_size").alias("n_rows"),
        )
        .sortWithinPartitions("key")
    )

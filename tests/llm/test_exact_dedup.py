"""Tests for exact deduplication, including hash collisions and the stored index layout."""

from __future__ import annotations

import hashlib
import json
from collections import Counter

import pytest

from clickloom.llm.exact_dedup import KEY_BITS, find_exact_duplicates
from clickloom.llm.salting import salted_join
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    add_conflicting_columns,
)

TEXTS = (
    [f"text {i % 150}" for i in range(200)]
    + ["hot"] * 300
    + ["Hot", "hot ", LONG_TEXT + "."]
)
ROWS = EDGE_CASE_ROWS + make_document_rows(TEXTS)


def brute_force_dedup(rows: list[tuple]) -> Counter:
    result = Counter()
    for doc_id, text, *_ in rows:
        group_ids = [
            other_id
            for other_id, other_text, *_ in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        result[doc_id, keep_id, len(group_ids), doc_id == keep_id, digest] += 1
    return result


@pytest.mark.parametrize("key_bits", [KEY_BITS, 3])
def test_groups_by_exact_text_despite_hash_collisions(spark, key_bits):
    result_df = find_exact_duplicates(
        add_conflicting_columns(documents(spark, ROWS)), key_bits=key_bits
    )
    assert Counter(result_df.collect()) == brute_force_dedup(ROWS)


def test_splits_oversized_buckets_and_writes_each_bucket_to_one_file(
    spark, tmp_path, configure
):
    configure("spark.clickloom.broadcastBytes", 1000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = find_exact_duplicates(
        documents(spark, ROWS), f"{tmp_path}/index", capacity=10
    )
    assert Counter(result_df.collect()) == brute_force_dedup(ROWS)

    directory = json.loads((tmp_path / "index/directory.json").read_text())["buckets"]
    index_df = spark.read.parquet(f"{tmp_path}/index/buckets")
    entries = index_df.select("bucket", "key", "_metadata.file_name").collect()
    assert max(Counter(entry.bucket for entry in entries).values()) <= 10
    assert len(set(directory)) < len(directory)
    assert all(
        directory[key * len(directory) >> KEY_BITS] == bucket
        for bucket, key, _ in entries
    )
    bucket_files = {(bucket, file) for bucket, _, file in entries}
    assert (
        len(bucket_files) == len(dict(bucket_files))
        and len(set(dict(bucket_files).values())) > 1
    )


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_salted_join_spreads_skewed_key_across_partitions(spark, as_if_large):
    fact_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    lookup_df = fact_df.groupBy("key").count().withColumnRenamed("count", "n_rows")
    joined_df = salted_join(fact_df, lookup_df, "key", spread_by="id")
    partition_sizes = Counter(
        partition
        for (partition,) in joined_df.selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 9000 and max(partition_sizes.values()) < 1800

"""Compute the probability Jaccard similarity of text pairs using only joins and aggregations.

Uses the same metric and lowercased word shingles as :mod:`clickloom.llm.probminhash`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.plans.lookup import lookup_join, materialize_and_measure
from clickloom.plans.scratch import materialize_to_parquet

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_DECIMALS = 9


def compute_pair_similarities(
    texts: DataFrame, pairs: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``(first, second, similarity)`` for pairs that share a shingle, shorter text first.

    ``texts`` has one ``text`` per ``text_key``, and ``pairs`` lists each pair of keys once, as
    ``first`` and ``second``. The cost per pair scales with the length of its shorter text.
    """
    weights = materialize_to_parquet(_build_shingle_weights(texts, shingle_words))
    totals = materialize_and_measure(
        weights.groupBy("text_key").agg(F.sum("weight").alias("total"))
    )
    for side in ("first", "second"):
        total_and_key = F.struct("total", "text_key").alias(f"sized_{side}")
        pairs = lookup_join(
            pairs, totals.select(F.col("text_key").alias(side), total_and_key), [side]
        )
    shorter, longer = (
        func("sized_first", "sized_second") for func in (F.least, F.greatest)
    )
    ordered_pairs = pairs.select(
        shorter.text_key, longer.text_key, shorter.total, longer.total
    )
    ordered_pairs = ordered_pairs.toDF("first", "second", "x_total", "y_total")
    shared_shingles = (
        lookup_join(weights.toDF("first", "shingle", "x"), ordered_pairs, ["first"])
        .join(
            weights.toDF("second", "shingle", "y").hint("merge"), ["second", "shingle"]
        )
        .groupBy(*ordered_pairs.columns, "x", "y")
        .count()
    )

    # Shingles with the same (x, y) weights contribute the same term, so each pair has few rows.
    x = F.col("x")
    y = F.col("y")
    count = F.col("count")
    ratio_window = Window.partitionBy("first", "second").orderBy(x / y, x)
    prefix_window = ratio_window.rowsBetween(Window.unboundedPreceding, -1)
    suffix_window = ratio_window.rowsBetween(0, Window.unboundedFollowing)
    x_suffix_sum = F.col("x_total") - F.zeroifnull(F.sum(count * x).over(prefix_window))
    y_prefix_sum = F.col("y_total") - F.sum(count * y).over(suffix_window)
    return (
        shared_shingles.withColumn(
            "term", count / (x_suffix_sum / x + y_prefix_sum / y)
        )
        .groupBy("first", "second")
        .agg(F.round(F.sum("term"), _DECIMALS).alias("similarity"))
    )


def _build_shingle_weights(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles in each text, returning ``(text_key, shingle, weight)``.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(F.slice("words", start, shingle_words))

    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )
    shingles = F.when(F.size("words") > 0, F.transform(starts, hash_shingle))
    return (
        texts.withColumn(
            "words", F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
        )
        .select("text_key", F.explode(shingles).alias("shingle"))
        .groupBy("text_key", "shingle")
        .agg(F.count("*").alias("weight"))
    )

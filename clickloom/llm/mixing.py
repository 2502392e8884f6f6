"""Mix sources according to target weights using a low-discrepancy schedule.

Each source's documents are shuffled and concatenated once per epoch until its target is reached,
then split into fixed-size blocks (the last may be partial). The mix is a sequence of slots, one per
block. Slots are ranked by the fractional part of their index times the golden ratio, and each
source gets a contiguous range of ranks, one per block. This ensures that no source is skipped and
that any window of slots is close to the target proportions. A source's n-th slot holds its n-th
block.

Planning shuffles only document sizes, never text. Ranks and offsets are computed over sorted range
partitions, so neither a large source nor a large number of sources ends up in a single partition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.documents import (
    pack_distinct_rows,
    row_key,
    text_key,
    unpack_rows,
    text_or_empty,
)
from clickloom.plans.lookup import SizedTable, lookup_join
from clickloom.plans.ranking import add_row_index, add_exclusive_prefix_sum
from clickloom.plans.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A window of slots can be a few blocks off a source's target share, so the block size is reduced
# until the mix has at least this many slots.
MIN_SLOTS = 2**16

# Fractional part of the golden ratio in 31-bit fixed point, so products cannot overflow a long.
_PHASE_MODULUS = 2**31
_GOLDEN_RATIO_STEP = round(_PHASE_MODULUS * (math.sqrt(5) - 1) / 2)


@dataclass(frozen=True)
class MixPlan:
    """Document sizes and the block schedule for a source mix.

    ``schedule`` has one row per document segment in a slot: ``slot``, ``slot_offset``, ``doc_id``,
    ``source``, ``epoch``, ``first_word`` (zero-based) and ``n_words``. A source's last slot is
    truncated at its target, rounded to whole words, so it may be partial.
    """

    sizes: DataFrame
    schedule: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size and ``target``, and words ``taken``."""
        scheduled_words = self.schedule.groupBy("row_key").agg(
            F.sum("n_words").alias("taken")
        )
        return (
            self.sizes.join(scheduled_words, "row_key", "left")
            .select("doc_id", "size", "source_size", "target", "taken", "source")
            .fillna(0, ["taken"])
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per scheduled ``epoch``, with its first ``slot``.

        Documents are never split. One that is truncated by the end of its source's last block is
        returned if at least half of it is scheduled.
        """
        doc_epochs = (
            self.schedule.groupBy("row_key", "epoch", "size")
            .agg(F.min("slot").alias("slot"), F.sum("n_words").alias("taken"))
            .where(2 * F.col("taken") >= F.col("size"))
        )
        selected = pack_distinct_rows(docs, "doc_id", "source").join(
            doc_epochs, "row_key"
        )
        return unpack_rows(selected, epoch=F.col("epoch"), slot=F.col("slot"))


def cycling_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources in code point order, with nulls last."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_no") % len(weights)
    ]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the corpus word count across sources in proportion to ``weight``.

    ``weight`` is an expression over ``source``, ``source_no`` and ``source_size``. Each target is
    capped at ``max_epochs`` times the source size; the excess goes to the other sources by weight.

    Null is treated as a separate source. Sources without a positive weight and texts without words
    are never scheduled. Rows are deduplicated on id, source and text. The plan is deterministic
    for the given rows and ``seed``, regardless of row order or partitioning.
    """
    sizes = materialize(
        docs.select(
            row_key(text_key(), "doc_id", "source").alias("row_key"),
            "doc_id",
            F.col("source").cast("string").alias("source"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        ).distinct()
    )
    sources = _allocate_source_targets(sizes, weight, budget, max_epochs)
    null_safe_key = F.array("source").alias("boxed_source")
    sizes = lookup_join(
        sizes.select("*", null_safe_key),
        sources.select(null_safe_key, "source_no", "source_size", "target"),
        ["boxed_source"],
    )

    quotas = sources.select("source_no", _quota())
    total_words = quotas.frame.agg(F.sum("quota")).first()[0] or 0
    block_words = max(1, min(block_words, total_words // MIN_SLOTS))
    slots = _rank_slots(quotas, block_words)
    blocks = _build_shuffled_blocks(sizes, block_words, max_epochs, seed)
    schedule = slots.join(blocks, ["source_no", "block_no"]).drop(
        "source_no", "block_no"
    )
    return MixPlan(sizes, schedule, block_words)


def _allocate_source_targets(
    sizes: DataFrame, weight: Column, budget: float, max_epochs: int
) -> SizedTable:
    """Compute source targets by water-filling: uncapped sources absorb the remaining budget."""
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    indexed = add_row_index(
        source_sizes, [F.col("source").asc_nulls_last()], "source_no"
    )
    sources = indexed.frame.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = F.col("source_size") * max_epochs

    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= cap
        remaining = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_scale = sources.agg(F.try_divide(remaining, uncapped_weight)).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    return indexed.derive(
        sources.withColumn("target", F.least(F.col("weight") * scale, cap))
    )


def _rank_slots(quotas: SizedTable, block_words: int) -> DataFrame:
    """Assign each slot a ``source_no`` and a ``block_no``, its rank within that source."""
    n_blocks = _div(F.col("quota") + (block_words - 1), block_words).alias("n_blocks")
    block_counts = quotas.frame.where(F.col("quota") > 0).select("source_no", n_blocks)
    n_slots = block_counts.agg(F.sum("n_blocks")).first()[0] or 0
    source_ranges = add_exclusive_prefix_sum(
        block_counts, ["source_no"], "n_blocks", "start"
    )
    end = F.col("start") + F.col("n_blocks")
    # Bin the points and ranges (about one bin per source) to turn the range join into an equi-join.
    bin_size = n_slots // max(1, quotas.rows) + 1
    bins = F.explode(
        F.sequence(_div(F.col("start"), bin_size), _div(end - 1, bin_size))
    )

    fraction = F.col("slot") % _PHASE_MODULUS * _GOLDEN_RATIO_STEP % _PHASE_MODULUS
    slots = (
        quotas.frame.sparkSession.range(n_slots)
        .toDF("slot")
        .withColumn("fraction", fraction)
    )
    # Use ranks because the fractions are unevenly spaced, so a small range could contain none.
    ranked = add_row_index(slots, ["fraction", "slot"], "point").frame
    points = ranked.select(
        "slot", "point", _div(F.col("point"), bin_size).alias("cell")
    )
    assigned = (
        lookup_join(points, source_ranges.withColumn("cell", bins), ["cell"])
        .where((F.col("start") <= F.col("point")) & (F.col("point") < end))
        .select("source_no", "slot", F.lit(1).alias("one"))
    )
    return add_exclusive_prefix_sum(
        assigned, ["slot"], "one", "block_no", within=["source_no"]
    ).drop("one")


def _build_shuffled_blocks(
    sizes: DataFrame, block_words: int, max_epochs: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents and split them at block boundaries, up to its target."""
    last_epoch = F.least(
        F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs - 1)
    )
    doc_columns = ("source_no", "row_key", "doc_id", "source", "size")
    doc_epochs = (
        sizes.where((F.col("size") > 0) & (F.col("target") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int"))))
        .select(*doc_columns, _quota(), "epoch")
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "row_key"))
    )
    with_offsets = add_exclusive_prefix_sum(
        doc_epochs, ["epoch", "draw", "row_key"], "size", "start", ["source_no"]
    )

    start = F.col("start")
    end = F.least(F.col("start") + F.col("size"), F.col("quota"))
    within_quota = with_offsets.where(start < F.col("quota"))
    blocks = F.sequence(_div(start, block_words), _div(end - 1, block_words))
    block_start = F.col("block_no") * block_words
    segment_start = F.greatest(start, block_start)
    return within_quota.withColumn("block_no", F.explode(blocks)).select(
        "block_no",
        (segment_start - block_start).alias("slot_offset"),
        *doc_columns,
        "epoch",
        (segment_start - start).alias("first_word"),
        (F.least(end, block_start + block_words) - segment_start).alias("n_words"),
    )


def _quota() -> Column:
    return F.round("target").cast("bigint").alias("quota")


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))

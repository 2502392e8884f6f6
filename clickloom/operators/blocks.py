"""Feature matrix blocks and the join keys used to look up each row's entries in them."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.values import explode_distinct_tokens
from clickloom.operators.preferences import get_chain_prefixes
from clickloom.plans.reshape import literal_map, melt_keys
from clickloom.settings import TAGS, FeatureSpec, PreferenceChain, RatePair

ENTRY_KEY = ("block_no", "key", "sub_key")


class Block(NamedTuple):
    """A contiguous range of features.

    ``keys`` are the columns used to look up a row's entries. The block has one feature per value
    of its first key, unless it reuses the feature slots of the ``slots_from`` block.
    """

    kind: str
    name: str
    keys: tuple[str, ...] = ()
    slots_from: Block | None = None

    @classmethod
    def category(cls, column: str) -> Block:
        return cls("category", column, (column,))

    @classmethod
    def rate(cls, pair: RatePair) -> Block:
        return cls("rate", pair.name, (pair.src, pair.dest))

    @classmethod
    def context(cls, pair: RatePair, column: str) -> Block:
        return cls("context", f"{pair.name}@{column}", (column,), cls.rate(pair))

    @classmethod
    def preference(cls, chain: PreferenceChain) -> Block:
        name = f"{chain.prop}@{'>'.join(chain.keys)}"
        return cls("preference", name, chain.keys[-1:], cls.category(chain.prop))


def build_blocks(spec: FeatureSpec) -> list[Block]:
    """Build the ordered list of feature blocks for ``spec``."""
    blocks = []
    for pair in spec.rate_pairs:
        blocks += [
            Block.rate(pair),
            *(Block.context(pair, column) for column in pair.contexts),
        ]
    blocks += map(Block.preference, get_chain_prefixes(spec.preferences))
    blocks += (Block("numeric", column) for column in spec.numerics)
    blocks += map(Block.category, spec.categories)
    if spec.min_tag_rows is not None:
        blocks.append(Block("tag", TAGS))
    if not blocks or len(set(blocks)) < len(blocks):
        raise ValueError(
            "a feature specification needs at least one block, and none twice"
        )
    return blocks


def with_block_dependencies(blocks: Sequence[Block]) -> list[Block]:
    """Return ``blocks`` followed by any ``slots_from`` dependencies not already included."""
    return list(
        dict.fromkeys([*blocks, *(b.slots_from for b in blocks if b.slots_from)])
    )


def build_row_keys(
    df: DataFrame,
    blocks: Sequence[Block],
    keep_cols: Sequence[str],
    only: Collection[int] = (),
) -> DataFrame:
    """Return ``ENTRY_KEY`` and ``scale`` per row and block, or per token for the tag block.

    A numeric block has a single empty key and uses the row's value as its scale. Other scales
    are 1. If ``only`` is non-empty, the output is restricted to those block numbers.
    """
    keys_by_block, numeric_cols, dfs = {}, {}, []
    for block_no, block in enumerate(blocks):
        if only and block_no not in only:
            continue
        if block.kind == "tag":
            token = explode_distinct_tokens(block.name).alias("key")
            dfs.append(df.select(*keep_cols, F.lit(block_no).alias("block_no"), token))
        elif block.kind == "numeric":
            numeric_cols[block_no] = F.col(block.name).cast("double")
        else:
            keys_by_block[block_no] = block.keys
    if keys_by_block:
        dfs.append(melt_keys(df, keys_by_block, ENTRY_KEY, keep_cols))
    if numeric_cols:
        values = F.explode(literal_map(numeric_cols)).alias("block_no", "scale")
        dfs.append(df.select(*keep_cols, values).where(F.col("scale") != 0))

    def add_missing_columns(part: DataFrame) -> DataFrame:
        defaults = {"key": "", "sub_key": "", "scale": 1.0}
        return part.withColumns(
            {k: F.lit(v) for k, v in defaults.items() if k not in part.columns}
        )

    return reduce(DataFrame.unionByName, map(add_missing_columns, dfs))

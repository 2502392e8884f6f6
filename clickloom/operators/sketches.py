"""Feature size estimation from sketches and aggregates, before any dictionary is built."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.clock import to_utc_date
from clickloom.functions.values import is_labelled
from clickloom.operators.rates import item_for_pair, pooled_ctr
from clickloom.operators.tags import row_tokens
from clickloom.plans.lookup import lookup_join
from clickloom.plans.ranking import add_exclusive_prefix_sum
from clickloom.plans.reshape import literal_map
from clickloom.settings import TAGS, RatePair

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14

_TOKEN_BUCKETS = 2**16


def _sketch_map_agg(item_columns: Mapping[str, Sequence[str]]) -> Column:
    """Build an aggregate that maps each item name to a HyperLogLog sketch of its columns."""
    return literal_map(
        {
            name: F.hll_sketch_agg(F.xxhash64(*columns), _REGISTER_BITS)
            for name, columns in item_columns.items()
        }
    )


def estimate_sizes(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[RatePair]
) -> DataFrame:
    """Estimate the cardinality of each dictionary, each rate table and the set of all tokens."""
    items = {column: [column] for column in columns} | {
        p.name: [p.src, p.dest] for p in pairs
    }
    value_sketches = df.agg(_sketch_map_agg(items).alias("sketches"))
    token_sketches = row_tokens(df).agg(
        _sketch_map_agg({TAGS: ["token"]}).alias("sketches")
    )
    return (
        value_sketches.union(token_sketches)
        .select(F.explode("sketches").alias("item_name", "sketch"))
        .select("item_name", F.hll_sketch_estimate("sketch").alias("estimate"))
    )


def daily_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a bounded-size sketch per UTC date and column, to be stored and merged later."""
    sketches = _sketch_map_agg({column: [column] for column in columns})
    return (
        df.groupBy(to_utc_date().alias("log_date"))
        .agg(F.count("*").alias("n_rows"), sketches.alias("sketches"))
        .select(
            "log_date", "n_rows", F.explode("sketches").alias("column_name", "sketch")
        )
    )


def estimate_cardinality_growth(sketches: DataFrame) -> DataFrame:
    """Estimate each column's daily and cumulative distinct counts from daily sketches alone."""
    cumulative_window = Window.partitionBy("column_name").orderBy("log_date")
    return sketches.select(
        "log_date",
        "column_name",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("day_values"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_values"
        ),
    )


def find_frequent_tokens(df: DataFrame, per_mille: int) -> DataFrame:
    """Return the tokens that occur in at least ``per_mille`` thousandths of all rows.

    Two passes avoid counting every token. The first counts into a fixed number of hash buckets.
    A frequent token always falls in a frequent bucket, so the second pass only counts the tokens
    in those few buckets.
    """
    is_frequent = F.col("count") * 1000 >= df.count() * per_mille
    bucket = F.pmod(F.xxhash64("token"), F.lit(_TOKEN_BUCKETS))
    tokens = row_tokens(df).withColumn("bucket", bucket)
    frequent_buckets = (
        tokens.groupBy("bucket").count().where(is_frequent).select("bucket")
    )
    return (
        lookup_join(tokens, frequent_buckets, ["bucket"], "left_semi")
        .groupBy("token")
        .count()
        .where(is_frequent)
    )


def compute_bin_edges(
    df: DataFrame,
    numeric_columns: Sequence[str],
    pairs: Sequence[RatePair],
    n_bins: int,
) -> DataFrame:
    """Compute quantile bin edges for each numeric column and pooled rate, over labelled rows.

    The rate table already has the row count for each rate, so no per-row rate lookup is needed.
    """
    labelled_df = df.where(is_labelled())
    numeric_map = literal_map(
        {name: F.col(name).cast("double") for name in numeric_columns}
    )
    numeric_values = labelled_df.select(
        F.explode(numeric_map).alias("block_name", "edge"), F.lit(1).alias("n_rows")
    )
    pair_name = item_for_pair(pair.name for pair in pairs)
    rate_values = pooled_ctr(labelled_df, pairs).frame.select(
        pair_name, "rate", "pair_rows"
    )
    value_counts = (
        numeric_values.union(rate_values)
        .groupBy("block_name", "edge")
        .agg(F.sum("n_rows").alias("n_rows"))
    )

    # A value is the edge of every bin whose boundary falls within its cumulative row range.
    total_rows = max(labelled_df.count(), 1)
    first_edge = F.expr(f"below * {n_bins} div {total_rows} + 1")
    last_edge = F.expr(
        f"least((below + n_rows) * {n_bins} div {total_rows}, {n_bins - 1})"
    )
    return (
        add_exclusive_prefix_sum(
            value_counts, ["edge"], "n_rows", "below", within=["block_name"]
        )
        .where(first_edge <= last_edge)
        .select(
            "block_name",
            F.explode(F.sequence(first_edge, last_edge)).alias("edge_no"),
            "edge",
        )
        .withColumn("edge_no", F.col("edge_no").cast("int"))
    )

"""Build examples: one row per impression, with its label and a sparse ``features`` vector.

Cells (feature index/value pairs) from broadcastable blocks are looked up without exploding or
shuffling the impressions. Only larger blocks are joined in long format and regrouped by row.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial
from itertools import batched
from operator import add

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.functions.values import category_value, tokens
from clickloom.functions.vectors import read_vectors, to_sparse_vector, to_vector_struct
from clickloom.models.batch_cells import CELLS_SCHEMA, add_cells, build_block_table
from clickloom.operators.blocks import ENTRY_KEY, Block, build_blocks, build_row_keys
from clickloom.operators.features import FeatureMap
from clickloom.operators.folds import assign_folds
from clickloom.operators.prepare import split_labelled
from clickloom.plans.lookup import (
    SizedTable,
    plan_broadcast_groups,
    lookup_join,
    select_broadcastable_partitions,
)
from clickloom.plans.reshape import literal_array
from clickloom.plans.scratch import new_temp_path
from clickloom.schema import ROW_KEY, SORT_KEY
from clickloom.settings import FOLDS, SEED

# Longer join chains make Spark generate code that is too large for the JIT compiler.
_JOINS_PER_RUN = 5

_REGROUPED_ROWS_PER_TASK = 50_000

_BASE_COLUMNS = (*SORT_KEY, "instance_id", "label")


def to_examples(
    features: FeatureMap, rows: DataFrame, carry: Collection[str] = ()
) -> DataFrame:
    """Build a feature vector per cleaned impression. Rows with no features get an empty vector."""
    vector = to_sparse_vector(F.col("cells"), features.layout.width)
    return (
        _build_row_cells(features, rows, carry)
        .withColumn("features", vector)
        .drop("cells")
    )


def store_examples(
    features: FeatureMap,
    rows: DataFrame,
    carry: Collection[str] = (),
    path: str | None = None,
) -> DataFrame:
    """Materialize the same rows as :func:`to_examples` to a new table at ``path`` or a temp path.

    Small blocks are looked up per Arrow batch, which is much faster than one join per block, and
    vectors avoid a JSON round trip. Use :func:`read_examples` to read the table back.
    """
    spark = rows.sparkSession
    vector_struct = to_vector_struct(F.col("cells"), features.layout.width)
    rows, cell_arrays, broadcast_blocks = _resolve_non_broadcast_cells(features, rows)
    block_keys = {
        block_no: _key_columns(rows, block)
        for block_no, block in broadcast_blocks.items()
    }
    key_cols = {
        name: expr for columns in block_keys.values() for name, expr in columns.items()
    }
    keep_cols = [*_BASE_COLUMNS, *carry]
    path = path or new_temp_path(spark)
    keyed_rows = rows.withColumns(key_cols).select(
        *keep_cols, *key_cols, _concat_arrays(cell_arrays).alias("cells")
    )
    schema = StructType([*keyed_rows.select(keep_cols).schema]).add(
        "cells", StructType.fromDDL(CELLS_SCHEMA)
    )

    entries = features.entries.frame.where(
        F.col("block_no").isin(*broadcast_blocks)
    ).toArrow()
    tables = spark.sparkContext.broadcast(
        [
            build_block_table(entries, block_no, [*block_keys[block_no]])
            for block_no in block_keys
        ]
    )
    try:
        encoded_rows = keyed_rows.mapInArrow(
            partial(add_cells, tables, keep_cols), schema
        )
        encoded_rows.select(*keep_cols, vector_struct.alias("features")).write.parquet(
            path
        )
    finally:
        tables.destroy()
    return read_examples(spark, path)


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table of examples."""
    return read_vectors(spark, path, "features")


def to_folded_examples(
    features: FeatureMap,
    rows: DataFrame,
    n_folds: int = FOLDS,
    seed: int = SEED,
    path: str | None = None,
) -> DataFrame:
    """Store examples with a stratified ``fold`` for labelled rows, assigned by ranking keys only."""
    assignments = assign_folds(
        split_labelled(rows)[0].select(*ROW_KEY, "label"), n_folds, seed
    )
    n_partitions = _estimate_partition_count(rows)
    row_folds = assignments.select(*SORT_KEY, "fold").repartition(
        n_partitions, "row_no"
    )
    return store_examples(
        features, _join_by_row(rows, row_folds, n_partitions), ["fold"], path
    )


def describe_vectors(examples: DataFrame) -> DataFrame:
    """Return each example's vector size, number of nonzero features and sum of values."""
    vector = F.unwrap_udt("features")
    return examples.select(
        *ROW_KEY,
        "label",
        vector["size"].alias("width"),
        F.size(vector["indices"]).alias("n_nonzero"),
        F.aggregate(vector["values"], F.lit(0.0), add).alias("value_sum"),
    )


def _resolve_non_broadcast_cells(
    features: FeatureMap, rows: DataFrame
) -> tuple[DataFrame, list[str | Column], dict[int, Block]]:
    """Return the rows, cell arrays for numeric and large blocks, and blocks left to broadcast."""
    layout = features.layout
    blocks = dict(enumerate(build_blocks(layout.spec)))
    rows = layout.with_make_bucket(rows)
    numeric_cols = {
        block_no: block.name
        for block_no, block in blocks.items()
        if block.kind == "numeric"
    }
    lookup_blocks = [block_no for block_no in blocks if block_no not in numeric_cols]
    broadcast_blocks = select_broadcastable_partitions(
        features.entries, "block_no", lookup_blocks
    )

    cell_arrays = [
        _numeric_cells(layout.offsets, block_no, name)
        for block_no, name in numeric_cols.items()
    ]
    if large_blocks := set(lookup_blocks) - set(broadcast_blocks):
        rows = _with_regrouped_cells(rows, features, large_blocks)
        cell_arrays.append("regrouped_cells")
    empty_cells = F.array_repeat(_cell(F.lit(0), F.lit(0.0)), 0)
    return (
        rows,
        cell_arrays or [empty_cells],
        {block_no: blocks[block_no] for block_no in broadcast_blocks},
    )


def _key_columns(rows: DataFrame, block: Block) -> dict[str, Column]:
    """Return a block's lookup key columns: distinct tokens for tags, string values otherwise."""
    if block.kind == "tag":
        return {f"{block.name}_tokens": F.array_distinct(tokens(block.name))}
    return {f"{column}_text": category_value(rows, column) for column in block.keys}


def _build_row_cells(
    features: FeatureMap, rows: DataFrame, carry: Collection[str]
) -> DataFrame:
    """Return each row's keys, label, ``carry`` columns and ``cells`` sorted by feature index."""
    rows, cell_arrays, broadcast_blocks = _resolve_non_broadcast_cells(features, rows)
    for block_no, block in broadcast_blocks.items():
        if block.kind == "tag":
            rows = _with_tag_cells(rows, features, block_no, block.name)
            cell_arrays.append("tag_cells")
    block_keys = {
        block_no: block.keys
        for block_no, block in broadcast_blocks.items()
        if block.keys
    }
    rows, cell_cols = _with_block_cells(rows, features.entries, block_keys)
    cells = F.sort_array(_concat_arrays([*cell_cols, *cell_arrays]))
    return rows.select(*_BASE_COLUMNS, *carry, cells.alias("cells"))


def _concat_arrays(arrays: Collection[str | Column]) -> Column:
    return F.flatten(F.array_compact(F.array(*arrays)))


def _cell(index: Column, value: Column) -> Column:
    return F.struct(
        index.cast("bigint").alias("feature_idx"), value.alias("feature_value")
    )


def _collect_entry_cells() -> Column:
    return F.collect_list(_cell(F.col("feature_idx"), F.col("weight")))


def _numeric_cells(offsets: list[int], block_no: int, column: str) -> Column:
    """Return a one-cell array for a numeric feature, or null if it is 0 or was not selected."""
    start, stop, value = *offsets[block_no : block_no + 2], F.col(column).cast("double")
    return F.when(
        (value != 0) & F.lit(start < stop), F.array(_cell(F.lit(start), value))
    )


def _with_regrouped_cells(
    rows: DataFrame, features: FeatureMap, block_nos: set[int]
) -> DataFrame:
    """Add ``regrouped_cells`` for the blocks that are too large to broadcast.

    Cells compress so well that sizing partitions by shuffle bytes gives each task too many to sort.
    """
    n_partitions = _estimate_partition_count(rows)
    keys = build_row_keys(
        rows, build_blocks(features.layout.spec), SORT_KEY, only=block_nos
    )
    entries = features.entries.where(F.col("block_no").isin(*block_nos))
    # Aggregating before the shuffle would sort all cells of an input split in one task.
    matches = lookup_join(keys, entries, ENTRY_KEY).repartition(n_partitions, "row_no")
    cells = matches.groupBy(*SORT_KEY).agg(
        _collect_entry_cells().alias("regrouped_cells")
    )
    return _join_by_row(rows, cells, n_partitions)


def _estimate_partition_count(rows: DataFrame) -> int:
    """Return a partition count that bounds the rows sorted per task, regardless of input size."""
    min_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return max(min_partitions, rows.count() // _REGROUPED_ROWS_PER_TASK + 1)


def _join_by_row(rows: DataFrame, right_df: DataFrame, n_partitions: int) -> DataFrame:
    """Left join ``right_df``, which is already partitioned by ``row_no`` into ``n_partitions``."""
    right_df = right_df.withColumnsRenamed({"row_no": "of_row", "log_name": "of_log"})
    # Use between() because an equality on log_name would make Spark reshuffle both sides.
    same_log = F.col("log_name").between(F.col("of_log"), F.col("of_log"))
    join_condition = (F.col("row_no") == F.col("of_row")) & same_log
    joined = rows.repartition(n_partitions, "row_no").join(
        right_df.hint("merge"), join_condition, "left"
    )
    return joined.drop("of_row", "of_log")


def _with_tag_cells(
    rows: DataFrame, features: FeatureMap, block_no: int, column: str
) -> DataFrame:
    """Add ``tag_cells`` using a vocabulary that is small enough to broadcast."""
    entries = features.entries.frame.where(F.col("block_no") == block_no)
    token_by_index = dict(sorted(entries.select("feature_idx", "key").collect()))
    vocabulary = list(token_by_index.values())
    # MLlib rejects an empty vocabulary. "" is a safe placeholder because tokens are never empty.
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary or [""], "tag_tokens", "tag_counts"
    )
    vectorized = vectorizer.transform(
        rows.withColumn("tag_tokens", F.ifnull(tokens(column), F.array()))
    )
    feature_indices = literal_array(token_by_index, "bigint")
    vocab_indices = F.unwrap_udt("tag_counts")["indices"]
    cells = F.transform(vocab_indices, lambda i: _cell(feature_indices[i], F.lit(1.0)))
    return vectorized.withColumn("tag_cells", cells).drop("tag_tokens", "tag_counts")


def _with_block_cells(
    rows: DataFrame, entries: SizedTable, block_keys: Mapping[int, tuple[str, ...]]
) -> tuple[DataFrame, list[str]]:
    """Broadcast join each block's cells, returning the rows and the names of the added columns.

    The join key is hashed because a broadcast table with string keys allocates a full memory page
    regardless of its size. The original strings are also compared to guard against hash collisions.
    """

    def serialize_key(
        block_no: Column, key: Column, sub_key: Column = F.lit("")
    ) -> Column:
        return F.concat_ws("=", block_no, F.length(key), key, sub_key)

    tables = {}
    for group in plan_broadcast_groups(entries, "block_no", list(block_keys)):
        # Compute the hash as an aggregate to prevent a runtime filter, which would scan the rows.
        table = (
            entries.frame.where(F.col("block_no").isin(group))
            .withColumn("known", serialize_key(*map(F.col, ENTRY_KEY)))
            .groupBy("known")
            .agg(F.min(F.xxhash64("known")), _collect_entry_cells())
        )
        tables |= dict.fromkeys(group, table)
    join_keys = {
        block_no: serialize_key(
            F.lit(block_no), *(category_value(rows, column) for column in columns)
        )
        for block_no, columns in block_keys.items()
    }

    cell_cols = []
    for batch in batched(block_keys, _JOINS_PER_RUN):
        rows = rows.withColumns(
            {f"key_{block_no}": join_keys[block_no] for block_no in batch}
        )
        rows = rows.withColumns(
            {f"entry_{block_no}": F.xxhash64(f"key_{block_no}") for block_no in batch}
        )
        for block_no in batch:
            table = tables[block_no].toDF(
                f"known_{block_no}", f"hash_{block_no}", f"cells_{block_no}"
            )
            # Use between() because an equality would make the string part of the join key.
            same_key = F.col(f"key_{block_no}").between(
                F.col(f"known_{block_no}"), F.col(f"known_{block_no}")
            )
            same_hash = F.col(f"entry_{block_no}") == F.col(f"hash_{block_no}")
            rows = rows.join(F.broadcast(table), same_hash & same_key, "left")
        cell_cols.append(f"cells_from_{batch[0]}")
        temp_cols = (
            f"{prefix}_{block_no}"
            for block_no in batch
            for prefix in ("key", "entry", "hash", "known", "cells")
        )
        rows = rows.withColumn(
            cell_cols[-1], _concat_arrays([f"cells_{block_no}" for block_no in batch])
        ).drop(*temp_cols)
    return rows, cell_cols

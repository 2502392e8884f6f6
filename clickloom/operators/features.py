"""Assemble rate, preference, numeric, categorical and tag features into one sparse matrix.

Every feature type is a lookup from one or two of a row's values to the matrix cells they populate.
A single aggregation of the log by those keys yields the slots (indices within a block), the rates
and the sums for feature selection. The fitted state is one lookup table, ``entries``. Building a
matrix takes a broadcast join for its small blocks and a shuffle join for any remaining blocks.
Matrices stay in long format, one row per nonzero cell, so the schema is independent of the number
of features.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.metrics import pooled_rate
from clickloom.functions.values import is_clicked, is_labelled
from clickloom.operators.blocks import (
    ENTRY_KEY,
    Block,
    build_blocks,
    build_row_keys,
    with_block_dependencies,
)
from clickloom.operators.dictionary import (
    FIRST_SEEN_COLUMNS,
    first_seen_aggregates,
    get_first_seen_makes,
    with_make_bucket,
)
from clickloom.operators.preferences import build_chain_profiles
from clickloom.operators.prepare import ROW_ORDER
from clickloom.operators.rates import compute_context_means, pooled_ctr
from clickloom.plans.lookup import (
    SizedTable,
    join_stats,
    lookup_join,
    materialize_and_measure,
    select_broadcastable_partitions,
)
from clickloom.plans.ranking import IndexedRows, add_row_index
from clickloom.plans.reshape import literal_array, literal_map, create_local_df
from clickloom.plans.scratch import materialize
from clickloom.plans.together import run_concurrently
from clickloom.schema import MISSING, ROW_KEY
from clickloom.settings import MAKE_BUCKET, NUMERICS, FeatureSpec

TOTAL_COLUMNS = ("label", "feature_idx", "feature_value")
CELL_COLUMNS = (*ROW_KEY, *TOTAL_COLUMNS)
ENTRY_SCHEMA = (
    "block_no int, key string, sub_key string, feature_idx bigint, weight double"
)
CATALOG_SCHEMA = "feature_idx bigint, kind string, block_name string, slot_value string"

# These columns hold numbers rather than category codes, so their slots are sorted by value.
_VALUE_ORDERED_COLUMNS = {*NUMERICS, MAKE_BUCKET}


@dataclass(frozen=True)
class FeatureMatrix:
    """A sparse matrix: nonzero ``cells`` by row and ``feature_idx``, and a ``catalog`` of names."""

    cells: DataFrame
    catalog: DataFrame
    width: int

    def label_totals(self) -> FeatureMatrix:
        """Return the matrix without its row keys, which feature scoring does not need."""
        return FeatureMatrix(
            self.cells.select(*TOTAL_COLUMNS), self.catalog, self.width
        )


@dataclass(frozen=True)
class FeatureLayout:
    """The feature index layout. Block ``n`` covers ``range(offsets[n], offsets[n + 1])``."""

    spec: FeatureSpec
    offsets: list[int]
    makes: list[str] | None
    catalog: DataFrame

    @property
    def width(self) -> int:
        return self.offsets[-1]

    def with_make_bucket(self, df: DataFrame) -> DataFrame:
        """Add the make bucket column to cleaned impressions if any feature uses it."""
        return _bucket_makes(df, self.makes)

    def spans(self, sub_spec: FeatureSpec) -> list[range]:
        """Return the feature index ranges of the blocks that are also in ``sub_spec``."""
        selected_blocks = set(build_blocks(sub_spec))
        bounds = zip(build_blocks(self.spec), self.offsets, self.offsets[1:])
        return [
            range(start, stop)
            for block, start, stop in bounds
            if block in selected_blocks
        ]


@dataclass(frozen=True)
class FeatureMap:
    """A fitted feature mapping. Values, pairs and tags unseen during fitting produce no cells."""

    layout: FeatureLayout
    entries: SizedTable

    def transform(self, df: DataFrame, usage: DataFrame | None = None) -> FeatureMatrix:
        """Build the matrix for cleaned impressions; see :func:`lookup_join` for ``usage``."""
        blocks, df = build_blocks(self.layout.spec), self.layout.with_make_bucket(df)

        def join_entries(block_nos: list[int]) -> DataFrame:
            block_filter = F.col("block_no").isin(block_nos)
            keys = build_row_keys(df, blocks, [*ROW_KEY, "label"], only=block_nos)
            block_usage = None if usage is None else usage.where(block_filter)
            return lookup_join(
                keys, self.entries.where(block_filter), ENTRY_KEY, usage=block_usage
            )

        broadcast_blocks = select_broadcastable_partitions(
            self.entries, "block_no", range(len(blocks))
        )
        shuffle_blocks = [i for i in range(len(blocks)) if i not in broadcast_blocks]
        joined = reduce(
            DataFrame.unionByName,
            map(join_entries, filter(None, [broadcast_blocks, shuffle_blocks])),
        )
        cells = joined.withColumn("feature_value", F.col("scale") * F.col("weight"))
        return FeatureMatrix(
            cells.select(*CELL_COLUMNS), self.layout.catalog, self.layout.width
        )

    def only_features(self, indices: Collection[int]) -> FeatureMap:
        """Filter the entries to the given feature indices, keeping the layout unchanged."""
        selected_entries = self.entries.frame.where(
            F.col("feature_idx").isin(list(indices))
        )
        return FeatureMap(self.layout, materialize_and_measure(selected_entries))

    def only_keys_of(self, df: DataFrame) -> FeatureMap:
        """Filter the entries to the keys in these cleaned impressions, keeping the layout."""
        keys = build_row_keys(
            self.layout.with_make_bucket(df), build_blocks(self.layout.spec), []
        )
        distinct_keys = keys.select(*ENTRY_KEY).distinct()
        matched_entries = lookup_join(
            self.entries.frame, distinct_keys, ENTRY_KEY, "left_semi"
        )
        return FeatureMap(self.layout, materialize_and_measure(matched_entries))


@dataclass(frozen=True)
class FeatureFit(FeatureMap):
    """A feature mapping with the rows it was fitted on and their per-key statistics."""

    rows: DataFrame
    key_stats: DataFrame

    def matrix(self) -> FeatureMatrix:
        """Build the feature matrix for the rows used in fitting."""
        return self.transform(self.rows, usage=self.key_stats)

    def label_totals(self) -> FeatureMatrix:
        """Build aggregate cells with the matrix's per-label sums, without rescanning the rows.

        Each key's minimum is included as an unlabelled cell so negative values can be detected.
        """
        clicked_sum = F.col("clicked_sum")
        scales = {
            0: F.col("labelled_sum") - clicked_sum,
            1: clicked_sum,
            MISSING: F.col("lowest"),
        }
        cells = (
            join_stats(self.key_stats, self.entries, ENTRY_KEY)
            .select(
                "feature_idx",
                "weight",
                F.explode(literal_map(scales)).alias("label", "scale"),
            )
            .withColumn("feature_value", F.col("scale") * F.col("weight"))
        )
        return FeatureMatrix(
            cells, self.layout.catalog, self.layout.width
        ).label_totals()

    def labelled_cells(self) -> DataFrame:
        """Count the labelled rows with a nonzero value per ``feature_idx``, as ``n_cells``."""
        joined = join_stats(self.key_stats, self.entries, ENTRY_KEY)
        return joined.groupBy("feature_idx").agg(
            F.sum("labelled_rows").alias("n_cells")
        )


def fit_layout(df: DataFrame, spec: FeatureSpec) -> FeatureLayout:
    """Fit the feature layout on cleaned impressions without computing rates or profiles."""
    makes = _get_makes_if_needed(df, spec)
    first_key_blocks = [
        block._replace(keys=block.keys[:1])
        for block in with_block_dependencies(build_blocks(spec))
    ]
    key_stats = _count_keys(_bucket_makes(df, makes), first_key_blocks)
    return _build_layout(_number_slots(key_stats, spec), spec, makes)


def count_keys_by(df: DataFrame, spec: FeatureSpec, group_col: str) -> DataFrame:
    """Compute per-key statistics of cleaned impressions, grouped by ``group_col``.

    Makes are not bucketed yet, because the buckets depend on which groups are fitted together.
    """
    blocks = [
        block._replace(
            keys=tuple("make" if key == MAKE_BUCKET else key for key in block.keys)
        )
        for block in with_block_dependencies(build_blocks(spec))
    ]
    return _count_keys(df, blocks, [group_col])


def fit_features(
    df: DataFrame, spec: FeatureSpec, counts: DataFrame | None = None
) -> FeatureFit:
    """Fit features on cleaned impressions.

    Rates use only labelled rows. Slots, context groups, profiles and the vocabulary use all
    rows, so the rows to be scored also influence the features.

    Fits on overlapping subsets of a log can share one :func:`count_keys_by` result. Pass the
    ``counts`` for exactly the rows in ``df`` to avoid recounting them; the result is the same.
    """
    blocks = build_blocks(spec)
    makes = _get_makes_if_needed(df, spec)
    bucketed_df = _bucket_makes(df, makes)

    def compute_stats_and_slots() -> tuple[DataFrame, IndexedRows]:
        if counts is None:
            stats = materialize(
                _count_keys(bucketed_df, with_block_dependencies(blocks))
            )
        else:
            stats = materialize(
                _merge_counts(counts, with_block_dependencies(blocks), makes)
            )
        return stats, _number_slots(stats, spec)

    (key_stats, slots), profiles = run_concurrently(
        df.sparkSession,
        [compute_stats_and_slots, lambda: _compute_profile_weights(bucketed_df, spec)],
    )
    layout = _build_layout(slots, spec, makes)

    block_no = F.col("block_no")
    has_own_slots = block_no.isin([i for i, b in enumerate(blocks) if not b.slots_from])
    candidates = key_stats.where(has_own_slots).select(
        *ENTRY_KEY,
        F.col("key").alias("slot_value"),
        F.col("labelled_sum").alias("pair_rows"),
        F.col("clicked_sum").alias("pair_clicks"),
        F.lit(1.0).alias("weight"),
    )
    for profile in profiles:
        candidates = candidates.unionByName(profile, allowMissingColumns=True)

    # In a rate block, each value pair's counts are pooled with the totals of its slot.
    is_rate = block_no.isin(
        [i for i, block in enumerate(blocks) if block.kind == "rate"]
    )
    weight = F.when(is_rate, pooled_rate()).otherwise(F.col("weight")).alias("weight")
    totals = slots.select("block_no", "slot_value", "slot", "src_rows", "src_clicks")
    entries = (
        lookup_join(candidates, totals, ["block_no", "slot_value"])
        .select(*ENTRY_KEY, _feature_idx(layout.offsets), weight)
        .where(F.col("weight") != 0)
    )
    return FeatureFit(layout, materialize_and_measure(entries), df, key_stats)


def assemble_features(matrices: Sequence[FeatureMatrix]) -> FeatureMatrix:
    """Horizontally concatenate feature matrices built from the same rows."""
    offsets = [0, *accumulate(matrix.width for matrix in matrices)]
    cells = _union_with_offsets(
        [matrix.cells for matrix in matrices], feature_idx=offsets
    )
    catalog = _union_with_offsets(
        [matrix.catalog for matrix in matrices], feature_idx=offsets
    )
    return FeatureMatrix(cells, catalog, offsets[-1])


def append_indicators(measures: FeatureMap, indicators: FeatureMap) -> FeatureMap:
    """Combine separately fitted measure and indicator features into a map for the full spec."""
    left, right = measures.layout, indicators.layout
    indicator_settings = {
        "categories": right.spec.categories,
        "min_tag_rows": right.spec.min_tag_rows,
    }
    layout = FeatureLayout(
        replace(left.spec, **indicator_settings),
        left.offsets + [left.width + offset for offset in right.offsets[1:]],
        right.makes if left.makes is None else left.makes,
        _union_with_offsets([left.catalog, right.catalog], feature_idx=[0, left.width]),
    )
    left_entries = measures.entries
    right_entries = indicators.entries
    offsets = {
        "feature_idx": [0, left.width],
        "block_no": [0, len(build_blocks(left.spec))],
    }
    sizes = (
        left_entries.rows + right_entries.rows,
        left_entries.payload_bytes + right_entries.payload_bytes,
    )
    return FeatureMap(
        layout,
        SizedTable(
            _union_with_offsets([left_entries.frame, right_entries.frame], **offsets),
            *sizes,
        ),
    )


def _union_with_offsets(
    dfs: Sequence[DataFrame], **offsets: Sequence[int]
) -> DataFrame:
    """Union DataFrames after adding a per-DataFrame offset to each named index column."""
    shifted_dfs = (
        df.withColumns(
            {
                name: F.col(name) + col_offsets[i]
                for name, col_offsets in offsets.items()
            }
        )
        for i, df in enumerate(dfs)
    )
    return reduce(DataFrame.unionByName, shifted_dfs)


def _get_makes_if_needed(df: DataFrame, spec: FeatureSpec) -> list[str] | None:
    uses_make_bucket = any(
        MAKE_BUCKET in block.keys
        for block in with_block_dependencies(build_blocks(spec))
    )
    return get_first_seen_makes(df) if uses_make_bucket else None


def _bucket_makes(df: DataFrame, makes: list[str] | None) -> DataFrame:
    return df if makes is None else with_make_bucket(df, makes)


def _count_keys(
    df: DataFrame, blocks: Sequence[Block], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate row counts, first occurrence, and ``scale`` sums and minimum for each key."""
    scale = F.col("scale")
    return (
        build_row_keys(df, blocks, ["label", *ROW_ORDER, *group_cols])
        .groupBy(*group_cols, *ENTRY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_labelled()).alias("labelled_rows"),
            *first_seen_aggregates(),
            F.sum(F.when(is_labelled(), scale).otherwise(0.0)).alias("labelled_sum"),
            F.sum(F.when(is_clicked(), scale).otherwise(0.0)).alias("clicked_sum"),
            F.min(scale).alias("lowest"),
        )
    )


def _merge_counts(
    counts: DataFrame, blocks: Sequence[Block], makes: list[str] | None
) -> DataFrame:
    """Merge per-group counts into the equivalent of :func:`_count_keys` over all the groups."""
    for pos, name in enumerate(ENTRY_KEY[1:]):
        if make_block_nos := [
            i for i, b in enumerate(blocks) if MAKE_BUCKET in b.keys[pos : pos + 1]
        ]:
            bucket = F.when(
                F.col("block_no").isin(make_block_nos),
                F.col(MAKE_BUCKET).cast("string"),
            )
            counts = with_make_bucket(counts.withColumn("make", F.col(name)), makes)
            counts = counts.withColumn(name, bucket.otherwise(F.col(name)))
    return (
        counts.withColumnsRenamed(dict(zip(FIRST_SEEN_COLUMNS, ROW_ORDER)))
        .groupBy(*ENTRY_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "labelled_rows")),
            *first_seen_aggregates(),
            *(F.sum(name).alias(name) for name in ("labelled_sum", "clicked_sum")),
            F.min("lowest").alias("lowest"),
        )
    )


def _number_slots(key_stats: DataFrame, spec: FeatureSpec) -> IndexedRows:
    """Index each block's slots: tags alphabetically, numbers by value, others by first occurrence."""
    blocks = build_blocks(spec)
    all_blocks = with_block_dependencies(blocks)

    def build_metadata_row(block_no: int, block: Block) -> tuple:
        source_block = block.slots_from or block
        sort_by_value = any(
            column in _VALUE_ORDERED_COLUMNS for column in source_block.keys[:1]
        )
        return (
            block_no,
            block.kind,
            block.name,
            all_blocks.index(source_block),
            sort_by_value,
        )

    schema = (
        "block_no int, kind string, block_name string, lender int, ascending boolean"
    )
    block_metadata = create_local_df(
        key_stats.sparkSession, starmap(build_metadata_row, enumerate(blocks)), schema
    )
    is_tag = F.col("kind") == "tag"
    is_numeric = F.col("kind") == "numeric"
    # A numeric feature gets a slot even if it is 0 in every row.
    numeric_slots = block_metadata.where(is_numeric).withColumn("slot_value", F.lit(""))
    slots = (
        key_stats.withColumnsRenamed(dict(zip(FIRST_SEEN_COLUMNS, ROW_ORDER)))
        .groupBy(F.col("block_no").alias("lender"), F.col("key").alias("slot_value"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *first_seen_aggregates(),
            F.sum("labelled_sum").alias("src_rows"),
            F.sum("clicked_sum").alias("src_clicks"),
        )
        .join(F.broadcast(block_metadata.where(~is_numeric)), "lender")
        .where(~is_tag | (F.col("n_rows") >= spec.min_tag_rows))
        .unionByName(numeric_slots, allowMissingColumns=True)
    )
    numeric_value = F.when(F.col("ascending"), F.col("slot_value").try_cast("double"))
    sort_keys = [
        F.when(is_tag, F.col("slot_value")),
        numeric_value,
        *FIRST_SEEN_COLUMNS,
    ]
    return add_row_index(slots, sort_keys, "slot", within="block_no")


def _feature_idx(offsets: Sequence[int]) -> Column:
    block_offset = literal_array(offsets, "bigint")[F.col("block_no")]
    return (block_offset + F.col("slot")).alias("feature_idx")


def _build_layout(
    slots: IndexedRows, spec: FeatureSpec, makes: list[str] | None
) -> FeatureLayout:
    offsets = [0, *accumulate(slots.sizes[i] for i in range(len(build_blocks(spec))))]
    slot_value = F.when(F.col("kind") != "numeric", F.col("slot_value")).alias(
        "slot_value"
    )
    catalog = slots.frame.select(
        _feature_idx(offsets), "kind", "block_name", slot_value
    )
    return FeatureLayout(spec, offsets, makes, catalog)


def _compute_profile_weights(df: DataFrame, spec: FeatureSpec) -> list[DataFrame]:
    """Compute the weight per key and slot for the context and preference blocks."""
    blocks, weight_dfs = build_blocks(spec), []

    def add_weights(
        block: Block,
        profile_df: DataFrame,
        key_col: str,
        slot_col: str,
        weight_col: str,
    ) -> None:
        projected = profile_df.select(
            F.lit(blocks.index(block)), key_col, F.lit(""), slot_col, weight_col
        )
        weight_dfs.append(projected.toDF(*ENTRY_KEY, "slot_value", "weight"))

    if pairs := [pair for pair in spec.rate_pairs if pair.contexts]:
        means = compute_context_means(df, pairs, pooled_ctr(df, pairs)).frame
        for pair_no, pair in enumerate(pairs):
            for column in pair.contexts:
                block_means = means.where(
                    (F.col("pair_no") == pair_no) & (F.col("context_column") == column)
                )
                add_weights(
                    Block.context(pair, column),
                    block_means,
                    "context_value",
                    "src_value",
                    "mean_rate",
                )
    for prefix, profile in build_chain_profiles(df, spec.preferences).items():
        add_weights(
            Block.preference(prefix), profile.frame, "key_value", "prop_value", "share"
        )
    return weight_dfs

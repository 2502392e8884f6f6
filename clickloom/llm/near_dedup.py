"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Identical texts are first deduplicated into one node. Nodes whose signatures match in a band share
a bucket and become candidates. The pairs in a bucket are never materialized:

1. Verify each member against the bucket's pivot (its most central member) and merge the edges into
   connected components. This resolves a cluster of near duplicates of any size in linear time.
2. In buckets that still span several components, use shingle counts to prune texts that overlap
   too little with any other component. This removes texts that only share a quoted passage.
3. Compare the remaining texts outside a bucket's largest component with all of its members, in
   bounded-size tiles that return only new edges. No edge between candidates is lost to a size cap.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.batches import map_texts
from clickloom.llm.components import connected_components
from clickloom.llm.documents import (
    pack_distinct_rows,
    row_key,
    text_key,
    unpack_rows,
    text_or_empty,
)
from clickloom.llm.probminhash import (
    compute_band_keys,
    could_match,
    build_shingle_bags,
    find_spanning_edges,
)
from clickloom.plans.lookup import SizedTable, lookup_join
from clickloom.plans.scratch import materialize, materialize_to_parquet

# Fixed overhead added to a text's length to get its load. Limits the short texts per tile.
_BASE_LOAD = 2048


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    LSH misses a pair with similarity ``s`` with probability ``(1 - s^band_rows)^bands``: by
    default 0.00005 at 0.8, and 2e-10 at 0.9. ``tile_chars`` is the expected size of each side of a
    tile, and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    tile_chars: int = 2**18


def find_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``text_key`` for every row.

    A class is a connected component of pairs whose probability Jaccard similarity over lowercased
    word shingles meets the threshold. Its id is its smallest ``doc_id``, and that document is kept;
    ties are broken by text hash. A text shorter than the shingle size counts as a single shingle.
    Texts without words, such as empty ones, match only when identical. Duplicate rows are counted
    individually and all get the same result.
    """
    text = text_or_empty()
    keyed_docs = docs.select("doc_id", text.alias("text"), text_key().alias("text_key"))
    hashed_docs = materialize_to_parquet(
        map_texts(
            keyed_docs.withColumn(
                "load", F.octet_length("text").cast("bigint") + _BASE_LOAD
            ),
            lambda texts: [_compute_lsh_buckets(texts, settings)],
            "buckets array<bigint>",
            ["doc_id", "text_key", "load"],
        )
    )
    nodes = materialize_to_parquet(
        hashed_docs.groupBy("text_key", "load", "buckets")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _find_shared_buckets(nodes)
    candidate_ids = members.select("node").distinct()
    candidates = lookup_join(nodes.select("text_key", "node"), candidate_ids, ["node"])
    candidate_docs = lookup_join(keyed_docs, candidates, ["text_key"], usage=nodes)
    texts = materialize_to_parquet(candidate_docs.select("node", "text").distinct())

    pivot_edges = _verify_candidates(
        _group_candidates_by_pivot(members), texts, settings
    )
    components = connected_components(pivot_edges)
    unresolved = materialize(_group_unresolved_buckets(members, components))
    if not unresolved.isEmpty():
        new_edges = _verify_candidates(
            _prune_candidates(unresolved, texts, settings), texts, settings
        )
        components = connected_components(new_edges.union(components.frame))
    return _assign_classes(hashed_docs, nodes, components)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return exactly one row per near-duplicate class, preserving all columns."""
    representatives = find_near_duplicates(docs, settings).where("kept")
    keys = representatives.select(
        row_key(F.col("text_key"), "doc_id").alias("row_key")
    ).distinct()
    return unpack_rows(
        pack_distinct_rows(docs, "doc_id").join(keys, "row_key", "left_semi")
    )


def _compute_lsh_buckets(
    texts: list[str], settings: NearDuplicateSettings
) -> list[np.ndarray]:
    bags = build_shingle_bags(texts, settings.shingle_words)
    return compute_band_keys(bags, settings.bands, settings.band_rows)


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, load, pivot)`` for buckets with more than one member.

    The pivot is the member with the largest total bucket size, e.g. an original among its variants.
    """
    banded = nodes.select("node", "load", F.explode("buckets").alias("bucket"))
    shared_buckets = banded.groupBy("bucket").count().where(F.col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        lookup_join(banded, shared_buckets, ["bucket"]).withColumn(
            "centrality", centrality
        )
    )
    pivot = F.max_by("node", F.struct("centrality", "node")).alias("pivot")
    return lookup_join(members, members.groupBy("bucket").agg(pivot), ["bucket"])


def _group_candidates_by_pivot(members: DataFrame) -> DataFrame:
    """Build one comparison group (``arena``) per pivot from the distinct members of its buckets."""
    return members.select(
        F.col("pivot").alias("arena"),
        "node",
        "load",
        F.col("node").alias("component"),
        (F.col("node") == F.col("pivot")).alias("probes"),
    ).distinct()


def _with_component(nodes: DataFrame, components: SizedTable) -> DataFrame:
    joined = lookup_join(nodes, components, ["node"], "left")
    return joined.withColumn("component", F.coalesce("root", "node"))


def _group_unresolved_buckets(members: DataFrame, components: SizedTable) -> DataFrame:
    """Build comparison groups for buckets whose non-pivot members still span several components.

    Buckets share a group (``arena``) if they have the same members, or the same dominant component
    and pivot. This avoids shuffling a cluster of duplicates once per band.
    """
    non_pivots = _with_component(
        members.where(F.col("node") != F.col("pivot")), components
    )
    is_dominated = 2 * F.max("load") > F.sum("load")
    largest = F.max_by("component", F.struct("load", "component"))
    group_id = F.when(is_dominated, F.xxhash64(largest, "pivot")).otherwise(
        F.bit_xor("membership")
    )
    unresolved_buckets = (
        non_pivots.groupBy("bucket", "pivot", "component")
        .agg(
            F.sum("load").alias("load"),
            F.bit_xor(F.xxhash64("node")).alias("membership"),
        )
        .groupBy("bucket", "pivot")
        .agg(
            group_id.alias("arena"),
            largest.alias("largest"),
            F.count("*").alias("n_components"),
        )
        .where(F.col("n_components") > 1)
        .select("bucket", "arena", "largest")
    )
    is_probe = (F.col("component") != F.col("largest")).alias("probes")
    candidates = lookup_join(non_pivots, unresolved_buckets, ["bucket"])
    return candidates.select("arena", "node", "load", "component", is_probe).distinct()


def _prune_candidates(
    candidates: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Keep candidates that could still match a text from another component in their group.

    A text's overlap (``reach``) is the fraction of its shingle weight shared with other components.
    """

    def shingle_batch(batch: list[str]) -> list[list[np.ndarray]]:
        bags = build_shingle_bags(batch, settings.shingle_words)
        return [
            [bag.shingles.view(np.int64) for bag in bags],
            [bag.weights for bag in bags],
        ]

    node_texts = lookup_join(
        texts, candidates.select("node", "component").distinct(), ["node"]
    )
    shingle_schema = "shingle array<bigint>, weight array<bigint>"
    shingles = materialize_to_parquet(
        map_texts(node_texts, shingle_batch, shingle_schema, ["node", "component"])
    ).select("node", "component", F.inline(F.arrays_zip("shingle", "weight")))
    is_shared = (F.min("component") < F.max("component")).alias("bridges")
    overlap = F.sum(F.when(F.col("bridges"), F.col("weight"))) / F.sum("weight")
    node_overlaps = (
        lookup_join(
            shingles,
            shingles.groupBy("shingle").agg(is_shared).where("bridges"),
            ["shingle"],
            "left",
        )
        .groupBy("node")
        .agg(overlap.alias("reach"))
    )
    with_overlap = lookup_join(candidates, node_overlaps, ["node"])
    max_overlaps = with_overlap.groupBy("arena").agg(F.max("reach").alias("best_reach"))
    is_possible_match = could_match(
        F.col("reach"), F.col("best_reach"), settings.threshold
    )
    return lookup_join(with_overlap, max_overlaps, ["arena"]).where(is_possible_match)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compare each probe with its group (``arena``) and return the edges between components."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        decoded = (raw.decode(errors="replace") for raw in tile["text"].to_pylist())
        bags = [
            build_shingle_bags([text], settings.shingle_words)[0] for text in decoded
        ]
        components = tile["component"].to_numpy()
        is_probe = tile["probes"].to_numpy()
        edges = list(
            find_spanning_edges(bags, components, is_probe, settings.threshold)
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["first", "second"]
        )

    tiles = _assign_tiles(materialize(candidates), settings.tile_chars).join(
        texts, "node"
    )
    exploded = tiles.select(
        F.inline("tiles"), "component", F.col("text").cast("binary")
    )
    return materialize(
        exploded.groupBy("tile").applyInArrow(
            find_tile_edges, "first bigint, second bigint"
        )
    )


def _assign_tiles(candidates: DataFrame, tile_chars: int) -> DataFrame:
    """Assign candidates to ``tiles`` in a per-group grid: probes (rows) by members (columns)."""

    def count_splits(load: Column) -> Column:
        return F.ceil(F.sum(load) / tile_chars)

    grids = candidates.groupBy("arena").agg(
        count_splits(F.when(F.col("probes"), F.col("load"))).alias("height"),
        count_splits(F.col("load")).alias("width"),
    )
    node_row = F.when(F.col("probes"), F.pmod(F.xxhash64("node"), "height")).otherwise(
        -1
    )
    node_column = F.pmod(F.xxhash64("node"), "width")

    def build_tile(row: Column, column: Column) -> Column:
        key = F.xxhash64("arena", row, column)
        return F.struct(key.alias("tile"), (row == node_row).alias("probes"))

    column_tiles = F.transform(
        F.sequence(F.lit(0), F.col("height") - 1), lambda i: build_tile(i, node_column)
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1), lambda i: build_tile(node_row, i)
    )
    tiles = F.when(F.col("probes"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return lookup_join(candidates, grids, ["arena"]).select(
        "node", "component", tiles.alias("tiles")
    )


def _assign_classes(
    docs: DataFrame, nodes: DataFrame, components: SizedTable
) -> DataFrame:
    """Label each class with its smallest ``doc_id``. Only multi-row classes need a lookup."""
    labeled = _with_component(
        nodes.select("node", "text_key", "first_id", "n_rows"), components
    )
    representative = F.min(F.struct(F.isnull("first_id"), "first_id", "text_key"))
    classes = (
        labeled.groupBy("component")
        .agg(representative.alias("first"), F.sum("n_rows").alias("class_size"))
        .where(F.col("class_size") > 1)
    )
    class_lookup = lookup_join(labeled, classes, ["component"]).select(
        "text_key",
        F.col("first.first_id").alias("class_id"),
        "class_size",
        (F.col("first.text_key") == F.col("text_key")).alias("is_first_text"),
    )
    is_singleton = F.isnull("class_size")
    is_representative = F.col("is_first_text") & F.col("doc_id").eqNullSafe(
        F.col("class_id")
    )
    return lookup_join(
        docs.select("doc_id", "text_key"), class_lookup, ["text_key"], "left", nodes
    ).select(
        "doc_id",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("class_id"))
        .alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (is_singleton | is_representative).alias("kept"),
        "text_key",
    )

"""Boilerplate line removal using template mining, as in log parsing (He et al., 2017).

Each line is routed through a fixed-depth parse tree, first by token count and then by each leading
token. Within a leaf, tokens that are rare at their position are variable fields, as are numbers and
addresses. Masking them gives the line's template, such as
``Posted by <*> in the garden forum on <*>``. Lines whose template recurs across documents are
dropped. A passage (a line too long to repeat by chance) needs no template: it is deduplicated as
soon as it appears verbatim in a second text.

The tree is a grouping key rather than an in-memory structure, so the result is independent of line
order. A prefilter on hashes of each line's parts excludes most prose before tokens are counted.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.components import connected_components
from clickloom.llm.documents import text_key, unpack_rows, text_or_empty
from clickloom.llm.near_dedup import NearDuplicateSettings
from clickloom.llm.shingle_similarity import compute_pair_similarities
from clickloom.plans.lookup import lookup_join, materialize_and_measure
from clickloom.plans.scratch import materialize, materialize_to_parquet

WILDCARD = "<*>"

# A digit, or part of an email address or URL, marks a token as variable regardless of frequency.
_VARIABLE_PATTERN = r"[0-9@]|://"

# A word starts with a letter. In scripts without spaces, three characters count as one word.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
_WORD_PATTERN = rf"[{_UNSPACED_SCRIPTS}]{{1,3}}|\p{{L}}[^\s{_UNSPACED_SCRIPTS}]*"


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings for template mining.

    The first ``depth`` tokens select the leaf. When variable fields are inferred from counts, at
    least a ``similarity`` fraction of a line's tokens, and at least ``min_fixed`` tokens, stay
    fixed. Without that limit, short sentences would share templates by chance. A passage is a line
    of at least ``passage_words`` words.
    """

    depth: int = 2
    min_fixed: int = 4
    similarity: float = 0.5
    passage_words: int = 8

    def leaf(self, tokens: Column) -> Column:
        """Return a hash of the line's path through the tree."""
        return F.xxhash64(F.size(tokens), F.slice(tokens, 1, self.depth))

    def n_fields(self, tokens: Column) -> Column:
        """Return the maximum number of the line's tokens that may become variable fields."""
        min_matching = F.ceil(F.size(tokens) * self.similarity).cast("int")
        return F.greatest(
            F.size(tokens) - F.greatest(min_matching, F.lit(self.min_fixed)), F.lit(0)
        )

    def passage(self, line: Column) -> Column:
        """Return the line with normalised whitespace, or null if it is too short for a passage."""
        is_passage = line.rlike(
            rf"^(?>\P{{L}}*+(?:{_WORD_PATTERN})){{{self.passage_words}}}"
        )
        return F.when(is_passage, F.trim(F.regexp_replace(line, r"\s+", " ")))


class _ParsedLines(NamedTuple):
    """Each text's candidate ``lines``, their ``templates``, ``passages`` and lookup ``usage``."""

    lines: DataFrame
    templates: DataFrame
    passages: DataFrame
    usage: DataFrame


def drop_recurring_lines(
    docs: DataFrame,
    min_texts: int = 5,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
    near_copies: NearDuplicateSettings | None = None,
) -> DataFrame:
    """Remove recurring lines from each row's ``text`` and count them in ``n_dropped``.

    A template recurs if it appears in at least ``min_texts`` distinct texts. Exact duplicates,
    including duplicate rows, therefore count once and are edited identically. With ``keep_first``,
    the text with the smallest id (including ties) keeps the template's lines, so a passage shared
    by many near duplicates is not removed from the corpus entirely.

    A passage recurs if it appears verbatim in two distinct texts. That alone does not make it
    boilerplate, so the first text keeps it even without ``keep_first``, unless its template recurs.
    If near duplicates are dropped afterwards, pass those settings as ``near_copies``. Texts that
    meet the similarity threshold and share a passage found in fewer than ``min_texts`` texts are
    then clustered. For passage deduplication, each cluster is represented by its first text, so its
    members remain near duplicates.

    Lines are split on line feeds. Blank lines are always kept, and null or empty texts are
    unchanged. A document whose lines are all removed is returned with an empty text.
    """
    lines, _, passages, usage = _parse_lines(docs, min_texts, tree)
    clusters = None
    if near_copies is not None:
        edges = _filter_near_duplicates(
            docs, _find_candidate_pairs(passages, min_texts), usage, near_copies
        )
        clusters = _cluster_texts(edges, passages)
    boilerplate = lookup_join(
        lines, _count_recurring(lines, min_texts), ["template_key"]
    )
    if keep_first:
        boilerplate = boilerplate.where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    lines_to_drop = (
        boilerplate.select("text_key", F.explode("line_nos").alias("line_no"))
        .unionByName(_find_duplicate_passages(passages, clusters))
        .groupBy("text_key")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    packed_rows = docs.select(text_key().alias("text_key"), F.struct("*").alias("row"))

    is_edited = F.col("dropped").isNotNull()
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_line_nos, lambda i: F.col("lines")[i]), "\n"
    )
    return unpack_rows(
        lookup_join(packed_rows, lines_to_drop, ["text_key"], "left", usage).withColumn(
            "lines", F.when(is_edited, F.split("row.text", "\n"))
        ),
        text=F.when(is_edited, cleaned_text).otherwise(F.col("row.text")),
        n_dropped=F.when(is_edited, F.size("dropped")).otherwise(0),
    )


def find_recurring_templates(
    docs: DataFrame, min_texts: int = 5, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each ``template`` that would be dropped, with its ``n_texts`` and ``first_id``.

    A recurring passage not covered by any such template is returned as its own template.
    """
    lines, templates, passages, _ = _parse_lines(docs, min_texts, tree)
    recurring_counts = materialize_and_measure(_count_recurring(lines, min_texts))
    template_texts = templates.select("template_key", "template").distinct()
    recurring_templates = template_texts.join(
        recurring_counts.frame, "template_key"
    ).drop("template_key")

    covered_lines = lookup_join(lines, recurring_counts, ["template_key"], "left_semi")
    covered_lines = covered_lines.select(
        "text_key", F.explode("line_nos").alias("line_no")
    )
    uncovered_passages = lookup_join(
        passages, covered_lines, ["text_key", "line_no"], "left_anti"
    )
    passage_texts = (
        docs.select(F.explode(F.split(text_or_empty(), "\n")).alias("line"))
        .select(tree.passage(F.col("line")).alias("template"))
        .withColumn("passage_key", text_key("template"))
    )
    recurring_passages = lookup_join(
        passage_texts,
        _count_recurring(uncovered_passages, 2, "passage_key"),
        ["passage_key"],
    )
    return recurring_templates.unionByName(
        recurring_passages.drop("passage_key").distinct()
    )


def _count_recurring(
    lines: DataFrame, min_texts: int, key: str = "template_key"
) -> DataFrame:
    return (
        lines.groupBy(key)
        .agg(
            F.count_distinct("text_key").alias("n_texts"),
            F.min("doc_id").alias("first_id"),
        )
        .where(F.col("n_texts") >= min_texts)
    )


def _find_candidate_pairs(passages: DataFrame, min_texts: int) -> DataFrame:
    """Return pairs of texts that share a rare passage. Frequent ones are dropped by template."""
    rare_passages = _count_recurring(passages, 2, "passage_key").where(
        F.col("n_texts") < min_texts
    )
    return materialize(
        lookup_join(
            passages, rare_passages.select("passage_key"), ["passage_key"], "left_semi"
        )
        .groupBy("passage_key")
        .agg(F.collect_set("text_key").alias("holders"))
        .select("holders", F.explode("holders").alias("first"))
        .select("first", F.explode("holders").alias("second"))
        .where(F.col("first") < F.col("second"))
        .distinct()
    )


def _filter_near_duplicates(
    docs: DataFrame, pairs: DataFrame, usage: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the candidate pairs that meet the near-duplicate similarity threshold."""
    candidate_keys = pairs.select(
        F.explode(F.array("first", "second")).alias("text_key")
    ).distinct()
    keyed_docs = docs.select(
        text_key().alias("text_key"), text_or_empty().alias("text")
    )
    texts = lookup_join(
        keyed_docs, candidate_keys, ["text_key"], "left_semi", usage
    ).dropDuplicates(["text_key"])
    scored_pairs = compute_pair_similarities(texts, pairs, settings.shingle_words)
    return materialize(
        scored_pairs.where(F.col("similarity") >= settings.threshold).drop("similarity")
    )


def _cluster_texts(edges: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each connected ``text_key`` with its cluster's ``class_id`` and ``is_first`` flag."""
    roots = connected_components(edges).frame
    members = roots.select(
        "root", F.explode(F.array("node", "root")).alias("text_key")
    ).distinct()
    member_ids = materialize(
        lookup_join(passages, members, ["text_key"])
        .groupBy("root", "text_key")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias(
        "first"
    )
    return lookup_join(
        member_ids, member_ids.groupBy("root").agg(representative), ["root"]
    ).select(
        "text_key",
        F.col("first.doc_id").alias("class_id"),
        (F.col("first.text_key") == F.col("text_key")).alias("is_first"),
    )


def _find_duplicate_passages(
    passages: DataFrame, clusters: DataFrame | None
) -> DataFrame:
    """Return ``text_key`` and ``line_no`` of passages also found in a text with a smaller id."""
    representative_passages = passages
    if clusters is not None:
        clustered_passages = lookup_join(passages, clusters, ["text_key"], "left")
        passages = clustered_passages.withColumn(
            "doc_id", F.coalesce("class_id", "doc_id")
        )
        representative_passages = passages.where(F.coalesce("is_first", F.lit(True)))
    first_ids = _count_recurring(representative_passages, 2, "passage_key").select(
        "passage_key", "first_id"
    )
    return (
        lookup_join(passages, first_ids, ["passage_key"])
        .groupBy("text_key", "line_no", "first_id")
        .agg(F.min("doc_id").alias("doc_id"))
        .where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("text_key", "line_no")
    )


def _parse_lines(docs: DataFrame, min_texts: int, tree: TemplateTree) -> _ParsedLines:
    """Select the lines with a recurring probe hash and assign each its ``template_key``."""
    texts = docs.select(
        "doc_id", text_key().alias("text_key"), text_or_empty().alias("text")
    )
    probes = materialize_to_parquet(_build_line_probes(texts, tree))
    # Every row's first line is stored, so counting them finds skewed keys without another scan.
    first_lines = probes.where(F.col("line_no") == 0)
    usage = first_lines.groupBy("text_key").agg(F.count("*").alias("n_rows"))
    masked_line = F.array_join(_tokens(F.col("lines")[F.col("line_no")]), " ")
    lines = materialize_to_parquet(
        lookup_join(
            texts, _find_candidate_lines(probes, min_texts), ["text_key"], usage=usage
        )
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("line_no", F.explode("line_nos"))
        .groupBy("text_key", masked_line.alias("line"))
        .agg(
            F.collect_set("line_no").alias("line_nos"), F.min("doc_id").alias("doc_id")
        )
        .withColumn("line_key", text_key("line"))
    )
    templates = materialize(_extract_templates(lines, tree))
    keyed_lines = lookup_join(
        lines, templates.select("line_key", "template_key"), ["line_key"]
    )
    passages = probes.select("doc_id", "text_key", "line_no", "passage_key")
    return _ParsedLines(
        keyed_lines, templates, passages.where(F.col("passage_key").isNotNull()), usage
    )


def _tokens(line: Column) -> Column:
    """Tokenise a line, masking variable tokens unless no letters would remain.

    The exception keeps rows of numbers from being treated as boilerplate.
    """
    masked = F.regexp_replace(
        line, rf"(?<!\S)(?=\S*?(?:{_VARIABLE_PATTERN}))\S+", WILDCARD
    )
    normalised = F.when(
        line.rlike(_VARIABLE_PATTERN) & masked.rlike(r"\p{L}"), masked
    ).otherwise(line)
    return F.regexp_extract_all(normalised, F.lit(r"\S+"), 0)


def _build_line_probes(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each line's ``leaf``, hashed ``parts`` and, for passages, ``passage_key``.

    A line with up to n variable fields is split into n + 1 parts. At least one part then has no
    fields, and recurs verbatim in its leaf at least as often as the template does. A blank line is
    included only if it is the text's first line, and has a null leaf.
    """
    tokens = F.col("tokens")
    n_parts = tree.n_fields(tokens) + 1
    tail_length = F.greatest(F.size(tokens) - tree.depth, F.lit(0)).cast("bigint")

    def hash_part(part_no: Column) -> Column:
        start, end = (
            (tail_length * i / F.col("n_parts")).cast("int")
            for i in (part_no, part_no + 1)
        )
        return F.hash(F.slice(tokens, tree.depth + start + 1, end - start))

    return (
        texts.select("*", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where((F.col("line_no") == 0) | F.col("line").rlike(r"\S"))
        .withColumns(
            {"tokens": _tokens(F.col("line")), "passage": tree.passage(F.col("line"))}
        )
        .withColumn("n_parts", n_parts)
        .select(
            "doc_id",
            "text_key",
            "line_no",
            F.when(F.size(tokens) > 0, tree.leaf(tokens)).alias("leaf"),
            F.transform(F.sequence(F.lit(0), F.col("n_parts") - 1), hash_part).alias(
                "parts"
            ),
            F.when(F.col("passage").isNotNull(), text_key("passage")).alias(
                "passage_key"
            ),
        )
    )


def _find_candidate_lines(probes: DataFrame, min_texts: int) -> DataFrame:
    """Return the ``line_nos`` per ``text_key`` that could match a recurring template."""
    # Filter out rare leaves first to avoid counting the many parts of their lines.
    parts = (
        _filter_frequent_keys(
            probes.where(F.col("leaf").isNotNull()), "leaf", min_texts
        )
        .select(
            "text_key",
            "line_no",
            "leaf",
            F.posexplode("parts").alias("part_no", "part"),
        )
        .select(
            "text_key", "line_no", F.xxhash64("leaf", "part_no", "part").alias("probe")
        )
    )
    frequent_parts = _filter_frequent_keys(parts, "probe", min_texts)
    return frequent_parts.groupBy("text_key").agg(
        F.collect_set("line_no").alias("line_nos")
    )


def _filter_frequent_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame:
    key_counts = df.groupBy(key).agg(F.count("*").alias("n_rows"))
    frequent_keys = materialize_and_measure(
        key_counts.where(F.col("n_rows") >= min_rows)
    )
    return lookup_join(
        df, frequent_keys.select(key), [key], "left_semi", frequent_keys.frame
    )


def _extract_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the ``template`` and ``template_key`` for each ``line_key``.

    A token's support is the number of lines in its leaf with that token at the same position. A
    token becomes a wildcard if its support is at most half that of the rarest token that must
    remain fixed.
    """
    tokens = F.col("tokens")
    distinct_lines = materialize(
        lines.groupBy("line_key", "line").agg(F.count("*").alias("n_lines"))
    )
    distinct_lines = distinct_lines.withColumn("tokens", F.split("line", " "))
    node = F.xxhash64("leaf", "position", "token").alias("node")
    line_tokens = (
        distinct_lines.withColumn("leaf", tree.leaf(tokens))
        .select(
            "line_key",
            "leaf",
            "n_lines",
            F.posexplode(tokens).alias("position", "token"),
        )
        .select("line_key", "n_lines", "position", node)
    )
    token_counts = line_tokens.groupBy("node").agg(F.sum("n_lines").alias("support"))
    ordered_supports = F.sort_array(F.collect_list(F.struct("position", "support")))[
        "support"
    ]
    line_supports = (
        lookup_join(line_tokens, token_counts, ["node"])
        .groupBy("line_key")
        .agg(ordered_supports.alias("supports"))
    )

    def mask_rare_token(token: Column, support: Column) -> Column:
        return F.when(2 * support <= F.col("fixed_support"), WILDCARD).otherwise(token)

    # Exploding a single-element array stops the optimiser from repeating the sort for every token.
    min_fixed_support = F.slice(F.array_sort("supports"), tree.n_fields(tokens) + 1, 1)
    template = F.array_join(F.zip_with(tokens, "supports", mask_rare_token), " ")
    return (
        distinct_lines.join(line_supports, "line_key")
        .withColumn("fixed_support", F.explode(min_fixed_support))
        .select("line_key", template.alias("template"))
        .withColumn("template_key", text_key("template"))
    )

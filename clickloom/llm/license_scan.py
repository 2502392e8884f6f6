"""License detection by n-gram matching and diagonal voting.

Each n-gram of ``k`` words in a document is hashed and joined to the matching template n-grams.
A hit votes for its diagonal: its position in the document minus its offset in the template.
A verbatim copy puts all votes on one diagonal, while each inserted or deleted word shifts later
votes to an adjacent one, so nearby diagonals are merged before their span is verified.

Only the templates are broadcast and only hits are shuffled; document text is never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.llm.documents import text_key, text_or_empty
from clickloom.llm.license_templates import TEMPLATES, LicenseTemplate

# A word is a sequence of ASCII digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Shorter templates must match verbatim, since changing one word can mean a different license.
MIN_INEXACT_WORDS = 12

_DOCUMENT_KEY_COLUMNS = ("doc_id", "text_key", "n_words")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    max_drift: int = 6,
    min_score: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the matched ``licenses``, in text order, per document.

    Each match is a struct of ``first_word`` (zero-based), ``end_word`` (exclusive),
    ``template_no``, ``label`` and ``score``. The score is the number of matched template words
    divided by the length of the template or the span, whichever is longer. Diagonals at most
    ``max_drift`` words apart are merged.

    Overlapping and tied matches are all returned. Texts with fewer than ``k`` words have no
    matches. Rows with the same id and text are deduplicated into one result.
    """
    doc_ngrams = _hash_ngrams(
        docs.select(
            "doc_id",
            text_key().alias("text_key"),
            _extract_words(text_or_empty()).alias("words"),
        ),
        k,
    )
    template_ngrams = F.broadcast(
        _build_template_ngrams(docs.sparkSession, templates, k)
    )
    words_match = F.slice("words", F.col("position") + 1, k) == F.col("known_words")
    # Always keep the first position so that documents without hits still appear in the result.
    hits = doc_ngrams.join(
        template_ngrams, (F.col("gram") == F.col("known_gram")) & words_match, "left"
    ).where(F.col("template").isNotNull() | (F.col("position") == 0))
    spans = _merge_diagonals(_group_hits_by_diagonal(hits, k), k, max_drift)

    is_fuzzy_match = (F.col("template.length") >= MIN_INEXACT_WORDS) & (
        F.col("score") >= min_score
    )
    match = F.struct(
        "first_word", "end_word", "template.template_no", "template.label", "score"
    )
    matches = F.sort_array(
        F.collect_list(F.when(F.col("verbatim") | is_fuzzy_match, match))
    )
    return (
        spans.groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(matches.alias("licenses"))
        .drop("text_key")
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(WORD_PATTERN), 0
    )


def _hash_ngrams(texts: DataFrame, k: int) -> DataFrame:
    """Explode ``words`` into a ``k``-gram hash per ``position``, with at least one row per text."""
    positions = F.sequence(F.lit(0), F.greatest(F.size("words") - k, F.lit(0)))
    ngram_hash = F.xxhash64(*(F.get("words", F.col("position") + i) for i in range(k)))
    return texts.withColumn("position", F.explode(positions)).withColumns(
        {"gram": ngram_hash, "n_words": F.size("words").cast("bigint")}
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    if (
        min(
            (len(re.findall(WORD_PATTERN, text.lower())) for _, text in templates),
            default=0,
        )
        < k
    ):
        raise ValueError(f"there must be templates, and each needs at least {k} words")
    entries = F.posexplode(F.lit([list(template) for template in templates]))
    texts = spark.range(1, numPartitions=1).select(
        entries.alias("template_no", "entry")
    )
    template = F.struct(
        "template_no",
        F.col("entry")[0].alias("label"),
        F.col("n_words").alias("length"),
    )
    return _hash_ngrams(
        texts.withColumn("words", _extract_words(F.col("entry")[1])), k
    ).select(
        F.col("gram").alias("known_gram"),
        F.slice("words", F.col("position") + 1, k).alias("known_words"),
        F.col("position").alias("offset"),
        template.alias("template"),
    )


def _group_hits_by_diagonal(hits: DataFrame, k: int) -> DataFrame:
    """Return one row per diagonal, with the template ``offsets`` of its hits."""
    return (
        hits.withColumn("diagonal", F.col("position") - F.col("offset"))
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "template", "diagonal")
        .agg(F.collect_set("offset").alias("offsets"))
        .withColumn("verbatim", F.size("offsets") == F.col("template.length") - k + 1)
    )


def _merge_diagonals(diagonals: DataFrame, k: int, max_drift: int) -> DataFrame:
    """Merge each band of nearby diagonals into a scored span. Verbatim matches are never merged."""
    window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy("template", "diagonal")
    is_same_band = (
        (F.lag("template").over(window) == F.col("template"))
        & (F.col("diagonal") - F.lag("diagonal").over(window) <= max_drift)
        & ~(F.col("verbatim") | F.lag("verbatim").over(window))
    )
    covered_offsets = F.flatten(
        F.transform("offsets", lambda offset: F.sequence(offset, offset + k - 1))
    )
    max_length = F.greatest("template.length", F.col("end_word") - F.col("first_word"))
    return (
        diagonals.withColumn("opens_band", ~F.coalesce(is_same_band, F.lit(False)))
        .withColumn("band", F.count_if("opens_band").over(window))
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "template", "band")
        .agg(
            F.min(F.col("diagonal") + F.array_min("offsets"))
            .cast("bigint")
            .alias("first_word"),
            F.max(F.col("diagonal") + F.array_max("offsets") + k)
            .cast("bigint")
            .alias("end_word"),
            F.array_distinct(F.flatten(F.collect_set("offsets"))).alias("offsets"),
            F.bool_or("verbatim").alias("verbatim"),
        )
        .withColumn("score", F.size(F.array_distinct(covered_offsets)) / max_length)
    )

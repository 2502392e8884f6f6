"""Naive Bayes language classifier over hashed character trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.batches import iter_text_slices
from clickloom.llm.documents import text_or_empty
from clickloom.llm.words import to_code_points

UNDETERMINED = "und"

_BUCKET_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Smoothing weight: the expected fraction of foreign or unseen trigrams in a language.
_NOISE = 0.01


class LanguageModel(NamedTuple):
    """Language codes in ascending order, and a log probability per trigram bucket and language."""

    languages: list[str]
    log_probabilities: np.ndarray


def primary_language(tag: Column) -> Column:
    """Return the lowercase primary subtag of a tag such as ``pt-BR``, or null if it has none."""
    return F.nullif(
        F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1), F.lit("")
    )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the model by counting the trigrams of all documents per ``lang``.

    The model covers every language in ``docs`` and uses 256 KiB for each. Unlabelled documents
    are ignored; if no document has a language, the model contains only ``und``.
    """
    labelled_docs = docs.select(
        primary_language(F.col("lang").cast("string")).alias("lang"), "text"
    )
    lang_codes = labelled_docs.select("lang").dropna().distinct()
    languages = sorted(row["lang"] for row in lang_codes.collect()) or [UNDETERMINED]
    n_languages = len(languages)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_languages << _BUCKET_BITS, np.int64)
        for (lang_positions,), texts in iter_text_slices(batches):
            for lang_position, text in zip(lang_positions.to_pylist(), texts):
                np.add.at(
                    counts, hash_trigrams(text) * n_languages + (lang_position - 1), 1
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts[cells]})

    totals = (
        labelled_docs.select(
            F.array_position(F.lit(languages), F.col("lang")).alias("place"), "text"
        )
        .where(F.col("place") > 0)
        .withColumn("text", text_or_empty().cast("binary"))
        .mapInArrow(count_trigrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((2**_BUCKET_BITS, n_languages))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=0), 1)
    return LanguageModel(
        languages, np.log((1 - _NOISE) * frequencies + _NOISE / len(counts))
    )


def hash_trigrams(text: str) -> np.ndarray:
    """Hash the trigram centred on each letter to a bucket, treating all non-letters as equal."""
    code_points = to_code_points(f" {text.lower()} ")
    is_letter = np.strings.isalpha(code_points.view("U1"))
    letters = code_points * is_letter
    bigrams = letters[:-2] * _HASH_MULTIPLIER + letters[1:-1]
    hashes = (bigrams * _HASH_MULTIPLIER + letters[2:]) * _HASH_MULTIPLIER
    return (hashes[is_letter[1:-1]] >> (32 - _BUCKET_BITS)).astype(np.int64)


def compute_likelihoods(log_probabilities: np.ndarray, text: str) -> np.ndarray | None:
    """Return per-language likelihoods normalised to sum to 1, or None for text without letters."""
    buckets, counts = np.unique(hash_trigrams(text), return_counts=True)
    if not len(buckets):
        return None
    # Trigrams overlap, so their product counts every letter three times.
    log_likelihoods = counts @ log_probabilities[buckets] / 3
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max())
    return likelihoods / likelihoods.sum()

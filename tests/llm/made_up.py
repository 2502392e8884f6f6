"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.plans.reshape import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "text_key",
        "row_key",
        "Score",
        "threshold",
        "rejected",
        "size",
        "slot",
    ),
    *(
        "node",
        "load",
        "words",
        "position",
        "lines",
        "dropped",
        "n_dropped",
        "secrets",
        "host",
    ),
    *("fingerprint", "token_ids", "n_rows", "kept", "a.b`c"),
)

# Nonsense words that stand in for insults.
TOXIC_WORDS = ("grumblewort", "snarfpot", "blightwig", "drossnik", "fumblegob")


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random words of two or three syllables."""
    syllables = [
        consonant + vowel for consonant in "bdklmnprstvz" for vowel in "aeiouäé"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_text(random.Random(seed), 500) for seed in range(200))

# Nulls in every column, empty and long texts, a duplicate row and an id with two distinct texts.
EDGE_CASE_ROWS = [
    (1, None, "en", "web", None),
    (2, "", None, "web", 0),
    (3, " \t\n", "en", None, 3),
    (4, "One text that comes twice under the same id.", "en", "web", 44),
    (4, "One text that comes twice under the same id.", "en", "web", 44),
    (4, "Another, İ 𠀡 🎯, that shares the id.", "de", "books", 35),
    (None, "A text without an id.", "en", "books", 21),
    (-(2**63), LONG_TEXT, "fr", "books", len(LONG_TEXT)),
    (2**63 - 1, "?!", "en", "web", 2),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the document schema."""
    return create_local_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2)


def make_document_rows(texts: Iterable[str | None], first_id: int = 100) -> list[tuple]:
    """Build document rows from ``texts`` with sequential ids."""
    return [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts, first_id)
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def track_scans(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented ``df`` and a function reporting how many times it has been scanned."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    n_rows = df.count()

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / n_rows


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

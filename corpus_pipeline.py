"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output.
``sf_dir`` is the folder containing the ``documents`` and ``labels`` tables. All stages but the last
return only the columns of ``documents``. Nulls, empty and long texts, ties and duplicate rows are
handled as documented by each stage's operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.bpe import encode_documents, load_vocabulary
from clickloom.llm.documents import DOCUMENT_COLUMNS, text_or_empty
from clickloom.llm.line_dedup import drop_recurring_lines
from clickloom.llm.mixing import cycling_weights, plan_mix
from clickloom.llm.near_dedup import NearDuplicateSettings, drop_near_duplicates
from clickloom.llm.queries import SOURCE_WEIGHTS, read_documents, training_documents
from clickloom.llm.toxicity import detect_toxicity
from clickloom.plans.scratch import materialize_to_parquet


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows at or above their language's toxicity threshold. Duplicates get the same result."""
    scored_df = detect_toxicity(
        docs, training_documents(spark, sf_dir), keep=DOCUMENT_COLUMNS
    )
    return scored_df.where(~F.col("rejected")).select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and update ``n_chars``. Rows are kept even if their text ends up empty.

    The first document containing a line keeps it. Otherwise a cluster of near duplicates would lose
    all its content before the next stage could pick a representative. Passages shared only among
    near duplicates are also kept, or the next stage would treat the remainders as distinct documents.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    cleaned_df = drop_recurring_lines(
        docs, keep_first=True, near_copies=NearDuplicateSettings()
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return cleaned_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by smallest id. Empty texts form one cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by the standard source weights. Each appears zero to three times."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return (
        plan_mix(docs, cycling_weights(*SOURCE_WEIGHTS))
        .apply(docs)
        .select(*DOCUMENT_COLUMNS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and flag whether they decode to the original."""
    hashed_df = docs.select(
        *DOCUMENT_COLUMNS, F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    keep_cols = ("doc_id", "lang", "source", "text_sha256")
    return encode_documents(
        hashed_df, load_vocabulary(spark), keep_cols, decode=True
    ).select(
        *keep_cols,
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("text_sha256")).alias("round_trips"),
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_class),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is stored as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs

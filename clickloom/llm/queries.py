"""Predefined corpus reports. Each takes ``(spark, sf_dir)`` and returns a DataFrame.

``sf_dir`` is a directory with the Parquet tables ``documents``, ``labels`` and ``pages``. Reports
return digests instead of large values, so results are cheap to store and compare across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.bpe import encode_documents, load_vocabulary
from clickloom.llm.exact_dedup import find_exact_duplicates
from clickloom.llm.language_id import identify_languages
from clickloom.llm.language_model import fit_language_model
from clickloom.llm.license_scan import scan_licenses
from clickloom.llm.license_templates import BASE_PHRASES, TEMPLATES
from clickloom.llm.line_dedup import drop_recurring_lines
from clickloom.llm.mixing import cycling_weights, plan_mix
from clickloom.llm.near_dedup import find_near_duplicates
from clickloom.llm.secret_scan import BASE_RULES, scan_secrets
from clickloom.llm.toxicity import DEFAULT_THRESHOLD, detect_toxicity, label_documents
from clickloom.sources.tables import table_path

# Default mix weights, assigned round-robin to the sources.
SOURCE_WEIGHTS = (1, 2, 3)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``sf_dir``."""
    return spark.read.parquet(table_path(sf_dir, "documents"))


def is_held_out() -> Column:
    """Check whether a document is in the holdout split, the third excluded from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labeled documents in ``sf_dir``, excluding the holdout split."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~is_held_out())
    return label_documents(read_documents(spark, sf_dir), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity and apply the default and per-language thresholds."""
    return detect_toxicity(
        read_documents(spark, sf_dir), training_documents(spark, sf_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base kinds."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, marking the smallest id as kept."""
    return find_near_duplicates(read_documents(spark, sf_dir)).drop("text_key")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license labels, base phrase positions and highest match score."""
    base_indices = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter(
        "licenses", lambda match: match["template_no"].isin(base_indices)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    return find_exact_duplicates(read_documents(spark, sf_dir))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_documents(spark, sf_dir), load_vocabulary(spark), decode=True
    )
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and report how many were removed."""
    return drop_recurring_lines(read_documents(spark, sf_dir).select("doc_id", "text"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each web page's language using a character-level model fitted on the documents."""
    model = fit_language_model(read_documents(spark, sf_dir))
    return identify_languages(spark.read.parquet(table_path(sf_dir, "pages")), model)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words used per document in a corpus-sized mix with default weights."""
    return plan_mix(
        read_documents(spark, sf_dir), cycling_weights(*SOURCE_WEIGHTS)
    ).usage()

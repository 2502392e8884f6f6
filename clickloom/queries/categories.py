"""Queries for category dictionaries and categorical encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.jobs.incremental import DictionaryStore
from clickloom.operators.dictionary import (
    build_dictionary,
    cap_codes,
    describe_make_buckets,
    encode_first_seen,
    one_hot_encode,
)
from clickloom.operators.prepare import clean_impressions, with_log_metadata
from clickloom.plans.reshape import VALUE_KEY
from clickloom.plans.scratch import new_scratch_path
from clickloom.queries.inputs import load_combined_logs
from clickloom.schema import ROW_KEY, SCORE_LOG, TRAIN_LOG
from clickloom.settings import CATEGORIES, MAKE_BUCKET, NUMERICS
from clickloom.sources.tables import read_table


def first_seen_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every category value with its dense code, assigned in first-seen order."""
    dictionary = build_dictionary(load_combined_logs(spark, sf_dir), CATEGORIES).frame
    return dictionary.select(*VALUE_KEY, F.col("code").cast("int"), "n_rows")


def encode_impressions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dictionary-encode each impression's categories, keeping only the columns that models use."""
    logs_df = load_combined_logs(spark, sf_dir)
    keep_cols = (*ROW_KEY, "instance_id", "label", *NUMERICS)
    encoded_df = encode_first_seen(
        logs_df, build_dictionary(logs_df, CATEGORIES), CATEGORIES, keep_cols
    )
    return cap_codes(encoded_df, "make", MAKE_BUCKET)


def extend_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally load a dictionary store: the training log, the scoring log, then its retry."""
    store = DictionaryStore(spark, new_scratch_path(spark, "dictionary"))
    for load_id, log_name in ((1, TRAIN_LOG), (2, SCORE_LOG), (2, SCORE_LOG)):
        log_df = read_table(spark, sf_dir, log_name)
        store.merge(clean_impressions(with_log_metadata(log_df, log_name)), load_id)
    return store.read()


def make_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the device make buckets: one each for the first 200 makes and one for the rest."""
    return describe_make_buckets(load_combined_logs(spark, sf_dir))


def one_hot_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode each impression's categories in a feature space shared by both logs."""
    return one_hot_encode(load_combined_logs(spark, sf_dir), CATEGORIES)

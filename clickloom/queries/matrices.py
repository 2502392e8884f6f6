"""Feature matrix queries for the scoring and backtest jobs: catalog, cells, selection, storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.jobs.exports import write_selected_matrix
from clickloom.jobs.feature_store import FeatureStore
from clickloom.models.examples import describe_vectors, to_examples
from clickloom.operators.features import assemble_features, fit_features, fit_layout
from clickloom.operators.prepare import split_labelled
from clickloom.operators.selection import (
    chi2_scores,
    find_redundant,
    percentile_sweep,
    select_percentile,
)
from clickloom.plans.reshape import create_local_df
from clickloom.plans.scratch import new_scratch_path
from clickloom.queries.inputs import (
    load_combined_logs,
    load_holdout_split,
    load_training_log,
)
from clickloom.schema import ROW_KEY
from clickloom.settings import (
    BACKTEST_FEATURES,
    CATEGORIES,
    PREFERENCE_CHAINS,
    SCORING_FEATURES,
    SCORING_JOB,
    FeatureSpec,
)
from clickloom.sources.tables import write_table


def feature_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the catalog that maps each column index of the scoring matrix to its feature."""
    return fit_layout(load_combined_logs(spark, sf_dir), SCORING_FEATURES).catalog


def scoring_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nonzero cells of the full scoring matrix, for both training and scoring rows."""
    cells_df = (
        fit_features(load_combined_logs(spark, sf_dir), SCORING_FEATURES).matrix().cells
    )
    return cells_df.select(*ROW_KEY, "feature_idx", "feature_value", "label")


def backtest_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nonzero cells of the backtest matrix, built without the holdout labels."""
    cells_df = (
        fit_features(load_holdout_split(spark, sf_dir).rows, BACKTEST_FEATURES)
        .matrix()
        .cells
    )
    return cells_df.select("row_no", "feature_idx", "feature_value", "label")


def preference_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extend the backtest matrix with a feature block per hop of the standard preference chains."""
    logs_df = load_holdout_split(spark, sf_dir).rows
    specs = (BACKTEST_FEATURES, FeatureSpec(preferences=PREFERENCE_CHAINS))
    cells_df = assemble_features(
        [fit_features(logs_df, spec).matrix() for spec in specs]
    ).cells
    return cells_df.select("row_no", "feature_idx", "feature_value", "label")


def feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the scoring matrix as one MLlib vector per impression and summarise each vector."""
    logs_df = load_combined_logs(spark, sf_dir)
    examples_df = to_examples(fit_features(logs_df, SCORING_FEATURES), logs_df)
    return describe_vectors(
        write_table(examples_df, new_scratch_path(spark, "feature-vectors"))
    )


def chi2_feature_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the chi-squared statistic of each scoring feature against the click label."""
    logs_df = load_combined_logs(spark, sf_dir)
    return chi2_scores(fit_features(logs_df, SCORING_FEATURES).label_totals(), logs_df)


def select_top_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 95% of scoring features by chi-squared score, with their new indexes."""
    return select_percentile(
        chi2_feature_scores(spark, sf_dir), SCORING_JOB.percentile
    ).frame


def percentile_selection_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the score threshold and training matrix size for each percentile from 1 to 100."""
    logs_df = load_combined_logs(spark, sf_dir)
    features = fit_features(logs_df, SCORING_FEATURES)
    scores_df = chi2_scores(features.label_totals(), logs_df)
    return percentile_sweep(scores_df, features.labelled_cells(), range(1, 101))


def redundant_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag scoring indicator features that are unused, constant or duplicated in labelled rows."""
    logs_df = load_combined_logs(spark, sf_dir)
    labelled_df = split_labelled(logs_df)[0]
    offset = fit_layout(logs_df, SCORING_FEATURES.measures()).width
    indicators = fit_features(logs_df, SCORING_FEATURES.indicators()).transform(
        labelled_df
    )
    report_df = find_redundant(indicators, labelled_df.count())
    return report_df.withColumns(
        {name: F.col(name) + offset for name in ("feature_idx", "same_as")}
    )


def selected_feature_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the model-ready matrix of selected features and its index mapping; return its cells."""
    logs_df = load_combined_logs(spark, sf_dir)
    output_dir = new_scratch_path(spark, "selected-matrix")
    cells_df = write_selected_matrix(
        logs_df, SCORING_FEATURES, SCORING_JOB.percentile, output_dir
    )
    return cells_df.select(*ROW_KEY, "selected_idx", "feature_value")


def save_feature_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the scoring job's category and tag indicators to a feature store and read them back."""
    store = FeatureStore(spark, new_scratch_path(spark, "feature-store"))
    stored = store.save_features(
        load_combined_logs(spark, sf_dir), SCORING_FEATURES.indicators()
    )
    return stored.cells.select(*ROW_KEY, "feature_idx", "split")


def reuse_feature_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the cache outcome (built or reused) and matrix size for six feature store requests.

    The requests cover exact repeats, a config change, an input change and an uncommitted build.
    """
    store = FeatureStore(spark, new_scratch_path(spark, "feature-store"))
    logs_by_source = {
        "training log": load_training_log(spark, sf_dir),
        "both logs": load_combined_logs(spark, sf_dir),
    }
    results = []

    def request_features(source: str, min_tag_rows: int) -> None:
        spec = FeatureSpec(categories=CATEGORIES, min_tag_rows=min_tag_rows)
        stored = store.load_or_build_features(logs_by_source[source], spec, source)
        outcome = "reused" if stored.reused else "built"
        results.append(
            (
                len(results) + 1,
                outcome,
                stored.n_rows,
                stored.width,
                stored.cells.count(),
            )
        )

    request_features("training log", 200)
    request_features("training log", 200)
    request_features("training log", 20)
    request_features("both logs", 20)
    store.folder.begin()
    request_features("both logs", 20)
    request_features("both logs", 20)
    schema = "request_no int, outcome string, n_rows bigint, n_features bigint, n_ones bigint"
    return create_local_df(spark, results, schema)

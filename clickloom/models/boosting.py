"""Train, apply and persist gradient-boosted click models with MLlib.

Each round fits one tree to the residual gradients of earlier rounds. MLlib bins each row into a
dense array and runs a Spark job for each level of each tree, so training uses a stratified sample
of at most ``BoostingParams.fit_rows`` rows. Losses and scores are computed on all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.vectors import vector_cells
from clickloom.models.batch_losses import SUMS_SCHEMA, parse_trees, sum_losses
from clickloom.plans.scratch import materialize
from clickloom.schema import SORT_KEY
from clickloom.settings import BoostingParams

CURVE_SCHEMA = "round_no int, train_loss double, valid_loss double, is_best boolean"

# Limit the binned values per task so that they fit in the cache.
_MAX_TASK_VALUES = 32 * 2**20


@dataclass(frozen=True)
class ClickModel:
    """Gradient-boosted trees and the slicer that selects their candidate split features."""

    slicer: VectorSlicer
    trees: GBTClassificationModel

    @property
    def rounds(self) -> int:
        return self.trees.getNumTrees

    def used_features(self) -> list[int]:
        """Return the indices of features used in any split. Other features do not affect scores."""
        selected_indices = self.slicer.getIndices()
        return [selected_indices[i] for i in self.trees.featureImportances.indices]

    def predict(
        self, examples: DataFrame, output_col: str = "predicted_score"
    ) -> DataFrame:
        """Add each example's predicted click probability as ``output_col``."""
        predictions = self.trees.transform(self.slicer.transform(examples))
        return predictions.select(
            *examples.columns, vector_to_array("probability")[1].alias(output_col)
        )

    def losses(self, examples: DataFrame) -> list[float]:
        """Return the mean log loss on labelled examples after each round."""
        trees = parse_trees(self.trees, self.slicer.getIndices())
        cells = examples.select("label", *vector_cells("features"))
        partial_sums = cells.mapInArrow(
            partial(sum_losses, trees), SUMS_SCHEMA
        ).collect()
        if not (n_rows := sum(row.n_rows for row in partial_sums)):
            raise ValueError("there are no labelled rows to measure a loss on")
        return [
            math.fsum(sums) / n_rows
            for sums in zip(*(row.losses for row in partial_sums))
        ]

    def as_of(self, round_no: int) -> ClickModel:
        """Return a model truncated to its first ``round_no`` trees via a Scala-only constructor."""
        jvm = SparkSession.active()._jvm
        java_model = self.trees._java_obj
        truncated = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            java_model.uid(),
            java_model.trees()[:round_no],
            java_model.treeWeights()[:round_no],
        )
        features_col = self.slicer.getOutputCol()
        truncated.setFeaturesCol(features_col)
        return ClickModel(
            self.slicer, GBTClassificationModel(truncated).setFeaturesCol(features_col)
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory as an MLlib pipeline."""
        PipelineModel([self.slicer, self.trees]).save(path)

    @classmethod
    def load(cls, path: str) -> ClickModel:
        """Load a saved model."""
        return cls(*PipelineModel.load(path).stages)


@dataclass(frozen=True)
class ValidatedModel:
    """A model truncated to its best round, with per-round log losses up to the stopping round.

    Training losses are computed lazily because they do not affect early stopping and require a
    full pass over the training data.
    """

    model: ClickModel
    best_round: int
    valid_losses: list[float]
    measure_training: Callable[[], list[float]] = field(repr=False)

    @cached_property
    def train_losses(self) -> list[float]:
        return self.measure_training()

    @property
    def best_loss(self) -> float:
        return self.valid_losses[self.best_round - 1]

    def curve(self) -> list[tuple[int, float, float, bool]]:
        """Return the learning curve as rows matching ``CURVE_SCHEMA``."""
        rounds = enumerate(zip(self.train_losses, self.valid_losses), start=1)
        return [
            (round_no, *losses, round_no == self.best_round)
            for round_no, losses in rounds
        ]


def best_iteration(losses: Sequence[float], patience: int) -> tuple[int, int | None]:
    """Return the best round and the early stopping round (None if not reached), both 1-based."""
    best_round = 1
    for round_no, loss in enumerate(losses, start=1):
        if loss < losses[best_round - 1]:
            best_round = round_no
        elif round_no - best_round >= patience:
            return best_round, round_no
    return best_round, None


def next_fit_rounds(losses: Sequence[float], patience: int) -> int:
    """Choose the number of rounds for the next fit when early stopping has not triggered.

    Doubles the rounds by default, but may add fewer once half of ``patience`` has elapsed.
    Quadruples them if the improvement per doubling decays too slowly for training to stop in time.
    """
    rounds, (best_round, _) = len(losses), best_iteration(losses, patience)
    if 2 * (rounds - best_round) >= patience:
        return min(2 * rounds, max(best_round + 2 * patience, 3 * rounds // 2))
    quarter_loss, half_loss, best_loss = (
        min(losses[: max(rounds // divisor, 1)]) for divisor in (4, 2, 1)
    )
    return (
        4 * rounds
        if 2 * (half_loss - best_loss) > quarter_loss - half_loss
        else 2 * rounds
    )


def fit_trees(
    examples: DataFrame,
    boosting: BoostingParams = BoostingParams(),
    among: Sequence[range] | None = None,
) -> ClickModel:
    """Train on labelled examples for ``boosting.rounds`` rounds.

    If given, ``among`` restricts training to those feature index ranges.
    """
    return _fit_boosted_trees(
        *_prepare_training_sample(examples, boosting, among), boosting, boosting.rounds
    )


def fit_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    boosting: BoostingParams = BoostingParams(),
) -> ValidatedModel:
    """Train until validation loss has not improved for ``patience`` rounds; keep the best round.

    MLlib supports neither patience nor warm starts. If a fit ends before early stopping triggers,
    the model is refitted with more rounds, which reproduces the same initial trees.
    """
    if validation_df.isEmpty():
        raise ValueError("there are no labelled rows to validate on")
    slicer, sample = _prepare_training_sample(train_df, boosting)
    rounds = min(boosting.first_rounds, boosting.rounds)
    while True:
        model = _fit_boosted_trees(slicer, sample, boosting, rounds)
        valid_losses = model.losses(validation_df)
        best_round, stop_round = best_iteration(valid_losses, boosting.patience)
        if stop_round or rounds == boosting.rounds:
            break
        rounds = min(next_fit_rounds(valid_losses, boosting.patience), boosting.rounds)
    last_round = stop_round or rounds
    return ValidatedModel(
        model.as_of(best_round),
        best_round,
        valid_losses[:last_round],
        lambda: model.as_of(last_round).losses(train_df),
    )


def stratified_sample(examples: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` examples by key hash, preserving the label proportions."""
    label_counts = dict(examples.groupBy("label").count().collect())
    if not label_counts:
        raise ValueError("there are no labelled rows to train on")
    total = sum(label_counts.values())
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *SORT_KEY), 11) / 2**53

    def sample_stratum(label: int) -> DataFrame:
        quota = label_counts[label] * min(max_rows, total) // total
        # Prefilter with a loose hash cutoff so that only a small multiple of the quota is sorted.
        is_candidate = (F.col("label") == label) & (
            uniform_hash < (2 * quota + 100) / label_counts[label]
        )
        return (
            examples.where(is_candidate).orderBy(uniform_hash, *SORT_KEY).limit(quota)
        )

    return reduce(DataFrame.union, map(sample_stratum, label_counts))


def _prepare_training_sample(
    examples: DataFrame, boosting: BoostingParams, among: Sequence[range] | None = None
) -> tuple[VectorSlicer, DataFrame]:
    """Return the slicer and sample, dropping features with too few nonzero rows to fill a leaf."""
    sample = materialize(
        stratified_sample(
            examples.select(*SORT_KEY, "label", "features"),
            boosting.fit_rows,
            boosting.seed,
        )
    )
    feature_counts = (
        sample.select(F.explode(F.unwrap_udt("features")["indices"]))
        .groupBy("col")
        .count()
    )
    splittable = feature_counts.where(F.col("count") >= boosting.min_leaf_rows)
    indices = sorted(index for index, _ in splittable.collect())
    if among is not None:
        indices = [index for index in indices if any(index in span for span in among)]
    # MLlib requires at least one feature, even if none is splittable.
    fallback = [among[0].start if among else 0]
    slicer = VectorSlicer(
        inputCol="features", outputCol="splittable", indices=indices or fallback
    )

    # MLlib subsamples by row position, so fix partitioning and order for the same trees on any cluster.
    n_partitions = sample.count() * len(indices) // _MAX_TASK_VALUES + 1
    partitioned = sample.repartition(n_partitions, *SORT_KEY).sortWithinPartitions(
        *SORT_KEY
    )
    return slicer, materialize(
        slicer.transform(partitioned).select("label", "splittable")
    )


def _fit_boosted_trees(
    slicer: VectorSlicer, sample: DataFrame, boosting: BoostingParams, rounds: int
) -> ClickModel:
    classifier = GBTClassifier(
        featuresCol=slicer.getOutputCol(),
        maxIter=rounds,
        stepSize=boosting.learning_rate,
        maxDepth=math.ceil(math.log2(boosting.leaves)),
        minInstancesPerNode=boosting.min_leaf_rows,
        maxBins=boosting.bins,
        subsamplingRate=boosting.row_share,
        featureSubsetStrategy=str(float(boosting.feature_share)),
        seed=boosting.seed,
    )
    return ClickModel(slicer, classifier.fit(sample))

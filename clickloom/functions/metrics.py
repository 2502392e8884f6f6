"""Click-through rate and log loss expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clip probabilities this far from 0 and 1 to keep the log loss finite.
CLIP_EPSILON = 1e-15

# Sums of doubles are compared at this many decimals, so summation order cannot break a tie.
TIE_DECIMALS = 9


class NotConvergedError(RuntimeError):
    """Raised when an optimizer reaches its iteration limit without converging."""


def clip_probability(probability: Column) -> Column:
    """Clip a probability to ``[CLIP_EPSILON, 1 - CLIP_EPSILON]``, preserving nulls."""
    return (
        F.when(probability < CLIP_EPSILON, CLIP_EPSILON)
        .when(probability > 1 - CLIP_EPSILON, 1 - CLIP_EPSILON)
        .otherwise(probability)
    )


def total_log_loss(impressions: Column, clicks: Column, probability: Column) -> Column:
    """Compute the total log loss of impressions that share one predicted probability."""
    p = clip_probability(probability)
    return -(clicks * F.log(p) + (impressions - clicks) * F.log(1 - p))


def row_log_loss(label: Column, probability: Column) -> Column:
    """Compute the log loss of a single impression."""
    p = clip_probability(probability)
    return -F.log(F.when(label == 1, p).when(label == 0, 1 - p))


def logit(probability: Column) -> Column:
    """Clip a probability and convert it to log odds."""
    p = clip_probability(probability)
    return F.log(p / (1 - p))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def pooled_rate(unseen: Column | float = 0.0) -> Column:
    """Return a pair's click rate pooled with its ``src`` totals, or ``unseen`` if it has no rows.

    The ``src`` totals include the pair's own rows, so those count twice. Pooling shrinks a rare
    pair towards its parent's rate without a smoothing constant.
    """
    clicks = F.col("src_clicks") + F.col("pair_clicks")
    impressions = F.col("src_rows") + F.col("pair_rows")
    return F.when(F.col("pair_rows") > 0, clicks / impressions).otherwise(unseen)

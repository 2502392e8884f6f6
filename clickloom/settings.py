"""Feature and model configuration, with presets for the scoring and backtest jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

SEED = 2018
FOLDS = 5
HOLDOUT_DAY = 2

# Log columns grouped by role. Column order determines feature block order.
AD_CATEGORIES = (
    "adid",
    "advert_id",
    "orderid",
    "advert_industry_inner_1",
    "advert_industry_inner",
    "advert_name",
    "campaign_id",
    "creative_id",
    "creative_type",
    "creative_tp_dnf",
    "creative_has_deeplink",
    "creative_is_jump",
    "creative_is_download",
)
MEDIA_CATEGORIES = ("app_cate_id", "f_channel", "app_id", "inner_slot_id")
CONTEXT_CATEGORIES = (
    "city",
    "carrier",
    "province",
    "nnt",
    "devtype",
    "osv",
    "os",
    "make",
    "model",
)
CATEGORIES = AD_CATEGORIES + MEDIA_CATEGORIES + CONTEXT_CATEGORIES
SIZES = ("creative_width", "creative_height")
NUMERICS = (*SIZES, "hour")
TAGS = "user_tags"

# The first MAKE_CAP device makes keep their code in MAKE_BUCKET; the rest share an overflow code.
MAKE_BUCKET = "make_cate"
MAKE_CAP = 200


class RatePair(NamedTuple):
    """A click rate per ``(src, dest)``, optionally also averaged by each context column."""

    src: str
    dest: str
    contexts: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return f"{self.src}/{self.dest}"


class PreferenceChain(NamedTuple):
    """The distribution of ``prop`` values, averaged by each of ``keys`` in sequence."""

    prop: str
    keys: tuple[str, ...]


# Key pairs for the scoring job's pooled click rate features, in feature order.
RATE_PAIRS = (
    RatePair("creative_width", "app_id"),
    RatePair("creative_width", "inner_slot_id"),
    RatePair("creative_height", "inner_slot_id"),
    RatePair("advert_id", "app_cate_id"),
    RatePair("advert_id", "app_id"),
    RatePair("advert_id", "inner_slot_id"),
    RatePair("advert_id", "creative_id"),
    RatePair("campaign_id", "inner_slot_id"),
    RatePair("campaign_id", "app_id"),
    RatePair("campaign_id", "app_cate_id"),
    RatePair("campaign_id", "creative_id"),
    RatePair("creative_tp_dnf", "inner_slot_id"),
    RatePair("creative_type", MAKE_BUCKET),
    RatePair("creative_tp_dnf", "app_id"),
    RatePair("nnt", "creative_id"),
    RatePair("nnt", "app_cate_id"),
    RatePair("app_cate_id", MAKE_BUCKET),
    RatePair("app_cate_id", "creative_id"),
)

# Default preference chains: app category distributions propagated over two hops.
PREFERENCE_CHAINS = (
    PreferenceChain("app_cate_id", ("model", "advert_id")),
    PreferenceChain("app_cate_id", ("model", "inner_slot_id")),
    PreferenceChain("app_cate_id", ("city", "creative_id")),
)


def get_one_hot_categories(pairs: tuple[RatePair, ...]) -> tuple[str, ...]:
    """Return the columns to one-hot encode, skipping those a rate block already encodes."""
    source_columns = {pair.src for pair in pairs}
    return tuple(column for column in CATEGORIES if column not in source_columns)


@dataclass(frozen=True)
class FeatureSpec:
    """The ordered blocks of a feature matrix.

    ``min_tag_rows`` is the minimum number of rows a tag must appear in to become a feature;
    ``None`` disables tag features.
    """

    rate_pairs: tuple[RatePair, ...] = ()
    preferences: tuple[PreferenceChain, ...] = ()
    numerics: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    min_tag_rows: int | None = None

    def indicators(self) -> FeatureSpec:
        """Return a spec with only the trailing binary blocks: categories and tags."""
        return FeatureSpec(categories=self.categories, min_tag_rows=self.min_tag_rows)

    def measures(self) -> FeatureSpec:
        """Return a spec with only the leading continuous blocks: rates, preferences, numerics."""
        return replace(self, categories=(), min_tag_rows=None)

    @classmethod
    def from_dict(cls, data: dict) -> FeatureSpec:
        """Deserialize a spec from ``dataclasses.asdict`` output after a JSON round trip."""
        return cls(
            rate_pairs=tuple(
                RatePair(src, dest, tuple(contexts))
                for src, dest, contexts in data["rate_pairs"]
            ),
            preferences=tuple(
                PreferenceChain(prop, tuple(keys)) for prop, keys in data["preferences"]
            ),
            numerics=tuple(data["numerics"]),
            categories=tuple(data["categories"]),
            min_tag_rows=data["min_tag_rows"],
        )


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for a gradient-boosted tree model.

    ``leaves`` is rounded up to a power of two, since MLlib grows trees level by level.

    ``fit_rows`` caps the seeded, stratified sample of labelled rows used to train the trees.
    Features, loss curves and scores always use every row. Training needs four bytes per sampled
    row per feature, so raise the cap as far as cluster memory and training time allow.

    ``first_rounds`` is the initial number of rounds for early stopping. It only affects runtime.
    """

    rounds: int = 100
    patience: int = 100
    learning_rate: float = 0.05
    leaves: int = 48
    min_leaf_rows: int = 20
    bins: int = 150
    row_share: float = 0.75
    feature_share: float = 0.8
    seed: int = SEED
    fit_rows: int = 10_000
    first_rounds: int = 250


@dataclass(frozen=True)
class JobSpec:
    """The full configuration that determines a fold ensemble's scores."""

    features: FeatureSpec
    boosting: BoostingParams = BoostingParams()
    percentile: int = 95
    folds: int = FOLDS
    zone: str = "UTC"


SCORING_FEATURES = FeatureSpec(
    rate_pairs=RATE_PAIRS,
    numerics=NUMERICS,
    categories=get_one_hot_categories(RATE_PAIRS),
    min_tag_rows=20,
)
BASE_FEATURES = FeatureSpec(numerics=NUMERICS, categories=CATEGORIES, min_tag_rows=200)
BACKTEST_FEATURES = replace(
    BASE_FEATURES,
    rate_pairs=(
        RatePair("creative_width", "app_id", contexts=("osv",)),
        RatePair("creative_width", "inner_slot_id"),
    ),
)

# In both jobs, the five fold models together sample as many rows as one model does by default.
_FOLD_BOOSTING = BoostingParams(fit_rows=2000)
SCORING_JOB = JobSpec(
    SCORING_FEATURES, replace(_FOLD_BOOSTING, rounds=2000, first_rounds=400)
)
BACKTEST_JOB = JobSpec(BACKTEST_FEATURES, _FOLD_BOOSTING)

# A training row's rates include its own label, and large trees overfit to this target leakage.
# A saved model has no ensemble to average out the effect, so it uses small trees.
SAVED_MODEL_BOOSTING = BoostingParams(leaves=8, min_leaf_rows=100)

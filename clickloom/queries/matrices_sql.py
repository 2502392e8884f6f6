"""The results of :mod:`clickloom.queries.matrices` in DuckDB SQL.

A matrix is written out as every row's own slots, zeros included. Sorting the distinct slots by
``(section, block_no, slot_order)`` then gives the feature indexes.
"""

from collections.abc import Sequence

from clickloom.queries.inputs_sql import (
    COMBINED_LOGS_CTE,
    HOLDOUT_SPLIT_CTE,
    TOKENS_CTE,
    TRAINING_LOG_CTE,
    category_values_cte,
    pair_values_cte,
    pooled_rates,
    build_statement,
    vocabulary,
)
from clickloom.queries.preferences_sql import STANDARD_HOP_CTES
from clickloom.settings import (
    BACKTEST_FEATURES,
    CATEGORIES,
    SCORING_FEATURES,
    FeatureSpec,
)

_RATE_SLOTS = """SELECT log_name, row_no, label, 0, 2 * pair_no, slot_order, 'rate',
    src_column || '/' || dest_column, src_value, coalesce(rate, 0) FROM rated"""

_OSV_MEAN_SLOTS = """SELECT log_name, row_no, label, 0, 1, width, 'context', 'osv', width, mean_rate
    FROM logs JOIN (
        SELECT osv, creative_width AS width,
               sum(coalesce(rate, 0)) / sum(count(*)) OVER (PARTITION BY osv) AS mean_rate
        FROM logs JOIN rated USING (row_no) WHERE pair_no = 0 GROUP BY osv, creative_width)
    USING (osv)"""

_NUMERIC_SLOTS = """SELECT log_name, row_no, label, 1, unnest([0, 1, 2]), 0, 'numeric',
    unnest(['creative_width', 'creative_height', 'hour']), NULL,
    unnest([creative_width, creative_height, hour]) FROM logs"""

_INDICATOR_SLOTS = """SELECT log_name, row_no, label, 2, column_no, pos, 'category', column_name,
    category_value, 1 FROM vals
    UNION ALL SELECT log_name, row_no, label, 3, 0, token_idx, 'tag', 'user_tags', token, 1
    FROM tokens JOIN vocabulary USING (token)"""


def _build_matrix_ctes(
    logs_cte: str, spec: FeatureSpec, slot_queries: Sequence[str]
) -> tuple[str, ...]:
    """Build the CTEs that define the feature ``catalog`` and the nonzero matrix ``cells``."""
    return (
        logs_cte,
        *(
            (pair_values_cte(spec.rate_pairs), pooled_rates())
            if spec.rate_pairs
            else ()
        ),
        category_values_cte(spec.categories),
        TOKENS_CTE,
        vocabulary(spec.min_tag_rows),
        f"""slots (log_name, row_no, label, section, block_no, slot_order,
                   kind, block_name, slot_value, feature_value) AS ({" UNION ALL ".join(slot_queries)})""",
        """catalog AS (
    SELECT row_number() OVER (ORDER BY section, block_no, min(slot_order)) - 1 AS feature_idx,
           kind, block_name, slot_value
    FROM slots GROUP BY section, block_no, kind, block_name, slot_value)""",
        """cells AS (
    SELECT log_name, row_no, feature_idx, CAST(feature_value AS DOUBLE) AS feature_value, label
    FROM slots JOIN catalog ON slots.kind = catalog.kind AND slots.block_name = catalog.block_name
         AND slots.slot_value IS NOT DISTINCT FROM catalog.slot_value
    WHERE feature_value <> 0)""",
    )


_SCORING_CTES = _build_matrix_ctes(
    COMBINED_LOGS_CTE, SCORING_FEATURES, [_RATE_SLOTS, _NUMERIC_SLOTS, _INDICATOR_SLOTS]
)

_CHI2_CTE = """sums AS (
    SELECT feature_idx, coalesce(fsum(feature_value) FILTER (label = 0), 0) AS sum_unclicked,
           coalesce(fsum(feature_value) FILTER (label = 1), 0) AS sum_clicked
    FROM catalog LEFT JOIN cells USING (feature_idx) GROUP BY feature_idx),
expected AS (
    SELECT *,
        (sum_unclicked + sum_clicked) * (SELECT avg(1 - label) FROM logs WHERE label >= 0) AS e0,
        (sum_unclicked + sum_clicked) * (SELECT avg(label) FROM logs WHERE label >= 0) AS e1
    FROM sums),
scores AS (
    SELECT feature_idx, sum_unclicked, sum_clicked, if(score < 1e-12, 0, score) AS chi2
    FROM (SELECT *, pow(sum_unclicked - e0, 2) / nullif(e0, 0)
                  + pow(sum_clicked - e1, 2) / nullif(e1, 0) AS score FROM expected))"""

_SELECTED_FEATURES_CTE = """selected AS (
    SELECT feature_idx, row_number() OVER (ORDER BY feature_idx) - 1 AS selected_idx
    FROM (SELECT feature_idx FROM scores
          QUALIFY row_number() OVER (ORDER BY round(chi2, 9) DESC NULLS LAST, feature_idx)
               <= 95 * count(*) OVER () // 100))"""

FEATURE_CATALOG = build_statement(*_SCORING_CTES, "SELECT * FROM catalog")

SCORING_FEATURE_MATRIX = build_statement(*_SCORING_CTES, "SELECT * FROM cells")

_BACKTEST_CTES = _build_matrix_ctes(
    HOLDOUT_SPLIT_CTE,
    BACKTEST_FEATURES,
    [_RATE_SLOTS, _OSV_MEAN_SLOTS, _NUMERIC_SLOTS, _INDICATOR_SLOTS],
)

BACKTEST_FEATURE_MATRIX = build_statement(
    *_BACKTEST_CTES, "SELECT * EXCLUDE (log_name) FROM cells"
)

PREFERENCE_FEATURE_MATRIX = build_statement(
    *_BACKTEST_CTES,
    *STANDARD_HOP_CTES,
    """shares AS (
    SELECT 0 AS hop_no, * FROM by_model_rows UNION ALL SELECT 1, * FROM by_advertiser_rows
    UNION ALL SELECT 2, * FROM by_slot_rows UNION ALL SELECT 3, * FROM by_city_rows
    UNION ALL SELECT 4, * FROM by_creative_rows)""",
    "places AS (SELECT *, count(*) OVER () AS width FROM codes WHERE column_name = 'app_cate_id')",
    """SELECT * EXCLUDE (log_name) FROM cells
    UNION ALL SELECT row_no, (SELECT count(*) FROM catalog) + hop_no * width + code, share, label
    FROM shares JOIN logs USING (row_no) JOIN places ON category_value = CAST(prop AS VARCHAR)""",
)

REDUNDANT_INDICATORS = build_statement(
    *_SCORING_CTES,
    """supports AS (
    SELECT feature_idx, block_name, slot_value, count(*) FILTER (label >= 0) AS n_rows,
           min(feature_idx) OVER (PARTITION BY list(row_no ORDER BY row_no) FILTER (label >= 0))
               AS first_idx
    FROM catalog LEFT JOIN cells USING (feature_idx)
    WHERE kind IN ('category', 'tag') GROUP BY feature_idx, block_name, slot_value)""",
    """SELECT * EXCLUDE (first_idx, n_labelled),
        CASE WHEN n_rows = 0 THEN 'unused' WHEN n_rows = n_labelled THEN 'constant'
             WHEN first_idx < feature_idx THEN 'duplicate' ELSE 'kept' END AS status,
        if(status = 'duplicate', first_idx, NULL) AS same_as
    FROM (SELECT *, (SELECT count(*) FROM logs WHERE label >= 0) AS n_labelled FROM supports)""",
)

FEATURE_VECTORS = build_statement(
    *_SCORING_CTES,
    """SELECT log_name, row_no, label, CAST((SELECT count(*) FROM catalog) AS INT) AS width,
        CAST(count(*) AS INT) AS n_nonzero, fsum(feature_value) AS value_sum
    FROM cells GROUP BY log_name, row_no, label""",
)

CHI2_FEATURE_SCORES = build_statement(*_SCORING_CTES, _CHI2_CTE, "SELECT * FROM scores")

SELECT_TOP_FEATURES = build_statement(
    *_SCORING_CTES, _CHI2_CTE, _SELECTED_FEATURES_CTE, "SELECT * FROM selected"
)

PERCENTILE_SELECTION_SWEEP = build_statement(
    *_SCORING_CTES,
    _CHI2_CTE,
    """scored AS (
    SELECT feature_idx, coalesce(round(any_value(chi2), 9), -1) AS score,
           count(*) FILTER (label >= 0) AS n_cells
    FROM scores LEFT JOIN cells USING (feature_idx) GROUP BY feature_idx)""",
    """thresholds AS (
    SELECT percentile, n * percentile // 100 AS quota, (n - 1) * (100 - percentile) AS place,
           ascending[place // 100 + 1] AS below,
           below + (ascending[(place + 99) // 100 + 1] - below) * (place % 100) / 100 AS threshold
    FROM (SELECT unnest(range(1, 101)) AS percentile, count(*) AS n,
                 list(score ORDER BY score) AS ascending FROM scored))""",
    """survivors AS (
    SELECT * FROM thresholds JOIN scored ON score >= threshold
    QUALIFY row_number() OVER (PARTITION BY percentile ORDER BY score DESC, feature_idx) <= quota
         OR score > threshold)""",
    """SELECT CAST(percentile AS INT) AS percentile, threshold, count(feature_idx) AS n_kept,
        first(feature_idx ORDER BY score, feature_idx DESC) AS last_idx,
        CAST(coalesce(sum(n_cells), 0) AS BIGINT) AS n_cells
    FROM thresholds LEFT JOIN survivors USING (percentile, threshold) GROUP BY ALL""",
)

SELECTED_FEATURE_MATRIX = build_statement(
    *_SCORING_CTES,
    _CHI2_CTE,
    _SELECTED_FEATURES_CTE,
    """SELECT log_name, row_no, selected_idx, feature_value
    FROM cells JOIN selected USING (feature_idx)""",
)

SAVE_FEATURE_STORE = build_statement(
    *_build_matrix_ctes(
        COMBINED_LOGS_CTE, SCORING_FEATURES.indicators(), [_INDICATOR_SLOTS]
    ),
    "SELECT log_name, row_no, feature_idx, if(label = -1, 'score', 'train') AS split FROM cells",
)


def _store_request_sql(
    request_no: int, outcome: str, logs_cte: str, min_tag_rows: int
) -> str:
    spec = FeatureSpec(categories=CATEGORIES, min_tag_rows=min_tag_rows)
    counts_sql = f"""SELECT {request_no} AS request_no, '{outcome}' AS outcome,
        (SELECT count(*) FROM logs) AS n_rows, (SELECT count(*) FROM catalog) AS n_features,
        (SELECT count(*) FROM cells) AS n_ones"""
    return f"({build_statement(*_build_matrix_ctes(logs_cte, spec, [_INDICATOR_SLOTS]), counts_sql)})"


REUSE_FEATURE_STORE = " UNION ALL ".join(
    [
        _store_request_sql(1, "built", TRAINING_LOG_CTE, 200),
        _store_request_sql(2, "reused", TRAINING_LOG_CTE, 200),
        _store_request_sql(3, "built", TRAINING_LOG_CTE, 20),
        _store_request_sql(4, "built", COMBINED_LOGS_CTE, 20),
        _store_request_sql(5, "built", COMBINED_LOGS_CTE, 20),
        _store_request_sql(6, "reused", COMBINED_LOGS_CTE, 20),
    ]
)

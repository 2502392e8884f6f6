"""DuckDB SQL for those results of :mod:`clickloom.queries.sketches` that come out exact."""

from clickloom.queries.inputs_sql import (
    COMBINED_LOGS_CTE,
    TOKENS_CTE,
    TRAINING_LOG_CTE,
    pair_values_cte,
    pooled_rates,
    build_statement,
)
from clickloom.settings import RATE_PAIRS

APPROX_FREQUENT_TAGS = build_statement(
    COMBINED_LOGS_CTE,
    TOKENS_CTE,
    """SELECT token, count(*) AS estimated_rows FROM tokens
    GROUP BY token HAVING 100 * count(*) >= (SELECT count(*) FROM logs)""",
)

APPROX_FEATURE_BIN_EDGES = build_statement(
    TRAINING_LOG_CTE,
    pair_values_cte(RATE_PAIRS),
    pooled_rates(),
    """quantities AS (
    SELECT src_column || '/' || dest_column AS block_name, rate AS quantity
    FROM rated WHERE label >= 0
    UNION ALL SELECT unnest(['creative_width', 'creative_height', 'hour']),
        unnest([creative_width, creative_height, hour]) FROM logs WHERE label >= 0)""",
    """SELECT block_name, CAST(edge_no AS INT) AS edge_no,
        ordered[(edge_no * len(ordered) + 149) // 150] AS edge
    FROM (SELECT block_name, list(quantity ORDER BY quantity) AS ordered,
                 unnest(range(1, 150)) AS edge_no
          FROM quantities GROUP BY block_name)""",
)

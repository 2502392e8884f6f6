"""The results of :mod:`clickloom.queries.categories` in DuckDB SQL."""

from clickloom.queries.inputs_sql import (
    COMBINED_LOGS_CTE,
    category_values_cte,
    build_statement,
)
from clickloom.settings import CATEGORIES

_ENCODED_CTES = (
    COMBINED_LOGS_CTE,
    category_values_cte(CATEGORIES),
    "coded AS (SELECT * FROM vals JOIN codes USING (column_no, column_name, category_value))",
)

FIRST_SEEN_DICTIONARY = build_statement(
    *_ENCODED_CTES, "SELECT column_name, category_value, code, n_rows FROM codes"
)

ENCODE_IMPRESSIONS = build_statement(
    *_ENCODED_CTES,
    f"""wide AS (
    SELECT log_name, row_no,
        {", ".join(f"max(code) FILTER (column_name = '{c}') AS {c}" for c in CATEGORIES)}
    FROM coded GROUP BY log_name, row_no)""",
    """SELECT log_name, row_no, instance_id, label, creative_width, creative_height, hour,
        wide.* EXCLUDE (log_name, row_no), least(wide.make, 200) AS make_cate
    FROM logs JOIN wide USING (log_name, row_no)""",
)

EXTEND_DICTIONARY = build_statement(
    *_ENCODED_CTES,
    """SELECT column_name, category_value, code,
        min(if(log_name = 'train_log', 1, 2)) AS first_load,
        max(if(log_name = 'train_log', 1, 2)) AS last_load, count(*) AS n_rows
    FROM coded GROUP BY column_name, category_value, code""",
)

MAKE_BUCKETS = build_statement(
    *_ENCODED_CTES,
    """SELECT least(code, 200) AS make_cate, arg_min(category_value, code) AS first_make,
        count(DISTINCT code) AS n_makes, count(*) AS n_rows,
        count(*) FILTER (label >= 0) AS labelled_rows, count(*) FILTER (label = 1) AS n_clicks
    FROM coded WHERE column_name = 'make' GROUP BY make_cate""",
)

ONE_HOT_FEATURES = build_statement(
    *_ENCODED_CTES,
    """SELECT log_name, row_no, column_name,
        dense_rank() OVER (ORDER BY column_no, code) - 1 AS feature_idx FROM coded""",
)

"""Common table expressions (CTEs) shared by the DuckDB statements.

``COMBINED_LOGS_CTE``, ``TRAINING_LOG_CTE`` and ``HOLDOUT_SPLIT_CTE`` each define ``logs``, the
cleaned rows with their order in ``pos``. The other fragments build on ``logs``.
"""

from __future__ import annotations

from collections.abc import Sequence

from clickloom.schema import SCORE_LOG_SCHEMA
from clickloom.settings import RatePair


def build_statement(*fragments: str) -> str:
    """Build a SQL statement from CTEs and a final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(fragments[:-1]) + "\n" + fragments[-1]


def loss(label: str, probability: str) -> str:
    """Build the SQL expression for per-row log loss."""
    p = f"least(greatest({probability}, 1e-15), 1 - 1e-15)"
    return f"-({label} * ln({p}) + (1 - {label}) * ln(1 - {p}))"


def _fill_null_sql(name: str, data_type: str) -> str:
    value = f'CAST("{name}" AS INT)' if data_type == "boolean" else f'"{name}"'
    sentinel = "'-1'" if data_type == "string" else "-1"
    return f'coalesce({value}, {sentinel}) AS "{name}"'


_CLEANED_COLUMNS = f"""
    {", ".join(_fill_null_sql(f.name, f.dataType.simpleString()) for f in SCORE_LOG_SCHEMA)},
    split_part(coalesce(advert_industry_inner, '-1'), '_', 1) AS advert_industry_inner_1,
    CAST(day(make_timestamp(time * 1000000)) AS INT) AS day,
    CAST(hour(make_timestamp(time * 1000000)) AS INT) AS hour,
    CAST(make_timestamp(time * 1000000) AS DATE) AS log_date"""

_LABEL = "CASE WHEN click IN (0, 1) THEN click ELSE -1 END AS label"

COMBINED_LOGS_CTE = f"""logs AS (
    SELECT log_name, {_CLEANED_COLUMNS}, {_LABEL},
           row_number() OVER (ORDER BY log_name DESC, row_no) AS pos
    FROM (SELECT 'train_log' AS log_name, * FROM train_log
          UNION ALL BY NAME SELECT 'score_log' AS log_name, * FROM score_log))"""

TRAINING_LOG_CTE = f"""logs AS (
    SELECT 'train_log' AS log_name, {_CLEANED_COLUMNS}, {_LABEL}, row_no AS pos FROM train_log)"""

HOLDOUT_SPLIT_CTE = f"""logs AS (
    SELECT *, CASE WHEN day = 2 THEN -1 ELSE click END AS label,
           row_number() OVER (ORDER BY day = 2, row_no) AS pos
    FROM (SELECT 'train_log' AS log_name, {_CLEANED_COLUMNS}, click
          FROM train_log WHERE click IN (0, 1)))"""

TOKENS_CTE = r"""token_lists AS (
    SELECT *, regexp_extract_all(lower(user_tags), '[\p{L}\p{N}_]{2,}') AS found FROM logs),
tokens AS (
    SELECT log_name, row_no, time, label, unnest(list_distinct(found)) AS token FROM token_lists)"""


def vocabulary(min_rows: int) -> str:
    """Build the ``vocabulary`` CTE from ``tokens``."""
    return f"""vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY token) - 1 AS token_idx, count(*) AS n_rows
    FROM tokens GROUP BY token HAVING count(*) >= {min_rows})"""


def category_values_cte(columns: Sequence[str]) -> str:
    """Build the CTEs ``vals`` (one row per log row and column) and ``codes`` (first-seen order)."""
    selects = " UNION ALL ".join(
        f"""SELECT log_name, row_no, time, pos, label, {i} AS column_no, '{name}' AS column_name,
            CAST({name} AS VARCHAR) AS category_value FROM logs"""
        for i, name in enumerate(columns)
    )
    return f"""vals AS ({selects}),
codes AS (
    SELECT column_no, column_name, category_value, count(*) AS n_rows,
           CAST(row_number() OVER (PARTITION BY column_no ORDER BY min(pos)) - 1 AS INT) AS code
    FROM vals GROUP BY column_no, column_name, category_value)"""


def pair_values_cte(pairs: Sequence[RatePair]) -> str:
    """Build the ``paired`` CTE, with one row per log row and pair.

    ``slot_order`` is the sort key for the pair's slots.
    """
    selects = " UNION ALL ".join(
        f"""SELECT log_name, row_no, instance_id, label, day, log_date, {i} AS pair_no,
            '{src}' AS src_column, '{dest}' AS dest_column,
            CAST({src} AS VARCHAR) AS src_value, CAST({dest} AS VARCHAR) AS dest_value,
            {src if src in ("creative_width", "creative_height") else "pos"} AS slot_order
            FROM bucketed""" for i, (src, dest, _) in enumerate(pairs)
    )
    return f"""bucketed AS (
    SELECT * FROM logs JOIN (
        SELECT make, least(row_number() OVER (ORDER BY min(pos)) - 1, 200) AS make_cate
        FROM logs GROUP BY make) USING (make)),
paired AS ({selects})"""


def pooled_rates(train_filter: str = "label >= 0") -> str:
    """Build the ``rates`` and ``rated`` CTEs.

    ``rates`` aggregates the ``paired`` rows that match ``train_filter``, and ``rated`` left joins
    the result back to all of ``paired``.
    """
    return f"""rates AS (
    SELECT *, (src_clicks + pair_clicks) / (src_rows + pair_rows) AS rate FROM (
        SELECT pair_no, src_value, dest_value,
               count(*) AS pair_rows, CAST(sum(label) AS BIGINT) AS pair_clicks,
               CAST(sum(count(*)) OVER parent AS BIGINT) AS src_rows,
               CAST(sum(sum(label)) OVER parent AS BIGINT) AS src_clicks
        FROM paired WHERE {train_filter} GROUP BY pair_no, src_value, dest_value
        WINDOW parent AS (PARTITION BY pair_no, src_value))),
rated AS (SELECT * FROM paired LEFT JOIN rates USING (pair_no, src_value, dest_value))"""

"""The results of :mod:`clickloom.queries.tags` in DuckDB SQL."""

from clickloom.queries.inputs_sql import (
    COMBINED_LOGS_CTE,
    TOKENS_CTE,
    build_statement,
    vocabulary,
)

TOKENIZE_TAGS = build_statement(
    COMBINED_LOGS_CTE,
    TOKENS_CTE,
    """SELECT log_name, row_no, CAST(unnest(range(len(found))) AS INT) AS token_no,
        unnest(found) AS token FROM token_lists""",
)

TAG_VOCABULARY = build_statement(
    COMBINED_LOGS_CTE, TOKENS_CTE, vocabulary(20), "SELECT * FROM vocabulary"
)

TAG_MULTI_HOT = build_statement(
    COMBINED_LOGS_CTE,
    TOKENS_CTE,
    vocabulary(200),
    "SELECT log_name, row_no, token_idx, token FROM tokens JOIN vocabulary USING (token)",
)

TAG_THRESHOLD_SWEEP = build_statement(
    COMBINED_LOGS_CTE,
    TOKENS_CTE,
    """counted AS (
    SELECT token, log_name || row_no AS log_row, count(*) OVER (PARTITION BY token) AS n_rows
    FROM tokens)""",
    """SELECT min_rows, count(DISTINCT token) AS n_tokens, count(token) AS n_ones,
        count(DISTINCT log_row) AS covered_rows
    FROM (SELECT unnest([1, 2, 5, 20, 200, 2000]) AS min_rows)
    LEFT JOIN counted ON n_rows >= min_rows GROUP BY min_rows""",
)

TAG_CLICK_STATS = build_statement(
    COMBINED_LOGS_CTE,
    TOKENS_CTE,
    """SELECT token, count(*) FILTER (label >= 0) AS impressions,
        count(*) FILTER (label = 1) AS n_clicks, avg(label) FILTER (label >= 0) AS click_rate,
        click_rate / (SELECT nullif(avg(label), 0) FROM logs WHERE label >= 0) AS lift
    FROM tokens GROUP BY token HAVING count(*) >= 20""",
)

REFRESH_TAG_VOCABULARY = build_statement(
    COMBINED_LOGS_CTE,
    TOKENS_CTE,
    """counts AS (
    SELECT token, count(*) FILTER (log_name = 'train_log') AS old_rows, count(*) AS new_rows
    FROM tokens GROUP BY token HAVING count(*) >= 20)""",
    """SELECT *, CASE WHEN old_rows >= 20
            THEN row_number() OVER (PARTITION BY old_rows >= 20 ORDER BY token) - 1 END AS old_idx,
        row_number() OVER (ORDER BY token) - 1 AS new_idx
    FROM counts""",
)

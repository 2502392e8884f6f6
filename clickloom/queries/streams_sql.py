"""The final results of :mod:`clickloom.queries.streams` in DuckDB SQL."""

from clickloom.queries.inputs_sql import (
    COMBINED_LOGS_CTE,
    TOKENS_CTE,
    TRAINING_LOG_CTE,
    category_values_cte,
    loss,
    pair_values_cte,
    pooled_rates,
    build_statement,
)
from clickloom.queries.scores_sql import USABLE_SCORES_CTE
from clickloom.settings import CATEGORIES, RATE_PAIRS

STREAM_POOLED_RATES = build_statement(
    TRAINING_LOG_CTE,
    """SELECT advert_id, inner_slot_id, count(*) AS pair_rows,
        CAST(sum(label) AS BIGINT) AS pair_clicks,
        CAST(sum(count(*)) OVER parent AS BIGINT) AS src_rows,
        CAST(sum(sum(label)) OVER parent AS BIGINT) AS src_clicks,
        (src_clicks + pair_clicks) / (src_rows + pair_rows) AS rate
    FROM logs WHERE label >= 0 GROUP BY advert_id, inner_slot_id
    WINDOW parent AS (PARTITION BY advert_id)""",
)

STREAM_RECENT_PAIR_RATES = build_statement(
    TRAINING_LOG_CTE,
    """windowed AS (
    SELECT (time // 21600 - unnest([0, 1, 2, 3])) * 21600 AS window_start,
           campaign_id, app_cate_id, label
    FROM logs WHERE label >= 0)""",
    """SELECT window_start, campaign_id, app_cate_id, count(*) AS pair_rows,
        CAST(sum(label) AS BIGINT) AS pair_clicks,
        (sum(sum(label)) OVER parent + sum(label)) / (sum(count(*)) OVER parent + count(*)) AS rate
    FROM windowed GROUP BY window_start, campaign_id, app_cate_id
    WINDOW parent AS (PARTITION BY window_start, campaign_id)""",
)

STREAM_HOURLY_SLOT_CTR = build_statement(
    TRAINING_LOG_CTE,
    """SELECT inner_slot_id, time // 3600 * 3600 AS hour_start, count(*) AS impressions,
        count(*) FILTER (label >= 0) AS labelled_rows, count(*) FILTER (label = 1) AS n_clicks,
        avg(label) FILTER (label >= 0) AS click_rate
    FROM logs GROUP BY ALL""",
)

STREAM_TAG_VOCABULARY = build_statement(
    TRAINING_LOG_CTE,
    TOKENS_CTE,
    """SELECT token, count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time
    FROM tokens GROUP BY token HAVING count(*) >= 20""",
)

STREAM_NEW_CATEGORIES = build_statement(
    COMBINED_LOGS_CTE,
    category_values_cte(CATEGORIES),
    """SELECT column_name, category_value, count(*) AS n_rows, min(row_no) AS first_row_no,
        min(time) AS first_time
    FROM vals GROUP BY column_name, category_value HAVING bool_and(log_name = 'score_log')""",
)

STREAM_RATE_FEATURES = build_statement(
    COMBINED_LOGS_CTE,
    pair_values_cte(RATE_PAIRS),
    pooled_rates(),
    """SELECT row_no, pair_no, instance_id, coalesce(rated.rate, 0) AS rate
    FROM rated WHERE log_name = 'score_log'""",
)

STREAM_FOLD_ENSEMBLE = build_statement(
    USABLE_SCORES_CTE,
    """SELECT run_name, instance_id, sum(score) / 5 AS predicted_score
    FROM usable GROUP BY run_name, instance_id HAVING count(*) = 5""",
)

STREAM_SCORE_MONITOR = build_statement(
    USABLE_SCORES_CTE,
    f"""SELECT run_name, time // 3600 * 3600 AS hour_start, count(*) AS n_matches,
        avg(click) AS base_rate, avg(score) AS mean_score,
        avg({loss("click", "score")}) AS log_loss
    FROM usable JOIN train_log USING (instance_id) WHERE click IN (0, 1) GROUP BY ALL""",
)

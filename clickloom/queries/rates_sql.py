"""The results of :mod:`clickloom.queries.rates` in DuckDB SQL, computed row by row."""

from clickloom.operators.rate_diagnostics import candidate_pairs
from clickloom.queries.inputs_sql import (
    COMBINED_LOGS_CTE,
    HOLDOUT_SPLIT_CTE,
    TRAINING_LOG_CTE,
    loss,
    pair_values_cte,
    pooled_rates,
    build_statement,
)
from clickloom.settings import RATE_PAIRS, RatePair

POOLED_PAIR_RATES = build_statement(
    TRAINING_LOG_CTE,
    pair_values_cte(RATE_PAIRS),
    pooled_rates(),
    """SELECT DISTINCT src_column, dest_column, src_value, dest_value,
        pair_rows, pair_clicks, src_rows, src_clicks, rate FROM rated WHERE label >= 0""",
)

HOLDOUT_RATE_LOOKUP = build_statement(
    HOLDOUT_SPLIT_CTE,
    pair_values_cte([RatePair("advert_id", "inner_slot_id")]),
    pooled_rates(),
    """SELECT row_no, instance_id, rated.rate IS NOT NULL AS seen, coalesce(rated.rate, 0) AS rate
    FROM rated WHERE day = 2""",
)

CTR_FEATURE_BANK = build_statement(
    COMBINED_LOGS_CTE,
    pair_values_cte(RATE_PAIRS),
    pooled_rates(),
    """slots AS (
    SELECT pair_no, src_value,
           row_number() OVER (ORDER BY pair_no, min(slot_order)) - 1 AS feature_idx
    FROM paired GROUP BY pair_no, src_value)""",
    """SELECT log_name, row_no, pair_no, feature_idx, coalesce(rated.rate, 0) AS rate
    FROM rated JOIN slots USING (pair_no, src_value)""",
)

CTR_CONTEXT_MEANS = build_statement(
    HOLDOUT_SPLIT_CTE,
    pair_values_cte([RatePair("creative_width", "app_id")]),
    pooled_rates(),
    """contexts AS (
    SELECT unnest(['osv', 'model']) AS context_column, unnest([osv, model]) AS context_value,
           creative_width, coalesce(rate, 0) AS own_rate
    FROM logs JOIN rated USING (row_no))""",
    """SELECT context_column, context_value, creative_width,
        CAST(sum(count(*)) OVER whole AS BIGINT) AS group_rows,
        sum(own_rate) / sum(count(*)) OVER whole AS mean_rate
    FROM contexts GROUP BY context_column, context_value, creative_width
    WINDOW whole AS (PARTITION BY context_column, context_value)""",
)

PAST_DAYS_RATES = build_statement(
    COMBINED_LOGS_CTE,
    """history AS (
    SELECT now.campaign_id, now.inner_slot_id, now.log_date,
           count(past.label) AS src_rows, sum(past.label) AS src_clicks,
           count(*) FILTER (past.inner_slot_id = now.inner_slot_id) AS pair_rows,
           sum(past.label) FILTER (past.inner_slot_id = now.inner_slot_id) AS pair_clicks
    FROM (SELECT DISTINCT campaign_id, inner_slot_id, log_date FROM logs) now
    LEFT JOIN (SELECT * FROM logs WHERE label >= 0) past
           ON past.campaign_id = now.campaign_id AND past.log_date < now.log_date
    GROUP BY ALL)""",
    """SELECT log_name, row_no, src_rows, pair_rows,
        if(pair_rows = 0, 0, (src_clicks + pair_clicks) / (src_rows + pair_rows)) AS rate
    FROM logs JOIN history USING (campaign_id, inner_slot_id, log_date)""",
)

MERGE_DAILY_PAIR_RATES = build_statement(
    TRAINING_LOG_CTE,
    """SELECT campaign_id, app_id, count(*) AS pair_rows, CAST(sum(label) AS BIGINT) AS pair_clicks,
        count(DISTINCT log_date) AS n_dates, max(log_date) AS last_date,
        (sum(sum(label)) OVER parent + sum(label)) / (sum(count(*)) OVER parent + count(*)) AS rate
    FROM logs WHERE label >= 0 GROUP BY campaign_id, app_id
    WINDOW parent AS (PARTITION BY campaign_id)""",
)

UNSEEN_PAIR_COVERAGE = build_statement(
    COMBINED_LOGS_CTE,
    pair_values_cte(RATE_PAIRS),
    pooled_rates(),
    """outcomes AS (
    SELECT src_column, dest_column,
           CASE WHEN log_name = 'train_log' THEN NULL WHEN known IS NULL THEN 'unknown_src'
                WHEN rate IS NULL THEN 'unknown_pair' WHEN rate = 0 THEN 'zero_rate'
                ELSE 'positive_rate' END AS outcome
    FROM rated LEFT JOIN (SELECT DISTINCT pair_no, src_value, true AS known FROM rates)
    USING (pair_no, src_value))""",
    """SELECT src_column, dest_column, count(*) FILTER (outcome = 'unknown_src') AS unknown_src,
        count(*) FILTER (outcome = 'unknown_pair') AS unknown_pair,
        count(*) FILTER (outcome = 'zero_rate') AS zero_rate,
        count(*) FILTER (outcome = 'positive_rate') AS positive_rate
    FROM outcomes GROUP BY ALL""",
)

_HOLDOUT_ESTIMATE_CTES = (
    pooled_rates("label >= 0 AND day <> 2"),
    """estimates AS (
    SELECT *, coalesce(rate, (SELECT avg(label) FROM logs WHERE label >= 0 AND day <> 2)) AS p
    FROM rated WHERE label >= 0 AND day = 2 AND EXISTS (SELECT 1 FROM rates))""",
)

PAIR_SCREENING = build_statement(
    TRAINING_LOG_CTE,
    pair_values_cte(candidate_pairs(RATE_PAIRS)),
    *_HOLDOUT_ESTIMATE_CTES,
    f"""losses AS (
    SELECT src_column, dest_column, count(*) FILTER (rate IS NULL) AS unseen_rows,
           avg({loss("label", "p")}) AS log_loss
    FROM estimates GROUP BY ALL)""",
    """SELECT *, CAST(row_number() OVER (ORDER BY round(log_loss, 9), src_column, dest_column)
        AS INT) AS place FROM losses""",
)

GREEDY_PAIR_SELECTION = build_statement(
    TRAINING_LOG_CTE,
    pair_values_cte(RATE_PAIRS),
    *_HOLDOUT_ESTIMATE_CTES,
    f"""steps (step_no, chosen, src_column, dest_column, log_loss) AS (
    SELECT 0, CAST([] AS INT[]), '', '', CAST(0 AS DOUBLE)
    UNION ALL
    SELECT step_no + 1, list_append(chosen, pair_no), src_column, dest_column,
           avg({loss("label", "mean_p")}) AS tried_loss
    FROM (SELECT step_no, chosen, added.pair_no, added.src_column, added.dest_column,
                 added.row_no, added.label, avg(used.p) AS mean_p
          FROM steps JOIN estimates added ON NOT list_contains(chosen, added.pair_no)
          JOIN estimates used ON used.row_no = added.row_no
          WHERE used.pair_no = added.pair_no OR list_contains(chosen, used.pair_no)
          GROUP BY ALL)
    GROUP BY step_no, chosen, pair_no, src_column, dest_column
    QUALIFY row_number() OVER (ORDER BY round(tried_loss, 9), pair_no) = 1)""",
    "SELECT step_no, src_column, dest_column, log_loss FROM steps WHERE step_no > 0",
)

LEAVE_ONE_DAY_OUT_LOSS = build_statement(
    TRAINING_LOG_CTE,
    pair_values_cte(RATE_PAIRS),
    """elsewhere AS (
    SELECT held.log_date, pair_no, src_value, dest_value,
           (sum(sum(label)) OVER parent + sum(label)) / (sum(count(*)) OVER parent + count(*))
               AS rate
    FROM (SELECT DISTINCT log_date FROM logs) held
    JOIN paired ON paired.log_date <> held.log_date AND label >= 0
    GROUP BY held.log_date, pair_no, src_value, dest_value
    WINDOW parent AS (PARTITION BY held.log_date, pair_no, src_value))""",
    """estimates AS (
    SELECT *, coalesce(rate, (SELECT avg(label) FROM logs
                              WHERE label >= 0 AND logs.log_date <> paired.log_date)) AS p
    FROM paired LEFT JOIN elsewhere USING (log_date, pair_no, src_value, dest_value))""",
    f"""SELECT log_date, src_column, dest_column, count(*) AS impressions,
        count(*) FILTER (rate IS NULL) AS unseen_rows, avg({loss("label", "p")}) AS log_loss
    FROM estimates WHERE label >= 0 AND p IS NOT NULL GROUP BY ALL""",
)

RATE_LEAKAGE_AUDIT = build_statement(
    TRAINING_LOG_CTE,
    pair_values_cte(RATE_PAIRS),
    pooled_rates(),
    """left_out AS (
    SELECT *, (src_clicks + pair_clicks - 2 * label) / nullif(src_rows + pair_rows - 2, 0) AS p
    FROM rated WHERE label >= 0)""",
    f"""SELECT src_column, dest_column, count(*) FILTER (pair_rows = 1) AS lone_rows,
        count(*) FILTER (pair_rows > 1) AS shared_rows,
        avg({loss("label", "rate")}) FILTER (pair_rows > 1) AS own_loss,
        avg({loss("label", "p")}) FILTER (pair_rows > 1) AS left_out_loss
    FROM left_out GROUP BY ALL""",
)

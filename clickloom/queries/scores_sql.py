"""The results of :mod:`clickloom.queries.scores` in DuckDB SQL."""

from clickloom.queries.inputs_sql import loss, build_statement

USABLE_SCORES_CTE = (
    "usable AS (SELECT DISTINCT * FROM shadow_scores WHERE score BETWEEN 0 AND 1)"
)

_MATCHED_SCORE_CTES = (
    USABLE_SCORES_CTE,
    """averaged AS (
    SELECT run_name, instance_id, CAST(count(*) AS INT) AS n_folds, avg(score) AS p
    FROM usable GROUP BY ALL)""",
    """truth AS (
    SELECT instance_id, max(click) AS y FROM train_log WHERE click IN (0, 1) GROUP BY ALL)""",
    f"""matched AS (
    SELECT *, {loss("y", "p")} AS id_loss FROM averaged JOIN truth USING (instance_id))""",
    "matched_folds AS (SELECT * FROM usable JOIN truth USING (instance_id))",
)

EXPORT_ENSEMBLE_SCORES = build_statement(
    *_MATCHED_SCORE_CTES,
    "SELECT run_name, instance_id, p AS predicted_score FROM averaged",
)

FOLD_SCORE_MEANS = build_statement(
    *_MATCHED_SCORE_CTES,
    """SELECT run_name, fold, count(*) AS n_ids, avg(score) AS mean_score FROM usable GROUP BY ALL
    UNION ALL SELECT run_name, -1, count(*), avg(p) FROM averaged GROUP BY run_name""",
)

ALIGN_SCORES_WITH_TRUTH = build_statement(
    *_MATCHED_SCORE_CTES,
    """SELECT run_name, instance_id, n_folds, p AS predicted_score, y AS click,
        CASE WHEN y IS NOT NULL THEN 'matched'
             WHEN instance_id IN (SELECT instance_id FROM train_log) THEN 'unlabelled'
             ELSE 'unknown' END AS status
    FROM averaged LEFT JOIN truth USING (instance_id)""",
)

ENSEMBLE_LOG_LOSS = build_statement(
    *_MATCHED_SCORE_CTES,
    f"""SELECT run_name, count(*) AS n_ids, avg(y) AS base_rate, avg(p) AS mean_score,
        avg(id_loss) AS log_loss, {loss("avg(y)", "avg(y)")} AS constant_loss
    FROM matched GROUP BY run_name""",
)

FOLD_MODEL_METRICS = build_statement(
    *_MATCHED_SCORE_CTES,
    """ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_name, fold ORDER BY score)
            + (count(*) OVER (PARTITION BY run_name, fold, score) - 1) / 2 AS mid_rank
    FROM matched_folds)""",
    f"""models AS (
    SELECT run_name, fold, count(*) AS n_ids, CAST(sum(y) AS BIGINT) AS n_clicks,
           avg({loss("y", "score")}) AS log_loss,
           (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
    FROM ranked GROUP BY run_name, fold)""",
    "SELECT *, avg(log_loss) OVER (PARTITION BY run_name) AS run_mean_loss FROM models",
)

SEGMENT_LOG_LOSS = build_statement(
    *_MATCHED_SCORE_CTES,
    """segments AS (
    SELECT instance_id, unnest(['advert_id', 'app_cate_id', 'inner_slot_id']) AS column_name,
           unnest([CAST(advert_id AS VARCHAR), CAST(app_cate_id AS VARCHAR), inner_slot_id]) AS raw
    FROM (SELECT * FROM train_log
          QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY row_no) = 1))""",
    """SELECT run_name, column_name, coalesce(raw, '-1') AS segment_value, count(*) AS n_ids,
        avg(y) AS base_rate, avg(p) AS mean_score, avg(id_loss) AS log_loss
    FROM matched JOIN segments USING (instance_id) GROUP BY ALL""",
)

SCORE_CALIBRATION = build_statement(
    *_MATCHED_SCORE_CTES,
    """SELECT run_name, CAST(least(floor(10 * score), 9) AS INT) AS bucket, count(*) AS n_scores,
        CAST(sum(y) AS BIGINT) AS n_clicks, avg(score) AS mean_score, avg(y) AS click_rate,
        count(*) / sum(count(*)) OVER (PARTITION BY run_name) AS score_share
    FROM matched_folds GROUP BY run_name, bucket""",
)

COMPARE_RUNS = build_statement(
    *_MATCHED_SCORE_CTES,
    """SELECT a.run_name AS first_run, b.run_name AS second_run, count(*) AS n_ids,
        avg(a.id_loss) AS first_loss, avg(b.id_loss) AS second_loss,
        avg(a.id_loss - b.id_loss) AS mean_diff,
        stddev_samp(a.id_loss - b.id_loss) / sqrt(count(*)) AS std_error
    FROM matched a JOIN matched b ON a.instance_id = b.instance_id AND a.run_name < b.run_name
    GROUP BY ALL""",
)

"""The results of :mod:`clickloom.queries.logs` in DuckDB SQL."""

from clickloom.queries.inputs_sql import (
    COMBINED_LOGS_CTE,
    HOLDOUT_SPLIT_CTE,
    TRAINING_LOG_CTE,
    category_values_cte,
    loss,
    build_statement,
)
from clickloom.schema import IMPRESSION_SCHEMA, SCORE_LOG_SCHEMA, TRAIN_LOG_SCHEMA
from clickloom.settings import CATEGORIES


def _cast_field_sql(name: str, data_type: str) -> str:
    raw_col = f"raw_{name}"
    if data_type == "string":
        return raw_col
    if data_type == "boolean":
        return (
            f"CASE lower({raw_col}) WHEN 'true' THEN true WHEN 'false' THEN false END"
        )
    return rf"""CASE WHEN regexp_full_match({raw_col}, '-?[0-9]+(\.0)?')
        THEN TRY_CAST(split_part({raw_col}, '.', 1) AS {data_type}) END"""


_RAW_FIELDS = ", ".join(
    f"""CASE WHEN fields[list_position(names, '{name}')]
        NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')
        THEN fields[list_position(names, '{name}')] END AS raw_{name}"""
    for name in IMPRESSION_SCHEMA.names
)
_TYPED_FIELDS = ", ".join(
    f'{_cast_field_sql(f.name, f.dataType.simpleString())} AS "{f.name}"'
    for f in IMPRESSION_SCHEMA
)
_TYPE_MISMATCH_CONDITION = " OR ".join(
    f'(raw_{name} IS NOT NULL AND "{name}" IS NULL)' for name in IMPRESSION_SCHEMA.names
)

PARSED_LINES_CTE = f"""headers AS (
    SELECT file_name, min(line_id) FILTER (line_text <> '') AS header_id,
           string_split(coalesce(arg_min(line_text, line_id) FILTER (line_text <> ''), ''), chr(9))
               AS names
    FROM log_lines GROUP BY file_name),
raw AS (
    SELECT line_id, file_name, len(fields) > len(names) AS overlong, {_RAW_FIELDS}
    FROM (SELECT *, string_split(line_text, chr(9)) AS fields FROM log_lines)
    JOIN headers USING (file_name) WHERE line_text <> '' AND line_id > header_id),
parsed AS (
    SELECT *, CASE WHEN overlong THEN 'too_many_fields' WHEN {_TYPE_MISMATCH_CONDITION} THEN 'bad_value'
                   WHEN instance_id IS NULL OR time IS NULL OR creative_width IS NULL
                        OR creative_height IS NULL THEN 'missing_required'
                   ELSE 'accepted' END AS outcome
    FROM (SELECT *, {_TYPED_FIELDS} FROM raw))"""

INGEST_LOG_FILES = build_statement(
    PARSED_LINES_CTE,
    f"""SELECT line_id, file_name, {", ".join(IMPRESSION_SCHEMA.names)}
    FROM parsed WHERE outcome = 'accepted'""",
)

QUARANTINED_LOG_LINES = build_statement(
    PARSED_LINES_CTE,
    """SELECT log_lines.*, outcome AS reason
    FROM parsed JOIN log_lines USING (line_id) WHERE outcome <> 'accepted'""",
)

INFER_LOG_SCHEMA = build_statement(
    PARSED_LINES_CTE,
    """file_rows AS (
    SELECT file_name, string_split(line_text, chr(9)) AS fields
    FROM log_lines JOIN headers USING (file_name)
    WHERE line_text <> '' AND fields <> names AND len(fields) <= len(names))""",
    r"""readings AS (
    SELECT file_name, column_no, column_name, fields,
        if(fields[column_no + 1] IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'),
           NULL, fields[column_no + 1]) AS field,
        if(regexp_full_match(field, '[+-]?[0-9]+'), TRY_CAST(field AS BIGINT), NULL) AS whole,
        if(whole IS NOT NULL OR regexp_full_match(
               field, '[+-]?(([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[0-9]+[eE][+-]?[0-9]+)'),
           TRY_CAST(field AS DOUBLE), NULL) AS number,
        CASE lower(field) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag
    FROM (SELECT file_name, CAST(unnest(range(len(names))) AS INT) AS column_no,
                 unnest(names) AS column_name FROM headers WHERE header_id IS NOT NULL)
    LEFT JOIN file_rows USING (file_name))""",
    """SELECT file_name, column_no, column_name,
        CASE count(field) WHEN 0 THEN 'double' WHEN count(whole) THEN 'bigint'
            WHEN count(number) THEN 'double' WHEN count(flag) THEN 'boolean'
            ELSE 'string' END AS column_type,
        count(fields) AS n_rows, count(fields) - count(field) AS null_rows,
        CASE column_type WHEN 'bigint' THEN count(DISTINCT whole)
            WHEN 'double' THEN count(DISTINCT number) WHEN 'boolean' THEN count(DISTINCT flag)
            ELSE count(DISTINCT field) END AS n_values
    FROM readings GROUP BY file_name, column_no, column_name""",
)

AUDIT_LOG_FILES = build_statement(
    PARSED_LINES_CTE,
    f"""SELECT file_name,
        CAST(31 - len(list_intersect(any_value(names), {IMPRESSION_SCHEMA.names})) AS INT)
            AS missing_columns,
        count(outcome) AS data_lines,
        count(*) FILTER (outcome = 'too_many_fields') AS too_many_fields,
        count(*) FILTER (outcome = 'bad_value') AS bad_value,
        count(*) FILTER (outcome = 'missing_required') AS missing_required,
        count(*) FILTER (outcome = 'accepted') AS accepted
    FROM headers LEFT JOIN parsed USING (file_name) GROUP BY file_name""",
)

PREPARE_IMPRESSIONS = build_statement(
    COMBINED_LOGS_CTE,
    """SELECT * EXCLUDE (pos, log_date), CASE label WHEN -1 THEN 'score' ELSE 'train' END AS split
    FROM logs""",
)

VALIDATE_IMPRESSION_LOGS = build_statement(
    """logs AS (SELECT 'train_log' AS log_name, * FROM train_log
                UNION ALL BY NAME SELECT 'score_log' AS log_name, * FROM score_log)""",
    """SELECT log_name, row_no, 'no_label' AS rule_name, instance_id FROM logs
    WHERE log_name = 'train_log' AND coalesce(click, -1) NOT IN (0, 1)
    UNION ALL SELECT log_name, row_no, 'repeated_id', instance_id FROM logs
    QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY log_name DESC, row_no) > 1
    UNION ALL SELECT log_name, row_no, 'conflicting_label', instance_id FROM logs
    WHERE click IN (0, 1) AND EXISTS (SELECT 1 FROM train_log other
        WHERE other.instance_id = logs.instance_id AND other.click = 1 - logs.click)
    UNION ALL SELECT log_name, row_no, 'no_industry', instance_id FROM logs
    WHERE advert_industry_inner IS NULL""",
)

NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS log_name, '{name}' AS column_name,
        count(*) - count("{name}") AS null_rows, count(*) AS total_rows
    FROM {table} HAVING null_rows > 0"""
    for table, schema in (
        ("train_log", TRAIN_LOG_SCHEMA),
        ("score_log", SCORE_LOG_SCHEMA),
    )
    for name in schema.names
)

CATEGORY_CARDINALITIES = build_statement(
    COMBINED_LOGS_CTE,
    category_values_cte(CATEGORIES),
    """SELECT column_name, count(*) AS n_values, count(*) FILTER (n_rows = 1) AS single_values,
        first(category_value ORDER BY n_rows DESC, category_value) AS top_value,
        max(n_rows) AS top_rows
    FROM codes GROUP BY column_name""",
)

CATEGORY_DRIFT = build_statement(
    COMBINED_LOGS_CTE,
    category_values_cte(CATEGORIES),
    """sides AS (
    SELECT column_name, count(*) FILTER (log_name = 'train_log') AS in_train,
           count(*) FILTER (log_name = 'score_log') AS in_score
    FROM vals GROUP BY column_name, category_value)""",
    """SELECT column_name, count(*) FILTER (in_train = 0) AS new_values,
        CAST(coalesce(sum(in_score) FILTER (in_train = 0), 0) AS BIGINT) AS new_rows,
        count(*) FILTER (in_score = 0) AS gone_values,
        sum(abs(in_train / (SELECT nullif(count(*), 0) FROM train_log)
              - in_score / (SELECT nullif(count(*), 0) FROM score_log))) / 2 AS distance
    FROM sides GROUP BY column_name""",
)

DAILY_BASE_RATES = build_statement(
    TRAINING_LOG_CTE,
    """dates AS (
    SELECT log_date, count(*) AS impressions, CAST(sum(label) AS BIGINT) AS n_clicks,
           avg(label) AS base_rate,
           (SELECT avg(other.label) FROM logs other
            WHERE other.label >= 0 AND other.log_date <> logs.log_date) AS other_rate
    FROM logs WHERE label >= 0 GROUP BY log_date)""",
    f"""SELECT *, CASE WHEN other_rate IS NOT NULL THEN {loss("base_rate", "other_rate")} END
        AS constant_loss FROM dates""",
)

LOCAL_HOUR_TRAFFIC = build_statement(
    """clocks AS (
    SELECT zone_name, click, timezone(zone_name, to_timestamp(time)) AS clock
    FROM (SELECT *, unnest(['UTC', 'Asia/Shanghai', 'America/New_York']) AS zone_name
          FROM train_log WHERE click IN (0, 1)))""",
    """SELECT zone_name, CAST(day(clock) AS INT) AS day, CAST(hour(clock) AS INT) AS hour,
        count(*) AS impressions, CAST(sum(click) AS BIGINT) AS n_clicks, avg(click) AS click_rate
    FROM clocks GROUP BY ALL""",
)

KEY_CLICK_STATS = build_statement(
    TRAINING_LOG_CTE,
    category_values_cte(CATEGORIES),
    """SELECT column_name, category_value, count(*) AS impressions,
        CAST(sum(label) AS BIGINT) AS n_clicks, avg(label) AS click_rate
    FROM vals WHERE label >= 0 GROUP BY ALL""",
)

ATTACH_GROUP_MEANS = build_statement(
    COMBINED_LOGS_CTE,
    """SELECT log_name, row_no, count(*) OVER slot AS group_rows,
        avg(creative_width) OVER slot AS creative_width_mean_inner_slot_id,
        avg(creative_height) OVER slot AS creative_height_mean_inner_slot_id,
        avg(hour) OVER slot AS hour_mean_inner_slot_id
    FROM logs WINDOW slot AS (PARTITION BY inner_slot_id)""",
)

HOLDOUT_DAY_SPLIT = build_statement(
    HOLDOUT_SPLIT_CTE,
    """SELECT row_no, instance_id, label, CASE WHEN day = 2 THEN click END AS true_click,
        pos - 1 AS new_position FROM logs""",
)

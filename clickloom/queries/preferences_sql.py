"""The results of :mod:`clickloom.queries.preferences` in DuckDB SQL, computed row by row."""

from clickloom.queries.inputs_sql import COMBINED_LOGS_CTE, build_statement


def _start_cte(property_col: str) -> str:
    return f"start_rows AS (SELECT pos, {property_col} AS prop, CAST(1 AS DOUBLE) AS share FROM logs)"


def _hop_cte(name: str, previous_hop: str, group_key: str) -> str:
    """Build CTEs ``<name>`` (mean shares per key value) and ``<name>_rows`` (joined to the log)."""
    return f"""{name} AS (
    SELECT CAST({group_key} AS VARCHAR) AS key_value, prop, sum(share) / any_value(key_rows) AS share
    FROM {previous_hop}_rows
    JOIN (SELECT pos, {group_key}, count(*) OVER (PARTITION BY {group_key}) AS key_rows FROM logs) USING (pos)
    GROUP BY {group_key}, prop),
{name}_rows AS (
    SELECT log_name, row_no, pos, prop, share
    FROM logs JOIN {name} ON key_value = CAST({group_key} AS VARCHAR))"""


PREFERENCE_PROFILE = build_statement(
    COMBINED_LOGS_CTE,
    """SELECT model, app_cate_id, count(*) AS n_rows,
        count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
    FROM logs GROUP BY model, app_cate_id""",
)

STANDARD_HOP_CTES = (
    _start_cte("app_cate_id"),
    _hop_cte("by_model", "start", "model"),
    _hop_cte("by_advertiser", "by_model", "advert_id"),
    _hop_cte("by_slot", "by_model", "inner_slot_id"),
    _hop_cte("by_city", "start", "city"),
    _hop_cte("by_creative", "by_city", "creative_id"),
)

CHAINED_PREFERENCE = build_statement(
    COMBINED_LOGS_CTE,
    *STANDARD_HOP_CTES,
    """SELECT 'model' AS hop_path, key_value, prop AS app_cate_id, share FROM by_model
    UNION ALL SELECT 'model>advert_id', * FROM by_advertiser
    UNION ALL SELECT 'model>inner_slot_id', * FROM by_slot
    UNION ALL SELECT 'city', * FROM by_city
    UNION ALL SELECT 'city>creative_id', * FROM by_creative""",
)

PREFERENCE_HOPS = build_statement(
    COMBINED_LOGS_CTE,
    _start_cte("app_cate_id"),
    *(
        _hop_cte(
            f"hop{hop_no}", f"hop{hop_no - 1}" if hop_no > 1 else "start", group_key
        )
        for hop_no, group_key in enumerate(
            ["creative_id", "inner_slot_id"] * 3, start=1
        )
    ),
    " UNION ALL ".join(
        f"SELECT {hop_no} AS hop, key_value, prop AS app_cate_id, share FROM hop{hop_no}"
        for hop_no in range(1, 7)
    ),
)

ATTACH_PREFERENCE_FEATURES = build_statement(
    COMBINED_LOGS_CTE,
    _start_cte("creative_type"),
    _hop_cte("by_slot", "start", "inner_slot_id"),
    _hop_cte("by_make", "by_slot", "make"),
    """SELECT log_name, row_no, 'creative_type_' || prop || '_mean_inner_slot_id' AS feature_name,
        share AS feature_value FROM by_slot_rows
    UNION ALL
    SELECT log_name, row_no, 'creative_type_' || prop || '_mean_inner_slot_id_mean_make', share
    FROM by_make_rows""",
)

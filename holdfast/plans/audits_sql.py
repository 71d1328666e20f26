"""DuckDB SQL equivalents of the audit jobs."""

from holdfast.plans.integration_sql import CLEAN_LAYER
from holdfast.schema import CHILDREN, ENTITIES, Entity

_RAW_CELLS = " UNION ALL ".join(
    f"SELECT '{entity.raw_name}' AS table_name, '{name}' AS column_name, {name} AS cell FROM {entity.raw_name}"
    for entity in ENTITIES
    for name in entity.columns
)
CATEGORY_AND_FLAG_CELLS = " UNION ALL ".join(
    f"SELECT '{entity.name}' AS table_name, '{name}' AS column_name, {name}::VARCHAR AS value_text FROM {entity.name}"
    for entity in ENTITIES
    for name in (*entity.categories, *entity.flags)
)


def _orphan_anti_join(entity: Entity) -> str:
    return f"{entity.name} ANTI JOIN {entity.parent.name} USING ({entity.parent.key})"


def _quality_checks(entity: Entity) -> dict[str, str]:
    table, key = entity.name, entity.key
    conditions = {"missing_key": f"coalesce({key}, '') = ''"}
    conditions.update(
        {f"missing_{name}": f"{name} IS NULL" for name in entity.temporal}
    )
    if table == "subscriptions":
        conditions.update(
            reversed_dates="start_date > end_date",
            arr_mismatch="arr_amount <> 12 * mrr_amount",
        )
    if table == "support_tickets":
        conditions.update(reversed_dates="submitted_at > closed_at")
        conditions.update(score_out_of_range="satisfaction_score NOT BETWEEN 1 AND 5")
    return {
        "repeated_row": f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))",
        "repeated_key": f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table}))",
        **(
            {"orphan": f"(SELECT count(*) FROM {_orphan_anti_join(entity)})"}
            if entity.parent
            else {}
        ),
        **{
            name: f"count(*) FILTER ({condition})"
            for name, condition in conditions.items()
        },
    }


COLUMN_TYPE_INFERENCE_SQL = rf"""
SELECT table_name, column_name,
    count(*) FILTER (kind IS NULL) AS missing_count, count(*) FILTER (kind = 'integer') AS integer_count,
    count(*) FILTER (kind = 'decimal') AS decimal_count, count(*) FILTER (kind = 'boolean') AS boolean_count,
    count(*) FILTER (kind = 'text') AS text_count,
    CASE WHEN count(kind) = 0 THEN 'empty' WHEN min(kind) = max(kind) THEN min(kind)
        WHEN bool_and(kind IN ('integer', 'decimal')) THEN 'decimal' ELSE 'text' END AS inferred_type
FROM (
    SELECT *, CASE WHEN coalesce(cell, '') IN ('', 'NULL', 'null', 'NaN', 'nan', 'None', 'NA', 'N/A', 'n/a') THEN NULL
        WHEN regexp_full_match(cell, '[+-]?\d+') THEN 'integer'
        WHEN regexp_full_match(cell, '[+-]?\d+\.\d+') THEN 'decimal'
        WHEN lower(cell) IN ('true', 'false') THEN 'boolean' ELSE 'text' END AS kind
    FROM ({_RAW_CELLS}))
GROUP BY 1, 2"""

MISSING_VALUE_PROFILE_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY missing_count DESC, column_name)::INT AS missing_rank
FROM (
    SELECT table_name, column_name, count(*) AS row_count,
        count(*) FILTER (coalesce(cell, '') IN ('', ' ', 'NULL', 'NaN')) AS missing_count
    FROM ({_RAW_CELLS}) GROUP BY ALL)
WHERE missing_count > 0"""

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity.raw_name}' AS table_name, nullif(trim({entity.key}, ' '), '') AS key_value,
        count(*) AS duplicate_count, count(DISTINCT r) AS distinct_rows
    FROM {entity.raw_name} r GROUP BY 2 HAVING count(*) > 1"""
    for entity in ENTITIES
)

TABLE_CENSUS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity.name}' AS table_name, '{name}' AS column_name, {position} AS column_position,
        '{data_type.simpleString()}' AS data_type, count(*) AS row_count, {len(entity.columns)} AS column_count
    FROM {entity.name}"""
    for entity in ENTITIES
    for position, (name, data_type) in enumerate(entity.columns.items(), start=1)
)

DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity.name}' AS table_name, '{check_name}' AS check_name, count(*) AS checked_rows,
        {failed_count_sql} AS failed_rows FROM {entity.name}"""
    for entity in ENTITIES
    for check_name, failed_count_sql in _quality_checks(entity).items()
)

ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity.name}' AS child_table, {entity.parent.key} AS parent_key, count(*) AS orphan_rows
    FROM {_orphan_anti_join(entity)} GROUP BY 2"""
    for entity in CHILDREN
)

ORPHAN_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity.name}' AS child_table, count(*) AS row_count,
        (SELECT count(*) FROM {_orphan_anti_join(entity)}) AS orphan_rows FROM {entity.name}"""
    for entity in CHILDREN
)

TEMPORAL_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS missing_count FROM {entity.name}"""
    for entity in ENTITIES
    for name in entity.temporal
)

TEMPORAL_ORDER_VIOLATIONS_SQL = """
SELECT 'subscriptions' AS table_name, subscription_id AS record_id, account_id,
    start_date::TIMESTAMP AS started_at, end_date::TIMESTAMP AS ended_at
FROM subscriptions WHERE start_date > end_date
UNION ALL
SELECT 'support_tickets', ticket_id, account_id, submitted_at, closed_at
FROM support_tickets WHERE submitted_at > closed_at"""

CATEGORY_AND_FLAG_DOMAINS_SQL = f"""
SELECT *,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY row_count DESC, value_text)::INT AS value_rank
FROM (SELECT *, count(*) AS row_count FROM ({CATEGORY_AND_FLAG_CELLS}) WHERE value_text IS NOT NULL GROUP BY ALL)
QUALIFY value_rank <= 10"""

BOUNDARY_VALUE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM support_tickets WHERE satisfaction_score = 0) AS zero_score,
    (SELECT count(*) FROM subscriptions WHERE mrr_amount = 0) AS zero_mrr,
    (SELECT count(*) FROM subscriptions WHERE arr_amount = 0) AS zero_arr,
    (SELECT count(*) FROM subscriptions WHERE 0 IN (mrr_amount, arr_amount)) AS zero_revenue,
    count(*) FILTER (usage_count = 0) AS zero_usage_count,
    count(*) FILTER (usage_duration_secs = 0) AS zero_duration,
    count(*) FILTER (usage_count = 0 AND usage_duration_secs = 0) AS zero_count_and_duration,
    count(*) FILTER (usage_count = 0 AND error_count > 0) AS zero_count_with_errors,
    count(*) FILTER (usage_count = 0 AND usage_duration_secs = 0 AND error_count = 0) AS all_zero_usage
FROM feature_usage"""

SATISFACTION_SCORE_AUDIT_SQL = """
SELECT satisfaction_score, count(*) AS ticket_count, count(closed_at) / count(*) AS share_closed,
    nullif(satisfaction_score, 0) AS analytical_score,
    coalesce(satisfaction_score NOT BETWEEN 1 AND 5, false) AS out_of_range
FROM support_tickets GROUP BY 1"""

UNRATED_TICKETS_SQL = """
SELECT ticket_id, submitted_at, closed_at, priority FROM support_tickets WHERE satisfaction_score = 0"""

OFF_SCALE_TICKETS_SQL = """
SELECT ticket_id, satisfaction_score FROM support_tickets WHERE satisfaction_score NOT BETWEEN 1 AND 5"""

ARR_CONSISTENCY_SQL = """
SELECT subscription_id, billing_frequency, mrr_amount, arr_amount, (12 * mrr_amount)::DECIMAL(15,2) AS expected_arr,
    avg((arr_amount = 12 * mrr_amount)::INT) OVER () AS match_rate
FROM subscriptions QUALIFY arr_amount <> expected_arr"""

ZERO_REVENUE_SUBSCRIPTIONS_SQL = """
SELECT subscription_id, account_id, plan_tier, is_trial, churn_flag, billing_frequency, mrr_amount, arr_amount
FROM subscriptions WHERE 0 IN (mrr_amount, arr_amount)"""

ZERO_USAGE_RECORDS_SQL = (
    "SELECT * FROM feature_usage WHERE 0 IN (usage_count, usage_duration_secs)"
)


def _assessment_checks(entity: Entity) -> dict[str, str]:
    checks = {
        "missing_key": f"coalesce({entity.key}, '') = ''",
        "shared_key": f"{entity.key} IN (SELECT {entity.key} FROM {entity.name} GROUP BY 1 HAVING count(*) > 1)",
    }
    if entity.parent:
        foreign_key = entity.parent.key
        checks["orphan"] = (
            f"({foreign_key} IN (SELECT {foreign_key} FROM {entity.parent.name})) IS NOT TRUE"
        )
    if entity.period:
        checks["reversed_dates"] = " > ".join(entity.period)
    business_rules = {
        "subscriptions": {
            "arr_mismatch": "arr_amount <> 12 * mrr_amount",
            "zero_revenue": "0 IN (mrr_amount, arr_amount)",
        },
        "feature_usage": {"zero_usage": "0 IN (usage_count, usage_duration_secs)"},
        "support_tickets": {
            "score_out_of_range": "satisfaction_score NOT BETWEEN 1 AND 5"
        },
    }
    return checks | business_rules.get(entity.name, {})


DELIVERY_QUALITY_ASSESSMENT_SQL = f"WITH {CLEAN_LAYER} " + "\nUNION ALL\n".join(
    f"""SELECT '{entity.name}' AS table_name, {entity.key} AS record_id,
        {entity.parent.key if entity.parent else "NULL::VARCHAR"} AS parent_id, '{check_name}' AS check_name
    FROM {entity.name} WHERE {condition}"""
    for entity in ENTITIES
    for check_name, condition in _assessment_checks(entity).items()
)

"""DuckDB SQL equivalents of the reporting jobs."""

from holdfast.plans.audits_sql import CATEGORY_AND_FLAG_CELLS
from holdfast.plans.summaries_sql import (
    CHURN_CONCENTRATION_SQL,
    FEATURE_ADOPTION_SQL,
    SUPPORT_BURDEN_SQL,
    USAGE_MEANS,
    USAGE_TOTALS,
)
from holdfast.schema import ENTITIES, PARENTS

SUMMARY_AGGS = """avg(v) AS mean_value, stddev_samp(v) AS stddev_value, min(v) AS min_value,
    quantile_cont(v, 0.25) AS q1_value, quantile_cont(v, 0.5) AS median_value, quantile_cont(v, 0.75) AS q3_value,
    max(v) AS max_value"""
NUMERIC_CELLS = " UNION ALL ".join(
    f"SELECT '{entity.name}' AS table_name, '{name}' AS column_name, {name}::DOUBLE AS v FROM {entity.name}"
    for entity in ENTITIES
    for name in entity.measures
)


def _percent(count: str, total: str) -> str:
    """Build SQL for a percentage rounded half to even at two decimal places, using integer division."""
    quotient = f"(10000 * {count} // {total})"
    twice_remainder = f"2 * (10000 * {count} % {total})"
    rounds_up = f"{twice_remainder} > {total} OR {twice_remainder} = {total} AND {quotient} % 2 = 1"
    return f"(CASE WHEN {total} > 0 THEN ({quotient} + ({rounds_up})::INT)::BIGINT * 0.01 END)::DECIMAL(5,2)"


def top_k_sql(query: str, rank_col: str, order_by: str, k: int = 10) -> str:
    """Build SQL that selects the top ``k`` rows of ``query`` and adds a rank column."""
    return f"SELECT row_number() OVER (ORDER BY {order_by})::INT AS {rank_col}, * FROM ({query}) QUALIFY {rank_col} <= {k}"


NUMERIC_PROFILE_SQL = f"""
SELECT table_name, column_name, count(v) AS value_count, {SUMMARY_AGGS} FROM ({NUMERIC_CELLS}) GROUP BY 1, 2"""

VALUE_DISTRIBUTIONS_SQL = f"""
SELECT * EXCLUDE (n), {_percent("row_count", "n")} AS row_percent FROM (
    SELECT *, count(*) AS row_count, sum(count(*)) OVER (PARTITION BY table_name, column_name) AS n
    FROM ({CATEGORY_AND_FLAG_CELLS}
        UNION ALL SELECT 'support_tickets', 'satisfaction_score', satisfaction_score::VARCHAR FROM support_tickets
        UNION ALL SELECT 'churn_events', 'has_refund', ((refund_amount_usd > 0) IS TRUE)::VARCHAR FROM churn_events)
    GROUP BY 1, 2, 3)"""

ENTITY_SUMMARY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS summary_name, measure, count(v) AS value_count, {SUMMARY_AGGS}
    FROM (SELECT COLUMNS(* EXCLUDE ({excluded_cols}))::DOUBLE FROM ({summary_sql}))
        UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS(*)))
    GROUP BY 2"""
    for name, summary_sql, excluded_cols in (
        ("adoption", FEATURE_ADOPTION_SQL, "subscription_id, used_beta_feature"),
        ("support", SUPPORT_BURDEN_SQL, "account_id"),
        ("churn", CHURN_CONCENTRATION_SQL, "account_id"),
    )
)

PORTFOLIO_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{entity.name}' AS table_name, count(*) AS row_count, count(DISTINCT {entity.key}) AS distinct_ids,
        count(*) FILTER (is_trial) AS trial_count, count(*) FILTER (churn_flag) AS churn_count FROM {entity.name}"""
    for entity in PARENTS
)

_REVENUE_AGGS = """count(*) AS subscription_count, coalesce(sum(mrr_amount), 0)::DECIMAL(22,2) AS total_mrr,
    coalesce(sum(arr_amount), 0)::DECIMAL(22,2) AS total_arr, avg(mrr_amount) AS avg_mrr, avg(arr_amount) AS avg_arr,
    median(mrr_amount::DOUBLE) AS median_mrr, median(arr_amount::DOUBLE) AS median_arr,
    count(*) FILTER (0 IN (mrr_amount, arr_amount)) AS zero_revenue_count"""
REVENUE_REPORT_SQL = f"""
SELECT 'all' AS group_column, 'all' AS group_value, {_REVENUE_AGGS} FROM subscriptions
UNION ALL SELECT 'plan_tier', plan_tier, {_REVENUE_AGGS} FROM subscriptions WHERE plan_tier IS NOT NULL GROUP BY 2
UNION ALL SELECT 'billing_frequency', billing_frequency, {_REVENUE_AGGS}
    FROM subscriptions WHERE billing_frequency IS NOT NULL GROUP BY 2"""

ZERO_REVENUE_RATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS group_column, {name}::VARCHAR AS group_value, count(is_zero) AS known_count,
        count(*) FILTER (is_zero) AS zero_revenue_count, avg(is_zero::INT) AS zero_revenue_rate
    FROM (SELECT *, mrr_amount = 0 OR arr_amount = 0 AS is_zero FROM subscriptions)
    WHERE {name} IS NOT NULL GROUP BY 2"""
    for name in ("is_trial", "churn_flag", "plan_tier")
)

REVENUE_AND_REFUND_CONCENTRATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS measure, {k} AS top_k,
        coalesce(sum({name}) FILTER (place <= {k}), 0)::DECIMAL(22,2) AS top_amount,
        coalesce(sum({name}), 0)::DECIMAL(22,2) AS total_amount,
        CASE WHEN total_amount > 0 THEN 100 * top_amount::DOUBLE / total_amount::DOUBLE END AS share_percent
    FROM (SELECT {name}, row_number() OVER (ORDER BY {name} DESC NULLS LAST) AS place FROM {table})"""
    for table, name, k in (
        ("subscriptions", "mrr_amount", 10),
        ("subscriptions", "mrr_amount", 50),
        ("churn_events", "refund_amount_usd", 10),
    )
)

_REFUND_AGGS = """coalesce(sum(refund_amount_usd), 0)::DECIMAL(22,2) AS total_refund_amount_usd,
    avg(refund_amount_usd) AS avg_refund_amount_usd"""
CHURN_OVERVIEW_SQL = f"""
SELECT *, {_percent("reactivation_count", "event_count")} AS reactivation_percent,
    {_percent("after_upgrade_count", "event_count")} AS after_upgrade_percent,
    {_percent("after_downgrade_count", "event_count")} AS after_downgrade_percent
FROM (
    SELECT count(*) AS event_count, count(DISTINCT churn_event_id) AS distinct_events,
        count(DISTINCT account_id) AS distinct_accounts, {_REFUND_AGGS},
        count(*) FILTER (refund_amount_usd > 0) AS refunded_count,
        count(*) FILTER (is_reactivation) AS reactivation_count,
        count(*) FILTER (preceding_upgrade_flag) AS after_upgrade_count,
        count(*) FILTER (preceding_downgrade_flag) AS after_downgrade_count
    FROM churn_events)"""

REFUNDS_BY_REASON_SQL = f"""
SELECT reason_code, count(churn_event_id) AS churn_event_count, {_REFUND_AGGS},
    count(*) FILTER (refund_amount_usd > 0) AS refund_event_count,
    row_number() OVER (ORDER BY total_refund_amount_usd DESC, reason_code)::INT AS refund_rank
FROM churn_events WHERE reason_code IS NOT NULL GROUP BY 1"""

REPEAT_CHURN_ACCOUNTS_SQL = top_k_sql(
    CHURN_CONCENTRATION_SQL, "account_rank", "churn_event_count DESC, account_id"
)

USAGE_OVERVIEW_SQL = f"""
SELECT count(*) AS record_count, count(DISTINCT usage_id) AS distinct_usage_ids,
    count(DISTINCT subscription_id) AS distinct_subscriptions, count(DISTINCT feature_name) AS distinct_features,
    {USAGE_TOTALS}, {USAGE_MEANS}
FROM feature_usage"""

USAGE_BY_PLAN_SQL = f"""
SELECT plan_tier, count(*) AS subscription_count, avg(unique_features_used) AS avg_unique_features_used,
    avg(total_usage_count) AS avg_total_usage_count, avg(total_usage_duration_secs) AS avg_total_usage_duration_secs,
    avg(total_error_count) AS avg_total_error_count, avg(used_beta_feature::INT) AS beta_feature_subscription_rate
FROM ({FEATURE_ADOPTION_SQL}) JOIN subscriptions USING (subscription_id) WHERE plan_tier IS NOT NULL GROUP BY 1"""

_PER_FEATURE = "FROM feature_usage WHERE feature_name IS NOT NULL GROUP BY feature_name"
TOP_FEATURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{measure}' AS measure, * FROM ("
    + top_k_sql(
        f"SELECT feature_name, coalesce(sum({value_expr}), 0)::BIGINT AS measure_total {_PER_FEATURE}",
        "feature_rank",
        "measure_total DESC, feature_name",
    )
    + ")"
    for measure, value_expr in (
        ("records", "1"),
        ("usage_count", "usage_count"),
        ("usage_duration_secs", "usage_duration_secs"),
        ("error_count", "error_count"),
    )
)

FEATURE_ERROR_RATES_SQL = top_k_sql(
    f"""SELECT feature_name, coalesce(sum(usage_count), 0)::BIGINT AS total_usage,
        coalesce(sum(error_count), 0)::BIGINT AS total_errors,
        total_errors / nullif(total_usage, 0) AS error_rate_per_usage {_PER_FEATURE}""",
    "feature_rank",
    "error_rate_per_usage DESC NULLS LAST, feature_name",
)

ZERO_USAGE_BY_FEATURE_SQL = top_k_sql(
    f"""SELECT feature_name, count(*) FILTER (usage_count = 0 OR usage_duration_secs = 0) AS zero_usage_count,
        count(usage_count = 0 OR usage_duration_secs = 0) AS known_count,
        zero_usage_count / nullif(known_count, 0) AS zero_usage_rate {_PER_FEATURE}""",
    "feature_rank",
    "zero_usage_count DESC, feature_name",
)

SUPPORT_OVERVIEW_SQL = f"""
SELECT count(*) AS ticket_count, count(DISTINCT ticket_id) AS distinct_tickets,
    count(DISTINCT account_id) AS distinct_accounts, count(*) FILTER (escalation_flag) AS escalated_count,
    {_percent("escalated_count", "ticket_count")} AS escalation_percent,
    count(*) FILTER (satisfaction_score <> 0) AS rated_count, ticket_count - rated_count AS unrated_count,
    avg(nullif(satisfaction_score, 0)) AS avg_rated_score
FROM support_tickets"""

SUPPORT_BY_PRIORITY_SQL = """
SELECT priority, count(escalation_flag) AS escalation_known_count, count(*) FILTER (escalation_flag) AS escalated_count,
    avg(escalation_flag::INT) AS escalation_rate, avg(resolution_time_hours) AS avg_resolution_time_hours,
    median(resolution_time_hours::DOUBLE) AS median_resolution_time_hours,
    avg(first_response_time_minutes) AS avg_first_response_time_minutes,
    median(first_response_time_minutes::DOUBLE) AS median_first_response_time_minutes,
    avg(nullif(satisfaction_score, 0)) AS avg_satisfaction_score,
    median(nullif(satisfaction_score, 0)::DOUBLE) AS median_satisfaction_score,
    count(nullif(satisfaction_score, 0)) AS rated_count
FROM support_tickets WHERE priority IS NOT NULL GROUP BY 1"""

TOP_SUPPORT_ACCOUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS ranked_by, * FROM ({top_k_sql(SUPPORT_BURDEN_SQL, 'account_rank', name + ' DESC, account_id')})"
    for name in ("ticket_count", "escalation_count")
)

"""DuckDB reference queries for the cross-domain account jobs."""

from holdfast.plans.integration_sql import ACCOUNT_MART_SQL
from holdfast.plans.reporting_sql import top_k_sql


def _tertile_label(measure: str, suffix: str) -> str:
    scaled_rank = f"3 * (row_number() OVER (ORDER BY {measure}, account_id) - 1) / greatest(count(*) OVER () - 1, 1)"
    return f"['Low', 'Medium', 'High'][greatest(1, ceil({scaled_rank}))::INT] || ' {suffix}'"


def _avg_columns(*measures: str) -> str:
    return ", ".join(
        f"avg({name}) AS avg_{name.removeprefix('avg_')}" for name in measures
    )


ACCOUNT_SEGMENTS_SQL = f"""
SELECT account_id, {_tertile_label("unique_features_used", "Breadth")} AS usage_breadth_segment,
    {_tertile_label("total_usage_count", "Intensity")} AS usage_intensity_segment,
    {_tertile_label("ticket_count", "Support")} AS support_burden_segment, {_tertile_label("total_mrr", "Revenue")} AS revenue_segment
FROM ({ACCOUNT_MART_SQL})"""

CHURN_BY_SEGMENT_SQL = f"""
SELECT segmentation, segment, count(*) AS account_count, count(*) FILTER (churn_flag) AS churned_count,
    churned_count / account_count AS churn_rate
FROM (FROM ({ACCOUNT_SEGMENTS_SQL}) UNPIVOT (segment FOR segmentation IN (COLUMNS('_segment$'))))
JOIN accounts USING (account_id) GROUP BY 1, 2"""

CHURNED_VS_RETAINED_SQL = f"""
SELECT churn_flag, count(*) AS account_count,
    {_avg_columns("subscription_count", "total_mrr", "total_arr", "total_seats", "usage_event_count", "total_usage_count")},
    {_avg_columns("unique_features_used", "total_error_count", "ticket_count", "escalated_ticket_count")},
    {_avg_columns("avg_resolution_time_hours", "avg_first_response_time_minutes", "avg_satisfaction_score")},
    avg(reactivation_related_churn_count) AS avg_reactivation_related_churn,
    avg(preceding_upgrade_churn_count) AS avg_preceding_upgrade_churn,
    avg(preceding_downgrade_churn_count) AS avg_preceding_downgrade_churn
FROM ({ACCOUNT_MART_SQL}) GROUP BY 1"""

PLAN_CROSS_DOMAIN_SQL = f"""
SELECT plan_tier, count(*) AS account_count, {_avg_columns("total_mrr", "unique_features_used", "total_usage_count")},
    {_avg_columns("total_error_count", "ticket_count", "avg_satisfaction_score")}, avg(churn_flag) AS avg_churn_rate
FROM ({ACCOUNT_MART_SQL}) WHERE plan_tier IS NOT NULL GROUP BY 1"""

_RISK_SCORES = f"""
SELECT account_id, account_name,
    2 * churn_flag + (total_error_count > median(total_error_count) OVER ())::INT
        + (ticket_count > median(ticket_count) OVER ())::INT
        + (avg_satisfaction_score < median(avg_satisfaction_score) OVER ())::INT
        + (unique_features_used < median(unique_features_used) OVER ())::INT AS risk_score,
    churn_flag, total_mrr, unique_features_used, total_error_count, ticket_count, avg_satisfaction_score,
    churn_event_count
FROM ({ACCOUNT_MART_SQL})"""
ACCOUNT_RISK_RANKING_SQL = top_k_sql(
    _RISK_SCORES, "account_rank", "risk_score DESC, account_id", 15
)

ACCOUNT_CORRELATION_MATRIX_SQL = f"""
WITH cells AS (
    FROM (
        SELECT account_id, COLUMNS([
            'total_mrr', 'total_arr', 'subscription_count', 'unique_features_used', 'total_usage_count',
            'total_usage_duration_secs', 'total_error_count', 'ticket_count', 'escalated_ticket_count',
            'avg_resolution_time_hours', 'avg_first_response_time_minutes', 'avg_satisfaction_score',
            'churn_event_count', 'total_refund_amount_usd'])::DOUBLE
        FROM ({ACCOUNT_MART_SQL})
    ) UNPIVOT (v FOR measure IN (COLUMNS(* EXCLUDE (account_id)))))
SELECT a.measure AS measure_1, b.measure AS measure_2, nullif(corr(a.v, b.v), 'NaN') AS correlation
FROM cells a JOIN cells b USING (account_id) GROUP BY 1, 2"""

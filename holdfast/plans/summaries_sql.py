"""DuckDB SQL for the per-subscription and per-account summaries."""

USAGE_TOTALS = """coalesce(sum(usage_count), 0)::BIGINT AS total_usage_count,
    coalesce(sum(usage_duration_secs), 0)::BIGINT AS total_usage_duration_secs,
    coalesce(sum(error_count), 0)::BIGINT AS total_error_count"""
USAGE_MEANS = """avg(usage_count) AS avg_usage_count, avg(usage_duration_secs) AS avg_usage_duration_secs,
    avg(error_count) AS avg_error_count"""
_MART_USAGE_AGGS = f"""count(usage_id) AS usage_event_count, {USAGE_TOTALS},
    count(DISTINCT feature_name) AS unique_features_used,
    count(*) FILTER (is_beta_feature) / count(*) AS beta_feature_usage_rate, {USAGE_MEANS}"""
_SUPPORT_AGGS = """count(*) FILTER (escalation_flag) AS escalation_count,
    avg(resolution_time_hours) AS avg_resolution_time_hours,
    avg(first_response_time_minutes) AS avg_first_response_time_minutes"""

FEATURE_ADOPTION_SQL = f"""
SELECT subscription_id, count(usage_id) AS usage_event_count, count(DISTINCT feature_name) AS unique_features_used,
    {USAGE_TOTALS}, bool_or(is_beta_feature) AS used_beta_feature
FROM feature_usage WHERE subscription_id IS NOT NULL GROUP BY 1"""

SUPPORT_BURDEN_SQL = f"""
SELECT account_id, count(ticket_id) AS ticket_count, {_SUPPORT_AGGS},
    avg(nullif(satisfaction_score, 0)) AS avg_satisfaction_score
FROM support_tickets WHERE account_id IS NOT NULL GROUP BY 1"""

CHURN_CONCENTRATION_SQL = """
SELECT account_id, count(churn_event_id) AS churn_event_count,
    coalesce(sum(refund_amount_usd), 0)::DECIMAL(22,2) AS total_refund_amount_usd,
    max(is_reactivation IS TRUE)::INT AS any_reactivation,
    max(preceding_upgrade_flag IS TRUE)::INT AS any_preceding_upgrade,
    max(preceding_downgrade_flag IS TRUE)::INT AS any_preceding_downgrade
FROM churn_events WHERE account_id IS NOT NULL GROUP BY 1"""

USAGE_SUMMARY_SQL = """
SELECT subscription_id, count(*) AS usage_event_count, count(DISTINCT feature_name) AS unique_features_used,
    sum(usage_count)::BIGINT AS total_feature_usage, sum(usage_duration_secs)::BIGINT AS total_usage_duration_secs,
    sum(error_count)::BIGINT AS total_error_count, avg(usage_count) AS avg_usage_count,
    avg(usage_duration_secs) AS avg_usage_duration_secs, max(is_beta_feature)::INT AS used_beta_feature
FROM feature_usage GROUP BY 1"""

SUPPORT_SUMMARY_SQL = f"""
SELECT account_id, count(*) AS ticket_count, {_SUPPORT_AGGS}, avg(satisfaction_score) AS avg_satisfaction_score
FROM support_tickets GROUP BY 1"""

CHURN_SUMMARY_SQL = """
SELECT account_id, count(*) AS churn_event_count, max(churn_date) AS latest_churn_date,
    sum(refund_amount_usd)::DECIMAL(22,2) AS total_refund_amount_usd,
    max(preceding_upgrade_flag)::INT AS any_preceding_upgrade,
    max(preceding_downgrade_flag)::INT AS any_preceding_downgrade, max(is_reactivation)::INT AS any_reactivation
FROM churn_events GROUP BY 1"""

SUBSCRIPTIONS_BY_ACCOUNT_SQL = """
SELECT account_id, count(subscription_id) AS subscription_count,
    count(*) FILTER (is_trial) AS trial_subscription_count, count(*) FILTER (churn_flag) AS churn_subscription_count,
    coalesce(sum(seats), 0)::BIGINT AS total_seats, avg(seats) AS avg_subscription_seats,
    coalesce(sum(mrr_amount), 0)::DECIMAL(22,2) AS total_mrr, coalesce(sum(arr_amount), 0)::DECIMAL(22,2) AS total_arr,
    avg(mrr_amount) AS avg_mrr, avg(arr_amount) AS avg_arr, count(*) FILTER (is_trial) / count(*) AS trial_rate,
    count(*) FILTER (churn_flag) / count(*) AS churn_rate,
    count(*) FILTER (auto_renew_flag) / count(*) AS auto_renew_rate
FROM subscriptions WHERE account_id IS NOT NULL GROUP BY 1"""

USAGE_BY_ACCOUNT_SQL = f"""
SELECT account_id, {_MART_USAGE_AGGS}
FROM feature_usage JOIN subscriptions USING (subscription_id) WHERE account_id IS NOT NULL GROUP BY 1"""

USAGE_BY_SUBSCRIPTION_SQL = f"""
SELECT subscription_id, {_MART_USAGE_AGGS} FROM feature_usage WHERE subscription_id IS NOT NULL GROUP BY 1"""

SUPPORT_BY_ACCOUNT_SQL = f"SELECT * RENAME (escalation_count AS escalated_ticket_count) FROM ({SUPPORT_BURDEN_SQL})"

CHURN_BY_ACCOUNT_SQL = """
SELECT account_id, count(churn_event_id) AS churn_event_count,
    coalesce(sum(refund_amount_usd), 0)::DECIMAL(22,2) AS total_refund_amount_usd,
    count(*) FILTER (is_reactivation) AS reactivation_related_churn_count,
    count(*) FILTER (preceding_upgrade_flag) AS preceding_upgrade_churn_count,
    count(*) FILTER (preceding_downgrade_flag) AS preceding_downgrade_churn_count
FROM churn_events WHERE account_id IS NOT NULL GROUP BY 1"""

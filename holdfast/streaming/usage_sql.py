"""DuckDB reference queries for the usage streams' output once all input has been processed."""

from holdfast.plans.cleaning_sql import CLEAN_FEATURE_USAGE_SQL
from holdfast.plans.summaries_sql import USAGE_SUMMARY_SQL

STREAM_CLEAN_FEATURE_USAGE_SQL = CLEAN_FEATURE_USAGE_SQL
STREAM_USAGE_SUMMARY_SQL = USAGE_SUMMARY_SQL

STREAM_USAGE_QUALITY_MONITOR_SQL = """
SELECT usage_date, count(*) AS record_count, count(*) FILTER (coalesce(usage_id, '') = '') AS missing_id_rows,
    count(*) - count(s.subscription_id) AS orphan_rows,
    count(*) FILTER (0 IN (usage_count, usage_duration_secs)) AS zero_usage_rows,
    count(*) - count(DISTINCT u) AS repeated_rows
FROM feature_usage u LEFT JOIN subscriptions s ON s.subscription_id = u.subscription_id GROUP BY 1"""

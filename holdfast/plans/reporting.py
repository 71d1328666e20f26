"""Per-table reporting jobs for distributions, revenue, usage, support and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.reports import churn, profiles, revenue, support, usage
from holdfast.sources.tables import read_tables


def numeric_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of the eleven numeric columns."""
    return profiles.numeric_profile(read_tables(spark, source))


def value_distributions(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and percentage of each category, flag and rating value, including nulls."""
    return profiles.value_distributions(read_tables(spark, source))


def entity_summary_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return summary statistics for usage per subscription, and for tickets and churn events per account."""
    return profiles.entity_summary_profile(read_tables(spark, source))


def approx_numeric_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles and the 90th and 99th percentiles of each numeric column, within 0.1% rank error."""
    return profiles.estimate_quantiles(read_tables(spark, source))


def approx_distinct_ids(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct counts of primary and foreign keys without shuffling the key values."""
    return profiles.estimate_distinct_ids(read_tables(spark, source))


def portfolio_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return total, trial and churned counts for accounts and subscriptions."""
    return revenue.portfolio_overview(read_tables(spark, source))


def revenue_report(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate recurring revenue overall, by plan tier and by billing frequency."""
    return revenue.revenue_by(read_tables(spark, source).subscriptions)


def zero_revenue_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of zero-revenue subscriptions by trial status, churn status and plan tier."""
    return revenue.zero_revenue_rates(read_tables(spark, source).subscriptions)


def revenue_and_refund_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Return the shares of total MRR and total refunds contributed by the top-k rows."""
    return revenue.compute_revenue_concentration(read_tables(spark, source))


def churn_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return a one-row summary of churn events, accounts, refunds, reactivations and preceding plan changes."""
    return churn.churn_overview(read_tables(spark, source).churn_events)


def refunds_by_reason(spark: SparkSession, source: str) -> DataFrame:
    """Rank churn reasons by total refund amount."""
    return churn.refunds_by_reason(read_tables(spark, source).churn_events)


def repeat_churn_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten accounts by churn event count, with their refunds and plan changes."""
    return churn.repeat_churn_accounts(read_tables(spark, source).churn_events)


def usage_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return a one-row summary of the usage log: distinct IDs, usage counts, duration and errors."""
    return usage.usage_overview(read_tables(spark, source).usage)


def usage_by_plan(spark: SparkSession, source: str) -> DataFrame:
    """Summarise features used, usage volume, errors and beta adoption by plan tier, for subscriptions with usage."""
    tables = read_tables(spark, source)
    return usage.usage_by_plan(tables.usage, tables.subscriptions)


def top_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten product features by each of record count, usage count, duration and error count."""
    return usage.top_features(read_tables(spark, source).usage)


def feature_error_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten product features by error rate (errors per use)."""
    return usage.feature_error_rates(read_tables(spark, source).usage)


def zero_usage_by_feature(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten product features by number of records with a zero usage count or duration."""
    return usage.zero_usage_by_feature(read_tables(spark, source).usage)


def support_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return a one-row summary of support tickets, accounts served, escalations and satisfaction."""
    return support.support_overview(read_tables(spark, source).tickets)


def support_by_priority(spark: SparkSession, source: str) -> DataFrame:
    """Summarise escalation rate, resolution and response times, and satisfaction by ticket priority."""
    return support.support_by_priority(read_tables(spark, source).tickets)


def top_support_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten accounts by ticket count and the top ten by escalation count."""
    return support.top_support_accounts(read_tables(spark, source).tickets)

"""Jobs that return one summary row per subscription or account, for use outside the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.domain import summaries
from holdfast.sources.tables import read_tables


def feature_adoption(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct feature count, usage totals and a beta usage flag per subscription."""
    return summaries.feature_adoption(read_tables(spark, source).usage)


def support_burden(spark: SparkSession, source: str) -> DataFrame:
    """Summarise tickets, escalations, service times and satisfaction (rated tickets only) per account."""
    return summaries.summarise_support_by_account(read_tables(spark, source).tickets)


def churn_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Summarise churn events and refunds per account, with flags for reactivations and preceding plan changes."""
    return summaries.summarise_churn_by_account(read_tables(spark, source).churn_events)


def usage_summary(spark: SparkSession, source: str) -> DataFrame:
    """Recompute the customer base's per-subscription usage view in a single batch."""
    return summaries.usage_summary(read_tables(spark, source).usage)


def support_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer base's per-account ticket view. The mean rating includes zeros from unrated tickets."""
    return summaries.support_summary(read_tables(spark, source).tickets)


def churn_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer base's per-account churn view, including the latest churn date."""
    return summaries.churn_summary(read_tables(spark, source).churn_events)


def subscriptions_by_account(spark: SparkSession, source: str) -> DataFrame:
    """Summarise subscriptions, seats and revenue per account, with trial, churn and renewal rates."""
    return summaries.subscriptions_by_account(read_tables(spark, source).subscriptions)


def usage_by_account(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate usage per account, counting distinct features across all its subscriptions."""
    tables = read_tables(spark, source)
    return summaries.usage_by_account(
        tables.usage, tables.subscriptions, tables.unique_parents
    )


def usage_by_subscription(spark: SparkSession, source: str) -> DataFrame:
    """Return the subscription mart's usage totals, means, distinct feature count and beta share per subscription."""
    return summaries.usage_by_subscription(read_tables(spark, source).usage)


def support_by_account(spark: SparkSession, source: str) -> DataFrame:
    """Return the per-account ticket counts, escalations and average service metrics used by both marts."""
    return summaries.support_by_account(read_tables(spark, source).tickets)


def churn_by_account(spark: SparkSession, source: str) -> DataFrame:
    """Summarise churn events and refunds per account, with counts of reactivations and preceding plan changes."""
    return summaries.churn_by_account(read_tables(spark, source).churn_events)

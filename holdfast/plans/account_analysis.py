"""Jobs that compare accounts across revenue, usage, support and churn.

Each job builds on the account mart. Spark computes only the mart aggregates that the job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.domain.marts import account_mart
from holdfast.reports import accounts
from holdfast.runtime import materialize
from holdfast.sources.tables import read_tables


def _build_segmented_accounts(spark: SparkSession, source: str) -> DataFrame:
    mart_df = account_mart(read_tables(spark, source))
    return accounts.with_segments(
        materialize(mart_df.select(*accounts.SEGMENT_COLUMNS))
    )


def account_segments(spark: SparkSession, source: str) -> DataFrame:
    """Assign accounts to low, medium or high tertiles by usage breadth, intensity, support burden and revenue."""
    return _build_segmented_accounts(spark, source).select(
        "account_id", *accounts.SEGMENTATIONS
    )


def churn_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Compute the churn rate for each tertile of the four segmentations."""
    return accounts.churn_by_segment(_build_segmented_accounts(spark, source))


def churned_vs_retained(spark: SparkSession, source: str) -> DataFrame:
    """Compare churned and retained accounts by revenue, usage, support and history."""
    return accounts.churned_vs_retained(account_mart(read_tables(spark, source)))


def plan_cross_domain(spark: SparkSession, source: str) -> DataFrame:
    """Compare signup plan tiers by revenue, usage, errors, support and churn."""
    return accounts.plan_cross_domain(account_mart(read_tables(spark, source)))


def account_risk_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 15 accounts by risk score, based on churn, errors, tickets, low ratings and low usage breadth."""
    mart_df = account_mart(read_tables(spark, source))
    return accounts.account_risk_ranking(
        materialize(mart_df.select(*accounts.RISK_COLUMNS))
    )


def account_correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute Pearson correlations between 14 revenue, usage, support and history measures."""
    return accounts.measure_correlations(account_mart(read_tables(spark, source)))

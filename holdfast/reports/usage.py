"""Reports on product and feature usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.domain.rules import is_zero_usage
from holdfast.domain.summaries import (
    USAGE_MEASURES,
    feature_adoption,
    aggregate_by_key,
    usage_means,
    usage_totals,
)
from holdfast.functions.aggregates import mean, alias_columns, row_count, total
from holdfast.functions.arithmetic import divide_or_null
from holdfast.operators.distinct import distinct_counts
from holdfast.operators.profiling import rate_by_group
from holdfast.operators.ranking import leaders, top_rows


def usage_overview(usage: DataFrame) -> DataFrame:
    """Return one row with the record count, distinct ID, subscription and feature counts, and usage totals and means."""
    counts = distinct_counts(
        usage,
        distinct_usage_ids="usage_id",
        distinct_subscriptions="subscription_id",
        distinct_features="feature_name",
    )
    return usage.agg(
        *alias_columns(
            record_count=row_count(), **counts, **usage_totals(), **usage_means()
        )
    )


def usage_by_plan(
    usage: DataFrame, subscriptions: DataFrame, adoption_df: DataFrame | None = None
) -> DataFrame:
    """Compute mean feature count, usage volume and beta adoption by plan tier for subscriptions with usage.

    Pass ``adoption_df`` to reuse a precomputed :func:`feature_adoption` of ``usage``.
    """
    adoption_df = feature_adoption(usage) if adoption_df is None else adoption_df
    return aggregate_by_key(
        adoption_df.join(
            subscriptions.select("subscription_id", "plan_tier"), "subscription_id"
        ),
        "plan_tier",
        subscription_count=row_count(),
        **{
            f"avg_{name}": mean(name)
            for name in ("unique_features_used", *usage_totals())
        },
        beta_feature_subscription_rate=mean(col("used_beta_feature").cast("int")),
    )


def top_features(usage: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` features by each of record count, usage count, duration and error count."""
    aggregations = {
        "records": row_count(),
        **{name: total(name) for name in USAGE_MEASURES},
    }
    ranked_df = leaders(
        aggregate_by_key(usage, "feature_name", **aggregations),
        list(aggregations),
        "feature_name",
        k,
        "feature_rank",
    )
    return ranked_df.select(
        "measure",
        "feature_rank",
        "feature_name",
        col("measure_value").alias("measure_total"),
    )


def feature_error_rates(usage: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` features by error rate (total errors divided by total usage count)."""
    totals_df = aggregate_by_key(
        usage,
        "feature_name",
        total_usage=total("usage_count"),
        total_errors=total("error_count"),
    )
    rates_df = totals_df.withColumn(
        "error_rate_per_usage", divide_or_null("total_errors", "total_usage")
    )
    return top_rows(rates_df, "error_rate_per_usage", "feature_name", k, "feature_rank")


def zero_usage_by_feature(usage: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` features by number of records with a zero usage count or zero duration."""
    rates_df = rate_by_group(
        usage.dropna(subset="feature_name"),
        is_zero_usage(),
        ["feature_name"],
        "zero_usage",
    )
    projected_df = rates_df.select(
        "feature_name", "zero_usage_count", "known_count", "zero_usage_rate"
    )
    return top_rows(projected_df, "zero_usage_count", "feature_name", k, "feature_rank")

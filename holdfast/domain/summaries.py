"""Aggregate usage, tickets, churn events and subscriptions to one row per subscription or account.

The three groups of aggregations intentionally differ:

* ``*_summary`` feeds the customer base. These count all rows, include zero ratings in averages,
  return null for all-null sums, and keep null keys as one group.
* ``feature_adoption``, ``summarise_support_by_account`` and ``summarise_churn_by_account`` feed
  reports. These count only records with a non-null id, exclude unrated tickets from rating
  averages, return 0 for all-null sums, and drop null keys.
* The other ``*_by_account`` functions and ``usage_by_subscription`` feed the marts and follow the
  same rules as the report aggregations.

All measures use map-side partial aggregation, so skewed keys cost no more than other keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnotnull, lit

from holdfast.domain.rules import rated_score
from holdfast.functions.aggregates import (
    count_true,
    flag_maximum,
    mean,
    alias_columns,
    row_count,
    share_true,
    total,
)
from holdfast.functions.arithmetic import coalesce_zero, divide_or_null
from holdfast.operators.joins import join_lookups

USAGE_MEASURES = ("usage_count", "usage_duration_secs", "error_count")


def aggregate_by_key(df: DataFrame, key: str, **measures: Column) -> DataFrame:
    """Aggregate ``measures`` by ``key``, excluding null keys."""
    return df.filter(col(key).isNotNull()).groupBy(key).agg(*alias_columns(**measures))


def _distinct_feature_count() -> Column:
    """Count distinct features. Spark groups by key and feature, then by key, with map-side aggregation in both."""
    return count_distinct("feature_name")


def usage_totals() -> dict[str, Column]:
    """Return aggregate expressions for total usage count, duration and error count."""
    return {f"total_{name}": total(name) for name in USAGE_MEASURES}


def usage_means() -> dict[str, Column]:
    """Return aggregate expressions for mean usage count, duration and error count per usage row."""
    return {f"avg_{name}": mean(name) for name in USAGE_MEASURES}


def service_means(score: Column | str) -> dict[str, Column]:
    """Return aggregate expressions for mean ticket resolution time, first response time and ``score``."""
    return {
        "avg_resolution_time_hours": mean("resolution_time_hours"),
        "avg_first_response_time_minutes": mean("first_response_time_minutes"),
        "avg_satisfaction_score": mean(score),
    }


def usage_volume_measures() -> dict[str, Column]:
    """Return the sum, mean and beta flag aggregate expressions for :func:`usage_summary`."""
    return {
        "total_feature_usage": F.sum("usage_count"),
        "total_usage_duration_secs": F.sum("usage_duration_secs"),
        "total_error_count": F.sum("error_count"),
        "avg_usage_count": mean("usage_count"),
        "avg_usage_duration_secs": mean("usage_duration_secs"),
        "used_beta_feature": flag_maximum("is_beta_feature"),
    }


def usage_summary(usage: DataFrame) -> DataFrame:
    """Aggregate usage volume, distinct features and beta usage per subscription."""
    measures = alias_columns(
        usage_event_count=row_count(),
        unique_features_used=_distinct_feature_count(),
        **usage_volume_measures(),
    )
    return usage.groupBy("subscription_id").agg(*measures)


def support_summary(tickets: DataFrame) -> DataFrame:
    """Aggregate ticket counts, escalations and average service metrics per account."""
    counts = alias_columns(
        ticket_count=row_count(), escalation_count=count_true("escalation_flag")
    )
    return tickets.groupBy("account_id").agg(
        *counts, *alias_columns(**service_means("satisfaction_score"))
    )


def churn_summary(churn_events: DataFrame) -> DataFrame:
    """Aggregate churn counts, latest churn date, refunds, and plan-change and reactivation flags per account."""
    measures = alias_columns(
        churn_event_count=row_count(),
        latest_churn_date=F.max("churn_date"),
        total_refund_amount_usd=F.sum("refund_amount_usd"),
        any_preceding_upgrade=flag_maximum("preceding_upgrade_flag"),
        any_preceding_downgrade=flag_maximum("preceding_downgrade_flag"),
        any_reactivation=flag_maximum("is_reactivation"),
    )
    return churn_events.groupBy("account_id").agg(*measures)


def feature_adoption(usage: DataFrame) -> DataFrame:
    """Aggregate distinct features, usage volume and a beta usage flag per subscription."""
    return aggregate_by_key(
        usage,
        "subscription_id",
        usage_event_count=count("usage_id"),
        unique_features_used=_distinct_feature_count(),
        **usage_totals(),
        used_beta_feature=F.max("is_beta_feature"),
    )


def summarise_support_by_account(tickets: DataFrame) -> DataFrame:
    """Aggregate tickets, escalations and average service metrics per account. Satisfaction excludes unrated tickets."""
    return aggregate_by_key(
        tickets,
        "account_id",
        ticket_count=count("ticket_id"),
        escalation_count=count_true("escalation_flag"),
        **service_means(rated_score()),
    )


def summarise_churn_by_account(churn_events: DataFrame) -> DataFrame:
    """Aggregate churn counts and refunds per account, flagging any reactivation or preceding plan change."""
    return aggregate_by_key(
        churn_events,
        "account_id",
        churn_event_count=count("churn_event_id"),
        total_refund_amount_usd=total("refund_amount_usd"),
        any_reactivation=coalesce_zero(flag_maximum("is_reactivation")),
        any_preceding_upgrade=coalesce_zero(flag_maximum("preceding_upgrade_flag")),
        any_preceding_downgrade=coalesce_zero(flag_maximum("preceding_downgrade_flag")),
    )


def subscriptions_by_account(subscriptions: DataFrame) -> DataFrame:
    """Aggregate subscription counts, seats and revenue per account, across both active and ended subscriptions."""
    return aggregate_by_key(
        subscriptions,
        "account_id",
        subscription_count=count("subscription_id"),
        trial_subscription_count=count_true("is_trial"),
        churn_subscription_count=count_true("churn_flag"),
        total_seats=total("seats"),
        avg_subscription_seats=mean("seats"),
        total_mrr=total("mrr_amount"),
        total_arr=total("arr_amount"),
        avg_mrr=mean("mrr_amount"),
        avg_arr=mean("arr_amount"),
        trial_rate=share_true("is_trial"),
        churn_rate=share_true("churn_flag"),
        auto_renew_rate=share_true("auto_renew_flag"),
    )


def usage_by_subscription(usage: DataFrame) -> DataFrame:
    """Aggregate usage totals, distinct features, beta usage rate and averages per subscription."""
    return aggregate_by_key(
        usage,
        "subscription_id",
        usage_event_count=count("usage_id"),
        **usage_totals(),
        unique_features_used=_distinct_feature_count(),
        beta_feature_usage_rate=share_true("is_beta_feature"),
        **usage_means(),
    )


def usage_by_account(
    usage: DataFrame, subscriptions: DataFrame, unique_ids: bool = False
) -> DataFrame:
    """Compute the :func:`usage_by_subscription` measures at the account level.

    Usage is pre-aggregated by subscription and feature so that high-volume subscriptions do not
    skew the join. Each usage row is counted once per matching subscription row.
    Set ``unique_ids`` when subscription ids are known to be unique, which makes the join cheaper.
    """
    partial_aggs = {
        "rows": row_count(),
        "identified_rows": count("usage_id"),
        "beta_rows": count_true("is_beta_feature"),
        **{name: F.sum(name) for name in USAGE_MEASURES},
        **{f"{name}_values": count(name) for name in USAGE_MEASURES},
    }
    usage_by_feature_df = usage.groupBy("subscription_id", "feature_name").agg(
        *alias_columns(**partial_aggs)
    )

    subscription_keys_df = subscriptions.select(
        "account_id", "subscription_id", lit(1).alias("copies")
    )
    if not unique_ids:
        subscription_keys_df = subscription_keys_df.groupBy(
            "account_id", "subscription_id"
        ).agg(row_count().alias("copies"))
    joined_df = join_lookups(
        subscription_keys_df,
        "subscription_id",
        [usage_by_feature_df],
        unique_key=unique_ids,
    )

    sums = {name: total(expr(f"{name} * copies")) for name in partial_aggs}
    return aggregate_by_key(
        joined_df.filter(isnotnull("rows")),
        "account_id",
        usage_event_count=sums["identified_rows"],
        **{f"total_{name}": sums[name] for name in USAGE_MEASURES},
        unique_features_used=_distinct_feature_count(),
        beta_feature_usage_rate=divide_or_null(sums["beta_rows"], sums["rows"]),
        **{
            f"avg_{name}": divide_or_null(sums[name], sums[f"{name}_values"])
            for name in USAGE_MEASURES
        },
    )


def _prefix_measures(summary_df: DataFrame, prefix: str) -> DataFrame:
    key, *measure_cols = summary_df.columns
    return summary_df.toDF(key, *[prefix + name for name in measure_cols])


def support_by_account(tickets: DataFrame, prefix: str = "") -> DataFrame:
    """Return :func:`summarise_support_by_account` with the marts' measure names, each prefixed with ``prefix``."""
    return _prefix_measures(
        summarise_support_by_account(tickets).withColumnRenamed(
            "escalation_count", "escalated_ticket_count"
        ),
        prefix,
    )


def churn_by_account(churn_events: DataFrame, prefix: str = "") -> DataFrame:
    """Aggregate churn counts, refunds, reactivations and preceding plan changes per account.

    Measure names are prefixed with ``prefix``.
    """
    history_df = aggregate_by_key(
        churn_events,
        "account_id",
        churn_event_count=count("churn_event_id"),
        total_refund_amount_usd=total("refund_amount_usd"),
        reactivation_related_churn_count=count_true("is_reactivation"),
        preceding_upgrade_churn_count=count_true("preceding_upgrade_flag"),
        preceding_downgrade_churn_count=count_true("preceding_downgrade_flag"),
    )
    return _prefix_measures(history_df, prefix)

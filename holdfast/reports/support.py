"""Reports on support ticket volume, escalations, service times and satisfaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from holdfast.domain.rules import rated_score
from holdfast.domain.summaries import aggregate_by_key, summarise_support_by_account
from holdfast.functions.aggregates import count_true, mean, alias_columns, row_count
from holdfast.functions.arithmetic import percent, divide_or_null
from holdfast.operators.distinct import distinct_counts
from holdfast.operators.quantiles import medians_by_group
from holdfast.operators.ranking import leaders

_SERVICE_MEASURES = (
    "resolution_time_hours",
    "first_response_time_minutes",
    "satisfaction_score",
)


def support_overview(tickets: DataFrame) -> DataFrame:
    """Summarise ticket, account and escalation counts and the satisfaction of rated tickets in one row."""
    escalated_count = count_true("escalation_flag")
    rated_count = count(rated_score())
    aggregations = alias_columns(
        ticket_count=row_count(),
        **distinct_counts(
            tickets, distinct_tickets="ticket_id", distinct_accounts="account_id"
        ),
        escalated_count=escalated_count,
        escalation_percent=percent(escalated_count, row_count()),
        rated_count=rated_count,
        unrated_count=row_count() - rated_count,
        avg_rated_score=mean(rated_score()),
    )
    return tickets.agg(*aggregations)


def escalation_by_priority(tickets: DataFrame) -> DataFrame:
    """Compute the escalation rate by priority, excluding tickets with a null escalation flag."""
    known_count = count("escalation_flag")
    escalated_count = count_true("escalation_flag")
    return aggregate_by_key(
        tickets,
        "priority",
        escalation_known_count=known_count,
        escalated_count=escalated_count,
        escalation_rate=divide_or_null(escalated_count, known_count),
    )


def service_by_priority(tickets: DataFrame) -> DataFrame:
    """Compute the mean and exact median of resolution time, response time and rated scores by priority."""
    cleaned_df = tickets.dropna(subset="priority").withColumn(
        "satisfaction_score", rated_score()
    )
    means = {f"avg_{name}": mean(name) for name in _SERVICE_MEASURES}
    medians_df = medians_by_group(
        cleaned_df, ["priority"], {f"median_{name}": name for name in _SERVICE_MEASURES}
    )
    service_df = aggregate_by_key(
        cleaned_df, "priority", **means, rated_count=count("satisfaction_score")
    ).join(medians_df, "priority")
    statistic_columns = [
        f"{statistic}_{name}"
        for name in _SERVICE_MEASURES
        for statistic in ("avg", "median")
    ]
    return service_df.select("priority", *statistic_columns, "rated_count")


def support_by_priority(tickets: DataFrame) -> DataFrame:
    """Join the escalation metrics with the service time and satisfaction metrics on priority."""
    return escalation_by_priority(tickets).join(
        service_by_priority(tickets), "priority"
    )


def top_support_accounts(tickets: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` accounts by ticket count and the top ``k`` by escalation count."""
    summary_df = summarise_support_by_account(tickets)
    ranked_df = leaders(
        summary_df,
        ["ticket_count", "escalation_count"],
        "account_id",
        k,
        "account_rank",
    )
    return ranked_df.select(
        col("measure").alias("ranked_by"), "account_rank", *summary_df.columns
    )

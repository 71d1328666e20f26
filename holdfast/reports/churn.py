"""Reports on churn event counts, reasons and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc

from holdfast.domain.rules import is_refunded
from holdfast.domain.summaries import summarise_churn_by_account, aggregate_by_key
from holdfast.functions.aggregates import (
    count_true,
    mean,
    alias_columns,
    row_count,
    total,
)
from holdfast.functions.arithmetic import percent
from holdfast.operators.distinct import distinct_counts
from holdfast.operators.ordering import row_numbers
from holdfast.operators.ranking import top_rows

# Maps each output column prefix to its source flag column.
_CHURN_CONTEXT_FLAGS = {
    "reactivation": "is_reactivation",
    "after_upgrade": "preceding_upgrade_flag",
    "after_downgrade": "preceding_downgrade_flag",
}


def churn_overview(churn_events: DataFrame) -> DataFrame:
    """Summarise churn events, affected accounts, refunds, reactivations and preceding plan changes in one row."""
    aggregations = alias_columns(
        event_count=row_count(),
        **distinct_counts(
            churn_events,
            distinct_events="churn_event_id",
            distinct_accounts="account_id",
        ),
        total_refund_amount_usd=total("refund_amount_usd"),
        avg_refund_amount_usd=mean("refund_amount_usd"),
        refunded_count=count_if(is_refunded()),
        **{
            f"{prefix}_count": count_true(flag)
            for prefix, flag in _CHURN_CONTEXT_FLAGS.items()
        },
        **{
            f"{prefix}_percent": percent(count_true(flag), row_count())
            for prefix, flag in _CHURN_CONTEXT_FLAGS.items()
        },
    )
    return churn_events.agg(*aggregations)


def refunds_by_reason(churn_events: DataFrame) -> DataFrame:
    """Aggregate churn events and refunds by reason code, ranked by total refund amount."""
    refunds_df = aggregate_by_key(
        churn_events,
        "reason_code",
        churn_event_count=count("churn_event_id"),
        total_refund_amount_usd=total("refund_amount_usd"),
        avg_refund_amount_usd=mean("refund_amount_usd"),
        refund_event_count=count_if(is_refunded()),
    )
    ranked_df = row_numbers(
        refunds_df, [desc("total_refund_amount_usd"), "reason_code"]
    )
    return ranked_df.select(
        *refunds_df.columns, col("row_number").cast("int").alias("refund_rank")
    )


def repeat_churn_accounts(churn_events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` accounts by churn event count."""
    return top_rows(
        summarise_churn_by_account(churn_events),
        "churn_event_count",
        "account_id",
        k,
        "account_rank",
    )

"""Reports on portfolio size and recurring revenue breakdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, desc, lit

from holdfast.domain.rules import is_zero_revenue
from holdfast.functions.aggregates import (
    count_true,
    mean,
    alias_columns,
    row_count,
    total,
)
from holdfast.operators.profiling import rate_by_group
from holdfast.operators.quantiles import medians_by_group
from holdfast.operators.ranking import top_k_share
from holdfast.operators.reshape import melt, union_labelled, with_zero_weight_row
from holdfast.schema import PARENTS, Entity
from holdfast.sources.tables import Tables

OVERALL = "all"
_GROUP_COLUMNS = ["group_column", "group_value"]
_AMOUNT_COLUMNS = ["mrr_amount", "arr_amount"]


def portfolio_overview(tables: Tables) -> DataFrame:
    """Return row, distinct ID, trial and churn counts for accounts and subscriptions."""

    def count_records(entity: Entity, df: DataFrame) -> DataFrame:
        counts = alias_columns(
            row_count=row_count(),
            distinct_ids=count_distinct(entity.key),
            trial_count=count_true("is_trial"),
            churn_count=count_true("churn_flag"),
        )
        return df.agg(*counts)

    return tables.stack(count_records, PARENTS)


def _unpivot_group_columns(
    df: DataFrame, by: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Unpivot the ``by`` columns, emitting one row per non-null value."""
    return melt(
        df, by, "string", keep=keep_columns, name="group_column", value="group_value"
    ).dropna(subset="group_value")


def revenue_by(
    subscriptions: DataFrame,
    by: Sequence[str] = (OVERALL, "plan_tier", "billing_frequency"),
) -> DataFrame:
    """Compute totals, means and exact medians of MRR and ARR, grouped separately by each column in ``by``.

    Use :data:`OVERALL` for a grand total row, which is returned even when the input is empty.
    """
    weighted_df = with_zero_weight_row(subscriptions, "weight").withColumn(
        OVERALL, lit(OVERALL)
    )
    unpivoted_df = _unpivot_group_columns(weighted_df, by, [*_AMOUNT_COLUMNS, "weight"])
    aggregations = {
        "subscription_count": F.sum("weight"),
        "total_mrr": total("mrr_amount"),
        "total_arr": total("arr_amount"),
        "avg_mrr": mean("mrr_amount"),
        "avg_arr": mean("arr_amount"),
    }
    aggregated_df = unpivoted_df.groupBy(*_GROUP_COLUMNS).agg(
        *alias_columns(**aggregations, zero_revenue_count=count_if(is_zero_revenue()))
    )
    median_columns = {"median_mrr": "mrr_amount", "median_arr": "arr_amount"}
    return aggregated_df.join(
        medians_by_group(unpivoted_df, _GROUP_COLUMNS, median_columns), _GROUP_COLUMNS
    ).select(*_GROUP_COLUMNS, *aggregations, *median_columns, "zero_revenue_count")


def revenue_overview(subscriptions: DataFrame) -> DataFrame:
    """Summarise revenue across all subscriptions in one row."""
    return revenue_by(subscriptions, [OVERALL]).drop(*_GROUP_COLUMNS)


def _rank_groups_by_mrr(subscriptions: DataFrame, column: str) -> DataFrame:
    revenue_df = (
        revenue_by(subscriptions, [column])
        .drop("group_column")
        .withColumnRenamed("group_value", column)
    )
    return revenue_df.orderBy(desc("total_mrr"), column)


def revenue_by_plan(subscriptions: DataFrame) -> DataFrame:
    """Aggregate revenue by ``plan_tier``, sorted by total MRR descending."""
    return _rank_groups_by_mrr(subscriptions, "plan_tier")


def revenue_by_billing(subscriptions: DataFrame) -> DataFrame:
    """Aggregate revenue by ``billing_frequency``, sorted by total MRR descending."""
    return _rank_groups_by_mrr(subscriptions, "billing_frequency")


def zero_revenue_rates(
    subscriptions: DataFrame,
    by: Sequence[str] = ("is_trial", "churn_flag", "plan_tier"),
) -> DataFrame:
    """Compute the rate of zero-revenue subscriptions, grouped separately by each column in ``by``."""
    return rate_by_group(
        _unpivot_group_columns(subscriptions, by, _AMOUNT_COLUMNS),
        is_zero_revenue(),
        _GROUP_COLUMNS,
        "zero_revenue",
    )


def compute_revenue_concentration(tables: Tables) -> DataFrame:
    """Compute the top 10 and top 50 subscriptions' share of MRR and the top 10 refunds' share of the refund total."""
    shares = {
        "mrr_amount": top_k_share(tables.subscriptions, "mrr_amount", [10, 50]),
        "refund_amount_usd": top_k_share(
            tables.churn_events, "refund_amount_usd", [10]
        ),
    }
    return union_labelled("measure", shares)

"""Cross-domain reports on revenue, usage, support and churn, built from the account mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from holdfast.domain.summaries import aggregate_by_key
from holdfast.functions.aggregates import (
    count_true,
    mean,
    alias_columns,
    row_count,
    share_true,
)
from holdfast.functions.flags import indicator
from holdfast.operators.correlation import correlation_matrix
from holdfast.operators.cutpoints import fit_quantiles
from holdfast.operators.ranking import Segmentation, quantile_segments, top_rows
from holdfast.operators.reshape import melt


def _build_tertile_segmentation(measure: str, label_suffix: str) -> Segmentation:
    return Segmentation(
        measure, [f"{level} {label_suffix}" for level in ("Low", "Medium", "High")]
    )


SEGMENTATIONS = {
    "usage_breadth_segment": _build_tertile_segmentation(
        "unique_features_used", "Breadth"
    ),
    "usage_intensity_segment": _build_tertile_segmentation(
        "total_usage_count", "Intensity"
    ),
    "support_burden_segment": _build_tertile_segmentation("ticket_count", "Support"),
    "revenue_segment": _build_tertile_segmentation("total_mrr", "Revenue"),
}
SEGMENT_COLUMNS = (
    "account_id",
    "churn_flag",
    *(measure for measure, _ in SEGMENTATIONS.values()),
)

# Each measure adds one risk point when above (HIGH) or below (LOW) its median. Churn adds two.
_HIGH_VALUE_RISK_MEASURES = ("total_error_count", "ticket_count")
_LOW_VALUE_RISK_MEASURES = ("avg_satisfaction_score", "unique_features_used")
_CHURN_RISK_WEIGHT = 2
RISK_COLUMNS = (
    "account_id",
    "account_name",
    "churn_flag",
    "total_mrr",
    "unique_features_used",
    "total_error_count",
    "ticket_count",
    "avg_satisfaction_score",
    "churn_event_count",
)

_SUPPORT_MEASURES = (
    "ticket_count",
    "escalated_ticket_count",
    "avg_resolution_time_hours",
    "avg_first_response_time_minutes",
    "avg_satisfaction_score",
)
_CHURN_COMPARISON_MEASURES = (
    "subscription_count",
    "total_mrr",
    "total_arr",
    "total_seats",
    "usage_event_count",
    "total_usage_count",
    "unique_features_used",
    "total_error_count",
    *_SUPPORT_MEASURES,
    "reactivation_related_churn_count",
    "preceding_upgrade_churn_count",
    "preceding_downgrade_churn_count",
)
_PLAN_COMPARISON_MEASURES = (
    "total_mrr",
    "unique_features_used",
    "total_usage_count",
    "total_error_count",
    "ticket_count",
    "avg_satisfaction_score",
)
CORRELATION_MEASURES = (
    "total_mrr",
    "total_arr",
    "subscription_count",
    "unique_features_used",
    "total_usage_count",
    "total_usage_duration_secs",
    "total_error_count",
    *_SUPPORT_MEASURES,
    "churn_event_count",
    "total_refund_amount_usd",
)


def _get_avg_column_name(measure: str) -> str:
    return "avg_" + measure.removeprefix("avg_").replace("_churn_count", "_churn")


def with_segments(mart: DataFrame) -> DataFrame:
    """Add tertile segments for usage breadth, usage intensity, support burden and revenue. Rescans ``mart``."""
    return quantile_segments(mart, "account_id", SEGMENTATIONS)


def churn_by_segment(segmented_df: DataFrame) -> DataFrame:
    """Compute the account count, churned count and churn rate for each segment from :func:`with_segments`."""
    unpivoted_df = melt(
        segmented_df,
        list(SEGMENTATIONS),
        keep=["churn_flag"],
        name="segmentation",
        value="segment",
    )
    aggregations = alias_columns(
        account_count=row_count(),
        churned_count=count_true("churn_flag"),
        churn_rate=share_true("churn_flag"),
    )
    return unpivoted_df.groupBy("segmentation", "segment").agg(*aggregations)


def churned_vs_retained(mart: DataFrame) -> DataFrame:
    """Compare mean revenue, usage, support and churn history between churned and retained accounts."""
    means = {
        _get_avg_column_name(measure): mean(measure)
        for measure in _CHURN_COMPARISON_MEASURES
    }
    return mart.groupBy("churn_flag").agg(
        *alias_columns(account_count=row_count(), **means)
    )


def plan_cross_domain(mart: DataFrame) -> DataFrame:
    """Average the revenue, usage, support and churn measures by the account's plan tier at signup."""
    means = {
        _get_avg_column_name(measure): mean(measure)
        for measure in _PLAN_COMPARISON_MEASURES
    }
    return aggregate_by_key(
        mart,
        "plan_tier",
        account_count=row_count(),
        **means,
        avg_churn_rate=share_true("churn_flag"),
    )


def account_risk_ranking(mart: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` accounts by risk score (0 to 6). Rescans ``mart``.

    The score is descriptive only. It includes the churn flag, so using it in a model would cause target leakage.
    """
    medians = fit_quantiles(
        mart, dict.fromkeys(_HIGH_VALUE_RISK_MEASURES + _LOW_VALUE_RISK_MEASURES, 0.5)
    )
    risk_conditions = [
        col(name) > lit(medians[name]) for name in _HIGH_VALUE_RISK_MEASURES
    ]
    risk_conditions += [
        col(name) < lit(medians[name]) for name in _LOW_VALUE_RISK_MEASURES
    ]
    score = sum(
        map(indicator, risk_conditions), _CHURN_RISK_WEIGHT * indicator("churn_flag")
    )
    id_column, name_column, *detail_columns = RISK_COLUMNS
    scored_df = mart.select(
        id_column, name_column, score.alias("risk_score"), *detail_columns
    )
    return top_rows(scored_df, "risk_score", id_column, k, "account_rank")


def measure_correlations(mart: DataFrame) -> DataFrame:
    """Compute the correlation matrix of the mart's main revenue, usage, support and churn history measures."""
    return correlation_matrix(mart, CORRELATION_MEASURES)

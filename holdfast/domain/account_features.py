"""Account features computed row by row from the account mart. None requires a shuffle."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from holdfast.domain.marts import ACCOUNT_TARGET, define_target
from holdfast.domain.rules import MONTHS_PER_YEAR
from holdfast.functions.arithmetic import as_double, coalesce_zero, safe_ratio
from holdfast.functions.flags import indicator
from holdfast.operators.transforms import add_safe_ratios

# Feature name -> (numerator column, divisor column).
_USAGE_RATIOS = {
    "usage_count_per_subscription": ("total_usage_count", "subscription_count"),
    "usage_events_per_subscription": ("usage_event_count", "subscription_count"),
    "usage_duration_per_subscription": (
        "total_usage_duration_secs",
        "subscription_count",
    ),
    "usage_duration_per_event": ("total_usage_duration_secs", "usage_event_count"),
    "features_used_per_subscription": ("unique_features_used", "subscription_count"),
    "error_rate_per_usage": ("total_error_count", "total_usage_count"),
    "error_count_per_subscription": ("total_error_count", "subscription_count"),
}
_SUPPORT_RATIOS = {
    "tickets_per_subscription": ("ticket_count", "subscription_count"),
    "escalation_rate": ("escalated_ticket_count", "ticket_count"),
}
_COMMERCIAL_RATIOS = {
    "mrr_per_subscription": ("total_mrr", "subscription_count"),
    "arr_per_subscription": ("total_arr", "subscription_count"),
    "mrr_per_seat": ("total_mrr", "total_seats"),
    "arr_per_seat": ("total_arr", "total_seats"),
    "subscriptions_per_seat": ("subscription_count", "total_seats"),
}
HISTORY_RATIOS = {
    "refund_per_churn_event": ("total_refund_amount_usd", "churn_event_count"),
    "upgrade_before_churn_rate": ("preceding_upgrade_churn_count", "churn_event_count"),
    "downgrade_before_churn_rate": (
        "preceding_downgrade_churn_count",
        "churn_event_count",
    ),
    "reactivation_related_churn_rate": (
        "reactivation_related_churn_count",
        "churn_event_count",
    ),
}
# Aliases of the mart's average service times, reset to null for accounts with no tickets.
_PER_TICKET_ALIASES = {
    "resolution_hours_per_ticket": "avg_resolution_time_hours",
    "response_minutes_per_ticket": "avg_first_response_time_minutes",
}

HISTORY_FEATURES = ("has_churn_history", "has_refund_history", *HISTORY_RATIOS)
FEATURES = (
    *_USAGE_RATIOS,
    *_SUPPORT_RATIOS,
    *_PER_TICKET_ALIASES,
    "has_support_tickets",
    "has_escalation",
    *_COMMERCIAL_RATIOS,
    "has_trial_subscription",
    "has_auto_renew_majority",
    *HISTORY_FEATURES,
    "engagement_minus_friction",
    "support_pressure_score",
    "commercial_value_score",
)
# Features that do not depend on churn events.
BEHAVIOUR_FEATURES = tuple(name for name in FEATURES if name not in HISTORY_FEATURES)
# Features that do not duplicate a mart column, split by the applicable statistical test.
NON_REDUNDANT_FEATURES = tuple(
    name for name in FEATURES if name not in _PER_TICKET_ALIASES
)
INDICATOR_FEATURES = tuple(
    name for name in NON_REDUNDANT_FEATURES if name.startswith("has_")
)
CONTINUOUS_FEATURES = tuple(
    name for name in NON_REDUNDANT_FEATURES if name not in INDICATOR_FEATURES
)
# Proportions, expected to be in [0, 1].
RATE_FEATURES = (
    "error_rate_per_usage",
    "escalation_rate",
    "upgrade_before_churn_rate",
    "downgrade_before_churn_rate",
    "reactivation_related_churn_rate",
)


def _is_positive(col_name: str) -> Column:
    return indicator(col(col_name) > 0)


def _number(col_name: str) -> Column:
    return coalesce_zero(as_double(col_name))


def product(left: str, right: str) -> Column:
    """Multiply two columns, treating null as 0."""
    return _number(left) * _number(right)


def weighted_by_cheapness(trial: str, price: str) -> Column:
    """Weight a trial signal inversely by price per seat: ``trial / (1 + price)``, treating null as 0."""
    return _number(trial) * safe_ratio(1, 1 + _number(price))


def account_usage_features(mart: DataFrame) -> DataFrame:
    """Add engagement and error ratios."""
    return add_safe_ratios(mart, _USAGE_RATIOS)


def account_support_features(mart: DataFrame) -> DataFrame:
    """Add ticket volume, escalation and service-time features."""
    has_tickets = col("ticket_count") > 0
    return add_safe_ratios(mart, _SUPPORT_RATIOS).withColumns(
        {
            **{
                name: when(has_tickets, as_double(source_col))
                for name, source_col in _PER_TICKET_ALIASES.items()
            },
            "has_support_tickets": indicator(has_tickets),
            "has_escalation": _is_positive("escalated_ticket_count"),
        }
    )


def account_commercial_features(mart: DataFrame) -> DataFrame:
    """Add revenue and seat ratios, and the trial and renewal indicators."""
    return add_safe_ratios(mart, _COMMERCIAL_RATIOS).withColumns(
        {
            "has_trial_subscription": _is_positive("trial_subscription_count"),
            "has_auto_renew_majority": indicator(col("auto_renew_rate") >= 0.5),
        }
    )


def account_history_features(mart: DataFrame) -> DataFrame:
    """Add indicators and ratios derived from the account's churn events."""
    indicators = {
        "has_churn_history": _is_positive("churn_event_count"),
        "has_refund_history": _is_positive("total_refund_amount_usd"),
    }
    return add_safe_ratios(mart.withColumns(indicators), HISTORY_RATIOS)


def account_composite_scores(df: DataFrame) -> DataFrame:
    """Add three additive scores, treating null as 0. Requires the usage features."""
    engagement = _number("features_used_per_subscription") + _number(
        "usage_count_per_subscription"
    )
    return df.withColumns(
        {
            "engagement_minus_friction": engagement
            - _number("error_count_per_subscription"),
            "support_pressure_score": _number("ticket_count")
            + _number("escalated_ticket_count"),
            "commercial_value_score": _number("total_mrr")
            + _number("total_arr") / MONTHS_PER_YEAR,
        }
    )


def with_account_indicators(mart: DataFrame) -> DataFrame:
    """Add the churn label and the features that need no usage data, including :data:`INDICATOR_FEATURES`."""
    return (
        define_target(mart, "churn_flag", ACCOUNT_TARGET)
        .transform(account_support_features)
        .transform(account_commercial_features)
        .transform(account_history_features)
    )


def with_account_features(mart: DataFrame) -> DataFrame:
    """Add the churn label and all :data:`FEATURES` to the mart."""
    return (
        define_target(mart, "churn_flag", ACCOUNT_TARGET)
        .transform(account_usage_features)
        .transform(account_support_features)
        .transform(account_commercial_features)
        .transform(account_history_features)
        .transform(account_composite_scores)
    )


class Interaction(NamedTuple):
    """An interaction feature, defined by a combining function and two input columns."""

    combine: Callable[[str, str], Column]
    left: str
    right: str


INTERACTIONS = {
    "tickets_per_seat": Interaction(safe_ratio, "ticket_count", "total_seats"),
    "escalations_per_ticket": Interaction(
        safe_ratio, "escalated_ticket_count", "ticket_count"
    ),
    "errors_per_ticket": Interaction(safe_ratio, "total_error_count", "ticket_count"),
    "usage_per_seat": Interaction(safe_ratio, "usage_count_per_subscription", "seats"),
    "feature_breadth_per_seat": Interaction(
        safe_ratio, "features_used_per_subscription", "seats"
    ),
    "mrr_per_usage_unit": Interaction(
        safe_ratio, "avg_mrr", "usage_count_per_subscription"
    ),
    "error_support_interaction": Interaction(
        product, "error_count_per_subscription", "tickets_per_subscription"
    ),
    "escalation_error_interaction": Interaction(
        product, "escalation_rate", "error_count_per_subscription"
    ),
    "trial_low_value_interaction": Interaction(
        weighted_by_cheapness, "trial_rate", "mrr_per_seat"
    ),
}


def account_interaction_features(df: DataFrame) -> DataFrame:
    """Add each feature in :data:`INTERACTIONS` whose input columns both exist in ``df``."""
    available_cols = set(df.columns)
    return df.withColumns(
        {
            name: combine(*inputs)
            for name, (combine, *inputs) in INTERACTIONS.items()
            if available_cols.issuperset(inputs)
        }
    )

"""Tests for the business reports, using small hand-verifiable datasets."""

from __future__ import annotations

import pytest

from holdfast.reports import accounts, churn, revenue, support, usage
from holdfast.schema import (
    CHURN_EVENTS,
    FEATURE_USAGE,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
    Entity,
)
from tests.comparison import assert_same_rows, rows, values


@pytest.fixture
def records(table):
    """Return a factory that builds an entity's DataFrame from the named columns, leaving the rest null."""

    def build_df(entity: Entity, column_names: str, *data: tuple):
        row_dicts = [dict(zip(column_names.split(), row, strict=True)) for row in data]
        return table(
            entity.clean_schema,
            *[[row.get(name) for name in entity.columns] for row in row_dicts],
        )

    return build_df


@pytest.fixture
def subscriptions(records):
    return records(
        SUBSCRIPTIONS,
        "plan_tier billing_frequency mrr_amount arr_amount",
        ("Team", "monthly", 10, 120),
        ("Team", "monthly", 0, None),
        ("Team", "annual", None, 60),
        ("Scale", None, 100, 1200),
        (None, "annual", 30, 360),
    )


def test_revenue_overall_and_by_group(subscriptions):
    assert rows(revenue.revenue_overview(subscriptions)) == [
        (5, 140, 1740, 35, 435, 20, 240, 1)
    ]
    by_plan_df = revenue.revenue_by_plan(subscriptions).select(
        "plan_tier", "subscription_count", "median_mrr"
    )
    assert rows(by_plan_df) == [("Scale", 1, 100), ("Team", 3, 5)]
    by_billing_df = revenue.revenue_by_billing(subscriptions).select(
        "billing_frequency", "total_mrr"
    )
    assert rows(by_billing_df) == [("annual", 30), ("monthly", 10)]


def test_zero_revenue_rate_excludes_null_amounts_unless_other_amount_is_zero(
    subscriptions,
):
    rates_df = revenue.zero_revenue_rates(subscriptions, by=["plan_tier"]).drop(
        "group_column"
    )
    assert_same_rows(rates_df, [("Team", 2, 1, 0.5), ("Scale", 1, 0, 0.0)])


def test_feature_with_zero_usage_has_null_error_rate_and_ranks_last(records):
    events = [
        ("idle", 0, 9),
        ("fine", 10, None),
        ("fine", 10, 1),
        ("broken", 2, 3),
        (None, 1, 99),
    ]
    ranked_df = usage.feature_error_rates(
        records(FEATURE_USAGE, "feature_name usage_count error_count", *events)
    )
    assert rows(ranked_df) == [
        (1, "broken", 2, 3, 1.5),
        (2, "fine", 20, 1, 0.05),
        (3, "idle", 0, 9, None),
    ]


def test_support_metrics_exclude_unrated_tickets_and_differ_on_null_escalations(
    records,
):
    data = [
        ("high", 0, True),
        ("high", 2, False),
        ("high", 9, None),
        ("high", None, None),
    ]
    tickets_df = records(
        SUPPORT_TICKETS, "priority satisfaction_score escalation_flag", *data
    )
    overall = support.support_overview(tickets_df).first()
    high_priority = support.support_by_priority(tickets_df).first()
    assert (
        overall.escalation_percent,
        overall.unrated_count,
        overall.avg_rated_score,
    ) == (25, 2, 5.5)
    assert (
        high_priority.escalation_rate,
        high_priority.rated_count,
        high_priority.median_satisfaction_score,
    ) == (0.5, 2, 5.5)


def test_churn_reasons_are_ranked_by_net_refunds(records):
    events = [
        ("1", "price", 30),
        (None, "price", -25),
        ("3", "support", 10),
        ("4", "other", None),
        ("5", None, 99),
    ]
    ranked_df = churn.refunds_by_reason(
        records(CHURN_EVENTS, "churn_event_id reason_code refund_amount_usd", *events)
    )
    assert rows(ranked_df) == [
        ("support", 1, 10, 10, 1, 1),
        ("price", 1, 5, 2.5, 1, 2),
        ("other", 1, 0, None, 0, 3),
    ]


def test_risk_score_uses_strict_comparison_with_median(table):
    measures_ddl = ", ".join(f"{name} int" for name in accounts.RISK_COLUMNS[2:])
    mart_df = table(
        f"account_id string, account_name string, {measures_ddl}",
        ("healthy", None, 0, 0, 9, 0, 0, 5, 0),
        ("median", None, 1, 0, 5, 3, 2, 4, 0),
        ("troubled", None, 1, 0, 1, 8, 7, 0, 0),
    )
    assert values(accounts.account_risk_ranking(mart_df), "risk_score") == [6, 2, 0]

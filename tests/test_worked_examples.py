"""End-to-end job tests on a small company dataset with hand-calculated expected rows.

The dataset includes nulls, ties, orphan records and a duplicate row in each of its three event tables.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from holdfast.catalog import discover_jobs
from holdfast.domain.account_features import account_interaction_features
from tests.comparison import assert_same_rows
from tests.sample_data import write_tables

EARLY = date(2025, 1, 1)
LATE = date(2025, 2, 1)
NINE = datetime(2025, 1, 1, 9)
TEN = datetime(2025, 1, 1, 10)
COMPANY = {
    "accounts": (
        "account_id plan_tier signup_date is_trial churn_flag",
        ("A", "Team", EARLY, False, True),
        ("B", "Team", None, True, None),
        ("C", "Scale", EARLY, None, False),
        ("D", None, LATE, True, False),
    ),
    "subscriptions": (
        "subscription_id account_id start_date end_date plan_tier seats mrr_amount arr_amount is_trial churn_flag",
        ("s1", "A", EARLY, None, "Team", 4, 100, 1200, False, True),
        ("s2", "A", LATE, EARLY, "Team", 2, 50, 500, None, True),
        ("s3", "B", EARLY, EARLY, "Scale", None, 0, None, True, False),
        ("s4", "gone", None, LATE, "Starter", 1, 10, 0, False, None),
    ),
    "feature_usage": (
        "usage_id subscription_id usage_date feature_name usage_count usage_duration_secs error_count is_beta_feature",
        ("u1", "s1", EARLY, "search", 3, 10, 1, False),
        ("u1", "s1", EARLY, "search", 3, 10, 1, False),
        ("u1", "s1", LATE, "export", 0, 0, 2, True),
        (None, "s2", None, "export", 6, None, 0, False),
        ("u4", "s3", LATE, None, 0, 0, 0, None),
        ("u5", None, LATE, "share", None, 0, None, None),
    ),
    "support_tickets": (
        "ticket_id account_id submitted_at closed_at resolution_time_hours satisfaction_score escalation_flag",
        ("t1", "A", NINE, TEN, 1, 4, True),
        ("t2", "A", TEN, NINE, 3, 0, None),
        ("t3", "B", NINE, None, None, 2, True),
        ("t3", "B", NINE, None, None, 2, True),
        (None, "C", None, None, 6, None, False),
    ),
    "churn_events": (
        "churn_event_id account_id churn_date refund_amount_usd is_reactivation preceding_upgrade_flag",
        ("e1", "B", EARLY, 30, True, None),
        ("e1", "B", EARLY, 30, True, None),
        ("e2", "A", None, 0, None, True),
        ("e3", "A", LATE, None, False, False),
        (None, None, LATE, -20, None, None),
    ),
}
_EXPECTED_FAILURE_COUNTS = {
    ("accounts", 4): dict(
        repeated_row=0, repeated_key=0, missing_key=0, missing_signup_date=1
    ),
    ("subscriptions", 4): dict(
        repeated_row=0, repeated_key=0, missing_key=0, orphan=1, reversed_dates=1
    )
    | dict(missing_start_date=1, missing_end_date=1, arr_mismatch=2),
    ("feature_usage", 6): dict(
        repeated_row=1, repeated_key=2, missing_key=1, orphan=1, missing_usage_date=1
    ),
    ("support_tickets", 5): dict(
        repeated_row=1, repeated_key=1, missing_key=1, orphan=0, reversed_dates=1
    )
    | dict(missing_submitted_at=1, missing_closed_at=3, score_out_of_range=1),
    ("churn_events", 5): dict(
        repeated_row=1, repeated_key=1, missing_key=1, orphan=1, missing_churn_date=1
    ),
}
_EXPECTED_TOP_FEATURES = {
    "records": [("export", 2), ("search", 2), ("share", 1)],
    "usage_count": [("export", 6), ("search", 6), ("share", 0)],
    "usage_duration_secs": [("search", 20), ("export", 0), ("share", 0)],
    "error_count": [("export", 2), ("search", 2), ("share", 0)],
}
_EXPECTED_SUPPORT_BURDEN = {
    "A": (2, 1, 2.0, None, 4.0),
    "B": (2, 2, None, None, 2.0),
    "C": (0, 0, 6.0, None, None),
}
# With four accounts, the bottom tertile holds two. Only A churned; it ties with B on ticket count and sorts first.
_ACCOUNT_A_SEGMENTS = {
    ("usage_breadth_segment", "Breadth"): "High",
    ("usage_intensity_segment", "Intensity"): "High",
    ("support_burden_segment", "Support"): "Medium",
    ("revenue_segment", "Revenue"): "High",
}
EXPECTED = {
    "data_quality_report": [
        (name, check, row_count, failed_count)
        for (name, row_count), checks in _EXPECTED_FAILURE_COUNTS.items()
        for check, failed_count in checks.items()
    ],
    "boundary_value_counts": [(1, 1, 1, 2, 2, 3, 2, 1, 1)],
    "temporal_completeness": [
        ("accounts", "signup_date", 4, 1),
        ("subscriptions", "start_date", 4, 1),
        ("subscriptions", "end_date", 4, 1),
        ("feature_usage", "usage_date", 6, 1),
        ("support_tickets", "submitted_at", 5, 1),
        ("support_tickets", "closed_at", 5, 3),
        ("churn_events", "churn_date", 5, 1),
    ],
    "portfolio_overview": [("accounts", 4, 4, 2, 1), ("subscriptions", 4, 4, 1, 2)],
    "usage_overview": [(6, 3, 3, 3, 12, 20, 4, 2.4, 4.0, 0.8)],
    "usage_by_plan": [
        ("Team", 2, 1.5, 6.0, 10.0, 2.0, 0.5),
        ("Scale", 1, 0.0, 0.0, 0.0, 0.0, None),
    ],
    "top_features": [
        (measure, rank, *row)
        for measure, top_rows in _EXPECTED_TOP_FEATURES.items()
        for rank, row in enumerate(top_rows, 1)
    ],
    "zero_usage_by_feature": [
        (1, "export", 1, 1, 1.0),
        (2, "share", 1, 1, 1.0),
        (3, "search", 0, 2, 0.0),
    ],
    "churn_overview": [
        (
            5,
            3,
            2,
            Decimal("40.00"),
            10.0,
            2,
            2,
            1,
            0,
            Decimal("40.00"),
            Decimal("20.00"),
            Decimal("0.00"),
        )
    ],
    "repeat_churn_accounts": [
        (1, "A", 2, Decimal("0.00"), 0, 1, 0),
        (2, "B", 2, Decimal("60.00"), 1, 0, 0),
    ],
    "top_support_accounts": [
        (measure, rank, account_id, *_EXPECTED_SUPPORT_BURDEN[account_id])
        for measure, ranked_ids in (
            ("ticket_count", "ABC"),
            ("escalation_count", "BAC"),
        )
        for rank, account_id in enumerate(ranked_ids, 1)
    ],
    "churned_vs_retained": [
        (1, 1, *map(float, (2, 150, 1700, 6, 3, 12, 2, 4, 2, 1, 2, 0, 4, 0, 1, 0))),
        (
            0,
            3,
            *(total / 3 for total in (1, 0, 0, 0, 1, 0, 0, 0, 2, 2, 6, 0, 2, 2, 0, 0)),
        ),
    ],
    "plan_cross_domain": [
        ("Team", 2, 75.0, 1.0, 6.0, 2.0, 2.0, 3.0, 0.5),
        ("Scale", 1, *[0.0] * 7),
    ],
    "churn_by_segment": [
        (
            segmentation,
            f"{level} {suffix}",
            account_count,
            int(level == churned_level),
            float(level == churned_level),
        )
        for (segmentation, suffix), churned_level in _ACCOUNT_A_SEGMENTS.items()
        for level, account_count in (("Low", 2), ("Medium", 1), ("High", 1))
    ],
    "category_and_flag_domains": [
        (name, column, value, count, rank)
        for name, column, *value_counts in (
            ("accounts", "plan_tier", ("Team", 2), ("Scale", 1)),
            ("accounts", "is_trial", ("true", 2), ("false", 1)),
            ("accounts", "churn_flag", ("false", 2), ("true", 1)),
            ("subscriptions", "plan_tier", ("Team", 2), ("Scale", 1), ("Starter", 1)),
            ("subscriptions", "is_trial", ("false", 2), ("true", 1)),
            ("subscriptions", "churn_flag", ("true", 2), ("false", 1)),
            ("feature_usage", "is_beta_feature", ("false", 3), ("true", 1)),
            ("support_tickets", "escalation_flag", ("true", 3), ("false", 1)),
            ("churn_events", "is_reactivation", ("true", 2), ("false", 1)),
            ("churn_events", "preceding_upgrade_flag", ("false", 1), ("true", 1)),
        )
        for rank, (value, count) in enumerate(value_counts, 1)
    ],
}


@pytest.fixture(scope="module")
def company(tmp_path_factory) -> str:
    tables = {
        name: [dict(zip(header.split(), row)) for row in rows]
        for name, (header, *rows) in COMPANY.items()
    }
    return write_tables(tmp_path_factory.mktemp("company"), tables)


@pytest.mark.parametrize("tables", ["company"])
@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(job, job_result):
    assert_same_rows(job_result.rows, EXPECTED[job])


def test_entity_summary_profile_returns_expected_statistics(spark, company):
    measure_filter = "measure in ('unique_features_used', 'ticket_count', 'avg_satisfaction_score', 'total_refund_amount_usd')"
    expected = [
        ("adoption", "unique_features_used", 3, 1.0, 1.0, 0.0, 0.5, 1.0, 1.5, 2.0),
        ("support", "ticket_count", 3, 4 / 3, (4 / 3) ** 0.5, 0.0, 1.0, 2.0, 2.0, 2.0),
        ("support", "avg_satisfaction_score", 2, 3.0, 2**0.5, 2.0, 2.5, 3.0, 3.5, 4.0),
        (
            "churn",
            "total_refund_amount_usd",
            2,
            30.0,
            1_800**0.5,
            0.0,
            15.0,
            30.0,
            45.0,
            60.0,
        ),
    ]
    assert_same_rows(
        discover_jobs()["entity_summary_profile"](spark, company).filter(
            measure_filter
        ),
        expected,
    )


def test_interaction_features_handle_zero_divisors_nulls_and_missing_columns(table):
    input_cols = (
        "ticket_count",
        "total_seats",
        "escalated_ticket_count",
        "total_error_count",
        "seats",
        "avg_mrr",
    )
    input_cols += (
        "usage_count_per_subscription",
        "features_used_per_subscription",
        "error_count_per_subscription",
    )
    input_cols += (
        "tickets_per_subscription",
        "escalation_rate",
        "trial_rate",
        "mrr_per_seat",
    )
    populated_row = (4.0, 8.0, 1.0, 6.0, 5.0, 90.0, 30.0, 2.0, 3.0, 2.0, 0.25, 0.5, 9.0)
    accounts_df = table(
        ", ".join(f"{name} double" for name in input_cols),
        populated_row,
        (*[0.0] * 6, *[None] * 5, 1.0, None),
    )
    expected = [
        (0.5, 0.25, 1.5, 6.0, 0.4, 3.0, 6.0, 0.75, 0.05),
        (*[None] * 6, 0.0, 0.0, 1.0),
    ]
    assert_same_rows(
        account_interaction_features(accounts_df).drop(*input_cols), expected
    )
    assert (
        "usage_per_seat"
        not in account_interaction_features(accounts_df.drop("seats")).columns
    )

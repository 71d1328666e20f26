"""Tests for the marts and their features, using a small hand-verifiable customer dataset."""

from __future__ import annotations

import pytest

from holdfast.domain import feature_sets, marts
from holdfast.sources.tables import read_tables
from tests.sample_data import write_tables

CUSTOMERS = {
    "accounts": [
        {"account_id": "paying", "industry": "Finance", "seats": 5, "churn_flag": True},
        {"account_id": "trying", "is_trial": True},
        {"account_id": "idle"},
    ],
    "subscriptions": [
        {
            "subscription_id": "first",
            "account_id": "paying",
            "seats": 4,
            "mrr_amount": 100,
            "arr_amount": 1200,
        },
        {
            "subscription_id": "second",
            "account_id": "paying",
            "seats": 1,
            "mrr_amount": 50,
            "arr_amount": 600,
        },
        {
            "subscription_id": "trial",
            "account_id": "trying",
            "seats": 0,
            "mrr_amount": 0,
            "is_trial": True,
        },
        {
            "subscription_id": "orphan",
            "account_id": "purged",
            "seats": 2,
            "mrr_amount": 10,
            "arr_amount": 120,
        },
    ],
    "feature_usage": [
        {
            "usage_id": "1",
            "subscription_id": "first",
            "feature_name": "search",
            "usage_count": 6,
            "error_count": 1,
        },
        {
            "usage_id": None,
            "subscription_id": "second",
            "feature_name": "search",
            "usage_count": 2,
        },
        {
            "usage_id": "3",
            "subscription_id": "orphan",
            "feature_name": "export",
            "usage_count": 9,
        },
    ],
    "support_tickets": [
        {
            "ticket_id": "1",
            "account_id": "paying",
            "satisfaction_score": 0,
            "escalation_flag": True,
        },
        {"ticket_id": "2", "account_id": "paying", "satisfaction_score": 4},
        {"ticket_id": "3", "account_id": "trying", "satisfaction_score": 0},
        {"ticket_id": "4", "account_id": "purged"},
    ],
    "churn_events": [
        {
            "churn_event_id": "1",
            "account_id": "paying",
            "refund_amount_usd": 10,
            "is_reactivation": True,
        },
        {"churn_event_id": "2", "account_id": "paying", "refund_amount_usd": 0},
    ],
}


@pytest.fixture(scope="module")
def customers(spark, tmp_path_factory):
    return read_tables(
        spark, write_tables(tmp_path_factory.mktemp("customers"), CUSTOMERS)
    )


def collect_by_key(df, *columns: str) -> dict:
    return {
        key: tuple(measures)
        for key, *measures in df.select(df.columns[0], *columns).collect()
    }


def test_customer_base_repeats_account_history_and_preserves_nulls(customers):
    base_df = marts.analytical_customer_base(customers)
    assert len(base_df.columns) == 42
    measures = [
        "total_feature_usage",
        "avg_satisfaction_score",
        "total_refund_amount_usd",
    ]
    assert collect_by_key(base_df.select("subscription_id", *measures), *measures) == {
        "first": (6, 2, 10),
        "second": (2, 2, 10),
        "trial": (None, 0, None),
        None: (None, None, None),
    }


def test_temp_views_can_be_queried_with_sql(spark, customers):
    marts.register_temp_views(customers)
    query = """
        SELECT count(*), sum(total_feature_usage), sum(ticket_count), sum(churn_event_count)
        FROM account_subscription_base LEFT JOIN usage_summary USING (subscription_id)
        LEFT JOIN support_summary USING (account_id) LEFT JOIN churn_summary USING (account_id)"""
    assert tuple(spark.sql(query).first()) == (4, 8, 5, 4)


def test_account_mart_does_not_double_count(customers):
    mart_df = marts.account_mart(customers)
    assert len(mart_df.columns) == 43
    usage_columns = ["usage_event_count", "total_usage_count", "unique_features_used"]
    assert collect_by_key(
        mart_df,
        "total_mrr",
        *usage_columns,
        "avg_satisfaction_score",
        "total_refund_amount_usd",
    ) == {
        "paying": (150, 1, 8, 1, 4, 10),
        "trying": (0, 0, 0, 0, 0, 0),
        "idle": (0, 0, 0, 0, 0, 0),
    }


def test_account_mart_preserves_nulls_when_fill_is_disabled(customers):
    mart_df = marts.account_mart(customers, fill_nulls=False)
    expected = {
        "paying": (150, 8, 4),
        "trying": (0, None, None),
        "idle": (None, None, None),
    }
    assert (
        collect_by_key(
            mart_df, "total_mrr", "total_usage_count", "avg_satisfaction_score"
        )
        == expected
    )


def test_subscription_mart_retains_orphan_records_with_history(customers):
    mart_df = marts.subscription_mart(customers)
    assert len(mart_df.columns) == 46
    assert collect_by_key(
        mart_df, "industry", "total_usage_count", "account_ticket_count"
    ) == {
        "first": ("Finance", 6, 2),
        "second": ("Finance", 2, 2),
        "trial": (None, 0, 1),
        "orphan": (None, 9, 1),
    }


def test_account_ratios_are_null_for_zero_or_null_denominator(customers):
    features = [
        "mrr_per_seat",
        "escalation_rate",
        "refund_per_churn_event",
        "engagement_minus_friction",
    ]
    assert collect_by_key(
        feature_sets.build_account_features(customers), "target_churn", *features
    ) == {
        "paying": (1, 30, 0.5, 5, 4),
        "trying": (0, None, 0, None, 0),
        "idle": (0, None, None, None, 0),
    }


def test_subscription_features(customers):
    features = [
        "usage_count_per_event",
        "has_zero_revenue",
        "support_friction_interaction",
    ]
    assert collect_by_key(
        feature_sets.build_subscription_features(customers),
        *features,
        "trial_low_value_interaction",
    ) == {
        "first": (6, 0, 2, 0),
        "second": (None, 0, 0, 0),
        "trial": (None, 1, 0, 1),
        "orphan": (9, 0, 0, 0),
    }


def test_target_leakage_columns_can_be_excluded(customers):
    candidates = feature_sets.get_feature_columns(
        feature_sets.build_account_matrix(
            feature_sets.build_account_features(customers)
        )
    )
    leakage_free = [
        name for name in candidates if name not in feature_sets.ACCOUNT_LEAKAGE
    ]
    assert (len(candidates), len(leakage_free)) == (63, 50)

    features_df = feature_sets.build_subscription_features(customers)
    assert (
        len(
            feature_sets.get_feature_columns(
                feature_sets.build_subscription_matrix(features_df)
            )
        )
        == 52
    )
    leakage_free += feature_sets.get_feature_columns(
        feature_sets.build_subscription_matrix(features_df, keep_history=False)
    )
    assert not [name for name in leakage_free if "churn" in name or "refund" in name]

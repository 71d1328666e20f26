"""End-to-end tests for the training jobs: scores, stored training sets and reports."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from holdfast.domain.account_features import BEHAVIOUR_FEATURES
from holdfast.plans import features_sql, training_sets, training_sets_sql
from tests.comparison import assert_same_rows, rows, run_sql
from tests.logistic_optimum import design_matrix, gradient, implied_beta, probabilities


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    columns, records = run_sql(data_dir, sql)
    return pd.DataFrame(records, columns=[name for name, _ in columns]).set_index(
        columns[0][0]
    )


def get_selected_features(data_dir: str) -> list[str]:
    return list(
        query_to_pandas(data_dir, features_sql.ACCOUNT_FEATURE_SELECTION_SQL)
        .query("verdict == 'kept'")
        .index
    )


def holdout_auc(scores: pd.DataFrame, target: str) -> float:
    """Validate a model's train/test split and predictions, and return its test set AUC."""
    test = scores[scores.data_split == "test"]
    assert scores.index.is_unique and len(test) == -(-len(scores) // 5)
    assert test[target].sum() == int(len(test) * scores[target].mean() + 0.5)
    assert scores.churn_probability.between(0, 1).all()
    assert (scores.prediction == (scores.churn_probability >= 0.5)).all()
    churned = test[target] == 1
    return (test.churn_probability.rank()[churned].mean() - (churned.sum() + 1) / 2) / (
        ~churned
    ).sum()


def assert_at_optimum(
    scores: pd.DataFrame, features: pd.DataFrame, target: str
) -> None:
    features = features.loc[scores.index].astype(float)
    train_mask = (scores.data_split == "train").to_numpy()
    design = design_matrix(features[train_mask], features)
    fitted = scores.churn_probability.to_numpy()
    beta = implied_beta(
        design[train_mask], scores[target].to_numpy()[train_mask], fitted[train_mask]
    )
    assert fitted == pytest.approx(probabilities(design, beta), abs=1e-3)


def test_stratified_split_uses_subscription_labels(spark, awkward):
    split_df = training_sets.stratified_split(spark, awkward)
    _, labels = run_sql(
        awkward, "SELECT subscription_id, (churn_flag IS TRUE)::INT FROM subscriptions"
    )
    assert_same_rows(split_df.drop("data_split"), labels)
    assert split_df.where("data_split = 'test'").count() == len(labels) // 5


def test_stored_oversampled_set_matches_reported_counts(spark, awkward, store, output):
    copy_counts = training_sets.random_oversample(spark, awkward, output).collect()
    accounts = {account[0]: account for account in run_sql(awkward, "FROM accounts")[1]}
    expected = [
        (*accounts[row.account_id], row.target_churn)
        for row in copy_counts
        for _ in range(row.copies)
    ]
    assert_same_rows(store.read("training/oversampled"), expected)
    num_retained = sum(row.target_churn == 0 for row in copy_counts)
    class_counts = [
        ("before", num_retained, len(accounts) - num_retained),
        ("after", num_retained, num_retained),
    ]
    assert_same_rows(store.read("reports/oversampled/class_counts"), class_counts)


def test_smote_interpolates_between_nearest_neighbours(spark, awkward, store, output):
    synthetic_rows = training_sets.smote_oversample(spark, awkward, output).collect()
    features_pdf = query_to_pandas(
        awkward, features_sql.ACCOUNT_FEATURE_TABLE_SQL
    ).astype(float)
    vectors = features_pdf.fillna(features_pdf.median())[list(BEHAVIOUR_FEATURES)]
    _, neighbours = run_sql(awkward, training_sets_sql.CHURNED_ACCOUNT_NEIGHBOURS_SQL)
    num_retained = (features_pdf.target_churn == 0).sum()

    assert len(synthetic_rows) == 2 * num_retained - len(features_pdf)
    assert {(row.base_id, row.neighbour_id) for row in synthetic_rows} <= {
        (key, other) for key, _, other, _ in neighbours
    }
    for row in synthetic_rows:
        base = vectors.loc[row.base_id]
        neighbour = vectors.loc[row.neighbour_id]
        assert row.features == pytest.approx(list(base + row.gap * (neighbour - base)))
    assert store.read("training/smote").count() == 2 * num_retained

"""Tests for classifier metrics, compared with worked examples and a brute-force pairwise AUC."""

from __future__ import annotations

import numpy as np
import pytest

from holdfast.operators import evaluation
from tests.comparison import assert_same_rows, rows, values

SCORES_SCHEMA = "label int, churn_probability double"


@pytest.fixture
def scored(table):
    return table(
        SCORES_SCHEMA,
        *[(1, 0.5)] * 13,
        *[(1, 0.1)] * 9,
        *[(0, 0.5)] * 37,
        *[(0, 0.1)] * 41,
        (1, None),
    )


def test_metrics_match_worked_example(scored):
    metrics_df = evaluation.classification_metrics(scored, "label")
    auc = (13 / 22 + 41 / 78) / 2
    assert_same_rows(
        metrics_df, [(13, 37, 9, 41, 0.54, 0.26, 13 / 22, 26 / 72, auc, 0.78)]
    )
    assert rows(evaluation.confusion_matrix(metrics_df)) == [(0, 41, 37), (1, 9, 13)]
    assert_same_rows(
        evaluation.majority_baseline(metrics_df),
        [("model", 0.54, auc), ("majority", 0.78, 0.5)],
    )


def test_classification_report_includes_macro_and_weighted_averages(scored):
    retained = np.array([41 / 50, 41 / 78, 82 / 128])
    churned = np.array([13 / 50, 13 / 22, 26 / 72])
    expected = [
        ("retained", *retained, 78),
        ("churned", *churned, 22),
        ("accuracy", 0.54, 0.54, 0.54, 100),
        ("macro_avg", *(retained + churned) / 2, 100),
        ("weighted_avg", *(0.78 * retained + 0.22 * churned), 100),
    ]
    assert_same_rows(
        evaluation.classification_report(evaluation.confusion_counts(scored, "label")),
        expected,
    )


def test_no_positive_labels_gives_zero_scores_and_null_auc(table):
    metrics_df = evaluation.classification_metrics(
        table(SCORES_SCHEMA, (0, 0.2), (0, 0.3)), "label"
    )
    assert rows(metrics_df) == [(0, 0, 0, 2, 1.0, 0.0, 0.0, 0.0, None, 1.0)]
    assert rows(evaluation.classification_metrics(table(SCORES_SCHEMA), "label")) == [
        (*[0] * 8, None, 0)
    ]


def test_roc_auc_matches_pairwise_auc_per_model(table, as_at_scale):
    rng = np.random.default_rng(9)
    labels = (rng.random(600) < 0.2).astype(int)
    scores_by_model = {
        "smooth": (rng.random(600) + labels / 3) / 2,
        "tied": rng.integers(0, 4, 600) / 4,
    }
    data = [
        (name, *pair)
        for name, scores in scores_by_model.items()
        for pair in zip(labels, scores, strict=True)
    ]

    def compute_pairwise_auc(scores: np.ndarray) -> float:
        return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2

    result_df = evaluation.roc_auc(
        table(f"model string, {SCORES_SCHEMA}", *data), "label", by=["model"]
    )
    assert_same_rows(
        result_df,
        [
            (name, compute_pairwise_auc(scores))
            for name, scores in scores_by_model.items()
        ],
    )


def test_threshold_sweep_is_inclusive_and_breaks_ties_by_lowest_threshold(table):
    sweep_df = evaluation.threshold_sweep(
        table(SCORES_SCHEMA, (0, 0.3), (1, 0.55), (1, 0.7)), "label"
    )
    sorted_df = sweep_df.orderBy("threshold_percent")
    assert values(sorted_df, "threshold_percent") == list(range(20, 81, 5))
    assert values(sorted_df, "fp") == [1] * 3 + [0] * 10
    assert values(sorted_df, "tp") == [2] * 8 + [1] * 3 + [0] * 2
    assert rows(sweep_df.filter("is_best").select("threshold_percent", "f1_score")) == [
        (35, 1.0)
    ]

"""Tests for normal tail probabilities and significance tests against reference values and brute-force counts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from holdfast.functions.arithmetic import two_sided_normal_tail
from holdfast.operators import significance
from tests.comparison import assert_same_rows, values

pytestmark = pytest.mark.usefixtures("as_at_scale")


def test_normal_tail_is_accurate_for_large_z_scores(table):
    z_scores = [0.1, 1.96, 8.0, 30.0]
    p_values_df = table("z double", *zip([*z_scores, 38.0, -1.0, None])).select(
        two_sided_normal_tail(col("z"))
    )
    expected = [
        pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-10, abs=0) for z in z_scores
    ]
    assert values(p_values_df) == [*expected, 0.0, 1.0, None]


def mann_whitney(table, retained, churned):
    labelled_df = table(
        "x double, label int", *[(x, 0) for x in retained], *[(x, 1) for x in churned]
    )
    return significance.mann_whitney_tests(labelled_df, ["x"], "label").first()


def test_mann_whitney_matches_worked_example(table):
    result = mann_whitney(table, [1, 2, 2, 3, 4, None], [2, 4, 4, 5, 6])
    assert (result.u_statistic, result.non_churn_median, result.churn_median) == (
        4,
        2,
        4,
    )
    assert result.p_value == pytest.approx(0.086677, abs=1e-6)
    assert result.higher_in_churned and not result.is_significant


def test_u_statistic_matches_brute_force_pair_count(table):
    rng = np.random.default_rng(5)
    retained = rng.integers(5, 60, 700) / 10
    churned = rng.integers(0, 55, 200) / 10
    result = mann_whitney(table, retained, churned)
    assert (
        result.u_statistic
        == (retained[:, None] > churned).sum()
        + (retained[:, None] == churned).sum() / 2
    )
    assert result.is_significant and not result.higher_in_churned


def test_mann_whitney_treats_floating_point_noise_as_ties(table):
    result = mann_whitney(table, [0.1 + 0.2] * 20, [0.3] * 20)
    assert (result.u_statistic, result.p_value) == (200, 1)


def test_mann_whitney_returns_null_statistics_for_empty_group(table):
    result = mann_whitney(table, [1, 2], [None])
    assert (
        result.non_churn_mean,
        result.churn_mean,
        result.u_statistic,
        result.p_value,
    ) == (1.5, None, None, None)
    assert result.is_significant is False and result.higher_in_churned is False


def test_chi_square_matches_worked_example(table):
    counts = {(0, 0): 30, (0, 1): 10, (1, 0): 20, (1, 1): 20, (None, 1): 3}
    df = table(
        "flag int, label int, always int",
        *[(*cell, 1) for cell, n in counts.items() for _ in range(n)],
    )
    assert_same_rows(
        significance.contingency_table(df, "flag", "label"), [(0, 30, 10), (1, 20, 20)]
    )

    results_df = significance.chi_square_tests(df, ["flag", "always"], "label")
    expected_flag_row = (
        "flag",
        30,
        10,
        20,
        20,
        0.25,
        0.5,
        4.32,
        1,
        math.erfc(math.sqrt(4.32 / 2)),
        True,
    )
    assert_same_rows(
        results_df,
        [
            expected_flag_row,
            ("always", 0, 0, 50, 33, None, 33 / 83, None, None, None, False),
        ],
    )
    assert values(significance.significant_features(results_df)) == ["flag"]
    assert values(significance.significant_features(results_df, alpha=0.01)) == []

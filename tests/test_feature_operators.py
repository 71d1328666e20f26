"""Tests for feature engineering, quality checks, selection and preprocessing."""

from __future__ import annotations

import math

import numpy as np
import pytest

from holdfast.operators import selection, transforms
from tests.comparison import assert_same_rows, rows, values


@pytest.fixture
def skewed(table):
    return table("x double", (1,), (2,), (3,), (10,))


@pytest.fixture
def gappy(table):
    return table("x double", (1,), (2,), (3,), (10,), (None,))


def test_safe_ratios_return_null_instead_of_infinity(table):
    operands_df = table(
        "a double, b double", (6, 4), (1, 0), (None, 1), (1e308, 1e-308), (math.nan, 1)
    )
    ratios_df = transforms.add_safe_ratios(
        operands_df, {"ratio": ("a", "b"), "half": ("b", 2)}
    )
    assert values(ratios_df, "ratio") == [1.5, None, None, None, None]
    assert values(ratios_df, "half")[:2] == [2, 0]


def test_log_transforms_only_non_null_non_negative_right_skewed_features(table):
    data = [
        (x, x if x != 2 else None, x - 2, 10 - x, 4, x if x < 3 else None)
        for x in (1, 2, 3, 10)
    ]
    features_df = table(
        "right int, gappy int, negative int, left int, constant int, sparse int", *data
    )
    report = {
        row.feature: row
        for row in transforms.skewness_report(
            features_df, features_df.columns
        ).collect()
    }
    assert report["right"].original_skew == pytest.approx(1.763633, abs=1e-6)
    assert report["right"].transformed_skew < report["right"].original_skew
    assert (report["constant"].original_skew, report["sparse"].original_skew) == (
        0,
        None,
    )

    transformed_df = transforms.log_transform_skewed(features_df, features_df.columns)
    assert transformed_df.columns == [*features_df.columns, "log1p_right"]
    assert values(transformed_df, "log1p_right") == pytest.approx(
        np.log1p([1, 2, 3, 10])
    )


def test_clipping_preserves_nulls_and_flagging_maps_them_to_zero(gappy):
    assert values(transforms.clip_upper_quantile(gappy, ["x"]), "x_clipped") == [
        1,
        2,
        3,
        pytest.approx(9.79),
        None,
    ]
    assert values(
        transforms.flag_above_quantile(gappy, {"x": "is_high"}), "is_high"
    ) == [0, 0, 0, 1, 0]


def test_fitted_thresholds_apply_to_new_data(skewed, table):
    thresholds = transforms.fit_tail_thresholds(skewed, [], {"x": "is_high"})
    assert values(thresholds.apply(table("x double", (7.8,), (8,))), "is_high") == [
        0,
        1,
    ]


def test_skew_adjustment_replaces_existing_features_and_skips_missing(skewed):
    features_df = transforms.add_logarithms(
        skewed.selectExpr("x", "x as y", "x as z"), ["x", "z"]
    )
    adjusted_df = transforms.adjust_skewed_features(
        features_df, ["x", "absent"], {"y": "has_y", "gone": "has_gone"}
    )
    assert adjusted_df.columns == ["z", "log1p_z", "x_clipped", "has_y"]


def test_feature_quality_counts_nulls_infinities_and_out_of_range_rates(table):
    data = [(0.3, 1.0), (0.1 + 0.2, 1.0), (-0.1, 1.0), (math.inf, 1.0), (None, 1.0)]
    quality_df = selection.feature_quality(
        table("rate double, one double", *data), ["rate", "one"], rates=["rate"]
    )
    metric_cols = [
        "missing_count",
        "infinite_count",
        "distinct_count",
        "is_constant",
        "below_zero_count",
        "above_one_count",
    ]
    expected = [("rate", 1, 1, 4, False, 1, 1), ("one", 0, 0, 1, True, None, None)]
    assert_same_rows(quality_df.select("feature", *metric_cols), expected)


def test_rejects_duplicate_column_names(skewed):
    with pytest.raises(ValueError, match="repeated"):
        selection.feature_quality(skewed.selectExpr("x", "x as X"), ["x"])


def test_model_matrix_keeps_only_numeric_features(table):
    mart_df = table(
        "id string, seats int, tier string, day date, copy int, label int, mrr decimal(12,2)"
    )
    matrix_df = selection.model_matrix(mart_df, "id", "label", exclude=["copy"])
    assert matrix_df.dtypes == [
        ("id", "string"),
        ("label", "int"),
        ("seats", "double"),
        ("mrr", "double"),
    ]


def test_low_cardinality_detection_is_exact_despite_hash_collisions(spark):
    two_valued = {f"two_{n}": f"id % 2 + {3 * n}" for n in range(150)}
    three_valued = {f"three_{n}": f"id % 3 + {3 * n}" for n in range(150)}
    columns = {
        **two_valued,
        **three_valued,
        "two_and_null": "nullif(id % 3, 2)",
        "one_and_null": "nullif(id % 2, 1)",
    }
    features_df = spark.range(12).selectExpr(
        *[f"{sql} as {name}" for name, sql in columns.items()]
    )
    assert selection.low_cardinality_features(features_df, features_df.columns) == [
        *two_valued,
        "one_and_null",
    ]


def test_drops_feature_correlated_with_earlier_dropped_feature(spark, table):
    base, noise, extra_noise = np.random.default_rng(6).normal(size=(3, 2_000)) * [
        [1],
        [0.42],
        [0.45],
    ]
    data = zip(
        base,
        base + noise,
        base + noise + extra_noise,
        (base > 0) * 1.0,
        noise,
        strict=True,
    )
    features_df = table("a double, b double, c double, flag double, d double", *data)
    result = selection.select_features(
        features_df, ["outcome", *features_df.columns], leakage=["outcome"]
    )
    assert list(result.verdicts.values()) == [
        "leakage",
        "kept",
        "correlated",
        "correlated",
        "near_constant",
        "kept",
    ]
    assert result.correlated_with == {"b": "a", "c": "b"}
    assert selection.FeatureSelection.from_table(result.to_table(spark)) == result

    non_constant_df = selection.drop_near_constant(features_df, features_df.columns)
    assert (
        selection.drop_correlated(non_constant_df, non_constant_df.columns).columns
        == result.kept
    )

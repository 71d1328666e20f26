"""Tests for logistic regression convergence and coefficient ranking."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from holdfast.operators import logistic
from holdfast.operators.evaluation import roc_auc
from tests.comparison import assert_same_rows, rows, values
from tests.logistic_optimum import design_matrix, gradient

FEATURES = ["signal", "twin", "gappy", "outlying", "constant"]


@pytest.fixture(scope="module")
def customers() -> pd.DataFrame:
    rng = np.random.default_rng(10)
    signal, with_nulls, with_outlier = rng.normal(size=(3, 1_200))
    pdf = pd.DataFrame({"key": [f"K{i}" for i in range(1_200)]})
    pdf["label"] = (signal + rng.normal(size=1_200) / 2 > 1).astype(int)
    pdf[FEATURES] = np.column_stack(
        [signal, 12 * signal, with_nulls, with_outlier, np.full(1_200, 0.1)]
    )
    pdf.loc[::3, "gappy"], pdf.loc[0, "outlying"] = np.nan, 1e9
    return pdf


@pytest.fixture(scope="module")
def matrix(spark, customers):
    return (
        spark.createDataFrame(customers)
        .replace(float("nan"), None)
        .withColumn("label", col("label").cast("int"))
    )


@pytest.fixture(scope="module")
def model(matrix) -> logistic.LogisticModel:
    return logistic.fit_logistic(matrix, FEATURES, "label")


def test_extreme_outlier_does_not_cause_premature_convergence(spark):
    # Optimizer steps in the outlier's direction stay very small until its loss becomes negligible.
    rng = np.random.default_rng(11)
    feature_cols = [f"volume_{i}" for i in range(12)]
    volume = rng.normal(size=50_000)
    pdf = pd.DataFrame(
        {"label": (volume + rng.normal(size=50_000) < -1).astype("int32")}
    )
    pdf.loc[0, "label"], volume[0] = 0, 1e7
    pdf[feature_cols] = np.tile(volume[:, None], 12)

    fitted_model = logistic.fit_logistic(
        spark.createDataFrame(pa.Table.from_pandas(pdf)), feature_cols, "label"
    )
    beta = np.array([fitted_model.intercept, *fitted_model.coefficients.values()])
    assert (
        np.abs(
            gradient(
                design_matrix(pdf[feature_cols], pdf[feature_cols]),
                pdf.label.to_numpy(),
                beta,
            )
        ).max()
        < 1e-4
    )


def test_coefficients_are_ranked_by_magnitude_and_signed_value(spark, model):
    stub_model = replace(model, coefficients={"b": 1.0, "a": -1.0, "c": 0.0, "d": 2.0})
    ranking_df = logistic.coefficient_ranking(spark, stub_model)
    expected = [
        ("d", 2.0, np.e**2, 1, 1),
        ("a", -1.0, 1 / np.e, 2, 4),
        ("b", 1.0, np.e, 3, 2),
        ("c", 0.0, 1.0, 4, 3),
    ]
    assert_same_rows(ranking_df, expected)
    top_df = logistic.top_coefficients(spark, stub_model, largest=2, ends=1).select(
        "listed_as", "feature"
    )
    assert_same_rows(
        top_df, [("largest", "d"), ("largest", "a"), ("highest", "d"), ("lowest", "a")]
    )

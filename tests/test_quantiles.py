"""Tests for distributed ranks, running totals and quantiles against single-node references."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.operators.cutpoints import find_cut_points, fit_quantiles
from holdfast.operators.ordering import row_numbers, running_totals
from holdfast.operators.quantiles import describe_numeric, medians_by_group
from holdfast.plans import reporting
from holdfast.schema import ENTITIES
from holdfast.sources.tables import read_tables
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_at_scale")


def test_row_numbers_follow_sort_order_across_partitions(table):
    keys = [(i % 3, f"k{i:03d}") for i in range(300)]
    unsorted_df = table(
        "size int, key string", *random.Random(1).sample(keys, len(keys))
    )
    expected = [
        (*key, row_number) for row_number, key in enumerate(sorted(keys), start=1)
    ]
    assert_same_rows(row_numbers(unsorted_df, ["size", "key"]), expected)


def test_running_totals_match_window_function(table):
    groups = ["large"] * 200 + [None] * 50 + ["small"]
    df = table(
        "kind string, place int, w long",
        *[(group, i, i % 7) for i, group in enumerate(groups)],
    )
    window = Window.partitionBy("kind")
    expected_df = df.select(
        "*",
        F.sum("w").over(window.orderBy("place")) - col("w"),
        F.sum("w").over(window),
    )
    assert_same_rows(running_totals(df, ["place"], ["w"], by=["kind"]), expected_df)


def test_describe_numeric_matches_hand_computed_statistics(table):
    data = [
        (1, 0.1, None),
        (2, math.nan, None),
        (3, None, None),
        (10, None, None),
        (None, None, None),
    ]
    expected = [
        ("spread", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0),
        ("single", 1, 0.1, None, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("absent", 0, *[None] * 7),
    ]
    df = table("spread int, single double, absent int", *data)
    assert_same_rows(describe_numeric(df, df.columns), expected)


def test_group_medians_match_numpy(table):
    rng = np.random.default_rng(2)
    groups = {
        "tied": rng.integers(0, 4, 400) * 1.0,
        "smooth": rng.normal(size=301),
        None: np.array([1.0, 2.0]),
    }
    df = table(
        "kind string, x double",
        *[(group, x) for group, xs in groups.items() for x in xs],
        ("gaps", None),
    )
    expected = [
        *[(group, float(np.median(xs))) for group, xs in groups.items()],
        ("gaps", None),
    ]
    assert_same_rows(medians_by_group(df, ["kind"], {"median": "x"}), expected)


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 0.9, 0.99, 1.0])
def test_fitted_quantiles_match_numpy(table, q):
    rng = np.random.default_rng(3)
    columns = {
        "signed": rng.normal(size=2_000),
        "mostly_zero": rng.exponential(size=2_000) * (rng.random(2_000) < 0.4),
        "narrow": 1e9 + rng.random(2_000) ** 8,
        "gappy": np.where(rng.random(2_000) < 0.5, np.nan, rng.integers(0, 9, 2_000)),
    }
    df = table(
        ", ".join(f"{name} double" for name in columns),
        *zip(*columns.values(), strict=True),
    )
    expected = {
        name: pytest.approx(np.nanquantile(values, q), rel=1e-13)
        for name, values in columns.items()
    }
    assert fit_quantiles(df, dict.fromkeys(columns, q)) == expected


def test_quantile_is_none_for_all_null_or_empty_column(table):
    assert fit_quantiles(table("a int, b int", (None, 4)), {"a": 0.5, "b": 0.5}) == {
        "a": None,
        "b": 4.0,
    }
    assert fit_quantiles(table("a int"), {"a": 0.5}) == {"a": None}


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(allow_nan=False) | st.floats(1, 1.001), min_size=10, max_size=80
    ),
    st.data(),
)
def test_multi_pass_cut_point_matches_sorted_value_at_any_position(
    table, numbers, data
):
    position = data.draw(st.integers(0, len(numbers) - 1))
    cut_points = find_cut_points(
        table("x double", *zip(numbers)), ["x"], lambda _: {"x": position}, bins=2
    )
    assert cut_points["x"].value == sorted(numbers)[position]


def test_approx_quantiles_are_within_rank_error_tolerance(spark, medium):
    tables = {
        entity.name: read_tables(spark, medium)[entity].toPandas()
        for entity in ENTITIES
    }
    estimates = reporting.approx_numeric_quantiles(spark, medium).collect()
    assert len(estimates) == 55
    for row in estimates:
        values = tables[row.table_name][row.column_name].dropna().astype(float)
        q = row.quantile_percent / 100
        assert row.value_count == len(values)
        assert (values == row.estimate).any()
        assert (values < row.estimate).sum() <= (q + 0.001) * len(values) + 1
        assert (values <= row.estimate).sum() >= (q - 0.001) * len(values) - 1


@pytest.mark.parametrize("folder", ["medium", "awkward"])
def test_approx_distinct_counts_are_within_three_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tables = {
        entity.name: read_tables(spark, data_dir)[entity].toPandas()
        for entity in ENTITIES
    }
    estimates = reporting.approx_distinct_ids(spark, data_dir).collect()
    assert len(estimates) == 9
    for row in estimates:
        values = tables[row.table_name][row.column_name]
        assert (row.row_count, row.filled_count) == (len(values), values.count())
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.03, abs=2)
        assert row.distinct_estimate <= row.filled_count

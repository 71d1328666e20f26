from __future__ import annotations

from bisect import bisect_left
from fractions import Fraction

import pandas as pd
import pytest

from holdfast.operators.ranking import (
    Segmentation,
    leaders,
    preview_rows,
    quantile_segments,
    top_k_share,
    top_rows,
)
from tests.comparison import assert_same_rows, rows, values

TERTILE_LABELS = ["low", "medium", "high"]


def test_top_rows_breaks_ties_by_key_and_sorts_nulls_last(table):
    scores_df = table(
        "key string, score int", ("b", 5), ("a", None), ("B", 5), ("c", 9)
    )
    assert rows(top_rows(scores_df, "score", "key", 9)) == [
        (1, "c", 9),
        (2, "B", 5),
        (3, "b", 5),
        (4, "a", None),
    ]
    assert values(top_rows(scores_df, "score", "key", 2), "key") == ["c", "B"]


def test_each_measure_is_ranked_independently(table):
    totals_df = table("key string, x int, y int", ("a", 1, 9), ("b", 2, 8), ("c", 3, 7))
    ranked_df = leaders(totals_df, ["x", "y"], "key", 2).select(
        "measure", "rank", "key"
    )
    assert_same_rows(
        ranked_df, [("x", 1, "c"), ("x", 2, "b"), ("y", 1, "a"), ("y", 2, "b")]
    )


def test_preview_returns_first_rows_in_sort_order(table):
    keys_df = table("key string", (None,), ("b",), ("a",))
    assert values(preview_rows(keys_df, 2, order=["key"])) == ["a", "b"]
    assert preview_rows(keys_df, 2).count() == 2


def test_top_k_share_excludes_extra_rows_tied_at_cutoff(table):
    amounts_df = table("amount int", (40,), (40,), (40,), (-20,), (None,))
    assert rows(top_k_share(amounts_df, "amount", [2, 10])) == [
        (2, 80, 100, 80.0),
        (10, 100, 100, 100.0),
    ]


def test_top_k_share_is_null_for_non_positive_total(table):
    assert rows(top_k_share(table("amount int", (5,), (-5,)), "amount", [1])) == [
        (1, 5, 0, None)
    ]


@pytest.mark.parametrize("size", [2, 4, 7, 500])
def test_segments_match_quantile_bins_of_ranks(table, as_at_scale, size):
    accounts_pdf = pd.DataFrame({"key": [f"A-{i:03d}" for i in range(size)]})
    accounts_pdf["tickets"], accounts_pdf["revenue"] = (
        accounts_pdf.index % 2,
        -accounts_pdf.index,
    )
    segmentations = {
        "burden": Segmentation("tickets", TERTILE_LABELS),
        "half": Segmentation("revenue", ["lower", "upper"]),
    }
    result_df = quantile_segments(
        table("key string, tickets int, revenue int", *accounts_pdf.values),
        "key",
        segmentations,
    )
    for name, (measure, labels) in segmentations.items():
        bin_edges = [
            1 + Fraction(i, len(labels)) * (size - 1) for i in range(1, len(labels))
        ]
        accounts_pdf[name] = [
            labels[bisect_left(bin_edges, rank)]
            for rank in accounts_pdf[measure].rank(method="first")
        ]
    assert_same_rows(result_df, accounts_pdf.values)


def test_single_value_gets_lowest_segment_and_null_gets_no_segment(table):
    accounts_df = table("key string, x int, y int", ("a", 3, None), ("b", None, None))
    segmentations = {
        "by_x": Segmentation("x", TERTILE_LABELS),
        "by_y": Segmentation("y", TERTILE_LABELS),
    }
    result_df = quantile_segments(accounts_df, "key", segmentations).select(
        "key", "by_x", "by_y"
    )
    assert_same_rows(result_df, [("a", "low", None), ("b", None, None)])

"""Tests that each audit detects the data quality issue injected into its input."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from holdfast.operators import audits, profiling
from holdfast.operators.standardize import ANY_TIMESTAMP
from tests.comparison import assert_same_rows, rows, values


@pytest.fixture
def records(table):
    duplicates = [("a", 1), ("a", 1)]
    conflicts = [("b", 1), ("b", 2)]
    missing_keys = [(None, 1), (None, None), ("", 1)]
    return table(
        "key string, size int", *duplicates, *conflicts, *missing_keys, ("A", 1)
    )


def test_distinguishes_exact_duplicates_from_key_conflicts(records):
    assert_same_rows(
        audits.duplicate_keys(records, "key"), [("a", 2, 1), ("b", 2, 2), (None, 2, 2)]
    )
    assert_same_rows(
        audits.repeated_keys(records, "key"), [("a", 2), ("b", 2), (None, 2)]
    )
    assert rows(audits.duplicate_counts(records, "key")) == [(8, 1, 3)]


def test_null_and_empty_keys_count_as_missing(records):
    assert rows(audits.null_key_count(records, "key")) == [(8, 3)]


def test_null_foreign_key_is_orphaned_even_with_null_parent_key(records, table):
    parents_df = table("key string", ("a",), ("a",), ("",), (None,), ("unused",))
    assert_same_rows(
        audits.orphan_keys(records, parents_df, "key"), [("b", 2), (None, 2), ("A", 1)]
    )
    assert rows(audits.orphan_count(records, parents_df, "key")) == [(8, 5)]


def test_grain_violation_is_reported_and_raises_when_enforced(records):
    assert rows(audits.grain_check(records, "key")) == [(8, 4, False)]
    with pytest.raises(audits.GrainError):
        audits.require_grain(records, "key")
    audits.require_grain(records.dropna(subset="key").dropDuplicates(["key"]), "key")


def test_temporal_order_check_flags_only_end_before_start(table):
    early, late = date(2025, 1, 1), date(2025, 2, 1)
    periods_df = table(
        "start date, end date", (early, late), (late, late), (late, None), (late, early)
    )
    assert rows(audits.temporal_order_violations(periods_df, "start", "end")) == [
        (late, early)
    ]


def test_range_check_is_inclusive_and_ignores_nulls(table):
    scores_df = table("score int", (0,), (1,), (5,), (6,), (None,))
    assert values(audits.range_violations(scores_df, "score", 1, 5)) == [0, 6]


def test_unparsed_values_are_grouped_by_normalized_value(table):
    # Synthetic unparseable dates.
    df = table(
        "day string",
        *zip(["soon", " soon", "soon.0", "N/A", "never", "NULL", None, "2025-03-07"]),
    )
    expected = [("day", "soon", 3, 1), ("day", "N/A", 1, 2)]
    assert_same_rows(audits.unparsed_values(df, ["day"], ANY_TIMESTAMP, n=2), expected)


def test_missing_profile_ranks_columns_by_missing_count(records):
    profile_df = profiling.missing_profile(records, ["size", "key"], tokens=[""])
    assert rows(profile_df) == [("key", 8, 3, 1), ("size", 8, 1, 2)]


def test_percentages_round_half_to_even_and_include_nulls(table):
    tiers_df = table("tier string", *[("Team",)] * 796, *[("team",)] * 3, (None,))
    distribution_df = profiling.value_distribution(tiers_df, ["tier"]).select(
        "value_text", "row_percent"
    )
    assert dict(rows(distribution_df)) == {
        "Team": Decimal("99.50"),
        "team": Decimal("0.38"),
        None: Decimal("0.12"),
    }


def test_single_nonconforming_value_changes_inferred_type(table):
    df = table(
        "a string, b string, c string, d string",
        *[("1", "1", "1", "NA")] * 50,
        ("-2", "2.5", "2 ", None),
    )
    inferred_df = profiling.infer_column_types(df).select(
        "column_name", "inferred_type"
    )
    assert dict(rows(inferred_df)) == {
        "a": "integer",
        "b": "decimal",
        "c": "text",
        "d": "empty",
    }


def test_profiling_handles_special_characters_in_column_names(table):
    df = table("a string, b string", ("x", None)).toDF("unit price", "it's `odd`.")
    assert rows(profiling.missing_counts(df, df.columns)) == [
        ("unit price", 1, 0),
        ("it's `odd`.", 1, 1),
    ]
    assert set(values(profiling.value_counts(df, df.columns))) == set(df.columns)

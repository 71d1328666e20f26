"""Tests for conversion rules against hand-computed values. All malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast import schema
from holdfast.domain.layers import mask_unrated_scores, typed_table
from holdfast.operators import standardize
from tests.comparison import rows, values

DAY = datetime(2024, 1, 31)


@pytest.fixture(scope="module")
def check(table):
    """Return a helper that asserts an operator maps each input string to its expected value."""

    def assert_conversion(
        operator, expected: dict, output_column: str = "cell"
    ) -> None:
        input_df = table("cell string", *[(value,) for value in expected])
        assert (
            dict(
                zip(
                    expected,
                    values(operator(input_df, ["cell"]), output_column),
                    strict=True,
                )
            )
            == expected
        )

    return assert_conversion


def test_trim_removes_only_spaces(check):
    check(
        standardize.trim_to_null,
        {
            " a b ": "a b",
            "  ": None,
            "": None,
            None: None,
            "\ta": "\ta",
            "NULL": "NULL",
        },
    )


def test_scrub_replaces_only_blanks_and_exact_null_tokens(check):
    nullified = dict.fromkeys(
        ["", " \t", "\xa0", "NULL", "null", "NaN", "nan", "None", None]
    )
    unchanged = {
        value: value
        for value in ["Finance", "None of us", " NULL", "NA", "N/A", " a ", "nan\n"]
    }
    check(lambda df, _: standardize.scrub_null_tokens(df), {**nullified, **unchanged})


def test_normalize_strings_removes_padding_null_tokens_and_one_float_suffix(check):
    expected = {
        "\xa012.0\t": "12",
        "1.0.0": "1.0",
        "1.00": "1.00",
        " nan ": None,
        "\t": None,
        "é b\n": "é b",
    }
    check(standardize.normalize_strings, expected)


def test_strict_flags(check):
    expected = {
        "1": 1,
        " TRUE ": 1,
        "Yes": 1,
        "y": 1,
        "0": 0,
        "false": 0,
        "NO": 0,
        "n": 0,
    }
    check(
        standardize.standardize_flags,
        {**expected, **dict.fromkeys(["1.0", "\t1", "2", "t", "", None])},
    )


def test_lenient_flags(check):
    expected = {"1.0": True, "\xa0yes\t": True, "0.0": False, "N": False}
    check(
        standardize.flags_to_boolean,
        {**expected, **dict.fromkeys(["1.00", "1 .0", "2", "maybe", "", None])},
    )


def test_numeric_flags_are_never_null(check, table):
    expected = {
        "Yes": 1.0,
        "1.0": 1.0,
        "\t2": 2.0,
        "-0.5": -0.5,
        "t": 0.0,
        "inf": 0.0,
        None: 0.0,
    }
    check(standardize.flags_to_numeric, expected, output_column="cell_num")
    typed_df = table("flag boolean, seats int", (True, 7), (None, None))
    assert rows(standardize.flags_to_numeric(typed_df, ["flag", "seats"])) == [
        (True, 7, 1.0, 7.0),
        (None, None, 0.0, 0.0),
    ]


def test_measures_round_half_away_from_zero(check):
    integers = {
        "2.5": 3,
        "-2.5": -3,
        " 7 ": 7,
        "2147483647": 2**31 - 1,
        "2147483647.5": None,
        "1e3": None,
        ".5": None,
    }
    check(
        lambda df, _: standardize.cast_measures(df, {"cell": schema.INTEGER}), integers
    )
    amounts = {
        "0.005": Decimal("0.01"),
        "-49": Decimal("-49"),
        "9999999999.995": None,
        "$49.00": None,
        "1,200": None,
    }
    check(lambda df, _: standardize.cast_measures(df, {"cell": schema.MONEY}), amounts)


def test_only_plain_numbers_are_coerced(check):
    check(
        standardize.coerce_numeric,
        {"\t+1.5": 1.5, **dict.fromkeys(["1d", "NaN", "inf", "12 pcs", "٣", ""])},
    )


def test_ratings_are_rounded_twice(check):
    expected = {"4.45": 5, "4.44": 4, "3.0": 3, "99.94": 100, "99.95": None, "-1": None}
    check(lambda df, _: standardize.convert(df, {"cell": standardize.RATING}), expected)


def test_iso_dates(check):
    rejected = dict.fromkeys(
        ["1/31/2024", "2024-01-31 07:05", "2024-02-30", "24-1-31", "n/a"]
    )
    check(
        standardize.standardize_iso_dates,
        {"2024-01-31": DAY.date(), " 2024-1-31": DAY.date(), **rejected},
    )


def test_iso_or_us_dates(check):
    rejected = dict.fromkeys(
        ["2024-1-31", "31/1/2024", "1/31/2024 7:05", "45322", "0000-01-01"]
    )
    check(
        standardize.standardize_iso_us_dates,
        {"2024-01-31": DAY.date(), "1/5/2024": date(2024, 1, 5), **rejected},
    )


def test_close_times(check):
    closed_at = DAY.replace(hour=7, minute=5)
    accepted = {
        "2024-01-31 07:05:09": closed_at.replace(second=9),
        "2024-01-31 07:05": closed_at,
        "1/31/2024 7:05": closed_at,
    }
    rejected = dict.fromkeys(
        ["2024-01-31", "2024-01-31 7:05", "1/31/2024 7:05:09", "2024-01-31 24:00"]
    )
    check(
        standardize.standardize_close_times, {**accepted, "1/31/2024": DAY, **rejected}
    )


def test_mixed_format_dates(check):
    date_strings = [
        "2024/01/31",
        "20240131.0",
        "1706659200",
        "1706659200000",
        "45322",
        "45322.9",
        "2024-1-31T7:05",
    ]
    boundary_cases = {
        "20000": date(1954, 10, 3),
        "60000": date(2064, 4, 8),
        "1678-01-01": date(1678, 1, 1),
    }
    rejected = dict.fromkeys(
        [
            "19999",
            "60001",
            "2024-02-30",
            "2262-01-01",
            "1/31/24",
            "31.01.2024",
            "soon",
            "",
            None,
        ]
    )
    check(
        standardize.standardize_any_dates,
        {**dict.fromkeys(date_strings, DAY.date()), **boundary_cases, **rejected},
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.datetimes(datetime(2002, 1, 1), datetime(2060, 1, 1)),
        min_size=20,
        max_size=40,
    )
)
def test_supported_timestamp_formats_round_trip(check, timestamps):
    expected = {}
    for ts in (ts.replace(microsecond=0) for ts in timestamps):
        unix_seconds = (ts - datetime(1970, 1, 1)) // timedelta(seconds=1)
        timestamp_strings = [
            ts.isoformat(),
            f"\t{ts:%Y-%m-%d  %H:%M:%S} ",
            f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts:%M:%S}",
            f"{unix_seconds}.0",
            f"{unix_seconds}000",
            f"{(ts - datetime(1899, 12, 30)) / timedelta(days=1):.10f}",
        ]
        expected.update(dict.fromkeys(timestamp_strings, ts))
    check(standardize.standardize_any_timestamps, expected)


def test_repair_parses_all_numbers_as_serial_dates(check):
    expected = {
        "0": date(1899, 12, 30),
        "-1.5": date(1899, 12, 28),
        "19999": date(1954, 10, 2),
    }
    rejected = dict.fromkeys(["20240131", "1706659200", "999999", "soon"])
    check(
        standardize.repair_serial_dates,
        {**expected, "1/31/2024": DAY.date(), **rejected},
    )


def test_timestamp_repair_is_idempotent_even_in_dst_gap(check):
    def repair(df, columns):
        return standardize.format_temporal(
            standardize.repair_serial_timestamps(df, columns), columns
        )

    dst_gap_ts = "2025-03-09 02:30:00"
    check(
        repair,
        {
            "45725.104167": dst_gap_ts,
            dst_gap_ts: dst_gap_ts,
            "soon": "",
            "": "",
            None: "",
        },
    )


def test_fill_numeric_nulls_zero_fills_only_numeric_columns(table):
    nulls_df = table(
        "a int, b decimal(12,2), c string, d date", (None, None, None, None)
    )
    filled_df = standardize.fill_numeric_nulls(nulls_df)
    assert rows(filled_df) == [(0, 0, None, None)]
    assert filled_df.dtypes == nulls_df.dtypes


def test_only_zero_scores_are_masked_as_unrated(table):
    scores_df = table("satisfaction_score int", (0,), (4,), (9,), (None,))
    assert rows(mask_unrated_scores(scores_df)) == [
        (0, None),
        (4, 4),
        (9, 9),
        (None, None),
    ]


def test_conversion_rule_can_be_overridden_per_column(table):
    tickets = schema.SUPPORT_TICKETS
    raw_df = table(tickets.raw_schema, ("T-1", "A-1", "2024-01-31 00:00", *[None] * 6))
    assert values(typed_table(tickets, raw_df), "submitted_at") == [None]
    assert values(
        typed_table(tickets, raw_df, submitted_at=standardize.ANY_TIMESTAMP),
        "submitted_at",
    ) == [DAY]

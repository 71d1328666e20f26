"""Tests that hash-based row numbering matches a global sort by hash."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import xxhash64
from holdfast.operators.ordering import row_numbers, row_numbers_by_hash
from tests.comparison import assert_same_rows, rows, values

pytestmark = pytest.mark.usefixtures("as_at_scale")

SAMPLE_ROWS = [
    *[(f"k{n % 150}", n % 2, n / 7) for n in range(400)],
    *[("copy", 0, None)] * 40,
    (None, 1, -0.0),
]


@pytest.mark.parametrize(
    "cells", [SAMPLE_ROWS, SAMPLE_ROWS[:1], []], ids=["many", "one", "none"]
)
def test_row_numbers_by_hash_matches_global_sort(table, cells):
    df = table("key string, label int, size double", *cells)
    expected = rows(row_numbers(df, [xxhash64(*df.columns)]))
    assert_same_rows(row_numbers_by_hash(df, df.columns), expected)
    assert_same_rows(
        row_numbers_by_hash(df.repartition(5), df.columns, key_table=df), expected
    )

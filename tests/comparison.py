"""Test helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from holdfast.schema import ENTITIES

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_sql(
    data_dir: str | Path, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for name in [
            name for entity in ENTITIES for name in (entity.name, entity.raw_name)
        ]:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(sql)
        type_names = [str(data_type).lower() for data_type in result.types]
        return (
            list(
                zip(
                    result.columns,
                    [_SPARK_TYPE_NAMES.get(name, name) for name in type_names],
                )
            ),
            result.fetchall(),
        )


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def values(df: DataFrame, column: str | None = None) -> list:
    """Collect a column into a list, defaulting to the first column."""
    return [row[column or 0] for row in df.collect()]


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-11)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            rows(data) if isinstance(data, DataFrame) else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as ``sql`` run on the tables in ``data_dir``."""
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert (
        df.dtypes == expected_dtypes
    ), f"found {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(df, expected_rows)

"""Aggregate expressions with the null handling and rounding rules shared by summaries and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from holdfast.functions.arithmetic import coalesce_zero, divide_or_null
from holdfast.functions.columns import cast_column


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def row_count() -> Column:
    """Count all rows, including those with nulls."""
    return count(lit(1))


def total(column: Column | str) -> Column:
    """Sum the column, returning 0 if it has no non-null values."""
    return coalesce_zero(F.sum(column))


def mean(column: Column | str) -> Column:
    """Compute the mean as a double. Integers and decimals are summed exactly and divided once."""
    return divide_or_null(F.sum(column), count(column))


def count_true(flag_col: str) -> Column:
    """Count the rows where a boolean or 0/1 flag is true."""
    return count_if(cast_column(flag_col, "boolean"))


def share_true(flag_col: str) -> Column:
    """Compute the fraction of all rows where the flag is true, treating null as false."""
    return divide_or_null(count_true(flag_col), row_count())


def flag_maximum(flag_col: str) -> Column:
    """Return 1 if any flag value is true, null if all are null, and 0 otherwise."""
    return F.max(cast_column(flag_col, "int"))

"""Ratios, percentages and tail probabilities that never raise an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, java_method, lit, try_divide, when

from holdfast.functions.columns import cast_column

# Computed values that match to this many decimal places are treated as equal.
TIE_DECIMALS = 8
# Tail probabilities below this threshold are reported as 0.
SMALLEST_P_VALUE = 1e-300

Operand = Column | str | float


def as_double(operand: Operand) -> Column:
    """Convert a column, column name or literal to a double column."""
    return (
        cast_column(operand, "double")
        if isinstance(operand, str)
        else lit(operand).cast("double")
    )


def coalesce_zero(column: Column | str) -> Column:
    """Replace null with 0, preserving the data type."""
    return coalesce(column, lit(0))


def divide_or_null(numerator: Operand, divisor: Operand) -> Column:
    """Divide as doubles, returning null if either operand is null or the divisor is 0."""
    return try_divide(
        as_double(numerator), divisor if isinstance(divisor, str) else lit(divisor)
    )


def safe_ratio(numerator: Operand, divisor: Operand) -> Column:
    """Divide using :func:`divide_or_null`, also returning null for NaN or infinite results."""
    ratio = divide_or_null(numerator, divisor)
    return when(F.abs(ratio) < math.inf, ratio)


def percent(part: Column, total: Column) -> Column:
    """Compute ``part`` as a percentage of ``total``, using decimal arithmetic and half-even rounding."""
    percentage = try_divide(
        (part * 100).cast("decimal(19,0)"), total.cast("decimal(19,0)")
    )
    return bround(percentage, 2).cast("decimal(5,2)")


def round_for_comparison(column: Column | str) -> Column:
    """Round to :data:`TIE_DECIMALS` places so that equality comparisons ignore floating-point error."""
    return bround(column, TIE_DECIMALS)


def two_sided_normal_tail(z: Column) -> Column:
    """Compute the two-sided p-value: twice the standard normal upper tail at ``z``, capped at 1.

    Spark SQL has no ``erfc``, so this calls the one in Commons Math, which ships with Spark.
    """
    erfc = java_method(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), z / math.sqrt(2)
    )
    p_value = erfc.cast("double")
    return when(z <= 0, 1.0).when(
        z > 0, when(p_value < SMALLEST_P_VALUE, 0.0).otherwise(p_value)
    )

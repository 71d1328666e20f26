"""Exact quantiles and descriptive statistics per group, computed within a query.

Spark's exact ``percentile`` collects all values of a group in one task. This module instead counts
each distinct value and computes cumulative counts with a distributed running total. A quantile is
then an ordinary aggregate: linear interpolation at position ``q * (n - 1)`` of the sorted values.
To collect a few quantiles as scalars for later steps, see :mod:`holdfast.operators.cutpoints`.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    nanvl,
    nvl2,
    sqrt,
    when,
)

from holdfast.functions.aggregates import alias_columns, row_count, total
from holdfast.functions.arithmetic import divide_or_null, round_for_comparison
from holdfast.operators.ordering import running_totals
from holdfast.operators.reshape import melt, with_null_row


def melt_numeric(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "feature",
) -> DataFrame:
    """Unpivot ``columns`` into a ``value`` column of doubles, replacing NaN with null."""
    melted = melt(df, columns, "double", keep=keep, name=name)
    return melted.withColumn("value", nanvl("value", lit(None).cast("double")))


def build_cumulative_counts(
    df: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct ``value``, including null, as input to the aggregates below.

    ``rows`` is the value's row count and ``n`` its non-null count. ``n_before`` counts the group's smaller
    values and ``n_total`` all of its non-null values. Rows are weighted by the ``weight`` column, if given.
    """
    counts = df.groupBy(*by, "value").agg(
        (F.sum(weight) if weight else row_count()).alias("rows")
    )
    weights = {"n": nvl2("value", "rows", lit(0)), "mass": col("rows") * col("value")}
    return running_totals(counts.withColumns(weights), ["value"], list(weights), by)


def quantile(q: float, weight: str = "n") -> Column:
    """Build an aggregate over cumulative counts for the exact quantile ``q``, weighted by ``weight``."""
    # Integer arithmetic avoids floating-point error in positions that should be whole, such as 0.9 * 70.
    numerator, denominator = Fraction(str(q)).as_integer_ratio()
    scaled_position = f"{numerator} * ({weight}_total - 1)"
    lower, upper = (
        expr(
            f"max(if({weight} > 0 and {weight}_before * {denominator} <= {scaled_position} + {offset}, value, null))"
        )
        for offset in (0, denominator - 1)
    )
    fraction = expr(f"max({scaled_position} % {denominator}) / {denominator}")
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)


def summary_aggs() -> dict[str, Column]:
    """Build aggregates over cumulative counts for the mean, sample standard deviation, min, max and quartiles."""
    count = F.sum("n")
    mean = divide_or_null("mass_total", "n_total")
    deviation = col("value") - mean
    is_constant = F.min("value") == F.max("value")
    sum_of_squares = when(is_constant, 0.0).otherwise(
        F.sum(col("n") * deviation * deviation)
    )
    return {
        "mean_value": when(is_constant, F.min("value")).otherwise(F.max(mean)),
        "stddev_value": sqrt(divide_or_null(sum_of_squares, count - 1)),
        "min_value": F.min("value"),
        "q1_value": quantile(0.25),
        "median_value": quantile(0.5),
        "q3_value": quantile(0.75),
        "max_value": F.max("value"),
    }


def count_rows_where(condition: Column) -> Column:
    """Build an aggregate over cumulative counts for the number of rows whose ``value`` satisfies ``condition``."""
    return total(when(condition, col("rows")))


def completeness_aggs() -> dict[str, Column]:
    """Build aggregates over cumulative counts for missing, infinite and distinct values; null counts as distinct."""
    value = col("value")
    return {
        "missing_count": count_rows_where(value.isNull()),
        "infinite_count": count_rows_where(F.abs(value) == math.inf),
        "distinct_count": count_distinct(round_for_comparison(value))
        + count_if(value.isNull() & (col("rows") > 0)),
    }


def describe_values(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of non-null ``value`` per group."""
    return (
        build_cumulative_counts(df, by)
        .groupBy(*by)
        .agg(*alias_columns(value_count=F.sum("n"), **summary_aggs()))
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of :func:`describe_values` statistics per column, keyed by ``column_name``."""
    melted = melt_numeric(
        with_null_row(df.select(*columns)), columns, name="column_name"
    )
    return describe_values(melted, ["column_name"])


def medians_by_group(
    df: DataFrame, by: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Return one row of exact medians per group. ``columns`` maps each output name to its input column."""
    cumulative_counts = build_cumulative_counts(
        melt_numeric(df, list(columns.values()), keep=by), [*by, "feature"]
    )
    medians = cumulative_counts.groupBy(*by, "feature").agg(
        quantile(0.5).alias("median")
    )
    pivot_aggs = {
        name: F.max(when(col("feature") == source, col("median")))
        for name, source in columns.items()
    }
    return medians.groupBy(*by).agg(*alias_columns(**pivot_aggs))

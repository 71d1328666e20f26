"""Column profiling: missing values, value distributions, lengths and inferred types."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    length,
    lit,
    when,
)

from holdfast.functions.aggregates import alias_columns, row_count, total
from holdfast.functions.arithmetic import percent, divide_or_null
from holdfast.functions.columns import quoted, text_literal
from holdfast.functions.numbers import PLAIN_NUMBER
from holdfast.functions.text import NULL_WORDS, matches
from holdfast.operators.ranking import top_rows, top_rows_per_group
from holdfast.operators.reshape import create_empty_df, melt, with_zero_weight_row

# Values treated as missing during type inference.
MISSING_MARKERS = ("", *NULL_WORDS, "NA", "N/A", "n/a")
_CELL_CLASSES = ("missing", "integer", "decimal", "boolean", "text")


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggs: str
) -> DataFrame:
    """Compute one row per column in a single pass. ``aggs`` are SQL aggregates with ``{0}`` as the column placeholder."""

    def build_struct_sql(name: str) -> str:
        fields = [
            f"{template.format(quoted(name))} as {alias}"
            for alias, template in aggs.items()
        ]
        return f"struct({text_literal(name)} as column_name, {', '.join(fields)})"

    return df.selectExpr(f"inline(array({', '.join(map(build_struct_sql, columns))}))")


def column_position(df: DataFrame) -> Column:
    """Return the 1-based position in ``df`` of the column named in ``column_name``."""
    return array_position(lit(df.columns), col("column_name")).cast("int")


def table_census(df: DataFrame) -> DataFrame:
    """Return one row per column with its position and data type, plus the table's row and column counts."""
    data_types = lit([data_type for _, data_type in df.dtypes])
    return aggregate_per_column(df, df.columns, row_count="count(*)").select(
        "column_name",
        *alias_columns(
            column_position=column_position(df),
            data_type=element_at(data_types, column_position(df)),
        ),
        "row_count",
        lit(len(df.columns)).alias("column_count"),
    )


def missing_counts(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = ()
) -> DataFrame:
    """Count rows and missing values per column. Nulls and strings that exactly match one of ``tokens`` are missing."""
    if not columns:
        return create_empty_df(
            df.sparkSession,
            "column_name string, row_count bigint, missing_count bigint",
        )
    cleaned_df = df.replace(list(tokens), None) if tokens else df
    return aggregate_per_column(
        cleaned_df, columns, row_count="count(*)", missing_count="count(*) - count({0})"
    )


def missing_profile(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`missing_counts` for columns with missing values, ranked by descending missing count."""
    missing_df = missing_counts(df, columns, tokens).filter(col("missing_count") > 0)
    ranked = top_rows(
        missing_df, "missing_count", "column_name", len(columns), "missing_rank"
    )
    return ranked.select(*missing_df.columns, "missing_rank")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and ``value_text``, including nulls."""
    melted = melt(df, columns, "string", value="value_text")
    return melted.groupBy("column_name", "value_text").agg(
        row_count().alias("row_count")
    )


def most_frequent_values(
    df: DataFrame, columns: Sequence[str], k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent non-null values per column, breaking ties lexicographically."""
    non_null_counts = value_counts(df, columns).dropna(subset="value_text")
    return top_rows_per_group(
        non_null_counts,
        ["column_name"],
        [desc("row_count"), "value_text"],
        k,
        "value_rank",
    )


def value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`value_counts` for categorical columns, with each value's percentage of all rows."""
    total_rows = df.agg(row_count()).scalar()
    return value_counts(df, columns).withColumn(
        "row_percent", percent(col("row_count"), total_rows)
    )


def rate_by_group(
    df: DataFrame, condition: Column, by: Sequence[str], prefix: str
) -> DataFrame:
    """Count the rows per group where ``condition`` is non-null and where it is true, and compute the match rate."""
    known_count = count(condition)
    match_count = count_if(condition)
    aggs = {
        "known_count": known_count,
        f"{prefix}_count": match_count,
        f"{prefix}_rate": divide_or_null(match_count, known_count),
    }
    return df.groupBy(*by).agg(*alias_columns(**aggs))


def _melt_with_weights(df: DataFrame) -> DataFrame:
    return melt(
        with_zero_weight_row(df, "_weight"), df.columns, "string", keep=["_weight"]
    )


def cell_profile(df: DataFrame) -> DataFrame:
    """Count rows, nulls, empty strings and distinct values per column, plus characters for string columns.

    Two tables with the same profile are very likely identical, so it can be used to validate a transfer.
    """
    counts = (
        _melt_with_weights(df)
        .groupBy("column_name", "value")
        .agg(F.sum("_weight").alias("rows"))
    )
    value, frequency = col("value"), col("rows")
    is_string = col("column_name").isin(
        [name for name, data_type in df.dtypes if data_type == "string"]
    )
    aggs = alias_columns(
        column_position=column_position(df),
        row_count=total(frequency),
        null_count=total(when(value.isNull(), frequency)),
        empty_count=total(when(value == "", frequency)),
        distinct_count=count(value),
        char_count=when(is_string, total(length(value) * frequency)),
    )
    return counts.groupBy("column_name").agg(*aggs)


def value_profile(df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts and an exact ``value_sum`` per typed column, to validate a load.

    Booleans are summed as 0/1, strings by length, dates as epoch days and timestamps as epoch microseconds.
    """
    numeric_templates = {
        "string": "length({0})",
        "date": "unix_date({0})",
        "timestamp_ntz": "cast({0} - timestamp_ntz'1970-01-01' as decimal(20,6)) * 1000000",
    }

    def build_struct_sql(name: str, data_type: str) -> str:
        numeric_sql = f"cast({numeric_templates.get(data_type, '{0}').format(quoted(name))} as decimal(38,2))"
        return f"struct({text_literal(name)} as column_name, string({quoted(name)}) as value, {numeric_sql} as number)"

    melt_sql = f"inline(array({', '.join(starmap(build_struct_sql, df.dtypes))}))"
    melted = with_zero_weight_row(df, "_weight").selectExpr("_weight", melt_sql)
    aggs = alias_columns(
        row_count=total("_weight"),
        null_count=total("_weight") - count("value"),
        distinct_count=count_distinct("value"),
        value_sum=total("number"),
    )
    return melted.groupBy("column_name").agg(*aggs)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Count the values matching each type per string column, and infer the narrowest type that fits them all."""
    value = col("value")
    value_type = (
        when(value.isNull() | value.isin(*MISSING_MARKERS), "missing")
        .when(
            matches(value, PLAIN_NUMBER),
            when(value.contains("."), "decimal").otherwise("integer"),
        )
        .when(matches(value, "(?i)true|false"), "boolean")
        .otherwise("text")
    )
    aggs = {
        f"{name}_count": total(when(col("kind") == name, col("_weight")))
        for name in _CELL_CLASSES
    }
    counts = (
        _melt_with_weights(df)
        .withColumn("kind", value_type)
        .groupBy("column_name")
        .agg(*alias_columns(**aggs))
    )
    integer_count = col("integer_count")
    decimal_count = col("decimal_count")
    boolean_count = col("boolean_count")
    non_missing_count = (
        integer_count + decimal_count + boolean_count + col("text_count")
    )
    inferred_type = (
        when(non_missing_count == 0, "empty")
        .when(non_missing_count == integer_count, "integer")
        .when(non_missing_count == integer_count + decimal_count, "decimal")
        .when(non_missing_count == boolean_count, "boolean")
        .otherwise("text")
    )
    return counts.withColumn("inferred_type", inferred_type)

"""Data quality checks for keys, referential integrity, temporal order and ranges. Audits never modify rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    every,
    isnull,
    lit,
    when,
)

from holdfast.functions.aggregates import alias_columns, row_count, total
from holdfast.operators.profiling import value_counts
from holdfast.operators.ranking import top_rows_per_group
from holdfast.operators.standardize import NORMALIZED_TEXT, Rule, derive


class GrainError(ValueError):
    """Raised when a table does not have exactly one row per key."""


def count_where(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return one row with ``row_count`` and the number of rows matching each condition, in a single pass."""
    counts = {name: count_if(condition) for name, condition in conditions.items()}
    return df.agg(*alias_columns(row_count=row_count(), **counts))


def is_missing_key(key: str) -> Column:
    """Return whether the key is null or empty."""
    return col(key).isNull() | (col(key) == "")


def null_key_count(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``row_count`` and ``missing_key``, the number of rows with a null or empty key."""
    return count_where(df, {"missing_key": is_missing_key(key)})


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated ``key_value`` with its row count. Nulls are treated as a single key."""
    counts_df = df.groupBy(col(key).alias("key_value")).agg(
        row_count().alias("duplicate_count")
    )
    return counts_df.filter(col("duplicate_count") > 1)


def _key_counts(
    df: DataFrame, key: Column | str, conditions: Mapping[str, Column]
) -> DataFrame:
    distinct_df = df.groupBy(*df.columns).agg(row_count().alias("_copies"))
    key_value = (col(key) if isinstance(key, str) else key).alias("key_value")
    match_counts = {
        name: F.sum(when(condition, col("_copies")))
        for name, condition in conditions.items()
    }
    return distinct_df.groupBy(key_value).agg(
        *alias_columns(
            duplicate_count=F.sum("_copies"), distinct_rows=row_count(), **match_counts
        )
    )


def duplicate_keys(df: DataFrame, key: Column | str) -> DataFrame:
    """Like :func:`repeated_keys`, with ``distinct_rows`` to distinguish exact duplicates from conflicting records."""
    return _key_counts(df, key, {}).filter(col("duplicate_count") > 1)


def duplicate_counts(df: DataFrame, key: str, **conditions: Column) -> DataFrame:
    """Return one row with ``row_count`` and the duplicate row and key counts, excluding first occurrences.

    The same scan counts the rows matching each of the ``conditions``.
    """
    return _key_counts(df, key, conditions).agg(
        *alias_columns(
            row_count=total("duplicate_count"),
            repeated_row=total(col("duplicate_count") - col("distinct_rows")),
            repeated_key=total(col("duplicate_count") - 1),
            **{name: total(name) for name in conditions},
        )
    )


def _child_rows_per_key(
    child_df: DataFrame, parent_df: DataFrame, key: str, count_col: str | None = None
) -> DataFrame:
    """Count child rows per key and flag orphans, using a union instead of a join to tolerate key skew in either table."""
    weight = (col(count_col) if count_col else lit(1)).alias("rows")
    union_df = child_df.select(key, lit(True).alias("is_child"), weight).union(
        parent_df.select(key, lit(False), lit(0))
    )
    is_orphan = every("is_child") | isnull(key)
    per_key_df = union_df.groupBy(key).agg(
        *alias_columns(rows=F.sum("rows"), is_orphan=is_orphan)
    )
    return per_key_df.filter(col("rows") > 0)


def orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str, count_col: str | None = None
) -> DataFrame:
    """Return each ``key`` value in ``child_df`` with no match in ``parent_df``, including null, and its row count.

    If ``child_df`` is pre-aggregated, ``count_col`` names the column holding the source row counts.
    """
    orphans_df = _child_rows_per_key(child_df, parent_df, key, count_col).filter(
        "is_orphan"
    )
    return orphans_df.select(
        *alias_columns(parent_key=col(key), orphan_rows=col("rows"))
    )


def orphan_count(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return one row with the child's ``row_count`` and ``orphan``, the number of rows without a parent."""
    orphan_rows = when(col("is_orphan"), col("rows"))
    return _child_rows_per_key(child_df, parent_df, key).agg(
        *alias_columns(row_count=total("rows"), orphan=total(orphan_rows))
    )


def is_reversed(start_col: str, end_col: str) -> Column:
    """Return whether a period ends strictly before it starts."""
    return col(start_col) > col(end_col)


def temporal_order_violations(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return rows that end strictly before they start. A null in either column is not a violation."""
    return df.filter(is_reversed(start_col, end_col))


def is_out_of_range(column: str, low: float, high: float) -> Column:
    """Return whether a value is outside an inclusive range."""
    return ~col(column).between(low, high)


def range_violations(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Return rows outside an inclusive range. Nulls are not violations."""
    return df.filter(is_out_of_range(column, low, high))


def unparsed_values(
    raw_df: DataFrame, columns: Sequence[str], rule: Rule, n: int = 20
) -> DataFrame:
    """Return the ``n`` most frequent non-missing values per column that ``rule`` fails to parse.

    The rule runs once per distinct value in each column rather than once per row.
    """
    parsed_df = derive(
        value_counts(raw_df, columns),
        "value_text",
        {"unparsed_value": NORMALIZED_TEXT, "parsed": rule},
    )
    # Use a conditional sum instead of a filter so Spark does not inline every step of the rule.
    unparsed_count = F.sum(
        when(
            col("unparsed_value").isNotNull() & col("parsed").isNull(), col("row_count")
        )
    )
    unparsed_df = (
        parsed_df.groupBy("column_name", "unparsed_value")
        .agg(unparsed_count.alias("row_count"))
        .dropna(subset="row_count")
    )
    return top_rows_per_group(
        unparsed_df,
        ["column_name"],
        [desc("row_count"), "unparsed_value"],
        n,
        "value_rank",
    )


def grain_check(df: DataFrame, key: str) -> DataFrame:
    """Return one row comparing the row count with the number of distinct non-null keys."""
    counts_df = df.agg(
        *alias_columns(row_count=row_count(), distinct_keys=count_distinct(key))
    )
    return counts_df.withColumn(
        "is_one_row_per_key", col("row_count") == col("distinct_keys")
    )


def require_grain(df: DataFrame, key: str) -> None:
    """Raise :class:`GrainError` unless ``df`` has exactly one row per ``key``."""
    result = grain_check(df, key).first()
    if not result.is_one_row_per_key:
        raise GrainError(
            f"{result.row_count} rows but {result.distinct_keys} distinct values of {key}"
        )

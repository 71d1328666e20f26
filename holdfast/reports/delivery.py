"""Profiling reports on raw input tables and how the type conversion rules parse them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.functions.dates import day_of
from holdfast.functions.text import null_if_empty, trimmed
from holdfast.operators import audits, profiling
from holdfast.operators.standardize import (
    ANY_TIMESTAMP,
    LENIENT_FLAG,
    NUMERIC_FLAG,
    STRICT_FLAG,
    derive,
)
from holdfast.schema import CHILDREN, Entity
from holdfast.sources.tables import Tables

# Values treated as missing, in addition to null, during initial profiling of raw data.
COMMON_MISSING_MARKERS = ("", " ", "NULL", "NaN")


def profile_column_types(raw: Tables) -> DataFrame:
    """Infer each column's type and report the values that rule out a narrower type."""
    return raw.stack(lambda _, df: profiling.infer_column_types(df))


def profile_missing_values(raw: Tables) -> DataFrame:
    """Return the columns containing nulls or common missing-value markers, ranked within each table."""
    return raw.stack(
        lambda _, df: profiling.missing_profile(df, df.columns, COMMON_MISSING_MARKERS)
    )


def find_duplicate_ids(raw: Tables) -> DataFrame:
    """Find duplicate IDs after trimming. A distinct row count of one indicates exact duplicates."""
    return raw.stack(
        lambda entity, df: audits.duplicate_keys(
            df, null_if_empty(trimmed(col(entity.key)))
        )
    )


def profile_date_parsing(raw: Tables) -> DataFrame:
    """Return each distinct raw date or time value with its row count and the timestamp that cleaning parses."""
    counts_df = raw.stack(
        lambda entity, df: profiling.value_counts(df, entity.temporal)
    )
    raw_values_df = counts_df.select(
        "column_name", col("value_text").alias("raw_value"), "row_count"
    ).dropna()
    parsed_df = derive(raw_values_df, "raw_value", {"parsed_at": ANY_TIMESTAMP})
    return parsed_df.withColumn("parsed_date", day_of(col("parsed_at")))


def unreadable_dates(raw: Tables, entities: tuple[Entity, ...] = CHILDREN) -> DataFrame:
    """Return the most frequent non-missing values that parse to null in each date column of ``entities``."""
    unparsed_df = raw.stack(
        lambda entity, df: audits.unparsed_values(df, entity.temporal, ANY_TIMESTAMP),
        entities,
    )
    return unparsed_df.drop("table_name")


def profile_flag_parsing(raw: Tables) -> DataFrame:
    """Return each distinct raw flag value with its row count and its strict, lenient and numeric parse results."""
    counts_df = raw.stack(lambda entity, df: profiling.value_counts(df, entity.flags))
    rules = {
        "strict_flag": STRICT_FLAG,
        "clean_flag": LENIENT_FLAG,
        "numeric_flag": NUMERIC_FLAG,
    }
    return derive(
        counts_df.withColumnRenamed("value_text", "raw_value"), "raw_value", rules
    )


def reconcile_layers(raw: Tables, typed: Tables) -> DataFrame:
    """Reconcile the raw and typed layers by counting blank, rejected and converted values per column."""

    def count_raw_values(_: Entity, raw_df: DataFrame) -> DataFrame:
        blank_count_sql = "count_if({0} is null or trim({0}) = '')"
        counts_df = profiling.aggregate_per_column(
            raw_df, raw_df.columns, raw_rows="count(*)", blank_cells=blank_count_sql
        )
        return counts_df.withColumn(
            "column_position", profiling.column_position(raw_df)
        )

    def count_typed_values(entity: Entity, raw_df: DataFrame) -> DataFrame:
        return profiling.aggregate_per_column(
            typed[entity],
            raw_df.columns,
            typed_rows="count(*)",
            filled_cells="count({0})",
        )

    join_keys = ["table_name", "column_name"]
    rejected_count = (col("raw_rows") - col("blank_cells") - col("filled_cells")).alias(
        "rejected_cells"
    )
    joined_df = raw.stack(count_raw_values).join(
        raw.stack(count_typed_values), join_keys
    )
    return joined_df.select(
        *join_keys,
        "column_position",
        "raw_rows",
        "typed_rows",
        "blank_cells",
        rejected_count,
        "filled_cells",
    )

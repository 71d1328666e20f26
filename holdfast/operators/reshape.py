"""Wide-to-long reshaping helpers. ``(name, value)`` rows let a single job process many columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, posexplode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.functions.aggregates import alias_columns
from holdfast.functions.columns import array_of, quoted, text_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` that holds each one's name."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def name_at(names: Sequence[str], position_column: str) -> Column:
    """Return the element of ``names`` at the zero-based index in ``position_column``."""
    return expr(
        f"string(get(array({', '.join(map(text_literal, names))}), {quoted(position_column)}))"
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str | None = None,
    *,
    keep: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and column, keeping nulls and casting values to ``value_type``."""
    exploded_df = df.select(
        *keep, posexplode(array_of(columns, value_type)).alias("_position", value)
    )
    return exploded_df.select(*keep, name_at(columns, "_position").alias(name), value)


def melt_numeric_by_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to ``(position, value)`` rows, dropping nulls and NaNs. Positions are faster to group by than names."""
    return df.select(
        posexplode(array_of(columns, "double")).alias("position", "value")
    ).dropna()


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """Build a generator expression for ``select`` that expands each input row into the given rows."""
    return inline(array(*[struct(*alias_columns(**row)) for row in rows]))


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that aggregates that ignore nulls still return a result for empty input."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def with_zero_weight_row(df: DataFrame, weight_column: str) -> DataFrame:
    """Like :func:`with_null_row`, with a ``weight_column`` that is 1 for input rows and 0 for the null row."""
    return with_null_row(df.withColumn(weight_column, lit(1))).fillna(
        {weight_column: 0}
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_local_df(spark, [], schema)

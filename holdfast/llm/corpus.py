"""Shared helpers for corpus operators: reading tables, building row keys and joining results back to their input."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    lit,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from holdfast.functions.aggregates import alias_columns
from holdfast.runtime import get_checkpoint_dir
from holdfast.sources.tables import locate_table

Derive = Callable[[Column], Mapping[str, Column]]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of the Parquet table ``table_name`` from ``source_dir``."""
    return spark.read.parquet(locate_table(spark, source_dir, table_name).path)


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"pass the path of a vocabulary, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint directory and read it back.

    Like a checkpoint, the result survives executor loss. It also supports column pruning and
    gives the planner accurate size statistics.
    """
    path = f"{get_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each write, unless the session already configures it."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from a single JSON literal, so evaluating it needs neither Python nor Arrow."""
    struct = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct)))
    )


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col("text"), lit("")).cast("binary")


def row_key(*extra_cols: Column) -> dict[str, Column]:
    """Build a composite document key that tolerates null or duplicate IDs. Duplicate rows share a key."""
    return {
        "_id": coalesce(col("doc_id").cast("long"), lit(0)),
        "_hash": xxhash64("doc_id", "text", *extra_cols),
    }


def unused_column_name(df: DataFrame, base_name: str = "_value") -> str:
    """Return a column name that does not collide with any in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_derived(df: DataFrame, expr: Column, derive: Derive) -> DataFrame:
    """Evaluate ``expr`` once per row, then add or replace the columns that ``derive`` builds from it."""
    temp_col = unused_column_name(df)
    # A generator stops the optimiser from inlining an expensive expression into every filter and lambda that uses it.
    return (
        df.select("*", explode(array(expr)).alias(temp_col))
        .withColumns(derive(col(temp_col)))
        .drop(temp_col)
    )


def join_derived_columns(
    df: DataFrame, lookup: DataFrame, key: Mapping[str, Column], derive: Derive
) -> DataFrame:
    """Left join ``lookup``, then add or replace the columns that ``derive`` builds from the matched row.

    ``derive`` receives that row as a struct, which is null when there is no match. ``key`` maps the key
    columns of ``lookup`` to expressions over ``df``. These are evaluated before the join, so text used
    only in the join key is not shuffled.
    """
    struct_col = unused_column_name(df)
    key_cols = {field: unused_column_name(df, f"_key_{field}") for field in key}
    keyed = df.withColumns({key_cols[field]: expr for field, expr in key.items()})
    join_conditions = [col(key_cols[field]) == col(struct_col)[field] for field in key]
    joined = keyed.join(
        lookup.select(F.struct("*").alias(struct_col)), join_conditions, "left"
    )
    return joined.withColumns(derive(col(struct_col))).drop(
        struct_col, *key_cols.values()
    )


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-``key`` aggregates to each row without a window, which would send all rows of a key to one task.

    The key is re-emitted as an aggregate to force a new shuffle of the aggregated side. Adaptive query
    execution only splits skewed join keys when both sides come directly from a shuffle.
    """
    aggregated = df.groupBy(col(key).alias("_group")).agg(
        F.max(key).alias(key), *alias_columns(**aggregates)
    )
    return df.join(aggregated.drop("_group"), key)

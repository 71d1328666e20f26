"""Distributed row numbers and running totals.

A window over a whole table or group runs in a single task. These operators range-partition the
rows, compute results within each partition, and add the totals of the preceding partitions as an
offset. The range partitioner samples its boundaries, so the partitioned data is checkpointed
before it is reused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from holdfast.functions.aggregates import row_count
from holdfast.functions.arithmetic import coalesce_zero
from holdfast.runtime import materialize, get_shuffle_partitions

# Hash buckets map to partitions pseudo-randomly, so several per partition are needed to balance the load.
_BUCKETS_PER_PARTITION = 16


def _sum_preceding(column: str, window: WindowSpec) -> Column:
    return coalesce_zero(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    weights: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total``.

    ``order`` must be unique within a group: aggregate duplicate values into one weighted row first.
    """
    # Struct field comparison is null-safe, so null groups are preserved in the join on ``_slice``.
    partition_key = struct(*by, spark_partition_id().alias("_number"))
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", partition_key)
    )

    # This window processes only one row per group and partition.
    offset_window = Window.partitionBy(*[col("_slice")[name] for name in by]).orderBy(
        "_slice._number"
    )
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_totals = partitioned.groupBy("_slice").agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    offsets = partition_totals.select(
        "_slice",
        *[
            _sum_preceding(name, offset_window).alias(f"{name}_before")
            for name in weights
        ],
        *[F.sum(name).over(total_window).alias(f"{name}_total") for name in weights],
    )

    local_window = Window.partitionBy("_slice").orderBy(*order)
    prefix_sums = {
        f"{name}_before": col(f"{name}_before") + _sum_preceding(name, local_window)
        for name in weights
    }
    # A shuffle hash join leaves the rows partitioned by ``_slice``, as the window requires.
    return (
        partitioned.join(offsets.hint("shuffle_hash"), "_slice")
        .withColumns(prefix_sums)
        .drop("_slice")
    )


def row_numbers(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based ``row_number`` in the given order."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_columns = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    partitioned = materialize(sorted_df.withColumns(position_columns))

    # One row per shuffle partition, which bounds the size of both the window and the broadcast.
    partition_stats = partitioned.groupBy("_slice").agg(
        row_count().alias("_rows"), F.min("_serial").alias("_first")
    )
    offset = _sum_preceding("_rows", Window.orderBy("_slice")) - col("_first") + 1
    joined = partitioned.join(
        broadcast(partition_stats.select("_slice", offset.alias("_shift"))), "_slice"
    )
    return joined.select(
        *df.columns, (col("_serial") + col("_shift")).alias("row_number")
    )


def row_numbers_by_hash(
    df: DataFrame, columns: Sequence[str], key_table: DataFrame | None = None
) -> DataFrame:
    """Number rows like :func:`row_numbers`, ordered by ``xxhash64(*columns)``, without sampling or checkpointing.

    The hash is uniformly distributed, so its leading bits serve as the bucket ID. ``df`` is read twice,
    unless ``key_table`` is given: a table with the same rows in ``columns`` that is cheaper to count.
    """
    bucket_bits = (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()

    def assign_buckets(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_hash", xxhash64(*columns)).withColumn(
            "_slice", shiftright("_hash", 64 - bucket_bits)
        )

    # A few rows per shuffle partition, which bounds the size of both the window and the broadcast.
    bucket_sizes = (
        assign_buckets(df if key_table is None else key_table)
        .groupBy("_slice")
        .agg(row_count().alias("_rows"))
    )
    offsets = bucket_sizes.select(
        "_slice", _sum_preceding("_rows", Window.orderBy("_slice")).alias("_shift")
    )
    local_row_number = row_number().over(Window.partitionBy("_slice").orderBy("_hash"))
    joined = (
        assign_buckets(df)
        .withColumn("_serial", local_row_number)
        .join(broadcast(offsets), "_slice")
    )
    return joined.select(
        *df.columns, (col("_serial") + col("_shift")).alias("row_number")
    )

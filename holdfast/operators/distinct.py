"""Exact distinct counts of ids, with per-task memory independent of table size.

Combining ``count_distinct`` with other aggregates keeps all their buffers for every id in a task, which
means one buffer per row for nearly unique ids. This module shuffles only the ids, deduplicates them only
within each batch before the shuffle, and scales the partition count with the number of ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, struct

from holdfast.functions.columns import cast_column

# Target number of cells (rows x columns) per task, with at least one task per core. Does not affect results.
CELLS_PER_TASK = 2_000_000


def distinct_counts(df: DataFrame, **columns: str) -> dict[str, Column]:
    """Count the distinct non-null values of each string column across all of ``df``, keyed by the given names.

    The counts are scalar subqueries for use in ``select`` and ``agg``. ``df`` is scanned more than once.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, column in enumerate(batch.columns):
                values = column.unique().drop_null()
                yield pa.record_batch(
                    {"position": pa.repeat(position, len(values)), "value": values}
                )

    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(df.count() * len(columns) / CELLS_PER_TASK), num_cores
    )
    strings_df = df.select(
        *[cast_column(column, "string").alias(name) for name, column in columns.items()]
    )
    distinct_df = (
        strings_df.mapInArrow(deduplicate_batches, "position long, value string")
        .repartition(num_partitions, "value")
        .distinct()
    )
    counts = [
        count_if(col("position") == position).alias(name)
        for position, name in enumerate(columns)
    ]
    counts_subquery = distinct_df.agg(struct(*counts)).scalar()
    return {name: counts_subquery[name] for name in columns}

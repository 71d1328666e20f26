"""Top-k rankings, concentration metrics and quantile binning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from holdfast.functions.aggregates import total
from holdfast.functions.arithmetic import divide_or_null
from holdfast.operators.ordering import row_numbers
from holdfast.operators.reshape import melt, explode_rows


def top_rows(
    df: DataFrame, measure: str, key: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, ranked from 1, with nulls last and ties broken by ``key``."""
    order = [desc_nulls_last(measure), asc(key)]
    return (
        df.orderBy(*order)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order)).alias(rank_col), "*")
    )


def top_rows_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark keeps only ``k`` rows per group and task before the shuffle, so large groups are safe.
    """
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).filter(col(rank_col) <= k)


def leaders(
    df: DataFrame, measures: Sequence[str], key: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Compute a top-``k`` ranking per measure in a single pass, adding ``measure`` and ``measure_value``."""
    measure_rows = explode_rows(
        *[{"measure": lit(name), "measure_value": col(name)} for name in measures]
    )
    order = [desc_nulls_last("measure_value"), key]
    return top_rows_per_group(
        df.select("*", measure_rows), ["measure"], order, k, rank_col
    )


def preview_rows(df: DataFrame, n: int = 10, order: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order``, which requires a full scan."""
    return (df.orderBy(*map(asc_nulls_last, order)) if order else df).limit(n)


def top_k_share(df: DataFrame, column: str, k_values: Sequence[int]) -> DataFrame:
    """For each ``k``, return the sum of the ``k`` largest values and, if the total is positive, its percentage share."""
    amounts = df.select(col(column).alias("amount")).dropna()
    top_amounts = top_rows(amounts, "amount", "amount", max(k_values))
    sums = top_amounts.unionByName(amounts, allowMissingColumns=True).agg(
        total(when(col("rank").isNull(), col("amount"))).alias("total_amount"),
        *[
            total(when(col("rank") <= k, col("amount"))).alias(f"top_{k}")
            for k in k_values
        ],
    )
    shares = sums.select(
        explode_rows(
            *[{"top_k": lit(k), "top_amount": col(f"top_{k}")} for k in k_values]
        ),
        "total_amount",
    )
    share = divide_or_null(col("top_amount") * 100, "total_amount")
    return shares.withColumn("share_percent", when(col("total_amount") > 0, share))


class Segmentation(NamedTuple):
    """A measure and its bin labels, ordered from the lowest bin to the highest."""

    measure: str
    labels: Sequence[str]


def _find_bin_boundaries(
    df: DataFrame, key: str, segmentations: Mapping[str, Segmentation]
) -> dict[str, list[Row]]:
    """For each segmentation, return the ``value`` and ``key`` of the last row in every bin except the highest."""
    measures = sorted({segmentation.measure for segmentation in segmentations.values()})
    counts = df.agg(*map(count, measures)).first()

    def get_boundary_positions(measure: str, labels: Sequence[str]) -> list[int]:
        index = measures.index(measure)
        num_bins = len(labels)
        start = sum(counts[:index]) + 1
        return [
            start + bin_number * (counts[index] - 1) // num_bins
            for bin_number in range(1, num_bins)
            if counts[index]
        ]

    # Number all measures together, so each occupies a contiguous range of row numbers.
    boundary_positions = {
        name: get_boundary_positions(*segmentation)
        for name, segmentation in segmentations.items()
    }
    melted = melt(df, measures, keep=[key], name="measure").filter(isnotnull("value"))
    numbered = row_numbers(melted, ["measure", "value", key])
    boundary_rows = numbered.filter(
        col("row_number").isin(list(chain(*boundary_positions.values())))
    ).collect()
    rows_by_position = {row.row_number: row for row in boundary_rows}
    return {
        name: [rows_by_position[position] for position in positions]
        for name, positions in boundary_positions.items()
    }


def quantile_segments(
    df: DataFrame, key: str, segmentations: Mapping[str, Segmentation]
) -> DataFrame:
    """Add a label column per segmentation that assigns rows to equal-frequency bins of its measure.

    Non-null values are ranked, with ties broken by ``key``. With ``b`` bins, rank ``r`` of ``n`` falls
    in bin ``max(1, ceil(b * (r - 1) / (n - 1)))``. These are quantiles of the ranks, which distribute
    remainder rows differently from ``ntile``. Only each bin's last row is collected, and labels are assigned
    by comparison with those boundaries, so rows with the same value and key share a bin. ``df`` is read more than once.
    """
    boundaries = _find_bin_boundaries(df, key, segmentations)

    def build_label_column(name: str) -> Column:
        measure, labels = segmentations[name]
        value, row_key = col(measure), col(key)
        cases = [
            when(
                (value < bound["value"])
                | ((value == bound["value"]) & (isnull(key) | (row_key <= bound[key]))),
                label,
            )
            for bound, label in zip(boundaries[name], labels, strict=False)
        ]
        return when(value.isNotNull(), coalesce(*cases, lit(labels[-1])))

    return df.withColumns({name: build_label_column(name) for name in segmentations})

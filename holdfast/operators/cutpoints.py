"""Exact cut points of numeric columns, such as medians, computed without sorting or shuffling the values.

Each pass builds a small histogram per column, and the next pass refines only the bin containing the
target rank. A pass narrows the search by a factor of several thousand, so most tables need two passes
and the largest four or five. Only the histograms are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, lit, log2, signum

from holdfast.functions.aggregates import alias_columns, row_count
from holdfast.operators.reshape import melt_numeric_by_position

# The value range is unknown on the first pass, so it uses logarithmic bins: this many per power of two.
_BINS_PER_DOUBLING = 16
BINS_PER_PASS = 4_096


class QuantileBounds(NamedTuple):
    """The sorted values on either side of a rank, and the interpolation fraction between them."""

    below: float
    above: float
    fraction: float

    @property
    def value(self) -> float:
        return (
            self.below
            if self.below == self.above
            else self.below + (self.above - self.below) * self.fraction
        )


class _Bin(NamedTuple):
    low: float
    high: float
    rows: int


class _RankSearch(NamedTuple):
    """A bin to refine and the zero-based target rank within it."""

    within: _Bin
    position: Fraction


def _collect_histograms(
    melted_df: DataFrame, columns: Sequence[str], *bin_keys: Column
) -> dict[str, list[_Bin]]:
    """Collect each column's non-empty bins in ascending order."""
    bins_df = melted_df.groupBy("position", *bin_keys).agg(
        *alias_columns(low=F.min("value"), high=F.max("value"), rows=row_count())
    )
    collected = (
        bins_df.select("position", *_Bin._fields).toArrow().sort_by("low").to_pydict()
    )
    histograms = {name: [] for name in columns}
    for column_idx, *bin_stats in zip(*collected.values(), strict=True):
        histograms[columns[column_idx]].append(_Bin(*bin_stats))
    return histograms


def _collect_coarse_histograms(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[_Bin]]:
    magnitude = floor(log2(F.abs("value")) * _BINS_PER_DOUBLING)
    return _collect_histograms(
        melt_numeric_by_position(df, columns), columns, signum("value"), magnitude
    )


def _collect_fine_histograms(
    df: DataFrame, searches: Mapping[str, _RankSearch], bins: int
) -> dict[str, list[_Bin]]:
    columns, value = list(searches), col("value")
    low = get(lit([search.within.low for search in searches.values()]), "position")
    high = get(lit([search.within.high for search in searches.values()]), "position")
    in_range_df = melt_numeric_by_position(df, columns).filter(value.between(low, high))
    return _collect_histograms(
        in_range_df, columns, floor((value - low) / (high - low) * bins)
    )


def _locate(histogram: Sequence[_Bin], rank: Fraction) -> QuantileBounds | _RankSearch:
    """Return the cut point at ``rank`` if the bin bounds determine it, otherwise the bin to refine."""
    fraction = float(rank % 1)
    for bin_idx, current_bin in enumerate(histogram):
        if rank <= current_bin.rows - 1:
            if current_bin.low != current_bin.high and current_bin.rows > 2:
                return _RankSearch(current_bin, rank)
            below, above = (
                current_bin.high if index else current_bin.low
                for index in (int(rank), math.ceil(rank))
            )
            return QuantileBounds(below, above, fraction)
        if rank < current_bin.rows:
            return QuantileBounds(
                current_bin.high, histogram[bin_idx + 1].low, fraction
            )
        rank -= current_bin.rows
    raise ValueError(
        "the position lies beyond the values; did the input change between two passes?"
    )


def find_cut_points(
    df: DataFrame,
    columns: Sequence[str],
    select_ranks: Callable[[Mapping[str, int]], Mapping[str, Fraction]],
    bins: int = BINS_PER_PASS,
) -> dict[str, QuantileBounds]:
    """Find each column's cut point at a selected rank, ignoring nulls and NaN.

    Args:
        df: the input. It is scanned once per pass, so it should be stored or materialized.
        columns: the numeric columns.
        select_ranks: takes the number of values in each column and returns the zero-based target
            rank per column. Columns omitted from its result are skipped.
        bins: the number of bins that each refinement pass splits the target bin into.
    """
    histograms = _collect_coarse_histograms(df, columns) if columns else {}
    ranks = select_ranks(
        {
            name: sum(hist_bin.rows for hist_bin in histogram)
            for name, histogram in histograms.items()
        }
    )
    results = {name: _locate(histograms[name], rank) for name, rank in ranks.items()}
    while searches := {
        name: result
        for name, result in results.items()
        if isinstance(result, _RankSearch)
    }:
        histograms = _collect_fine_histograms(df, searches, bins)
        results.update(
            {
                name: _locate(histograms[name], search.position)
                for name, search in searches.items()
            }
        )
    return results


def fit_quantiles(
    df: DataFrame, probabilities: Mapping[str, float]
) -> dict[str, float | None]:
    """Return each column's exact interpolated quantile at the given probability, or None if it has no values."""

    def compute_ranks(counts: Mapping[str, int]) -> dict[str, Fraction]:
        return {
            name: Fraction(str(q)) * (counts[name] - 1)
            for name, q in probabilities.items()
            if counts[name]
        }

    cut_points = find_cut_points(df, list(probabilities), compute_ranks)
    return {
        name: cut_points[name].value if name in cut_points else None
        for name in probabilities
    }

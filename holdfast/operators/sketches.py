"""Single-pass, fixed-memory approximations for inputs where exact statistics are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit, posexplode

from holdfast.functions.columns import double_literal
from holdfast.operators.profiling import aggregate_per_column

# A quantile's rank error is at most value_count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# 2**16 HyperLogLog registers give a standard error of 0.4%.
DISTINCT_PRECISION = 16
_SKETCHES_PER_CORE = 2
_MIN_SKETCHES = 1_024


def _limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count based on cluster size, since a single task merges every partition's sketch."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(_SKETCHES_PER_CORE * cores, _MIN_SKETCHES))


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate quantile and exact non-null count for each column and percentile."""
    probabilities_sql = ", ".join(
        double_literal(percentile / 100) for percentile in percentiles
    )
    estimates_sql = f"percentile_approx(double({{0}}), array({probabilities_sql}), {QUANTILE_ACCURACY})"
    stats_df = aggregate_per_column(
        _limit_sketch_partitions(df),
        columns,
        value_count="count({0})",
        estimates=estimates_sql,
    )
    exploded_df = stats_df.select(
        "*", posexplode(lit(list(percentiles))).alias("level", "quantile_percent")
    )
    estimate = get("estimates", "level").alias("estimate")
    return exploded_df.select(
        "column_name", "quantile_percent", "value_count", estimate
    )


def approx_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the approximate distinct count and exact row and non-null counts for each column."""
    # Hash first to support any data type and to count empty strings, which the sketch would otherwise skip.
    sketch_sql = f"hll_sketch_agg(if({{0}} is null, null, xxhash64({{0}})), {DISTINCT_PRECISION})"
    return aggregate_per_column(
        _limit_sketch_partitions(df),
        columns,
        row_count="count(*)",
        filled_count="count({0})",
        distinct_estimate=f"least(hll_sketch_estimate({sketch_sql}), count({{0}}))",
    )

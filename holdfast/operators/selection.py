"""Feature quality checks and feature selection."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, pmod, when
from pyspark.sql.types import NumericType

from holdfast.functions.aggregates import alias_columns, row_count
from holdfast.functions.arithmetic import as_double
from holdfast.operators.correlation import HIGH_CORRELATION, high_correlation_pairs
from holdfast.operators.quantiles import (
    completeness_aggs,
    summary_aggs,
    melt_numeric,
    build_cumulative_counts,
    count_rows_where,
)
from holdfast.operators.reshape import create_local_df, with_zero_weight_row

# Maximum distinct values (including null) of a near-constant feature. Binary flags always qualify.
NEAR_CONSTANT_VALUES = 2
_BINS_PER_VALUE = 32


def require_unique_names(df: DataFrame) -> None:
    """Raise ``ValueError`` on duplicate column names, compared case-insensitively as in Spark."""
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, df.columns)).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"repeated column names: {duplicates}")


def feature_quality(
    df: DataFrame, columns: Sequence[str], rates: Collection[str] = ()
) -> DataFrame:
    """Compute missing, infinite and distinct counts and summary statistics for each feature.

    For features in ``rates``, also count values outside [0, 1].
    """
    require_unique_names(df)
    count_aggs = completeness_aggs()
    is_rate = col("feature").isin(list(rates))
    aggs = alias_columns(
        **count_aggs,
        is_constant=count_aggs["distinct_count"] == 1,
        is_near_constant=count_aggs["distinct_count"] <= NEAR_CONSTANT_VALUES,
        **summary_aggs(),
        below_zero_count=when(is_rate, count_rows_where(col("value") < 0)),
        above_one_count=when(is_rate, count_rows_where(col("value") > 1)),
    )
    long_df = melt_numeric(
        with_zero_weight_row(df.select(*columns), "_weight"), columns, keep=["_weight"]
    )
    return (
        build_cumulative_counts(long_df, ["feature"], weight="_weight")
        .groupBy("feature")
        .agg(*aggs)
    )


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns not in ``exclude``, for use as model inputs."""
    require_unique_names(df)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def model_matrix(
    df: DataFrame, key: str, target: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Select the key and target, plus the other numeric columns not in ``exclude`` cast to double."""
    features = numeric_columns(df, {key, target, *exclude})
    return df.select(key, target, *map(as_double, features))


def low_cardinality_features(
    df: DataFrame, columns: Sequence[str], max_distinct: int = NEAR_CONSTANT_VALUES
) -> list[str]:
    """Return the columns with at most ``max_distinct`` distinct values, counting null as a value.

    Values are hashed into a few bins, whose minimums and maximums give a lower bound on cardinality.
    This resolves nearly every column without shuffling its values; the rest get an exact distinct count.
    """
    bin_id = pmod(F.hash("value"), lit(_BINS_PER_VALUE * max_distinct))
    bins = melt_numeric(df, columns).groupBy("feature", isnull("value"), bin_id)
    bin_stats_df = bins.agg((F.min("value") < F.max("value")).alias("is_mixed"))
    bin_counts = (
        bin_stats_df.groupBy("feature").agg(row_count(), count_if("is_mixed")).collect()
    )
    high_cardinality = {
        name
        for name, nonempty_bins, mixed_bins in bin_counts
        if nonempty_bins + mixed_bins > max_distinct
    }
    if unresolved := [
        name
        for name, _, mixed_bins in bin_counts
        if mixed_bins and name not in high_cardinality
    ]:
        distinct_counts = (
            melt_numeric(df, unresolved).distinct().groupBy("feature").count().collect()
        )
        high_cardinality |= {
            name for name, count in distinct_counts if count > max_distinct
        }
    return [name for name in columns if name not in high_cardinality]


def correlated_features(
    df: DataFrame, columns: Sequence[str], threshold: float = HIGH_CORRELATION
) -> dict[str, str]:
    """Map each redundant column to the first preceding column it is highly correlated with.

    The preceding column counts even if it is itself redundant, so column order matters.
    """
    pairs = high_correlation_pairs(df, columns, threshold).collect()
    sorted_pairs = sorted(
        pairs, key=lambda pair: columns.index(pair.feature_1), reverse=True
    )
    return {pair.feature_2: pair.feature_1 for pair in sorted_pairs}


def drop_leakage(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Drop the given target leakage columns, ignoring any that are not in ``df``."""
    return df.drop(*columns)


def drop_near_constant(
    df: DataFrame, columns: Sequence[str], max_distinct: int = NEAR_CONSTANT_VALUES
) -> DataFrame:
    """Drop the :func:`low_cardinality_features`, which by default include every binary flag."""
    return df.drop(*low_cardinality_features(df, columns, max_distinct))


def drop_correlated(
    df: DataFrame, columns: Sequence[str], threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Drop the :func:`correlated_features`."""
    return df.drop(*correlated_features(df, columns, threshold))


@dataclass(frozen=True)
class FeatureSelection:
    """The selection result for each candidate feature, in input order."""

    verdicts: Mapping[str, str]
    correlated_with: Mapping[str, str]

    @property
    def candidates(self) -> list[str]:
        return list(self.verdicts)

    @property
    def leakage_free(self) -> list[str]:
        return [name for name, verdict in self.verdicts.items() if verdict != "leakage"]

    @property
    def kept(self) -> list[str]:
        return [name for name, verdict in self.verdicts.items() if verdict == "kept"]

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, position, verdict, self.correlated_with.get(name))
            for position, (name, verdict) in enumerate(self.verdicts.items(), start=1)
        ]
        return create_local_df(
            spark,
            rows,
            "feature string, feature_position int, verdict string, correlated_with string",
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> FeatureSelection:
        rows = sorted(df.collect(), key=lambda row: row.feature_position)
        correlated_with = {
            row.feature: row.correlated_with for row in rows if row.correlated_with
        }
        return cls({row.feature: row.verdict for row in rows}, correlated_with)


def select_features(
    df: DataFrame,
    candidates: Sequence[str],
    leakage: Collection[str] = (),
    threshold: float = HIGH_CORRELATION,
) -> FeatureSelection:
    """Select features by excluding ``leakage``, near-constant and highly correlated columns, in that order.

    Leakage columns are never read, so they may be absent from ``df``.
    """
    leakage_free = [name for name in candidates if name not in leakage]
    near_constant = low_cardinality_features(df, leakage_free)
    correlated = correlated_features(
        df, [name for name in leakage_free if name not in near_constant], threshold
    )
    reasons = {
        "leakage": leakage,
        "near_constant": near_constant,
        "correlated": correlated,
        "kept": candidates,
    }
    verdicts = {
        name: next(reason for reason, names in reasons.items() if name in names)
        for name in candidates
    }
    return FeatureSelection(verdicts, correlated)

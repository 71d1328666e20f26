"""Feature transforms: safe ratios, log transforms, outlier clipping and upper-quantile flags.

Fitting steps return their fitted parameters so that they can be applied to other data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    skewness,
    sqrt,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType

from holdfast.functions.aggregates import alias_columns, row_count
from holdfast.functions.arithmetic import Operand, divide_or_null, safe_ratio
from holdfast.functions.flags import indicator
from holdfast.operators.cutpoints import fit_quantiles
from holdfast.operators.quantiles import melt_numeric

SKEW_THRESHOLD = 1.0
CLIP_QUANTILE = 0.99
FLAG_QUANTILE = 0.90
LOG_PREFIX = "log1p_"


def add_safe_ratios(
    df: DataFrame, ratios: Mapping[str, tuple[Operand, Operand]]
) -> DataFrame:
    """Add a ratio column per ``(numerator, denominator)`` pair; division by zero or an infinite result gives null."""
    # Integer and decimal ratios cannot be infinite, so skip that check to keep the generated code small.
    exact_columns = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, (IntegralType, DecimalType))
    }

    def build_ratio(*operands: Operand) -> Column:
        is_exact = all(
            isinstance(operand, str) and operand in exact_columns
            for operand in operands
        )
        return divide_or_null(*operands) if is_exact else safe_ratio(*operands)

    return df.withColumns(
        {name: build_ratio(*operands) for name, operands in ratios.items()}
    )


def _sample_skewness(value: Column) -> Column:
    """Compute bias-corrected sample skewness, since Spark's ``skewness`` returns population skewness."""
    n = count(value).cast("double")
    adjusted_skew = skewness(value) * sqrt(n * (n - 1)) / (n - 2)
    return when(
        n >= 3, when(F.min(value) == F.max(value), 0.0).otherwise(adjusted_skew)
    )


def skewness_report(
    df: DataFrame, columns: Sequence[str], threshold: float = SKEW_THRESHOLD
) -> DataFrame:
    """Report each feature's skewness, whether it qualifies for a log transform, and its transformed skewness.

    A feature qualifies if its skewness exceeds ``threshold`` and it has no missing or negative values.
    """
    value = col("value")
    skew = _sample_skewness(value)
    should_transform = coalesce(skew > threshold, lit(False)) & (
        count_if(value >= 0) == row_count()
    )
    aggs = alias_columns(
        original_skew=skew,
        is_transformed=should_transform,
        transformed_skew=when(should_transform, _sample_skewness(log1p(value))),
    )
    return melt_numeric(df, columns).groupBy("feature").agg(*aggs)


def skewed_features(
    df: DataFrame, columns: Sequence[str], threshold: float = SKEW_THRESHOLD
) -> list[str]:
    """Return the columns that :func:`skewness_report` selects for a log transform."""
    skewed_columns = {
        row.feature
        for row in skewness_report(df, columns, threshold)
        .filter("is_transformed")
        .collect()
    }
    return [name for name in columns if name in skewed_columns]


def add_logarithms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``log1p_<column>``, the natural logarithm of 1 + value."""
    return df.withColumns({LOG_PREFIX + name: log1p(name) for name in columns})


def log_transform_skewed(
    df: DataFrame, columns: Sequence[str], threshold: float = SKEW_THRESHOLD
) -> DataFrame:
    """Add ``log1p_<column>`` for each right-skewed column selected by :func:`skewed_features`."""
    return add_logarithms(df, skewed_features(df, columns, threshold))


@dataclass(frozen=True)
class TailThresholds:
    """Fitted quantile thresholds for clipping or binarizing features.

    Attributes:
        caps: the upper bound of each feature to clip.
        flags: for each feature to binarize, the flag column name and the threshold above which it is 1.
    """

    caps: Mapping[str, float | None]
    flags: Mapping[str, tuple[str, float | None]]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``<feature>_clipped`` columns, which preserve nulls, and the 0/1 flags."""
        clip_exprs = {
            f"{name}_clipped": when(col(name) > lit(cap), cap).otherwise(
                col(name).cast("double")
            )
            for name, cap in self.caps.items()
        }
        flag_exprs = {
            flag: indicator(col(name) > lit(threshold))
            for name, (flag, threshold) in self.flags.items()
        }
        return df.withColumns({**clip_exprs, **flag_exprs})

    def replace(self, df: DataFrame) -> DataFrame:
        """Call :meth:`apply`, then drop the source features and their log-transformed columns."""
        source_columns = [*self.caps, *self.flags]
        return self.apply(df).drop(
            *source_columns, *[LOG_PREFIX + name for name in source_columns]
        )


def fit_tail_thresholds(
    df: DataFrame,
    clip_columns: Sequence[str],
    flags: Mapping[str, str],
    clip_quantile: float = CLIP_QUANTILE,
    flag_quantile: float = FLAG_QUANTILE,
) -> TailThresholds:
    """Fit exact quantile thresholds for ``clip_columns`` and ``flags`` (feature to flag name) in one job."""
    if set(clip_columns) & set(flags):
        raise ValueError("a feature is either clipped or flagged, not both")
    thresholds = fit_quantiles(
        df,
        {
            **dict.fromkeys(clip_columns, clip_quantile),
            **dict.fromkeys(flags, flag_quantile),
        },
    )
    return TailThresholds(
        {name: thresholds[name] for name in clip_columns},
        {name: (flags[name], thresholds[name]) for name in flags},
    )


def clip_upper_quantile(
    df: DataFrame, columns: Sequence[str], q: float = CLIP_QUANTILE
) -> DataFrame:
    """Add ``<column>_clipped``, capped at the column's own quantile ``q``."""
    return fit_tail_thresholds(df, columns, {}, clip_quantile=q).apply(df)


def flag_above_quantile(
    df: DataFrame, flags: Mapping[str, str], q: float = FLAG_QUANTILE
) -> DataFrame:
    """For each column in ``flags``, add the named 0/1 flag marking values strictly above its quantile ``q``."""
    return fit_tail_thresholds(df, [], flags, flag_quantile=q).apply(df)


def adjust_skewed_features(
    df: DataFrame, clip_columns: Sequence[str], flags: Mapping[str, str]
) -> DataFrame:
    """Replace the listed features with clipped columns or flags, skipping any that are not in ``df``."""
    existing_columns = set(df.columns)
    applicable_flags = {
        name: flag_name for name, flag_name in flags.items() if name in existing_columns
    }
    return fit_tail_thresholds(
        df,
        [name for name in clip_columns if name in existing_columns],
        applicable_flags,
    ).replace(df)

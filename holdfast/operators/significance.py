"""Significance tests comparing features between retained (label 0) and churned (label 1) rows.

All features are tested in one job. No multiple testing correction is applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    when,
)

from holdfast.functions.aggregates import alias_columns, total
from holdfast.functions.arithmetic import (
    as_double,
    divide_or_null,
    round_for_comparison,
    two_sided_normal_tail,
)
from holdfast.operators.ordering import running_totals
from holdfast.operators.quantiles import melt_numeric, quantile
from holdfast.operators.reshape import union_labelled, with_null_row

ALPHA = 0.05
_CLASSES = {"retained": 0, "churned": 1}


def _is_significant(alpha: float) -> Column:
    return coalesce(col("p_value") < alpha, lit(False))


def significant_features(results_df: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Return the test results whose ``p_value`` is below ``alpha``."""
    return results_df.filter(_is_significant(alpha))


def add_effect_direction(results_df: DataFrame) -> DataFrame:
    """Add ``higher_in_churned``, which is true only for a positive ``mean_difference``."""
    return results_df.withColumn(
        "higher_in_churned", coalesce(col("mean_difference") > 0, lit(False))
    )


def _melt_with_target(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    return melt_numeric(
        with_null_row(df.select(target, *columns)), columns, keep=[target]
    )


def _class_means_and_medians(cumulative_df: DataFrame) -> DataFrame:
    def class_mean(class_name: str) -> Column:
        value = when(col(class_name) > 0, col("value"))
        weighted_mean = divide_or_null(
            F.sum(col(class_name) * value), F.sum(class_name)
        )
        return when(F.min(value) == F.max(value), F.min(value)).otherwise(weighted_mean)

    return cumulative_df.groupBy("feature").agg(
        *alias_columns(
            non_churn_mean=class_mean("retained"),
            churn_mean=class_mean("churned"),
            non_churn_median=quantile(0.5, "retained"),
            churn_median=quantile(0.5, "churned"),
            mean_difference=class_mean("churned") - class_mean("retained"),
        )
    )


def _rank_statistics(cumulative_df: DataFrame) -> DataFrame:
    """Compute the Mann-Whitney U statistic and p-value for each feature.

    U counts the (retained, churned) pairs in which the churned value is lower, with ties counted as half.
    """
    ties_df = cumulative_df.groupBy("feature", round_for_comparison("value")).agg(
        *alias_columns(
            retained=F.sum("retained"),
            churned=F.sum("churned"),
            churned_below=F.min("churned_before"),
        )
    )
    tie_size = as_double(col("retained") + col("churned"))
    totals_df = ties_df.groupBy("feature").agg(
        *alias_columns(
            n0=F.sum("retained"),
            n1=F.sum("churned"),
            u=total(col("retained") * (col("churned_below") + col("churned") / 2)),
            tie_term=total(tie_size * tie_size * tie_size - tie_size),
            levels=count_if(tie_size > 0),
        )
    )
    n_pairs = as_double("n0") * col("n1")
    n = as_double("n0") + col("n1")
    variance = n_pairs / 12 * (n + 1 - divide_or_null("tie_term", n * (n - 1)))
    z = when(
        col("levels") > 1,
        divide_or_null(F.abs(col("u") - n_pairs / 2) - 0.5, sqrt(variance)),
    ).otherwise(0.0)
    stats_df = totals_df.select(
        "feature",
        *alias_columns(u_statistic=when(n_pairs > 0, col("u")), z=when(n_pairs > 0, z)),
    )
    return stats_df.select(
        "feature", "u_statistic", two_sided_normal_tail(col("z")).alias("p_value")
    )


def mann_whitney_tests(
    df: DataFrame, columns: Sequence[str], target: str, alpha: float = ALPHA
) -> DataFrame:
    """Compute class means, class medians and a two-sided Mann-Whitney U test per feature, ignoring nulls.

    The p-value uses the normal approximation with tie and continuity corrections. Rows are counted per
    distinct value and ranked by a distributed running total, so no task sorts an entire feature.
    """
    count_aggs = {
        name: count(when(col(target) == label, col("value")))
        for name, label in _CLASSES.items()
    }
    counts_df = (
        _melt_with_target(df, columns, target)
        .groupBy("feature", "value")
        .agg(*alias_columns(**count_aggs))
    )
    cumulative_df = running_totals(counts_df, ["value"], list(_CLASSES), by=["feature"])
    results_df = _class_means_and_medians(cumulative_df).join(
        _rank_statistics(cumulative_df), "feature"
    )
    return add_effect_direction(
        results_df.withColumn("is_significant", _is_significant(alpha))
    )


def contingency_table(df: DataFrame, column: str, target: str) -> DataFrame:
    """Count the ``retained`` and ``churned`` rows for each non-null value of ``column``."""
    count_aggs = {
        name: count_if(col(target) == label) for name, label in _CLASSES.items()
    }
    return df.dropna(subset=column).groupBy(column).agg(*alias_columns(**count_aggs))


def chi_square_tests(
    df: DataFrame, columns: Sequence[str], target: str, alpha: float = ALPHA
) -> DataFrame:
    """Compute a contingency table and Yates-corrected chi-square test of each 0/1 feature against the label.

    The statistic and p-value are null if the feature or the label is constant.
    """
    count_aggs = {
        f"{name}_if_{value}": count_if((col("value") == value) & (col(target) == label))
        for value in (0, 1)
        for name, label in _CLASSES.items()
    }
    contingency_df = (
        _melt_with_target(df, columns, target)
        .groupBy("feature")
        .agg(*alias_columns(**count_aggs))
    )
    a, b, c, d = map(
        as_double, ("retained_if_0", "churned_if_0", "retained_if_1", "churned_if_1")
    )
    n = a + b + c + d
    # In a 2 x 2 table, |observed - expected| is the same for every cell, which gives this closed form.
    corrected_diff = greatest(F.abs(a * d - b * c) - n / 2, lit(0.0))
    statistics = {
        "churn_rate_if_0": divide_or_null(b, a + b),
        "churn_rate_if_1": divide_or_null(d, c + d),
        "chi2_stat": divide_or_null(
            n * corrected_diff * corrected_diff, (a + b) * (c + d) * (a + c) * (b + d)
        ),
    }
    test_columns = {
        "degrees_of_freedom": when(col("chi2_stat").isNotNull(), 1),
        "p_value": two_sided_normal_tail(sqrt("chi2_stat")),
    }
    return (
        contingency_df.withColumns(statistics)
        .withColumns(test_columns)
        .withColumn("is_significant", _is_significant(alpha))
    )


def compare_groups(
    df: DataFrame, continuous: Sequence[str], indicators: Sequence[str], target: str
) -> DataFrame:
    """Union the Mann-Whitney results for ``continuous`` with the chi-square results for ``indicators``.

    The output columns are ``test``, ``feature``, ``statistic``, ``p_value`` and ``higher_in_churned``.
    """
    mann_whitney_df = mann_whitney_tests(df, continuous, target).withColumnRenamed(
        "u_statistic", "statistic"
    )
    is_higher = coalesce(col("churn_rate_if_1") > col("churn_rate_if_0"), lit(False))
    chi_square_df = chi_square_tests(df, indicators, target).withColumnRenamed(
        "chi2_stat", "statistic"
    )
    results = {
        "mann_whitney": mann_whitney_df,
        "chi_square": chi_square_df.withColumn("higher_in_churned", is_higher),
    }
    output_columns = ["feature", "statistic", "p_value", "higher_in_churned"]
    return union_labelled(
        "test",
        {
            name: results_df.select(output_columns)
            for name, results_df in results.items()
        },
    )

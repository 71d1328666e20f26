"""Binary classification metrics for scored rows with a 0/1 label and a ``churn_probability``.

A probability at or above the threshold predicts 1, rows with a null probability are ignored, and a metric
with a zero denominator is 0. Use ``by`` to evaluate several models in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from holdfast.functions.aggregates import alias_columns, total
from holdfast.functions.arithmetic import as_double, coalesce_zero, divide_or_null
from holdfast.operators.classifiers import DECISION_THRESHOLD, PROBABILITY
from holdfast.operators.ordering import running_totals
from holdfast.operators.reshape import explode_rows

THRESHOLD_PERCENTS = tuple(range(20, 81, 5))
CHANCE_AUC = 0.5


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce_zero(divide_or_null(numerator, denominator))


def _select_label_indicators(
    scored_df: DataFrame, target: str, by: Sequence[str]
) -> DataFrame:
    label = when(isnotnull(PROBABILITY), col(target).cast("long"))
    return scored_df.select(
        *by, PROBABILITY, *alias_columns(positives=label, negatives=1 - label)
    )


def _confusion_matrix_aggs(threshold: float) -> dict[str, Column]:
    predicted_positive = col(PROBABILITY) >= threshold
    return {
        "tp": total(when(predicted_positive, col("positives"))),
        "fp": total(when(predicted_positive, col("negatives"))),
        "fn": total(when(~predicted_positive, col("positives"))),
        "tn": total(when(~predicted_positive, col("negatives"))),
    }


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision_score": _ratio_or_zero(tp, tp + fp),
        "recall_score": _ratio_or_zero(tp, tp + fn),
        "f1_score": _ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _confusion_matrix_columns() -> list[Column]:
    return [col(name) for name in ("tp", "fp", "fn", "tn")]


def _threshold_metrics() -> dict[str, Column]:
    tp, fp, fn, tn = _confusion_matrix_columns()
    return {
        "accuracy": _ratio_or_zero(tp + tn, tp + fp + fn + tn),
        **_class_metrics(tp, fp, fn),
    }


def confusion_counts(
    scored_df: DataFrame,
    target: str,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""
    return (
        _select_label_indicators(scored_df, target, by)
        .groupBy(*by)
        .agg(*alias_columns(**_confusion_matrix_aggs(threshold)))
    )


def classification_metrics(
    scored_df: DataFrame,
    target: str,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return :func:`confusion_counts` plus accuracy, precision, recall, F1, ROC AUC and majority-class accuracy.

    The AUC is exact: the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting as half. Pairs are counted with a running total. The AUC is null if either class is absent.
    """
    grouped_by_score = _select_label_indicators(scored_df, target, by).groupBy(
        *by, PROBABILITY
    )
    score_counts_df = grouped_by_score.agg(
        *alias_columns(positives=F.sum("positives"), negatives=F.sum("negatives"))
    )
    u_statistic = F.sum(
        col("positives") * (col("negatives_before") + col("negatives") / 2)
    )
    auc = divide_or_null(
        u_statistic, as_double(F.sum("positives")) * F.sum("negatives")
    )
    cumulative_df = running_totals(score_counts_df, [PROBABILITY], ["negatives"], by)
    counts_df = cumulative_df.groupBy(*by).agg(
        *alias_columns(**_confusion_matrix_aggs(threshold), roc_auc=auc)
    )
    tp, fp, fn, tn = _confusion_matrix_columns()
    majority_accuracy = _ratio_or_zero(greatest(tp + fn, tn + fp), tp + fp + fn + tn)
    return counts_df.select(
        *by,
        tp,
        fp,
        fn,
        tn,
        *alias_columns(**_threshold_metrics()),
        "roc_auc",
        majority_accuracy.alias("majority_accuracy"),
    )


def roc_auc(scored_df: DataFrame, target: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact area under the ROC curve."""
    return classification_metrics(scored_df, target, by).select(*by, "roc_auc")


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reshape :func:`confusion_counts` output to one row per actual label and one column per predicted label."""
    tp, fp, fn, tn = _confusion_matrix_columns()
    return counts_df.select(
        *by,
        explode_rows(
            {"actual_label": lit(0), "predicted_0": tn, "predicted_1": fp},
            {"actual_label": lit(1), "predicted_0": fn, "predicted_1": tp},
        ),
    )


def classification_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report per-class metrics and support, accuracy, and macro and weighted averages from :func:`confusion_counts`."""
    tp, fp, fn, tn = _confusion_matrix_columns()
    retained = _class_metrics(tn, fn, fp)
    churned = _class_metrics(tp, fp, fn)
    negatives = tn + fp
    positives = tp + fn
    num_rows = tp + fp + fn + tn
    weighted_avg = {
        name: _ratio_or_zero(
            retained[name] * negatives + churned[name] * positives, num_rows
        )
        for name in churned
    }
    report = {
        "retained": (retained, negatives),
        "churned": (churned, positives),
        "accuracy": (
            dict.fromkeys(churned, _ratio_or_zero(tp + tn, num_rows)),
            num_rows,
        ),
        "macro_avg": (
            {name: (retained[name] + churned[name]) / 2 for name in churned},
            num_rows,
        ),
        "weighted_avg": (weighted_avg, num_rows),
    }
    report_rows = [
        {"report_row": lit(name), **metrics, "support": support}
        for name, (metrics, support) in report.items()
    ]
    return counts_df.select(*by, explode_rows(*report_rows))


def majority_baseline(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare a model's :func:`classification_metrics` with a baseline that always predicts the majority class."""
    return metrics_df.select(
        *by,
        explode_rows(
            {
                "predictor": lit("model"),
                "accuracy": col("accuracy"),
                "roc_auc": col("roc_auc"),
            },
            {
                "predictor": lit("majority"),
                "accuracy": col("majority_accuracy"),
                "roc_auc": lit(CHANCE_AUC),
            },
        ),
    )


def threshold_sweep(
    scored_df: DataFrame,
    target: str,
    by: Sequence[str] = (),
    percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute counts and metrics per threshold in one pass. ``is_best`` marks the lowest threshold with the highest F1."""
    count_structs = [
        struct(
            *alias_columns(
                threshold_percent=lit(percent), **_confusion_matrix_aggs(percent / 100)
            )
        )
        for percent in percents
    ]
    counts_df = (
        _select_label_indicators(scored_df, target, by)
        .groupBy(*by)
        .agg(array(*count_structs).alias("lines"))
    )
    f1_window = Window.partitionBy(*by).orderBy(desc("f1_score"), "threshold_percent")
    sweep_df = counts_df.select(*by, inline("lines")).withColumns(_threshold_metrics())
    return sweep_df.withColumn("is_best", row_number().over(f1_window) == 1)

"""Compare resampling and decision threshold tuning as strategies for handling class imbalance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by

from holdfast.functions.aggregates import alias_columns
from holdfast.operators import evaluation
from holdfast.operators.classifiers import Classifier
from holdfast.operators.experiments import Experiment, Holdout
from holdfast.operators.forest import (
    ForestSettings,
    fit_random_forest,
    importance_ranking,
)
from holdfast.operators.logistic import fit_logistic, top_coefficients
from holdfast.operators.preprocessing import (
    MedianFill,
    Preparation,
    class_count_table,
    class_counts,
    columns_with_gaps,
)
from holdfast.operators.ranking import top_rows
from holdfast.operators.reshape import create_local_df, union_labelled
from holdfast.operators.sampling import random_oversample, smote
from holdfast.runtime import map_values_concurrently, materialize, run_concurrently

# Maps each model name to its (model type, training set).
_STRATEGIES = {
    "logistic_base": ("logistic", "base"),
    "logistic_ros": ("logistic", "ros"),
    "logistic_smote": ("logistic", "smote"),
    "forest_ros": ("forest", "ros"),
    "forest_smote": ("forest", "smote"),
}


def _build_training_sets(
    holdout: Holdout, feature_cols: Sequence[str]
) -> dict[str, tuple[DataFrame, MedianFill]]:
    """Build the baseline, randomly oversampled and SMOTE training sets, each paired with its median imputer."""
    impute_cols = columns_with_gaps(holdout.rows, feature_cols)

    def build_ros_set() -> tuple[DataFrame, MedianFill]:
        oversampled_df = materialize(
            random_oversample(holdout.train, holdout.row_key, holdout.target)
        )
        return oversampled_df, MedianFill.fit(oversampled_df, impute_cols)

    def build_smote_set() -> tuple[DataFrame, MedianFill]:
        imputer = MedianFill.fit(holdout.train, impute_cols)
        return (
            materialize(
                smote(
                    holdout.train,
                    holdout.row_key,
                    feature_cols,
                    holdout.target,
                    fill=imputer,
                )
            ),
            imputer,
        )

    ros_set, (smote_df, imputer) = run_concurrently(
        holdout.rows.sparkSession, build_ros_set, build_smote_set
    )
    return {
        "base": (holdout.train, imputer),
        "ros": ros_set,
        "smote": (smote_df, imputer),
    }


def compare_imbalance_strategies(
    holdout: Holdout,
    feature_cols: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> Experiment:
    """Rank five independently fitted models by AUC on one holdout, and tune the best logistic model's threshold.

    Only training rows are resampled. The threshold is tuned on the holdout itself, so
    ``tuned_f1`` is an optimistic estimate.
    """
    spark = holdout.rows.sparkSession
    by = ["model_name"]
    training_sets = _build_training_sets(holdout, feature_cols)

    def fit_model(strategy: tuple[str, str]) -> Classifier | None:
        model_type, (train_df, imputer) = strategy[0], training_sets[strategy[1]]
        if model_type == "forest":
            return fit_random_forest(
                train_df, feature_cols, holdout.target, settings, imputer
            )
        return fit_logistic(
            train_df,
            feature_cols,
            holdout.target,
            Preparation.fit(train_df, feature_cols, imputer),
        )

    models = map_values_concurrently(spark, fit_model, _STRATEGIES)
    datasets = {
        **{name: df for name, (df, _) in training_sets.items()},
        "holdout": holdout.test,
    }
    counts = map_values_concurrently(
        spark, lambda df: class_counts(df, holdout.target), datasets
    )

    scored_df = holdout.score(holdout.test, models, *by)
    metrics_df = evaluation.classification_metrics(scored_df, holdout.target, by).drop(
        "majority_accuracy"
    )
    ranked_df = materialize(
        top_rows(metrics_df, "roc_auc", "model_name", len(models), "auc_rank")
    )
    logistic_df = ranked_df.filter(col("model_name").startswith("logistic"))
    best_logistic_name = logistic_df.agg(min_by("model_name", "auc_rank")).first()[0]
    is_best_logistic = col("model_name") == lit(best_logistic_name)
    sweep_df = materialize(
        evaluation.threshold_sweep(
            scored_df.filter(is_best_logistic), holdout.target, by
        )
    )
    tuned_df = sweep_df.filter("is_best")

    split_sizes = [
        (name, sum(counts[set_name]), sum(counts["holdout"]))
        for name, (_, set_name) in _STRATEGIES.items()
    ]
    tuning_summary_df = tuned_df.select(
        *by,
        *alias_columns(
            tuned_threshold_percent=col("threshold_percent"), tuned_f1=col("f1_score")
        ),
    )
    result_df = (
        create_local_df(
            spark, split_sizes, "model_name string, train_rows bigint, test_rows bigint"
        )
        .join(ranked_df.select(*metrics_df.columns, "auc_rank"), by)
        .join(tuning_summary_df, by, "left")
    )

    confusion_cols = [*by, "tp", "fp", "fn", "tn"]
    best_df = ranked_df.filter(col("auc_rank") == 1)
    selected_df = union_labelled(
        "role",
        {
            "best": best_df.select(confusion_cols),
            "tuned": tuned_df.select(confusion_cols),
        },
    )
    forest_names = [
        name for name, (model_type, _) in _STRATEGIES.items() if model_type == "forest"
    ]
    reports = {
        "metrics": ranked_df.select(metrics_df.columns),
        "class_counts": class_count_table(spark, counts),
        "threshold_sweep": sweep_df,
        "confusion_matrix": evaluation.confusion_matrix(selected_df, ["role", *by]),
        "class_report": evaluation.classification_report(selected_df, ["role", *by]),
        "coefficients": top_coefficients(spark, models.get(best_logistic_name)),
        "importances": union_labelled(
            *by,
            {name: importance_ranking(spark, models[name]) for name in forest_names},
        ),
    }
    return Experiment(models, result_df, reports)

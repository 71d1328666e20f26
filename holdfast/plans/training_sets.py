"""Jobs that prepare labelled training data: splitting, scaling and class balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.domain import subscription_features
from holdfast.domain.account_features import BEHAVIOUR_FEATURES
from holdfast.domain.feature_sets import (
    build_account_features,
    build_subscription_features,
)
from holdfast.domain.marts import ACCOUNT_TARGET, SUBSCRIPTION_TARGET, define_target
from holdfast.operators import sampling
from holdfast.operators.neighbours import nearest_neighbours
from holdfast.operators.preprocessing import (
    Preparation,
    balanced_class_weights,
    class_count_table,
    class_counts,
    impute_median,
)
from holdfast.runtime import map_values_concurrently, materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import read_tables


def stratified_split(spark: SparkSession, source: str) -> DataFrame:
    """Assign each subscription to ``train`` or ``test`` in a reproducible 80/20 split stratified by churn."""
    labelled_df = define_target(
        read_tables(spark, source).subscriptions, "churn_flag", SUBSCRIPTION_TARGET
    )
    id_and_label_columns = ["subscription_id", SUBSCRIPTION_TARGET]
    return sampling.stratified_split(
        labelled_df.select(id_and_label_columns), *id_and_label_columns
    )


def imputed_scaled_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return median-imputed, standardised subscription features with balanced class weights.

    The fitted parameters are written to ``models/subscription_preparation``. Load them with
    :meth:`Preparation.from_table` to apply the same preprocessing to other data.
    """
    id_and_label_columns = ["subscription_id", SUBSCRIPTION_TARGET]
    feature_columns = subscription_features.FEATURES
    features_df = materialize(
        build_subscription_features(read_tables(spark, source)).select(
            *id_and_label_columns, *feature_columns
        )
    )
    preprocessor = Preparation.fit(features_df, feature_columns)
    Store(spark, output).replace(
        "models/subscription_preparation", preprocessor.to_table(spark)
    )
    weighted_df = balanced_class_weights(
        preprocessor.apply(features_df), SUBSCRIPTION_TARGET
    )
    return weighted_df.select(*id_and_label_columns, "class_weight", *feature_columns)


def _store_balanced(
    store: Store, name: str, before: DataFrame, balanced_df: DataFrame
) -> None:
    datasets = {
        "before": before,
        "after": store.replace(f"training/{name}", balanced_df),
    }
    counts = map_values_concurrently(
        store.spark, lambda df: class_counts(df, ACCOUNT_TARGET), datasets
    )
    store.report(name, {"class_counts": class_count_table(store.spark, counts)})


def random_oversample(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Balance the classes by sampling churned accounts with replacement and return each account's copy count.

    The shuffled dataset is written to ``training/oversampled``, and its class counts to a report.
    """
    accounts_df = define_target(
        read_tables(spark, source).accounts, "churn_flag", ACCOUNT_TARGET
    )
    copy_counts_df = materialize(
        sampling.oversample_copies(accounts_df, "account_id", ACCOUNT_TARGET)
    )
    _store_balanced(
        Store(spark, output),
        "oversampled",
        copy_counts_df,
        sampling.expand_copies(copy_counts_df, "account_id"),
    )
    return copy_counts_df.select("account_id", ACCOUNT_TARGET, "copies")


def _build_account_vectors(spark: SparkSession, source: str) -> DataFrame:
    features_df = build_account_features(read_tables(spark, source))
    behaviour_df = materialize(
        features_df.select("account_id", ACCOUNT_TARGET, *BEHAVIOUR_FEATURES)
    )
    imputed_df = impute_median(
        behaviour_df,
        behaviour_df,
        [name for name in BEHAVIOUR_FEATURES if behaviour_df.schema[name].nullable],
    )
    return sampling.feature_vectors(
        imputed_df, "account_id", BEHAVIOUR_FEATURES, ACCOUNT_TARGET
    )


def churned_account_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find each churned account's five nearest churned neighbours using exact k-NN on unscaled features."""
    return nearest_neighbours(
        _build_account_vectors(spark, source).filter(col(ACCOUNT_TARGET) == 1),
        "account_id",
    )


def smote_oversample(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Balance the classes with SMOTE and return the rows interpolated between neighbouring churned accounts.

    The balanced dataset is written to ``training/smote``, and its class counts to a report.
    """
    vectors_df = _build_account_vectors(spark, source)
    synthetic_df = materialize(
        sampling.synthetic_rows(vectors_df, "account_id", ACCOUNT_TARGET)
    )
    balanced_df = sampling.with_synthetic_rows(vectors_df, synthetic_df, ACCOUNT_TARGET)
    _store_balanced(Store(spark, output), "smote", vectors_df, balanced_df)
    return synthetic_df

"""Feature engineering, validation, significance testing and selection jobs for churn models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.domain import account_features, subscription_features
from holdfast.domain.feature_sets import (
    ACCOUNT_LEAKAGE,
    AccountFeatureSets,
    build_account_matrix,
    build_account_features,
    build_subscription_features,
    get_feature_columns,
    build_subscription_matrix,
)
from holdfast.domain.marts import (
    ACCOUNT_TARGET,
    SUBSCRIPTION_TARGET,
    account_mart,
    subscription_mart,
)
from holdfast.operators import correlation, significance
from holdfast.operators.profiling import missing_counts
from holdfast.operators.reshape import melt
from holdfast.operators.selection import (
    drop_leakage,
    drop_near_constant,
    feature_quality,
)
from holdfast.operators.transforms import skewness_report
from holdfast.plans.integration import export_analytical_table
from holdfast.reports.accounts import with_segments
from holdfast.runtime import materialize
from holdfast.sources.store import Store
from holdfast.sources.tables import read_tables


def account_feature_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export and return each account's churn label and 29 features. The export also has mart and segment columns."""
    mart_df = materialize(account_mart(read_tables(spark, source)))
    features_df = account_features.with_account_features(with_segments(mart_df))
    exported_df = export_analytical_table(
        Store(spark, output), "account_features", features_df, ACCOUNT_TARGET
    )
    return exported_df.select("account_id", ACCOUNT_TARGET, *account_features.FEATURES)


def subscription_feature_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export and return each subscription's churn label and 19 features. The export also has mart columns."""
    features_df = subscription_features.with_subscription_features(
        subscription_mart(read_tables(spark, source))
    )
    exported_df = export_analytical_table(
        Store(spark, output), "subscription_features", features_df
    )
    return exported_df.select(
        "subscription_id", SUBSCRIPTION_TARGET, *subscription_features.FEATURES
    )


def account_feature_quality(spark: SparkSession, source: str) -> DataFrame:
    """Profile account features: missing and infinite values, constants, summary stats and out-of-range rates."""
    features_df = build_account_features(read_tables(spark, source))
    return feature_quality(
        features_df,
        account_features.NON_REDUNDANT_FEATURES,
        account_features.RATE_FEATURES,
    )


def subscription_feature_quality(spark: SparkSession, source: str) -> DataFrame:
    """Profile subscription features: missing and infinite values, constants, summary stats and out-of-range rates."""
    features_df = build_subscription_features(read_tables(spark, source))
    return feature_quality(
        features_df, subscription_features.FEATURES, subscription_features.RATE_FEATURES
    )


def mann_whitney_tests(spark: SparkSession, source: str) -> DataFrame:
    """Compare churned and retained accounts on each continuous feature using a Mann-Whitney U test."""
    features_df = build_account_features(read_tables(spark, source))
    return significance.mann_whitney_tests(
        features_df, account_features.CONTINUOUS_FEATURES, ACCOUNT_TARGET
    )


def chi_square_tests(spark: SparkSession, source: str) -> DataFrame:
    """Test each binary account feature for independence from churn, including its contingency table and churn rates."""
    features_df = account_features.with_account_indicators(
        account_mart(read_tables(spark, source), with_usage=False)
    )
    return significance.chi_square_tests(
        features_df, account_features.INDICATOR_FEATURES, ACCOUNT_TARGET
    )


def significant_features(spark: SparkSession, source: str) -> DataFrame:
    """Return account features significantly associated with churn in either test, with the direction of the effect."""
    features_df = build_account_features(read_tables(spark, source))
    labeled_df = materialize(
        features_df.select(ACCOUNT_TARGET, *account_features.NON_REDUNDANT_FEATURES)
    )
    continuous = account_features.CONTINUOUS_FEATURES
    indicators = account_features.INDICATOR_FEATURES
    return significance.significant_features(
        significance.compare_groups(labeled_df, continuous, indicators, ACCOUNT_TARGET)
    )


def account_model_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's label and 63 numeric candidate features (no IDs, text, dates or label copies)."""
    return build_account_matrix(build_account_features(read_tables(spark, source)))


def subscription_model_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return each subscription's label and the 52 numeric features used for model training."""
    return build_subscription_matrix(
        build_subscription_features(read_tables(spark, source))
    )


def account_feature_selection(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Classify each of the 63 candidate features as leakage, near-constant, correlated or kept.

    Writes the selected features to ``features/account_refined`` and their missing counts to ``reports/features``.
    """
    store = Store(spark, output)
    feature_sets = AccountFeatureSets.fit(
        build_account_features(read_tables(spark, source))
    )
    refined_df = store.replace("features/account_refined", feature_sets.refined())
    store.report(
        "features",
        {
            "refined_missing": missing_counts(
                refined_df, get_feature_columns(refined_df)
            )
        },
    )
    return feature_sets.selection.to_table(spark)


def high_correlation_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return highly correlated feature pairs after dropping target leakage and near-constant features."""
    matrix_df = materialize(
        drop_leakage(
            build_account_matrix(build_account_features(read_tables(spark, source))),
            ACCOUNT_LEAKAGE,
        )
    )
    filtered_df = drop_near_constant(matrix_df, get_feature_columns(matrix_df))
    return correlation.high_correlation_pairs(
        filtered_df, get_feature_columns(filtered_df)
    )


def account_interaction_features(spark: SparkSession, source: str) -> DataFrame:
    """Return nine interaction features per account: ratios and products of support, usage, error and revenue."""
    enriched_df = account_features.account_interaction_features(
        build_account_features(read_tables(spark, source))
    )
    return enriched_df.select("account_id", *account_features.INTERACTIONS)


def feature_skew_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the skewness of the selected features and their interactions before and after a log transform."""
    enriched_df = AccountFeatureSets.fit(
        build_account_features(read_tables(spark, source))
    ).enriched()
    return skewness_report(enriched_df, get_feature_columns(enriched_df))


def account_adjusted_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the enriched model matrix with one row per account and feature, since its columns are data-dependent.

    Writes the wide-format matrix to ``features/account_adjusted`` and its missing counts to ``reports/features``.
    """
    store = Store(spark, output)
    feature_sets = AccountFeatureSets.fit(
        build_account_features(read_tables(spark, source))
    )
    adjusted_df = store.replace("features/account_adjusted", feature_sets.adjusted())
    store.report(
        "features",
        {
            "adjusted_missing": missing_counts(
                adjusted_df, get_feature_columns(adjusted_df)
            )
        },
    )
    return melt(
        adjusted_df,
        get_feature_columns(adjusted_df),
        "double",
        keep=["account_id"],
        name="feature",
        value="feature_value",
    )

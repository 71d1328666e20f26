"""Feature sets for the churn models.

There are four account feature sets, each derived from the previous one: *full*, *leakage_free*,
*refined* and *adjusted*. Selection and transforms are fitted on the input rows. The jobs fit on all
accounts before any train/test split; pass only training rows to avoid leaking holdout data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.domain.account_features import (
    HISTORY_FEATURES,
    account_interaction_features,
    with_account_features,
)
from holdfast.domain.marts import (
    ACCOUNT_TARGET,
    SUBSCRIPTION_TARGET,
    account_mart,
    subscription_mart,
)
from holdfast.domain.subscription_features import with_subscription_features
from holdfast.operators.selection import (
    FeatureSelection,
    drop_leakage,
    model_matrix,
    select_features,
)
from holdfast.operators.transforms import adjust_skewed_features, log_transform_skewed
from holdfast.runtime import materialize
from holdfast.sources.tables import Tables

LABEL_COPIES = ("churn_flag", "churn_flag_num")

# Columns derived from churn events, followed by the target leakage lists that include them.
_CHURN_HISTORY = (
    "churn_event_count",
    "total_refund_amount_usd",
    "reactivation_related_churn_count",
    "preceding_upgrade_churn_count",
    "preceding_downgrade_churn_count",
    *HISTORY_FEATURES,
)
ACCOUNT_LEAKAGE = ("churn_subscription_count", "churn_rate", *_CHURN_HISTORY)
SUBSCRIPTION_LEAKAGE = (
    "has_account_churn_history",
    *(f"account_{name}" for name in _CHURN_HISTORY),
)

# Interactions still skewed after a log transform: two are clipped and two are binarized into the named flags.
CLIPPED_FEATURES = ("tickets_per_seat", "feature_breadth_per_seat")
FLAGGED_FEATURES = {
    "escalation_error_interaction": "has_high_escalation_error_interaction",
    "trial_low_value_interaction": "has_trial_low_value_risk",
}


def build_account_features(tables: Tables) -> DataFrame:
    """Build the account mart with its label and features."""
    return with_account_features(account_mart(tables))


def build_subscription_features(tables: Tables) -> DataFrame:
    """Build the subscription mart with its features, omitting account attributes since no feature uses them."""
    return with_subscription_features(subscription_mart(tables, account_attributes=()))


def get_feature_columns(matrix: DataFrame) -> list[str]:
    """Return a model matrix's column names, excluding the leading key and label."""
    return matrix.columns[2:]


def build_account_matrix(features_df: DataFrame) -> DataFrame:
    """Select the id, label and all numeric columns (the full feature set)."""
    return model_matrix(features_df, "account_id", ACCOUNT_TARGET, LABEL_COPIES)


def build_subscription_matrix(
    features_df: DataFrame, keep_history: bool = True
) -> DataFrame:
    """Select the id, label and all numeric columns, optionally dropping the account's churn history."""
    matrix = model_matrix(
        features_df, "subscription_id", SUBSCRIPTION_TARGET, LABEL_COPIES
    )
    return matrix if keep_history else drop_leakage(matrix, SUBSCRIPTION_LEAKAGE)


@dataclass(frozen=True)
class AccountFeatureSets:
    """A materialized account matrix and its feature selection results."""

    matrix: DataFrame
    selection: FeatureSelection

    @classmethod
    def fit(
        cls, features_df: DataFrame, keep_leakage: bool = False
    ) -> AccountFeatureSets:
        """Run feature selection. Churn events are read only with ``keep_leakage``, which the full set requires."""
        full_matrix = build_account_matrix(features_df)
        matrix = materialize(
            full_matrix if keep_leakage else drop_leakage(full_matrix, ACCOUNT_LEAKAGE)
        )
        return cls(
            matrix,
            select_features(matrix, get_feature_columns(full_matrix), ACCOUNT_LEAKAGE),
        )

    def columns(self, *names: str) -> dict[str, list[str]]:
        """Return the feature columns of each requested set: ``full``, ``leakage_free`` or ``refined``."""
        feature_sets = {
            "full": self.selection.candidates,
            "leakage_free": self.selection.leakage_free,
            "refined": self.selection.kept,
        }
        return {name: feature_sets[name] for name in names}

    def refined(self) -> DataFrame:
        """Return the id, label and selected features."""
        return self.matrix.select("account_id", ACCOUNT_TARGET, *self.selection.kept)

    def enriched(self) -> DataFrame:
        """Return the refined matrix plus the interaction features whose inputs were selected."""
        return account_interaction_features(self.refined())

    def adjusted(self) -> DataFrame:
        """Return the enriched matrix with log-transformed skewed features, clipped outliers and top-decile flags."""
        enriched_df = self.enriched()
        log_transformed_df = log_transform_skewed(
            enriched_df, get_feature_columns(enriched_df)
        )
        return adjust_skewed_features(
            log_transformed_df, CLIPPED_FEATURES, FLAGGED_FEATURES
        )

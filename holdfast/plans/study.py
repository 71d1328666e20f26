"""The end-to-end churn study, from raw data to model evaluation, as one resumable job."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, lit

from holdfast.domain import account_features, marts, subscription_features
from holdfast.domain.feature_sets import (
    AccountFeatureSets,
    build_account_matrix,
    get_feature_columns,
    build_subscription_matrix,
)
from holdfast.domain.layers import clean_tables
from holdfast.domain.summaries import feature_adoption
from holdfast.functions.aggregates import alias_columns
from holdfast.operators import significance
from holdfast.operators.audits import grain_check
from holdfast.operators.experiments import (
    Experiment,
    Holdout,
    forest_experiment,
    logistic_experiment,
)
from holdfast.operators.imbalance import compare_imbalance_strategies
from holdfast.operators.profiling import missing_counts
from holdfast.operators.reshape import melt, union_all, union_labelled
from holdfast.operators.selection import FeatureSelection, feature_quality
from holdfast.plans.audits import store_assessment
from holdfast.plans.ingestion import export_layer, reconcile_layers, store_typed_layer
from holdfast.plans.integration import export_analytical_table, store_customer_base
from holdfast.plans.stages import delivery_fingerprint, run_stages
from holdfast.reports import (
    accounts,
    churn,
    delivery,
    profiles,
    quality,
    revenue,
    support,
    usage,
)
from holdfast.runtime import map_concurrently, run_concurrently
from holdfast.schema import ENTITIES, PARENTS
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables, compute_tables, read_raw_tables

STAGES = (
    "typing",
    "audits",
    "cleaning",
    "marts",
    "reports",
    "features",
    "tests",
    "models",
)
# Materialised once, since both the assessment and the usage-by-plan report need this summary of the full usage log.
_ADOPTION = "summaries/feature_adoption"


def _melt_metrics(
    df: DataFrame, subject_cols: Sequence[str], metric_cols: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns to long format, with columns ``subject``, ``measure`` and ``value``."""
    labelled_df = df.withColumn("subject", concat_ws("/", *subject_cols))
    return melt(labelled_df, metric_cols, "double", keep=["subject"], name="measure")


def _aggregate_metrics(df: DataFrame, group_col: str, **aggs: Column) -> DataFrame:
    """Aggregate by ``group_col`` and unpivot the result with :func:`_melt_metrics`."""
    return _melt_metrics(
        df.groupBy(group_col).agg(*alias_columns(**aggs)), [group_col], list(aggs)
    )


class Study:
    """Stages of the churn study. Each reads the stored outputs of earlier stages and returns summary metrics."""

    def __init__(self, store: Store, raw: Tables):
        self.spark = store.spark
        self.store = store
        self.raw = raw

    def _layer(self, layer: str) -> Tables:
        return Tables(lambda entity: self.store.read(f"{layer}/{entity.name}"))

    def _export(self, name: str, df: DataFrame, target: str | None = None) -> DataFrame:
        return export_analytical_table(self.store, name, df, target, unique_key=False)

    def _report(
        self, topic: str, **builders: Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Build and write reports concurrently, and return them as read back from the store."""

        def write_report(name: str) -> DataFrame:
            return self.store.replace(f"reports/{topic}/{name}", builders[name]())

        return dict(
            zip(
                builders,
                map_concurrently(self.spark, write_report, builders),
                strict=True,
            )
        )

    def typing(self) -> DataFrame:
        """Build the typed tables using strict casting rules and count the rejected values."""
        typed_tables = store_typed_layer(self.store, self.raw)
        counts_df = self.store.replace(
            "reports/typing/cells", reconcile_layers(self.raw, typed_tables)
        )
        return _aggregate_metrics(
            counts_df,
            "table_name",
            rows=F.max("typed_rows"),
            rejected_cells=F.sum("rejected_cells"),
        )

    def audits(self) -> DataFrame:
        """Run data quality checks on the raw and typed tables, and join the typed tables into the customer base."""
        typed_tables = self._layer("typed")
        write_reports = partial(
            self._report,
            "quality",
            checks=lambda: quality.run_quality_checks(typed_tables),
            boundary_values=lambda: quality.count_zero_value_records(typed_tables),
            missing_values=lambda: delivery.profile_missing_values(self.raw),
            repeated_ids=lambda: delivery.find_duplicate_ids(self.raw),
        )
        reports, _ = run_concurrently(
            self.spark,
            write_reports,
            lambda: store_customer_base(self.store, typed_tables),
        )
        return _melt_metrics(
            reports["checks"], ["table_name", "check_name"], ["failed_rows"]
        )

    def cleaning(self) -> DataFrame:
        """Clean the raw tables and audit the result. Lenient parsing recovers many values that strict casts reject."""
        cleaned = clean_tables(self.raw)
        clean_layer = compute_tables(
            self.spark,
            lambda entity: self.store.replace(f"clean/{entity.name}", cleaned[entity]),
        )
        write_reports = partial(
            self._report,
            "cleaning",
            missing_after=lambda: clean_layer.stack(
                lambda _, df: missing_counts(df, df.columns)
            ),
            unreadable_dates=lambda: delivery.unreadable_dates(self.raw, ENTITIES),
        )

        def assess() -> None:
            store_assessment(
                self.store,
                clean_layer,
                self.store.replace(_ADOPTION, feature_adoption(clean_layer.usage)),
            )

        reports, *_ = run_concurrently(
            self.spark,
            write_reports,
            partial(export_layer, self.store, "clean", clean_layer),
            assess,
        )
        missing_df = reports["missing_after"]
        return _aggregate_metrics(
            missing_df,
            "table_name",
            rows=F.max("row_count"),
            missing_cells=F.sum("missing_count"),
        )

    def marts(self) -> DataFrame:
        """Build both marts from all clean rows, and return the parent tables' row and distinct key counts."""
        clean_layer = self._layer("clean")
        run_concurrently(
            self.spark,
            lambda: self._export("account_mart", marts.account_mart(clean_layer)),
            lambda: self._export(
                "subscription_mart",
                marts.subscription_mart(clean_layer),
                marts.SUBSCRIPTION_TARGET,
            ),
        )
        grain_df = clean_layer.stack(
            lambda entity, df: grain_check(df, entity.key), PARENTS
        )
        return _melt_metrics(grain_df, ["table_name"], ["row_count", "distinct_keys"])

    def reports(self) -> DataFrame:
        """Build the revenue, usage, support and churn reports, both per table and across accounts."""
        tables = self._layer("clean")
        mart_df = self.store.read("marts/account_mart")
        adoption_df = (
            self.store.read(_ADOPTION) if self.store.current(_ADOPTION) else None
        )
        reports = self._report(
            "business",
            numeric_profile=lambda: profiles.numeric_profile(tables),
            value_distributions=lambda: profiles.value_distributions(tables),
            portfolio_overview=lambda: revenue.portfolio_overview(tables),
            revenue=lambda: revenue.revenue_by(tables.subscriptions),
            zero_revenue_rates=lambda: revenue.zero_revenue_rates(tables.subscriptions),
            concentration=lambda: revenue.compute_revenue_concentration(tables),
            usage_overview=lambda: usage.usage_overview(tables.usage),
            usage_by_plan=lambda: usage.usage_by_plan(
                tables.usage, tables.subscriptions, adoption_df
            ),
            top_features=lambda: usage.top_features(tables.usage),
            feature_error_rates=lambda: usage.feature_error_rates(tables.usage),
            support_overview=lambda: support.support_overview(tables.tickets),
            support_by_priority=lambda: support.support_by_priority(tables.tickets),
            top_support_accounts=lambda: support.top_support_accounts(tables.tickets),
            churn_overview=lambda: churn.churn_overview(tables.churn_events),
            refunds_by_reason=lambda: churn.refunds_by_reason(tables.churn_events),
            repeat_churn_accounts=lambda: churn.repeat_churn_accounts(
                tables.churn_events
            ),
            churned_vs_retained=lambda: accounts.churned_vs_retained(mart_df),
            churn_by_segment=lambda: accounts.churn_by_segment(
                accounts.with_segments(mart_df)
            ),
            plan_cross_domain=lambda: accounts.plan_cross_domain(mart_df),
            risk_ranking=lambda: accounts.account_risk_ranking(mart_df),
            correlations=lambda: accounts.measure_correlations(mart_df),
        )
        metric_dfs = [
            _melt_metrics(
                reports["portfolio_overview"],
                ["table_name"],
                ["trial_count", "churn_count"],
            ),
            _melt_metrics(
                reports["revenue"], ["group_column", "group_value"], ["total_mrr"]
            ),
            _melt_metrics(reports["churn_by_segment"], ["segment"], ["churn_rate"]),
        ]
        return union_all(metric_dfs)

    def features(self) -> DataFrame:
        """Build and quality-check both feature tables, then select and adjust the account features."""
        run_concurrently(
            self.spark, self._account_features, self._subscription_features
        )
        return _aggregate_metrics(
            self.store.read("reports/features/selection"),
            "verdict",
            features=count("feature"),
        )

    def _account_features(self) -> None:
        segmented_df = accounts.with_segments(self.store.read("marts/account_mart"))
        df = account_features.with_account_features(segmented_df)
        features_df = self._export("account_features", df, marts.ACCOUNT_TARGET)
        feature_sets = AccountFeatureSets.fit(features_df)
        self.store.replace("features/account_adjusted", feature_sets.adjusted())
        quality_df = feature_quality(
            features_df,
            account_features.NON_REDUNDANT_FEATURES,
            account_features.RATE_FEATURES,
        )
        self.store.report(
            "features",
            {
                "account_quality": quality_df,
                "selection": feature_sets.selection.to_table(self.spark),
            },
        )

    def _subscription_features(self) -> None:
        df = subscription_features.with_subscription_features(
            self.store.read("marts/subscription_mart")
        )
        features_df = self._export("subscription_features", df)
        quality_df = feature_quality(
            features_df,
            subscription_features.FEATURES,
            subscription_features.RATE_FEATURES,
        )
        self.store.report("features", {"subscription_quality": quality_df})

    def tests(self) -> DataFrame:
        """Run a significance test for each account feature against the churn label."""
        features_df = self.store.read("marts/account_features")
        target = marts.ACCOUNT_TARGET
        continuous_cols = account_features.CONTINUOUS_FEATURES
        indicator_cols = account_features.INDICATOR_FEATURES
        reports = self._report(
            "tests",
            mann_whitney=lambda: significance.mann_whitney_tests(
                features_df, continuous_cols, target
            ),
            chi_square=lambda: significance.chi_square_tests(
                features_df, indicator_cols, target
            ),
        )
        return union_all(
            _melt_metrics(results_df, ["feature"], ["p_value"])
            for results_df in reports.values()
        )

    def models(self) -> DataFrame:
        """Train and evaluate the account and subscription models, and write their scores.

        The train/test split is grouped by ID, so duplicate customer records cannot leak into the test set.
        """
        experiments = self._experiments()

        def run_experiment(name: str) -> DataFrame:
            experiment = experiments[name]()
            self.store.replace(f"models/{name}", experiment.result)
            self.store.report(name, experiment.findings)
            metrics_df = experiment.findings["metrics"]
            subject_cols = ["experiment", metrics_df.columns[0]]
            return _melt_metrics(
                metrics_df.withColumn("experiment", lit(name)),
                subject_cols,
                ["accuracy", "f1_score", "roc_auc"],
            )

        return union_all(map_concurrently(self.spark, run_experiment, experiments))

    def _experiments(self) -> dict[str, Callable[[], Experiment]]:
        selection = FeatureSelection.from_table(
            self.store.read("reports/features/selection")
        )
        feature_sets = AccountFeatureSets(
            build_account_matrix(self.store.read("marts/account_features")), selection
        )
        adjusted_df = self.store.read("features/account_adjusted")
        subscriptions_df = build_subscription_matrix(
            self.store.read("marts/subscription_features")
        )
        account_split, adjusted_split, subscription_split = map_concurrently(
            self.spark,
            Holdout.draw_by_id,
            [feature_sets.matrix, adjusted_df, subscriptions_df],
        )
        account_feature_sets = feature_sets.columns("full", "leakage_free", "refined")
        subscription_feature_sets = {"full": get_feature_columns(subscriptions_df)}
        return {
            "account_churn_logistic": lambda: logistic_experiment(
                account_split, account_feature_sets
            ),
            "account_churn_forest": lambda: forest_experiment(
                account_split, feature_sets.columns("refined")
            ),
            "subscription_churn_logistic": lambda: logistic_experiment(
                subscription_split, subscription_feature_sets
            ),
            "subscription_churn_forest": lambda: forest_experiment(
                subscription_split, subscription_feature_sets
            ),
            "imbalance_strategy_comparison": lambda: compare_imbalance_strategies(
                adjusted_split, get_feature_columns(adjusted_df)
            ),
        }


def churn_study_end_to_end(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run all stages of the study on the raw tables and return each stage's summary metrics.

    The result has one row per ``stage``, ``subject`` and ``measure``. All tables, exports and
    reports are written under ``output``. A rerun with the same ``output`` and unchanged input
    resumes from the first incomplete stage.
    """
    store = Store(spark, output)
    study = Study(store, read_raw_tables(spark, source))

    def run_stage(stage: str) -> None:
        store.replace(f"reports/study/{stage}", getattr(study, stage)())

    run_stages(
        store,
        "study",
        delivery_fingerprint(spark, source),
        {stage: partial(run_stage, stage) for stage in STAGES},
    )
    return union_labelled(
        "stage", {stage: store.read(f"reports/study/{stage}") for stage in STAGES}
    )

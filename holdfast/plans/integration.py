"""Jobs that join the five tables into the customer base and the two marts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.domain import marts
from holdfast.operators.audits import grain_check, require_grain
from holdfast.operators.profiling import value_distribution
from holdfast.operators.ranking import preview_rows
from holdfast.plans.cleaning import read_exported_layer, build_cleaning_stages
from holdfast.plans.ingestion import export_layer, store_typed_layer
from holdfast.plans.stages import delivery_fingerprint, run_stages
from holdfast.reports.quality import audit_join_keys
from holdfast.runtime import map_concurrently, run_concurrently
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables, read_raw_tables, read_tables

_VIEW_PREVIEW_ROWS = 10
_BASE_PREVIEW_ROWS = 20


def store_customer_base(store: Store, tables: Tables) -> DataFrame:
    """Audit join keys, register the four temp views, overwrite ``marts/customer_base`` and write previews."""
    # Materialise the summaries once: the views, previews, customer base and orphan key checks all read them.
    summary_dfs = marts.base_summaries(tables)
    stored_dfs = map_concurrently(
        store.spark,
        lambda name: store.replace(f"summaries/{name}", summary_dfs[name]),
        summary_dfs,
    )
    summaries = dict(zip(summary_dfs, stored_dfs, strict=True))

    def build_base() -> DataFrame:
        account_subscription_df = marts.register_temp_views(tables, summaries)[
            "account_subscription_base"
        ]
        base_df = store.replace(
            "marts/customer_base", marts.analytical_customer_base(tables, summaries)
        )
        views = {
            **summaries,
            "account_subscription_base": base_df.select(
                account_subscription_df.columns
            ),
        }
        previews = {
            name: preview_rows(df, _VIEW_PREVIEW_ROWS) for name, df in views.items()
        }
        store.report(
            "previews",
            {**previews, "customer_base": preview_rows(base_df, _BASE_PREVIEW_ROWS)},
        )
        return base_df

    child_summaries = {
        child: summaries[name] for name, child in marts.SUMMARISED_TABLES.items()
    }
    return run_concurrently(
        store.spark,
        build_base,
        lambda: store.report("keys", audit_join_keys(tables, child_summaries)),
    )[0]


def customer_base(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return one wide row per account and subscription, with usage, support and churn history.

    Also registers the temp views ``account_subscription_base``, ``usage_summary``, ``support_summary``
    and ``churn_summary``, and writes the join key audit and previews under ``reports``.
    """
    return store_customer_base(Store(spark, output), read_tables(spark, source))


def customer_base_from_raw(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cast the raw tables, export the typed tables as CSV, and build :func:`customer_base` from them.

    Rows are not deduplicated, so duplicate accounts fan out in the join to subscriptions.
    """
    store = Store(spark, output)
    typed_tables = store_typed_layer(store, read_raw_tables(spark, source))
    base_df, _ = run_concurrently(
        spark,
        lambda: store_customer_base(store, typed_tables),
        lambda: export_layer(store, "typed", typed_tables),
    )
    return base_df


def account_subscription_base(spark: SparkSession, source: str) -> DataFrame:
    """Left join accounts to their subscriptions, without any aggregated measures."""
    tables = read_tables(spark, source)
    return marts.account_subscription_base(tables.accounts, tables.subscriptions)


def usage_with_parent(spark: SparkSession, source: str) -> DataFrame:
    """Enrich each usage record with the account ID and plan tier of its subscription."""
    tables = read_tables(spark, source)
    return marts.usage_with_parent(
        tables.usage, tables.subscriptions, ["account_id", "plan_tier"]
    )


def export_analytical_table(
    store: Store,
    name: str,
    df: DataFrame,
    target: str | None = None,
    unique_key: bool = True,
) -> DataFrame:
    """Overwrite ``marts/<name>`` and its CSV export, ``exports/<name>``.

    If ``unique_key`` is true, they are only overwritten when the first column is a unique key.
    If a ``target`` label column is given, its distribution is written to ``reports/<name>/labels``.
    """
    stored_df = store.replace(
        f"marts/{name}",
        df,
        check=partial(require_grain, key=df.columns[0]) if unique_key else None,
    )
    reports = {"labels": value_distribution(stored_df, [target])} if target else {}
    run_concurrently(
        store.spark,
        lambda: store.export(name, stored_df),
        lambda: store.report(name, reports),
    )
    return stored_df


def account_mart(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write, export and return the account mart, with commercial, usage, support and churn history measures."""
    return export_analytical_table(
        Store(spark, output),
        "account_mart",
        marts.account_mart(read_tables(spark, source)),
    )


def subscription_mart(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write, export and return the subscription mart, with usage, account context and the churn label."""
    mart_df = marts.subscription_mart(read_tables(spark, source))
    return export_analytical_table(
        Store(spark, output), "subscription_mart", mart_df, marts.SUBSCRIPTION_TARGET
    )


def account_mart_from_raw(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cast and clean the raw tables, then build the account mart, using intermediate CSV exports.

    The mart has one row per input account row; ``reports/account_mart/grain`` records the number of
    distinct account IDs. A rerun with the same ``output`` skips completed stages.
    """
    store = Store(spark, output)

    def build_mart() -> None:
        mart_df = store.replace(
            "marts/account_mart",
            marts.account_mart(read_exported_layer(store, "clean")),
        )
        reports = {"grain": grain_check(mart_df, "account_id")}
        run_concurrently(
            spark,
            lambda: store.export("account_mart", mart_df),
            lambda: store.report("account_mart", reports),
        )

    stages = {**build_cleaning_stages(store, source), "mart": build_mart}
    run_stages(
        store, "account_mart_from_raw", delivery_fingerprint(spark, source), stages
    )
    return store.read("marts/account_mart")

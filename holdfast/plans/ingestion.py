"""Ingestion jobs that load CSV files into raw tables and convert raw tables to typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.domain.layers import typed_table, typed_tables
from holdfast.operators.profiling import cell_profile, value_profile
from holdfast.reports.delivery import reconcile_layers
from holdfast.reports.quality import table_census
from holdfast.runtime import run_concurrently
from holdfast.schema import (
    ACCOUNTS,
    CHURN_EVENTS,
    FEATURE_USAGE,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
    Entity,
)
from holdfast.sources.csv import read_csv_raw, read_csv_typed
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables, compute_tables, read_raw_tables, read_tables


class LoadVerificationError(RuntimeError):
    """Raised when a written table does not match its declared schema or input row count."""


def import_csv_delivery(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load CSV files into the five ``raw_`` tables, keeping all values as unmodified strings.

    ``source`` contains one file or directory per entity, such as ``accounts.csv``. All headers are
    validated before any table is overwritten. ``output`` can then be the source for jobs that read
    raw tables. Returns row, empty value, distinct value and character counts for each written column.
    """

    def read_entity_csv(entity: Entity) -> DataFrame:
        return read_csv_raw(spark, f"{source}/{entity.name}.csv", entity.raw_schema)

    store = Store(spark, output)
    source_tables = compute_tables(spark, read_entity_csv)
    stored = compute_tables(
        spark,
        lambda entity: store.replace(entity.raw_name, source_tables[entity]),
        raw=True,
    )
    return stored.stack(lambda _, df: cell_profile(df)).drop("null_count")


def load_analysis_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the five analysis tables, usually read from CSV exports, to Parquet with their declared schemas.

    Empty values and null tokens such as ``NULL`` become null; the country ``NA`` and all other strings
    are preserved. ``output`` can then be the source for reports and marts. Returns row, null and
    distinct counts and a sum of values for each written column.
    """
    store = Store(spark, output)
    source_tables = compute_tables(spark, read_tables(spark, source).__getitem__)
    stored = compute_tables(
        spark, lambda entity: store.replace(entity.name, source_tables[entity])
    )
    return stored.stack(lambda _, df: value_profile(df))


def store_typed_table(store: Store, entity: Entity, raw: DataFrame) -> DataFrame:
    """Overwrite ``typed/<entity>`` only if the new files match the declared schema and the row count of ``raw``."""
    table_name = f"typed/{entity.name}"

    def verify_load(written_df: DataFrame) -> None:
        if written_df.schema != entity.typed_schema:
            raise LoadVerificationError(
                f"{table_name} was written as {written_df.schema.simpleString()}"
            )
        written_count, raw_count = run_concurrently(
            store.spark, written_df.count, raw.count
        )
        if written_count != raw_count:
            raise LoadVerificationError(
                f"{table_name} has {written_count} rows, its input {raw_count}"
            )

    return store.replace(table_name, typed_table(entity, raw), check=verify_load)


def store_typed_layer(store: Store, raw: Tables) -> Tables:
    """Overwrite and verify all five typed tables concurrently."""
    return compute_tables(
        store.spark, lambda entity: store_typed_table(store, entity, raw[entity])
    )


def export_layer(store: Store, layer: str, tables: Tables) -> Tables:
    """Overwrite the five CSV exports at ``exports/<layer>/<entity>`` and return the tables read back from them."""
    return compute_tables(
        store.spark,
        lambda entity: store.export(f"{layer}/{entity.name}", tables[entity]),
    )


def _load_entity(
    spark: SparkSession, source: str, output: str | None, entity: Entity
) -> DataFrame:
    return store_typed_table(
        Store(spark, output), entity, read_raw_tables(spark, source)[entity]
    )


def typed_accounts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild and return the typed accounts, with trimmed strings, parsed dates, integer seats and 0/1 flags."""
    return _load_entity(spark, source, output, ACCOUNTS)


def typed_subscriptions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild and return the typed subscriptions, with monetary amounts as decimals exact to the cent."""
    return _load_entity(spark, source, output, SUBSCRIPTIONS)


def typed_feature_usage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild and return the typed usage log."""
    return _load_entity(spark, source, output, FEATURE_USAGE)


def typed_support_tickets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild and return the typed tickets, with timezone-naive timestamps and integer satisfaction scores."""
    return _load_entity(spark, source, output, SUPPORT_TICKETS)


def typed_churn_events(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild and return the typed churn events without truncating feedback text."""
    return _load_entity(spark, source, output, CHURN_EVENTS)


def typed_layer_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild all five typed tables and return a per-column reconciliation against the raw layer.

    Writes the row counts and schemas of both layers to ``reports/typing``.
    """
    store = Store(spark, output)
    raw = read_raw_tables(spark, source)
    typed = store_typed_layer(store, raw)
    store.report(
        "typing", {"raw_census": table_census(raw), "typed_census": table_census(typed)}
    )
    return reconcile_layers(raw, typed)


def typed_export_census(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the typed tables as CSV and report the column types inferred when they are read without a schema."""
    store = Store(spark, output)
    export_layer(store, "typed", typed_tables(read_raw_tables(spark, source)))
    return table_census(
        compute_tables(
            spark,
            lambda entity: read_csv_typed(
                spark, store.location(f"exports/typed/{entity.name}")
            ),
        )
    )

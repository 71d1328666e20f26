"""Jobs that clean raw string data and profile date and flag parsing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.domain.layers import clean_tables, repaired_table, typed_tables
from holdfast.operators.profiling import cell_profile
from holdfast.operators.reshape import melt
from holdfast.plans.ingestion import export_layer
from holdfast.reports import delivery, quality
from holdfast.runtime import materialize, run_concurrently
from holdfast.schema import ENTITIES, Entity
from holdfast.sources.csv import read_csv
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables, read_raw_tables


def read_exported_text(store: Store, layer: str) -> Tables:
    """Read a layer's CSV exports with all columns as strings, as the cleaning stage expects."""

    def read_export(entity: Entity) -> DataFrame:
        return read_csv(
            store.spark,
            store.location(f"exports/{layer}/{entity.name}"),
            entity.raw_schema,
        )

    return Tables(read_export)


def read_exported_layer(store: Store, layer: str) -> Tables:
    """Read a layer's CSV exports using the schemas they were written with."""
    return Tables(lambda entity: store.read(f"exports/{layer}/{entity.name}"))


def build_cleaning_stages(store: Store, source: str) -> dict[str, Callable[[], Tables]]:
    """Build the raw-to-typed and typed-to-clean export stages that feed ``read_exported_layer(store, "clean")``."""
    return {
        "typing": lambda: export_layer(
            store, "typed", typed_tables(read_raw_tables(store.spark, source))
        ),
        "cleaning": lambda: export_layer(
            store, "clean", clean_tables(read_exported_text(store, "typed"))
        ),
    }


def clean_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Clean raw accounts, replacing null tokens with null and parsing dates, seats and flags."""
    return clean_tables(read_raw_tables(spark, source)).accounts


def clean_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Clean raw subscriptions, parsing dates in any supported format, booleans and decimal amounts."""
    return clean_tables(read_raw_tables(spark, source)).subscriptions


def clean_feature_usage(spark: SparkSession, source: str) -> DataFrame:
    """Clean the raw usage log in a single batch, parsing dates, integers and booleans."""
    return clean_tables(read_raw_tables(spark, source)).usage


def clean_support_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Clean raw tickets, parsing timestamps and numbers and adding an analytical score (null if unrated)."""
    return clean_tables(read_raw_tables(spark, source)).tickets


def clean_churn_events(spark: SparkSession, source: str) -> DataFrame:
    """Clean raw churn events, parsing dates, decimal refunds and booleans without truncating feedback."""
    return clean_tables(read_raw_tables(spark, source)).churn_events


def clean_layer_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean all five raw tables, write them to ``exports/clean`` and return a profile of the exported files.

    Reports on missing values before and after cleaning, unparseable dates and reversed date ranges
    are written to ``reports/cleaning``.
    """
    store = Store(spark, output)
    raw = read_raw_tables(spark, source)

    def profile_input() -> None:
        missing_df = delivery.profile_missing_values(raw)
        unparsed_df = delivery.unreadable_dates(raw, ENTITIES)
        store.report(
            "cleaning", {"missing_before": missing_df, "unreadable_dates": unparsed_df}
        )

    def export_and_profile() -> DataFrame:
        exported = export_layer(store, "clean", clean_tables(raw))
        stats_df = raw.stack(lambda entity, _: cell_profile(exported[entity])).drop(
            "column_position", "empty_count"
        )
        profile_df = materialize(stats_df)
        missing_df = profile_df.filter("null_count > 0").select(
            "table_name", "column_name", "row_count", "null_count"
        )
        store.report(
            "cleaning",
            {
                "missing_after": missing_df,
                "reversed_periods": quality.reversed_periods(exported),
            },
        )
        return profile_df

    return run_concurrently(spark, export_and_profile, profile_input)[0]


def serial_date_repair(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the raw tables to ``exports/repaired`` with spreadsheet serial dates converted to date strings.

    Returns every repaired date value with its column name and record ID.
    """
    raw = read_raw_tables(spark, source)
    repaired = Tables(lambda entity: repaired_table(entity, raw[entity]))
    export_layer(Store(spark, output), "repaired", repaired)

    def unpivot_dates(entity: Entity, df: DataFrame) -> DataFrame:
        records_df = df.withColumnRenamed(entity.key, "record_id")
        return melt(
            records_df, entity.temporal, keep=["record_id"], value="repaired_text"
        )

    return repaired.stack(unpivot_dates).select(
        "column_name", "record_id", "repaired_text"
    )


def mixed_date_parsing(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct value in the seven raw date columns with its parsed timestamp and date."""
    return delivery.profile_date_parsing(read_raw_tables(spark, source))


def unparsed_date_values(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 most frequent unparseable values per date column to help identify unsupported formats."""
    return delivery.unreadable_dates(read_raw_tables(spark, source))


def flag_standardization(spark: SparkSession, source: str) -> DataFrame:
    """Compare strict, lenient and numeric parsing for each distinct value in the twelve raw flag columns."""
    return delivery.profile_flag_parsing(read_raw_tables(spark, source))

"""Data quality audit and profiling jobs. Failed checks never abort a job or drop rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.cleaning import read_exported_layer, build_cleaning_stages
from holdfast.plans.stages import delivery_fingerprint, run_stages
from holdfast.reports import delivery, profiles, quality, usage
from holdfast.runtime import map_concurrently
from holdfast.sources.store import Store
from holdfast.sources.tables import Tables, compute_tables, read_raw_tables, read_tables


def column_type_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer each raw column's type from all of its values, and count the values of each type."""
    return delivery.profile_column_types(read_raw_tables(spark, source))


def missing_value_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw columns with missing values, ranked within each table from most to least missing."""
    return delivery.profile_missing_values(read_raw_tables(spark, source))


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate IDs in the raw tables, covering both exact duplicates and conflicting records."""
    return delivery.find_duplicate_ids(read_raw_tables(spark, source))


def table_census(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the row counts, column counts and column types of the five tables."""
    return quality.table_census(read_tables(spark, source))


def data_quality_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report failures for 30 uniqueness, referential integrity, completeness, ordering and business rule checks.

    Writes the table summary under ``reports/quality``.
    """
    tables = read_tables(spark, source)
    Store(spark, output).report("quality", {"census": quality.table_census(tables)})
    return quality.run_quality_checks(tables)


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the orphaned foreign keys in the four relationships, with a row count for each key."""
    return quality.orphan_keys(read_tables(spark, source))


def orphan_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each child table that an inner join to its parent would drop."""
    return quality.orphan_counts(read_tables(spark, source))


def temporal_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Count the missing values in each of the seven date and timestamp columns."""
    return quality.temporal_completeness(read_tables(spark, source))


def temporal_order_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find subscriptions that end before they start and tickets closed before they were submitted."""
    return quality.reversed_periods(read_tables(spark, source))


def category_and_flag_domains(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most frequent values of each categorical and flag column, to help spot misspellings."""
    return profiles.category_and_flag_domains(read_tables(spark, source))


def boundary_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return a single row with the counts of zero-rating, zero-revenue and zero-usage records."""
    return quality.count_zero_value_records(read_tables(spark, source))


def satisfaction_score_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count total and closed tickets per satisfaction score, to help interpret a score of 0.

    Writes the tickets with zero or out-of-range scores under ``reports/satisfaction``.
    """
    tickets_df = read_tables(spark, source).tickets
    reports = {
        "unrated_tickets": quality.find_unrated_tickets(tickets_df),
        "off_scale_tickets": quality.find_out_of_range_ratings(tickets_df),
    }
    Store(spark, output).report("satisfaction", reports)
    return quality.closure_by_score(tickets_df)


def unrated_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Return the tickets scored 0, with their submission time, close time and priority."""
    return quality.find_unrated_tickets(read_tables(spark, source).tickets)


def off_scale_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Return the tickets with a satisfaction score outside the range 1 to 5."""
    return quality.find_out_of_range_ratings(read_tables(spark, source).tickets)


def arr_consistency(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the subscriptions whose ARR is not 12 times their MRR, with the overall match rate.

    Writes the matched, mismatched and indeterminate counts to ``reports/revenue/arr_agreement``.
    """
    subscriptions_df = read_tables(spark, source).subscriptions
    summary_df = Store(spark, output).replace(
        "reports/revenue/arr_agreement", quality.arr_agreement(subscriptions_df)
    )
    return quality.arr_mismatches(subscriptions_df, summary_df)


def zero_revenue_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Return the subscriptions with zero MRR or ARR, to check whether they are trials."""
    return quality.find_zero_revenue_subscriptions(
        read_tables(spark, source).subscriptions
    )


def zero_usage_records(spark: SparkSession, source: str) -> DataFrame:
    """Return the usage records with a zero usage count or zero duration."""
    return quality.zero_usage_rows(read_tables(spark, source).usage)


def store_assessment(
    store: Store, tables: Tables, adoption: DataFrame | None = None
) -> None:
    """Concurrently write all audits and profiles of the clean tables under ``reports/assessment``.

    Pass ``adoption`` to reuse feature adoption already computed from the usage log.
    """
    report_builders = {
        "checks": lambda: quality.run_quality_checks(tables),
        "boundary_values": lambda: quality.count_zero_value_records(tables),
        "domains": lambda: profiles.category_and_flag_domains(tables),
        "closure_by_score": lambda: quality.closure_by_score(tables.tickets),
        "unrated_tickets": lambda: quality.find_unrated_tickets(tables.tickets),
        "off_scale_tickets": lambda: quality.find_out_of_range_ratings(tables.tickets),
        "arr_mismatches": lambda: quality.arr_mismatches(tables.subscriptions),
        "reversed_periods": lambda: quality.reversed_periods(tables),
        "zero_usage_by_feature": lambda: usage.zero_usage_by_feature(tables.usage),
        "entity_profiles": lambda: profiles.entity_summary_profile(tables, adoption),
    }
    map_concurrently(
        store.spark,
        lambda name: store.replace(
            f"reports/assessment/{name}", report_builders[name]()
        ),
        report_builders,
    )


def delivery_quality_assessment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cast, clean and audit a raw delivery, and return each failing record with the check it failed.

    Writes the audits, profiles and failing records (as ``records``) under ``reports/assessment``.
    Rerunning with the same ``output`` skips completed stages.
    """
    store = Store(spark, output)

    def run_audits() -> None:
        # Many audits read only a few columns. Parquet supports column pruning, unlike the CSV export.
        exported_tables = read_exported_layer(store, "clean")
        clean_tables = compute_tables(
            spark,
            lambda entity: store.replace(
                f"clean/{entity.name}", exported_tables[entity]
            ),
        )
        store_assessment(store, clean_tables)
        store.replace(
            "reports/assessment/records", quality.find_failed_records(clean_tables)
        )

    stages = {**build_cleaning_stages(store, source), "audits": run_audits}
    run_stages(
        store,
        "delivery_quality_assessment",
        delivery_fingerprint(spark, source),
        stages,
    )
    return store.read("reports/assessment/records")

"""Data quality checks on typed tables: keys, referential integrity, dates and business rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from holdfast.domain.rules import (
    NOT_RATED,
    RATING_SCALE,
    arr_matches,
    expected_arr,
    is_zero_revenue,
    is_zero_usage,
    rated_score,
)
from holdfast.functions.aggregates import alias_columns, row_count
from holdfast.functions.arithmetic import divide_or_null
from holdfast.operators import audits, profiling
from holdfast.operators.joins import join_lookups
from holdfast.operators.reshape import melt, union_all
from holdfast.schema import (
    CHILDREN,
    ENTITIES,
    FEATURE_USAGE,
    PARENTS,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
    Entity,
)
from holdfast.sources.tables import Tables


def table_census(tables: Tables) -> DataFrame:
    """Report the row count, columns and data types of each table."""
    return tables.stack(lambda _, df: profiling.table_census(df))


def _is_rating_out_of_range() -> Column:
    return audits.is_out_of_range("satisfaction_score", *RATING_SCALE)


def _build_missing_date_checks(entity: Entity) -> dict[str, Column]:
    return {f"missing_{name}": isnull(name) for name in entity.temporal}


def _build_row_checks(entity: Entity) -> dict[str, Column]:
    checks = {"missing_key": audits.is_missing_key(entity.key)}
    if entity.period:
        checks["reversed_dates"] = audits.is_reversed(*entity.period)
    if entity is SUBSCRIPTIONS:
        checks["arr_mismatch"] = ~arr_matches()
    if entity is SUPPORT_TICKETS:
        checks["score_out_of_range"] = _is_rating_out_of_range()
    return checks


def run_quality_checks(tables: Tables) -> DataFrame:
    """Return one row per table and quality check, with the checked and failed row counts."""

    def check_table(entity: Entity, df: DataFrame) -> DataFrame:
        count_dfs = [
            audits.duplicate_counts(
                df,
                entity.key,
                **_build_row_checks(entity),
                **_build_missing_date_checks(entity),
            )
        ]
        if entity.parent:
            count_dfs.append(
                audits.orphan_count(df, tables[entity.parent], entity.parent.key)
            )
        results_df = union_all(
            melt(
                counts_df,
                counts_df.columns[1:],
                keep=["row_count"],
                name="check_name",
                value="failed_rows",
            )
            for counts_df in count_dfs
        )
        return results_df.select(
            "check_name", col("row_count").alias("checked_rows"), "failed_rows"
        )

    return tables.stack(check_table)


def find_failed_records(tables: Tables) -> DataFrame:
    """Return one row per record and failed check, with ``record_id``, ``parent_id`` and ``check_name``.

    Covers the row-level checks of :func:`run_quality_checks`, plus ``shared_key`` for every record with a
    duplicate ID, ``zero_revenue`` and ``zero_usage``. Duplicate parent keys do not fan out the results.
    """
    zero_value_checks = {
        SUBSCRIPTIONS: {"zero_revenue": is_zero_revenue()},
        FEATURE_USAGE: {"zero_usage": is_zero_usage()},
    }

    def get_failed_check_names(checks: Mapping[str, Column]) -> Column:
        return array_compact(
            array(*[when(condition, name) for name, condition in checks.items()])
        )

    def find_table_failures(entity: Entity, df: DataFrame) -> DataFrame:
        foreign_key = (
            col(entity.parent.key) if entity.parent else lit(None).cast("string")
        )
        id_columns = alias_columns(record_id=col(entity.key), parent_id=foreign_key)
        row_failures_df = df.select(
            *id_columns,
            explode(
                get_failed_check_names(
                    _build_row_checks(entity) | zero_value_checks.get(entity, {})
                )
            ).alias("check_name"),
        )

        def flag_matching_records(
            check_name: str, join_key: str, keys_df: DataFrame
        ) -> DataFrame:
            flagged_df = join_lookups(
                df.select(id_columns),
                join_key,
                [keys_df.toDF(join_key).withColumn("check_name", lit(check_name))],
            )
            return flagged_df.dropna(subset="check_name")

        failure_dfs = [
            row_failures_df,
            flag_matching_records(
                "shared_key",
                "record_id",
                audits.repeated_keys(df, entity.key).select("key_value"),
            ),
        ]
        if entity.parent:
            orphan_keys_df = audits.orphan_keys(
                df, tables[entity.parent], entity.parent.key
            ).select("parent_key")
            null_foreign_key_df = df.filter(foreign_key.isNull()).select(
                *id_columns, lit("orphan").alias("check_name")
            )
            failure_dfs += [
                flag_matching_records("orphan", "parent_id", orphan_keys_df),
                null_foreign_key_df,
            ]
        return union_all(failure_dfs)

    return tables.stack(find_table_failures)


def orphan_keys(
    tables: Tables, summaries: Mapping[Entity, DataFrame] | None = None
) -> DataFrame:
    """Return each foreign key value that has no matching parent, with its row count.

    Pass ``summaries`` to avoid scanning child tables. Each must have the foreign key and row count as its first two columns.
    """

    def find_orphan_keys(child: Entity, df: DataFrame) -> DataFrame:
        df, count_column = (
            (summaries[child], summaries[child].columns[1])
            if child in (summaries or {})
            else (df, None)
        )
        return audits.orphan_keys(
            df, tables[child.parent], child.parent.key, count_column
        )

    return tables.stack(find_orphan_keys, CHILDREN, "child_table")


def orphan_counts(tables: Tables) -> DataFrame:
    """Count the total and orphan rows in each child table."""

    def count_orphans(child: Entity, df: DataFrame) -> DataFrame:
        return audits.orphan_count(df, tables[child.parent], child.parent.key)

    return tables.stack(count_orphans, CHILDREN, "child_table").withColumnRenamed(
        "orphan", "orphan_rows"
    )


def audit_join_keys(
    tables: Tables, summaries: Mapping[Entity, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """Report join key problems: missing parent keys, duplicate parent keys and :func:`orphan_keys`."""
    return {
        "missing_keys": tables.stack(
            lambda entity, df: audits.null_key_count(df, entity.key), PARENTS
        ),
        "repeated_keys": tables.stack(
            lambda entity, df: audits.repeated_keys(df, entity.key), PARENTS
        ),
        "orphan_keys": orphan_keys(tables, summaries),
    }


def temporal_completeness(tables: Tables) -> DataFrame:
    """Count the nulls in each date and timestamp column, including columns with no nulls."""
    return tables.stack(
        lambda entity, df: profiling.missing_counts(df, entity.temporal)
    )


def reversed_periods(tables: Tables) -> DataFrame:
    """Find subscriptions that end before they start and tickets closed before they were submitted."""

    def find_violations(entity: Entity, df: DataFrame) -> DataFrame:
        start, end = (col(name).cast("timestamp_ntz") for name in entity.period)
        return audits.temporal_order_violations(df, *entity.period).select(
            col(entity.key).alias("record_id"),
            "account_id",
            *alias_columns(started_at=start, ended_at=end),
        )

    return tables.stack(
        find_violations, [entity for entity in ENTITIES if entity.period]
    )


def zero_usage_breakdown(usage: DataFrame) -> DataFrame:
    """Return one row with the record count for each zero-usage condition."""
    is_zero_count = col("usage_count") == 0
    is_zero_duration = col("usage_duration_secs") == 0
    conditions = {
        "zero_usage_count": is_zero_count,
        "zero_duration": is_zero_duration,
        "zero_count_and_duration": is_zero_count & is_zero_duration,
        "zero_count_with_errors": is_zero_count & (col("error_count") > 0),
        "all_zero_usage": is_zero_count & is_zero_duration & (col("error_count") == 0),
    }
    return audits.count_where(usage, conditions).drop("row_count")


def count_zero_value_records(tables: Tables) -> DataFrame:
    """Return one row with the counts of zero-rating, zero-revenue and zero-usage records."""
    revenue_conditions = {
        "zero_mrr": col("mrr_amount") == 0,
        "zero_arr": col("arr_amount") == 0,
        "zero_revenue": is_zero_revenue(),
    }
    counts_df = (
        audits.count_where(
            tables.tickets, {"zero_score": col("satisfaction_score") == NOT_RATED}
        )
        .unionByName(
            audits.count_where(tables.subscriptions, revenue_conditions),
            allowMissingColumns=True,
        )
        .unionByName(zero_usage_breakdown(tables.usage), allowMissingColumns=True)
        .drop("row_count")
    )
    return counts_df.agg(*[F.max(name).alias(name) for name in counts_df.columns])


def closure_by_score(tickets: DataFrame) -> DataFrame:
    """Report the ticket count, closure rate, analytical score and out-of-range flag per satisfaction score."""
    aggregations = alias_columns(
        ticket_count=row_count(),
        share_closed=divide_or_null(count("closed_at"), row_count()),
        analytical_score=F.max(rated_score()),
        out_of_range=coalesce(_is_rating_out_of_range(), lit(False)),
    )
    return tickets.groupBy("satisfaction_score").agg(*aggregations)


def find_unrated_tickets(tickets: DataFrame) -> DataFrame:
    """Return unrated tickets (score 0), with timestamps that show whether they are still open."""
    unrated_df = tickets.filter(col("satisfaction_score") == NOT_RATED)
    return unrated_df.select("ticket_id", "submitted_at", "closed_at", "priority")


def find_out_of_range_ratings(tickets: DataFrame) -> DataFrame:
    """Return the ID and score of each ticket scored outside the rating scale."""
    out_of_range_df = audits.range_violations(
        tickets, "satisfaction_score", *RATING_SCALE
    )
    return out_of_range_df.select("ticket_id", "satisfaction_score")


def arr_agreement(subscriptions: DataFrame) -> DataFrame:
    """Compare ARR with 12 * MRR and return one row with the match, mismatch and unknown counts and the match rate."""
    matching_count = count_if(arr_matches())
    known_count = count(arr_matches())
    return subscriptions.agg(
        *alias_columns(
            matching_count=matching_count,
            mismatching_count=known_count - matching_count,
            unknown_count=row_count() - known_count,
            match_rate=divide_or_null(matching_count, known_count),
        )
    )


def arr_mismatches(
    subscriptions: DataFrame, agreement_df: DataFrame | None = None
) -> DataFrame:
    """Return subscriptions with mismatched ARR, each with the overall match rate from :func:`arr_agreement`."""
    agreement_df = (
        arr_agreement(subscriptions) if agreement_df is None else agreement_df
    )
    return subscriptions.filter(~arr_matches()).select(
        "subscription_id",
        "billing_frequency",
        "mrr_amount",
        "arr_amount",
        *alias_columns(
            expected_arr=expected_arr(),
            match_rate=agreement_df.select("match_rate").scalar(),
        ),
    )


def find_zero_revenue_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return zero-revenue subscriptions with the plan, status and billing columns that may explain them."""
    detail_columns = [
        "plan_tier",
        "is_trial",
        "churn_flag",
        "billing_frequency",
        "mrr_amount",
        "arr_amount",
    ]
    return subscriptions.filter(is_zero_revenue()).select(
        *SUBSCRIPTIONS.identifiers, *detail_columns
    )


def zero_usage_rows(usage: DataFrame) -> DataFrame:
    """Return the records with a zero usage count or zero duration."""
    return usage.filter(is_zero_usage())

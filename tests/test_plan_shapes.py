"""Tests for the physical plan properties that let jobs scale to very large tables."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import raise_error

from holdfast.catalog import discover_jobs
from holdfast.domain import layers, marts, summaries
from holdfast.plans.integration import store_customer_base
from holdfast.reports import profiles, quality, usage
from holdfast.schema import ENTITIES, FEATURE_USAGE
from holdfast.sources.tables import Tables, read_raw_tables, read_tables
from tests.comparison import assert_same_rows, rows

# Methods above this bytecode size are interpreted by the JVM and never JIT-compiled.
JIT_LIMIT = 8_000


def get_query_plan(df, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_nodes(plan: str, node: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "convert", [layers.typed_table, layers.clean_table, layers.repaired_table]
)
@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_conversion_is_single_codegen_stage_without_shuffle_or_python(
    spark, small, convert, entity
):
    converted_df = convert(entity, read_raw_tables(spark, small)[entity])
    assert not re.search("Exchange|Python|Arrow", get_query_plan(converted_df))
    (method_size,) = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(converted_df, "codegen")
    )
    assert int(method_size) < JIT_LIMIT


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small):
    pushed_filters = (
        "PushedFilters: [Or(EqualTo(usage_count,0),EqualTo(usage_duration_secs,0))]"
    )
    assert pushed_filters in get_query_plan(
        discover_jobs()["zero_usage_records"](spark, small)
    )
    read_schema = (
        "ReadSchema: struct<feature_name:string,usage_count:int,error_count:int>"
    )
    assert read_schema in get_query_plan(
        discover_jobs()["feature_error_rates"](spark, small)
    )


@pytest.mark.parametrize(
    "job", ["feature_adoption", "usage_summary", "usage_by_subscription"]
)
def test_usage_summary_uses_one_scan_and_two_shuffles_with_partial_aggregation(
    spark, small, job
):
    plan = get_query_plan(discover_jobs()[job](spark, small))
    assert [
        count_nodes(plan, node)
        for node in ("Scan parquet", "Exchange", "HashAggregate")
    ] == [1, 2, 4]


def test_usage_summaries_are_lazily_evaluated(spark, small):
    tables = read_tables(spark, small)
    failing_df = tables.usage.withColumn(
        "feature_name", raise_error("usage_id").cast("string")
    )
    for summarise in (
        summaries.usage_summary,
        summaries.feature_adoption,
        summaries.usage_by_subscription,
    ):
        assert "unique_features_used" in summarise(failing_df).columns
    assert (
        "unique_features_used"
        in summaries.usage_by_account(failing_df, tables.subscriptions).columns
    )


def test_quality_report_scans_each_table_once_plus_key_scans(spark, small):
    assert (
        count_nodes(
            get_query_plan(quality.run_quality_checks(read_tables(spark, small))),
            "Scan parquet",
        )
        == 5 + 2 * 4
    )


def test_customer_base_reads_usage_table_once(spark, small, store):
    tables = read_tables(spark, small)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = tables.usage.mapInArrow(count_rows, tables.usage.schema)
    store_customer_base(
        store,
        Tables(
            lambda entity: (
                instrumented_df if entity is FEATURE_USAGE else tables[entity]
            )
        ),
    )
    assert rows_read.value == tables.usage.count()


def test_subscription_mart_scans_usage_once_when_ids_may_be_duplicated(spark, small):
    mart_df = marts.subscription_mart(Tables(read_tables(spark, small).__getitem__))
    assert get_query_plan(mart_df).count("feature_usage.parquet") == 1


@pytest.mark.parametrize(
    "report",
    [
        profiles.entity_summary_profile,
        lambda tables, adoption_df: usage.usage_by_plan(
            tables.usage, tables.subscriptions, adoption_df
        ),
    ],
    ids=["entity_summary_profile", "usage_by_plan"],
)
def test_report_reuses_stored_adoption_summary(spark, small, store, report):
    tables = read_tables(spark, small)
    report_df = report(
        tables, store.replace("adoption", summaries.feature_adoption(tables.usage))
    )
    assert_same_rows(report_df, rows(report(tables, None)))

    failing_df = tables.usage.withColumn(
        "feature_name", raise_error("usage_id").cast("string")
    )
    tables_with_failing_usage = Tables(
        lambda entity: failing_df if entity is FEATURE_USAGE else tables[entity]
    )
    assert_same_rows(
        report(tables_with_failing_usage, store.read("adoption")), rows(report_df)
    )


@pytest.mark.parametrize(
    ("job", "unused"),
    [
        ("plan_cross_domain", "churn_events"),
        ("chi_square_tests", "feature_usage"),
        ("subscription_model_matrix", "accounts"),
    ],
)
def test_job_does_not_scan_unused_tables(spark, small, job, unused):
    plan = get_query_plan(discover_jobs()[job](spark, small))
    assert "support_tickets.parquet" in plan and f"{unused}.parquet" not in plan


def test_account_mart_joins_do_not_reshuffle_summaries_or_broadcast(spark, small):
    plan = get_query_plan(discover_jobs()["account_model_matrix"](spark, small))
    shuffle_keys = re.findall(r"Arguments: hashpartitioning\((\w+)", plan)
    # Counting distinct features adds one shuffle by subscription and feature, and one by account and feature.
    assert sorted(shuffle_keys) == ["account_id"] * (5 + 1) + ["subscription_id"] * (
        2 + 1
    )
    assert not re.search("Broadcast|SinglePartition", plan)


@pytest.mark.parametrize(
    "job",
    ["usage_with_parent", "account_subscription_base", "subscription_model_matrix"],
)
def test_joins_on_skew_prone_keys_are_salted(spark, small, as_at_scale, job):
    plan = get_query_plan(discover_jobs()[job](spark, small))
    assert re.search(r"hashpartitioning\(\w+_id#\d+, _salt#", plan)
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)

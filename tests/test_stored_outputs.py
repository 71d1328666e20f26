"""Tests for persisted job outputs and for rerunning or resuming jobs."""

from __future__ import annotations

import shutil
from pathlib import Path
from urllib.parse import urlparse

import pytest

from holdfast.operators.audits import GrainError
from holdfast.plans import (
    audits,
    cleaning,
    features,
    ingestion,
    integration,
    integration_sql,
    study,
)
from holdfast.plans.stages import run_stages
from holdfast.schema import ACCOUNTS, ENTITIES
from holdfast.sources.csv import HeaderMismatchError, write_csv
from holdfast.sources.tables import read_raw_tables, read_tables
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql, values
from tests.sample_data import write_file, write_tables

ASSESSMENT_OUTPUTS = (
    "domains",
    "closure_by_score",
    "arr_mismatches",
    "reversed_periods",
    "zero_usage_by_feature",
    "entity_profiles",
)


class JobInterruptedError(Exception):
    """Raised to simulate a job being interrupted mid-run."""


def interrupt(*_):
    raise JobInterruptedError


@pytest.fixture
def delivery(spark, awkward, tmp_path) -> Path:
    for entity in ENTITIES:
        write_csv(
            read_raw_tables(spark, awkward)[entity],
            f"{tmp_path}/delivery/{entity.name}.csv",
        )
    return tmp_path / "delivery"


def test_csv_import_preserves_all_values(spark, awkward, delivery, output):
    ingestion.import_csv_delivery(spark, str(delivery), output)
    source_tables = read_raw_tables(spark, awkward)
    imported_tables = read_raw_tables(spark, output)
    for entity in ENTITIES:
        assert_same_rows(imported_tables[entity], source_tables[entity].fillna(""))


def test_header_mismatch_aborts_import_before_any_table_is_replaced(
    spark, store, output, tmp_path
):
    for entity in ENTITIES:
        columns = (
            list(entity.columns)[::-1] if entity is ENTITIES[-1] else entity.columns
        )
        (tmp_path / f"{entity.name}.csv").write_text(",".join(columns) + "\n")
    with pytest.raises(HeaderMismatchError, match="churn_events"):
        ingestion.import_csv_delivery(spark, str(tmp_path), output)
    assert not any(store.current(entity.raw_name) for entity in ENTITIES)


def test_typed_layer_refresh_does_not_duplicate_rows(spark, awkward, store, output):
    ingestion.typed_accounts(spark, awkward, output)
    for row in ingestion.typed_layer_refresh(spark, awkward, output).collect():
        assert (
            row.raw_rows
            == row.typed_rows
            == row.blank_cells + row.rejected_cells + row.filled_cells
        )
    assert store.current("typed/accounts").number == 2
    assert store.read("typed/accounts").schema == ACCOUNTS.typed_schema
    assert set(values(store.read("reports/typing/raw_census"), "data_type")) == {
        "string"
    }
    assert "timestamp_ntz" in values(
        store.read("reports/typing/typed_census"), "data_type"
    )


def test_load_with_missing_rows_fails_and_preserves_previous_table(
    spark, awkward, store, output, monkeypatch
):
    typed_table = ingestion.typed_table
    previous_df = ingestion.typed_accounts(spark, awkward, output)
    monkeypatch.setattr(
        ingestion,
        "typed_table",
        lambda entity, raw_df: typed_table(entity, raw_df).distinct(),
    )
    with pytest.raises(ingestion.LoadVerificationError):
        ingestion.typed_accounts(spark, awkward, output)
    assert_same_rows(store.read("typed/accounts"), previous_df)


def test_schema_inference_on_typed_exports_detects_numbers_but_not_dates(spark, small):
    column_profiles = (
        ingestion.typed_export_census(spark, small)
        .filter("table_name = 'subscriptions'")
        .collect()
    )
    inferred_types = {row.column_name: row.data_type for row in column_profiles}
    expected = {
        "seats": "bigint",
        "mrr_amount": "double",
        "is_trial": "bigint",
        "start_date": "string",
    }
    assert expected.items() <= inferred_types.items()
    assert {(row.row_count,) for row in column_profiles} == set(
        run_sql(small, "SELECT count(*) FROM raw_subscriptions")[1]
    )


def test_clean_exports_are_readable_as_source_tables(spark, awkward, store, output):
    cleaning.clean_layer_export(spark, awkward, output)
    exported_tables = read_tables(spark, f"{output}/exports/clean")
    assert_same_rows(
        exported_tables.churn_events, cleaning.clean_churn_events(spark, awkward)
    )
    assert_same_rows(
        exported_tables.subscriptions, cleaning.clean_subscriptions(spark, awkward)
    )
    for report in (
        "missing_before",
        "missing_after",
        "unreadable_dates",
        "reversed_periods",
    ):
        assert store.read(f"reports/cleaning/{report}").count() > 0


def test_date_repair_preserves_non_temporal_columns(spark, awkward, store, output):
    cleaning.serial_date_repair(spark, awkward, output)
    for entity in ENTITIES:
        repaired_df = store.read(f"exports/repaired/{entity.name}")
        raw_df = read_raw_tables(spark, awkward)[entity]
        assert_same_rows(
            repaired_df.drop(*entity.temporal).fillna(""),
            raw_df.drop(*entity.temporal).fillna(""),
        )


def test_customer_base_creates_views_previews_key_reports_and_exports(
    spark, awkward, store, output
):
    base_df = integration.customer_base_from_raw(spark, awkward, output)
    assert spark.table("account_subscription_base").count() == base_df.count()
    for view in (
        "account_subscription_base",
        "usage_summary",
        "support_summary",
        "churn_summary",
    ):
        preview_df = store.read(f"reports/previews/{view}")
        assert (preview_df.count(), preview_df.columns) == (
            10,
            spark.table(view).columns,
        )
    assert store.read("reports/previews/customer_base").count() == 20
    for report in ("missing_keys", "repeated_keys", "orphan_keys"):
        assert store.read(f"reports/keys/{report}").count() > 0
    for entity in ENTITIES:
        assert_same_rows(
            store.read(f"exports/typed/{entity.name}"),
            store.read(f"typed/{entity.name}"),
        )


def test_feature_export_contains_mart_segment_label_and_feature_columns(
    spark, awkward, store, output
):
    features_df = features.account_feature_table(spark, awkward, output)
    exported_df = store.read("exports/account_features")
    assert len(exported_df.columns) == 43 + 4 + 1 + 29
    assert_same_rows(exported_df.select(features_df.columns), features_df)
    for part_file in Path(
        urlparse(store.location("exports/account_features")).path
    ).glob("*.csv"):
        assert part_file.read_text().splitlines()[0] == ",".join(exported_df.columns)
    assert (
        sum(values(store.read("reports/account_features/labels"), "row_percent")) == 100
    )


def test_mart_with_duplicate_account_is_not_stored_or_exported(
    spark, store, output, tmp_path
):
    source = write_tables(
        tmp_path / "source", {"accounts": [{"account_id": "A-1"}] * 2}
    )
    with pytest.raises(GrainError):
        integration.account_mart(spark, source, output)
    assert (
        store.current("marts/account_mart") is None
        and store.current("exports/account_mart") is None
    )


def test_audit_detail_rows_match_summary_counts(spark, awkward, store, output):
    score_rows = audits.satisfaction_score_audit(spark, awkward, output).collect()
    unrated_count = sum(
        row.ticket_count for row in score_rows if row.satisfaction_score == 0
    )
    out_of_range_count = sum(row.ticket_count for row in score_rows if row.out_of_range)
    assert store.read("reports/satisfaction/unrated_tickets").count() == unrated_count
    assert (
        store.read("reports/satisfaction/off_scale_tickets").count()
        == out_of_range_count
        > unrated_count
    )
    mismatch_count = audits.arr_consistency(spark, awkward, output).count()
    assert (
        store.read("reports/revenue/arr_agreement").first().mismatching_count
        == mismatch_count
    )


def test_stages_resume_after_interruption_and_rerun_when_fingerprint_changes(store):
    executed_stages = []
    stages = {name: lambda name=name: executed_stages.append(name) for name in "abc"}
    with pytest.raises(JobInterruptedError):
        run_stages(store, "job", "monday", {**stages, "b": interrupt})
    for fingerprint in ("monday", "monday", "tuesday"):
        run_stages(store, "job", fingerprint, stages)
    assert "".join(executed_stages) == "a" + "bc" + "abc"


def test_restarted_mart_job_reuses_completed_stages_until_source_changes(
    spark, awkward, store, output, tmp_path, monkeypatch
):
    source = str(shutil.copytree(awkward, tmp_path / "source"))
    with monkeypatch.context() as patch, pytest.raises(JobInterruptedError):
        patch.setattr(cleaning, "clean_tables", interrupt)
        integration.account_mart_from_raw(spark, source, output)

    mart_df = integration.account_mart_from_raw(spark, source, output)
    assert_matches_sql(mart_df, source, integration_sql.ACCOUNT_MART_FROM_RAW_SQL)
    assert store.current("exports/typed/accounts").number == 1
    assert not store.read("reports/account_mart/grain").first().is_one_row_per_key

    write_file(source, "raw_accounts", [{"account_id": "late"}], part=1)
    assert (
        integration.account_mart_from_raw(spark, source, output).count()
        == mart_df.count() + 1
    )


def test_rerun_rebuilds_mart_overwritten_by_another_job(spark, small, store, output):
    integration.account_mart_from_raw(spark, small, output)
    integration.account_mart(spark, small, output)
    rerun_df = integration.account_mart_from_raw(spark, small, output)
    assert_matches_sql(rerun_df, small, integration_sql.ACCOUNT_MART_FROM_RAW_SQL)
    assert store.current("exports/clean/accounts").number == 1


def test_assessment_failed_records_match_reported_counts(spark, medium, store, output):
    counts_df = (
        audits.delivery_quality_assessment(spark, medium, output)
        .groupBy("table_name", "check_name")
        .count()
    )
    shared_checks_filter = "check_name in ('missing_key', 'orphan', 'reversed_dates', 'arr_mismatch', 'score_out_of_range')"
    report_df = (
        store.read("reports/assessment/checks")
        .filter("failed_rows > 0")
        .drop("checked_rows")
    )
    assert_same_rows(
        counts_df.filter(shared_checks_filter), report_df.filter(shared_checks_filter)
    )
    assert all(
        store.read(f"reports/assessment/{report}").count() > 0
        for report in ASSESSMENT_OUTPUTS
    )


def test_study_resumes_after_interruption(spark, small, store, output, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(JobInterruptedError):
        patch.setattr(study.Study, "features", interrupt)
        study.churn_study_end_to_end(spark, small, output)
    integration.account_mart(spark, small, output)
    metric_rows = study.churn_study_end_to_end(spark, small, output).collect()
    metrics = {(row.stage, row.subject, row.measure): row.value for row in metric_rows}

    assert len(metrics) == len(metric_rows) and {
        row.stage for row in metric_rows
    } == set(study.STAGES)
    # Another job overwrote the mart between runs, so the study reran from the marts stage.
    assert [
        store.current(f"reports/study/{stage}").number for stage in study.STAGES
    ] == [1, 1, 1, 2, 2, 1, 1, 1]
    for entity in ENTITIES:
        raw_count = read_raw_tables(spark, small)[entity].count()
        assert (
            metrics["typing", entity.raw_name, "rows"]
            == metrics["cleaning", entity.name, "rows"]
            == raw_count
        )
    assert (
        store.read("models/account_churn_forest").count()
        == metrics["marts", "accounts", "row_count"]
    )
    assert (
        metrics["marts", "subscriptions", "row_count"]
        > metrics["marts", "subscriptions", "distinct_keys"]
    )
    total_mrr = sum(
        filter(None, values(cleaning.clean_subscriptions(spark, small), "mrr_amount"))
    )
    assert metrics["reports", "all/all", "total_mrr"] == float(total_mrr)
    assert sum(values(store.read("marts/subscription_mart"), "mrr_amount")) == total_mrr
    subscription_ids = values(
        store.read("models/subscription_churn_forest")
        .select("subscription_id", "data_split")
        .distinct()
    )
    assert len(subscription_ids) == len(set(subscription_ids))
    assert all(
        store.current(f"reports/assessment/{report}") for report in ASSESSMENT_OUTPUTS
    )
    assert sum(row.value for row in metric_rows if row.stage == "features") == 63
    assert sum(row.stage == "tests" for row in metric_rows) == 27
    assert sum(row.measure == "roc_auc" for row in metric_rows) == 11

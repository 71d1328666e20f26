"""Tests that incremental jobs match batch results regardless of how rows arrive or where a run is interrupted."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.domain import summaries
from holdfast.sources.csv import write_csv
from holdfast.sources.keyed import KeyedTable
from holdfast.sources.store import Store
from holdfast.sources.tables import read_tables
from holdfast.streaming import usage, usage_sql
from holdfast.streaming.history import AccountHistory, merge_account_history
from holdfast.streaming.runner import SourceChangedError
from tests.comparison import assert_matches_sql, assert_same_rows, rows
from tests.sample_data import make_edge_case_tables, write_file, write_tables

TABLES = make_edge_case_tables()
STREAMS = {
    "stream_clean_feature_usage": "raw_feature_usage",
    "stream_usage_summary": "feature_usage",
    "stream_usage_quality_monitor": "feature_usage",
}


@pytest.fixture
def source(tmp_path) -> str:
    write_file(tmp_path / "source", "subscriptions", TABLES["subscriptions"])
    return str(tmp_path / "source")


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_result_after_each_new_file(spark, source, output, job):
    events = TABLES[STREAMS[job]]
    duplicates = events[:50]
    for part, batch in enumerate([events[1::2], events[::2] + duplicates]):
        write_file(source, STREAMS[job], batch, part)
        assert_matches_sql(
            getattr(usage, job)(spark, source, output),
            source,
            getattr(usage_sql, f"{job.upper()}_SQL"),
        )
    assert_matches_sql(
        getattr(usage, job)(spark, source, output),
        source,
        getattr(usage_sql, f"{job.upper()}_SQL"),
    )


@pytest.mark.parametrize("form", ["csv", "stored", "exported"])
@pytest.mark.parametrize("job", STREAMS)
def test_stream_reads_all_source_formats(spark, small, tmp_path, job, form):
    source_store = Store(spark, str(tmp_path))
    writers = {
        "csv": lambda name, df: write_csv(
            df, f"{tmp_path}/exports/{name}.csv", lineSep="\r\n"
        ),
        "stored": lambda name, df: source_store.replace(f"exports/{name}", df),
        "exported": source_store.export,
    }
    for name in (STREAMS[job], "subscriptions"):
        writers[form](
            name, spark.read.parquet(f"{small}/{name}.parquet").repartition(2)
        )
    result_df = getattr(usage, job)(spark, f"{tmp_path}/exports")
    assert_matches_sql(result_df, small, getattr(usage_sql, f"{job.upper()}_SQL"))


@pytest.mark.parametrize("job", STREAMS)
def test_stream_raises_when_source_table_is_missing(spark, source, job):
    with pytest.raises(FileNotFoundError, match=STREAMS[job]):
        getattr(usage, job)(spark, source)


def test_stream_raises_when_source_table_is_replaced(spark, small, source, output):
    usage_df = read_tables(spark, small).usage
    source_store = Store(spark, source)
    source_store.replace("feature_usage", usage_df)
    usage.stream_usage_summary(spark, source, output)
    source_store.replace("feature_usage", usage_df)
    with pytest.raises(SourceChangedError, match="v000002"):
        usage.stream_usage_summary(spark, source, output)


def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, source, output, monkeypatch
):
    write_file(source, "feature_usage", TABLES["feature_usage"])
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, changes):
        original_upsert(table, changes)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        usage.stream_usage_summary(spark, source, output)
    assert_matches_sql(
        usage.stream_usage_summary(spark, source, output),
        source,
        usage_sql.STREAM_USAGE_SUMMARY_SQL,
    )


def test_incremental_merge_matches_full_rebuild_and_skips_duplicate_deliveries(
    spark, awkward, store, output, tmp_path
):
    for part in (0, 1, 2, 1):
        delivery = {
            name: TABLES[name][part::3] for name in ("support_tickets", "churn_events")
        }
        merged_df = merge_account_history(
            spark, write_tables(tmp_path / f"delivery{part}", delivery), output
        )

    full_tables = read_tables(spark, awkward)
    support_df = summaries.support_summary(full_tables.tickets)
    churn_df = summaries.churn_summary(full_tables.churn_events)
    assert_same_rows(
        merged_df,
        support_df.join(churn_df, "account_id", "full").dropna(subset="account_id"),
    )
    assert len(AccountHistory(store).deliveries) == 3


def test_interrupted_merge_preserves_previous_summary_and_can_be_retried(
    spark, awkward, store, monkeypatch
):
    history = AccountHistory(store)
    tables = read_tables(spark, awkward)
    history.merge("first", tables.tickets, tables.churn_events)
    previous_rows = rows(history.read())

    def fail_publish(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Store, "_publish", fail_publish)
        history.merge("second", tables.tickets, tables.churn_events)
    assert_same_rows(history.read(), previous_rows)

    assert history.merge("second", tables.tickets, tables.churn_events)
    expected = [
        (account_id, ticket_count and 2 * ticket_count)
        for account_id, ticket_count, *_ in previous_rows
    ]
    assert_same_rows(history.read().select("account_id", "ticket_count"), expected)

"""Streaming jobs that clean, summarise and audit the usage log.

Records can arrive months late and must still be counted, so no watermark is set to expire state. By
default a job processes the new files and stops. With an ``interval`` it keeps running.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from holdfast.domain.layers import clean_table
from holdfast.domain.rules import is_zero_usage
from holdfast.domain.summaries import usage_volume_measures
from holdfast.functions.aggregates import alias_columns, total
from holdfast.operators.audits import is_missing_key
from holdfast.schema import FEATURE_USAGE
from holdfast.sources.store import Store
from holdfast.sources.tables import read_tables
from holdfast.streaming.runner import append_stream, read_stream, upsert_stream


def _preaggregate_duplicates(rows: DataFrame) -> DataFrame:
    """Aggregate duplicate rows within each Arrow batch, storing their count in ``copies``.

    Streaming joins and deduplication have no map-side combine, so without this every row of a
    hot key would be shuffled to the same task.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select(batch.column_names).append_column(
                "copies", counts["count_all"]
            ).to_batches()

    return rows.mapInArrow(
        aggregate_batches, rows.withColumn("copies", lit(None).cast("long")).schema
    )


def _deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct row in the stream, flagged with ``is_first``."""
    return (
        _preaggregate_duplicates(rows)
        .drop("copies")
        .dropDuplicates()
        .withColumn("is_first", lit(True))
    )


def running_usage_summary(usage: DataFrame) -> DataFrame:
    """Compute the per-subscription usage summary as a streaming aggregation.

    Streaming does not support exact distinct counts, so each feature's first occurrence is counted instead.
    """
    distinct_features = _deduplicate_stream(
        usage.select("subscription_id", "feature_name").dropna(subset="feature_name")
    )
    counts = alias_columns(
        usage_event_count=count_if(isnull("is_first")),
        unique_features_used=count("is_first"),
    )
    events = usage.unionByName(distinct_features, allowMissingColumns=True)
    return events.groupBy("subscription_id").agg(
        *counts, *alias_columns(**usage_volume_measures())
    )


def running_usage_quality(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count total, missing-ID, orphaned, zero-usage and duplicate records per usage date."""
    record_flags = usage.select(
        "usage_date",
        *alias_columns(
            is_record=lit(True),
            lacks_id=is_missing_key("usage_id"),
            is_empty=is_zero_usage(),
        ),
    )
    subscription_counts = _preaggregate_duplicates(
        usage.select("usage_date", "subscription_id")
    )
    orphans = subscription_counts.join(
        subscriptions.select("subscription_id"), "subscription_id", "left_anti"
    )
    events = record_flags.unionByName(
        orphans.select("usage_date", "copies"), allowMissingColumns=True
    ).unionByName(
        _deduplicate_stream(usage).select("usage_date", "is_first"),
        allowMissingColumns=True,
    )
    counts = alias_columns(
        record_count=count("is_record"),
        missing_id_rows=count_if("lacks_id"),
        orphan_rows=total("copies"),
        zero_usage_rows=count_if("is_empty"),
        repeated_rows=count("is_record") - count("is_first"),
    )
    return events.groupBy("usage_date").agg(*counts)


def stream_clean_feature_usage(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally clean raw usage records and append them to the table ``streams/clean_feature_usage``."""
    store = Store(spark, output)
    table_name = "streams/clean_feature_usage"
    raw_usage = read_stream(store, table_name, source, FEATURE_USAGE, raw=True)
    return append_stream(
        store, table_name, clean_table(FEATURE_USAGE, raw_usage), interval
    )


def stream_usage_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the per-subscription usage summary into the table ``streams/usage_summary``."""
    store = Store(spark, output)
    table_name = "streams/usage_summary"
    return upsert_stream(
        store,
        table_name,
        running_usage_summary(read_stream(store, table_name, source, FEATURE_USAGE)),
        interval,
    )


def stream_usage_quality_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert daily data quality counts for usage records into the table ``streams/usage_quality``."""
    store = Store(spark, output)
    table_name = "streams/usage_quality"
    usage = read_stream(store, table_name, source, FEATURE_USAGE)
    return upsert_stream(
        store,
        table_name,
        running_usage_quality(usage, read_tables(spark, source).subscriptions),
        interval,
    )

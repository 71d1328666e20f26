"""Read tables as file streams and write streaming queries to a store.

Checkpoints and state are kept under the store's root, so a job restarted with the same output
resumes where it stopped, without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdfast.schema import Entity
from holdfast.sources.keyed import KeyedTable
from holdfast.sources.store import Store
from holdfast.sources.tables import locate_table, read_table

BYTES_PER_BATCH = 256 * 2**30

_STATE_STORE = "spark.sql.streaming.stateStore"
# Use RocksDB because state outgrows the heap. Tracking its row count would double the reads.
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


class SourceChangedError(RuntimeError):
    """Raised when a stream is restarted with a source path that does not match its checkpoint."""


def read_stream(
    store: Store, stream_name: str, source: str, entity: Entity, raw: bool = False
) -> DataFrame:
    """Stream a table from ``source`` as input to the table ``stream_name``. Supports all batch input formats.

    Raises:
        FileNotFoundError: if ``source`` has no such table.
        SourceChangedError: if the table was moved or replaced, since every row would be reprocessed.
    """
    spark = store.spark
    marker = f"progress/sources/{stream_name}"
    path = locate_table(spark, source, entity.raw_name if raw else entity.name).path
    previous = store.current(marker)
    if previous is None:
        store.note(marker, path=path)
    elif previous.manifest["path"] != path:
        raise SourceChangedError(
            f"{stream_name} follows {previous.manifest['path']}; give it a new output to read {path}"
        )
    return read_table(
        spark,
        source,
        entity,
        raw,
        spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH),
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query retains the settings it starts with."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run_streaming_query(
    store: Store, name: str, writer: DataStreamWriter, interval: str | None
) -> None:
    writer = writer.option("checkpointLocation", store.folder.path(f"progress/{name}"))
    with _use_state_store_defaults(store.spark):
        query = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    store: Store, name: str, df: DataFrame, interval: str | None = None
) -> DataFrame:
    """Append each row exactly once to the Parquet directory ``name``, and return that table.

    The query processes the available data and stops, unless given a trigger ``interval`` such as ``"1 minute"``.
    """
    path = store.folder.path(name)
    _run_streaming_query(
        store, name, df.writeStream.format("parquet").option("path", path), interval
    )
    return store.spark.read.schema(df.schema).parquet(path)


def upsert_stream(
    store: Store, name: str, agg_df: DataFrame, interval: str | None = None
) -> DataFrame:
    """Upsert a streaming aggregate, keyed by its first column, into the table ``name`` and return that table.

    Each micro-batch writes the latest totals for its updated keys, so replaying a batch is idempotent.
    See :func:`append_stream` for ``interval``.
    """
    table = KeyedTable(store, name, agg_df.columns[0], agg_df.schema)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    _run_streaming_query(store, name, writer, interval)
    return table.read()

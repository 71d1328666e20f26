"""A merge-on-read table that supports upserts."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from holdfast.operators.ranking import top_rows_per_group
from holdfast.operators.reshape import create_empty_df, union_all
from holdfast.sources.store import Store


class KeyedTable:
    """A table with one row per ``key``, where null is a valid key value.

    An upsert writes only the changed rows, as a delta version that is merged with older versions on read.
    After ``max_overlays`` deltas, the next upsert compacts the table into a full snapshot to keep reads cheap.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        key: str,
        schema: StructType,
        max_overlays: int = 16,
    ):
        self._store = store
        self._name = name
        self._key = key
        self._schema = schema
        self._max_overlays = max_overlays

    @property
    def notes(self) -> Mapping[str, Any]:
        """The manifest metadata committed by the latest upsert."""
        current_version = self._store.current(self._name)
        return current_version.manifest if current_version else {}

    def read(self) -> DataFrame:
        version_dfs = self._layers()
        return (
            self._flatten(version_dfs)
            if version_dfs
            else create_empty_df(self._store.spark, self._schema)
        )

    def upsert(self, updates_df: DataFrame, **metadata: Any) -> None:
        """Insert or replace one row per key, committing the rows and ``metadata`` atomically."""
        version_dfs = self._layers()
        if 0 < len(version_dfs) <= self._max_overlays:
            self._store.replace(self._name, updates_df, changes_only=True, **metadata)
        else:
            self._store.replace(
                self._name, self._flatten([updates_df, *version_dfs]), **metadata
            )

    def _layers(self) -> list[DataFrame]:
        reader = self._store.spark.read.schema(self._schema)
        return [
            reader.parquet(version.path)
            for version in self._store.live_versions(self._name)
        ]

    def _flatten(self, dfs_newest_first: list[DataFrame]) -> DataFrame:
        if len(dfs_newest_first) == 1:
            return dfs_newest_first[0]
        combined_df = union_all(
            df.withColumn("_age", lit(age)) for age, df in enumerate(dfs_newest_first)
        )
        return top_rows_per_group(combined_df, [self._key], ["_age"], 1, "_rank").drop(
            "_age", "_rank"
        )

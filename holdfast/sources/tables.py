"""Locate and load the five entity tables of a data layer."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from holdfast.operators.reshape import union_labelled
from holdfast.runtime import map_concurrently, map_values_concurrently
from holdfast.schema import (
    ACCOUNTS,
    CHURN_EVENTS,
    ENTITIES,
    FEATURE_USAGE,
    SUBSCRIPTIONS,
    SUPPORT_TICKETS,
    Entity,
)
from holdfast.sources.csv import Reader, configure_csv_reader, cast_text_column
from holdfast.sources.store import Store


class Tables:
    """The five entity tables, each loaded lazily on first access.

    Args:
        load_table: returns the DataFrame for an entity.
        raw: whether these are all-string tables, whose names are prefixed with ``raw_`` in reports.
        unique_parents: whether account and subscription IDs are known to be present and unique.
            This is an optimisation hint that never affects results. It lets joins on those IDs
            skip skew handling.
    """

    def __init__(
        self,
        load_table: Callable[[Entity], DataFrame],
        *,
        raw: bool = False,
        unique_parents: bool = False,
    ):
        self._open_table = cache(load_table)
        self.raw = raw
        self.unique_parents = unique_parents

    def __getitem__(self, entity: Entity) -> DataFrame:
        return self._open_table(entity)

    def name_of(self, entity: Entity) -> str:
        return entity.raw_name if self.raw else entity.name

    def derive(
        self, transforms: Mapping[Entity, Callable[[DataFrame], DataFrame]]
    ) -> list[DataFrame]:
        """Apply each transform to its entity's table.

        Transforms run concurrently because threads are mostly blocked on file listing and query planning.
        """
        spark = self[next(iter(transforms))].sparkSession
        return map_concurrently(
            spark, lambda entity: transforms[entity](self[entity]), transforms
        )

    def stack(
        self,
        transform: Callable[[Entity, DataFrame], DataFrame],
        entities: Sequence[Entity] = ENTITIES,
        label: str = "table_name",
    ) -> DataFrame:
        """Union ``transform(entity, table)`` over ``entities``, with the table name in the ``label`` column."""
        results = self.derive(
            {entity: partial(transform, entity) for entity in entities}
        )
        return union_labelled(
            label, dict(zip(map(self.name_of, entities), results, strict=True))
        )

    @property
    def accounts(self) -> DataFrame:
        return self[ACCOUNTS]

    @property
    def subscriptions(self) -> DataFrame:
        return self[SUBSCRIPTIONS]

    @property
    def usage(self) -> DataFrame:
        return self[FEATURE_USAGE]

    @property
    def tickets(self) -> DataFrame:
        return self[SUPPORT_TICKETS]

    @property
    def churn_events(self) -> DataFrame:
        return self[CHURN_EVENTS]


def compute_tables(
    spark: SparkSession, action: Callable[[Entity], DataFrame], *, raw: bool = False
) -> Tables:
    """Run ``action`` concurrently for the five entities and return the results as :class:`Tables`."""
    dfs_by_entity = map_values_concurrently(
        spark, action, {entity: entity for entity in ENTITIES}
    )
    return Tables(dfs_by_entity.__getitem__, raw=raw)


class TableLocation(NamedTuple):
    """A table's path and file format, and whether it is managed by a :class:`Store`."""

    path: str
    file_format: str
    is_stored: bool


def locate_table(spark: SparkSession, source: str, name: str) -> TableLocation:
    """Find ``<name>.parquet``, ``<name>.csv`` or the versioned table ``name``, or raise ``FileNotFoundError``."""
    store = Store(spark, source)
    for file_format in ("parquet", "csv"):
        if store.folder.exists(f"{name}.{file_format}"):
            return TableLocation(
                store.folder.path(f"{name}.{file_format}"), file_format, is_stored=False
            )
    version = store.require(name)
    return TableLocation(version.path, version.manifest["format"], is_stored=True)


def read_table(
    spark: SparkSession,
    source: str,
    entity: Entity,
    raw: bool = False,
    reader: Reader | None = None,
) -> DataFrame:
    """Read an entity's table from the ``source`` directory, as a batch or with the given streaming ``reader``.

    Undeclared columns are ignored. Markers such as ``NULL`` become null only in analysis tables
    supplied as external CSV; raw tables and job exports preserve them as strings.
    """
    name, schema = (
        (entity.raw_name, entity.raw_schema)
        if raw
        else (entity.name, entity.clean_schema)
    )
    path, file_format, is_stored = locate_table(spark, source, name)
    reader, (parent_dir, _, basename) = reader or spark.read, path.rpartition("/")
    # A streaming file source accepts a single file only as a glob pattern.
    load_path = (
        f"{parent_dir}/{{{basename}}}" if isinstance(reader, DataStreamReader) else path
    )
    if file_format == "parquet":
        return reader.schema(schema).parquet(load_path)
    raw_df = configure_csv_reader(reader, spark, path).load(load_path)
    if raw or is_stored:
        return raw_df.select(
            *[col(field.name).try_cast(field.dataType) for field in schema]
        )
    return raw_df.select(
        *[cast_text_column(field.name, field.dataType) for field in schema]
    )


def read_tables(spark: SparkSession, source: str) -> Tables:
    """Read the analysis tables from the ``source`` directory using their declared schemas."""
    return Tables(partial(read_table, spark, source), unique_parents=True)


def read_raw_tables(spark: SparkSession, source: str) -> Tables:
    """Read the all-string ``raw_`` tables from the ``source`` directory."""
    return Tables(partial(read_table, spark, source, raw=True), raw=True)

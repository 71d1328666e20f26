"""Versioned storage for job outputs, with atomic table replacement.

Spark's overwrite mode deletes a table before rewriting it, so a failed write loses the data and
a job cannot read the table it replaces. Instead, each write goes to a new version directory,
``<root>/<table>/v000001``, which is committed by writing its manifest. Nothing is ever
deleted: :meth:`Store.superseded` lists the directories that a retention job may expire.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.runtime import map_concurrently, get_checkpoint_dir
from holdfast.sources.csv import read_csv, write_csv
from holdfast.sources.files import Folder

log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"
_VERSION_NAME = re.compile(r"v(\d+)")


@dataclass(frozen=True)
class Version:
    """A committed version of a table."""

    number: int
    path: str
    manifest: Mapping[str, Any]

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.manifest["schema"])


class Store:
    """Versioned tables under ``root``, which defaults to a new subdirectory of the checkpoint directory.

    Each table supports a single writer and any number of concurrent readers.

    Attributes:
        written: the latest version number that this instance has committed for each table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"
        self.folder = Folder(spark, self.root)
        self.written: dict[str, int] = {}
        self._known_numbers: dict[str, range] = {}

    def replace(
        self,
        name: str,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Replace the Parquet table ``name`` with ``df`` and read it back. ``metadata`` is added to the manifest.

        ``check`` validates the written data before the commit. If it raises, the previous version stays current.
        """
        version_dir = self._next_folder(name)
        df.write.parquet(self.folder.path(version_dir))
        if check:
            check(self.spark.read.parquet(self.folder.path(version_dir)))
        self._publish(
            version_dir, format="parquet", schema=df.schema.jsonValue(), **metadata
        )
        return self.read(name)

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the CSV table ``exports/<name>`` and read it back with the same schema."""
        version_dir = self._next_folder(f"exports/{name}")
        write_csv(df, self.folder.path(version_dir))
        self._publish(version_dir, format="csv", schema=df.schema.jsonValue())
        return self.read(f"exports/{name}")

    def report(self, topic: str, reports: Mapping[str, DataFrame]) -> None:
        """Write each report to the table ``reports/<topic>/<name>``."""
        map_concurrently(
            self.spark,
            lambda name: self.replace(f"reports/{topic}/{name}", reports[name]),
            reports,
        )

    def note(self, name: str, **metadata: Any) -> None:
        """Commit a new metadata-only version of ``name``."""
        self._publish(self._next_folder(name), **metadata)

    def read(self, name: str) -> DataFrame:
        version = self.require(name)
        if version.manifest["format"] == "csv":
            return read_csv(self.spark, version.path, version.schema)
        return self.spark.read.schema(version.schema).parquet(version.path)

    def location(self, name: str) -> str:
        """Return the directory of the table's current version."""
        return self.require(name).path

    def current(self, name: str) -> Version | None:
        return next(self.versions(name), None)

    def require(self, name: str) -> Version:
        """Return the current version, or raise ``FileNotFoundError`` if there is none."""
        version = self.current(name)
        if version is None:
            raise FileNotFoundError(f"no complete table at {self.folder.path(name)}")
        return version

    def versions(self, name: str) -> Iterator[Version]:
        """Yield committed versions, newest first, skipping directories left by interrupted writes."""
        for number in self._numbers(name):
            version_dir = _get_version_path(name, number)
            if self.folder.exists(f"{version_dir}/{_MANIFEST}"):
                manifest = json.loads(
                    self.folder.read_text(f"{version_dir}/{_MANIFEST}")
                )
                yield Version(number, self.folder.path(version_dir), manifest)

    def live_versions(self, name: str) -> list[Version]:
        """Return the latest full snapshot and any later ``changes_only`` deltas, newest first."""
        versions = []
        for version in self.versions(name):
            versions.append(version)
            if not version.manifest.get("changes_only"):
                break
        return versions

    def superseded(self, name: str) -> list[str]:
        """Return the version directories that the table no longer needs."""
        oldest_live = min(
            (version.number for version in self.live_versions(name)), default=0
        )
        numbers = sorted(self._listed_numbers(name), reverse=True)
        return [
            self.folder.path(_get_version_path(name, number))
            for number in numbers
            if number < oldest_live
        ]

    def _listed_numbers(self, name: str) -> list[int]:
        return [
            int(match[1])
            for match in map(_VERSION_NAME.fullmatch, self.folder.entries(name))
            if match
        ]

    def _numbers(self, name: str) -> range:
        """Return the table's version numbers, newest first.

        The directory listing is cached and later calls probe for newer versions, so old versions do not slow writes.
        """
        cached_numbers = self._known_numbers.get(name)
        if cached_numbers and self.folder.exists(
            _get_version_path(name, cached_numbers[0])
        ):
            newest = cached_numbers[0]
            oldest = cached_numbers[-1]
            while self.folder.exists(_get_version_path(name, newest + 1)):
                newest += 1
        else:
            listed_numbers = self._listed_numbers(name)
            newest = max(listed_numbers, default=0)
            oldest = min(listed_numbers, default=1)
        self._known_numbers[name] = range(newest, oldest - 1, -1)
        return self._known_numbers[name]

    def _next_folder(self, name: str) -> str:
        return _get_version_path(name, self._numbers(name).start + 1)

    def _publish(self, version_dir: str, **manifest: Any) -> None:
        self.folder.create_text(f"{version_dir}/{_MANIFEST}", json.dumps(manifest))
        name, _, number = version_dir.rpartition("/v")
        self.written[name] = int(number)
        log.info("stored %s", self.folder.path(version_dir))


def _get_version_path(name: str, number: int) -> str:
    return f"{name}/v{number:06d}"

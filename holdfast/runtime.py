"""Reliable checkpointing and concurrent execution of Spark actions."""

from __future__ import annotations

import sys
import tempfile
import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

Key = TypeVar("Key")
Item = TypeVar("Item")
Result = TypeVar("Result")

_checkpoint_lock = threading.Lock()


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="holdfast-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it gets a folder that lasts until it exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir:
            if (
                current_dir is None
                or urlparse(configured_dir).path.rstrip("/") not in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(_get_process_temp_dir().name)
        return sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs can use capacity left idle by large ones.

    Actions inherit the caller's job group and tags. The first failure is raised after all actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def map_values_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Mapping[Key, Item]
) -> dict[Key, Result]:
    """Apply :func:`map_concurrently` to the values of a mapping, preserving its keys."""
    return dict(
        zip(items, map_concurrently(spark, action, items.values()), strict=True)
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)

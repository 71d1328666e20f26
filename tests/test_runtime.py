"""Tests for checkpoint locations, materialization and task failure handling."""

from __future__ import annotations

from unittest.mock import Mock

import pyarrow as pa
import pytest

from holdfast import runtime
from holdfast.sources.store import Store


def test_intermediate_results_and_default_outputs_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in runtime.get_checkpoint_dir(spark)
    assert checkpoint_dir in Store(spark).folder.path("table")


def test_materialized_dataframe_is_unaffected_by_source_changes(spark, tmp_path):
    (tmp_path / "input.txt").write_text("before\n")
    materialized_df = runtime.materialize(spark.read.text(str(tmp_path / "input.txt")))
    (tmp_path / "input.txt").write_text("after!\n")
    assert materialized_df.first().value == "before"


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(mock_spark)


def test_concurrent_actions_preserve_result_order_and_finish_before_raising(spark):
    assert runtime.map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    finished = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]

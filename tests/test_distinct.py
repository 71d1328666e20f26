"""Tests that distinct counts are exact and that task count, not task size, grows with the input."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, count

from holdfast.functions.aggregates import alias_columns
from holdfast.operators.distinct import CELLS_PER_TASK, distinct_counts
from holdfast.reports.churn import churn_overview
from holdfast.reports.support import support_overview
from holdfast.reports.usage import usage_overview
from holdfast.schema import CHURN_EVENTS, FEATURE_USAGE, SUPPORT_TICKETS
from tests.comparison import rows
from tests.test_plan_shapes import get_query_plan


def test_counts_distinct_values_per_column_across_batches(table, as_at_scale):
    data = [
        ("a", "a", None),
        ("A", "a", None),
        ("a ", None, None),
        ("", "b", None),
        (None, "b", None),
    ] * 200
    df = table("one string, other string, empty string", *data)
    counts = distinct_counts(df, first="one", second="other", third="empty")
    assert rows(df.agg(count("*"), *alias_columns(**counts))) == [(1_000, 4, 2, 0)]


def test_distinct_count_is_zero_for_empty_table(table):
    df = table("key string")
    assert rows(
        df.agg(count("*"), *alias_columns(**distinct_counts(df, keys="key")))
    ) == [(0, 0)]


@pytest.mark.parametrize(
    ("overview", "entity"),
    [
        (usage_overview, FEATURE_USAGE),
        (support_overview, SUPPORT_TICKETS),
        (churn_overview, CHURN_EVENTS),
    ],
)
def test_overview_partition_count_scales_with_input_size(spark, overview, entity):
    id_col = col("id").cast("string")
    df = spark.range(400_000_000).select(
        *[id_col.try_cast(f.dataType).alias(f.name) for f in entity.clean_schema]
    )
    plan = get_query_plan(overview(df))
    assert "Expand" not in plan
    (num_partitions,) = set(
        re.findall(r"hashpartitioning\(value#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
    )
    assert int(num_partitions) * CELLS_PER_TASK >= 2 * 400_000_000

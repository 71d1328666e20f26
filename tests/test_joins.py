"""Tests that salted joins match unsalted joins and produce balanced partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from holdfast.operators.joins import join_children, join_lookups
from tests.comparison import assert_same_rows, values

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.fixture
def children(table):
    keys = (
        ["hot"] * 100 + [None] * 60 + ["stray"] * 30 + ["twice"] * 9 + ["rare", "Rare"]
    )
    duplicate_rows = [(0, "hot")] * 40
    return table("child int, key string", *enumerate(keys), *duplicate_rows)


@pytest.fixture
def parents(table):
    keys = ["hot", "twice", "twice", "rare", "childless", None, None]
    return table(
        "key string, parent int",
        *[(key, parent_id) for parent_id, key in enumerate(keys)],
    )


@pytest.mark.parametrize("rows_per_salt", [1, 7, 1_000])
def test_join_lookups_matches_left_join(children, parents, rows_per_salt):
    other_lookup_df = parents.toDF("key", "other")
    expected_df = children.join(parents, "key", "left").join(
        other_lookup_df, "key", "left"
    )
    result_df = join_lookups(
        children, "key", [parents, other_lookup_df], rows_per_salt=rows_per_salt
    )
    assert_same_rows(result_df, expected_df.select("child", "key", "parent", "other"))


@pytest.mark.parametrize("rows_per_salt", [1, 7, 1_000])
def test_join_children_matches_left_join(children, parents, rows_per_salt):
    result_df = join_children(parents, children, "key", rows_per_salt=rows_per_salt)
    assert_same_rows(result_df, parents.join(children, "key", "left"))
    swapped_df = join_children(children, parents, "key", rows_per_salt=rows_per_salt)
    assert_same_rows(swapped_df, children.join(parents, "key", "left"))


@pytest.mark.parametrize("hot_key", ["1", None])
def test_hot_key_is_distributed_across_partitions(spark, hot_key):
    join_key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(
        col("id").cast("string")
    )
    facts_df = spark.range(20_000).withColumn("key", join_key)
    lookup_df = spark.range(20_000).select(
        col("id").cast("string").alias("key"), col("id").alias("name")
    )
    joined_df = join_lookups(facts_df, "key", [lookup_df], rows_per_salt=100)
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("name")
    )
    assert max(values(partition_stats_df, "rows")) < 20_000 / 4


@pytest.mark.parametrize("kinds", [1, 10**6], ids=["exact copies", "different rows"])
@pytest.mark.parametrize("sizes", [(500, 40_000), (40_000, 500)])
def test_many_to_many_hot_key_is_salted_by_output_row_count(
    spark, configure, sizes, kinds
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    parents_df, children_df = (
        spark.range(size, numPartitions=1).selectExpr(
            "if(id >= 0, 'hot', null) as key", f"id % {kinds} + 1 as {name}"
        )
        for size, name in zip(sizes, ("parent", "child"), strict=True)
    )
    aggs = [count("*").alias("rows"), F.sum(F.hash("parent", "child")).alias("hashes")]
    partition_stats = (
        join_children(parents_df, children_df, "key")
        .groupBy(spark_partition_id())
        .agg(*aggs)
        .collect()
    )
    assert max(stats.rows for stats in partition_stats) < 20_000_000 / 8
    expected = parents_df.join(children_df, "key", "left").agg(*aggs).first()
    assert (
        sum(stats.rows for stats in partition_stats),
        sum(stats.hashes for stats in partition_stats),
    ) == expected

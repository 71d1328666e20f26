"""Salted left joins for skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
which is not the case when one side is aggregated on the join key. These joins count the keys first,
distribute each hot key's rows across several salts, and replicate the matching rows once per salt.
Other keys use a single salt, and the result is the same as a plain left join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from holdfast.runtime import get_shuffle_partitions

ROWS_PER_SALT = 50_000
MAX_SALTS = 10_000
# Caps the broadcast size. Any omitted key accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000


def _find_hot_keys(df: DataFrame, key: str, rows_per_salt: int) -> DataFrame:
    hot_key_counts = (
        df.groupBy(col(key).alias("_hot_key"))
        .count()
        .filter(col("count") > rows_per_salt)
    )
    num_salts = least(ceil(col("count") / rows_per_salt), lit(MAX_SALTS)).cast("int")
    top_keys = hot_key_counts.orderBy(desc("count"), "_hot_key").limit(MAX_HOT_KEYS)
    return broadcast(top_keys.select("_hot_key", num_salts.alias("_salts")))


def _with_salt_count(df: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    joined = df.join(hot_keys, col(key).eqNullSafe(col("_hot_key")), "left")
    return joined.select(*df.columns, coalesce("_salts", lit(1)).alias("_salts"))


def _assign_salt(df: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    # The partition ID spreads duplicate rows across salts and, unlike a random number, is stable on task retry.
    row_hash = F.hash(df.columns[0], spark_partition_id())
    return (
        _with_salt_count(df, key, hot_keys)
        .withColumn("_salt", pmod(row_hash, "_salts"))
        .drop("_salts")
    )


def _replicate_per_salt(df: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    return _with_salt_count(df, key, hot_keys).withColumn("_salt", all_salts)


def join_lookups(
    df: DataFrame,
    key: str,
    lookups: Sequence[DataFrame],
    *,
    unique_key: bool = False,
    key_table: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join each of ``lookups`` to ``df``, which may be skewed on any key, including null.

    ``unique_key`` declares that ``key`` is unique in ``df``, so salting is skipped.
    ``key_table`` is a table with the same keys as ``df`` that is cheaper to count.
    """
    if unique_key:
        joined, right_dfs, join_keys = df, lookups, [key]
    else:
        hot_keys = _find_hot_keys(
            df if key_table is None else key_table, key, rows_per_salt
        )
        joined = _assign_salt(df, key, hot_keys)
        join_keys = [key, "_salt"]
        right_dfs = [
            _replicate_per_salt(lookup.filter(isnotnull(key)), key, hot_keys).drop(
                "_salts"
            )
            for lookup in lookups
        ]
    for right_df in right_dfs:
        # Both sides grow with the data, and sort-merge joins can all reuse one partitioning and sort order.
        joined = joined.join(right_df.hint("merge"), join_keys, "left")
    return joined.select(
        *df.columns,
        *[name for lookup in lookups for name in lookup.columns if name != key],
    )


def _find_high_fanout_keys(
    parents: DataFrame, children: DataFrame, key: str, rows_per_salt: int
) -> DataFrame:
    """Return each high-fanout key with its salt count and whether it has more parents than children."""
    tagged_keys = parents.select(key, lit(True).alias("is_parent")).union(
        children.select(key, lit(False))
    )
    parent_count = count_if("is_parent")
    child_count = count_if(~col("is_parent"))
    joined_count = parent_count.cast("double") * greatest(child_count, lit(1))
    num_rows = greatest(joined_count, child_count)
    num_salts = least(
        ceil(num_rows / rows_per_salt),
        greatest(parent_count, child_count),
        lit(MAX_SALTS),
    ).cast("int")
    grouped = tagged_keys.dropna(subset=key).groupBy(col(key).alias("_hot_key"))
    key_stats = grouped.agg(
        num_rows.alias("rows"),
        num_salts.alias("_salts"),
        (parent_count > child_count).alias("_more_parents"),
    )
    return broadcast(
        key_stats.filter("_salts > 1")
        .orderBy(desc("rows"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .drop("rows")
    )


def _salt_join_side(
    df: DataFrame, key: str, hot_keys: DataFrame, is_larger_side: Column
) -> DataFrame:
    """Assign one salt per row on a hot key's larger side, and replicate its smaller side for every salt."""
    joined = df.join(hot_keys, col(key) == col("_hot_key"), "left")
    # Salting by position spreads duplicate rows. Sorting first keeps positions deterministic on task retry.
    sorted_df = joined.sortWithinPartitions(when(is_larger_side, xxhash64(*df.columns)))
    numbered = sorted_df.withColumn("_position", monotonically_increasing_id())
    num_salts = coalesce("_salts", lit(1))
    single_salt = array(pmod(F.hash("_position"), num_salts))
    all_salts = sequence(lit(0), num_salts - 1)
    row_salts = when(is_larger_side, single_salt).otherwise(all_salts)
    return numbered.select(
        *df.columns,
        explode(row_salts).alias("_salt"),
        (~is_larger_side).alias("_repeated"),
    )


def join_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    *,
    key_tables: tuple[DataFrame, DataFrame] | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``children`` to ``parents``, handling key skew on either or both sides.

    A key's salt count scales with its join output, parents times children. ``key_tables`` are two
    tables with the same keys as ``parents`` and ``children`` that are cheaper to count.
    """
    hot_keys = _find_high_fanout_keys(
        *(key_tables or (parents, children)), key, rows_per_salt
    )
    # Parents with a null key never match, so they can take any salt to avoid a skewed partition.
    salt = when(col(key).isNull(), spark_partition_id()).otherwise(col("_salt"))
    left = _salt_join_side(parents, key, hot_keys, col("_more_parents")).withColumn(
        "_salt", salt
    )
    right = _salt_join_side(
        children.dropna(subset=key), key, hot_keys, ~col("_more_parents")
    ).drop("_repeated")
    # Pin the partition count, since AQE would coalesce partitions by input size regardless of join fanout.
    repartitioned = left.repartition(
        get_shuffle_partitions(parents.sparkSession), key, "_salt"
    )
    joined = repartitioned.join(
        right.withColumn("_matched", lit(True)), [key, "_salt"], "left"
    )
    # A replicated parent always has children, so its unmatched replicas are salting artefacts and must be dropped.
    return joined.filter("_matched or _repeated is not true").drop(
        "_salt", "_repeated", "_matched"
    )

"""Hot key detection and salted joins that handle data skew on any side."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import if_else
from barloom.operators.columns import union_sources
from barloom.runtime.sizing import (
    LookupTable,
    max_group_rows,
    shuffle_partitions,
    small_group_rows,
)

# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 8


def find_large_groups(df: DataFrame, group_cols: Sequence[str]) -> LookupTable:
    """Return the group keys with too many rows for one task, each with its ``count``.

    A large group exceeds the small-group threshold, as well as either the average shuffle
    partition size or the hard row limit.
    """
    spark, count = df.sparkSession, F.col("count")
    candidates = LookupTable.of(
        df.groupBy(*group_cols).count().filter(count > small_group_rows(spark))
    )
    if not candidates.size:
        return candidates
    row_limit = min(df.count() // shuffle_partitions(spark), max_group_rows(spark))
    return LookupTable.of(candidates.rows.filter(count > row_limit))


def salted_left_join(
    left: DataFrame,
    join_keys: Sequence[str],
    unique_dfs: Sequence[DataFrame] = (),
    non_unique_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Left-join several tables on the same keys, salting hot keys to spread them across tasks.

    Each of ``unique_dfs`` has at most one row per key. A key is hot if its input or output rows
    are too many for one task. Its largest side is salted by a hash of the whole row and the other
    sides are replicated to every salt bucket, so tables that may be salted should have a row ID.
    """
    join_keys = list(join_keys)
    hot_keys = _find_hot_keys([left, *non_unique_dfs], join_keys)
    if not hot_keys.size:
        return reduce(
            lambda acc, df: acc.join(df, join_keys, "left"),
            [left, *unique_dfs, *non_unique_dfs],
        )

    joined_df = _with_salt(left, 0, hot_keys, join_keys)
    for side_idx, right in enumerate([*non_unique_dfs, *unique_dfs], start=1):
        salted_right = (
            _with_salt(right, side_idx, hot_keys, join_keys)
            .drop("_split")
            .withColumn("_found", F.lit(True))
        )
        # Drop replicas that hit an empty bucket of the salted side; they match in other buckets.
        is_unmatched_replica = F.col("_split").eqNullSafe(side_idx) & F.isnull("_found")
        joined_df = (
            joined_df.join(salted_right, [*join_keys, "_part"], "left")
            .filter(~is_unmatched_replica)
            .drop("_found")
        )
    return joined_df.drop("_split", "_part")


def _find_hot_keys(dfs: Sequence[DataFrame], join_keys: list[str]) -> LookupTable:
    """Return each hot key with the side to salt (``_split``) and its bucket count (``_parts``)."""
    spark = dfs[0].sparkSession
    row_limit = small_group_rows(spark)
    max_buckets = _SALT_BUCKETS_PER_TASK * shuffle_partitions(spark)
    tagged_keys = union_sources(
        df.select(*join_keys, F.lit(side_idx).alias("_side"))
        for side_idx, df in enumerate(dfs)
    )
    side_counts = [
        F.count_if(F.col("_side") == side_idx) for side_idx in range(len(dfs))
    ]
    joined_count = prod(F.greatest(count, F.lit(1.0)) for count in side_counts)
    max_side_count = F.greatest(*side_counts)
    salt_plan = tagged_keys.groupBy(*join_keys).agg(
        (F.array_position(F.array(*side_counts), max_side_count) - 1).alias("_split"),
        F.least(
            F.ceil(joined_count / row_limit), max_side_count, F.lit(max_buckets)
        ).alias("_parts"),
    )
    return LookupTable.of(salt_plan.filter(F.col("_parts") > 1))


def _with_salt(
    df: DataFrame, side_idx: int, hot_keys: LookupTable, join_keys: list[str]
) -> DataFrame:
    num_buckets = F.coalesce("_parts", F.lit(1))
    row_salt = F.array(F.pmod(F.xxhash64(*df.columns), num_buckets))
    all_salts = F.sequence(F.lit(0), num_buckets - 1)
    return (
        df.join(hot_keys.join_side, join_keys, "left")
        .withColumn(
            "_part",
            F.explode(if_else(F.col("_split") == side_idx, row_salt, all_salts)),
        )
        .drop("_parts")
    )

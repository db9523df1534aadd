"""Size checks for choosing between a fast small-data plan and one that scales to any size."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.runtime.scratch import materialize

BROADCAST_ROWS_SETTING = "spark.barloom.maxBroadcastRows"
GROUP_ROWS_SETTING = "spark.barloom.maxGroupRows"

_MAX_BROADCAST_BYTES = 32 * 2**20
_SMALL_GROUP_ROWS = 50_000


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "200000"))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "2000000"))


def small_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a key is not worth splitting, regardless of skew."""
    return min(_SMALL_GROUP_ROWS, max_group_rows(spark))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(spark: SparkSession, total_size: int, size_per_task: int) -> int:
    """Return ``total_size / size_per_task`` rounded up to a positive multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(ceil(total_size / size_per_task / cores), 1)


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds the broadcast limits.

    Fetches at most one row beyond the row limit.
    """
    limit = max_broadcast_rows(df.sparkSession)
    table = df.limit(limit + 1).toArrow()
    is_small = table.num_rows <= limit and table.nbytes <= _MAX_BROADCAST_BYTES
    return table if is_small else None


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with a known row count, reusable across joins."""

    rows: DataFrame
    size: int
    is_small: bool

    @staticmethod
    def of(df: DataFrame) -> LookupTable:
        """Materialize ``df`` as a local relation if it is small, or else as a scratch table."""
        table = collect_if_small(df)
        if table is None:
            return LookupTable.stored(df)
        return LookupTable(
            df.sparkSession.createDataFrame(table, df.schema), len(table), True
        )

    @staticmethod
    def stored(df: DataFrame) -> LookupTable:
        """Materialize a DataFrame that is known to be large as a scratch table."""
        materialized_df = materialize(df)
        return LookupTable(materialized_df, materialized_df.count(), False)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame to join, with a broadcast hint only if it is small."""
        return F.broadcast(self.rows) if self.is_small else self.rows

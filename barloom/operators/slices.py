"""Order-dependent operations on groups too large for one task.

A window function processes a whole group in one task. These operators first range-partition the
rows into evenly sized slices. Windows run within each slice, and state from earlier slices is
carried over in a summary table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.operators.skew import find_large_groups
from barloom.runtime.scratch import materialize
from barloom.runtime.sizing import shuffle_partitions

SLICE = "_slice"


def with_slice_id(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a slice ID that is non-decreasing in ``order_cols``. Tied rows share a slice.

    Spark resamples range boundaries for every plan, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*order_cols).withColumn(SLICE, F.spark_partition_id())


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Partition directly by slice ID for a window, as hashing would put several in one task."""
    return sliced_df.repartitionById(shuffle_partitions(sliced_df.sparkSession), SLICE)


def with_exclusive_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``weight`` over all preceding rows as ``output_col``.

    ``order_cols`` must uniquely identify each row.
    """
    sliced_df = materialize(with_slice_id(df, order_cols))
    slice_total = F.sum(weight)
    offsets = sliced_df.groupBy(SLICE).agg(
        (F.sum(slice_total).over(Window.orderBy(SLICE)) - slice_total).alias("_offset")
    )
    local_prefix_sum = (
        F.sum(weight).over(Window.partitionBy(SLICE).orderBy(*order_cols)) - weight
    )
    result_df = _join_slice_summaries(sliced_df, offsets).withColumn(
        output_col, F.col("_offset") + local_prefix_sum
    )
    return result_df.drop(SLICE, "_offset")


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``input_col`` as ``output_col``; null on a group's first row.

    ``order_cols`` must be unique within a group. Group sizes are checked first, and the data is
    sliced only if a group is large.
    """
    if not find_large_groups(df, group_cols).size:
        return df.withColumn(
            output_col,
            F.lag(input_col).over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
        )

    sort_cols = [*group_cols, *order_cols]
    sliced_df = materialize(with_slice_id(df, sort_cols))
    keyed_value = F.struct(
        F.struct(*group_cols).alias("group"), F.col(input_col).alias("value")
    )
    boundary_values = sliced_df.groupBy(SLICE).agg(
        F.lag(F.max_by(keyed_value, F.struct(*sort_cols)))
        .over(Window.orderBy(SLICE))
        .alias("_handover")
    )
    local_lag = F.lag(keyed_value).over(Window.partitionBy(SLICE).orderBy(*sort_cols))
    is_same_group = F.col("_before.group") == F.struct(*group_cols)
    return (
        _join_slice_summaries(sliced_df, boundary_values)
        .withColumn("_before", F.coalesce(local_lag, "_handover"))
        .withColumn(output_col, F.when(is_same_group, F.col("_before.value")))
        .drop(SLICE, "_handover", "_before")
    )


def _join_slice_summaries(sliced_df: DataFrame, summaries: DataFrame) -> DataFrame:
    """Broadcast-join the summaries, which have one row per shuffle partition at any data size."""
    return repartition_by_slice(sliced_df).join(F.broadcast(summaries), SLICE)

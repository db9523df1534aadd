"""Cross-sectional ranks: exact for any group size, or approximated from quantile sketches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.numbers import if_else, round_to
from barloom.operators.skew import find_large_groups
from barloom.operators.slices import SLICE
from barloom.runtime.scratch import materialize
from barloom.runtime.sizing import (
    LookupTable,
    max_group_rows,
    shuffle_partitions,
    small_group_rows,
    get_task_count,
)
from barloom.runtime.workers import ship_package

Scale = Callable[[Column, Column], Column]

# Values are compared at this many decimals, so that floating-point noise doesn't break ties.
RANK_DECIMALS = 9
# Approximately sqrt(12), which scales centred uniform ranks to unit variance.
UNIT_VARIANCE_SCALE = 3.46

# The sketch error is at most 1/16 of a bucket, and using the bucket midpoint adds half a bucket.
# The total error, 9/16 of 1/64, is under 0.01.
_ACCURACY_PER_STEP = 16
_ESTIMATE_STEPS = 64
# Range boundaries are sampled, so slices target this fraction of the per-task row limit.
_SLICE_FILL_RATIO = 0.5
_MAX_BROADCAST_POINTS = 500_000
# Per-task limit on rows times ranked columns.
_SORTED_ROWS_PER_TASK = 1_000_000


def average_rank(rank: Column, count: Column) -> Column:
    """Return the unscaled, 1-based rank."""
    return rank


def percentile(rank: Column, count: Column) -> Column:
    """Return the percentile rank, in (0, 1]."""
    return rank / count


def centred(rank: Column, count: Column) -> Column:
    """Scale the percentile to about zero mean and unit variance, so an imputed 0 is neutral."""
    return (rank / count - 0.5) * UNIT_VARIANCE_SCALE


def quintile(rank: Column, count: Column) -> Column:
    """Return the rank's quintile, from 1 to 5."""
    return F.ceil(rank * 5 / count).cast("int")


def cross_sections_fit_one_task(rows: DataFrame, width: int | None) -> bool:
    """Return whether the symbol count ``width`` guarantees each cross-section fits in one task."""
    return width is not None and width <= small_group_rows(rows.sparkSession)


def estimate_ranking_partitions(rows: DataFrame, values: int) -> int:
    """Return the partition count for ranking in bounded memory, rounded to full task waves."""
    return get_task_count(rows.sparkSession, values, _SORTED_ROWS_PER_TASK)


def rank_cross_sections(
    rows: DataFrame,
    columns: Sequence[str],
    scale: Scale = centred,
    group_cols: Sequence[str] = ("trade_date",),
    width: int | None = None,
    is_computed: bool = True,
    groups: int | None = None,
) -> DataFrame:
    """Replace each column with its ascending rank within the group, on the given scale.

    Ties get their average rank; nulls stay null and aren't counted. A group has one row per
    ``symbol``, and ``width`` is a known upper bound on its size. Unless that guarantees small
    groups, their rows are counted and groups too large for one task are split across tasks.
    The task count scales with the row count, either measured or bounded by ``width * groups``.
    Values are compared at nine decimals if ``is_computed`` is true, and exactly otherwise.
    """
    rows = _round_for_ranking(rows, columns) if is_computed else rows
    group_cols = list(group_cols)
    if cross_sections_fit_one_task(rows, width):
        return _rank_whole_groups(
            rows, columns, group_cols, scale, width * (groups or 0)
        )

    rows = materialize(rows)
    large_groups = find_large_groups(rows, group_cols)
    row_count = rows.count()
    if not large_groups.size:
        return _rank_whole_groups(rows, columns, group_cols, scale, row_count)
    small_groups_df = rows.join(large_groups.join_side, group_cols, "left_anti")
    large_groups_df = rows.join(large_groups.join_side, group_cols, "left_semi")
    return (
        _rank_whole_groups(small_groups_df, columns, group_cols, scale, row_count)
        .unionByName(
            _rank_in_slices(large_groups_df, columns, group_cols, scale, large_groups)
        )
        .select(*rows.columns)
    )


def estimate_percentiles(
    rows: DataFrame, columns: Sequence[str], dates: int
) -> DataFrame:
    """Replace each column with its per-date percentile, accurate to 0.01, without a sort.

    Mergeable sketches produce a quantile grid per date, and each value is bucketed by binary
    search. ``dates`` is an upper bound on the number of dates, and so on the total grid size.
    """

    def bucket_midpoint(bucket: Column) -> Column:
        return (bucket + 0.5) / _ESTIMATE_STEPS

    rows = materialize(_round_for_ranking(rows, columns))
    estimates = {
        name: _quantile_bucket(name, _ESTIMATE_STEPS, bucket_midpoint)
        for name in columns
    }
    with_grids_df = _with_quantile_grids(
        rows, columns, ["trade_date"], _ESTIMATE_STEPS, dates
    )
    return with_grids_df.withColumns(estimates).select(*rows.columns)


def _round_for_ranking(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.withColumns({name: round_to(name, RANK_DECIMALS) for name in columns})


def _rank_whole_groups(
    rows: DataFrame,
    columns: Sequence[str],
    group_cols: list[str],
    scale: Scale,
    size: int,
) -> DataFrame:
    """Rank all columns with a single shuffle, sizing the partition count for ``size`` rows.

    Windows sort and buffer entire rows once per column, so large inputs are ranked as arrays.
    """
    if (total_values := size * len(columns)) > _SORTED_ROWS_PER_TASK:
        repartitioned_df = rows.repartition(
            estimate_ranking_partitions(rows, total_values), *group_cols
        )
        return _rank_as_arrays(repartitioned_df, columns, group_cols, scale)

    def rank_column(name: str) -> Column:
        rank_window = Window.partitionBy(*group_cols).orderBy(F.asc_nulls_last(name))
        unbounded_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        scaled_rank = scale(
            _mean_rank(name, rank_window), F.count(name).over(unbounded_window)
        )
        return F.when(F.isnotnull(name), scaled_rank)

    return rows.withColumns({name: rank_column(name) for name in columns})


def _rank_as_arrays(
    rows: DataFrame, columns: Sequence[str], group_cols: list[str], scale: Scale
) -> DataFrame:
    """Rank with Arrow, sorting rows once by group and then only the values within each group."""
    count_cols = {name: f"_count_{i}" for i, name in enumerate(columns)}

    def rank_group(table: pa.Table) -> pa.Table:
        for name, count_col in count_cols.items():
            ranks = _mean_ranks(table[name])
            table = table.set_column(table.column_names.index(name), name, ranks)
            table = table.append_column(
                count_col, pa.repeat(len(ranks) - ranks.null_count, len(ranks))
            )
        return table

    ship_package(rows.sparkSession)
    # Match the requested case: column lookup is case-insensitive in Spark but not in Arrow.
    rows = rows.withColumnsRenamed({name: name for name in columns})
    dtypes = dict.fromkeys(count_cols, "double") | dict.fromkeys(
        count_cols.values(), "long"
    )
    schema = rows.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in dtypes.items()}
    ).schema
    ranked_df = rows.groupBy(*group_cols).applyInArrow(rank_group, schema)
    scaled_ranks = {
        c: F.when(F.isnotnull(c), scale(F.col(c), F.col(count_cols[c])))
        for c in columns
    }
    return ranked_df.withColumns(scaled_ranks).drop(*count_cols.values())


def _mean_ranks(values: pa.ChunkedArray) -> pa.Array:
    """Return each value's rank, averaging ties. As in Spark, NaN is the highest value."""
    is_null = values.is_null().to_numpy()
    ranks = np.zeros(len(values))
    non_null_values = values.drop_null().to_numpy()
    _, inverse_indices, tie_counts = np.unique(
        non_null_values, return_inverse=True, return_counts=True
    )
    ranks[~is_null] = (tie_counts.cumsum() - (tie_counts - 1) / 2)[inverse_indices]
    return pa.array(ranks, mask=is_null)


def _rank_in_slices(
    rows: DataFrame,
    columns: Sequence[str],
    group_cols: list[str],
    scale: Scale,
    sizes: LookupTable,
) -> DataFrame:
    """Rank all columns and groups together in range partitions (slices) of bounded size.

    A value's rank is the count of values in earlier slices plus its local rank. When ties span
    slices, the rank is adjusted by half the difference between the tie counts in later and earlier
    slices. The number of shuffles does not depend on the number of columns.
    """
    series_cols = [*group_cols, "_column"]
    value = F.col("_value")
    total_values = sizes.rows.agg(F.sum("count")).first()[0] * len(columns)
    target_slice_rows = max_group_rows(rows.sparkSession) * _SLICE_FILL_RATIO
    num_slices = max(
        ceil(total_values / target_slice_rows), shuffle_partitions(rows.sparkSession)
    )
    sliced_df = materialize(
        rows.unpivot([*group_cols, "symbol"], list(columns), "_column", "_value")
        .filter(value.isNotNull())
        .repartitionByRange(num_slices, *series_cols, value, "symbol")
        .withColumn(SLICE, F.spark_partition_id())
    )

    def count_across_slices(*keys: str) -> tuple[Column, Column]:
        """Count a key's rows in earlier slices and overall, in an aggregation by slice and key."""
        key_window = Window.partitionBy(*keys)
        count = F.count("*")
        return F.sum(count).over(key_window.orderBy(SLICE)) - count, F.sum(count).over(
            key_window
        )

    preceding_count, total_count = count_across_slices(*series_cols)
    bounds = F.array(F.min(value), F.max(value)).alias("_ends")
    slice_stats = LookupTable.of(
        sliced_df.groupBy(SLICE, *series_cols).agg(
            preceding_count.alias("_before"), total_count.alias("_total"), bounds
        )
    )
    with_stats_df = sliced_df.join(slice_stats.join_side, [SLICE, *series_cols])
    preceding_count, total_count = count_across_slices(*series_cols, "_value")
    boundary_groups = with_stats_df.filter(F.array_contains("_ends", value)).groupBy(
        SLICE, *series_cols, value
    )
    tie_adjustments = LookupTable.of(
        boundary_groups.agg(
            ((total_count - F.count("*")) / 2 - preceding_count).alias("_shift")
        )
    )

    local_rank = _mean_rank(
        "_value", Window.partitionBy(SLICE, *series_cols).orderBy(value)
    )
    global_rank = F.col("_before") + local_rank + F.coalesce("_shift", F.lit(0))
    ranks = (
        with_stats_df.join(
            tie_adjustments.join_side, [SLICE, *series_cols, "_value"], "left"
        )
        .repartitionById(num_slices, SLICE)
        .withColumn("_rank", scale(global_rank, F.col("_total")))
        .groupBy(*group_cols, "symbol")
        .agg(
            *(
                F.max(F.when(F.col("_column") == c, F.col("_rank"))).alias(c)
                for c in columns
            )
        )
    )
    return rows.drop(*columns).join(ranks, [*group_cols, "symbol"], "left")


def _mean_rank(name: str, rank_window: WindowSpec) -> Column:
    """Return the mean of the first and last positions among tied values."""
    return (F.rank().over(rank_window) + F.count(name).over(rank_window)) / 2


def _with_quantile_grids(
    rows: DataFrame,
    columns: Sequence[str],
    group_cols: list[str],
    num_buckets: int,
    groups: int,
) -> DataFrame:
    """Add to each row the quantiles that split its group into equal-frequency buckets."""
    probabilities = F.from_json(
        F.lit(str([i / num_buckets for i in range(1, num_buckets)])), "array<double>"
    )
    grids = rows.groupBy(*group_cols).agg(
        *(
            F.percentile_approx(
                name, probabilities, _ACCURACY_PER_STEP * num_buckets
            ).alias(f"_grid_{name}")
            for name in columns
        )
    )
    can_broadcast = num_buckets * groups <= _MAX_BROADCAST_POINTS
    return rows.join(F.broadcast(grids) if can_broadcast else grids, group_cols)


def _quantile_bucket(
    name: str, num_buckets: int, finish: Callable[[Column], Column]
) -> Column:
    """Apply ``finish`` to the number of grid points at or below a value. Nulls stay null."""

    def advance_search(bucket: Column, stride: Column) -> Column:
        can_advance = F.try_element_at(f"_grid_{name}", bucket + stride) <= F.col(name)
        return if_else(can_advance, bucket + stride, bucket)

    strides = F.lit(
        [1 << power for power in reversed(range((num_buckets - 1).bit_length()))]
    )
    return F.when(
        F.isnotnull(name), F.aggregate(strides, F.lit(0), advance_search, finish)
    )

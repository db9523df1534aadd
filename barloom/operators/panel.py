"""Build panels: per-symbol series aligned to a shared calendar, with one row per session.

A single shuffle by symbol covers deduplication, gap filling and all factors. Symbol counts and
calendar size are computed first, so heavily duplicated input is deduplicated before that shuffle
and very long series are split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.conventions import DAILY, Frequency
from barloom.functions.numbers import relative_change
from barloom.operators.arrival import deduplicate_by_arrival
from barloom.operators.calendar import Calendar
from barloom.operators.columns import cast_fields
from barloom.runtime.sizing import shuffle_partitions, small_group_rows, get_task_count
from barloom.runtime.threads import run_concurrently

# Skip the separate deduplication shuffle if no symbol averages more rows per slot than this.
_LOW_DUPLICATE_THRESHOLD = 2
# Limit on symbols times calendar slots per task, which bounds the rows each task sorts.
_SLOTS_PER_TASK = 500_000


@dataclass(frozen=True)
class Panel:
    """Calendar-aligned values together with their calendar and each symbol's time range.

    ``values`` has ``symbol``, the frequency's time and index columns, ``is_gap`` and the fields.
    ``instruments`` has ``symbol``, ``start_datetime`` and ``end_datetime``.
    """

    calendar: Calendar
    instruments: DataFrame
    values: DataFrame
    measured_width: int | None = None

    @property
    def frequency(self) -> Frequency:
        return self.calendar.frequency

    @property
    def fields(self) -> list[str]:
        return _get_field_names(self.values, self.frequency)

    @cached_property
    def width(self) -> int:
        """The number of symbols, an upper bound on the size of any cross-section."""
        return (
            self.instruments.count()
            if self.measured_width is None
            else self.measured_width
        )


def build_panel(
    bars: DataFrame,
    frequency: Frequency = DAILY,
    arrival_cols: Sequence[str] = ("row_id",),
) -> Panel:
    """Build a panel from bars with ``symbol``, a time column, ``arrival_cols`` and any fields."""
    spark = bars.sparkSession
    symbol_stats = bars.groupBy("symbol").count().agg(F.count("*"), F.max("count"))
    calendar, (width, max_rows_per_symbol) = run_concurrently(
        spark, [lambda: Calendar.of(bars, frequency), symbol_stats.first]
    )
    if width and max_rows_per_symbol > _LOW_DUPLICATE_THRESHOLD * calendar.size:
        deduped = deduplicate_by_arrival(
            bars, ["symbol", frequency.time_column], arrival_cols
        )
        values = align_to_calendar(deduped, calendar, width=width)
    else:
        values = align_to_calendar(bars, calendar, arrival_cols, width)
    return Panel(calendar, compute_instrument_ranges(bars, frequency), values, width)


def compute_instrument_ranges(
    bars: DataFrame, frequency: Frequency = DAILY
) -> DataFrame:
    """Return each symbol's first and last bar time. Trading suspensions don't split the range."""
    time_col = frequency.time_column
    return bars.groupBy("symbol").agg(
        F.min(time_col).alias("start_datetime"), F.max(time_col).alias("end_datetime")
    )


def with_offsets(instruments: DataFrame, calendar: Calendar) -> DataFrame:
    """Add each range's starting calendar index (``start_idx``) and its length in ``sessions``."""
    with_start = calendar.with_index(instruments, "start_datetime", "start_idx")
    with_bounds = calendar.with_index(with_start, "end_datetime", "end_idx")
    sessions = (F.col("end_idx") - F.col("start_idx") + 1).cast("long")
    return with_bounds.select(
        *instruments.columns, "start_idx", sessions.alias("sessions")
    )


def align_to_calendar(
    bars: DataFrame,
    calendar: Calendar,
    arrival_cols: Sequence[str] = (),
    width: int = 0,
) -> DataFrame:
    """Return one row per symbol and calendar slot, from the symbol's first bar to its last.

    Inserted rows have ``is_gap`` set and null fields; values are not forward-filled. Bars not on
    the calendar are dropped. With ``arrival_cols``, the input may contain a few duplicates per
    symbol and time, and the earliest arrival is kept. If ``width`` (the symbol count) is given,
    the number of sort tasks scales with the panel size.
    """
    time_col = calendar.frequency.time_column
    index_col = calendar.frequency.index_column
    fields = [
        c for c in _get_field_names(bars, calendar.frequency) if c not in arrival_cols
    ]
    indexed = calendar.with_index(bars).select(
        "symbol", index_col, *arrival_cols, *fields
    )
    block_size = small_group_rows(bars.sparkSession)
    if calendar.size <= block_size:
        partitioned = _repartition_by_symbol(indexed, width * calendar.size)
        filled = _fill_gaps_per_bar(partitioned, index_col, arrival_cols, fields)
    else:
        deduped = (
            deduplicate_by_arrival(indexed, ["symbol", index_col], arrival_cols)
            if arrival_cols
            else indexed
        )
        filled = _fill_gaps_in_blocks(deduped, index_col, block_size)
    return calendar.with_time(filled).select(
        "symbol", time_col, index_col, "is_gap", *fields
    )


def _repartition_by_symbol(bars: DataFrame, slots: int) -> DataFrame:
    """Repartition by symbol if the Spark session has too few shuffle partitions for ``slots``."""
    spark = bars.sparkSession
    if slots <= _SLOTS_PER_TASK * shuffle_partitions(spark):
        return bars
    return bars.repartition(get_task_count(spark, slots, _SLOTS_PER_TASK), "symbol")


def _fill_gaps_per_bar(
    bars: DataFrame, index: str, arrival_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Explode each bar into itself plus one gap row per missing slot before the next bar.

    Duplicates are sorted by descending arrival order, so all but the earliest are followed by a
    row with the same index. This makes their gap count negative, and they are filtered out.
    """
    position = F.col(index)
    is_bar = F.col("_step") == 0
    window = Window.partitionBy("symbol").orderBy(index, *map(F.desc, arrival_cols))
    return (
        bars.withColumn(
            "_gaps", F.coalesce(F.lead(index).over(window) - position - 1, F.lit(0))
        )
        .filter(F.col("_gaps") >= 0)
        .withColumn("_step", F.explode(F.sequence(F.lit(0), "_gaps")))
        .select(
            "symbol",
            (position + F.col("_step")).alias(index),
            (~is_bar).alias("is_gap"),
            *(F.when(is_bar, F.col(name)).alias(name) for name in fields),
        )
    )


def _fill_gaps_in_blocks(bars: DataFrame, index: str, block_size: int) -> DataFrame:
    """Generate the slots of very long series in parallel blocks, then left join the bars."""
    block_end = F.least(F.col("_from") + (block_size - 1), "_last")
    slots = (
        bars.groupBy("symbol")
        .agg(F.min(index).alias("_first"), F.max(index).alias("_last"))
        .withColumn(
            "_from", F.explode(F.sequence("_first", "_last", F.lit(block_size)))
        )
        .repartition(
            bars.sparkSession.sparkContext.defaultParallelism, "symbol", "_from"
        )
        .select("symbol", F.explode(F.sequence("_from", block_end)).alias(index))
    )
    joined = slots.join(
        bars.withColumn("is_gap", F.lit(False)), ["symbol", index], "left"
    )
    return joined.withColumn("is_gap", F.col("is_gap").isNull())


def with_factors(
    panel: Panel, factors: Mapping[str, Column | str], reach: int | None = None
) -> DataFrame:
    """Evaluate named factors, given as columns or SQL expressions, on every panel row in one pass.

    The result has ``symbol``, the time column and the factors in order. Setting ``reach`` allows
    series too long for one task to be split; the caller must ensure that no factor looks back or
    ahead by more than that many rows.
    """
    frequency = panel.frequency
    factor_cols = [
        (F.expr(factor) if isinstance(factor, str) else factor).alias(name)
        for name, factor in factors.items()
    ]
    values = panel.values.withColumnRenamed(frequency.index_column, "date_idx")
    block_size = small_group_rows(values.sparkSession)
    if reach is None or panel.calendar.size <= block_size:
        return values.select("symbol", frequency.time_column, *factor_cols)

    # Each block is a separate window partition, with ``reach`` rows of overlap on either side.
    def get_block_id(offset: int) -> Column:
        return F.floor((F.col("date_idx") + offset) / block_size)

    return (
        values.withColumn(
            "_block", F.explode(F.sequence(get_block_id(-reach), get_block_id(reach)))
        )
        .withColumns({"symbol": F.struct("symbol", "_block"), "_home": get_block_id(0)})
        .select("symbol", frequency.time_column, "_home", *factor_cols)
        .filter(F.col("symbol._block") == F.col("_home"))
        .withColumn("symbol", F.col("symbol.symbol"))
        .drop("_home")
    )


def collect_field_series(panel: Panel) -> DataFrame:
    """Return one dense single-precision array per symbol and field, with its start index."""
    index_col = panel.frequency.index_column
    fields = panel.fields
    series = (
        cast_fields(panel.values, fields, "single")
        .groupBy("symbol")
        .agg(
            F.min(index_col).alias("start_idx"),
            F.sort_array(F.collect_list(F.struct(index_col, *fields))).alias("_rows"),
        )
    )
    return (
        series.select(
            "symbol",
            "start_idx",
            *(F.col("_rows")[name].alias(name) for name in fields),
        )
        .unpivot(["symbol", "start_idx"], fields, "field_name", "series_values")
        .select("symbol", "field_name", "start_idx", "series_values")
    )


def find_gaps(panel: Panel) -> DataFrame:
    """Return each run of consecutive gap rows in a daily panel and the price change across it."""
    calendar = panel.calendar
    window = Window.partitionBy("symbol").orderBy("date_idx")
    gaps = (
        panel.values.filter(~F.col("is_gap"))
        .select(
            "symbol",
            (F.col("date_idx") + 1).alias("_first"),
            (F.lead("date_idx").over(window) - 1).alias("_last"),
            F.col("close").alias("close_before"),
            F.lead("close").over(window).alias("close_after"),
        )
        .filter(F.col("_first") <= F.col("_last"))
    )
    with_dates = calendar.with_time(
        calendar.with_time(gaps, "_first", "gap_start"), "_last", "gap_end"
    )
    return with_dates.select(
        "symbol",
        "gap_start",
        "gap_end",
        (F.col("_last") - F.col("_first") + 1).cast("long").alias("sessions"),
        "close_before",
        "close_after",
        relative_change("close_after", "close_before").alias("resume_return"),
    )


def _get_field_names(rows: DataFrame, frequency: Frequency) -> list[str]:
    reserved_cols = ("symbol", frequency.time_column, frequency.index_column, "is_gap")
    return [name for name in rows.columns if name not in reserved_cols]

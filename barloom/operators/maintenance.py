"""Update a stored panel by appending newer bars or replacing entire series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.conventions import Frequency
from barloom.operators.arrival import deduplicate_by_arrival
from barloom.operators.calendar import Calendar
from barloom.operators.columns import union_sources
from barloom.operators.panel import align_to_calendar


def is_after_calendar(calendar: Calendar) -> Column:
    """Return a predicate matching rows later than every time on the calendar."""
    frequency = calendar.frequency
    last_time = calendar.last_time()
    if last_time is None:
        return F.lit(True)
    return F.col(frequency.time_column) > F.lit(str(last_time)).cast(
        frequency.time_type
    )


def extend_calendar(
    calendar: Calendar, bars: DataFrame, batch_col: str | None = None
) -> Calendar:
    """Append times after the calendar's end. Earlier times are ignored to keep indexes stable.

    With ``batch_col``, the result is the same as extending the calendar one batch at a time.
    """
    time_col = calendar.frequency.time_column
    new_times = bars.filter(is_after_calendar(calendar))
    if batch_col:
        first_seen = new_times.groupBy(time_col).agg(F.min(batch_col).alias(batch_col))
        new_times = _drop_late_arrivals(first_seen, [], time_col, batch_col)
    return calendar.including(new_times)


def select_rows_to_append(
    bars: DataFrame,
    end_times: DataFrame,
    frequency: Frequency,
    arrival_cols: Sequence[str],
    batch_col: str | None = None,
) -> DataFrame:
    """Return the first bar per symbol and time, if it is after the symbol's ``end_datetime``.

    Symbols missing from ``end_times`` have no cutoff. With ``batch_col``, each batch advances the
    end times for subsequent batches, so any number of batches is processed in a single pass.
    """
    time_col = frequency.time_column
    if batch_col:
        tagged = bars.withColumn("_delivery", F.col(batch_col))
        deduplicated = deduplicate_by_arrival(
            tagged, ["symbol", time_col], [batch_col, *arrival_cols]
        )
        deduplicated = _drop_late_arrivals(
            deduplicated, ["symbol"], time_col, "_delivery"
        ).drop("_delivery")
    else:
        deduplicated = deduplicate_by_arrival(bars, ["symbol", time_col], arrival_cols)
    return filter_after_end(deduplicated, end_times, frequency)


def filter_after_end(
    bars: DataFrame, end_times: DataFrame, frequency: Frequency
) -> DataFrame:
    """Keep the bars after their symbol's ``end_datetime``, or all of them if it has none."""
    end = F.col("end_datetime")
    return (
        bars.join(end_times.select("symbol", "end_datetime"), "symbol", "left")
        .filter(end.isNull() | (F.col(frequency.time_column) > end))
        .drop("end_datetime")
    )


def _drop_late_arrivals(
    df: DataFrame, group_cols: Sequence[str], time_col: str, batch_col: str
) -> DataFrame:
    """Drop rows that arrived after a batch with a later time. Expects one row per group and time."""
    latest_first = Window.partitionBy(*group_cols).orderBy(F.desc(time_col))
    return (
        df.withColumn("_earliest", F.min(batch_col).over(latest_first))
        .filter(F.col("_earliest") == F.col(batch_col))
        .drop("_earliest")
    )


def extend_series(
    bars: DataFrame,
    end_times: DataFrame,
    calendar: Calendar,
    empty_instruments: DataFrame | None = None,
) -> DataFrame:
    """Return the aligned rows that extend each series from its current end to its last new bar.

    Sessions between the old end and the first new bar become gap rows to keep indexes aligned.
    ``empty_instruments`` are listed but have no rows yet; their series begin at ``start_datetime``.
    """

    def build_boundary_rows(ranges: DataFrame, bound: str) -> DataFrame:
        boundary_time = F.col(f"{bound}_datetime").alias(calendar.frequency.time_column)
        return ranges.select("symbol", boundary_time, F.lit(bound).alias("_bound"))

    sources = [bars, build_boundary_rows(end_times, "end")]
    if empty_instruments is not None:
        sources.append(
            build_boundary_rows(
                empty_instruments.join(bars, "symbol", "left_semi"), "start"
            )
        )
    return (
        align_between_bounds(union_sources(sources), calendar)
        .filter(~F.col("_bound").eqNullSafe("end"))
        .withColumn("is_gap", F.col("is_gap") | F.isnotnull("_bound"))
        .drop("_bound")
    )


def align_between_bounds(bars: DataFrame, calendar: Calendar) -> DataFrame:
    """Align bars to the calendar. Off-calendar bars can set series bounds but produce no rows."""
    expanded_calendar = calendar.including(bars)
    if expanded_calendar.size == calendar.size:
        return align_to_calendar(bars, calendar)
    aligned = align_to_calendar(bars, expanded_calendar)
    reindexed = calendar.with_index(aligned.drop(calendar.frequency.index_column))
    return reindexed.select(*aligned.columns)


def merge_instruments(stored: DataFrame, incoming: DataFrame, mode: str) -> DataFrame:
    """Upsert incoming ranges into an instrument list, adding each symbol's ``status``.

    Unknown symbols are marked ``new``. An existing start never changes. An existing end can only
    move forward, and only in ``update`` mode; ``fix`` mode leaves it unchanged.
    """
    if mode not in ("update", "fix"):
        raise ValueError(f"Instruments merge in mode update or fix, not {mode}")
    start = F.col("start_datetime")
    end = F.col("end_datetime")
    is_new = start.isNull()
    is_extended = (F.col("_end") > end) & F.lit(mode == "update")
    incoming = incoming.select("symbol", start.alias("_start"), end.alias("_end"))
    return stored.join(incoming, "symbol", "full").select(
        "symbol",
        F.coalesce(start, "_start").alias("start_datetime"),
        F.when(is_new | is_extended, F.col("_end"))
        .otherwise(end)
        .alias("end_datetime"),
        F.when(is_new, "new")
        .when(is_extended, "extended")
        .otherwise("unchanged")
        .alias("status"),
    )


def classify_calendar_dates(
    old_calendar: Calendar, new_calendar: Calendar, date_counts: DataFrame
) -> DataFrame:
    """Classify each date in a daily calendar or a batch as ``stored``, ``added`` or ``ignored``.

    ``date_counts`` holds the batch's line ``count`` per date.
    """
    date_idx = F.col("date_idx")
    status = (
        F.when(date_idx.isNull(), "ignored")
        .when(date_idx < old_calendar.size, "stored")
        .otherwise("added")
    )
    return new_calendar.rows.join(date_counts, "trade_date", "full").select(
        "trade_date",
        status.alias("status"),
        "date_idx",
        F.coalesce("count", F.lit(0)).alias("batch_lines"),
    )


def count_line_outcomes(
    bars: DataFrame, instruments: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count the daily bars that an update would accept or drop, per symbol and drop reason."""
    date_counts = bars.groupBy("symbol", "trade_date").count()
    end_times = instruments.select("symbol", F.col("end_datetime").alias("stored_end"))
    outcome = (
        F.when(F.col("trade_date") <= F.col("stored_end"), "late")
        .when(F.isnull("date_idx") & ~is_after_calendar(calendar), "off_calendar")
        .otherwise("accepted")
    )
    return (
        calendar.with_index(date_counts, how="left")
        .join(end_times, "symbol", "left")
        .groupBy("symbol", "stored_end")
        .agg(
            F.sum("count").alias("batch_lines"),
            F.sum(F.col("count") - 1).alias("repeated_lines"),
            *(
                F.count_if(outcome == name).alias(f"{name}_lines")
                for name in ("late", "off_calendar", "accepted")
            ),
        )
    )

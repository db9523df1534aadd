"""Trading calendar that assigns a zero-based index to each distinct bar time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.conventions import DAILY, Frequency, Period
from barloom.operators.slices import with_exclusive_prefix_sum
from barloom.runtime.sizing import LookupTable, collect_if_small


@dataclass(frozen=True)
class Calendar:
    """Maps trading times to consecutive indices, so an offset of n sessions is an equi-join.

    Weekends, holidays, overnight gaps and breaks are implicit: they have no calendar entries.
    """

    slots: LookupTable
    frequency: Frequency = DAILY

    @staticmethod
    def of(df: DataFrame, frequency: Frequency = DAILY) -> Calendar:
        """Index the distinct times in ``df``. Runs one job, which reads only the time column."""
        time = frequency.time_column
        index = frequency.index_column
        times = df.select(time).filter(F.col(time).isNotNull()).distinct()
        collected_times = collect_if_small(times)
        if collected_times is None:
            prefix_sums = with_exclusive_prefix_sum(times, [time], F.lit(1), index)
            indexed_df = prefix_sums.select(time, F.col(index).cast("int"))
            return Calendar(LookupTable.stored(indexed_df), frequency)
        indices = pa.array(range(len(collected_times)), pa.int32())
        indexed_df = df.sparkSession.createDataFrame(
            collected_times.sort_by(time).append_column(index, indices),
            f"{time} {frequency.time_type}, {index} int",
        )
        return Calendar(LookupTable(indexed_df, len(collected_times), True), frequency)

    @property
    def rows(self) -> DataFrame:
        """One row per time, with its index."""
        return self.slots.rows

    @property
    def size(self) -> int:
        return self.slots.size

    def including(self, df: DataFrame) -> Calendar:
        """Return a reindexed calendar that also includes the times in ``df``."""
        time = self.frequency.time_column
        return Calendar.of(
            self.rows.select(time).union(df.select(time)), self.frequency
        )

    def with_index(
        self,
        df: DataFrame,
        time: str | None = None,
        index: str | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join on ``time`` to add the ``index`` column. Unmatched rows are dropped by default."""
        lookup_df = self._named(time, index)
        return df.join(lookup_df, time or self.frequency.time_column, how)

    def with_time(
        self,
        df: DataFrame,
        index: str | None = None,
        time: str | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join on ``index`` to add the ``time`` column. Unmatched rows are dropped by default."""
        lookup_df = self._named(time, index)
        return df.join(lookup_df, index or self.frequency.index_column, how)

    def time_at(self, position: int) -> date | None:
        """Return the time at ``position``, or None if it is out of range."""
        row = self.rows.filter(F.col(self.frequency.index_column) == position).first()
        return row[self.frequency.time_column] if row else None

    def last_time(self) -> date | None:
        """Return the latest time, or None if the calendar is empty."""
        return self.time_at(self.size - 1)

    def positions(self, period: Period) -> range:
        """Return the index range of the times whose date falls within ``period``."""
        time = self.frequency.time_column
        index = self.frequency.index_column
        period_df = self.rows.withColumn(time, F.col(time).cast("date")).filter(
            period.covers(time)
        )
        first, last = period_df.agg(F.min(index), F.max(index)).first()
        return range(0) if first is None else range(first, last + 1)

    def _named(self, time: str | None, index: str | None) -> DataFrame:
        return self.slots.join_side.toDF(
            time or self.frequency.time_column, index or self.frequency.index_column
        )


def with_adjacent_dates(calendar: Calendar) -> DataFrame:
    """Return a daily calendar's rows with ``previous_date`` and ``next_date`` columns."""
    df = calendar.rows
    for name, offset in (("previous_date", -1), ("next_date", 1)):
        shifted_df = df.withColumn("_neighbour", F.col("date_idx") + offset)
        df = calendar.with_time(shifted_df, "_neighbour", name, "left").drop(
            "_neighbour"
        )
    return df

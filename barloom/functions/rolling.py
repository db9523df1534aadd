"""Lag, lead and rolling window functions, partitioned by symbol.

The windows are row-based, so they require an aligned panel with one row per symbol and session.
They share the same partitioning and ordering, so any number of them needs only one sort. They
can also be nested.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.numbers import ColumnOrName


def _symbol_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("date_idx")


def _trailing_window(window_size: int) -> WindowSpec:
    if window_size < 1:
        raise ValueError(f"A window needs at least one session, not {window_size}")
    return _symbol_window().rowsBetween(1 - window_size, Window.currentRow)


def shift(value: ColumnOrName, offset: int) -> Column:
    """Lag the value by ``offset`` sessions, or lead if negative. Returns null out of range."""
    return F.lag(value, offset).over(_symbol_window())


def rolling_mean(value: ColumnOrName, window_size: int) -> Column:
    """Return the trailing mean, current row included. Skips nulls and allows partial windows."""
    return F.avg(value).over(_trailing_window(window_size))


def rolling_std(value: ColumnOrName, window_size: int) -> Column:
    """Return the trailing sample standard deviation, or null with fewer than two values."""
    return F.stddev_samp(value).over(_trailing_window(window_size))

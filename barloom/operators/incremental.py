"""Compute factors incrementally from new bars and each symbol's tail (its most recent bars)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.factors import (
    MAX_LOOKBACK_SESSIONS,
    standard_factors,
    standard_labels,
)
from barloom.operators.calendar import Calendar
from barloom.operators.columns import union_sources
from barloom.operators.panel import (
    Panel,
    align_to_calendar,
    compute_instrument_ranges,
    with_factors,
)


def merge_with_tails(bars: DataFrame, tails: DataFrame) -> DataFrame:
    """Union already deduplicated new bars with their symbols' tail rows, flagged ``is_tail``."""
    matching_tails = tails.join(bars.select("symbol").distinct(), "symbol", "left_semi")
    return union_sources([bars, matching_tails.withColumn("is_tail", F.lit(True))])


def compute_next_tails(bars_with_tails: DataFrame) -> DataFrame:
    """Keep each symbol's latest bar plus a full lookback of earlier bars, regardless of gaps."""
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    return (
        bars_with_tails.withColumn("_age", F.row_number().over(latest_first))
        .filter(F.col("_age") <= MAX_LOOKBACK_SESSIONS + 1)
        .drop("_age", "is_tail")
    )


def compute_factor_changes(bars_with_tails: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the factor rows added or changed by the new bars, with ``change_type`` and ``is_gap``.

    Every session after a symbol's tail is an ``insert``, including gaps. The tail's last row is an
    ``update``, because its labels can now be computed.
    """
    aligned = align_to_calendar(bars_with_tails, calendar)
    panel = Panel(calendar, compute_instrument_ranges(bars_with_tails), aligned)
    trade_date = F.col("trade_date")
    tail_end = F.max(F.when(F.col("is_tail"), trade_date)).over(
        Window.partitionBy("symbol")
    )
    change_type = (
        F.when(trade_date == tail_end, "update")
        .when(trade_date < tail_end, None)
        .otherwise("insert")
    )
    columns = {"change_type": change_type, "is_gap": F.col("is_gap")}
    factor_rows = with_factors(panel, columns | standard_factors() | standard_labels())
    return factor_rows.filter(F.isnotnull("change_type"))

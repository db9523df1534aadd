"""Update a stored factor table incrementally, without recomputing history.

The store also holds the calendar and a short lookback window (tail) of each symbol's bars, so the
cost of an update depends only on the new bars.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.factors import FACTOR_NAMES
from barloom.operators.arrival import deduplicate_by_arrival
from barloom.operators.bars import normalize_bars
from barloom.operators.calendar import Calendar
from barloom.operators.incremental import (
    compute_factor_changes,
    compute_next_tails,
    merge_with_tails,
)
from barloom.operators.maintenance import is_after_calendar
from barloom.runtime.threads import run_concurrently
from barloom.sources.panel_store import read_calendar, write_calendar
from barloom.sources.store import Commit, Store

FACTORS = "factors"
LATE_BARS = "late_bars"
_TAILS = "tails"
_CALENDAR = "calendar"
_KEY_COLUMNS = ["symbol", "trade_date"]


def read_factors(store: Store) -> DataFrame:
    """Read the stored factor table."""
    return store.read(FACTORS).drop("change_type")


def upsert_factor_table(bars: DataFrame, target: Store) -> DataFrame:
    """Upsert factors for bars after the table's last date, or for all bars on the first run.

    The resulting table matches a full recomputation. Returns the changed rows with their
    ``change_type``. Reapplying the same bars changes no rows.
    """

    def upsert_changes(commit: Commit, changes: DataFrame) -> DataFrame:
        return commit.upsert(
            FACTORS, changes.drop("is_gap"), _KEY_COLUMNS, "trade_date"
        )

    return _apply_incremental_update(bars, target, upsert_changes)


def append_bar_factors(bars: DataFrame, target: Store) -> DataFrame:
    """Append factors for each new bar. Labels and gap rows are omitted, so no row is updated.

    Late-arriving bars for dates the table already covers get no factors and go to ``late_bars``.
    """

    def append_changes(commit: Commit, changes: DataFrame) -> DataFrame:
        if stored_calendar := _read_stored_calendar(target):
            commit.append(
                LATE_BARS,
                bars.filter(~is_after_calendar(stored_calendar)),
                "trade_date",
            )
        new_bars = changes.filter((F.col("change_type") == "insert") & ~F.col("is_gap"))
        return commit.append(
            FACTORS, new_bars.select(*_KEY_COLUMNS, *FACTOR_NAMES), "trade_date"
        )

    return _apply_incremental_update(bars, target, append_changes)


def _read_stored_calendar(target: Store) -> Calendar | None:
    return (
        read_calendar(target.spark, target.folder(_CALENDAR))
        if target.has(_CALENDAR)
        else None
    )


def _apply_incremental_update(
    bars: DataFrame,
    target: Store,
    write_changes: Callable[[Commit, DataFrame], DataFrame],
) -> DataFrame:
    bars = normalize_bars(bars).drop("amount")
    if stored_calendar := _read_stored_calendar(target):
        bars = bars.filter(is_after_calendar(stored_calendar))
        calendar, tails = stored_calendar.including(bars), target.read(_TAILS)
    else:
        calendar, tails = Calendar.of(bars), bars.drop("row_id").limit(0)

    series = merge_with_tails(deduplicate_by_arrival(bars, _KEY_COLUMNS), tails)
    with target.commit() as commit:
        written_df, *_ = run_concurrently(
            target.spark,
            [
                lambda: write_changes(commit, compute_factor_changes(series, calendar)),
                lambda: commit.upsert(_TAILS, compute_next_tails(series), ["symbol"]),
                lambda: write_calendar(calendar, commit.new_folder(_CALENDAR)),
            ],
        )
    return written_df

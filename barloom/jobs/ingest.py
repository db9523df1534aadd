"""Ingest vendor downloads into the bars table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.conventions import BENCHMARK, HISTORY_PERIOD, Period
from barloom.operators.bars import with_row_id
from barloom.operators.ingest import (
    get_first_fetch_date,
    ingest_benchmark,
    ingest_history,
    ingest_snapshots,
    skip_loaded_dates,
    get_symbol_universe,
)
from barloom.runtime.sizing import LookupTable
from barloom.runtime.threads import run_concurrently
from barloom.sources.bars_store import (
    append_bars,
    count_bars,
    read_bars,
    reload_bars,
    replace_symbol,
)
from barloom.sources.store import Store

log = logging.getLogger(__name__)

REJECTED_HISTORY = "rejected_history"
REJECTED_SNAPSHOTS = "rejected_snapshots"
REJECTED_INDEX = "rejected_index"


@dataclass(frozen=True)
class BackfillReport:
    requested_codes: int
    loaded_codes: int
    loaded_rows: int
    rejected_rows: int


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded and rejected rows."""

    loaded_rows: int = 0
    rejected_rows: int = 0


def import_bars(bars: DataFrame, target: Store, benchmark: str = BENCHMARK) -> None:
    """Initialize the bars table from already typed bars, without changing their values.

    The benchmark index is written to separate files so refreshing it never rewrites stock data.
    """
    bars = with_row_id(bars)
    is_benchmark = F.col("ts_code").eqNullSafe(benchmark)
    with target.commit() as commit:
        reload_bars(commit, bars.filter(~is_benchmark))
        append_bars(commit, bars.filter(is_benchmark))


def backfill_history(
    history: DataFrame,
    snapshots: DataFrame,
    target: Store,
    period: Period = HISTORY_PERIOD,
) -> BackfillReport:
    """Overwrite the bars table with historical bars for the stocks in the latest snapshot."""
    universe = LookupTable.of(get_symbol_universe(snapshots))
    bars, rejected_df = ingest_history(history, universe, period)
    with target.commit() as commit:
        loaded_df, rejected_count = run_concurrently(
            target.spark,
            [
                lambda: reload_bars(commit, bars),
                lambda: commit.replace(REJECTED_HISTORY, rejected_df).count(),
            ],
        )
    code_count, row_count = loaded_df.agg(
        F.count_distinct("ts_code"), F.count("*")
    ).first()
    report = BackfillReport(universe.size, code_count, row_count, rejected_count)
    log.info("Backfilled %s: %s", target.path, report)
    return report


def append_snapshots(snapshots: DataFrame, target: Store) -> LoadReport:
    """Append the first snapshot of each date not yet loaded. Write nothing if no date is new.

    Each date is committed atomically, so an interrupted load can safely be retried.
    """
    first_date = get_first_fetch_date(snapshots) or date.max
    new_snapshots = skip_loaded_dates(snapshots, read_bars(target, since=first_date))
    if new_snapshots is None:
        return LoadReport()
    bars, rejected_df = ingest_snapshots(new_snapshots)
    with target.commit() as commit:
        counts = run_concurrently(
            target.spark,
            [
                lambda: append_bars(commit, bars).count(),
                lambda: commit.upsert(
                    REJECTED_SNAPSHOTS, rejected_df, ["fetched_at"]
                ).count(),
            ],
        )
    return LoadReport(*counts)


def load_snapshots(snapshots: DataFrame, target: Store) -> tuple[LoadReport, int]:
    """Append snapshots and return the load report with the table's updated row count."""
    report = append_snapshots(snapshots, target)
    row_count = count_bars(target)
    log.info(
        "Loaded snapshots into %s: %s; it now has %d rows",
        target.path,
        report,
        row_count,
    )
    return report, row_count


def refresh_benchmark(
    index_df: DataFrame, target: Store, code: str = BENCHMARK
) -> LoadReport:
    """Overwrite the rows of benchmark index ``code`` without rewriting any stock files."""
    bars, rejected_df = ingest_benchmark(index_df, code)
    with target.commit() as commit:
        counts = run_concurrently(
            target.spark,
            [
                lambda: replace_symbol(commit, bars, code).count(),
                lambda: commit.replace(REJECTED_INDEX, rejected_df).count(),
            ],
        )
    report = LoadReport(*counts)
    log.info("Refreshed %s in %s: %s", code, target.path, report)
    return report

"""Rebuild the bars table and the panel from raw downloads in a single resumable run."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from barloom.conventions import BENCHMARK, HISTORY_PERIOD, Period
from barloom.jobs.export import export_market_panel
from barloom.jobs.ingest import append_snapshots, backfill_history, refresh_benchmark
from barloom.sources.bars_store import read_bars
from barloom.sources.store import Store
from barloom.sources.vendor import read_history, read_index, read_snapshots

log = logging.getLogger(__name__)

_PROGRESS_KEY = "rebuild"


@dataclass(frozen=True)
class Downloads:
    """The vendor's history, snapshot and index downloads."""

    history: DataFrame
    snapshots: DataFrame
    index: DataFrame

    @staticmethod
    def read(
        spark: SparkSession, history: str, snapshots: str, index: str
    ) -> Downloads:
        """Read all three downloads, failing on an invalid schema before any stage runs."""
        return Downloads(
            read_history(spark, history),
            read_snapshots(spark, snapshots),
            read_index(spark, index),
        )


def rebuild(
    downloads: Downloads,
    news: DataFrame,
    alpha: DataFrame,
    bars_store: Store,
    panel_store: Store,
    period: Period = HISTORY_PERIOD,
    benchmark: str = BENCHMARK,
    run_id: str | None = None,
) -> dict[str, int]:
    """Run all stages in order and return the number of rows written by each.

    Each stage commits a completion marker with its output, so a restart with the same ``run_id``
    skips completed stages. Without a ``run_id``, all stages rerun and produce the same result.
    """
    run_id = run_id or uuid4().hex
    history = downloads.history
    snapshots = downloads.snapshots
    index = downloads.index
    stages: list[tuple[str, Store, Callable[[], int]]] = [
        (
            "backfill",
            bars_store,
            lambda: backfill_history(
                history, snapshots, bars_store, period
            ).loaded_rows,
        ),
        (
            "snapshots",
            bars_store,
            lambda: append_snapshots(snapshots, bars_store).loaded_rows,
        ),
        (
            "benchmark",
            bars_store,
            lambda: refresh_benchmark(index, bars_store, benchmark).loaded_rows,
        ),
        (
            "panel",
            panel_store,
            lambda: export_market_panel(read_bars(bars_store), news, alpha, panel_store)
            .values()
            .count(),
        ),
    ]
    row_counts = {}
    for name, store, run_stage in stages:
        completed_stages = store.notes.get(_PROGRESS_KEY, {}).get(run_id, [])
        if name in completed_stages:
            log.info("Stage %s of rebuild %s is already done", name, run_id)
            continue
        with store.noting(_PROGRESS_KEY, {run_id: [*completed_stages, name]}):
            row_counts[name] = run_stage()
        log.info("Stage %s of rebuild %s wrote %d rows", name, run_id, row_counts[name])
    return row_counts

"""Queries that ingest vendor downloads and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.conventions import BAR_COLUMNS
from barloom.jobs.ingest import (
    backfill_history,
    import_bars,
    load_snapshots,
    refresh_benchmark,
)
from barloom.jobs.rebuild import Downloads, rebuild
from barloom.plans.inputs import create_scratch_store
from barloom.sources.bars_store import read_bars
from barloom.sources.panel_store import PanelStore
from barloom.sources.tables import load_table, table_path
from barloom.sources.vendor import read_history, read_index, read_snapshots


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the bars table from vendor history for all currently listed stocks."""
    history = read_history(spark, table_path(data_dir, "vendor_history"))
    snapshots = read_snapshots(spark, table_path(data_dir, "vendor_snapshots"))
    bars_store = create_scratch_store(spark, "bars")
    backfill_history(history, snapshots, bars_store)
    return read_bars(bars_store).select(*BAR_COLUMNS)


def snapshot_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first snapshot of each missing date to the bars table."""
    snapshots = read_snapshots(spark, table_path(data_dir, "vendor_snapshots"))
    bars_store = create_scratch_store(spark, "bars")
    import_bars(load_table(spark, data_dir, "stock_daily"), bars_store)
    load_snapshots(snapshots, bars_store)
    return read_bars(bars_store).select(*BAR_COLUMNS)


def benchmark_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the benchmark series in the bars table with a fresh download."""
    index = read_index(spark, table_path(data_dir, "vendor_index"))
    bars_store = create_scratch_store(spark, "bars")
    import_bars(load_table(spark, data_dir, "stock_daily"), bars_store)
    refresh_benchmark(index, bars_store)
    return read_bars(bars_store).select(*BAR_COLUMNS)


def vendor_to_panel_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the enriched panel from the raw vendor downloads."""
    downloads = Downloads.read(
        spark,
        history=table_path(data_dir, "vendor_history"),
        snapshots=table_path(data_dir, "vendor_snapshots"),
        index=table_path(data_dir, "vendor_index"),
    )
    news = load_table(spark, data_dir, "stock_news_sentiment")
    alpha = load_table(spark, data_dir, "stock_daily_alpha")
    panel_store = create_scratch_store(spark, "panel")
    rebuild(downloads, news, alpha, create_scratch_store(spark, "bars"), panel_store)
    return PanelStore(panel_store).values().drop("is_gap")

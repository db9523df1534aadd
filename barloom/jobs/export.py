"""Export stored bars as research panels and per-symbol CSV files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.conventions import ENRICHED_FIELDS, MINUTE
from barloom.functions.numbers import if_else
from barloom.functions.text import safe_symbol
from barloom.functions.times import parse_date
from barloom.operators.bars import validate_minute_bars
from barloom.operators.enrichment import (
    enrich_bars,
    build_market_calendar,
    build_market_instruments,
    build_market_panel,
)
from barloom.operators.panel import build_panel
from barloom.runtime.threads import run_concurrently
from barloom.sources.named_files import read_lines, replacing_folders
from barloom.sources.panel_store import PanelStore, write_calendar, write_instruments
from barloom.sources.store import Store
from barloom.sources.symbol_csv import write_by_symbol

log = logging.getLogger(__name__)

CSV, CALENDARS, INSTRUMENTS = HANDOFF_FOLDERS = ("csv", "calendars", "instruments")


@dataclass(frozen=True)
class ExportReport:
    """The output folder, row count and symbol count of a CSV export."""

    folder: str
    rows: int
    symbols: int


def export_enriched_csv(
    bars: DataFrame, news: DataFrame, alpha: DataFrame, export_dir: str
) -> ExportReport:
    """Write ``<export_dir>/csv/<symbol>.csv`` for each symbol, replacing any previous export."""
    export_df = _build_export_rows(bars, news, alpha)
    with replacing_folders(bars.sparkSession, export_dir, [CSV]) as staging:
        counts = write_by_symbol(export_df, f"{staging}/{CSV}")
    return _build_export_report(export_dir, *counts)


def publish_handoff(
    bars: DataFrame, news: DataFrame, alpha: DataFrame, export_dir: str
) -> ExportReport:
    """Publish the CSV export with ``calendars/day.txt`` and ``instruments/all.txt`` beside it."""
    export_df = _build_export_rows(bars, news, alpha)
    with replacing_folders(bars.sparkSession, export_dir, HANDOFF_FOLDERS) as staging:
        counts, *_ = run_concurrently(
            bars.sparkSession,
            [
                lambda: write_by_symbol(export_df, f"{staging}/{CSV}"),
                lambda: write_calendar(
                    build_market_calendar(bars), f"{staging}/{CALENDARS}"
                ),
                lambda: write_instruments(
                    build_market_instruments(bars), f"{staging}/{INSTRUMENTS}"
                ),
            ],
        )
    return _build_export_report(export_dir, *counts)


def build_handoff_manifest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each handoff file's header, data line count, date range and total traded amount."""
    line = F.col("line")
    csv_fields = F.split("line", ",")
    is_csv = F.col("file_path").startswith(f"{CSV}/")
    is_header = is_csv & F.col("is_first")
    tsv_fields = F.split("line", "\t")
    last_date = parse_date(
        if_else(is_csv, F.get(csv_fields, 0), F.try_element_at(tsv_fields, F.lit(-1)))
    )
    first_date = F.coalesce(
        parse_date(F.try_element_at(tsv_fields, F.lit(-2))), last_date
    )
    amount = F.when(
        is_csv,
        F.get(csv_fields, 1 + ENRICHED_FIELDS.index("amount")).try_cast("double"),
    )
    return (
        read_lines(spark, export_dir, HANDOFF_FOLDERS)
        .groupBy("file_path")
        .agg(
            F.max(F.when(is_header, line)).alias("header"),
            F.count(F.when(~is_header, line)).alias("data_lines"),
            F.min(first_date).alias("first_date"),
            F.max(last_date).alias("last_date"),
            F.sum(amount).alias("amount_sum"),
        )
    )


def export_market_panel(
    bars: DataFrame, news: DataFrame, alpha: DataFrame, target: Store
) -> PanelStore:
    """Publish the enriched daily panel, overwriting any existing one."""
    panel_store = PanelStore(target)
    panel_store.replace(build_market_panel(bars, news, alpha))
    return panel_store


def export_minute_panel(minute_bars: DataFrame, target: Store) -> PanelStore:
    """Publish the one-minute panel with its own calendar, leaving any daily panel unchanged."""
    bars, rejected_df = validate_minute_bars(minute_bars)
    panel_store = PanelStore(target, MINUTE)
    panel_store.replace(build_panel(bars, MINUTE), rejected_df)
    return panel_store


def _build_export_rows(bars: DataFrame, news: DataFrame, alpha: DataFrame) -> DataFrame:
    enriched_bars = enrich_bars(bars, news, alpha).withColumn(
        "symbol", safe_symbol("ts_code")
    )
    return enriched_bars.filter(F.col("symbol") != "")


def _build_export_report(
    export_dir: str, symbol_count: int, row_count: int
) -> ExportReport:
    report = ExportReport(f"{export_dir.rstrip('/')}/{CSV}", row_count, symbol_count)
    log.info("Exported enriched bars: %s", report)
    return report

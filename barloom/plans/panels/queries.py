"""Queries that enrich bars and build, fix and update panels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.conventions import ENRICHED_FIELDS, MINUTE, MINUTE_FIELDS
from barloom.functions.times import COMMON_TIMESTAMP_FORMATS
from barloom.jobs.convert import (
    ConversionFilter,
    build_by_field,
    build_from_lines,
    fix_from_lines,
    update_from_lines,
)
from barloom.jobs.export import (
    export_enriched_csv,
    export_market_panel,
    export_minute_panel,
    build_handoff_manifest,
    publish_handoff,
)
from barloom.operators import enrichment, maintenance, panel
from barloom.operators.bars import normalize_bars
from barloom.operators.calendar import Calendar, with_adjacent_dates
from barloom.operators.columns import union_sources
from barloom.plans.inputs import (
    load_bars_and_scores,
    load_daily_panel,
    create_scratch_store,
)
from barloom.runtime.scratch import materialize, scratch_folder
from barloom.runtime.sizing import LookupTable
from barloom.runtime.threads import run_concurrently
from barloom.sources.bar_files import (
    DAILY_FOLDER,
    HISTORY_FOLDER,
    BarFileFormat,
    parse_bar_archive,
    read_bar_files,
    validate_lines,
)
from barloom.sources.panel_store import (
    PanelStore,
    read_calendar,
    read_instruments,
    write_calendar,
    write_instruments,
)
from barloom.sources.symbol_csv import read_by_symbol
from barloom.sources.tables import load_table

TRIAL_SELECTION = ConversionFilter(
    include=" close, volume,,turnover ,spread", exclude="volume", symbol_limit=10
)
MINUTE_PARQUET_FORMAT = BarFileFormat(
    ".parquet",
    fields=MINUTE_FIELDS,
    frequency=MINUTE,
    date_spellings=["yyyy-MM-dd HH:mm:ss"],
)
EXTERNAL_FEED_FORMAT = BarFileFormat(
    fields=None, frequency=MINUTE, date_spellings=COMMON_TIMESTAMP_FORMATS
)


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sentiment per stock and day from all scored news."""
    return enrichment.aggregate_daily_sentiment(
        load_table(spark, data_dir, "stock_news_sentiment")
    )


def enriched_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bars with sentiment and alpha scores to one CSV per symbol and read them back."""
    report = export_enriched_csv(
        *load_bars_and_scores(spark, data_dir), _new_export_path(spark)
    )
    return read_by_symbol(spark, report.folder)


def handoff_folder_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-symbol CSV files, calendar and instrument list and return the manifest."""
    export_path = _new_export_path(spark)
    publish_handoff(*load_bars_and_scores(spark, data_dir), export_path)
    return build_handoff_manifest(spark, export_path)


def market_panel_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched research panel and read its values back."""
    return _read_panel_values(_export_panel(spark, data_dir))


def exported_files_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the per-symbol CSV export into a panel, as a downstream consumer would."""
    report = export_enriched_csv(
        *load_bars_and_scores(spark, data_dir), _new_export_path(spark)
    )
    panel_store = PanelStore(create_scratch_store(spark, "panel"))
    build_from_lines(read_bar_files(spark, report.folder), panel_store)
    return _read_panel_values(panel_store)


def intraday_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the one-minute panel and read its values back."""
    minute_bars = load_table(spark, data_dir, "minute_bars")
    return _read_panel_values(
        export_minute_panel(minute_bars, create_scratch_store(spark, "panel"))
    )


def intraday_panel_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the one-minute panel with new minutes and symbols from the landed Parquet files."""
    minute_bars = load_table(spark, data_dir, "minute_bars")
    panel_store = export_minute_panel(minute_bars, create_scratch_store(spark, "panel"))
    files = load_table(spark, data_dir, "minute_files")
    update_from_lines(
        parse_bar_archive(files, MINUTE_PARQUET_FORMAT, use_symbol_column=True),
        panel_store,
    )
    return _read_panel_values(panel_store)


def header_fields_panel_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a panel from an external minute feed, inferring the fields from the file headers."""
    panel_store = PanelStore(create_scratch_store(spark, "panel"), MINUTE)
    files = load_table(spark, data_dir, "minute_files")
    build_by_field(parse_bar_archive(files, EXTERNAL_FEED_FORMAT), panel_store)
    return _read_panel_values(panel_store)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar file and read back each session with its index and adjacent dates."""
    path = f"{scratch_folder(spark, 'lists')}/calendar"
    write_calendar(Calendar.of(load_table(spark, data_dir, "stock_daily")), path)
    return with_adjacent_dates(read_calendar(spark, path))


def instrument_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the instrument list and read back each symbol's date range with calendar offsets."""
    bars = normalize_bars(load_table(spark, data_dir, "stock_daily"))
    path = f"{scratch_folder(spark, 'lists')}/instruments"
    write_instruments(
        panel.compute_instrument_ranges(bars.filter(F.col("symbol") != "")), path
    )
    return panel.with_offsets(read_instruments(spark, path), Calendar.of(bars))


def aligned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated bars with a gap row for each of a symbol's missing sessions."""
    return load_daily_panel(spark, data_dir).values


def panel_field_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the panel into one dense float32 series per symbol and field for numeric tools."""
    return panel.collect_field_series(load_daily_panel(spark, data_dir))


def suspension_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listed stock's trading gaps and the price change when trading resumes."""
    return panel.find_gaps(load_daily_panel(spark, data_dir))


def bar_files_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed bar files into one typed table, quarantining invalid rows."""
    valid_df, rejected_df = validate_lines(
        materialize(_load_landed_lines(spark, data_dir))
    )
    rejected_df.drop(*ENRICHED_FIELDS).write.parquet(
        f"{scratch_folder(spark, 'lines')}/rejected"
    )
    return valid_df.drop("landed_on")


def panel_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new panel from all landed bar files and return its values."""
    panel_store = PanelStore(create_scratch_store(spark, "panel"))
    build_from_lines(_load_landed_lines(spark, data_dir), panel_store)
    return _read_panel_values(panel_store)


def panel_trial_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial build limited to the first ten symbols and three fields."""
    panel_store = PanelStore(create_scratch_store(spark, "panel"))
    build_from_lines(_load_landed_lines(spark, data_dir), panel_store, TRIAL_SELECTION)
    return _read_panel_values(panel_store)


def panel_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel, then overwrite the series of symbols that have a corrected history."""
    panel_store = _export_panel(spark, data_dir)
    fix_from_lines(_load_landed_lines(spark, data_dir, HISTORY_FOLDER), panel_store)
    return _read_panel_values(panel_store)


def panel_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel, then append new sessions and symbols from the daily files."""
    panel_store = _export_panel(spark, data_dir)
    update_from_lines(_load_landed_lines(spark, data_dir, DAILY_FOLDER), panel_store)
    return _read_panel_values(panel_store)


def panel_fix_then_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a fix whose date ranges differ from the instrument list, then update the panel."""
    path = _export_panel(spark, data_dir).store.path
    files = load_table(spark, data_dir, "correction_files")
    fix_from_lines(
        parse_bar_archive(files, folder=HISTORY_FOLDER), PanelStore.at(spark, path)
    )
    panel_store = PanelStore.at(spark, path)
    update_from_lines(parse_bar_archive(files, folder=DAILY_FOLDER), panel_store)
    end_dates = panel_store.instruments().select(
        "symbol", F.col("end_datetime").alias("listed_end")
    )
    return _read_panel_values(panel_store).join(end_dates, "symbol")


def calendar_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dates in the daily files extend the calendar and which arrive too late."""
    stored_calendar = Calendar.of(load_table(spark, data_dir, "stock_daily"))
    keys = _load_landed_keys(spark, data_dir, DAILY_FOLDER)
    date_counts = LookupTable.of(keys.groupBy("trade_date").count()).rows
    extended_calendar = maintenance.extend_calendar(stored_calendar, date_counts)
    write_calendar(extended_calendar, f"{scratch_folder(spark, 'lists')}/calendar")
    return maintenance.classify_calendar_dates(
        stored_calendar, extended_calendar, date_counts
    )


def instrument_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the instrument list in update mode (daily files) and in fix mode (history files)."""
    stored_instruments = enrichment.build_market_instruments(
        load_table(spark, data_dir, "stock_daily")
    )
    output_dir = scratch_folder(spark, "lists")

    def run_merge(mode: str, folder: str) -> DataFrame:
        incoming_ranges = panel.compute_instrument_ranges(
            _load_landed_keys(spark, data_dir, folder)
        )
        merged_df = materialize(
            maintenance.merge_instruments(stored_instruments, incoming_ranges, mode)
        )
        write_instruments(merged_df, f"{output_dir}/{mode}")
        return merged_df.select(F.lit(mode).alias("merge_mode"), "*")

    merge_tasks = [
        partial(run_merge, "update", DAILY_FOLDER),
        partial(run_merge, "fix", HISTORY_FOLDER),
    ]
    return union_sources(run_concurrently(spark, merge_tasks))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming rows that an update accepts or drops, by symbol and reason."""
    bars = load_table(spark, data_dir, "stock_daily")
    keys = _load_landed_keys(spark, data_dir, DAILY_FOLDER)
    return maintenance.count_line_outcomes(
        keys, enrichment.build_market_instruments(bars), Calendar.of(bars)
    )


def _new_export_path(spark: SparkSession) -> str:
    return f"{scratch_folder(spark, 'export')}/delivery"


def _export_panel(spark: SparkSession, data_dir: str) -> PanelStore:
    return export_market_panel(
        *load_bars_and_scores(spark, data_dir), create_scratch_store(spark, "panel")
    )


def _read_panel_values(stored: PanelStore) -> DataFrame:
    return stored.values().drop("is_gap")


def _load_landed_lines(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    fields: Sequence[str] = ENRICHED_FIELDS,
) -> DataFrame:
    files = load_table(spark, data_dir, "bar_files")
    return parse_bar_archive(files, BarFileFormat(fields=fields), folder)


def _load_landed_keys(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return validate_lines(
        _load_landed_lines(spark, data_dir, folder, fields=())
    ).accepted

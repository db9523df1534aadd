"""Commands that export, convert and maintain panels."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from barloom.cli.options import (
    add_bars_source,
    add_command,
    add_score_sources,
    read_bars_source,
)
from barloom.conventions import DAILY, Frequency
from barloom.functions.times import COMMON_TIMESTAMP_FORMATS
from barloom.jobs import convert, export
from barloom.jobs.factor_store import upsert_factor_table
from barloom.operators.columns import split_names
from barloom.sources.bar_files import BarFileFormat, parse_bar_archive, read_bar_files
from barloom.sources.panel_store import PanelStore
from barloom.sources.store import Store
from barloom.sources.tables import read_table

_CONVERT_MODES = {
    "full": convert.build_from_lines,
    "by-field": convert.build_by_field,
    "fix": convert.fix_from_lines,
    "update": convert.update_from_lines,
}


def add_commands(subparsers: Action) -> None:
    handlers = {
        "export-csv": _export_csv,
        "handoff": _handoff,
        "export-panel": _export_panel,
    }
    for name, handler in handlers.items():
        parser = add_command(subparsers, name, handler)
        add_bars_source(parser)
        add_score_sources(parser)
        parser.add_argument("--target", required=True, help="the folder to publish in")

    parser = add_command(subparsers, "export-minutes", _export_minutes)
    parser.add_argument(
        "--source", required=True, help="minute bars: a Parquet path or table:NAME"
    )
    parser.add_argument("--target", required=True, help="the panel store")

    _add_converter_options(add_command(subparsers, "convert", _convert))

    parser = add_command(subparsers, "update-factors", _update_factors)
    add_bars_source(parser)
    parser.add_argument("--target", required=True, help="the factor store")


def _add_converter_options(parser: ArgumentParser) -> None:
    parser.add_argument("mode", choices=_CONVERT_MODES)
    parser.add_argument(
        "--source", required=True, help="a bar file, or a folder of them"
    )
    parser.add_argument(
        "--archive", action="store_true", help="the source is a table of files"
    )
    parser.add_argument("--folder", help="take only this folder of an archive")
    parser.add_argument("--target", required=True, help="the panel store")
    parser.add_argument("--suffix", default=".csv", help=".csv (default) or .parquet")
    parser.add_argument(
        "--frequency", type=Frequency.named, default=DAILY, help="day, 1min, ..."
    )
    parser.add_argument("--date-column", default="date")
    parser.add_argument("--symbol-column", default="symbol", help="read in update mode")
    parser.add_argument(
        "--date-formats",
        type=lambda text: (
            COMMON_TIMESTAMP_FORMATS if text == "common" else split_names(text)
        ),
        default=(),
        help='spellings such as "yyyy/MM/dd,yyyyMMdd", or "common" (default: ISO only)',
    )
    parser.add_argument(
        "--fields", type=split_names, help="default: all that the headers name"
    )
    parser.add_argument("--include", default="", help="comma-separated fields to keep")
    parser.add_argument(
        "--exclude", default="", help="fields to drop, unless --include is given"
    )
    parser.add_argument(
        "--limit-symbols", type=int, help="convert only the first so many"
    )


def _export_csv(spark: SparkSession, options: Namespace) -> None:
    """Export one CSV file of enriched bars per symbol."""
    report = export.export_enriched_csv(*_read_sources(spark, options), options.target)
    print(f"Wrote {report.rows} rows of {report.symbols} symbols to {report.folder}")


def _handoff(spark: SparkSession, options: Namespace) -> None:
    """Publish the CSV files, calendar and instrument list under stable names for consumers."""
    report = export.publish_handoff(*_read_sources(spark, options), options.target)
    print(
        f"Published {report.rows} rows of {report.symbols} symbols in {options.target}"
    )


def _export_panel(spark: SparkSession, options: Namespace) -> None:
    """Build the enriched daily panel from the bars, news and alpha tables."""
    _print_panel_summary(
        export.export_market_panel(
            *_read_sources(spark, options), Store(spark, options.target)
        )
    )


def _read_sources(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    bars_df = read_bars_source(spark, options.bars)
    return bars_df, read_table(spark, options.news), read_table(spark, options.alpha)


def _export_minutes(spark: SparkSession, options: Namespace) -> None:
    """Build the one-minute panel from a table of minute bars."""
    minute_bars_df = read_table(spark, options.source)
    _print_panel_summary(
        export.export_minute_panel(minute_bars_df, Store(spark, options.target))
    )


def _convert(spark: SparkSession, options: Namespace) -> None:
    """Build, fix or update a panel from landed bar files."""
    file_format = BarFileFormat(
        options.suffix,
        options.date_column,
        options.symbol_column,
        options.fields,
        options.frequency,
        options.date_formats,
    )
    is_update = options.mode == "update"
    if options.archive:
        archive_df = read_table(spark, options.source)
        lines = parse_bar_archive(archive_df, file_format, options.folder, is_update)
    else:
        lines = read_bar_files(spark, options.source, file_format, is_update)
    target = PanelStore.at(spark, options.target, options.frequency)
    conversion_filter = convert.ConversionFilter(
        options.include, options.exclude, options.limit_symbols
    )
    _CONVERT_MODES[options.mode](lines, target, conversion_filter)
    _print_panel_summary(target)


def _update_factors(spark: SparkSession, options: Namespace) -> None:
    """Build a stored factor table, or incrementally update it with new sessions."""
    bars_df = read_bars_source(spark, options.bars)
    print(
        f"Changed {upsert_factor_table(bars_df, Store(spark, options.target)).count()} rows."
    )


def _print_panel_summary(stored: PanelStore) -> None:
    panel = stored.read()
    print(
        f"The panel has {panel.width} symbols on a calendar of {panel.calendar.size}."
    )

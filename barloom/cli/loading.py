"""Commands that ingest vendor data."""

from __future__ import annotations

from argparse import Action, Namespace
from datetime import date

from pyspark.sql import SparkSession

from barloom.cli.options import add_command, add_period, add_score_sources
from barloom.conventions import BENCHMARK, HISTORY_PERIOD
from barloom.jobs import ingest
from barloom.jobs.rebuild import Downloads, rebuild
from barloom.sources.store import Store
from barloom.sources.tables import read_table
from barloom.sources.vendor import read_history, read_index, read_snapshots

_INPUT_PATH_HELP = "a CSV file, a folder of them, or a .parquet path"


def add_commands(subparsers: Action) -> None:
    parser = add_command(subparsers, "import-bars", _import_bars)
    parser.add_argument(
        "--source", required=True, help="typed bars: a Parquet path or table:NAME"
    )
    parser.add_argument("--target", required=True, help="the bars store")

    parser = add_command(subparsers, "backfill", _backfill)
    parser.add_argument(
        "--source", required=True, help=f"stock histories: {_INPUT_PATH_HELP}"
    )
    parser.add_argument(
        "--listing", required=True, help="snapshots; the latest lists the stocks"
    )
    parser.add_argument(
        "--listing-date", type=date.fromisoformat, help="if they aren't stamped"
    )
    parser.add_argument("--target", required=True, help="the bars store")
    add_period(parser, "--period", HISTORY_PERIOD, "the dates to load")

    parser = add_command(subparsers, "load-snapshot", _load_snapshot)
    parser.add_argument(
        "--source", required=True, help=f"market snapshots: {_INPUT_PATH_HELP}"
    )
    parser.add_argument("--target", required=True, help="the bars store")
    parser.add_argument(
        "--trade-date", type=date.fromisoformat, help="default: every stamped date"
    )

    parser = add_command(subparsers, "refresh-benchmark", _refresh_benchmark)
    parser.add_argument(
        "--source", required=True, help=f"the index series: {_INPUT_PATH_HELP}"
    )
    parser.add_argument("--target", required=True, help="the bars store")
    parser.add_argument(
        "--code", default=BENCHMARK, help="the index's code (default: %(default)s)"
    )

    parser = add_command(subparsers, "rebuild", _rebuild)
    for source_name in ("history", "snapshots", "index"):
        parser.add_argument(f"--{source_name}", required=True, help=_INPUT_PATH_HELP)
    add_score_sources(parser)
    parser.add_argument("--bars", required=True, help="the bars store")
    parser.add_argument("--panel", required=True, help="the panel store")
    parser.add_argument(
        "--code", default=BENCHMARK, help="the index's code (default: %(default)s)"
    )
    parser.add_argument(
        "--run-id", help="repeat a stopped run's id to skip its finished stages"
    )
    add_period(parser, "--period", HISTORY_PERIOD, "the history to load")


def _import_bars(spark: SparkSession, options: Namespace) -> None:
    """Initialize a bars store from an existing table of bars."""
    ingest.import_bars(read_table(spark, options.source), Store(spark, options.target))


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Reload the whole bars table from the histories of all listed stocks."""
    history_df = read_history(spark, options.source)
    listing_df = read_snapshots(spark, options.listing, options.listing_date)
    report = ingest.backfill_history(
        history_df, listing_df, Store(spark, options.target), options.period
    )
    print(
        f"Loaded {report.loaded_codes} of {report.requested_codes} requested codes: "
        f"{report.loaded_rows} rows, and {report.rejected_rows} set aside."
    )


def _load_snapshot(spark: SparkSession, options: Namespace) -> None:
    """Append market snapshots to the bars table, unless their date is already loaded."""
    snapshots_df = read_snapshots(spark, options.source, options.trade_date)
    report, total_rows = ingest.load_snapshots(
        snapshots_df, Store(spark, options.target)
    )
    status = (
        f"Appended {report.loaded_rows} rows" if report.loaded_rows else "No new date"
    )
    print(f"{status}; the table has {total_rows} rows.")


def _refresh_benchmark(spark: SparkSession, options: Namespace) -> None:
    """Replace the benchmark index's series inside the bars table."""
    index_df = read_index(spark, options.source)
    report = ingest.refresh_benchmark(
        index_df, Store(spark, options.target), options.code
    )
    print(f"Inserted {report.loaded_rows} rows, and {report.rejected_rows} set aside.")


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the bars table and the enriched panel from the raw downloads."""
    row_counts = rebuild(
        Downloads.read(spark, options.history, options.snapshots, options.index),
        read_table(spark, options.news),
        read_table(spark, options.alpha),
        Store(spark, options.bars),
        Store(spark, options.panel),
        options.period,
        options.code,
        options.run_id,
    )
    for stage, row_count in row_counts.items():
        print(f"{stage}: {row_count} rows")

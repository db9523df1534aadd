"""Commands that run Structured Streaming jobs."""

from __future__ import annotations

from argparse import Action, Namespace

from pyspark.sql import SparkSession

from barloom.cli.options import add_command, add_score_sources
from barloom.sources.tables import read_table
from barloom.streaming import aggregates, loads
from barloom.streaming.micro_batches import Sink, read_landing_stream

# Maps each stream name to its source table and the function that starts its query.
_STREAMS = {
    "snapshots": ("vendor_snapshots", loads.start_snapshot_load),
    "enrichment": ("stock_daily", loads.start_bar_enrichment),
    "panel": ("bar_files", loads.start_panel_update),
    "factors": ("stock_daily", loads.start_factors),
    "sentiment": ("stock_news_sentiment", aggregates.start_daily_sentiment),
    "instruments": ("stock_daily", aggregates.start_instrument_ranges),
    "top-picks": ("stock_daily_alpha", aggregates.start_top_picks),
}


def add_commands(subparsers: Action) -> None:
    stream_parsers = add_command(subparsers, "stream", _stream).add_subparsers(
        dest="stream", required=True
    )
    for name, (table, start_query) in _STREAMS.items():
        parser = stream_parsers.add_parser(
            name, help=start_query.__doc__.splitlines()[0]
        )
        parser.add_argument(
            "--landing", required=True, help=f"where {table} Parquet files land"
        )
        parser.add_argument("--target", required=True, help="the store to keep current")
        parser.add_argument(
            "--checkpoint", required=True, help="a shared folder for progress"
        )
        parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        if start_query is loads.start_bar_enrichment:
            add_score_sources(parser)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Process the files that have landed since the last run, once or continuously."""
    table, start_query = _STREAMS[options.stream]
    static_dfs = {
        name: read_table(spark, getattr(options, name))
        for name in ("news", "alpha")
        if name in options
    }
    sink = Sink(options.target, options.checkpoint, options.every)
    start_query(
        read_landing_stream(spark, options.landing, table), sink, **static_dfs
    ).awaitTermination()

"""Streaming append jobs. Each micro-batch runs the same code as the corresponding batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barloom.conventions import ENRICHED_FIELDS
from barloom.jobs.convert import update_from_lines
from barloom.jobs.factor_store import append_bar_factors
from barloom.jobs.ingest import append_snapshots
from barloom.operators.enrichment import enrich_bars
from barloom.sources.bar_files import DAILY_FOLDER, parse_bar_archive
from barloom.sources.panel_store import PanelStore
from barloom.sources.store import Store
from barloom.streaming.micro_batches import Sink, start

ENRICHED_BARS = "enriched_bars"


def start_snapshot_load(snapshots: DataFrame, sink: Sink) -> StreamingQuery:
    """Append each new date's first snapshot to the bars table. Snapshots must not span batches."""
    return start(snapshots, sink, append_snapshots)


def start_bar_enrichment(
    bars: DataFrame, sink: Sink, news: DataFrame, alpha: DataFrame
) -> StreamingQuery:
    """Enrich and append incoming bars, reading scores only for each batch's date range."""

    def append_batch(batch: DataFrame, store: Store) -> None:
        min_date, max_date = batch.agg(F.min("trade_date"), F.max("trade_date")).first()
        in_date_range = F.col("trade_date").between(F.lit(min_date), F.lit(max_date))
        enriched = enrich_bars(
            batch, news.filter(in_date_range), alpha.filter(in_date_range)
        ).select(
            "row_id", F.col("ts_code").alias("symbol"), "trade_date", *ENRICHED_FIELDS
        )
        with store.commit() as commit:
            commit.append(ENRICHED_BARS, enriched, "trade_date")

    return start(bars, sink, append_batch)


def start_panel_update(files: DataFrame, sink: Sink) -> StreamingQuery:
    """Update a panel from daily deliveries of archived bar files.

    Deliveries must arrive in order and must not span batches.
    """

    def update_panel(batch: DataFrame, store: Store) -> None:
        update_from_lines(batch, PanelStore(store), delivery="landed_on")

    return start(parse_bar_archive(files, folder=DAILY_FOLDER), sink, update_panel)


def start_factors(bars: DataFrame, sink: Sink) -> StreamingQuery:
    """Append factors for incoming bars. Dates must arrive in order and must not span batches.

    A symbol's windows depend on the dates of all other symbols, which per-key state cannot access.
    The calendar and the lookback rows are therefore kept in the store and committed with the factors.
    """
    return start(bars, sink, append_bar_factors)

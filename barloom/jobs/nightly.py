"""Nightly job: load new snapshots, extend the panel and publish picks for each new date.

Each step derives its pending work from its own target. An interrupted job therefore resumes from
the first unfinished date on the next run, and a run with no new data is a no-op.
"""

from __future__ import annotations

import logging
from concurrent.futures import Future
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.conventions import SCORE_FIELDS, Period
from barloom.functions.factors import (
    FACTOR_NAMES,
    MAX_LOOKBACK_SESSIONS,
    standard_factors,
)
from barloom.jobs.convert import extend_panel
from barloom.jobs.ingest import append_snapshots
from barloom.jobs.research import get_model_as_of_date
from barloom.models.boosting import TreeModel
from barloom.models.classifier import top_picks
from barloom.operators.bars import normalize_bars
from barloom.operators.columns import fill_missing
from barloom.operators.enrichment import enrich_deduplicated_bars
from barloom.operators.panel import Panel, with_factors
from barloom.sources.bars_store import read_bars
from barloom.sources.panel_store import PanelStore
from barloom.sources.store import Store

log = logging.getLogger(__name__)

PICKS = "picks"
_PUBLISH_WATERMARK_KEY = "published_through"
_MIN_SESSION_DATE = date(1900, 1, 1)


def run_nightly(
    snapshots: DataFrame,
    bars_store: Store,
    panel_store: PanelStore,
    model_store: Store | Future[Store],
    picks_store: Store,
    k: int = 10,
    news: DataFrame | None = None,
    alpha: DataFrame | None = None,
) -> None:
    """Run all three steps. An enriched panel also requires the ``news`` and ``alpha`` tables.

    Only the last step needs the classifier, so ``model_store`` may be a training job's future.
    """
    log.info("Snapshots: %s", append_snapshots(snapshots, bars_store))
    catch_up_panel(bars_store, panel_store, news, alpha)
    publish_picks(
        panel_store,
        model_store.result() if isinstance(model_store, Future) else model_store,
        picks_store,
        k,
    )


def catch_up_panel(
    bars_store: Store,
    panel_store: PanelStore,
    news: DataFrame | None = None,
    alpha: DataFrame | None = None,
) -> None:
    """Extend the panel with stored bars dated after its last calendar session."""
    since = _day_after(panel_store.calendar().last_time())
    new_bars = read_bars(bars_store, since)
    if new_bars.isEmpty():
        return
    if set(SCORE_FIELDS).isdisjoint(panel_store.values().columns):
        extend_panel(normalize_bars(new_bars), panel_store, ["row_id"])
    elif news is None or alpha is None:
        raise ValueError("Extending an enriched panel takes the news and alpha tables")
    else:
        is_new = F.col("trade_date") >= since
        enriched_bars = enrich_deduplicated_bars(
            new_bars, news.filter(is_new), alpha.filter(is_new)
        )
        extend_panel(enriched_bars, panel_store, ["row_id"])


def publish_picks(
    panel_store: PanelStore, model_store: Store, picks_store: Store, k: int = 10
) -> None:
    """Append the saved classifier's top ``k`` picks for each date after the publish watermark.

    The watermark defaults to the model's as-of date. Factors have no look-ahead, so all pending
    dates are scored in one pass over those sessions and their lookback window, with the same
    result as scoring each date separately.
    """
    calendar = panel_store.calendar()
    watermark = picks_store.notes.get(_PUBLISH_WATERMARK_KEY)
    start = _day_after(
        date.fromisoformat(watermark)
        if watermark
        else get_model_as_of_date(model_store)
    )
    pending = calendar.positions(Period(start, date.max))
    if not pending and picks_store.has(PICKS):
        return

    lookback_start = (
        calendar.time_at(max(pending.start - MAX_LOOKBACK_SESSIONS, 0))
        if pending
        else start
    )
    recent_panel = Panel(
        calendar, panel_store.instruments(), panel_store.values(since=lookback_start)
    )
    factors_df = with_factors(
        recent_panel,
        {"is_gap": F.col("is_gap"), **standard_factors()},
        MAX_LOOKBACK_SESSIONS,
    )
    candidates = factors_df.filter((F.col("trade_date") >= start) & ~F.col("is_gap"))
    picks = top_picks(
        TreeModel.load(model_store), fill_missing(candidates, FACTOR_NAMES), k
    )
    new_watermark = str(calendar.last_time()) if pending else watermark
    with picks_store.noting(
        _PUBLISH_WATERMARK_KEY, new_watermark
    ), picks_store.commit() as commit:
        commit.append(PICKS, picks)
    log.info("Published picks for %d new dates in %s", len(pending), picks_store.path)


def _day_after(day: date | None) -> date:
    return day + timedelta(days=1) if day else _MIN_SESSION_DATE

"""Stateful streams that maintain a running aggregate per key and upsert the changed keys.

No watermarks are used, because late data must update its date regardless of the delay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barloom.operators.bars import normalize_bars
from barloom.operators.enrichment import BAR_KEY, aggregate_daily_sentiment
from barloom.operators.selection import SCORE_KEY, select_top_k, get_first_valid_scores
from barloom.runtime.scratch import materialize
from barloom.sources.store import Store
from barloom.streaming.micro_batches import Sink, start

SENTIMENT = "sentiment"
INSTRUMENTS = "instruments"
TOP_PICKS = "top_picks"
_PICK_LIST_KEY = ["strategy_name", "trade_date"]


def start_daily_sentiment(news: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain each stock's daily mean sentiment. News may arrive out of order."""
    daily_sentiment = aggregate_daily_sentiment(
        news, F.max("received_at").alias("last_received_at")
    )
    return start(daily_sentiment, sink, _make_upsert(SENTIMENT, BAR_KEY))


def start_instrument_ranges(bars: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain each symbol's date range and latest close. Bars may arrive out of order."""
    latest_bar_order = F.struct(-F.unix_date("trade_date"), "row_id")
    instruments = (
        normalize_bars(bars)
        .groupBy("symbol")
        .agg(
            F.min("trade_date").alias("start_datetime"),
            F.max("trade_date").alias("end_datetime"),
            F.count("*").alias("bar_rows"),
            F.min_by("close", latest_bar_order).alias("last_close"),
        )
    )
    return start(instruments, sink, _make_upsert(INSTRUMENTS, ["symbol"]))


def start_top_picks(alpha: DataFrame, sink: Sink, k: int = 5) -> StreamingQuery:
    """Maintain the top ``k`` picks per strategy and date. Scores must arrive in ``row_id`` order.

    The streaming state retains each symbol's first score, so scores never change. The new top ``k``
    is therefore always a subset of the stored top ``k`` combined with the batch's top ``k``.
    """

    def merge_top_picks(scores: DataFrame, store: Store) -> None:
        top_picks = select_top_k(scores, k, _PICK_LIST_KEY)
        if store.has(TOP_PICKS):
            batch_picks = materialize(top_picks)
            existing_picks = store.read(TOP_PICKS).join(
                batch_picks, _PICK_LIST_KEY, "left_semi"
            )
            top_picks = select_top_k(
                existing_picks.unionByName(batch_picks).dropDuplicates(SCORE_KEY),
                k,
                _PICK_LIST_KEY,
            )
        _make_upsert(TOP_PICKS, _PICK_LIST_KEY)(top_picks, store)

    return start(get_first_valid_scores(alpha), sink, merge_top_picks)


def _make_upsert(
    table: str, key_columns: Sequence[str]
) -> Callable[[DataFrame, Store], None]:
    def upsert(updates: DataFrame, store: Store) -> None:
        with store.commit() as commit:
            commit.upsert(
                table,
                updates,
                key_columns,
                "trade_date" if "trade_date" in key_columns else None,
            )

    return upsert

"""Test streaming queries with a restart per batch and failures injected before and after commit."""

from __future__ import annotations

from contextlib import contextmanager
from functools import partial
from math import nan
from pathlib import Path
from unittest.mock import patch

import pytest

from barloom.functions.factors import FACTOR_NAMES
from barloom.jobs.factor_store import read_factors
from barloom.jobs.ingest import REJECTED_SNAPSHOTS, import_bars
from barloom.operators.bars import build_price_panel
from barloom.operators.datasets import factor_table
from barloom.runtime.files import Location
from barloom.sources.bars_store import read_bars
from barloom.sources.panel_store import PanelStore
from barloom.streaming import aggregates, loads
from barloom.streaming.micro_batches import Sink, read_landing_stream
from tests.builders import (
    at,
    make_bar,
    day,
    make_quote,
    reopen_store,
    score,
    stopped_before_publishing,
    table,
    write_table,
)
from tests.comparison import assert_same_rows, collect_sorted_rows


@contextmanager
def stopped_after_publishing():
    """Inject a failure after a batch is committed to the store but before Spark checkpoints it."""
    original_publish = Location.publish_text

    def publish_then_fail(*args):
        original_publish(*args)
        raise OSError("simulated stop")

    with patch.object(Location, "publish_text", publish_then_fail):
        with pytest.raises(Exception, match="simulated stop"):
            yield


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that streams two batches and reopens the store.

    The second batch fails once before and once after its commit, then is retried.
    """
    landing_dir = tmp_path / "landing"
    sink = Sink(store.path, str(tmp_path / "checkpoint"))

    def feed_batches(start_query, table_name, first_batch, second_batch):
        def run_query():
            start_query(
                read_landing_stream(spark, str(landing_dir), table_name), sink
            ).awaitTermination()

        write_table(landing_dir / "first" / "rows.parquet", table_name, first_batch)
        run_query()
        write_table(
            landing_dir / "second" / "rows.parquet",
            table_name,
            second_batch,
            first_id=len(first_batch) + 1,
        )
        with stopped_before_publishing():
            run_query()
        with stopped_after_publishing():
            run_query()
        run_query()
        return reopen_store(store)

    return feed_batches


def news(symbol, day_num, sentiment, received_at=None):
    return {
        "ts_code": symbol,
        "trade_date": day(day_num),
        "score": sentiment,
        "received_at": received_at,
    }


def make_daily_file(arrival_day, symbol, *trade_days):
    csv_text = "date,close\n" + "".join(
        f"{day(day_num)},{arrival_day}\n" for day_num in trade_days
    )
    file_name = f"{symbol}.csv"
    return {
        "folder": "daily",
        "landed_on": day(arrival_day),
        "file_name": file_name,
        "file_text": csv_text,
    }


def test_first_snapshot_per_new_date_is_loaded_exactly_once(spark, store, feed):
    import_bars(table(spark, "stock_daily", [make_bar("IDX", 2)]), store)
    first_batch = [
        make_quote("A", at(2, 15)),
        make_quote("A", at(3, 11), "3"),
        make_quote(None, at(4, 10)),
    ]
    second_batch = [
        *first_batch,
        make_quote("B", at(3, 15)),
        make_quote("A", at(4, 15), "-"),
        make_quote("A", at(4, 15), "4"),
    ]
    result = feed(
        loads.start_snapshot_load, "vendor_snapshots", first_batch, second_batch
    )
    assert collect_sorted_rows(read_bars(result), "ts_code", "trade_date", "close") == [
        ("A", day(3), 3),
        ("A", day(4), 0),
        ("A", day(4), 4),
        ("IDX", day(2), 10),
    ]
    assert result.read(REJECTED_SNAPSHOTS).count() == 1


def test_late_news_updates_sentiment_for_its_trade_date(feed, tmp_path):
    first_batch = [news("A", 2, 0.25, at(2, 9)), news("A", 60, nan), news(None, 2, 1)]
    second_batch = [news("A", 2, 0.25, at(2, 9)), news("A", 2, 1.0, at(90, 9))]
    result = feed(
        aggregates.start_daily_sentiment,
        "stock_news_sentiment",
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(result.read(aggregates.SENTIMENT)) == [
        ("A", day(2), 3, 3, 0.5, at(90, 9)),
        ("A", day(60), 1, 0, None, None),
    ]
    assert "RocksDB" in Path(tmp_path, "checkpoint", "offsets", "0").read_text()


def test_late_bar_updates_start_date_but_not_latest_close(feed):
    first_batch = [make_bar("a", 5, 1, row_id=50), make_bar("B", 2, 7)]
    second_batch = [
        make_bar("A", 2, 9),
        make_bar("A", 5, 2, row_id=40),
        make_bar("B", 3, nan),
        make_bar("B", 3, 8),
    ]
    result = feed(
        aggregates.start_instrument_ranges, "stock_daily", first_batch, second_batch
    )
    assert collect_sorted_rows(result.read(aggregates.INSTRUMENTS)) == [
        ("A", day(2), day(5), 3, 2),
        ("B", day(2), day(3), 3, None),
    ]


def test_top_picks_include_late_scores_and_ignore_reruns(feed):
    first_batch = [
        score("A", 2, 3),
        score("B", 2, 2),
        score("C", 2, 1),
        score("D", 2, nan),
    ]
    first_batch.append(score("A", 3, 1))
    second_batch = [score("C", 2, 9), score("a", 2, 0), score("D", 2, 2.5)]
    result = feed(
        partial(aggregates.start_top_picks, k=2),
        "stock_daily_alpha",
        first_batch,
        second_batch,
    )
    picks_df = result.read(aggregates.TOP_PICKS)
    assert collect_sorted_rows(
        picks_df, "trade_date", "pick_rank", "symbol", "score"
    ) == [
        (day(2), 1, "A", 3),
        (day(2), 2, "D", 2.5),
        (day(3), 1, "A", 1),
    ]


def test_incoming_bars_are_enriched_exactly_once(spark, feed):
    start_query = partial(
        loads.start_bar_enrichment,
        news=table(spark, "stock_news_sentiment", [news("A", 2, 0.5)]),
        alpha=table(spark, "stock_daily_alpha", [score("A", 3, 1), score("A", 3, 2)]),
    )
    result = feed(
        start_query,
        "stock_daily",
        [make_bar("A", 3)],
        [make_bar("A", 2), make_bar(" a", 3)],
    )
    enriched_df = result.read(loads.ENRICHED_BARS)
    assert collect_sorted_rows(
        enriched_df, "row_id", "symbol", "sentiment", "total_score"
    ) == [
        (1, "A", 0, 1),
        (1, "A", 0, 2),
        (2, "A", 0.5, 0),
        (3, " a", 0, 0),
    ]


def test_rolling_windows_span_batches_and_long_suspensions(spark, feed):
    bars = [
        make_bar(
            symbol,
            day_num,
            10 + day_num % 7,
            open=12,
            high=20,
            low=5,
            vol=day_num,
            turnover_rate=2,
        )
        for day_num in range(1, 61)
        for symbol in ("STEADY", "RESUMES")
        if symbol == "STEADY" or not 24 < day_num < 50
    ]
    first_batch = [bar for bar in bars if bar["trade_date"] <= day(30)]
    result = feed(
        loads.start_factors, "stock_daily", first_batch, bars[len(first_batch) :]
    )
    full_recompute_df = factor_table(
        build_price_panel(table(spark, "stock_daily", bars))
    ).dropna(subset="turnover")
    expected = collect_sorted_rows(
        full_recompute_df, "symbol", "trade_date", *FACTOR_NAMES
    )
    assert_same_rows(collect_sorted_rows(read_factors(result)), expected)


def test_file_deliveries_within_batch_are_applied_sequentially(spark, store, feed):
    PanelStore(store).replace(
        build_price_panel(
            table(spark, "stock_daily", [make_bar("A", 2), make_bar("B", 2)])
        )
    )
    first_batch = [make_daily_file(20, "A", 4)]
    second_batch = [
        make_daily_file(21, "A", 3, 8),
        make_daily_file(21, "B", 6),
        make_daily_file(22, "A", 6, 9),
    ]
    second_batch.append(make_daily_file(22, "B", 7, 8))
    panel_store = PanelStore(
        feed(loads.start_panel_update, "bar_files", first_batch, second_batch)
    )
    assert [
        trade_date.day
        for trade_date, _ in collect_sorted_rows(panel_store.calendar().rows)
    ] == [2, 4, 6, 8, 9]
    assert collect_sorted_rows(
        panel_store.values_added_since(1), "symbol", "date_idx", "close"
    ) == [
        ("A", 1, 20),
        ("A", 2, None),
        ("A", 3, 21),
        ("A", 4, 22),
        ("B", 1, None),
        ("B", 2, 21),
        ("B", 3, 22),
    ]
    assert collect_sorted_rows(panel_store.instruments()) == [
        ("A", day(2), day(9)),
        ("B", day(2), day(8)),
    ]

from __future__ import annotations

from pyspark.sql import functions as F

from barloom.jobs.factor_store import (
    LATE_BARS,
    append_bar_factors,
    read_factors,
    upsert_factor_table,
)
from barloom.operators.bars import build_price_panel
from barloom.operators.datasets import factor_table
from tests.builders import make_bar, day, reopen_store, stopped_before_publishing, table
from tests.comparison import assert_same_rows, collect_sorted_rows

SESSIONS_BY_SYMBOL = {
    "STEADY": range(1, 61),
    "RESUMES": [*range(1, 25), 58, 60],
    "DELISTED": range(1, 30),
    "NEW": [57, 59],
}


def test_incremental_upserts_match_full_recompute(spark, store):
    rows = [
        make_bar(
            code,
            day_number,
            10 + day_number % 7,
            open=12,
            high=20,
            low=5,
            vol=day_number,
            turnover_rate=1,
        )
        for code, sessions in SESSIONS_BY_SYMBOL.items()
        for day_number in sessions
    ]
    bars_df = table(spark, "stock_daily", rows)
    for cutoff_day in (55, 58):
        upsert_factor_table(
            bars_df.filter(F.col("trade_date") <= day(cutoff_day)), store
        )
    with stopped_before_publishing():
        upsert_factor_table(bars_df, store)

    changes_df = upsert_factor_table(bars_df, store).filter("symbol = 'NEW'")
    assert collect_sorted_rows(changes_df, "trade_date", "change_type") == [
        (day(57), "update"),
        (day(58), "insert"),
        (day(59), "insert"),
    ]
    assert upsert_factor_table(bars_df, store).isEmpty()
    stored_df = read_factors(reopen_store(store))
    assert_same_rows(
        collect_sorted_rows(stored_df),
        collect_sorted_rows(factor_table(build_price_panel(bars_df))),
    )


def test_late_arriving_bars_are_quarantined(spark, store):
    append_bar_factors(table(spark, "stock_daily", [make_bar("A", 3)]), store)
    append_bar_factors(
        table(spark, "stock_daily", [make_bar("B", 3), make_bar("B", 4)]), store
    )
    assert collect_sorted_rows(read_factors(store), "symbol", "trade_date") == [
        ("A", day(3)),
        ("B", day(4)),
    ]
    assert collect_sorted_rows(store.read(LATE_BARS), "ts_code", "trade_date") == [
        ("B", day(3))
    ]

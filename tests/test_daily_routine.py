from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from barloom.conventions import Period
from barloom.jobs.backtest import REPORTS, SCORES, record_backtest
from barloom.jobs.ingest import import_bars
from barloom.operators.bars import build_price_panel
from barloom.operators.performance import get_latest_report
from barloom.plans.learning import queries
from barloom.runtime.threads import in_background
from tests.builders import at, make_bar, day, table
from tests.comparison import collect_sorted_rows


@pytest.fixture
def stored(spark):
    bars = [
        make_bar(code, n, 10 + n, open=10, high=20, low=9)
        for code in "AB"
        for n in range(1, 6)
    ]
    return table(spark, "stock_daily", bars)


def test_background_exception_propagates_when_result_is_unused(spark):
    with pytest.raises(ZeroDivisionError), in_background(spark, lambda: 1 / 0):
        pass


def test_record_backtest_preserves_previous_runs(store, stored):
    panel = build_price_panel(stored)
    period = Period(day(1), day(5))
    signal_df = panel.values.select(
        "symbol", "trade_date", F.col("close").alias("score")
    )
    first_run = record_backtest(signal_df, panel.values, panel.calendar, store, period)
    second_run = record_backtest(signal_df, panel.values, panel.calendar, store, period)
    run_ids = sorted([first_run.run_id, second_run.run_id])
    assert collect_sorted_rows(store.read(SCORES).groupBy("run_id").count()) == [
        (run_id, 10) for run_id in run_ids
    ]
    assert collect_sorted_rows(store.read(REPORTS).groupBy("run_id").count()) == [
        (run_id, 5) for run_id in run_ids
    ]
    assert set(
        collect_sorted_rows(get_latest_report(store.read(REPORTS)), "run_id")
    ) == {(second_run.run_id,)}
    expected_growth = (1 + 0.4 / 12) * (1 + 0.4 / 13) * (1 + 0.4 / 14)
    assert second_run.summary.first().total_return == pytest.approx(expected_growth - 1)

from __future__ import annotations

from datetime import datetime

import pytest

from barloom.conventions import Period
from barloom.jobs.reporting import EQUITY_CURVES, NO_REPORT_MESSAGE, report_latest_run
from barloom.operators.bars import normalize_bars
from barloom.operators.calendar import Calendar
from barloom.operators.performance import summarize_performance, with_equity_curve
from barloom.operators.portfolio import Backtest, TradingRules
from barloom.operators.selection import select_top_k, get_first_valid_scores
from tests.builders import make_bar, day, score, table
from tests.comparison import assert_same_rows, executed_plan, collect_sorted_rows

CLOSES = {
    "A": [100, 100, 110, 110],
    "B": [100, 110, 110, 110],
    "C": [100, 100, 100, 104],
    "IDX": [50, 55, None, 60],
}
PICKS = {2: "AB", 3: "AC", 4: "BC"}


def make_backtest(spark, **rule_overrides):
    bars = [
        make_bar(symbol, n, close)
        for symbol in CLOSES
        for n, close in enumerate(CLOSES[symbol], start=2)
    ]
    prices_df = normalize_bars(table(spark, "stock_daily", bars))
    scores = [
        score(symbol, day_num, 1.0, "s")
        for day_num, symbols in PICKS.items()
        for symbol in symbols
    ]
    return Backtest.of(
        get_first_valid_scores(table(spark, "stock_daily_alpha", scores)),
        prices_df,
        Calendar.of(prices_df),
        TradingRules(sizes=[2], capital=100, benchmark="IDX", **rule_overrides),
    )


def run(run_id, created_day, returns, benchmark_returns):
    metadata = {"run_id": run_id, "created_at": datetime(2024, 6, created_day)}
    daily_returns = enumerate(zip(returns, benchmark_returns), start=1)
    return [
        {**metadata, "trade_date": day(n), "ret": ret, "bench": bench}
        for n, (ret, bench) in daily_returns
    ]


def test_limit_up_blocks_buying_but_not_holding(spark, either_size):
    backtest = make_backtest(spark)
    assert collect_sorted_rows(
        backtest.trades(), "trade_date", "symbol", "side", "weight_change"
    ) == [
        (day(3), "A", "buy", 0.5),
        (day(4), "A", "hold", 0),
        (day(4), "C", "buy", 0.5),
        (day(5), "A", "sell", -0.5),
        (day(5), "B", "buy", 0.5),
        (day(5), "C", "hold", 0),
    ]
    report_df = backtest.with_held_symbols(backtest.report("s", Period(day(1), day(9))))
    assert_same_rows(
        collect_sorted_rows(
            report_df, "trade_date", "held", "ret", "bench", "account_value"
        ),
        [
            (day(2), [], 0, 0, 100),
            (day(3), ["A"], 0, 0.1, 100),
            (day(4), ["A", "C"], 0.05, 0, 105),
            (day(5), ["B", "C"], 0.02, 0, 107.1),
        ],
    )


def test_price_limit_and_entry_lag_are_configurable(spark):
    backtest = make_backtest(spark, price_limit=0.2, entry_lag=2)
    assert collect_sorted_rows(backtest.holdings(), "trade_date", "symbol") == [
        (day(4), "A"),
        (day(4), "B"),
        (day(5), "A"),
        (day(5), "C"),
    ]
    assert backtest.report("s", Period(day(20), day(30))).isEmpty()


def test_top_k_applies_partial_limit_before_shuffle(spark):
    rows = [score("b", 2, 1), score("A", 2, 1), score("C", 2, 0), score("C", 2, 9)]
    top_k_df = select_top_k(
        get_first_valid_scores(table(spark, "stock_daily_alpha", rows)), 2
    )
    assert "row_number(), 2, Partial" in executed_plan(top_k_df)
    assert collect_sorted_rows(top_k_df, "pick_rank", "symbol") == [(1, "A"), (2, "B")]


def test_report_compares_latest_run_with_benchmark(spark, store):
    reports = [
        *run("z", 1, [0.5], [0.5]),
        *run("a", 2, [0.5], [0.5]),
        *run("b", 2, [-0.1, 0.2, -0.05, 0.1], [0.01, -0.02, 0.01, None]),
    ]
    comparison = report_latest_run(table(spark, "backtest_reports", reports), store)
    assert [line.split() for line in comparison.text.splitlines()] == [
        ["Run", "b,", "4", "sessions"],
        ["Strategy", "Benchmark"],
        ["Total", "return", "12.86%", "-0.03%"],
        ["Annualized", "return", "204084.56%", "-1.88%"],
        ["Sharpe", "ratio", "4.3235", "0.0000"],
        ["Maximum", "drawdown", "-5.00%", "-2.00%"],
    ]
    equity_curve_df = store.read(EQUITY_CURVES).filter("series = 'strategy'")
    assert [
        nav for _, nav in collect_sorted_rows(equity_curve_df, "trade_date", "nav")
    ] == pytest.approx([0.9, 1.08, 1.026, 1.1286])


def test_empty_input_returns_no_report_message(spark, store):
    comparison = report_latest_run(table(spark, "backtest_reports"), store)
    assert (comparison.text, comparison.summary.count()) == (NO_REPORT_MESSAGE, 0)


def test_annualization_counts_sessions_with_null_returns(spark):
    reports_df = table(
        spark, "backtest_reports", run("r", 1, [0.21] + [None] * 503, [0.0] * 504)
    )
    metrics = summarize_performance(
        with_equity_curve(reports_df, ["run_id"]), ["run_id"]
    ).first()
    assert (metrics.annualized_return, metrics.sharpe) == (pytest.approx(0.1), None)

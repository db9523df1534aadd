"""Test backtest variants and performance reports against hand-calculated results."""

from __future__ import annotations

from barloom.conventions import Period
from barloom.operators.bars import normalize_bars
from barloom.operators.calendar import Calendar
from barloom.operators.performance import (
    compute_monthly_returns,
    find_drawdown_periods,
    with_equity_curve,
)
from barloom.operators.portfolio import PORTFOLIO, Backtest, TradingRules
from barloom.operators.selection import get_first_valid_scores
from barloom.operators.stress import find_bear_markets
from tests.builders import make_bar, day, score, table
from tests.comparison import assert_same_rows, collect_sorted_rows


def make_single_pick_backtest(spark, picks, open_overrides=None, **closes):
    """Build a backtest from one picked symbol per day and each symbol's closes, from day 1."""
    bars = [
        make_bar(
            symbol,
            day_num,
            close,
            open=(open_overrides or {}).get((symbol, day_num), close),
        )
        for symbol in closes
        for day_num, close in enumerate(closes[symbol], start=1)
    ]
    prices_df = normalize_bars(table(spark, "stock_daily", bars))
    scores = [
        score(symbol, day_num, 1.0, "s")
        for day_num, symbol in enumerate(picks, start=1)
    ]
    rules = TradingRules(sizes=[1], capital=100, benchmark="IDX")
    return Backtest.of(
        get_first_valid_scores(table(spark, "stock_daily_alpha", scores)),
        prices_df,
        Calendar.of(prices_df),
        rules,
    )


def reports(spark, returns_by_day):
    rows = [
        {"run_id": "r", "trade_date": day(n), "ret": returns_by_day[n], "bench": 0.1}
        for n in returns_by_day
    ]
    return table(spark, "backtest_reports", rows)


def test_opening_orders_flag_limit_up_and_suspended_stocks(spark):
    backtest = make_single_pick_backtest(
        spark, "AAAA", {("A", 3): 110}, A=[100, 100, 100, None]
    )
    assert_same_rows(
        collect_sorted_rows(
            backtest.opening_orders(), "entry_date", "open_change", "status"
        ),
        [(day(2), 0, "buy"), (day(3), 0.1, "limit_up"), (day(4), None, "suspended")],
    )


def test_attribution_and_transaction_costs_reflect_rebalancing(spark):
    backtest = make_single_pick_backtest(
        spark, "AABB", A=[100, 100, 105, 84, 1], B=[50, 50, 50, 50, 51]
    )
    assert_same_rows(
        collect_sorted_rows(
            backtest.attribution(Period(day(1), day(5))).drop(*PORTFOLIO)
        ),
        [("A", 2, 1, -0.15, 0.05, -0.2), ("B", 1, 1, 0.02, 0.02, 0.02)],
    )
    net_returns_df = backtest.with_costs(
        backtest.report("s", None), buy_cost=0.01, sell_cost=0.02
    )
    assert_same_rows(
        collect_sorted_rows(
            net_returns_df, "trade_date", "bought", "sold", "net_ret", "account_value"
        )[1:4],
        [
            (day(2), 1, 0, -0.01, 99),
            (day(3), 0, 0, 0.05, 103.95),
            (day(4), 1, 1, -0.23, 80.0415),
        ],
    )


def test_regime_filter_holds_cash_only_for_session_after_weak_index(spark):
    backtest = make_single_pick_backtest(
        spark, "AAAA", A=[100, 100, 105, 84, 168], IDX=[10, 10, 9, 9, 9]
    )
    filtered_df = backtest.with_regime_filter(backtest.report("s", None), sessions=2)
    assert_same_rows(
        collect_sorted_rows(
            filtered_df, "trade_date", "in_cash", "filtered_ret", "account_value"
        )[2:],
        [(day(3), False, 0.05, 105), (day(4), True, 0, 105), (day(5), False, 1, 210)],
    )


def test_stop_loss_sells_at_next_open_and_reenters_in_new_holding_period(spark):
    closes = [200, 100, 90, 45, 90, 90, 90, 99]
    backtest = make_single_pick_backtest(
        spark, "AAAABAA", {("A", 4): 81}, A=closes, B=[1] * 8
    )
    stop_loss_df = backtest.with_stop_loss(backtest.report("s", Period(day(3), day(8))))
    assert_same_rows(
        collect_sorted_rows(
            stop_loss_df,
            "trade_date",
            "stop_sales",
            "ret",
            "stopped_ret",
            "account_value",
        ),
        [
            (day(3), 0, -0.1, -0.1, 90),
            (day(4), 1, -0.5, -0.1, 81),
            (day(5), 0, 1, 0, 81),
            (day(6), 0, 0, 0, 81),
            (day(7), 0, 0, 0, 81),
            (day(8), 0, 0.1, 0.1, 89.1),
        ],
    )


def test_bear_market_spans_last_tied_peak_to_first_trough(spark):
    index_closes = [100, 100, 0, None, 80, 80, 101, 95]
    backtest = make_single_pick_backtest(
        spark, "A" * 8, A=[10, 10, 9, 12, 9, 1, 1, 1], IDX=index_closes
    )
    bear_markets_df = find_bear_markets(
        backtest.with_index_close(backtest.report("s", None)), PORTFOLIO
    )
    assert_same_rows(
        collect_sorted_rows(bear_markets_df.drop(*PORTFOLIO)),
        [(day(2), day(5), 3, -0.2, -0.1, -0.25, -0.25)],
    )


def test_drawdown_period_ends_on_recovery_to_peak(spark):
    returns_by_day = dict(enumerate([0.0, -0.5, 0.0, 1.0, -0.25], start=1))
    drawdowns_df = find_drawdown_periods(
        with_equity_curve(reports(spark, returns_by_day), ["run_id"]), ["run_id"]
    )
    assert collect_sorted_rows(drawdowns_df.drop("run_id")) == [
        (day(2), day(3), day(2), day(4), 2, -0.5),
        (day(5), day(5), day(5), None, 1, -0.25),
    ]


def test_returns_compound_within_each_month(spark):
    monthly_returns_df = compute_monthly_returns(
        reports(spark, {30: 0.5, 31: -0.5, 32: None}), ["run_id"]
    )
    assert_same_rows(
        collect_sorted_rows(monthly_returns_df.drop("run_id")),
        [(day(1), 2, 0, -0.25, 0.21, -0.46), (day(32), 1, 1, 0, 0.1, -0.1)],
    )

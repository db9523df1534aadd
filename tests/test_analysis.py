"""Tests for panel, factor and signal analysis against hand-computed results."""

from __future__ import annotations

from datetime import datetime
from math import sqrt

from barloom.operators import factor_analysis, signal_analysis
from barloom.operators.bars import build_price_panel, validate_minute_bars
from barloom.operators.opening import compute_opening_flow
from barloom.operators.panel import collect_field_series, find_gaps
from barloom.operators.selection import get_first_valid_scores
from barloom.runtime.frames import create_small_dataframe
from tests.builders import make_bar, day, score, table
from tests.comparison import assert_same_rows, collect_sorted_rows

BARS_WITH_SUSPENSION = [
    make_bar("A", 3, 10),
    make_bar("A", 8, 12.5),
    *(make_bar("B", n) for n in (2, 3, 4, 5)),
]


def make_panel(spark, bars):
    return build_price_panel(table(spark, "stock_daily", bars))


def make_cross_section(spark, **columns):
    rows = [
        (f"S{n}", day(1), *values) for n, values in enumerate(zip(*columns.values()))
    ]
    value_schema = ", ".join(f"{name} double" for name in columns)
    return create_small_dataframe(
        spark, rows, f"symbol string, trade_date date, {value_schema}"
    )


def test_gap_length_counts_trading_sessions_not_calendar_days(spark):
    gaps = find_gaps(make_panel(spark, BARS_WITH_SUSPENSION))
    assert collect_sorted_rows(gaps) == [("A", day(4), day(5), 2, 10, 12.5, 0.25)]


def test_field_series_is_dense_from_start_offset(spark):
    closes = collect_field_series(make_panel(spark, BARS_WITH_SUSPENSION)).filter(
        "field_name = 'close'"
    )
    assert collect_sorted_rows(closes)[0] == ("A", "close", 1, [10, None, None, 12.5])


def test_sweep_computes_factors_per_window_size(spark):
    daily_values = [(2, 10, 1), (3, 20, 2), (4, 30, 6)]
    bars = [
        make_bar("A", n, close, open=25, vol=volume, turnover_rate=1)
        for n, close, volume in daily_values
    ]
    factors = factor_analysis.sweep_window_sizes(make_panel(spark, bars), [2, 3])
    assert_same_rows(
        collect_sorted_rows(
            factors.filter(factors.trade_date == day(4)).drop("symbol", "trade_date")
        ),
        [(2, 1, 1.5, 2, sqrt(50) / 25, 1 / 2), (3, 1, 2, None, 10 / 20, 1 / 3)],
    )


def test_rank_correlation_ranks_only_rows_with_factor_and_label(spark):
    df = make_cross_section(
        spark, x=[1, 2, 2.5, 300], flat=[1] * 4, label=[0.1, 0.3, None, 0.2]
    )
    result_df = factor_analysis.compute_daily_rank_correlation(df, ["x", "flat"]).drop(
        "trade_date"
    )
    assert_same_rows(collect_sorted_rows(result_df), [("flat", 3, None), ("x", 3, 0.5)])


def test_tied_values_fall_in_same_quintile(spark):
    labels = [0.1, 0.3, None, 0.4, 0.5]
    max_returns = [0.05, 0.04, None, 0, 1]
    df = make_cross_section(
        spark, x=[1, 1, 3, 4, 5], label=labels, label_max_ret=max_returns
    )
    assert_same_rows(
        collect_sorted_rows(
            factor_analysis.compute_quintile_returns(df, ["x"]).drop("factor_name")
        ),
        [
            (2, 2, 2, 0.2, 0.5),
            (3, 1, 0, None, None),
            (4, 1, 1, 0.4, 0),
            (5, 1, 1, 0.5, 1),
        ],
    )


def test_correlations_use_pairwise_complete_rows_and_handle_empty_input(spark):
    df = make_cross_section(spark, a=[1, 2, 3], b=[1, 3, 2], c=[None, 5, 4])
    assert_same_rows(
        collect_sorted_rows(factor_analysis.compute_pairwise_correlations(df, "cab")),
        [("a", "b", 3, 0.5), ("a", "c", 2, -1), ("b", "c", 2, 1)],
    )
    empty_input_result = factor_analysis.compute_pairwise_correlations(
        df.limit(0), "cab"
    )
    assert (
        collect_sorted_rows(empty_input_result, "pair_count", "correlation")
        == [(0, None)] * 3
    )


def test_hit_rates_exclude_null_outcomes(spark):
    outcomes = {
        "A": (9.0, 1),
        "B": (8.0, None),
        "C": (7.0, 0),
        "D": (6.0, 0),
        "E": (5.0, 0),
    }
    rows = [("s", symbol, day(2), *outcome) for symbol, outcome in outcomes.items()]
    schema = (
        "strategy_name string, symbol string, trade_date date, score double, hit int"
    )
    rates = signal_analysis.compute_monthly_hit_rates(
        create_small_dataframe(spark, rows, schema), 3
    )
    assert collect_sorted_rows(rates) == [("s", day(1), 3, 2, 1, 0.5, 0.25)]


def test_burst_is_sector_backed_only_above_median_of_all_scored_symbols(
    spark, either_size
):
    highs = {"HOT": 11, "MIDDLE": 11, "UNSCORED": 11, "CALM": 10.3}
    bars = [make_bar(code, n, high=highs[code]) for code in highs for n in (2, 3)] + [
        make_bar("HOT", 4, 9)
    ]
    sector_scores = {"HOT": 2.0 + 1e-12, "MIDDLE": 2.0, "CALM": 3.0, "NO BARS": 1.0}
    scores_df = table(
        spark,
        "stock_daily_alpha",
        [score(code, 3, sector_scores[code]) for code in sector_scores],
    )
    bursts = signal_analysis.classify_bursts(
        make_panel(spark, bars), get_first_valid_scores(scores_df)
    )
    assert_same_rows(
        collect_sorted_rows(
            bursts, "symbol", "burst_return", "sector_heat", "burst_kind", "next_return"
        ),
        [
            ("HOT", 0.1, 0.75, "sector_backed", -0.1),
            ("MIDDLE", 0.1, 0.5, "isolated", None),
            ("UNSCORED", 0.1, None, "unscored", None),
        ],
    )


def test_opening_window_excludes_0930_and_includes_1000(spark):
    def make_minute_bar(code, time_of_day, *values):
        bar_time = datetime.fromisoformat(f"2024-01-02 {time_of_day}")
        return {"ts_code": code, "bar_time": bar_time} | dict(
            zip(("open", "close", "amount"), values)
        )

    bars = [
        make_minute_bar("A", "09:30:00.5", 1, 1, 10),
        make_minute_bar("A", "09:31", None, 9, 20),
        make_minute_bar("a", "09:31", 5, 5, 999),
        make_minute_bar("A", "09:45", 10, 11, None),
        make_minute_bar("A", "10:00:00.5", 12, None, 30),
        make_minute_bar("A", "10:01", 7, 7, 40),
        make_minute_bar("LATE", "13:01", 7, 7, 0),
    ]
    flows = compute_opening_flow(
        validate_minute_bars(table(spark, "minute_bars", bars)).accepted
    )
    assert_same_rows(
        collect_sorted_rows(flows.drop("trade_date")),
        [("A", 3, 50, 100, 0.5, 0.1), ("LATE", 0, 0, 0, None, None)],
    )

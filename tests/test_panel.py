from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from barloom.conventions import Period
from barloom.functions import factors
from barloom.functions.factors import FACTOR_NAMES
from barloom.operators.bars import build_price_panel
from barloom.operators.datasets import factor_table, load_dataset
from barloom.operators.panel import with_factors
from barloom.plans.inputs import load_daily_panel
from tests.builders import make_bar, day, table
from tests.comparison import assert_same_rows, executed_plan, collect_sorted_rows

BARS_WITH_SUSPENSION = [
    make_bar("000001", 2, 10.5, open=10, high=11, low=9, vol=100, turnover_rate=1),
    make_bar("000001", 3, 10, open=10.5, high=12, low=10, vol=200, turnover_rate=2),
    make_bar("other", 4),
    make_bar("000001", 5, 10.25, open=10, high=10.5, low=9.5, vol=300, turnover_rate=3),
    make_bar(
        "000001", 8, 10.5, open=10.25, high=10.5, low=10, vol=400, turnover_rate=6
    ),
]


def make_panel(spark, bars):
    return build_price_panel(table(spark, "stock_daily", bars))


def random_bars(num_sessions):
    rng = Random(1)
    fields = ("open", "high", "low", "vol", "turnover_rate")
    return [
        make_bar(
            symbol,
            day_num,
            rng.uniform(5, 9),
            **{name: rng.uniform(5, 9) for name in fields},
        )
        for day_num in range(1, num_sessions + 1)
        for symbol in "ABC"
        if day_num % 10 == 0 or rng.random() < 0.7
    ]


def test_panel_keeps_first_duplicate_bar_and_leaves_gaps_null(spark, either_size):
    bars = [
        make_bar("a ", 2, None, open=1),
        make_bar("A", 2, 7),
        make_bar("B", 3),
        make_bar("B", 4),
        make_bar("A", 5, 0),
    ]
    panel = make_panel(spark, bars)
    assert collect_sorted_rows(
        panel.values.filter("symbol = 'A'"), "date_idx", "is_gap", "open", "close"
    ) == [
        (0, False, 1, None),
        (1, True, None, None),
        (2, True, None, None),
        (3, False, None, 0),
    ]
    assert collect_sorted_rows(panel.instruments) == [
        ("A", day(2), day(5)),
        ("B", day(3), day(4)),
    ]


def test_factors_for_suspended_stock(spark, either_size):
    factors_df = factor_table(make_panel(spark, BARS_WITH_SUSPENSION)).filter(
        "symbol = '000001'"
    )
    actual = factors_df.toArrow().sort_by("trade_date").to_pydict()
    expected = {
        "amplitude": [None, 0.190476, None, None, 0.048780],
        "lower_shadow_ratio": [0.095238, 0, None, 0.048780, 0.023810],
        "turnover": [1, 2, None, 3, 6],
        "turnover_ratio_5d": [1, 1.333333, None, 1.5, 2],
        "vol_shrink_20d": [1, 1.333333, None, 1.5, 1.6],
        "return_20d": [None] * 5,
        "volatility_20d": [None, 0.034493, 0.034493, 0.024390, 0.023210],
        "rsi_sim_14": [0.071429, 0.035714, 0.023810, 0.035714, 0.042857],
        "label_max_ret": [0.142857, None, None, 0.024390, None],
        "label": [-0.047619, None, None, 0.024390, None],
    }
    for name, values in expected.items():
        assert actual[name] == pytest.approx(values, abs=1e-6), name


def test_rolling_windows_exclude_older_sessions(spark, either_size):
    bars = [make_bar("A", n, n, vol=n, turnover_rate=n) for n in range(1, 26)]
    last_row = (
        factor_table(make_panel(spark, bars))
        .filter(F.col("trade_date") == day(25))
        .first()
    )
    actual = (
        last_row.turnover_ratio_5d,
        last_row.vol_shrink_20d,
        last_row.return_20d,
        last_row.volatility_20d,
    )
    assert actual == pytest.approx((1.086957, 1.612903, 4, 0.381683), abs=1e-6)


def test_factors_have_no_lookahead_bias(spark):
    bars = random_bars(45)
    columns = ("symbol", "trade_date", *FACTOR_NAMES)
    expected_df = factor_table(
        make_panel(spark, [row for row in bars if row["trade_date"] <= day(30)])
    )
    actual_df = factor_table(make_panel(spark, bars)).filter(
        F.col("trade_date") <= day(30)
    )
    assert_same_rows(
        collect_sorted_rows(actual_df, *columns),
        collect_sorted_rows(expected_df, *columns),
    )


def test_dataset_uses_sessions_outside_period_for_factors_and_labels(spark):
    panel = make_panel(spark, random_bars(45))
    period = Period(day(30), day(35))
    columns = factors.standard_factors() | factors.standard_labels()
    dataset = load_dataset(panel, columns, period, reach=factors.MAX_LOOKBACK_SESSIONS)
    assert_same_rows(
        collect_sorted_rows(dataset),
        collect_sorted_rows(factor_table(panel).filter(period.covers())),
    )


def test_custom_factors_preserve_definition_order(spark):
    definitions = {
        "spread": "high - low",
        "up": factors.up_day_ratio(2, divide_again=False),
    }
    factors_df = with_factors(make_panel(spark, BARS_WITH_SUSPENSION), definitions)
    assert factors_df.columns == ["symbol", "trade_date", "spread", "up"]
    assert collect_sorted_rows(factors_df)[:2] == [
        ("000001", day(2), 2, 1),
        ("000001", day(3), 2, 0.5),
    ]


def test_positive_label_requires_return_strictly_above_threshold(spark):
    bars_df = table(
        spark,
        "stock_daily",
        [make_bar("A", 1, 0.04), make_bar("A", 2, 0.0401), make_bar("A", 3, None)],
    )
    labels_df = bars_df.select("row_id", factors.threshold_label("close"))
    assert collect_sorted_rows(labels_df) == [(1, 0), (2, 1), (3, 0)]


def test_all_factors_reuse_panel_alignment_shuffle(spark, market):
    plan = executed_plan(factor_table(load_daily_panel(spark, market)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Window [") == 2
    assert "amount" not in plan


def test_hot_key_is_deduplicated_before_symbol_shuffle(spark, as_if_large):
    panel = make_panel(spark, [make_bar("HOT", 2, close) for close in range(1, 50)])
    plan = executed_plan(panel.values)
    assert plan.index("partial_min_by") > plan.index("Exchange hashpartitioning(symbol")
    assert collect_sorted_rows(panel.values, "close") == [(1,)]


def test_sparse_panel_with_long_calendar_is_deduplicated(spark, as_if_large):
    panel = make_panel(
        spark,
        [make_bar("A", 2, 1), make_bar("A", 2, 2), make_bar("B", 3), make_bar("B", 4)],
    )
    assert collect_sorted_rows(panel.values, "symbol", "close") == [
        ("A", 1),
        ("B", 10),
        ("B", 10),
    ]

"""Tests for the data-quality reports against hand-computed results."""

from __future__ import annotations

from math import nan

from barloom.operators import audits
from barloom.operators.calendar import Calendar
from barloom.operators.maintenance import (
    classify_calendar_dates,
    extend_calendar,
    count_line_outcomes,
)
from barloom.runtime.frames import create_small_dataframe
from tests.builders import make_bar, day, score, table
from tests.comparison import collect_sorted_rows


def history(spark, *rows):
    columns = "ts_code", "raw_date", "raw_close"
    return table(spark, "vendor_history", [dict(zip(columns, row)) for row in rows])


def make_symbol_days(spark, **days_by_symbol):
    rows = [
        (symbol, day(n)) for symbol in days_by_symbol for n in days_by_symbol[symbol]
    ]
    return create_small_dataframe(spark, rows, "symbol string, trade_date date")


def test_coverage_distinguishes_invalid_from_out_of_range_dates(spark):
    dates = ["2024-01-02", "2024-01-05", "2019-12-31", "2024-02-30"]
    history_df = history(
        spark, *(("A", raw_date) for raw_date in dates), ("UNLISTED", dates[0])
    )
    universe = create_small_dataframe(spark, [("A",), ("ABSENT",)], "ts_code string")
    assert collect_sorted_rows(audits.audit_history_coverage(universe, history_df)) == [
        ("A", 4, 1, 2, day(2), day(5), True),
        ("ABSENT", 0, 0, 0, None, None, False),
    ]


def test_expected_count_includes_suspended_symbols(spark):
    bars = [
        make_bar("A", 2),
        make_bar("a ", 2),
        make_bar("SH000300", 3),
        make_bar("A", 4),
    ]
    assert collect_sorted_rows(
        audits.count_daily_bars(table(spark, "stock_daily", bars))
    ) == [
        (day(2), 2, 1, 1, False, 2),
        (day(3), 1, 1, 2, True, 3),
        (day(4), 1, 1, 1, False, 4),
    ]


def test_profiles_numeric_strings_as_null_invalid_or_valid(spark):
    raw_values = [None, "-", "1,204.5", " 0 ", "-0", "-2e1", "3"]
    history_df = history(spark, *(("A", None, value) for value in raw_values))
    profile_df = audits.profile_numeric_strings(history_df, ["raw_close"])
    assert collect_sorted_rows(profile_df) == [("raw_close", 7, 1, 2, 4, 2, 1)]


def test_duplicate_bars_count_nan_and_null_as_one_version(spark):
    bars = [make_bar("A", 2, close) for close in (nan, None, 5, 5, 7)] + [
        make_bar("A", 3)
    ]
    duplicates = audits.find_duplicate_bars(table(spark, "stock_daily", bars))
    assert collect_sorted_rows(duplicates) == [("A", day(2), 5, 3, 1, None, 5, 7)]


def test_price_difference_over_half_a_cent_counts_as_restatement(spark):
    stored_df = table(spark, "stock_daily", [make_bar("A", n) for n in (2, 3, 4, 5)])
    closes = {2: "10.004", 3: "10.01", 4: "-", 8: "10"}
    incoming_df = history(spark, *(("a", str(day(n)), closes[n]) for n in closes))
    assert collect_sorted_rows(
        audits.audit_price_restatements(incoming_df, stored_df)
    ) == [("A", 3, 1, 1, 1, day(3), day(3))]


def test_score_coverage_counts_bars_and_scores_without_join_fanout(spark):
    bars = table(
        spark, "stock_daily", [make_bar("A", 2), make_bar("A", 2), make_bar("B", 2)]
    )
    news = table(spark, "stock_news_sentiment", [make_bar("B", 2), make_bar("b", 2)])
    alpha = table(spark, "stock_daily_alpha", [score("A", 2, 1.0)] * 3)
    assert collect_sorted_rows(
        audits.audit_score_coverage(bars, news, alpha).drop("month_start")
    ) == [
        ("sector_score", 3, 0, 0, 0, 0),
        ("sentiment", 3, 1, 0, 2, 1),
        ("total_score", 3, 2, 2, 3, 0),
    ]


def test_each_input_line_has_exactly_one_outcome(spark):
    calendar = Calendar.of(make_symbol_days(spark, A=[2, 3, 5]))
    instruments = create_small_dataframe(
        spark, [("A", day(3))], "symbol string, end_datetime date"
    )
    outcomes = count_line_outcomes(
        make_symbol_days(spark, A=[3, 3, 4, 5, 8], NEW=[1, 2]), instruments, calendar
    )
    assert collect_sorted_rows(outcomes) == [
        ("A", day(3), 5, 1, 1, 1, 2),
        ("NEW", None, 2, 0, 0, 1, 1),
    ]


def test_extend_calendar_appends_only_later_dates(spark):
    calendar = Calendar.of(make_symbol_days(spark, A=[2, 5]))
    dates = make_symbol_days(spark, A=[4, 5, 8], B=[8]).groupBy("trade_date").count()
    assert collect_sorted_rows(
        classify_calendar_dates(calendar, extend_calendar(calendar, dates), dates)
    ) == [
        (day(2), "stored", 0, 0),
        (day(4), "ignored", None, 1),
        (day(5), "stored", 1, 1),
        (day(8), "added", 2, 2),
    ]

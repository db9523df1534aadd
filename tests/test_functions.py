from __future__ import annotations

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from barloom.conventions import MINUTE, Period
from barloom.functions import formatting, numbers, text, times
from barloom.operators import columns
from barloom.runtime.frames import create_small_dataframe
from tests.comparison import collect_sorted_rows


def assert_cases(spark, data_type, column_fn, cases):
    input_df = create_small_dataframe(
        spark, [(value,) for value, _ in cases], f"x {data_type}"
    )
    actual = input_df.select(column_fn("x")).toArrow().column(0).to_pylist()
    assert actual == [expected for _, expected in cases]


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid_cases = [
        ("12", 12.0),
        (" -1.5 ", -1.5),
        ("+.5", 0.5),
        ("5.", 5.0),
        ("1E-2", 0.01),
    ]
    # Synthetic invalid inputs.
    invalid = [
        None,
        "",
        " ",
        "-",
        "NaN",
        "inf",
        "1e999",
        "1,204.50",
        "3.5%",
        "１２.５",
        "1d",
        "7\n",
    ]
    assert_cases(
        spark,
        "string",
        text.parse_number,
        valid_cases + [(value, None) for value in invalid],
    )


def test_parse_date_accepts_only_valid_yyyy_mm_dd_dates(spark):
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-1-2",
        "2024",
        "20240102",
        "0000-01-01",
        "2024-01-02 x",
    ]
    cases = [(" 2024-02-29 ", date(2024, 2, 29))] + [(value, None) for value in invalid]
    assert_cases(spark, "string", times.parse_date, cases)


def test_timestamp_in_dst_gap_is_preserved(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 5)
    formatted_ts = "2025-03-09 02:30:05"
    fractional_ts = dst_gap_ts.replace(microsecond=999999)
    assert_cases(
        spark, "timestamp_ntz", times.whole_seconds, [(fractional_ts, dst_gap_ts)]
    )
    assert_cases(
        spark, "timestamp_ntz", times.format_time, [(fractional_ts, formatted_ts)]
    )
    cases = [
        (formatted_ts, dst_gap_ts),
        (f"{formatted_ts}.9", dst_gap_ts),
        ("2025-03-09", None),
    ]
    assert_cases(spark, "string", lambda x: times.parse_time(x, MINUTE), cases)


def test_symbol_normalization_preserves_leading_zeros(spark):
    assert_cases(
        spark,
        "string",
        text.normalize_symbol,
        [(" sh000300 ", "SH000300"), ("007", "007")],
    )
    assert_cases(spark, "string", text.safe_symbol, [(" 007/b\\c ", "007_b_c")])
    cases = [("007.b .csv", "007.B"), (".csv", "")]
    assert_cases(spark, "string", lambda x: text.symbol_from_file(x, ".csv"), cases)


def test_non_finite_values_are_treated_as_null(spark):
    assert_cases(
        spark,
        "double",
        numbers.finite,
        [(1.0, 1.0), (nan, None), (-inf, None), (None, None)],
    )
    assert_cases(
        spark,
        "double",
        numbers.finite_or,
        [(1.0, 1.0), (nan, 0.0), (inf, 0.0), (None, 0.0)],
    )
    assert_cases(
        spark,
        "double",
        lambda x: numbers.ratio(F.lit(1.0), x),
        [(0.0, None), (4.0, 0.25)],
    )
    assert_cases(
        spark,
        "double",
        numbers.single_precision,
        [(2.0**24 + 1, 2.0**24), (1e39, None)],
    )


def test_rounds_half_away_from_zero(spark):
    cases = [
        (0.125, 0.13),
        (-0.125, -0.13),
        (0.1 + 0.2, 0.3),
        (1e300, 1e300),
        (None, None),
    ]
    assert_cases(spark, "double", lambda x: numbers.round_to(x, 2), cases)


def test_formats_percentages_and_ratios(spark):
    assert_cases(
        spark,
        "double",
        formatting.format_percent,
        [(-0.31849, "-31.85%"), (None, "n/a")],
    )
    assert_cases(
        spark, "double", formatting.format_ratio, [(4.66, "4.6600"), (None, "n/a")]
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2024, 1, 2), date(2024, 1, 1))


def test_include_list_overrides_exclude_list():
    fields = ["open", "close", "volume"]
    assert columns.select_fields(fields, " volume,,spread, close ", "volume") == [
        "volume",
        "close",
    ]
    assert columns.select_fields(fields, " , ", ["close"]) == ["open", "volume"]


def test_resolve_columns_falls_back_to_substring_match(spark):
    df = create_small_dataframe(
        spark, [("A", "B")], "`t1.ts_code` string, other_ts_code string"
    )
    assert collect_sorted_rows(columns.resolve_columns(df, ["ts_code"]), "ts_code") == [
        ("A",)
    ]
    with pytest.raises(columns.MissingColumnError, match="trade_date"):
        columns.resolve_columns(df, ["trade_date"])
    with pytest.raises(columns.MissingColumnError, match="vol"):
        columns.map_columns(df, {"vol": "volume"})


def test_defaults_and_unions_fill_only_missing_columns(spark):
    a_df = create_small_dataframe(spark, [(1,)], "a int")
    b_df = create_small_dataframe(spark, [(2,)], "b int")
    assert collect_sorted_rows(columns.with_defaults(a_df, {"a": 9, "b": 0})) == [
        (1, 0)
    ]
    assert collect_sorted_rows(columns.union_sources([a_df, b_df])) == [
        (None, 2),
        (1, None),
    ]

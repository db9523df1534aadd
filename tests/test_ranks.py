"""Test ranks, prefix sums and lags against brute-force reference implementations."""

from __future__ import annotations

from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from barloom.operators.ranks import (
    estimate_percentiles,
    percentile,
    rank_cross_sections,
)
from barloom.operators.slices import SLICE, with_lag, with_exclusive_prefix_sum
from barloom.runtime.frames import create_small_dataframe
from barloom.runtime.sizing import GROUP_ROWS_SETTING
from tests.builders import day, settings
from tests.comparison import assert_same_rows, executed_plan, collect_sorted_rows

CROSS_SECTION_SCHEMA = "trade_date date, symbol string, x double, y double"


def random_cross_sections(num_symbols):
    """Generate cross-sections of skewed sizes; ``x`` has many ties and ``y`` is null on day 3."""
    rng = Random(2)
    return [
        (
            day(day_num),
            f"S{symbol_idx}",
            rng.choice([0.0, 0.0, -0.0, None, 1e12, rng.randint(-9, 9) / 4]),
            None if day_num == 3 else rng.randint(0, 10**6) / 1000,
        )
        for day_num, num_rows in [(1, num_symbols), (2, 1), (3, 7)]
        for symbol_idx in range(num_rows)
    ]


def counts(rows, row, col_idx):
    """Count non-null values on the row's date: below its value, at or below it, and in total."""
    values = [
        other[col_idx]
        for other in rows
        if other[0] == row[0] and other[col_idx] is not None
    ]
    return (
        sum(v < row[col_idx] for v in values),
        sum(v <= row[col_idx] for v in values),
        len(values),
    )


def test_ties_get_average_rank(spark, either_size):
    values = [10, 20, 20 + 1e-12, 40, None]
    rows = [
        (day(1), f"S{n}", value, 1.0 if n == 0 else None)
        for n, value in enumerate(values)
    ]
    ranked_df = rank_cross_sections(
        create_small_dataframe(spark, rows, CROSS_SECTION_SCHEMA), ["x", "y"]
    )
    expected = [
        (-0.865, 1.73),
        (0.4325, None),
        (0.4325, None),
        (1.73, None),
        (None, None),
    ]
    assert_same_rows(collect_sorted_rows(ranked_df, "x", "y"), expected)


def test_percentiles_match_brute_force_reference(spark, either_size):
    rows = random_cross_sections(150)

    def exact_percentile(row, col_idx):
        if row[col_idx] is None:
            return None
        below, at_or_below, total = counts(rows, row, col_idx)
        return (below + 1 + at_or_below) / 2 / total

    ranked_df = rank_cross_sections(
        create_small_dataframe(spark, rows, CROSS_SECTION_SCHEMA),
        ["x", "y"],
        percentile,
    )
    assert_same_rows(
        collect_sorted_rows(ranked_df),
        [
            (*row[:2], exact_percentile(row, 2), exact_percentile(row, 3))
            for row in rows
        ],
    )


def test_small_cross_sections_rank_all_columns_in_one_shuffle(spark):
    ranked_df = rank_cross_sections(
        create_small_dataframe(spark, random_cross_sections(5), CROSS_SECTION_SCHEMA),
        ["x", "y"],
    )
    assert executed_plan(ranked_df).count("Exchange") == 1


def test_large_cross_section_shuffle_count_is_independent_of_column_count(spark):
    column_names = [f"x{i}" for i in range(6)]
    value_exprs = {name: F.hash("id", F.lit(name)) % 50 / 7 for name in column_names}
    key_exprs = {"trade_date": F.lit(day(1)), "symbol": F.col("id")}
    df = spark.range(3000).withColumns(key_exprs | value_exprs)
    shuffle_counts = set()
    with settings(spark, {GROUP_ROWS_SETTING: "1000"}):
        for columns in (column_names[:1], column_names):
            ranked_df = rank_cross_sections(df, columns)
            shuffle_counts.add(executed_plan(ranked_df).count("Exchange"))
    assert len(shuffle_counts) == 1
    arrow_tables = (
        pq.read_table(urlparse(path).path) for path in ranked_df.inputFiles()
    )
    slice_sizes = [len(table) for table in arrow_tables if SLICE in table.column_names]
    assert sum(slice_sizes) == 3000 * len(column_names) and max(slice_sizes) <= 1000


def test_estimated_percentiles_are_within_tolerance_and_monotonic(spark, either_size):
    rows = random_cross_sections(1500)
    estimated_df = estimate_percentiles(
        create_small_dataframe(spark, rows, CROSS_SECTION_SCHEMA), ["x", "y"], dates=3
    )
    estimates_by_key = {row[:2]: row for row in collect_sorted_rows(estimated_df)}
    assert len(estimates_by_key) == len(rows)
    for col_idx in (2, 3):
        cdf_points = set()
        for row in rows:
            estimate = estimates_by_key[row[:2]][col_idx]
            assert (estimate is None) == (row[col_idx] is None)
            if estimate is not None:
                below, at_or_below, total = counts(rows, row, col_idx)
                assert below / total - 0.01 <= estimate <= at_or_below / total + 0.01
                cdf_points.add((row[0], row[col_idx], estimate))
        assert len(cdf_points) == len({point[:2] for point in cdf_points})
        assert sorted(cdf_points) == sorted(
            cdf_points, key=lambda point: (point[0], point[2], point[1])
        )


def test_prefix_sum_spans_slice_boundaries(spark, as_if_large):
    rng = Random(3)
    weights = [rng.randint(0, 5) for _ in range(120)]
    df = create_small_dataframe(
        spark, list(enumerate(weights))[::-1], "position int, weight int"
    )
    prefix_sum_df = with_exclusive_prefix_sum(
        df, ["position"], F.col("weight"), "before"
    )
    assert collect_sorted_rows(prefix_sum_df, "position", "before") == [
        (n, sum(weights[:n])) for n in range(120)
    ]


def test_lag_spans_slice_boundaries_and_preserves_nulls(spark, either_size):
    rng = Random(4)
    rows = [(rng.choice("aaab"), n, rng.choice([None, str(n)])) for n in range(120)]
    last_value_by_group, expected = {}, []
    for group, position, value in rows:
        expected.append((position, last_value_by_group.get(group)))
        last_value_by_group[group] = value
    df = create_small_dataframe(
        spark, rows[::-1], "g string, position int, value string"
    )
    lagged_df = with_lag(df, ["g"], ["position"], "value", "previous")
    assert collect_sorted_rows(lagged_df, "position", "previous") == expected

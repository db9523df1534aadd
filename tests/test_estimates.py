"""Tests that approximate queries stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import defaultdict
from random import Random

from barloom.functions.factors import FACTOR_NAMES
from barloom.plans.factors import queries as factors
from barloom.plans.quality.queries import news_reach_approx
from barloom.plans.statements import load_statement
from tests.builders import day, write_table
from tests.comparison import create_database, collect_sorted_rows


def exact_factors(data_dir):
    """Return the exact factor values as (symbol, date, factor name, value) tuples."""
    rows = create_database(data_dir).sql(load_statement("factor_table")).fetchall()
    return [
        (*row[:2], name, value)
        for row in rows
        for name, value in zip(FACTOR_NAMES, row[2:])
    ]


def test_yearly_quantiles_are_within_rank_error_bound(spark, market):
    values_by_factor_year = defaultdict(list)
    for _, trade_date, name, value in exact_factors(market):
        if value is not None:
            values_by_factor_year[name, trade_date.year].append(value)
    actual = collect_sorted_rows(factors.factor_quantiles_approx(spark, market))
    assert [row[:2] for row in actual] == sorted(values_by_factor_year)
    for name, year, count, *estimates in actual:
        sorted_values = sorted(values_by_factor_year[name, year])
        assert count == len(sorted_values)
        for quantile, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), estimates, strict=True
        ):
            lower_bound = sorted_values[
                max(math.floor((quantile - 0.001) * count), 1) - 1
            ]
            upper_bound = sorted_values[
                min(math.ceil((quantile + 0.001) * count + 1), count) - 1
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9


def test_daily_percentiles_are_within_rank_error_bound(spark, market):
    exact_rows = exact_factors(market)
    cross_sections = defaultdict(list)
    for _, trade_date, name, value in exact_rows:
        if value is not None:
            cross_sections[trade_date, name].append(round(value, 9))
    actual_by_key = {
        row[:2]: row
        for row in factors.factor_percentiles_approx(spark, market).collect()
    }
    assert len(actual_by_key) * len(FACTOR_NAMES) == len(exact_rows)
    for symbol, trade_date, name, value in exact_rows:
        estimate, cross_section = (
            actual_by_key[symbol, trade_date][name],
            cross_sections[trade_date, name],
        )
        assert (estimate is None) == (value is None)
        if value is not None:
            lower_rank = sum(other < round(value, 9) for other in cross_section) / len(
                cross_section
            )
            upper_rank = sum(other <= round(value, 9) for other in cross_section) / len(
                cross_section
            )
            assert lower_rank - 0.01 <= estimate <= upper_rank + 0.01


def test_news_reach_is_within_error_bounds(spark, tmp_path):
    rng = Random(6)
    january_rows = [
        {
            "ts_code": rng.choice(["hot", f"{rng.randint(1, 9000):06d}"]),
            "trade_date": day(rng.randint(1, 31)),
            "score": rng.uniform(-1, 1),
        }
        for _ in range(40000)
    ]
    edge_case_rows = [
        {"ts_code": "", "trade_date": day(32), "score": math.nan},
        {"trade_date": day(70)},
        {},
    ]
    write_table(
        tmp_path / "stock_news_sentiment.parquet",
        "stock_news_sentiment",
        january_rows + edge_case_rows,
    )

    (_, n_rows, n_codes, n_code_days, median), february = collect_sorted_rows(
        news_reach_approx(spark, str(tmp_path))
    )
    distinct_keys = {(row["ts_code"], row["trade_date"]) for row in january_rows}
    assert n_rows == len(january_rows)
    assert math.isclose(n_codes, len({code for code, _ in distinct_keys}), rel_tol=0.04)
    assert math.isclose(n_code_days, len(distinct_keys), rel_tol=0.04)
    assert 0.49 <= sum(row["score"] < median for row in january_rows) / n_rows <= 0.51
    assert february == (day(32), 1, 1, 1, None)

"""Ranking parallelism scales with row count, keeping the sort size per task bounded."""

from __future__ import annotations

import math
import re

import pytest

from barloom.operators import panel, ranks
from barloom.operators.enrichment import build_market_panel
from barloom.plans.datasets import queries as datasets
from barloom.plans.factors import queries as factors
from barloom.plans.inputs import load_bars_and_scores
from barloom.runtime.frames import create_small_dataframe
from tests.builders import day
from tests.comparison import assert_same_rows, executed_plan, collect_sorted_rows

RANKING_QUERIES = [
    datasets.ranker_dataset,
    factors.factor_ranks,
    factors.factor_quintile_returns,
    factors.factor_rank_ic,
    factors.factor_correlations,
    datasets.listed_universe_dataset,
]


@pytest.mark.parametrize("query", RANKING_QUERIES)
def test_partition_count_scales_with_rows_without_changing_results(
    spark, market, query, monkeypatch
):
    expected = collect_sorted_rows(query(spark, market))
    monkeypatch.setattr(ranks, "_SORTED_ROWS_PER_TASK", 1000)
    repartitioned_df = query(spark, market)
    assert_same_rows(collect_sorted_rows(repartitioned_df), expected)
    partition_counts = re.findall(
        r"hashpartitioning\(trade_date#\d+, (\d+)\)", executed_plan(repartitioned_df)
    )
    assert min(map(int, partition_counts)) > 16


def count_date_sorts(df):
    return len(re.findall(r"Sort \[trade_date#\d+", executed_plan(df)))


def test_factor_quintiles_use_single_date_sort(spark, market, monkeypatch):
    monkeypatch.setattr(ranks, "_SORTED_ROWS_PER_TASK", 1000)
    assert count_date_sorts(factors.factor_quintile_returns(spark, market)) == 1


@pytest.mark.parametrize("is_computed", [True, False])
def test_ranks_match_for_small_and_large_size_hints(spark, is_computed):
    values = [
        0.0,
        -0.0,
        None,
        2.5,
        2.5,
        2.5 + 1e-12,
        math.nan,
        math.nan,
        math.inf,
        -math.inf,
    ]
    rows = [
        (trade_date, f"S{n}", value, 2**60 + n % 3 if n else None, None)
        for trade_date, num_symbols in [(day(1), 10), (day(2), 1), (None, 5)]
        for n, value in enumerate(values[:num_symbols])
    ]
    df = create_small_dataframe(
        spark, rows, "trade_date date, symbol string, X double, y long, z double"
    )
    small_hint_df, large_hint_df = (
        ranks.rank_cross_sections(
            df, list("xyz"), width=n, is_computed=is_computed, groups=n
        )
        for n in (10, 1000)
    )
    assert (
        count_date_sorts(large_hint_df) == 1
        and large_hint_df.schema == small_hint_df.schema
    )
    assert collect_sorted_rows(large_hint_df) == collect_sorted_rows(small_hint_df)


def test_factor_correlations_use_single_date_sort(spark, market, monkeypatch):
    monkeypatch.setattr(ranks, "_SORTED_ROWS_PER_TASK", 1000)
    assert count_date_sorts(factors.factor_correlations(spark, market)) == 1


def enriched_values(spark, data_dir):
    return build_market_panel(*load_bars_and_scores(spark, data_dir)).values


@pytest.mark.parametrize("query", [factors.factor_correlations, enriched_values])
def test_single_symbol_shuffle_scales_partition_count_with_rows(
    spark, market, query, monkeypatch
):
    expected = collect_sorted_rows(query(spark, market))
    monkeypatch.setattr(panel, "_SLOTS_PER_TASK", 500)
    repartitioned_df = query(spark, market)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(symbol#\d+, (\d+)\)", executed_plan(repartitioned_df)
    )
    assert int(num_partitions) > 8
    assert_same_rows(collect_sorted_rows(repartitioned_df), expected)

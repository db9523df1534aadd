"""Tests for model queries on synthetic market data: exact rows, counts and held-out accuracy."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from barloom.conventions import TEST_PERIOD
from barloom.plans.learning import queries
from barloom.plans.statements import load_statement
from tests.comparison import create_database, collect_sorted_rows
from tests.invented_market import SESSIONS

KEY = ["symbol", "trade_date"]
TREES = 2


def get_exact_result(market, query_name):
    result = create_database(market).sql(load_statement(query_name))
    return pd.DataFrame(result.fetchall(), columns=list(result.columns))


def assert_rows_subset(actual_pdf, expected_pdf, columns):
    """Assert that every actual row matches an expected row on the key and the given columns."""
    joined_pdf = actual_pdf.merge(
        expected_pdf, on=KEY, suffixes=("", "_expected"), validate="1:1"
    )
    assert len(joined_pdf) == len(actual_pdf)
    for column in columns:
        np.testing.assert_allclose(
            joined_pdf[column], joined_pdf[f"{column}_expected"], atol=1e-9
        )


@pytest.fixture(scope="module")
def splits(market):
    return dict(list(get_exact_result(market, "classifier_dataset").groupby("segment")))


@pytest.fixture(scope="module")
def segments(market):
    return dict(list(get_exact_result(market, "ranker_dataset").groupby("segment")))


def test_ranker_signal_correlates_with_held_out_return_ranks(spark, market, segments):
    signal_pdf = queries.ranker_signal(spark, market, TREES).toPandas()
    assert (
        len(signal_pdf) == len(segments["test"]) and np.isfinite(signal_pdf.score).all()
    )
    assert_rows_subset(signal_pdf, segments["test"], ["label"])
    assert signal_pdf.score.corr(signal_pdf.label.rank()) > 0.4


def test_ranker_scores_vary_at_smallest_scale_factor(spark, data_root):
    signal_df = queries.ranker_signal(spark, str(data_root / "sf0.001"), TREES)
    assert len(set(collect_sorted_rows(signal_df, "score"))) > 5


def test_early_stopping_flags_lowest_validation_error(spark, market, segments):
    loss_curve = collect_sorted_rows(queries.ranker_early_stopping(spark, market, 12))
    split_sizes = len(segments["train"]), len(segments["valid"])
    assert [row[:3] for row in loss_curve] == [
        (n_trees, *split_sizes) for n_trees in range(1, len(loss_curve) + 1)
    ]
    best_row = min(loss_curve, key=lambda row: row[4])
    assert [row for row in loss_curve if row[5]] == [best_row]
    assert best_row[4] < 0.8 * segments["valid"].label_rank.var()


def test_walk_forward_folds_have_no_label_leakage(spark, market):
    signal_pdf = queries.walk_forward_signal(spark, market, TREES).toPandas()
    factors_pdf = get_exact_result(market, "factor_table")
    scored_pdf = signal_pdf.merge(factors_pdf, on=KEY, validate="1:1")
    assert (
        len(scored_pdf)
        == len(signal_pdf)
        == (factors_pdf.trade_date >= date(2023, 1, 1)).sum()
    )
    assert scored_pdf.score.corr(scored_pdf.label.rank()) > 0.4
    assert signal_pdf.fold_start.nunique() == 6
    for fold_start, fold_pdf in signal_pdf.groupby("fold_start"):
        previous_session = max(session for session in SESSIONS if session < fold_start)
        in_train = factors_pdf.trade_date.between(
            fold_start.replace(year=fold_start.year - 3), previous_session, "left"
        )
        assert set(fold_pdf.train_rows) == {factors_pdf.label[in_train].count()}
        assert (
            fold_start <= fold_pdf.trade_date.min()
            and (fold_pdf.trade_date.max() - fold_start).days < 184
        )


def test_backtest_returns_match_previous_session_holdings(spark, market):
    report = collect_sorted_rows(queries.rank_backtest_run(spark, market, TREES))
    returns = (
        get_exact_result(market, "session_returns")
        .set_index(KEY)
        .session_return.fillna(0)
    )
    assert [row[0] for row in report] == [
        day for day in SESSIONS if day >= TEST_PERIOD.start
    ]
    assert report[0][1] == []
    previous_holdings, expected_value = [], 1_000_000
    for session, holdings, portfolio_return, benchmark_return, account_value in report:
        expected_return = 0.2 * sum(
            returns.get((symbol, session), 0) for symbol in previous_holdings
        )
        previous_holdings, expected_value = holdings, expected_value * (
            1 + expected_return
        )
        assert holdings == sorted(holdings) and len(holdings) <= 5
        expected = (
            expected_return,
            returns.get(("SH000300", session), 0),
            expected_value,
        )
        assert (portfolio_return, benchmark_return, account_value) == pytest.approx(
            expected
        )
    assert np.mean([len(row[1]) for row in report]) > 4

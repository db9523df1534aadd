"""Models must detect the signal injected into the synthetic market data on held-out rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.conventions import Period
from barloom.models import ranker
from barloom.operators.datasets import classifier_dataset, ranker_dataset, segment
from barloom.plans.inputs import load_daily_panel
from barloom.runtime.scratch import materialize
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def dataset(spark, market):
    return materialize(classifier_dataset(load_daily_panel(spark, market)))


@pytest.fixture(scope="module")
def ranked(spark, market):
    return materialize(ranker_dataset(load_daily_panel(spark, market)))


@pytest.mark.parametrize(
    ("errors", "stop"),
    [
        ([3, 2, 1], None),
        ([1, 1, 1], 3),
        ([3, 4, 2, 5], None),
        ([3, 4, 2, 5, 2, 0], 5),
        ([], None),
    ],
)
def test_early_stopping_after_two_trees_without_improvement(errors, stop):
    assert ranker.stopping_point(errors, patience=2) == stop


def test_ranker_keeps_trees_up_to_lowest_validation_error(ranked):
    result = ranker.train_ranker(
        ranked, replace(ranker.RANKER_PARAMS, depth=2, leaf_rows=1, rate=1.0), 1
    )
    assert result.best.tree_count == result.grown.tree_count - 1
    predictions = result.best.score(segment(ranked, "valid")).toPandas()
    mse = np.mean((predictions.score - predictions.label_rank) ** 2)
    assert mse == pytest.approx(min(result.valid_errors))


def test_leaf_size_tuning_selects_fewer_leaves_for_noisy_labels(ranked):
    noiseless_df = ranked.withColumn(
        "label_rank", F.col("turnover") * F.col("amplitude")
    )
    noisy_df = ranked.withColumn("label_rank", F.signum("turnover") + 4 * F.randn(1))
    params = replace(ranker.RANKER_PARAMS, leaf_rows=1)
    noiseless_params, noisy_params = (
        ranker.tune_leaf_size(segment(df, "train"), params)
        for df in (noiseless_df, noisy_df)
    )
    assert noiseless_params.leaves > noisy_params.leaves


def test_folds_cover_period_without_overlap():
    folds = ranker.build_rolling_folds(Period(date(2023, 7, 1), date(2024, 3, 15)))
    assert folds == [
        ranker.Fold(Period(date(2023, 7, 1), date(2023, 12, 31)), date(2020, 7, 1)),
        ranker.Fold(Period(date(2024, 1, 1), date(2024, 3, 15)), date(2021, 1, 1)),
    ]


def test_fold_without_training_data_has_null_scores(spark, market):
    folds = ranker.build_rolling_folds(Period(date(2020, 1, 1), date(2020, 6, 30)))
    scores_df = ranker.score_walk_forward(load_daily_panel(spark, market), folds)
    assert set(collect_sorted_rows(scores_df, "train_rows", "score")) == {(0, None)}

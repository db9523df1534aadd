"""Training and inference queries for the two models.

Training uses the full dataset and the same hyperparameters as the jobs. Each tree costs about
one pass over the data.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.conventions import SCORE_FIELDS
from barloom.functions.factors import FACTOR_NAMES
from barloom.jobs.backtest import publish_signal, build_ranking_signal, record_backtest
from barloom.jobs.ingest import import_bars
from barloom.jobs.nightly import PICKS, run_nightly
from barloom.jobs.research import run_research
from barloom.models import ranker
from barloom.models.ranker import (
    EARLY_STOPPING_ROUNDS,
    RANKER_PARAMS,
    WALK_FORWARD_PARAMS,
)
from barloom.operators.bars import normalize_bars
from barloom.operators.datasets import classifier_dataset, ranker_dataset
from barloom.operators.enrichment import build_market_panel
from barloom.plans.inputs import (
    load_bars_and_scores,
    load_daily_panel,
    create_scratch_store,
)
from barloom.runtime.scratch import materialize
from barloom.runtime.threads import in_background, run_concurrently
from barloom.sources.panel_store import PanelStore
from barloom.sources.store import Store
from barloom.sources.tables import load_table

GRID_VALID_FROM = date(2024, 1, 1)
GRID_DEPTHS = (3, 5, 7)
GRID_RATE_PERCENTS = (5, 10)


def ranker_signal(
    spark: SparkSession,
    data_dir: str,
    trees: int = RANKER_PARAMS.trees,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Publish and return the ranker's daily scores for the test period."""
    panel = load_daily_panel(spark, data_dir)
    params = replace(RANKER_PARAMS, trees=trees)
    signal = build_ranking_signal(panel, settings=params, patience=patience)
    return publish_signal(signal, create_scratch_store(spark, "signal"))


def rank_backtest_run(
    spark: SparkSession,
    data_dir: str,
    trees: int = RANKER_PARAMS.trees,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Backtest the ranker's top five picks over the test period and return the daily report."""
    panel = load_daily_panel(spark, data_dir)
    params = replace(RANKER_PARAMS, trees=trees)
    signal = build_ranking_signal(panel, settings=params, patience=patience)
    bars = normalize_bars(load_table(spark, data_dir, "stock_daily"))
    run = record_backtest(
        signal, bars, panel.calendar, create_scratch_store(spark, "runs")
    )
    return run.report.drop("run_id", "created_at")


def ranker_early_stopping(
    spark: SparkSession,
    data_dir: str,
    trees: int = RANKER_PARAMS.trees,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Train the ranker with early stopping, save the best model and return the error curve."""
    dataset = materialize(ranker_dataset(load_daily_panel(spark, data_dir)))
    training_result = ranker.train_ranker(
        dataset, replace(RANKER_PARAMS, trees=trees), patience
    )
    training_result.best.save(create_scratch_store(spark, "models"))
    return ranker.compute_error_curve(training_result, dataset)


def walk_forward_signal(
    spark: SparkSession, data_dir: str, trees: int = WALK_FORWARD_PARAMS.trees
) -> DataFrame:
    """Score without look-ahead bias by retraining every six months on the prior three years."""
    folds = ranker.build_rolling_folds(ranker.WALK_FORWARD_PERIOD)
    params = replace(WALK_FORWARD_PARAMS, trees=trees)
    return ranker.score_walk_forward(load_daily_panel(spark, data_dir), folds, params)


def _materialize_classifier_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(classifier_dataset(load_daily_panel(spark, data_dir)))

"""Backtest job: train a ranking model on a panel, generate a signal and record a daily report."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.conventions import TEST_PERIOD, Period
from barloom.models.boosting import Boosting
from barloom.models.ranker import EARLY_STOPPING_ROUNDS, RANKER_PARAMS, train_ranker
from barloom.operators.calendar import Calendar
from barloom.operators.datasets import Segments, ranker_dataset, segment
from barloom.operators.panel import Panel
from barloom.operators.performance import summarize_performance, with_equity_curve
from barloom.operators.portfolio import Backtest, TradingRules
from barloom.runtime.scratch import materialize
from barloom.runtime.sizing import LookupTable
from barloom.sources.store import Store

log = logging.getLogger(__name__)

SIGNAL = "signal"
SCORES = "scores"
REPORTS = "reports"


@dataclass(frozen=True)
class RecordedRun:
    """A backtest run's ID, persisted daily report and single-row performance summary."""

    run_id: str
    report: DataFrame
    summary: DataFrame


def build_ranking_signal(
    panel: Panel,
    segments: Segments = Segments(),
    settings: Boosting = RANKER_PARAMS,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Train the ranking model and predict a ``score`` for every row in the test period."""
    if segments.valid.overlaps(segments.test):
        log.warning(
            "The validation period is also the test period, which flatters the results"
        )
    dataset = materialize(ranker_dataset(panel, segments))
    model = train_ranker(dataset, settings, patience).best
    log.info("The ranking model keeps %d trees", model.tree_count)
    return model.score(segment(dataset, "test")).select(
        "symbol", "trade_date", "label", "score"
    )


def publish_signal(signal: DataFrame, target: Store) -> DataFrame:
    """Overwrite the signal table and return the written rows."""
    with target.commit() as commit:
        written_df = commit.replace(SIGNAL, signal, "trade_date")
    return written_df


def record_backtest(
    signal: DataFrame,
    bars: DataFrame,
    calendar: Calendar,
    run_store: Store,
    period: Period = TEST_PERIOD,
    rules: TradingRules = TradingRules(),
) -> RecordedRun:
    """Backtest a signal against bar prices and append its scores and report to the run store."""
    if len(rules.sizes) != 1:
        raise ValueError("A recorded run has a single portfolio size")
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    run_id = f"{now:%Y%m%d-%H%M%S}-{uuid4().hex[:8]}"
    run_id_col = F.lit(run_id).alias("run_id")
    created_at_col = F.lit(str(now)).cast("timestamp_ntz").alias("created_at")

    with run_store.commit() as commit:
        scores = commit.append(
            SCORES, signal.select(run_id_col, "symbol", "trade_date", "score")
        )
        strategy_scores = scores.withColumnRenamed("run_id", "strategy_name")
        backtest = Backtest.of(strategy_scores, bars, calendar, rules)
        daily_report = backtest.with_held_symbols(backtest.report(run_id, period))
        columns = ["trade_date", "held", "ret", "bench", "account_value"]
        report = commit.append(
            REPORTS, daily_report.select(run_id_col, created_at_col, *columns)
        )

    summary = LookupTable.of(
        summarize_performance(with_equity_curve(report, ["run_id"]), ["run_id"])
    ).rows
    log.info("Recorded run %s: %s", run_id, summary.drop("run_id").first())
    return RecordedRun(run_id, report, summary)

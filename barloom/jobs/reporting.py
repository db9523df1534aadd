"""Reporting job: compare the latest backtest with its benchmark."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.operators.performance import (
    unpivot_returns,
    format_metrics,
    get_latest_report,
    summarize_performance,
    with_equity_curve,
)
from barloom.runtime.sizing import LookupTable
from barloom.sources.store import Store

log = logging.getLogger(__name__)

EQUITY_CURVES = "equity_curves"
NO_REPORT_MESSAGE = "No backtest report was found."
_METRIC_LABELS = {
    "total_return": "Total return",
    "annualized_return": "Annualized return",
    "sharpe": "Sharpe ratio",
    "max_drawdown": "Maximum drawdown",
}


@dataclass(frozen=True)
class RunComparison:
    """Strategy and benchmark metrics, as one summary row each and as formatted text."""

    summary: DataFrame
    text: str


def report_latest_run(reports: DataFrame, target: Store) -> RunComparison:
    """Publish and compare the strategy and benchmark equity curves for the latest run."""
    key_cols = ["run_id", "series"]
    with target.commit() as commit:
        curves = commit.replace(
            EQUITY_CURVES,
            with_equity_curve(unpivot_returns(get_latest_report(reports)), key_cols),
        )
    summary = LookupTable.of(summarize_performance(curves, key_cols)).rows
    text = _format_comparison(summary)
    log.info("%s", text)
    return RunComparison(summary, text)


def _format_comparison(summary: DataFrame) -> str:
    metrics_by_series = {row.series: row for row in format_metrics(summary).collect()}
    if not metrics_by_series:
        return NO_REPORT_MESSAGE
    strategy = metrics_by_series["strategy"]
    benchmark = metrics_by_series["benchmark"]
    table = [("", "Strategy", "Benchmark")]
    table += [
        (label, strategy[name], benchmark[name])
        for name, label in _METRIC_LABELS.items()
    ]
    lines = [f"{label:<20}{left:>14}{right:>14}" for label, left, right in table]
    return "\n".join([f"Run {strategy.run_id}, {strategy.sessions} sessions", *lines])

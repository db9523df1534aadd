"""Queries over the daily reports of recorded backtest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.reporting import report_latest_run
from barloom.operators import performance
from barloom.plans.inputs import create_scratch_store
from barloom.sources.tables import load_table

_RUN_KEY = ["run_id"]


def latest_run_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize return, Sharpe ratio and drawdown for the latest run's strategy and benchmark."""
    return report_latest_run(
        _load_reports(spark, data_dir), create_scratch_store(spark, "curves")
    ).summary


def equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net asset value, running peak and drawdown for each run's strategy and benchmark."""
    returns = performance.unpivot_returns(_load_reports(spark, data_dir))
    curves = performance.with_equity_curve(returns, [*_RUN_KEY, "series"])
    return curves.select("run_id", "series", "trade_date", "nav", "peak", "drawdown")


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and annualized return, Sharpe ratio, information ratio and drawdown per run."""
    curves = performance.with_equity_curve(_load_reports(spark, data_dir), _RUN_KEY)
    return performance.summarize_performance(curves, _RUN_KEY)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's drawdown periods with their depth, duration and recovery date."""
    curves = performance.with_equity_curve(_load_reports(spark, data_dir), _RUN_KEY)
    return performance.find_drawdown_periods(curves, _RUN_KEY)


def monthly_run_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly strategy, benchmark and excess returns for each run."""
    return performance.compute_monthly_returns(_load_reports(spark, data_dir), _RUN_KEY)


def _load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "backtest_reports")

"""Equity curves and performance metrics from daily reports.

A report has one row per series and ``trade_date``, so a window partition is never larger than the
calendar. Null and non-finite returns leave the net asset value unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.formatting import format_percent, format_ratio
from barloom.functions.numbers import finite, indicator, ratio
from barloom.functions.statistics import (
    annualized_return,
    compound_growth,
    information_ratio,
    max_drawdown,
    sharpe_ratio,
    total_return,
)
from barloom.functions.times import month_start

# Floating-point tolerance for comparing drawdowns.
_EPSILON = 1e-9
_METRIC_FORMATS = {
    "total_return": format_percent,
    "bench_total_return": format_percent,
    "annualized_return": format_percent,
    "sharpe": format_ratio,
    "information_ratio": format_ratio,
    "max_drawdown": format_percent,
}


def get_latest_report(reports: DataFrame) -> DataFrame:
    """Return all rows of the most recently saved run, breaking ties by highest run ID."""
    latest_run = (
        reports.orderBy(F.desc("created_at"), F.desc("run_id")).select("run_id").first()
    )
    return (
        reports.filter(F.col("run_id") == latest_run.run_id)
        if latest_run
        else reports.limit(0)
    )


def unpivot_returns(reports: DataFrame) -> DataFrame:
    """Unpivot each run into two ``ret`` series: ``strategy`` and ``benchmark``."""
    renamed = reports.withColumnsRenamed({"ret": "strategy", "bench": "benchmark"})
    return renamed.unpivot(
        ["run_id", "trade_date"], ["strategy", "benchmark"], "series", "ret"
    )


def net_asset_value(return_col: str, series_keys: Sequence[str]) -> Column:
    """Return the cumulative product of (1 + return), starting at 1 plus the first return, not 1."""
    return compound_growth(return_col).over(_cumulative_window(series_keys))


def with_equity_curve(returns: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Add ``nav``, its running ``peak`` and ``drawdown``. A first-day loss is not a drawdown."""
    return (
        returns.withColumn("nav", net_asset_value("ret", series_keys))
        .withColumn("peak", F.max("nav").over(_cumulative_window(series_keys)))
        .withColumn("drawdown", ratio(F.col("nav") - F.col("peak"), "peak"))
    )


def summarize_performance(curves: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute metrics per equity curve, including benchmark metrics if ``bench`` is present."""
    metrics = {
        "sessions": F.count("*"),
        "total_return": total_return("ret"),
        "bench_total_return": total_return("bench"),
        "annualized_return": annualized_return("ret"),
        "sharpe": sharpe_ratio("ret"),
        "information_ratio": information_ratio("ret", "bench"),
        "max_drawdown": max_drawdown("drawdown"),
    }
    if "bench" not in curves.columns:
        del metrics["bench_total_return"], metrics["information_ratio"]
    return curves.groupBy(*series_keys).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def format_metrics(summary: DataFrame) -> DataFrame:
    """Format returns and drawdown as percentages, and ratios to four decimal places."""
    return summary.withColumns(
        {
            name: formatter(name)
            for name, formatter in _METRIC_FORMATS.items()
            if name in summary.columns
        }
    )


def find_drawdown_periods(curves: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Find each contiguous drawdown period, with its dates, duration, depth and recovery date."""
    date_window = Window.partitionBy(*series_keys).orderBy("trade_date")
    trade_date = F.col("trade_date")
    drawdown = F.col("drawdown")
    in_drawdown = (F.col("peak") > 0) & (drawdown < -_EPSILON)
    return (
        curves.withColumns(
            {
                "_spell": F.sum(1 - indicator(in_drawdown)).over(
                    _cumulative_window(series_keys)
                ),
                "_next_date": F.lead(trade_date).over(date_window),
            }
        )
        .filter(in_drawdown)
        .withColumn(
            "_depth", F.min(drawdown).over(Window.partitionBy(*series_keys, "_spell"))
        )
        .groupBy(*series_keys, "_spell")
        .agg(
            F.min(trade_date).alias("start_date"),
            F.max(trade_date).alias("end_date"),
            F.min(F.when(drawdown - F.col("_depth") <= _EPSILON, trade_date)).alias(
                "trough_date"
            ),
            F.max_by("_next_date", trade_date).alias("recovery_date"),
            F.count("*").alias("sessions"),
            F.min(drawdown).alias("depth"),
        )
        .drop("_spell")
    )


def compute_monthly_returns(
    reports: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Compute strategy, benchmark and excess returns per series and calendar month."""
    return (
        reports.groupBy(*series_keys, month_start())
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(finite("ret").isNull()).alias("missing_returns"),
            total_return("ret").alias("strategy_return"),
            total_return("bench").alias("bench_return"),
        )
        .withColumn("excess_return", F.col("strategy_return") - F.col("bench_return"))
    )


def _cumulative_window(series_keys: Sequence[str]) -> WindowSpec:
    date_window = Window.partitionBy(*series_keys).orderBy("trade_date")
    return date_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

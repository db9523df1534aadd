"""Portfolio performance during market drawdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import relative_change
from barloom.functions.statistics import compound_growth


def find_bear_markets(
    report: DataFrame, series_cols: Sequence[str], min_drawdown: float = 0.1
) -> DataFrame:
    """Return one row per series and peak-to-trough index drawdown of at least ``min_drawdown``.

    ``report`` has one row per series and ``trade_date``, with ``ret`` and ``index_close``. A peak
    is a close at or above all earlier ones, and its trough is the lowest close before the next
    peak (the earliest, if tied). Portfolio value starts at 1 at the peak and is tracked to the
    trough.
    """
    trade_date = F.col("trade_date")
    close = F.col("index_close")
    cumulative_window = Window.partitionBy(*series_cols).orderBy(trade_date)
    drawdown_window = Window.partitionBy(*series_cols, "peak_date")
    peak = F.max(F.struct(close, trade_date))
    trough = F.min(F.when(close > 0, F.struct(close, trade_date)))
    high_water_mark = F.greatest(
        F.max("_value").over(drawdown_window.orderBy(trade_date)), F.lit(1.0)
    )
    return (
        report.withColumn("_peak", peak.over(cumulative_window))
        .withColumn("peak_date", F.col("_peak.trade_date"))
        .filter(trade_date > F.col("peak_date"))
        .withColumn("_trough", trough.over(drawdown_window))
        .withColumn("trough_date", F.col("_trough.trade_date"))
        .withColumn(
            "_fall", relative_change("_trough.index_close", "_peak.index_close")
        )
        .filter(
            (F.col("_fall") <= -min_drawdown) & (trade_date <= F.col("trough_date"))
        )
        .withColumn(
            "_value", compound_growth("ret").over(drawdown_window.orderBy(trade_date))
        )
        .withColumn("_drawdown", relative_change("_value", high_water_mark))
        .groupBy(*series_cols, "peak_date", "trough_date")
        .agg(
            F.count("*").alias("sessions"),
            F.min("_fall").alias("index_return"),
            (F.max_by("_value", trade_date) - 1).alias("strategy_return"),
            F.min("ret").alias("worst_ret"),
            F.min("_drawdown").alias("max_drawdown"),
        )
    )

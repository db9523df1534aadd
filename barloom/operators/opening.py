"""Intraday factors for the opening window of a trading session."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import ratio, relative_change
from barloom.operators.arrival import deduplicate_by_arrival

# Exchange opening time, as an offset from local midnight.
MARKET_OPEN = timedelta(hours=9, minutes=30)


def compute_opening_flow(
    bars: DataFrame, duration: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute the opening window's return and share of daily traded amount, per symbol and date.

    ``bar_time`` marks the end of a minute, so a bar timestamped exactly at the open is excluded
    from the window.
    """
    bar_time = F.col("bar_time")
    trade_date = bar_time.cast("date")
    time_of_day = bar_time - trade_date.cast("timestamp_ntz")
    is_opening = (time_of_day > F.lit(MARKET_OPEN)) & (
        time_of_day <= F.lit(MARKET_OPEN + duration)
    )

    def opening_time_with_price(price_col: str) -> Column:
        return F.when(is_opening & F.isnotnull(price_col), bar_time)

    opening_amount = F.coalesce(F.sum(F.when(is_opening, F.col("amount"))), F.lit(0.0))
    day_amount = F.coalesce(F.sum("amount"), F.lit(0.0))
    last_close = F.max_by("close", opening_time_with_price("close"))
    first_open = F.min_by("open", opening_time_with_price("open"))
    return (
        deduplicate_by_arrival(bars, ["symbol", "bar_time"])
        .groupBy("symbol", trade_date.alias("trade_date"))
        .agg(
            F.count_if(is_opening).alias("opening_bars"),
            opening_amount.alias("opening_amount"),
            day_amount.alias("day_amount"),
            ratio(opening_amount, day_amount).alias("opening_share"),
            relative_change(last_close, first_open).alias("opening_return"),
        )
    )

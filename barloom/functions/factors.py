"""Price and volume factors, and labels for model training.

Together the factors capture a shakeout before a rally: a wide range, a long lower shadow and
declining volume within an active trend. Only the labels use future data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.conventions import RISE_THRESHOLD
from barloom.functions.numbers import (
    ColumnOrName,
    as_column,
    if_else,
    indicator,
    ratio,
    relative_change,
)
from barloom.functions.rolling import rolling_mean, rolling_std, shift

# The eight factors, in feature vector order.
FACTOR_NAMES = (
    "amplitude",
    "lower_shadow_ratio",
    "turnover",
    "turnover_ratio_5d",
    "vol_shrink_20d",
    "return_20d",
    "volatility_20d",
    "rsi_sim_14",
)
# The maximum row offset, in sessions, used by any standard factor or label.
MAX_LOOKBACK_SESSIONS = 20


def amplitude() -> Column:
    """Return the high-low range divided by the previous close."""
    return ratio(F.col("high") - F.col("low"), shift("close", 1))


def lower_shadow_ratio() -> Column:
    """Return the distance from the bottom of the candle body to the low, divided by the close."""
    open_price = F.col("open")
    close_price = F.col("close")
    return ratio(
        if_else(open_price < close_price, open_price, close_price) - F.col("low"),
        close_price,
    )


def turnover() -> Column:
    """Return the turnover rate, in percent."""
    return F.col("turnover")


def turnover_ratio(window_size: int = 5) -> Column:
    """Return turnover divided by its rolling mean."""
    return ratio("turnover", rolling_mean("turnover", window_size))


def volume_shrink(window_size: int = 20) -> Column:
    """Return volume divided by its rolling mean. Values below 1 indicate declining volume."""
    return ratio("volume", rolling_mean("volume", window_size))


def momentum(lookback: int = 20) -> Column:
    """Compute the close-to-close return over the last ``lookback`` sessions."""
    return relative_change("close", shift("close", lookback))


def volatility(window_size: int = 20) -> Column:
    """Return the rolling coefficient of variation of the closing price, not of returns."""
    return ratio(rolling_std("close", window_size), rolling_mean("close", window_size))


def up_day_ratio(window_size: int = 14, divide_again: bool = True) -> Column:
    """Return the fraction of sessions that closed above their open; missing bars count as not up.

    With ``divide_again``, as used by ``rsi_sim_14``, the fraction is divided by the window size a
    second time, which changes only its scale.
    """
    up_fraction = rolling_mean(indicator(F.col("close") > F.col("open")), window_size)
    return up_fraction / window_size if divide_again else up_fraction


def next_high_return() -> Column:
    """Compute the return from the current close to the next session's high."""
    return relative_change(shift("high", -1), "close")


def next_close_return(horizon: int = 1) -> Column:
    """Compute the forward close-to-close return over ``horizon`` sessions."""
    return relative_change(shift("close", -horizon), "close")


def threshold_label(value: ColumnOrName, threshold: float = RISE_THRESHOLD) -> Column:
    """Return 1 if the value is strictly above the threshold, otherwise 0 (including for null)."""
    return indicator(as_column(value) > threshold)


def standard_factors() -> dict[str, Column]:
    """Return the eight factor expressions, keyed by column name."""
    return {
        "amplitude": amplitude(),
        "lower_shadow_ratio": lower_shadow_ratio(),
        "turnover": turnover(),
        "turnover_ratio_5d": turnover_ratio(5),
        "vol_shrink_20d": volume_shrink(20),
        "return_20d": momentum(20),
        "volatility_20d": volatility(20),
        "rsi_sim_14": up_day_ratio(14),
    }


def standard_labels() -> dict[str, Column]:
    """Return both forward-looking label expressions, keyed by column name."""
    return {"label_max_ret": next_high_return(), "label": next_close_return()}

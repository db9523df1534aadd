"""Price limit and suspension flags that determine when a symbol can be bought."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.conventions import PRICE_LIMIT
from barloom.functions.numbers import ColumnOrName, is_true, relative_change


def limit_flags(
    previous_close: ColumnOrName, limit: float = PRICE_LIMIT
) -> dict[str, Column]:
    """Return close and open changes from the previous close, plus non-null tradability flags.

    A null change does not count as hitting a limit. A null close means the symbol is suspended;
    a close of 0 does not.
    """
    close_change = relative_change("close", previous_close)
    open_change = relative_change("open", previous_close)
    limit_up = is_true(close_change >= limit)
    limit_up_at_open = is_true(open_change >= limit)
    suspended = F.isnull("close")
    return {
        "close_change": close_change,
        "open_change": open_change,
        "limit_up": limit_up,
        "limit_down": is_true(close_change <= -limit),
        "limit_up_at_open": limit_up_at_open,
        "suspended": suspended,
        "buyable": ~(limit_up | suspended),
        "buyable_at_open": ~(limit_up_at_open | suspended),
    }

"""Numeric helpers that represent all missing values as null.

Spark sorts NaN above every number, so an unhandled NaN would become a positive label and a top
pick. Inputs are therefore sanitized with ``finite``, and division by zero returns null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def finite_or(value: ColumnOrName, default: float = 0.0) -> Column:
    """Replace null, NaN and infinite values with ``default``."""
    return finite(value).otherwise(default)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null for a null operand or a zero denominator."""
    return F.try_divide(numerator, denominator)


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the fractional change ``value / base - 1``."""
    return ratio(value, base) - 1


def price_change(close: ColumnOrName, pre_close: ColumnOrName) -> dict[str, Column]:
    """Return a bar's ``change`` in currency units and its ``pct_chg`` in percent."""
    change = as_column(close) - as_column(pre_close)
    return {"change": change, "pct_chg": ratio(change, pre_close) * 100}


def if_else(
    condition: Column, then: Column | float, otherwise: Column | float
) -> Column:
    """Return ``then`` if the condition is true, or ``otherwise`` if it is false or null."""
    return F.when(condition, then).otherwise(otherwise)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return if_else(condition, 1, 0)


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return condition.eqNullSafe(True)


def round_to(value: ColumnOrName, decimals: int) -> Column:
    """Round to ``decimals`` places, with ties rounded away from zero.

    Uses double arithmetic because the built-in ``round`` allocates a BigDecimal for every value.
    """
    value, scale = as_column(value), 10.0**decimals
    scaled = F.abs(value) * scale
    rounded = F.signum(value) * F.floor(scaled + 0.5) / scale
    return if_else(scaled < 2.0**52, rounded + 0.0, value)


def single_precision(value: ColumnOrName) -> Column:
    """Cast to the nearest 32-bit float, returning null on overflow."""
    return finite(as_column(value).cast("float"))

"""Number formatting for printed reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.numbers import ColumnOrName, as_column

MISSING_TEXT = "n/a"


def format_percent(fraction: ColumnOrName) -> Column:
    """Format a fraction as a percentage with two decimal places."""
    return _format_nullable("%.2f%%", as_column(fraction) * 100)


def format_ratio(value: ColumnOrName) -> Column:
    """Format a number with four decimal places."""
    return _format_nullable("%.4f", as_column(value))


def _format_nullable(fmt: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.format_string(fmt, value)).otherwise(
        MISSING_TEXT
    )

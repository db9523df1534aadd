"""Date and exchange-local timestamp helpers, independent of the Spark session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.conventions import DAILY, Frequency
from barloom.functions.numbers import ColumnOrName, as_column

# A plain cast would also accept "2024", "2024-1-2" and a date followed by any text.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = r"[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[01][0-9]",
    "dd": "[0-3][0-9]",
    "HH": "[0-2][0-9]",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
# Dash- or slash-separated dates, with an optional time at minute or second precision.
COMMON_TIMESTAMP_FORMATS = tuple(
    date_fmt + time_fmt
    for date_fmt in ("yyyy-MM-dd", "yyyy/MM/dd")
    for time_fmt in (" HH:mm:ss", "THH:mm:ss", " HH:mm", "THH:mm", "")
)


def parse_date(text: ColumnOrName) -> Column:
    """Trim spaces and parse a ``yyyy-MM-dd`` string as a date, returning null if invalid."""
    text = F.trim(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: ColumnOrName, frequency: Frequency) -> Column:
    """Parse a string as a date for daily data, or otherwise as a timestamp truncated to seconds."""
    if frequency == DAILY:
        return parse_date(text)
    text = F.trim(text)
    timestamp = F.substring_index(text, ".", 1).try_cast(frequency.time_type)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_OF_DAY_PATTERN}\z"), timestamp)


def parse_with_formats(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Trim spaces and parse a local timestamp with the first matching format, or return null.

    A format consists of yyyy, MM, dd, optionally HH, mm and ss, and literal characters. Spark's
    built-in pattern parsing would apply the session time zone or raise on slightly malformed input.
    """
    return F.coalesce(*(_parse_with_format(F.trim(text), fmt) for fmt in formats))


def _parse_with_format(text: Column, fmt: str) -> Column:
    if not all(fmt.count(token) == 1 for token in ("yyyy", "MM", "dd")):
        raise ValueError(f"The date spelling {fmt} needs each of yyyy, MM and dd once")
    parts = re.split(f"({'|'.join(_FORMAT_TOKEN_PATTERNS)})", fmt)
    pattern = "".join(
        _FORMAT_TOKEN_PATTERNS.get(part) or re.escape(part) for part in parts
    )
    components = (
        (
            F.substring(text, fmt.index(token) + 1, len(token)).try_cast("int")
            if token in fmt
            else F.lit(0)
        )
        for token in _FORMAT_TOKEN_PATTERNS
    )
    return F.when(text.rlike(rf"\A{pattern}\z"), F.try_make_timestamp_ntz(*components))


def format_time(time: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd`` or a local timestamp as ``yyyy-MM-dd HH:mm:ss``.

    ``date_format`` applies the session time zone and would shift timestamps in a DST gap.
    """
    return F.substring_index(as_column(time).cast("string"), ".", 1)


def whole_seconds(time: ColumnOrName) -> Column:
    """Truncate a local timestamp to whole seconds."""
    fractional_seconds = F.extract(F.lit("SECOND"), time) % 1
    return as_column(time) - F.make_dt_interval(secs=fractional_seconds)


def month_start(date_column: ColumnOrName = "trade_date") -> Column:
    """Return the first day of the date's month, aliased as ``month_start``."""
    return F.trunc(date_column, "month").alias("month_start")


def calendar_year(date_column: ColumnOrName = "trade_date") -> Column:
    """Return the date's year, aliased as ``calendar_year``."""
    return F.year(date_column).alias("calendar_year")

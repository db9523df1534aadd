"""Strict parsing of vendor strings and symbol normalization."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.numbers import ColumnOrName, as_column

# A plain cast would also accept "NaN", "1d", hexadecimal and control characters.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_number(text: ColumnOrName) -> Column:
    """Parse an ASCII decimal string as a double, returning null if invalid or non-finite.

    A sign, an exponent and surrounding spaces are allowed.
    """
    text = as_column(text)
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    # Large exponents overflow to infinity. Unlike ``finite``, this runs the regex and cast once.
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def normalize_symbol(code: ColumnOrName) -> Column:
    """Trim spaces from a code and convert it to uppercase, preserving leading zeros."""
    return F.upper(F.trim(as_column(code).cast("string")))


def safe_symbol(code: ColumnOrName) -> Column:
    """Sanitize a code for file names: replace slashes and backslashes with ``_``, trim spaces."""
    return F.trim(F.translate(code, "/\\", "__"))


def symbol_from_file(file_name: ColumnOrName, suffix: str) -> Column:
    """Extract the normalized symbol from a file name such as ``sh000300.csv``."""
    return normalize_symbol(F.left(file_name, F.length(file_name) - len(suffix)))

"""Clean and normalize stored bars for building panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.conventions import MINUTE_FIELDS
from barloom.functions.numbers import finite, finite_or
from barloom.functions.text import normalize_symbol
from barloom.functions.times import whole_seconds
from barloom.operators.columns import resolve_columns, with_defaults
from barloom.operators.panel import Panel, build_panel
from barloom.operators.screening import ValidationResult, validate_rows


def with_row_id(bars: DataFrame) -> DataFrame:
    """Add a hash-based ``row_id`` if the column is missing, so deduplication is deterministic."""
    return (
        bars if "row_id" in bars.columns else bars.withColumn("row_id", F.xxhash64("*"))
    )


def clean_bars(stored_df: DataFrame) -> DataFrame:
    """Select ``ts_code``, ``trade_date``, ``row_id`` and the seven price fields from daily bars.

    Non-finite values become null and missing turnover defaults to 0. ``row_id`` gives the arrival
    order; if the table has a ``load_id`` column, it becomes a struct of ``load_id`` and ``row_id``.
    """
    keyed_df = with_row_id(resolve_columns(stored_df, ["ts_code", "trade_date"]))
    bars = with_defaults(keyed_df, {"turnover_rate": 0.0})
    if "load_id" in bars.columns:
        bars = bars.withColumn("row_id", F.struct("load_id", "row_id"))
    return bars.select(
        "ts_code",
        F.col("trade_date").cast("date"),
        "row_id",
        *(finite(name).alias(name) for name in ("open", "high", "low", "close")),
        finite("vol").alias("volume"),
        finite("amount").alias("amount"),
        finite_or("turnover_rate").alias("turnover"),
    )


def normalize_bars(stored_df: DataFrame) -> DataFrame:
    """Clean daily bars and replace ``ts_code`` with a normalized ``symbol``, keeping duplicates."""
    return (
        clean_bars(stored_df)
        .withColumn("symbol", normalize_symbol("ts_code"))
        .drop("ts_code")
    )


def build_price_panel(stored_df: DataFrame) -> Panel:
    """Build the daily panel of the seven price fields."""
    return build_panel(normalize_bars(stored_df))


def validate_minute_bars(stored_df: DataFrame) -> ValidationResult:
    """Key minute bars by symbol and whole second, rejecting rows with a null code or time."""
    result = validate_rows(
        stored_df, {"no code": F.isnull("ts_code"), "no time": F.isnull("bar_time")}
    )
    valid_df = result.accepted.select(
        normalize_symbol("ts_code").alias("symbol"),
        whole_seconds("bar_time").alias("bar_time"),
        "row_id",
        *(finite(name).alias(name) for name in MINUTE_FIELDS),
    )
    return ValidationResult(valid_df, result.rejected)

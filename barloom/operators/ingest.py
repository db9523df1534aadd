"""Parse raw vendor data into typed bars with the standard columns and the vendor's ``row_id``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.conventions import (
    BAR_COLUMNS,
    BAR_NUMERIC_COLUMNS,
    BENCHMARK,
    HISTORY_PERIOD,
    Period,
)
from barloom.functions.numbers import price_change
from barloom.functions.times import parse_date
from barloom.operators.columns import coerce_numeric, map_columns, parse_numbers
from barloom.operators.screening import ValidationResult, validate_rows
from barloom.operators.slices import with_lag
from barloom.runtime.sizing import LookupTable

_RAW_TO_BAR = {
    "ts_code": "ts_code",
    "trade_date": "trade_date",
    **{f"raw_{name}": name for name in BAR_NUMERIC_COLUMNS},
    "row_id": "row_id",
}
_INDEX_NUMBERS = {
    "raw_open": "open",
    "raw_high": "high",
    "raw_low": "low",
    "raw_close": "close",
    "raw_volume": "vol",
}


def get_symbol_universe(snapshots: DataFrame) -> DataFrame:
    """Return the currently listed stocks: each unnormalized ``ts_code`` in the latest snapshot."""
    latest_fetch_time = snapshots.agg(F.max("fetched_at")).scalar()
    listed = snapshots.filter(
        (F.col("fetched_at") == latest_fetch_time) & F.isnotnull("raw_code")
    )
    return listed.select(F.col("raw_code").alias("ts_code")).distinct()


def ingest_history(
    raw: DataFrame, universe: LookupTable, period: Period = HISTORY_PERIOD
) -> ValidationResult:
    """Parse the bars for the given universe and period. Invalid and missing numbers become 0.

    ``pre_close`` is derived from the raw strings before parsing: an invalid previous close
    becomes 0, while a missing one falls back to the bar's own open.
    """
    validated = _validate_keys(raw)
    in_scope = validated.accepted.filter(period.covers()).join(
        universe.join_side, "ts_code", "left_semi"
    )
    raw_bars = with_previous_close(in_scope, prefix="raw_")
    return ValidationResult(
        coerce_numeric(map_columns(raw_bars, _RAW_TO_BAR), BAR_NUMERIC_COLUMNS),
        validated.rejected,
    )


def ingest_snapshots(raw: DataFrame) -> ValidationResult:
    """Parse market snapshots into bars for the fetch date. Invalid and missing numbers become 0."""
    validated = validate_rows(
        raw, {"no code": F.isnull("raw_code"), "no time": F.isnull("fetched_at")}
    )
    raw_bars = validated.accepted.withColumns(
        {"ts_code": F.col("raw_code"), "trade_date": _fetch_date()}
    )
    return ValidationResult(
        coerce_numeric(map_columns(raw_bars, _RAW_TO_BAR), BAR_NUMERIC_COLUMNS),
        validated.rejected,
    )


def ingest_benchmark(raw: DataFrame, code: str = BENCHMARK) -> ValidationResult:
    """Parse an index series into bars for ``code``, with derived price changes and no zero-fill."""
    validated = _validate_keys(raw.withColumn("ts_code", F.lit(code)))
    parsed = parse_numbers(
        validated.accepted.withColumnsRenamed(_INDEX_NUMBERS), _INDEX_NUMBERS.values()
    )
    bars = with_previous_close(parsed).withColumns(
        {
            **price_change("close", "pre_close"),
            "amount": F.lit(0.0),
            "turnover_rate": F.lit(0.0),
        }
    )
    return ValidationResult(bars.select(*BAR_COLUMNS, "row_id"), validated.rejected)


def with_previous_close(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``pre_close``: the close of the code's previous row, falling back to this row's open."""
    close_col, open_col, pre_close_col = (
        prefix + name for name in ("close", "open", "pre_close")
    )
    lagged = with_lag(
        df, ["ts_code"], ["trade_date", "row_id"], close_col, pre_close_col
    )
    return lagged.withColumn(pre_close_col, F.coalesce(pre_close_col, open_col))


def get_first_fetch_date(snapshots: DataFrame) -> date | None:
    """Return the date of the earliest snapshot. Stored bars before it cannot affect a load."""
    return snapshots.agg(F.min(_fetch_date())).first()[0]


def classify_snapshots(snapshots: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return one row per snapshot with the ``outcome`` of the duplicate-load check.

    A date is skipped if it already has a stored row for any code. Otherwise, its earliest snapshot
    with a valid row is marked ``loaded``.
    """
    quote_counts = snapshots.groupBy("fetched_at").agg(
        F.count("raw_code").alias("quote_rows")
    )
    stored_counts = stored_bars.groupBy("trade_date").agg(
        F.count("*").alias("stored_rows")
    )
    has_quotes = F.col("quote_rows") > 0
    first_valid_fetch = F.min(F.when(has_quotes, F.col("fetched_at")))
    is_later_fetch = F.col("fetched_at") > first_valid_fetch.over(
        Window.partitionBy("trade_date")
    )
    outcome = (
        F.when(F.col("stored_rows") > 0, "date_stored")
        .when(~has_quotes, "empty")
        .when(is_later_fetch, "later_pull")
        .otherwise("loaded")
    )
    return (
        quote_counts.withColumn("trade_date", _fetch_date())
        .join(stored_counts, "trade_date", "left")
        .fillna(0, ["stored_rows"])
        .withColumn("outcome", outcome)
    )


def skip_loaded_dates(snapshots: DataFrame, stored_bars: DataFrame) -> DataFrame | None:
    """Return the rows of snapshots that pass the duplicate-load check, or None if none pass."""
    classified = classify_snapshots(snapshots, stored_bars)
    accepted = LookupTable.of(
        classified.filter(F.col("outcome").isin("loaded", "empty"))
    )
    if not accepted.size:
        return None
    fetch_times = accepted.join_side.select(F.col("fetched_at").alias("_pull"))
    return snapshots.join(
        fetch_times, F.col("fetched_at").eqNullSafe(F.col("_pull")), "left_semi"
    )


def _fetch_date() -> Column:
    return F.col("fetched_at").cast("date")


def _validate_keys(raw: DataFrame) -> ValidationResult:
    validated = validate_rows(
        raw.withColumn("trade_date", parse_date("raw_date")),
        {"no code": F.isnull("ts_code"), "unusable date": F.isnull("trade_date")},
    )
    return ValidationResult(validated.accepted, validated.rejected.drop("trade_date"))

"""Read and write the bars table, which holds daily bars for all stocks and the benchmark index."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.conventions import BAR_COLUMNS, BAR_NUMERIC_COLUMNS
from barloom.sources.store import Commit, Store

BARS = "bars"


def read_bars(store: Store, since: date | None = None) -> DataFrame:
    """Read the stored bars, including the ``load_id`` and ``row_id`` ordering columns.

    Returns an empty DataFrame if the table has not been loaded yet.
    """
    if store.has(BARS):
        return store.read(BARS, since)
    types = {
        "ts_code": "string",
        "trade_date": "date",
        **dict.fromkeys(BAR_NUMERIC_COLUMNS, "double"),
    }
    types |= {"load_id": "int", "row_id": "bigint"}
    columns = [
        F.lit(None).cast(data_type).alias(name) for name, data_type in types.items()
    ]
    return store.spark.range(0).select(*columns)


def count_bars(store: Store, trade_date: date | None = None) -> int:
    """Count the stored bars, optionally for a single trade date."""
    bars = read_bars(store, since=trade_date)
    return (
        bars.filter(F.col("trade_date") == trade_date) if trade_date else bars
    ).count()


def reload_bars(commit: Commit, bars: DataFrame) -> DataFrame:
    """Overwrite the whole table, including the benchmark index rows."""
    return commit.replace(BARS, _to_stored_schema(commit, bars), "trade_date")


def append_bars(commit: Commit, bars: DataFrame) -> DataFrame:
    """Append bars to the table without rewriting existing files."""
    return commit.append(BARS, _to_stored_schema(commit, bars), "trade_date")


def replace_symbol(commit: Commit, bars: DataFrame, ts_code: str) -> DataFrame:
    """Delete all rows for ``ts_code`` and append ``bars`` as separate files."""
    commit.delete(BARS, F.col("ts_code") == ts_code)
    return append_bars(commit, bars)


def _to_stored_schema(commit: Commit, bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_COLUMNS, F.lit(commit.version).alias("load_id"), "row_id")

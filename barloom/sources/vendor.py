"""Read the vendor's history, snapshot and index downloads as string columns.

Columns are resolved by header name and extra columns are ignored. A missing required column fails
the read before anything is written. The ``raw_`` names used in archived downloads are also accepted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.numbers import if_else
from barloom.sources.folders import Headers, read_landed_files

# Vendor header mappings for stock history, market snapshots and index series.
HISTORY_HEADERS = {
    "ts_code": ["股票代码"],
    "raw_date": ["日期"],
    "raw_open": ["开盘"],
    "raw_close": ["收盘"],
    "raw_high": ["最高"],
    "raw_low": ["最低"],
    "raw_vol": ["成交量"],
    "raw_amount": ["成交额"],
    "raw_pct_chg": ["涨跌幅"],
    "raw_change": ["涨跌额"],
    "raw_turnover_rate": ["换手率"],
}
SNAPSHOT_HEADERS = {
    "raw_code": ["代码"],
    "raw_close": ["最新价"],
    "raw_pct_chg": ["涨跌幅"],
    "raw_change": ["涨跌额"],
    "raw_vol": ["成交量"],
    "raw_amount": ["成交额"],
    "raw_high": ["最高"],
    "raw_low": ["最低"],
    "raw_open": ["今开"],
    "raw_pre_close": ["昨收"],
    "raw_turnover_rate": ["换手率"],
}
INDEX_HEADERS = {
    "raw_date": ["date"],
    "raw_open": ["open"],
    "raw_high": ["high"],
    "raw_low": ["low"],
    "raw_close": ["close"],
    "raw_volume": ["vol", "volume"],
}


def numeric_columns(headers: Iterable[str]) -> list[str]:
    """Return the columns of a download that are expected to be numeric."""
    return [name for name in headers if name not in ("ts_code", "raw_code", "raw_date")]


def read_history(spark: SparkSession, source: str) -> DataFrame:
    """Read stock histories, taking the code from the file name if there is no code column."""
    df = _read(spark, source, HISTORY_HEADERS, optional=["ts_code"])
    file_stem = F.regexp_extract("file_path", r"([^/]*)\.[^./]*\z", 1)
    code = if_else(F.col("has_ts_code"), F.col("ts_code"), file_stem)
    return df.withColumn("ts_code", code).select(
        "row_id", *_cast_to_strings(HISTORY_HEADERS)
    )


def read_snapshots(
    spark: SparkSession, source: str, trade_date: date | None = None
) -> DataFrame:
    """Read market snapshots. Rows with the same ``fetched_at`` belong to one snapshot.

    The vendor provides no date. Files that were not given a ``fetched_at`` on ingestion require
    ``trade_date`` and are treated as one snapshot for that date. For timestamped files,
    ``trade_date`` acts as a filter. An unparseable timestamp becomes null, and the load rejects
    its row.
    """
    headers = {**SNAPSHOT_HEADERS, "fetched_at": []}
    df = _read(spark, source, headers, optional=["fetched_at"] if trade_date else [])
    fetched_at = F.col("fetched_at").try_cast("timestamp_ntz")
    if trade_date:
        fetched_at = if_else(
            F.col("has_fetched_at"), fetched_at, F.lit(trade_date).cast("timestamp_ntz")
        )
    df = df.select(
        "row_id", fetched_at.alias("fetched_at"), *_cast_to_strings(SNAPSHOT_HEADERS)
    )
    fetch_date = F.col("fetched_at").cast("date")
    return (
        df.filter(fetch_date.isNull() | (fetch_date == trade_date))
        if trade_date
        else df
    )


def read_index(spark: SparkSession, source: str) -> DataFrame:
    """Read an index series, defaulting the volume to 0 if there is no volume column."""
    df = _read(spark, source, INDEX_HEADERS, optional=["raw_volume"])
    volume = if_else(F.col("has_raw_volume"), F.col("raw_volume"), F.lit("0"))
    return df.withColumn("raw_volume", volume).select(
        "row_id", *_cast_to_strings(INDEX_HEADERS)
    )


def _cast_to_strings(headers: Headers) -> list[Column]:
    return [F.col(name).cast("string") for name in headers]


def _read(
    spark: SparkSession, source: str, headers: Headers, optional: Sequence[str]
) -> DataFrame:
    """Read ``source`` as Parquet if it ends in ``.parquet``, otherwise as a CSV file or folder."""
    suffix = ".parquet" if source.rstrip("/").endswith(".parquet") else ".csv"
    aliases = {name: [*vendor_names, name] for name, vendor_names in headers.items()}
    required = [name for name in headers if name not in optional]
    return read_landed_files(spark, source, suffix, aliases, required)

"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from barloom.conventions import BAR_NUMERIC_COLUMNS, MINUTE_FIELDS
from barloom.runtime.files import Location
from barloom.sources.store import Store
from barloom.sources.vendor import HISTORY_HEADERS, INDEX_HEADERS, SNAPSHOT_HEADERS

CATALOG_PREFIX = "table:"

_DAILY_FILES_SCHEMA = (
    "file_id bigint, folder string, landed_on date, file_name string, file_text string"
)


def _columns_ddl(names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


# ``row_id`` and ``file_id`` record arrival order. Timestamps are in the exchange's local time.
SCHEMAS = {
    "stock_daily": (
        f"row_id bigint, ts_code string, trade_date date, {_columns_ddl(BAR_NUMERIC_COLUMNS, 'double')}"
    ),
    "stock_news_sentiment": (
        "ts_code string, trade_date date, score double, received_at timestamp_ntz"
    ),
    "stock_daily_alpha": (
        "row_id bigint, ts_code string, trade_date date, strategy_name string, alpha_score double"
    ),
    "vendor_history": f"row_id bigint, {_columns_ddl(HISTORY_HEADERS, 'string')}",
    "vendor_snapshots": (
        f"row_id bigint, fetched_at timestamp_ntz, {_columns_ddl(SNAPSHOT_HEADERS, 'string')}"
    ),
    "vendor_index": f"row_id bigint, {_columns_ddl(INDEX_HEADERS, 'string')}",
    "bar_files": _DAILY_FILES_SCHEMA,
    "correction_files": _DAILY_FILES_SCHEMA,
    "minute_files": (
        "file_id bigint, landed_at timestamp_ntz, file_name string, file_text string, "
        "file_bytes binary"
    ),
    "minute_bars": (
        f"row_id bigint, ts_code string, bar_time timestamp_ntz, {_columns_ddl(MINUTE_FIELDS, 'double')}"
    ),
    "backtest_reports": (
        "run_id string, created_at timestamp_ntz, trade_date date, ret double, bench double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(
    spark: SparkSession, source: str, stored_as: str | None = None
) -> DataFrame:
    """Read a Parquet path, a catalog table (``table:name``), or a store's ``stored_as`` table."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(source.removeprefix(CATALOG_PREFIX))
    Location(spark, source).require()
    if stored_as and (store := Store(spark, source)).version:
        return store.read(stored_as)
    return spark.read.parquet(source)

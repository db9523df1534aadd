"""Helpers for building small test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from barloom.runtime.files import Location
from barloom.sources.store import Store
from barloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_number: int) -> date:
    """Return the given day of January 2024. Values above 31 roll over into later months."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def at(day_number: int, hour: int) -> datetime:
    return datetime(2023, 12, 31, hour) + timedelta(days=day_number)


def make_bar(
    code: str, day_number: int, close: float | None = 10.0, **overrides: object
) -> dict:
    return {"ts_code": code, "trade_date": day(day_number), "close": close, **overrides}


def score(
    code: str, day_number: int, value: float | None, strategy: str = "multi_factor_v1"
) -> dict:
    key = {"ts_code": code, "trade_date": day(day_number)}
    return {**key, "strategy_name": strategy, "alpha_score": value}


def make_quote(
    code: str | None, fetched_at: datetime, close: str | None = "10"
) -> dict:
    return {"raw_code": code, "fetched_at": fetched_at, "raw_close": close}


def make_arrow_table(name: str, rows: Iterable[Mapping], first_id: int = 1) -> pa.Table:
    """Build an input table in Arrow format, with sequential IDs and nulls for missing values."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    indexed_rows = enumerate(rows, start=first_id)
    return pa.Table.from_pylist(
        [{"row_id": n, "file_id": n, **row} for n, row in indexed_rows], schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_table(
    path: Path, name: str, rows: Iterable[Mapping], first_id: int = 1
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows, first_id), path)


def parquet_bytes(**columns: object) -> bytes:
    stream = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), stream)
    return stream.getvalue().to_pybytes()


def write_files(folder: Path, contents_by_name: Mapping[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents_by_name.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def reopen_store(store: Store) -> Store:
    """Reload the store from disk, as a new process would."""
    return Store(store.spark, store.path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@contextmanager
def stopped_before_publishing(commit_number: int = 1) -> Iterator[None]:
    """Simulate a crash after a commit's files are written but before its manifest is published."""
    original_publish = Location.publish_text
    publish_calls = []

    def publish_or_fail(location: Location, name: str, text: str) -> None:
        publish_calls.append(name)
        if len(publish_calls) == commit_number:
            raise OSError("simulated stop")
        original_publish(location, name, text)

    with patch.object(Location, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="simulated stop"):
            yield

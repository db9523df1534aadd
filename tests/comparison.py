"""Helpers for comparing Spark results with DuckDB results on the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def create_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats within `TOLERANCE`."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(left, right), f"\n     got {left}\nexpected {right}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = create_database(data_dir).sql(sql)
    assert df.columns == list(expected.columns)
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((margins > 0) + (margins == 0) / 2))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return left == right


def _sort_key(row: tuple) -> tuple:
    return tuple(map(_sort_value, row))


def _sort_value(value: object) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, list):
        return (2, _sort_key(tuple(value)))
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 7))
    return (2, value)

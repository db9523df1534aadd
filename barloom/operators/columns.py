"""Select, rename, cast and fill columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import finite, finite_or, single_precision
from barloom.functions.text import parse_number


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def resolve_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Resolve each missing column by renaming its first substring match, such as ``t.ts_code``."""
    for name in required:
        if name in df.columns:
            continue
        matched_column = next((column for column in df.columns if name in column), None)
        if matched_column is None:
            raise MissingColumnError(f"No column for {name} among {df.columns}")
        df = df.withColumnRenamed(matched_column, name)
    return df


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the mapped columns, in mapping order."""
    missing = [name for name in mapping if name not in df.columns]
    if missing:
        raise MissingColumnError(f"Missing columns {missing} among {df.columns}")
    return df.select(*mapping).toDF(*mapping.values())


def with_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add each column missing from ``df`` with its default value."""
    existing = set(df.columns)
    missing = {
        name: F.lit(value) for name, value in defaults.items() if name not in existing
    }
    return df.withColumns(missing) if missing else df


def fill_missing(
    df: DataFrame, columns: Iterable[str], value: float = 0.0
) -> DataFrame:
    """Replace null, NaN and infinite values with ``value``."""
    return df.withColumns({name: finite_or(name, value) for name in columns})


def null_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns({name: finite(name) for name in columns})


def parse_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as doubles; unparseable values become null."""
    return df.withColumns({name: parse_number(name) for name in columns})


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles; unparseable and missing values become 0."""
    return parse_numbers(df, columns).withColumns(
        {name: F.coalesce(name, F.lit(0.0)) for name in columns}
    )


def cast_fields(
    df: DataFrame, columns: Iterable[str], precision: str = "double"
) -> DataFrame:
    """Cast columns to ``double`` or ``single`` precision."""
    if precision == "single":
        return df.withColumns({name: single_precision(name) for name in columns})
    if precision == "double":
        return df.withColumns({name: F.col(name).cast("double") for name in columns})
    raise ValueError(f"Precision must be single or double, not {precision}")


def select_fields(
    available: Sequence[str],
    include: str | Iterable[str] = (),
    exclude: str | Iterable[str] = (),
) -> list[str]:
    """Return the available fields in ``include`` or, if it is empty, all those not in ``exclude``.

    Either list may be a comma-separated string. Names are trimmed and empty names are dropped.
    """
    included = split_names(include)
    excluded = split_names(exclude)
    if included:
        return [name for name in included if name in available]
    return [name for name in available if name not in excluded]


def split_names(names: str | Iterable[str]) -> list[str]:
    """Return the distinct, trimmed, non-empty names from a list or comma-separated string."""
    trimmed = (
        name.strip() for name in (names.split(",") if isinstance(names, str) else names)
    )
    return list(dict.fromkeys(name for name in trimmed if name))


def union_sources(sources: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )

"""Deduplicate rows by arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_arrival(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the earliest row for each key, preserving its null values.

    ``order_by`` must be unique within a key and is dropped from the result. Partial aggregation
    reduces each task's duplicates to one row per key before the shuffle, even for skewed keys.
    """
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    if not value_columns:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(
        *(F.min_by(name, sort_key).alias(name) for name in value_columns)
    )

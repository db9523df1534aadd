"""Process a partition in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.runtime.workers import Batches, Columns, map_batches, tuples

BLOCK_BYTES = 4 * 2**20


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *boundaries.tolist(), len(values)])
        )


def blocks(batches: Batches, block_bytes: int = BLOCK_BYTES) -> Batches:
    """Split batches at row boundaries into blocks of approximately ``block_bytes``."""
    for batch in batches:
        row_bytes = sum(_estimate_value_bytes(column) for column in batch.columns)
        for row_slice in runs(np.cumsum(row_bytes) // block_bytes):
            yield batch[row_slice]


def map_rows(df: DataFrame, func: Callable[..., tuple], schema: str) -> DataFrame:
    """Map each row to one row of ``schema``, passing its values to ``func`` as arguments."""

    def map_partition(batches: Batches) -> Iterator[Columns]:
        for block in blocks(batches):
            yield list(zip(*(func(*row) for row in tuples(block))))

    return map_batches(df, map_partition, schema)


def _estimate_value_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), column.nbytes // max(len(column), 1))

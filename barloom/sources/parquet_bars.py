"""Decode Parquet bar files on the executors, using each file's own schema.

The input consists of many small files with potentially inconsistent column types. Some contain
nanosecond timestamps, which Spark's built-in reader does not support.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from barloom.runtime.workers import Batches, Columns, map_batches, open_file

# An unreadable file yields one row with this sentinel line number, to be rejected downstream.
UNREADABLE_LINE = -1

_LINE_SCHEMA = (
    "line_no bigint, raw_time string, typed_time timestamp_ntz, raw_symbol string, "
    "has_raw_symbol boolean, header array<string>, field_values array<double>"
)


def decode_parquet_bars(
    files: DataFrame, date_column: str, symbol_column: str, fields: Sequence[str] | None
) -> DataFrame:
    """Decode each file into one row per record.

    The last column of ``files`` holds the file's bytes or path. The other columns are passed
    through to every output row. ``header`` lists the numeric columns that were read, whose values
    are cast to double, with non-finite values set to null. If ``fields`` is None, all columns are
    read and the date and symbol columns are matched case-insensitively.
    """
    projection = None if fields is None else {date_column, symbol_column, *fields}

    def find_column(schema: pa.Schema, name: str) -> int | None:
        normalize = str.lower if projection is None else str
        return next(
            (
                i
                for i, col in enumerate(schema.names)
                if normalize(col) == normalize(name)
            ),
            None,
        )

    def decode_file(source: bytes | str | None) -> Iterator[Columns]:
        if not _is_readable(source, projection):
            yield [UNREADABLE_LINE], [None], [None], [None], [False], [[]], [[]]
            return
        line_no = 1
        for batch in _read(source, projection):
            time_idx, symbol_idx = (
                find_column(batch.schema, name) for name in (date_column, symbol_column)
            )
            yield (
                np.arange(line_no, line_no := line_no + len(batch)),
                _column_as_text(batch, time_idx),
                _column_as_timestamps(batch, time_idx),
                _column_as_text(batch, symbol_idx),
                np.full(len(batch), symbol_idx is not None),
                *_extract_numeric_columns(batch),
            )

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            *passthrough_cols, sources = batch.columns
            for i, source in enumerate(sources):
                for decoded in decode_file(source.as_py()):
                    yield *(
                        pa.repeat(col[i], len(decoded[0])) for col in passthrough_cols
                    ), *decoded

    passthrough_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in files.dtypes[:-1]
    )
    return map_batches(files, decode_batches, f"{passthrough_schema}, {_LINE_SCHEMA}")


def _read(source: bytes | str | None, projection: set[str] | None) -> Batches:
    with (
        open_file(source) if isinstance(source, str) else pa.BufferReader(source or b"")
    ) as stream:
        file = pq.ParquetFile(stream)
        names = [name for name in file.schema_arrow.names if name in (projection or ())]
        yield from file.iter_batches(columns=names or None, use_threads=False)


def _is_readable(source: bytes | str | None, projection: set[str] | None) -> bool:
    """Validate every batch up front, so corruption late in the file cannot cause a partial load.

    Storage errors (those with an errno) do not indicate corruption and instead fail the task.
    """
    try:
        for batch in _read(source, projection):
            batch.validate(full=True)
    except (pa.ArrowException, OSError, UnicodeDecodeError) as error:
        if getattr(error, "errno", None) or isinstance(error, MemoryError):
            raise
        return False
    return True


def _column_as_text(batch: pa.RecordBatch, column_idx: int | None) -> pa.Array:
    if column_idx is not None:
        with suppress(pa.ArrowInvalid, pa.ArrowNotImplementedError):
            return batch.column(column_idx).cast(pa.string())
    return pa.nulls(len(batch), pa.string())


def _column_as_timestamps(batch: pa.RecordBatch, column_idx: int | None) -> pa.Array:
    """Cast dates and timestamps to timezone-naive timestamps, preserving local wall-clock time."""
    column = pa.nulls(len(batch)) if column_idx is None else batch.column(column_idx)
    if pa.types.is_timestamp(column.type):
        column = pc.local_timestamp(column)
    elif not pa.types.is_date(column.type):
        column = pa.nulls(len(batch))
    return column.cast(pa.timestamp("us"), safe=False)


def _extract_numeric_columns(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    """Return the names and values of the numeric columns as per-row lists."""
    type_checks = pa.types.is_integer, pa.types.is_floating, pa.types.is_decimal
    indices = [
        i
        for i, field in enumerate(batch.schema)
        if any(check(field.type) for check in type_checks)
    ]
    values = np.empty((len(batch), len(indices)))
    for output_idx, column_idx in enumerate(indices):
        values[:, output_idx] = batch.column(column_idx).cast(pa.float64(), safe=False)
    header = pa.scalar([batch.schema.names[i] for i in indices], pa.list_(pa.string()))
    flat_values = pa.array(values.ravel(), mask=~np.isfinite(values.ravel()))
    offsets = np.arange(len(batch) + 1) * len(indices)
    return pa.repeat(header, len(batch)), pa.ListArray.from_arrays(offsets, flat_values)

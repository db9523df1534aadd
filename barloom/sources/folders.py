"""Readers for folders of landed CSV or Parquet files whose schemas vary by file.

A CSV scan applies a single schema by position, so it cannot read files whose columns differ. This
module reads the files as text and maps cells to columns using each file's header. Large files are
split across tasks like any other input, so multiline values are not supported. Parquet files are
grouped by the schema in their footers, and each group is scanned separately.
As usual in Spark, files whose names start with a dot or an underscore are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import ColumnOrName, as_column
from barloom.operators.columns import MissingColumnError, union_sources
from barloom.operators.slices import with_exclusive_prefix_sum
from barloom.runtime.files import Location
from barloom.runtime.session import limit_listing_parallelism
from barloom.runtime.sizing import LookupTable
from barloom.runtime.threads import run_concurrently
from barloom.runtime.workers import Batches, Columns, map_batches, open_file

# Maps each output column to its accepted header aliases, in priority order.
Headers = Mapping[str, Sequence[str]]

# A null sentinel that never occurs in the data distinguishes quoted empty cells from missing ones.
_CSV_OPTIONS = {"escape": '"', "nullValue": "\0"}
_BLOCK_KEY = ["file_path", "_block"]


def read_landed_files(
    spark: SparkSession,
    path: str,
    suffix: str,
    headers: Headers,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read one file, or all files with the suffix under a folder, into string columns.

    Besides the columns in ``headers``, each row has ``has_<column>`` flags that distinguish absent
    columns from null values, its ``file_path``, its ``line_no`` in that file, and a ``row_id``
    for global ordering. CSV rows also include all their ``cells`` and their file's ``header``.
    Raises ``MissingColumnError`` if any file lacks a required column.
    """
    reader = build_file_reader(spark, path, suffix)
    with limit_listing_parallelism(spark):
        read = _read_parquet if is_parquet(suffix) else _read_csv
        df = read(reader, path, headers, required)
    return df.withColumn("file_path", unescape_path("file_path"))


def is_parquet(suffix: str) -> bool:
    """Return True for a Parquet suffix and False for CSV. Raise ``ValueError`` for any other."""
    if suffix.lower() not in (".csv", ".parquet"):
        raise ValueError(
            f"Cannot read {suffix} files; the formats are .csv and .parquet"
        )
    return suffix.lower() == ".parquet"


def build_file_reader(spark: SparkSession, path: str, suffix: str) -> DataFrameReader:
    """Build a reader for one file or table, or for all files with the suffix under a folder."""
    Location(spark, path).require()
    if path.rstrip("/").endswith(suffix):
        return spark.read
    return spark.read.options(pathGlobFilter=f"*{suffix}", recursiveFileLookup=True)


def unescape_path(path: ColumnOrName) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.coalesce(decoded, as_column(path))


def header_positions(header_cells: ColumnOrName, headers: Headers) -> dict[str, Column]:
    """Return each column's zero-based position in a file's header, or -1 if it is absent."""
    trimmed = F.transform(header_cells, lambda cell: F.trim(cell))
    positions = {}
    for name, aliases in headers.items():
        position = F.array_position(trimmed, aliases[-1])
        for alias in reversed(aliases[:-1]):
            alias_position = F.array_position(trimmed, alias)
            position = F.when(alias_position > 0, alias_position).otherwise(position)
        positions[f"_at_{name}"] = position.cast("int") - 1
    return positions


def extract_cells(cells: ColumnOrName, headers: Headers) -> list[Column]:
    """Extract each column's text and ``has_<column>`` flag. Needs ``header_positions`` columns."""
    values = [F.get(cells, f"_at_{name}").alias(name) for name in headers]
    return values + [
        (F.col(f"_at_{name}") >= 0).alias(f"has_{name}") for name in headers
    ]


def _read_csv(
    files: DataFrameReader, path: str, headers: Headers, required: Sequence[str]
) -> DataFrame:
    lines = files.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.regexp_replace("value", r"\r\z", "").alias("_line"),
    )
    blocks = _build_block_metadata(lines, headers)
    _validate_required_columns(blocks.rows, headers, required)

    max_columns = blocks.rows.agg(F.max(F.size("header"))).first()[0] or 1
    cell_names = [f"cell_{position}" for position in range(max_columns)]
    record = F.from_csv(
        "_line", ", ".join(f"{name} string" for name in cell_names), _CSV_OPTIONS
    )
    numbered_schema = "file_path string, _block bigint, _line string, _in_block bigint"
    return (
        map_batches(lines, _number_lines, numbered_schema)
        .join(blocks.join_side, _BLOCK_KEY)
        .withColumn("row_id", F.col("_before") + F.col("_in_block"))
        .withColumn("line_no", F.col("row_id") - F.col("_file_start"))
        .filter((F.col("line_no") > 1) & (F.trim("_line") != ""))
        .withColumn("_record", record)
        .withColumn("cells", F.array(*(f"_record.{name}" for name in cell_names)))
        .select(
            "file_path",
            "line_no",
            "row_id",
            "header",
            "cells",
            *extract_cells("cells", headers),
        )
    )


def _number_lines(batches: Batches) -> Iterator[Columns]:
    """Number each block's lines during the scan, avoiding a window's shuffle and sort."""
    last_block, last_line_no = None, 0
    for batch in batches:
        paths = batch["file_path"]
        starts = batch["_block"].to_numpy()
        is_first = np.ones(len(batch), bool)
        is_first[0] = (paths[0], starts[0]) != last_block
        is_first[1:] = np.asarray(pc.not_equal(paths[1:], paths[:-1])) | (
            starts[1:] != starts[:-1]
        )
        indices = np.arange(len(batch))
        line_nos = (
            indices
            + 1
            - np.maximum.accumulate(np.where(is_first, indices, -last_line_no))
        )
        last_block = (paths[-1], starts[-1])
        last_line_no = line_nos[-1]
        yield *batch.columns, line_nos


def _build_block_metadata(lines: DataFrame, headers: Headers) -> LookupTable:
    """Build a lookup of each input block's line offset, file header and column positions."""
    indexed_lines = lines.withColumn("_order", F.monotonically_increasing_id())
    blocks = indexed_lines.groupBy(*_BLOCK_KEY).agg(
        F.count("*").alias("_lines"), F.min_by("_line", "_order").alias("_first_line")
    )
    file_window = Window.partitionBy("file_path").orderBy("_block")
    header_cells = F.split(F.translate("_header", '"', ""), ",")
    header_columns = {"header": header_cells, **header_positions(header_cells, headers)}
    return LookupTable.of(
        with_exclusive_prefix_sum(blocks, _BLOCK_KEY, F.col("_lines"), "_before")
        .select(
            *_BLOCK_KEY,
            "_before",
            F.first("_before").over(file_window).alias("_file_start"),
            F.first("_first_line").over(file_window).alias("_header"),
        )
        .withColumns(header_columns)
        .drop("_header")
    )


def _validate_required_columns(
    blocks: DataFrame, headers: Headers, required: Sequence[str]
) -> None:
    if not required:
        return
    missing_column = F.coalesce(
        *(F.when(F.col(f"_at_{name}") < 0, name) for name in required)
    )
    violation = (
        blocks.select("file_path", missing_column.alias("lacking")).dropna().first()
    )
    if violation:
        raise _missing_column_error(violation.file_path, violation.lacking, headers)


def _read_parquet(
    files: DataFrameReader, path: str, headers: Headers, required: Sequence[str]
) -> DataFrame:
    """Read Parquet files, deriving ``row_id`` from path and row index unless all files have it."""
    listing = files.load(path, "binaryFile")
    spark = listing.sparkSession
    paths = listing.inputFiles()
    file_groups = _group_files_by_schema(listing) if len(paths) > 1 else []
    if len(file_groups) > 1:
        reads = [
            partial(spark.read.parquet, *map(_escape_glob, group))
            for group in file_groups
        ]
        scans = dict(
            zip((group[0] for group in file_groups), run_concurrently(spark, reads))
        )
    else:
        fallback_schema = ", ".join(
            f"`{aliases[-1]}` string" for aliases in headers.values()
        )
        scans = {
            path: (files if paths else files.schema(fallback_schema)).parquet(path)
        }
    df = union_sources(
        _select_by_headers(scans[name], name, headers, required) for name in scans
    )
    if all("row_id" in scan.columns for scan in scans.values()):
        return df
    counts = df.groupBy("file_path").count()
    offsets = LookupTable.of(
        with_exclusive_prefix_sum(counts, ["file_path"], F.col("count"), "_before")
    )
    with_offsets = df.join(offsets.join_side.drop("count"), "file_path")
    return with_offsets.withColumn("row_id", F.col("_before") + F.col("line_no")).drop(
        "_before"
    )


def _group_files_by_schema(listing: DataFrame) -> list[list[str]]:
    """Group file paths by schema, reading the Parquet footers on the executors.

    Only the grouped paths are collected, which the driver needs to plan any scan anyway.
    """

    def read_schemas(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["path"], list(
                map(_read_schema_signature, batch["path"].to_pylist())
            )

    schemas = map_batches(
        listing.select("path"), read_schemas, "path string, layout string"
    )
    return [
        row[1]
        for row in schemas.groupBy("layout").agg(F.collect_list("path")).collect()
    ]


def _read_schema_signature(path: str) -> str:
    with open_file(path) as file:
        try:
            return str(
                sorted(f"{field.name}: {field.type}" for field in pq.read_schema(file))
            )
        except pa.ArrowInvalid as error:
            raise ValueError(f"{path} is not a Parquet file") from error


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def _select_by_headers(
    df: DataFrame, path: str, headers: Headers, required: Sequence[str]
) -> DataFrame:
    """Select the requested columns from files that share a schema."""
    columns = set(df.columns)
    resolved = {
        name: next(filter(columns.__contains__, headers[name]), None)
        for name in headers
    }
    for name in required:
        if not resolved[name]:
            raise _missing_column_error(path, name, headers)
    values = {
        name: F.col(f"`{src}`") if src else F.lit(None)
        for name, src in resolved.items()
    }
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        (F.col("_metadata.row_index") + 1).alias("line_no"),
        *columns & {"row_id"},
        *(value.cast("string").alias(name) for name, value in values.items()),
        *(F.lit(bool(src)).alias(f"has_{name}") for name, src in resolved.items()),
    )


def _missing_column_error(path: str, name: str, headers: Headers) -> MissingColumnError:
    return MissingColumnError(f"{path} has no column {' or '.join(headers[name])}")

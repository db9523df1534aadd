"""Readers for landed bar files, usually one per symbol, with varying headers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.conventions import DAILY, ENRICHED_FIELDS, Frequency
from barloom.functions.numbers import if_else
from barloom.functions.text import normalize_symbol, parse_number, symbol_from_file
from barloom.functions.times import parse_with_formats, parse_time, whole_seconds
from barloom.operators.columns import parse_numbers
from barloom.operators.screening import ValidationResult, validate_rows
from barloom.runtime.session import limit_listing_parallelism
from barloom.sources.folders import (
    Headers,
    header_positions,
    is_parquet,
    build_file_reader,
    extract_cells,
    read_landed_files,
    unescape_path,
)
from barloom.sources.parquet_bars import UNREADABLE_LINE, decode_parquet_bars

# Sort keys that define the arrival order of lines.
LINE_ORDER = ("file_id", "line_no")
# Archive folders: recent trading sessions for many symbols, and full corrected histories.
DAILY_FOLDER = "daily"
HISTORY_FOLDER = "history"
# Array columns added when ``fields=None``: the file's original header, with the date and symbol
# columns blanked, and the numeric value of each cell.
FIELD_NAMES = "field_names"
FIELD_VALUES = "field_values"

_CHUNK_LINES = 1000
_ARCHIVE_COLUMNS = ("folder", "landed_on", "landed_at")


@dataclass(frozen=True)
class BarFileFormat:
    """Options that specify which files and columns to read.

    Listed ``fields`` are matched by exact name and stored in lower case; other columns are ignored.
    With ``fields=None``, every column is read, and date and symbol headers are case-insensitive.
    Dates must be in ISO format, unless ``date_spellings`` lists formats such as ``yyyy/MM/dd``.
    """

    suffix: str = ".csv"
    date_column: str = "date"
    symbol_column: str = "symbol"
    fields: Sequence[str] | None = ENRICHED_FIELDS
    frequency: Frequency = DAILY
    date_spellings: Sequence[str] = ()

    def headers(self) -> Headers:
        keys = {"raw_time": [self.date_column], "raw_symbol": [self.symbol_column]}
        if self.fields is None:
            return {name: [alias.lower()] for name, (alias,) in keys.items()}
        return keys | {name.lower(): [name] for name in self.fields}


def read_bar_files(
    spark: SparkSession,
    path: str,
    file_format: BarFileFormat = BarFileFormat(),
    use_symbol_column: bool = False,
) -> DataFrame:
    """Read one file, or all files with the suffix under a folder, into typed rows.

    Each file is parsed with its own header or schema. The symbol comes from the parent ``symbol=``
    partition folder, or else the file name. With ``use_symbol_column``, a file's symbol column
    takes precedence when present. ``file_id`` is the file path.
    """
    if is_parquet(file_format.suffix):
        with limit_listing_parallelism(spark):
            files = build_file_reader(spark, path, file_format.suffix).load(
                path, "binaryFile"
            )
        lines = _parse_parquet_lines(
            files.select(F.col("path").alias("file_id"), "path"), file_format
        )
    else:
        lines = read_landed_files(
            spark, path, file_format.suffix, file_format.headers()
        )
        if file_format.fields is None:
            lines = _resolve_keys_ignore_case(lines, file_format)
        lines = _parse_numeric_fields(
            lines.withColumnRenamed("file_path", "file_id"), file_format
        )
    partition_value = F.regexp_substr(
        "file_id", F.lit(r"(?<=/symbol=)[^/]+(?=/[^/]+\z)")
    )
    file_name_symbol = symbol_from_file(
        F.substring_index("file_id", "/", -1), file_format.suffix
    )
    symbol = F.coalesce(
        normalize_symbol(unescape_path(partition_value)), file_name_symbol
    )
    return _with_key_columns(
        lines.withColumn("_file_symbol", symbol), file_format, F.lit(use_symbol_column)
    )


def parse_bar_archive(
    files: DataFrame,
    file_format: BarFileFormat = BarFileFormat(),
    folder: str | None = None,
    use_symbol_column: bool = False,
) -> DataFrame:
    """Parse an archive table with one file per row into typed rows, optionally for one folder.

    Each file is unquoted CSV in ``file_text`` or Parquet in ``file_bytes``. If the archive has a
    ``folder`` column, only files in the daily folder may supply a symbol column; otherwise
    ``use_symbol_column`` enables this for all files. Also supports streaming DataFrames.
    """
    if folder:
        files = files.filter(F.col("folder") == folder)
    has_folders = "folder" in files.columns
    prefer_column = (
        F.col("folder") == DAILY_FOLDER if has_folders else F.lit(use_symbol_column)
    )
    files = files.filter(F.col("file_name").endswith(file_format.suffix)).select(
        "file_id",
        *(name for name in _ARCHIVE_COLUMNS if name in files.columns),
        symbol_from_file("file_name", file_format.suffix).alias("_file_symbol"),
        "file_bytes" if is_parquet(file_format.suffix) else "file_text",
    )
    parse = _parse_parquet_lines if is_parquet(file_format.suffix) else _split_csv_lines
    return _with_key_columns(parse(files, file_format), file_format, prefer_column)


def field_value(names: Column, name: Column | str) -> Column:
    """Return the value of the first field whose header equals ``name``, or null if none does."""
    return F.get(FIELD_VALUES, F.array_position(names, name).cast("int") - 1)


def validate_lines(lines: DataFrame, frequency: Frequency = DAILY) -> ValidationResult:
    """Set aside unreadable files, and the typed lines that lack a symbol or a usable date."""
    rejection_rules = {
        "unreadable file": F.col("line_no") == UNREADABLE_LINE,
        "no symbol": F.col("symbol") == "",
        "unusable date": F.isnull(frequency.time_column),
    }
    result = validate_rows(lines, rejection_rules)
    return ValidationResult(result.accepted.drop("raw_time"), result.rejected)


def _split_csv_lines(files: DataFrame, file_format: BarFileFormat) -> DataFrame:
    """Parse CSV text into rows, resolving each header once.

    Lines are repartitioned in chunks so that a very large file does not cause skew.
    """
    chunk_starts = F.sequence(F.lit(1), F.array_size("_lines"), F.lit(_CHUNK_LINES))
    chunks = (
        files.withColumn("_lines", F.split("file_text", r"\r?\n"))
        .withColumn("header", F.split(F.get("_lines", 0), ","))
        .withColumns(_get_header_positions(file_format))
        .withColumn("_start", F.explode_outer(chunk_starts))
        .withColumn("_lines", F.slice("_lines", F.col("_start"), _CHUNK_LINES))
        .repartition("file_id", "_start")
    )
    lines = (
        chunks.select("*", F.posexplode_outer("_lines").alias("_position", "_line"))
        .withColumn("line_no", F.col("_start") + F.col("_position"))
        .filter((F.col("line_no") > 1) & (F.trim("_line") != ""))
        .withColumn("cells", F.split("_line", ","))
        .select("*", *extract_cells("cells", file_format.headers()))
    )
    return _parse_numeric_fields(lines, file_format)


def _get_header_positions(file_format: BarFileFormat) -> dict[str, Column]:
    header = (
        F.transform("header", F.lower)
        if file_format.fields is None
        else F.col("header")
    )
    return header_positions(header, file_format.headers())


def _resolve_keys_ignore_case(
    lines: DataFrame, file_format: BarFileFormat
) -> DataFrame:
    """Re-extract the date and symbol columns using case-insensitive header matching."""
    raw_lines = lines.select("file_path", "line_no", "header", "cells")
    with_positions = raw_lines.withColumns(_get_header_positions(file_format))
    return with_positions.select("*", *extract_cells("cells", file_format.headers()))


def _parse_numeric_fields(lines: DataFrame, file_format: BarFileFormat) -> DataFrame:
    """Parse CSV field values as numbers."""
    if file_format.fields is None:
        return lines.withColumn(FIELD_VALUES, F.transform("cells", parse_number))
    return parse_numbers(lines, [name.lower() for name in file_format.fields])


def _parse_parquet_lines(files: DataFrame, file_format: BarFileFormat) -> DataFrame:
    keys = (file_format.date_column, file_format.symbol_column)
    fields = file_format.fields
    lines = decode_parquet_bars(files, *keys, fields)
    return lines.withColumns(
        {n.lower(): field_value(F.col("header"), n) for n in fields or ()}
    )


def _with_key_columns(
    lines: DataFrame, file_format: BarFileFormat, use_symbol_column: Column
) -> DataFrame:
    """Resolve each line's symbol and time, and select them with its lineage and numeric columns."""
    frequency = file_format.frequency
    input_columns = set(lines.columns)
    row_symbol = F.coalesce(normalize_symbol("raw_symbol"), F.lit(""))
    symbol = if_else(
        use_symbol_column & F.col("has_raw_symbol"), row_symbol, F.col("_file_symbol")
    )
    if file_format.date_spellings:
        time = parse_with_formats("raw_time", file_format.date_spellings).cast(
            frequency.time_type
        )
    else:
        time = parse_time("raw_time", frequency)
    if "typed_time" in input_columns:
        time = F.coalesce(whole_seconds("typed_time").cast(frequency.time_type), time)

    def blank_key_header(cell: Column) -> Column:
        is_key = F.lower(F.trim(cell)).isin(
            [name for (name,) in file_format.headers().values()]
        )
        return if_else(is_key, F.lit(""), F.trim(cell))

    if file_format.fields is None:
        field_columns = [
            F.transform("header", blank_key_header).alias(FIELD_NAMES),
            FIELD_VALUES,
        ]
    else:
        field_columns = [name.lower() for name in file_format.fields]
    return lines.select(
        *LINE_ORDER,
        *(name for name in _ARCHIVE_COLUMNS if name in input_columns),
        symbol.alias("symbol"),
        "raw_time",
        time.alias(frequency.time_column),
        *field_columns,
    )

"""Atomic, versioned commits for Spark output.

Overwriting Parquet in place loses data if a job fails midway, and cannot update multiple tables
atomically. Instead, every write goes to a new folder, and a job commits by adding a small,
versioned manifest that lists the current folders::

    <store>/_versions/00000002.json
    <store>/bars/written_in=00000001-3fa2c1d07b55/trade_year=2024/part-*.parquet
    <store>/bars/written_in=00000002-9be07741c2a8/trade_year=2025/part-*.parquet

Readers scan only the paths in the latest manifest, so they never see a failed job's partial output.
Files are never overwritten or deleted. A store supports one writer at a time; a commit fails if its
version already exists.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.runtime.files import Location
from barloom.runtime.session import limit_listing_parallelism
from barloom.runtime.sizing import LookupTable

_PART_COLUMN = "written_in"
_YEAR_COLUMN = "trade_year"
_FILE_COLUMN = "_file"


@dataclass(frozen=True)
class _ManifestEntry:
    """A manifest entry listing the folders or individual files that make up a table."""

    parts: list[str]
    columns: dict[str, str] = field(default_factory=dict)
    time_column: str | None = None


class Store:
    """A snapshot of a folder's tables and metadata, as of opening or this instance's last commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Location(spark, path)
        self._manifests = self._root / "_versions"
        self.version = self._latest_version()
        manifest = (
            json.loads(self._manifest(self.version).read_text()) if self.version else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._tables = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    @property
    def path(self) -> str:
        return self._root.path

    def has(self, name: str) -> bool:
        return name in self._tables

    def folder(self, name: str) -> str:
        """Return the most recently written folder for ``name``."""
        return _part_folder(self.path, name, self._table(name).parts[-1])

    def read(self, name: str, since: date | None = None) -> DataFrame:
        """Read a table, skipping partitions and rows before ``since`` if it is given."""
        table = self._table(name)
        df = _scan_table(self, name, table)
        if since:
            df = df.filter(
                (F.col(_YEAR_COLUMN) >= since.year)
                & (F.col(table.time_column) >= since)
            )
        return df.drop(_PART_COLUMN, _YEAR_COLUMN)

    def written_since(self, name: str, version: int) -> DataFrame:
        """Return the current rows that were written or rewritten after ``version``."""
        df = _scan_table(self, name, self._table(name))
        return df.filter(F.col(_PART_COLUMN) >= _format_version(version + 1)).drop(
            _PART_COLUMN, _YEAR_COLUMN
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by old versions or failed runs, safe to delete when no job runs."""
        tables = self._tables.items()
        referenced = {
            (name, _folder_of(part)) for name, table in tables for part in table.parts
        }
        return [
            f"{self.path}/{name}/{folder}"
            for name in self._root.names()
            for folder in (self._root / name).names()
            if folder.startswith(f"{_PART_COLUMN}=")
            and (name, folder.partition("=")[2]) not in referenced
        ]

    @contextmanager
    def noting(self, name: str, value: object) -> Iterator[None]:
        """Attach JSON metadata, such as progress, to the commit made inside the block.

        The metadata is rolled back if the block fails before committing.
        """
        previous_version = self.version
        previous_notes = self.notes
        self.notes = {**previous_notes, name: value}
        try:
            yield
        except BaseException:
            if self.version == previous_version:
                self.notes = previous_notes
            raise

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Commit the block's writes atomically on exit. Nothing is committed if it raises."""
        commit = Commit(self, self.version + 1, dict(self._tables))
        yield commit
        tables = {name: asdict(table) for name, table in commit.tables.items()}
        manifest = json.dumps({"notes": self.notes, "tables": tables})
        self._manifests.publish_text(
            f"{_format_version(commit.version)}.json", manifest
        )
        self.version, self._tables = commit.version, commit.tables

    def _manifest(self, version: int) -> Location:
        return self._manifests / f"{_format_version(version)}.json"

    def _latest_version(self) -> int:
        """Binary-search the contiguous versions for the latest, avoiding a directory listing."""

        def is_missing(version: int) -> bool:
            return not self._manifest(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _table(self, name: str) -> _ManifestEntry:
        if name not in self._tables:
            raise FileNotFoundError(
                f"Nothing named {name} has been published in {self.path}"
            )
        return self._tables[name]


@dataclass(frozen=True)
class Commit:
    """The staged writes for one version. Each runs eagerly and returns its rows read from storage.

    A ``time_column`` partitions the table by year and sorts its files by time to enable pruning.
    """

    store: Store
    version: int
    tables: dict[str, _ManifestEntry]

    def replace(
        self, name: str, df: DataFrame, time_column: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._add_part(
            name, df, _ManifestEntry([], dict(df.dtypes), time_column)
        )

    def append(
        self, name: str, df: DataFrame, time_column: str | None = None
    ) -> DataFrame:
        """Append ``df`` to the table, using the table's column order."""
        if name not in self.tables:
            return self.replace(name, df, time_column)
        return self._add_part(name, df, self.tables[name])

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        time_column: str | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all rows with matching keys and rewriting only affected files."""
        if name not in self.tables:
            return self.replace(name, df, time_column)
        previous_table = self.tables[name]
        written_df = self.append(name, df)
        keys = LookupTable.of(written_df.select(*key_columns).distinct())
        if not keys.size:
            return written_df

        def join_on_keys(target: DataFrame, how: str) -> DataFrame:
            source = keys.join_side
            return target.join(
                source,
                [target[col].eqNullSafe(source[col]) for col in key_columns],
                how,
            )

        existing_df = _scan_table(self.store, name, previous_table).withColumn(
            _FILE_COLUMN, _file_name()
        )
        if previous_table.time_column in key_columns:
            min_year = keys.rows.agg(F.min(F.year(previous_table.time_column))).first()[
                0
            ]
            existing_df = existing_df.filter(F.col(_YEAR_COLUMN) >= min_year)
        self._rewrite(
            name,
            join_on_keys(existing_df, "left_semi"),
            lambda target: join_on_keys(target, "left_anti"),
        )
        return written_df

    def delete(self, name: str, condition: Column) -> None:
        """Delete rows matching ``condition``, rewriting only affected files."""
        if name in self.tables:
            existing_df = _scan_table(self.store, name, self.tables[name]).withColumn(
                _FILE_COLUMN, _file_name()
            )
            keep_condition = ~condition.eqNullSafe(True)
            self._rewrite(
                name,
                existing_df.filter(condition),
                lambda df: df.filter(keep_condition),
            )

    def new_folder(self, name: str) -> str:
        """Allocate a path for non-table output, such as text or a model, replacing the old one."""
        part = self._next_part()
        self.tables[name] = _ManifestEntry([part])
        return _part_folder(self.store.path, name, part)

    def forget(self, name: str) -> None:
        """Drop a table from this version's manifest, if it exists."""
        self.tables.pop(name, None)

    def _rewrite(
        self,
        name: str,
        deleted_df: DataFrame,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite files with rows in ``deleted_df``, keeping only the rows ``filter_fn`` returns.

        File names are collected to the driver, as Spark itself does when planning a scan.
        """
        table = self.tables[name]
        affected_files = {
            file for (file,) in deleted_df.select(_FILE_COLUMN).distinct().collect()
        }
        if not affected_files:
            return
        affected_folders = set(map(_folder_of, affected_files))
        pruned_table = replace(
            table, parts=[p for p in table.parts if _folder_of(p) in affected_folders]
        )
        input_files = _scan_table(self.store, name, pruned_table).inputFiles()
        unchanged_files = {
            path.rpartition(f"/{_PART_COLUMN}=")[2] for path in input_files
        } - affected_files
        unchanged_parts = [
            part for part in table.parts if _folder_of(part) not in affected_folders
        ]
        retained_df = filter_fn(
            _scan_table(self.store, name, replace(table, parts=sorted(affected_files)))
        )
        self._add_part(
            name,
            retained_df.drop(_PART_COLUMN, _YEAR_COLUMN),
            replace(table, parts=unchanged_parts + sorted(unchanged_files)),
        )

    def _add_part(self, name: str, df: DataFrame, table: _ManifestEntry) -> DataFrame:
        if dict(df.dtypes) != table.columns:
            raise ValueError(
                f"Table {name} has the columns {table.columns}, not {df.dtypes}"
            )
        part = self._next_part()
        aligned_df = df.select(*table.columns)
        if table.time_column:
            with_year_df = aligned_df.withColumn(
                _YEAR_COLUMN, F.year(table.time_column)
            )
            writer = with_year_df.sortWithinPartitions(
                _YEAR_COLUMN, table.time_column
            ).write.partitionBy(_YEAR_COLUMN)
        else:
            writer = aligned_df.write
        writer.parquet(_part_folder(self.store.path, name, part))
        written_df = _scan_table(
            self.store, name, _ManifestEntry([part], table.columns)
        )
        is_needed = written_df.inputFiles() or not table.parts
        self.tables[name] = (
            replace(table, parts=[*table.parts, part]) if is_needed else table
        )
        return written_df.drop(_PART_COLUMN, _YEAR_COLUMN)

    def _next_part(self) -> str:
        """Generate a part name that sorts by version and does not collide with failed runs."""
        return f"{_format_version(self.version)}-{uuid4().hex[:12]}"


def _format_version(version: int) -> str:
    return f"{version:08d}"


def _part_folder(root: str, name: str, part: str) -> str:
    return f"{root}/{name}/{_PART_COLUMN}={part}"


def _folder_of(part: str) -> str:
    return part.partition("/")[0]


def _file_name() -> Column:
    """Return each row's source file path in the relative form used by the manifest."""
    return F.substring_index("_metadata.file_path", f"/{_PART_COLUMN}=", -1)


def _scan_table(store: Store, name: str, table: _ManifestEntry) -> DataFrame:
    """Read a table, including its two partition columns."""
    if not table.columns:
        raise ValueError(
            f"{name} is not a table; its files are in {store.folder(name)}"
        )
    columns = {**table.columns, _PART_COLUMN: "string", _YEAR_COLUMN: "int"}
    schema = ", ".join(
        f"`{column}` {data_type}" for column, data_type in columns.items()
    )
    reader = store.spark.read.schema(schema).option("basePath", f"{store.path}/{name}")
    with limit_listing_parallelism(store.spark):
        return reader.parquet(
            *(_part_folder(store.path, name, part) for part in table.parts)
        )

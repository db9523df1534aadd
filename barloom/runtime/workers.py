"""Helpers for Arrow batch processing and file I/O on executors."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.runtime.files import TemporaryFolder
from barloom.runtime.garbage import freeze_imports
from barloom.runtime.scratch import shared_folder

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence]

_PACKAGE_DIR = Path(__file__).parents[1]
_BUFFER_BYTES, _COPY_BYTES = 2**16, 2**24
_SHIPPED_APP_IDS: set[str] = set()
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without installing it."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        # A package imported from an archive was already distributed with --py-files.
        if sc.applicationId in _SHIPPED_APP_IDS or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        target = (
            TemporaryFolder(spark, shared_folder(spark), "barloom-code") / "barloom.zip"
        )
        target.write_bytes(buffer.getvalue())
        sc.addPyFile(target.path)
        _SHIPPED_APP_IDS.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        freeze_imports()
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                arrays = [
                    pa.array(c, f.type)
                    for c, f in zip(columns, arrow_schema, strict=True)
                ]
                yield from pa.table(arrays, schema=arrow_schema).to_batches()

    return df.mapInArrow(map_partition, spark_schema)


def rebatch(batches: Batches, batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows; the last may be smaller."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= batch_size:
            yield buffer.slice(0, batch_size)
            buffer = buffer.slice(batch_size)
    if buffer:
        yield buffer


def tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over a batch's rows as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading. Usable on executors."""
    file_system, fs_path = _resolve_path(path)
    return file_system.open_input_file(fs_path)


def list_files(folder: str) -> list[tuple[str, int]]:
    """List the name and size of each file in a folder. Usable on executors."""
    file_system, fs_path = _resolve_path(folder)
    listing = file_system.get_file_info(FileSelector(fs_path, allow_not_found=True))
    return [(entry.base_name, entry.size) for entry in listing if entry.is_file]


def move_if_absent(source: str, target: str) -> bool:
    """Move a file unless the target already exists, e.g. from an earlier task attempt.

    Returns whether the file was moved. Usable on executors.
    """
    file_system, fs_path = _resolve_path(target)
    is_absent = file_system.get_file_info(fs_path).type == FileType.NotFound
    if is_absent:
        file_system.move(_resolve_path(source)[1], fs_path)
    return is_absent


class StagedFile:
    """A file written under a hidden temporary name, so a failed task leaves no visible output."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._begin()

    def publish(self, name: str) -> None:
        """Rename the staged file to ``name``, or discard it if that file already exists."""
        self.stream.close()
        if not move_if_absent(self._path, f"{self._folder}/{name}"):
            self.discard()

    def discard(self) -> None:
        self.stream.close()
        self._file_system.delete_file(self._name)

    def truncate(self, size: int) -> None:
        """Truncate to ``size`` bytes by copying, since few file systems can truncate in place."""
        self.stream.close()
        old_path = self._name
        self._begin()
        with self._file_system.open_input_file(old_path) as old_file:
            for offset in range(0, size, _COPY_BYTES):
                self.stream.write(old_file.read(min(_COPY_BYTES, size - offset)))
        self._file_system.delete_file(old_path)

    def _begin(self) -> None:
        self._path = f"{self._folder}/.draft-{uuid4().hex}"
        self._file_system, self._name = _resolve_path(self._path)
        self._file_system.create_dir(self._name.rpartition("/")[0])
        self.stream = self._file_system.open_output_stream(
            self._name, None, _BUFFER_BYTES
        )


@contextmanager
def draft_in(folder: str) -> Iterator[StagedFile]:
    """Yield a new staged file and discard it on exit unless it was published."""
    staged_file = StagedFile(folder)
    try:
        yield staged_file
    finally:
        if not staged_file.stream.closed:
            staged_file.discard()


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", path, re.DOTALL):
        return LocalFileSystem(), local_match[1]
    root, subpath = re.fullmatch(r"(\w+:(?://[^/]*)?)(.*)", path, re.DOTALL).groups()
    file_system, base_path = _get_file_system(root)
    return file_system, base_path.rstrip("/") + subpath


@cache
def _get_file_system(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", root) + "/")

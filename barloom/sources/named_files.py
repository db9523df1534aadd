"""Read and write text files with custom names, one file per name regardless of size.

Rows are range partitioned, sorted and formatted, so many tasks can write a large file in parallel.
Each task writes part files, and a final stage on the executors renames or concatenates them.
"""

from __future__ import annotations

import io
import logging
import shutil
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.runtime import workers
from barloom.runtime.files import Location, TemporaryFolder
from barloom.runtime.sizing import shuffle_partitions
from barloom.runtime.workers import (
    Batches,
    Columns,
    draft_in,
    map_batches,
    open_file,
    tuples,
)

log = logging.getLogger(__name__)

REPLACED_SUFFIX = ".replaced"

_RANGE_BYTES = 16 * 2**20


@contextmanager
def replacing_folders(
    spark: SparkSession, target: str, names: Sequence[str]
) -> Iterator[str]:
    """Yield a staging folder whose named subfolders replace the target's on successful exit.

    The rest of the target is untouched. Replaced folders are backed up in ``<target>.replaced``
    rather than deleted. Staging also happens there, so an interrupted run leaves no temporary
    files in the target.
    """
    root = Location(spark, target)
    backup_root = Location(spark, root.full_path + REPLACED_SUFFIX)
    staging = TemporaryFolder(spark, backup_root.path, "staging")
    backup = backup_root / f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid4().hex[:8]}"
    try:
        yield staging.path
        root.make_folder()
        for name in names:
            if (root / name).exists():
                backup.make_folder()
                (root / name).move_to(backup / name)
                log.info("The earlier %s folder is kept in %s", name, backup.path)
            (staging / name).move_to(root / name)
    finally:
        staging.remove()


def write_files(
    df: DataFrame, folder: str, sort_by: Sequence[str], line: Column, header: str
) -> tuple[int, int]:
    """Write each row's ``line`` to its ``file_name`` in a new folder.

    Returns the file count and the line count, excluding headers.
    """
    spark = df.sparkSession
    parts_folder = TemporaryFolder(spark, folder, "_pieces")
    parts_path = parts_folder.full_path
    target = Location(spark, folder).full_path
    header_bytes = f"{header}\n".encode()

    def write_parts(batches: Batches) -> Iterator[Columns]:
        parts = []
        for name, runs in groupby(_iter_runs_by_file_name(batches), itemgetter(0)):
            with draft_in(parts_path) as staged_file:
                staged_file.stream.write(header_bytes)
                count = sum(
                    _append_lines(staged_file.stream, lines) for _, lines in runs
                )
                staged_file.publish(part_id := uuid4().hex)
            parts.append(
                (
                    name,
                    TaskContext.get().partitionId(),
                    f"{parts_path}/{part_id}",
                    count,
                )
            )
        yield list(zip(*parts))

    def merge_parts(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for name, paths, _ in tuples(batch):
                _merge_part_files(paths, target, name, header_bytes)
            yield [batch["lines"]]

    sorted_df = df.repartitionByRange("file_name", *sort_by).sortWithinPartitions(
        "file_name", *sort_by
    )
    lines = sorted_df.select("file_name", line.alias("line"))
    sorted_parts = F.sort_array(F.collect_list(F.struct("position", "piece")))["piece"]
    files = (
        map_batches(
            lines, write_parts, "name string, position int, piece string, lines bigint"
        )
        .groupBy("name")
        .agg(sorted_parts.alias("pieces"), F.sum("lines").alias("lines"))
        .repartition(shuffle_partitions(spark), "name")
    )
    merged_files = map_batches(files, merge_parts, "lines bigint")
    file_count, line_count = merged_files.agg(F.count("*"), F.sum("lines")).first()
    parts_folder.remove()
    return file_count, line_count or 0


def read_lines(spark: SparkSession, root: str, folders: Sequence[str]) -> DataFrame:
    """Read the files in the given subfolders by byte range as ``file_path, is_first, line`` rows.

    Paths are relative to ``root``, and an empty file yields one null line. Unlike Spark's readers,
    this includes file names with a leading dot or underscore, since a symbol may start with either.
    """
    base_path = Location(spark, root).full_path

    def list_ranges(batches: Batches) -> Iterator[Columns]:
        for folder in (
            folders[index] for batch in batches for (index,) in tuples(batch)
        ):
            ranges = (
                (f"{folder}/{name}", start)
                for name, size in workers.list_files(f"{base_path}/{folder}")
                if not name.endswith(".crc")
                for start in range(0, max(size, 1), _RANGE_BYTES)
            )
            yield list(zip(*ranges))

    def read_ranges(batches: Batches) -> Iterator[Columns]:
        for path, start in (row for batch in batches for row in tuples(batch)):
            lines = _read_lines_in_range(
                f"{base_path}/{path}", start, start + _RANGE_BYTES
            )
            yield pa.repeat(path, len(lines)), np.arange(len(lines)) + start == 0, lines

    folder_indices = spark.range(len(folders), numPartitions=len(folders))
    ranges = map_batches(folder_indices, list_ranges, "file_path string, start bigint")
    partitioned = ranges.repartition(shuffle_partitions(spark), "file_path", "start")
    return map_batches(
        partitioned, read_ranges, "file_path string, is_first boolean, line string"
    )


def _iter_runs_by_file_name(batches: Batches) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        for name, (start, stop) in zip(
            runs.values, pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield name.as_py(), batch["line"][start:stop]


def _append_lines(stream: pa.NativeFile, lines: pa.Array) -> int:
    (text,) = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")
    stream.write(text.as_buffer())
    stream.write(b"\n")
    return len(lines)


def _merge_part_files(
    paths: Sequence[str], folder: str, name: str, header_bytes: bytes
) -> None:
    if len(paths) == 1:
        workers.move_if_absent(paths[0], f"{folder}/{name}")
        return
    # Stage alongside the part files so that a failed task leaves nothing in the output folder.
    parts_path = paths[0].rpartition("/")[0]
    with draft_in(parts_path) as staged_file:
        staged_file.stream.write(header_bytes)
        for path in paths:
            with open_file(path) as part_file:
                part_file.seek(len(header_bytes))
                shutil.copyfileobj(part_file, staged_file.stream, _RANGE_BYTES)
        staged_file.publish(merged_name := uuid4().hex)
    workers.move_if_absent(f"{parts_path}/{merged_name}", f"{folder}/{name}")


def _read_lines_in_range(path: str, start: int, stop: int) -> list[str | None]:
    with io.BufferedReader(open_file(path)) as file:
        if start:
            file.seek(start - 1)
            file.readline()
        content = file.read(max(stop - file.tell(), 0))
        if not content:
            return [] if start else [None]
        if not content.endswith(b"\n"):
            content += file.readline()
    return content.decode().removesuffix("\n").split("\n")

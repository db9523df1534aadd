"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barloom.runtime.files import TemporaryFolder
from barloom.runtime.session import default_setting

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SCOPED_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_folder = TemporaryFolder(spark, f"file:{tempfile.gettempdir()}", "barloom")
    sc.setCheckpointDir(temp_folder.path)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage, deleted when the scope or application exits."""
    folder = TemporaryFolder(spark, shared_folder(spark), f"barloom-{purpose}")
    _SCOPED_FOLDERS.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in streaming jobs."""
    folders: list[TemporaryFolder] = []
    token = _SCOPED_FOLDERS.set(folders)
    try:
        yield
    finally:
        _SCOPED_FOLDERS.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a scratch table and read it back to truncate its lineage."""
    return _write_table(df, scratch_folder(df.sparkSession, "table"))


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch tables."""
    path = scratch_folder(spark, "table")
    with scratch_scope():
        return _write_table(build_fn(), path)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, eagerly deleting the now-unused shuffle files."""
    spark = df.sparkSession
    with default_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""SparkSession setup and configuration for CLI jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Panel rows are narrow but expensive to window, so even small shuffles need parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single job generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
_SETTING_REF_COUNTS: Counter[tuple[int, str]] = Counter()
_SETTINGS_LOCK = Lock()


def build_session(
    name: str = "barloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Sizing is left to ``spark-submit`` and does not affect results."""
    builder = SparkSession.builder.appName(name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it explicitly.

    Contexts are reference counted and may overlap across threads; the last to exit unsets it.
    """
    key = id(spark), name
    with _SETTINGS_LOCK:
        use_default = key in _SETTING_REF_COUNTS or spark.conf.get(name, None) is None
        if use_default:
            spark.conf.set(name, value)
            _SETTING_REF_COUNTS[key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            if use_default:
                _SETTING_REF_COUNTS[key] -= 1
                if not _SETTING_REF_COUNTS[key]:
                    del _SETTING_REF_COUNTS[key]
                    spark.conf.unset(name)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per subfolder."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_setting(spark, setting, str(spark.sparkContext.defaultParallelism))

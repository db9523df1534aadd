"""Panel storage: the calendar as text, the instrument list as TSV and the values as Parquet.

A store holds a separate panel for each frequency. The three components are committed atomically,
so readers always see a consistent snapshot.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from barloom.conventions import DAILY, Frequency
from barloom.functions.times import format_time, parse_time
from barloom.operators.calendar import Calendar
from barloom.operators.panel import Panel
from barloom.runtime.files import Location, TemporaryFolder
from barloom.runtime.threads import run_concurrently
from barloom.sources.store import Commit, Store

_TSV_OPTIONS = {
    "sep": "\t",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_calendar(calendar: Calendar, folder: str) -> None:
    """Write one time per line, ascending, to a file named after the frequency, e.g. ``day.txt``."""
    time_col = calendar.frequency.time_column
    lines = (
        calendar.rows.coalesce(1)
        .sortWithinPartitions(time_col)
        .select(format_time(time_col))
    )
    writer = lines.write.format("text")
    _write_single_file(
        writer, Location(lines.sparkSession, folder), calendar.frequency.name
    )


def read_calendar(
    spark: SparkSession, path: str, frequency: Frequency = DAILY
) -> Calendar:
    """Read a calendar file. Its lines do not need to be sorted."""
    time_col = parse_time("value", frequency).alias(frequency.time_column)
    return Calendar.of(spark.read.text(path).select(time_col), frequency)


def write_instruments(instruments: DataFrame, folder: str) -> None:
    """Write ``all.txt`` with one tab-separated line (symbol, start, end) per symbol."""
    sorted_df = instruments.repartition(1).sortWithinPartitions("symbol")
    lines = sorted_df.select(
        "symbol", format_time("start_datetime"), format_time("end_datetime")
    )
    writer = lines.write.format("csv").options(**_TSV_OPTIONS)
    _write_single_file(writer, Location(lines.sparkSession, folder), "all")


def read_instruments(
    spark: SparkSession, path: str, frequency: Frequency = DAILY
) -> DataFrame:
    """Read an instrument list, keeping symbols as strings to preserve leading zeros."""
    lines = spark.read.csv(
        path, "symbol string, start string, end string", multiLine=True, **_TSV_OPTIONS
    )
    return lines.select(
        F.coalesce("symbol", F.lit("")).alias("symbol"),
        parse_time("start", frequency).alias("start_datetime"),
        parse_time("end", frequency).alias("end_datetime"),
    )


def _write_single_file(writer: DataFrameWriter, folder: Location, stem: str) -> None:
    """Write a single partition and rename its part file to the predictable ``<stem>.txt``."""
    staging = TemporaryFolder(folder.spark, folder.path, "_staging")
    writer.option("maxRecordsPerFile", 0).save(staging.path, mode="append")
    (part_file,) = (name for name in staging.names() if name.startswith("part-"))
    (staging / part_file).move_to(folder / f"{stem}.txt")
    staging.remove()


@dataclass(frozen=True)
class PanelStore:
    """Reads and writes the panel for one frequency within a store."""

    store: Store
    frequency: Frequency = DAILY

    @staticmethod
    def at(spark: SparkSession, path: str, frequency: Frequency = DAILY) -> PanelStore:
        return PanelStore(Store(spark, path), frequency)

    def exists(self) -> bool:
        return self.store.has(self._name("values"))

    def is_fixed(self) -> bool:
        """Return whether ``fix`` has replaced series, which may differ from their listed ranges."""
        return self.store.has(self._name("spans"))

    def read(self) -> Panel:
        return Panel(self.calendar(), self.instruments(), self.values())

    def calendar(self) -> Calendar:
        path = self.store.folder(self._name("calendar"))
        return read_calendar(self.store.spark, path, self.frequency)

    def instruments(self) -> DataFrame:
        path = self.store.folder(self._name("instruments"))
        return read_instruments(self.store.spark, path, self.frequency)

    def values(self, since: date | None = None) -> DataFrame:
        return self.store.read(self._name("values"), since)

    def values_added_since(self, version: int) -> DataFrame:
        return self.store.written_since(self._name("values"), version)

    def rejected(self) -> DataFrame:
        """Return input rows rejected since the last full build, as ``reason`` and JSON record."""
        return self.store.read(self._name("rejected"))

    def series_spans(self) -> DataFrame:
        """Return the time range of each stored series, from which incremental updates resume.

        This is the instrument list, unless ``fix`` has replaced series without changing their
        listed ranges.
        """
        return (
            self.store.read(self._name("spans"))
            if self.is_fixed()
            else self.instruments()
        )

    def replace(self, panel: Panel, rejected: DataFrame | None = None) -> None:
        """Replace the entire panel in a single commit."""
        with self.store.commit() as commit:
            commit.forget(self._name("spans"))
            commit.forget(self._name("rejected"))
            self._write(
                lambda: commit.replace(self._name("values"), panel.values, self._time),
                lambda: write_calendar(
                    panel.calendar, commit.new_folder(self._name("calendar"))
                ),
                lambda: self._write_instruments(commit, panel.instruments),
                lambda: self._set_aside(commit, rejected),
            )

    def extend(
        self, delta: Panel, spans: DataFrame, rejected: DataFrame | None = None
    ) -> None:
        """Append ``delta.values`` and commit its calendar and instrument list."""
        with self.store.commit() as commit:
            self._write(
                lambda: commit.append(self._name("values"), delta.values),
                lambda: write_calendar(
                    delta.calendar, commit.new_folder(self._name("calendar"))
                ),
                lambda: self._write_instruments(commit, delta.instruments),
                lambda: self._set_aside(commit, rejected),
            )
            if self.is_fixed():
                commit.replace(self._name("spans"), spans)

    def fix(
        self, corrected: Panel, spans: DataFrame, rejected: DataFrame | None = None
    ) -> None:
        """Replace the series of each symbol in ``corrected.values``. The calendar is unchanged."""
        with self.store.commit() as commit:
            self._write(
                lambda: commit.upsert(
                    self._name("values"), corrected.values, ["symbol"]
                ),
                lambda: commit.replace(self._name("spans"), spans),
                lambda: self._write_instruments(commit, corrected.instruments),
                lambda: self._set_aside(commit, rejected),
            )

    @property
    def _time(self) -> str:
        return self.frequency.time_column

    def _name(self, component: str) -> str:
        return f"{self.frequency.name}_{component}"

    def _write(self, *write_fns: Callable[[], object]) -> None:
        run_concurrently(self.store.spark, write_fns)

    def _write_instruments(self, commit: Commit, instruments: DataFrame) -> None:
        write_instruments(instruments, commit.new_folder(self._name("instruments")))

    def _set_aside(self, commit: Commit, rejected: DataFrame | None) -> None:
        if rejected is not None:
            record = F.to_json(F.struct(*rejected.drop("reason").columns)).alias(
                "record"
            )
            commit.append(self._name("rejected"), rejected.select("reason", record))

"""Tests for reading bar files and maintaining panels. All input files are synthetic."""

from __future__ import annotations

from datetime import datetime
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barloom.conventions import MINUTE
from barloom.jobs.convert import (
    ConversionFilter,
    build_by_field,
    build_from_lines,
    fix_from_lines,
    update_from_lines,
)
from barloom.jobs.export import export_minute_panel
from barloom.plans.panels.queries import intraday_panel_update
from barloom.runtime.frames import create_small_dataframe
from barloom.sources.bar_files import BarFileFormat, read_bar_files, validate_lines
from barloom.sources.panel_store import PanelStore, read_calendar
from tests.builders import (
    day,
    parquet_bytes,
    reopen_store,
    settings,
    stopped_before_publishing,
    table,
    write_files,
    write_table,
)
from tests.comparison import collect_sorted_rows

CLOSE_ONLY_FORMAT = BarFileFormat(fields=["close"])
LINES_SCHEMA = "file_id int, line_no int, symbol string, raw_time string, trade_date date, close double"


def make_lines(spark, **days_by_symbol):
    """Build a DataFrame of parsed lines with close set to ten times the day number."""
    line_numbers = count()
    rows = [
        (1, next(line_numbers), symbol, "", day(day_number), 10.0 * day_number)
        for symbol, days in days_by_symbol.items()
        for day_number in days
    ]
    return create_small_dataframe(spark, rows, LINES_SCHEMA)


def series(panel, symbol):
    values_df = (
        PanelStore(reopen_store(panel.store)).values().filter(f"symbol = '{symbol}'")
    )
    return [
        (date.day, *rest)
        for date, *rest in collect_sorted_rows(
            values_df, "trade_date", "date_idx", "close"
        )
    ]


def read_store_text(store, name):
    frequency, kind = name.split("_")
    (path,) = Path(store.folder(name)).glob("[!.]*")
    assert path.name == (f"{frequency}.txt" if kind == "calendar" else "all.txt")
    return path.read_text()


@pytest.fixture
def panel(spark, store):
    """Return a stored panel in which symbol A has bars on days 2, 3 and 5."""
    panel_store = PanelStore(store)
    build_from_lines(make_lines(spark, A=[5, 2, 3]), panel_store)
    return panel_store


def test_csv_headers_are_resolved_per_file(spark, tmp_path):
    files = {
        "007 .csv": "day,close,vwap\r\n2024-01-02,1,9\r\n\r\nbad,2,9\r\n2024-01-03",
        "many+more.csv": "close, ticker ,day\ninf,x,2024-01-02\n4,,2024-01-02\n",
        "empty.csv": "",
        "skipped.csv.tmp": "day,close\n2024-01-02,1\n",
    }
    file_format = BarFileFormat(
        date_column="day", symbol_column="ticker", fields=["close", "open"]
    )
    input_dir = write_files(tmp_path, files)
    valid_df, rejected_df = validate_lines(
        read_bar_files(spark, input_dir, file_format, True)
    )
    assert collect_sorted_rows(
        valid_df, "symbol", "line_no", "trade_date", "close", "open"
    ) == [
        ("007", 2, day(2), 1, None),
        ("007", 5, day(3), None, None),
        ("X", 2, day(2), None, None),
    ]
    assert collect_sorted_rows(rejected_df, "line_no", "reason") == [
        (3, "no symbol"),
        (4, "unusable date"),
    ]
    single_file_df = read_bar_files(spark, f"{input_dir}/many+more.csv", file_format)
    assert collect_sorted_rows(single_file_df, "symbol") == [("MANY+MORE",)] * 2


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    text = "close,date\n" + "".join(
        f"{line_no},2024-01-02\n" for line_no in range(2, 400)
    )
    input_dir = write_files(tmp_path, {"a.csv": text, "b.csv": text})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_sorted_rows(
            read_bar_files(spark, input_dir, CLOSE_ONLY_FORMAT),
            "symbol",
            "line_no",
            "close",
        )
    assert actual == [
        (symbol, line_no, line_no) for symbol in "AB" for line_no in range(2, 400)
    ]


def test_parquet_files_are_unioned_by_name(spark, tmp_path):
    timestamps = [datetime(2024, 1, 2)]
    pq.write_table(
        pa.table({"date": timestamps, "Close": [0.1 + 0.2]}), tmp_path / "001.parquet"
    )
    pq.write_table(
        pa.table({"open": [2.0], "date": timestamps}), tmp_path / "002.parquet"
    )
    lines_df = read_bar_files(
        spark, str(tmp_path), BarFileFormat(".parquet", fields=["open", "Close"])
    )
    assert collect_sorted_rows(lines_df, "symbol", "trade_date", "open", "close") == [
        ("001", day(2), None, 0.1 + 0.2),
        ("002", day(2), 2, None),
    ]


def test_parquet_schema_and_symbol_source_are_resolved_per_file(spark, tmp_path):
    timestamps_ns = pa.array([datetime(2024, 1, 3)], pa.timestamp("ns"))
    files = {
        "a a.parquet": parquet_bytes(date=[day(2)], volume=[7]),
        "many.parquet": parquet_bytes(symbol=["b"], volume=[1.5], date=timestamps_ns),
        "text.parquet": parquet_bytes(date=["2024-01-04"], volume=["many"]),
        "cut.parquet": parquet_bytes(date=[day(2)])[:-20],
    }
    file_format = BarFileFormat(".parquet", fields=["volume"])
    result = validate_lines(
        read_bar_files(spark, write_files(tmp_path, files), file_format, True)
    )
    assert collect_sorted_rows(result.accepted, "symbol", "trade_date", "volume") == [
        ("A A", day(2), 7),
        ("B", day(3), 1.5),
        ("TEXT", day(4), None),
    ]
    assert collect_sorted_rows(result.rejected, "symbol", "reason") == [
        ("CUT", "unreadable file")
    ]


@pytest.mark.parametrize(
    ("file_format", "message"),
    [
        (BarFileFormat(date_column="day"), "No file has the date column"),
        (BarFileFormat(date_spellings=["dd.MM.yyyy"]), "the stored panel stays"),
    ],
)
def test_wrong_date_config_raises_and_preserves_panel(
    spark, panel, tmp_path, file_format, message
):
    input_dir = write_files(tmp_path / "landed", {"a.csv": "date,close\n2024-01-02,1"})
    with pytest.raises(ValueError, match=message):
        build_from_lines(read_bar_files(spark, input_dir, file_format), panel)
    assert len(series(panel, "A")) == 3


def test_include_filter_matches_original_header_names(spark, panel, tmp_path):
    input_dir = write_files(
        tmp_path / "landed", {"a.csv": "date,close,PE,open\n2024-01-02,1,2,3"}
    )
    lines_df = read_bar_files(
        spark, input_dir, BarFileFormat(fields=["open", "close", "PE"])
    )
    build_from_lines(lines_df, panel, ConversionFilter(include="close,PE"))
    assert panel.read().fields == ["close", "pe"]


def test_fields_are_inferred_from_arbitrary_headers(spark, store, tmp_path):
    files = {
        "a.csv": "Date,P/E,p/e,is_gap,skip\n02.01.2024,1,2,3,4\n04.01.2024,5",
        "b.csv": "date,close\n03.01.2024,6\n30.02.2024,7",
    }
    file_format = BarFileFormat(fields=None, date_spellings=["dd.MM.yyyy"])
    lines_df = read_bar_files(
        spark, write_files(tmp_path / "landed", files), file_format
    )
    panel = PanelStore(store)
    conversion_filter = ConversionFilter(exclude="skip")
    build_from_lines(lines_df, panel, conversion_filter)
    assert panel.read().fields == ["close", "field_is_gap", "p_e"]
    build_by_field(lines_df, panel, conversion_filter)
    assert collect_sorted_rows(
        panel.values(), "symbol", "field_name", "date_idx", "field_value"
    ) == [
        *(
            ("A", "is_gap", date_idx, value)
            for date_idx, value in enumerate([3, None, None])
        ),
        *(("A", "p/e", date_idx, value) for date_idx, value in enumerate([1, None, 5])),
        ("B", "close", 1, 6),
    ]
    assert collect_sorted_rows(panel.rejected(), "reason") == [("unusable date",)]


def test_unsupported_file_format_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="Cannot read .xlsx"):
        read_bar_files(spark, str(tmp_path), BarFileFormat(".xlsx"))


def test_full_build_writes_text_metadata_and_overwrites_panel(
    spark, panel, either_size
):
    build_from_lines(
        make_lines(spark, B=[9, 4], C=[5]), panel, ConversionFilter(symbol_limit=1)
    )
    assert read_store_text(panel.store, "day_calendar") == "2024-01-04\n2024-01-09\n"
    assert (
        read_store_text(panel.store, "day_instruments") == "B\t2024-01-04\t2024-01-09\n"
    )
    assert collect_sorted_rows(panel.values(), "symbol", "date_idx") == [
        ("B", 0),
        ("B", 1),
    ]


def test_read_calendar_sorts_and_deduplicates_dates(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"day.txt": "2024-01-05\n2024-01-02\n\n2024-01-05\n"}
    )
    assert collect_sorted_rows(read_calendar(spark, input_dir).rows) == [
        (day(2), 0),
        (day(5), 1),
    ]


def test_update_is_append_only_and_idempotent(spark, panel):
    existing_files = set(panel.values().inputFiles())
    batch_df = make_lines(spark, A=[5, 9], B=[4, 5, 8])
    with stopped_before_publishing():
        update_from_lines(batch_df, panel)
    for _ in range(2):
        update_from_lines(batch_df, panel)
    assert series(panel, "A") == [
        (2, 0, 20),
        (3, 1, 30),
        (5, 2, 50),
        (8, 3, None),
        (9, 4, 90),
    ]
    assert series(panel, "B") == [(5, 2, 50), (8, 3, 80)]
    assert collect_sorted_rows(panel.instruments()) == [
        ("A", day(2), day(9)),
        ("B", day(4), day(8)),
    ]
    assert existing_files <= set(panel.values().inputFiles())


def test_incremental_updates_match_full_build(spark, tmp_path):
    rng = Random(8)
    days = {f"S{i}": rng.choices(range(1, 32), k=i) for i in range(1, 13)}
    incremental_panel, full_panel = (
        PanelStore.at(spark, str(tmp_path / name)) for name in "ab"
    )

    def make_batch(day_range):
        return make_lines(
            spark,
            **{symbol: [n for n in days[symbol] if n in day_range] for symbol in days},
        )

    build_from_lines(make_batch(range(1, 32)), full_panel)
    build_from_lines(make_batch(range(1, 12)), incremental_panel)
    update_from_lines(make_batch(range(12, 20)), incremental_panel)
    update_from_lines(make_batch(range(15, 32)), incremental_panel)
    assert collect_sorted_rows(incremental_panel.values()) == collect_sorted_rows(
        full_panel.values()
    )
    assert collect_sorted_rows(incremental_panel.instruments()) == collect_sorted_rows(
        full_panel.instruments()
    )
    assert collect_sorted_rows(
        incremental_panel.calendar().rows
    ) == collect_sorted_rows(full_panel.calendar().rows)


def test_fix_replaces_series_and_preserves_calendar_and_existing_ranges(spark, panel):
    calendar_dir = panel.store.folder("day_calendar")
    batch_df = make_lines(spark, A=[5, 9], B=[4, 8])
    with stopped_before_publishing():
        fix_from_lines(batch_df, panel)
    assert len(series(panel, "A")) == 3
    for _ in range(2):
        fix_from_lines(batch_df, panel)
    assert (series(panel, "A"), series(panel, "B")) == ([(5, 2, 50)], [(5, 2, None)])
    assert collect_sorted_rows(panel.instruments()) == [
        ("A", day(2), day(5)),
        ("B", day(4), day(8)),
    ]
    assert panel.store.folder("day_calendar") == calendar_dir


def test_update_after_fix_has_no_missing_or_duplicate_rows(spark, store):
    panel = PanelStore(store)
    build_from_lines(make_lines(spark, A=[2, 3, 5], B=[2]), panel)
    fix_from_lines(make_lines(spark, A=[2], B=[2, 5]), panel)
    update_from_lines(make_lines(spark, A=[8], B=[8]), panel)
    update_from_lines(make_lines(spark, B=[8, 9]), panel)
    assert series(panel, "A") == [(2, 0, 20), (3, 1, None), (5, 2, None), (8, 3, 80)]
    assert series(panel, "B") == [
        (2, 0, 20),
        (3, 1, None),
        (5, 2, 50),
        (8, 3, 80),
        (9, 4, 90),
    ]


def test_update_after_fix_appends_only_past_instrument_end_and_last_stored_row(
    spark, store
):
    panel = PanelStore(store)
    build_from_lines(make_lines(spark, SHORT=[2, 3, 5], LONG=[2]), panel)
    fix_from_lines(make_lines(spark, SHORT=[2], LONG=[2, 5], LATER=[8, 9]), panel)
    for _ in range(2):
        update_from_lines(
            make_lines(spark, SHORT=[5, 8], LONG=[3], LATER=[9, 10]), panel
        )
    assert series(panel, "SHORT") == [
        (2, 0, 20),
        (3, 1, None),
        (5, 2, None),
        (8, 3, 80),
    ]
    assert series(panel, "LONG") == [(2, 0, 20), (3, 1, None), (5, 2, 50)]
    assert series(panel, "LATER") == [(8, 3, None), (9, 4, None), (10, 5, 100)]
    expected_ranges = [
        ("LATER", day(8), day(10)),
        ("LONG", day(2), day(3)),
        ("SHORT", day(2), day(8)),
    ]
    assert collect_sorted_rows(panel.instruments()) == expected_ranges


def test_archived_parquet_files_extend_minute_panel(spark, tmp_path):
    first_ts, second_ts, third_ts = (
        datetime(2026, 3, 8, 2, minute) for minute in (31, 32, 33)
    )
    existing_bars = [{"ts_code": "a", "bar_time": first_ts, "close": 1.0}]
    closes = pa.array([9, 0.1, 8], pa.float32())
    files = {
        "a.parquet": parquet_bytes(
            date=[first_ts, third_ts.replace(microsecond=5), third_ts], close=closes
        ),
        "x.parquet": parquet_bytes(
            date=[str(second_ts)] * 2, symbol=[" b", None], close=[2, 3]
        ),
        "c.parquet": parquet_bytes(date=["2026-03-08T02:34:00"], close=[float("inf")]),
        "d.parquet": None,
        "e.PARQUET": parquet_bytes(date=[third_ts]),
    }
    file_rows = [
        {"file_name": name, "file_bytes": content} for name, content in files.items()
    ]
    write_table(tmp_path / "minute_bars.parquet", "minute_bars", existing_bars)
    write_table(tmp_path / "minute_files.parquet", "minute_files", file_rows)
    values_df = intraday_panel_update(spark, str(tmp_path))
    assert collect_sorted_rows(
        values_df, "symbol", "bar_time", "slot_idx", "close"
    ) == [
        ("A", first_ts, 0, 1),
        ("A", second_ts, 1, None),
        ("A", third_ts, 2, closes[1].as_py()),
        ("B", second_ts, 1, 2),
    ]


def test_minute_panel_coexists_with_daily_panel_and_supports_updates(
    spark, panel, tmp_path
):
    # This timestamp falls in a DST gap in the session time zone.
    dst_gap_ts = datetime(2025, 3, 9, 2, 31, 0, 500000)
    bars = [{"ts_code": "a", "bar_time": dst_gap_ts, "close": 1.0}, {"ts_code": "a"}]
    minute_panel = export_minute_panel(table(spark, "minute_bars", bars), panel.store)
    assert collect_sorted_rows(minute_panel.rejected(), "reason") == [("no time",)]

    files = {"a.csv": "date,close\n2025-03-09 02:31:00,7\n2025-03-09 02:32:00,2\n"}
    file_format = BarFileFormat(fields=["close"], frequency=MINUTE)
    input_dir = write_files(tmp_path / "landed", files)
    update_from_lines(read_bar_files(spark, input_dir, file_format), minute_panel)
    expected_times = ["2025-03-09 02:31:00", "2025-03-09 02:32:00"]
    assert read_store_text(panel.store, "1min_calendar").splitlines() == expected_times
    assert (
        read_store_text(panel.store, "1min_instruments")
        == "\t".join(["A", *expected_times]) + "\n"
    )
    assert collect_sorted_rows(minute_panel.values(), "slot_idx", "close") == [
        (0, 1),
        (1, 2),
    ]
    assert len(series(panel, "A")) == 3

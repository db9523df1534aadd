from __future__ import annotations

from pathlib import Path

import pytest

from barloom.conventions import ENRICHED_FIELDS
from barloom.jobs.export import (
    export_enriched_csv,
    build_handoff_manifest,
    publish_handoff,
)
from barloom.operators.columns import MissingColumnError
from barloom.sources import named_files
from barloom.sources.symbol_csv import read_by_symbol
from tests.builders import make_bar, day, score, table, write_files
from tests.comparison import collect_sorted_rows

HEADER = ",".join(["date", *ENRICHED_FIELDS])


def make_inputs(spark, bars, scores=()):
    news_df = table(spark, "stock_news_sentiment")
    return (
        table(spark, "stock_daily", bars),
        news_df,
        table(spark, "stock_daily_alpha", scores),
    )


def read_exported_files(export_dir: Path) -> dict[str, list[str]]:
    paths = (
        path
        for path in export_dir.rglob("*")
        if path.is_file() and path.suffix != ".crc"
    )
    return {
        str(path.relative_to(export_dir)): path.read_text().splitlines()
        for path in paths
    }


@pytest.fixture
def target(tmp_path):
    return tmp_path / "delivery"


def test_export_writes_one_file_per_symbol_sorted_by_date(spark, target):
    bars = [
        make_bar("/007", 3, 0.1 + 0.2),
        make_bar(" _007", 2),
        make_bar("a:1%", 2, None),
        make_bar("  ", 2),
    ]
    report = export_enriched_csv(*make_inputs(spark, bars), str(target))
    line_suffix = ",,,,,1.0,0.0,0.0,0.0,0.0"
    assert (report.rows, report.symbols) == (3, 2)
    assert read_exported_files(target) == {
        "csv/_007.csv": [
            HEADER,
            f"2024-01-02,,10.0{line_suffix}",
            f"2024-01-03,,{0.1 + 0.2}{line_suffix}",
        ],
        "csv/a:1%.csv": [HEADER, f"2024-01-02,,{line_suffix}"],
    }
    round_trip_rows = collect_sorted_rows(
        read_by_symbol(spark, report.folder), "symbol", "close"
    )
    assert round_trip_rows == [("_007", 0.1 + 0.2), ("_007", 10), ("a:1%", None)]


def test_symbol_sorted_across_partitions_is_written_to_one_file(
    spark, target, as_if_large
):
    bars = [make_bar("HOT", 9 - i % 9, i) for i in range(60)] + [make_bar("COLD", 2)]
    duplicate_scores = [score("HOT", 1, value) for value in range(10)]
    export_enriched_csv(*make_inputs(spark, bars, duplicate_scores), str(target))
    files = read_exported_files(target)
    header, *lines = files["csv/HOT.csv"]
    sort_keys = [(line[:10], float(line.split(",")[2])) for line in lines]
    assert sorted(files) == ["csv/COLD.csv", "csv/HOT.csv"] and header == HEADER
    assert len(sort_keys) == 54 + 6 * 10 and sort_keys == sorted(sort_keys)


def test_handoff_archives_replaced_directories_and_preserves_unrelated_files(
    spark, target
):
    write_files(target, {"notes.txt": "the caller's"})
    publish_handoff(*make_inputs(spark, [make_bar("OLD", 1)]), str(target))
    bars = [
        make_bar("new", 2, amount=5),
        make_bar("new", 4, amount=6),
        make_bar("B", 3),
    ]
    publish_handoff(*make_inputs(spark, bars), str(target))
    assert collect_sorted_rows(build_handoff_manifest(spark, str(target))) == [
        ("calendars/day.txt", None, 3, day(2), day(4), None),
        ("csv/B.csv", HEADER, 1, day(3), day(3), None),
        ("csv/new.csv", HEADER, 2, day(2), day(4), 11),
        ("instruments/all.txt", None, 2, day(2), day(4), None),
    ]
    files = read_exported_files(target)
    assert len(files) == 5 and files["notes.txt"] == ["the caller's"]
    assert files["instruments/all.txt"][1] == "NEW\t2024-01-02\t2024-01-04"
    assert len(list(target.with_name("delivery.replaced").glob("*/csv/OLD.csv"))) == 1


def test_empty_handoff_writes_calendar_and_instrument_files(spark, target):
    assert publish_handoff(*make_inputs(spark, []), str(target)).rows == 0
    manifest = collect_sorted_rows(
        build_handoff_manifest(spark, str(target)),
        "file_path",
        "data_lines",
        "first_date",
    )
    assert manifest == [
        ("calendars/day.txt", 0, None),
        ("instruments/all.txt", 0, None),
    ]


def test_interrupted_publish_leaves_target_unchanged(spark, target):
    write_files(target / "csv", {"A.csv": "kept"})
    with pytest.raises(OSError, match="simulated stop"):
        with named_files.replacing_folders(spark, str(target), ["csv"]) as staging_dir:
            write_files(
                Path(staging_dir.removeprefix("file:"), "csv"), {"B.csv": "half"}
            )
            raise OSError("simulated stop")
    assert read_exported_files(target.parent) == {"delivery/csv/A.csv": ["kept"]}


def test_lines_are_read_exactly_once_across_input_splits(spark, target):
    lines = [f"{i:01023d}" for i in range(20_000)]
    write_files(
        target / "csv",
        {"even.csv": "\n".join(lines), "odd.csv": "\n".join(["", *lines])},
    )
    lines_df = named_files.read_lines(spark, str(target), ["csv"])
    totals_df = lines_df.selectExpr(
        "count(*)", "sum(try_cast(line AS double))", "count_if(is_first)"
    )
    assert collect_sorted_rows(totals_df) == [(40_001, 2 * sum(range(20_000)), 2)]


def test_key_columns_are_resolved_by_substring_match(spark, target):
    bars_df, news_df, alpha_df = make_inputs(spark, [make_bar("A", 2)])
    prefixed_df = bars_df.drop("row_id", "turnover_rate").withColumnsRenamed(
        {"ts_code": "t1.ts_code", "trade_date": "t1.trade_date"}
    )
    with pytest.raises(MissingColumnError):
        export_enriched_csv(bars_df.drop("trade_date"), news_df, alpha_df, str(target))
    assert not target.exists()
    assert export_enriched_csv(prefixed_df, news_df, alpha_df, str(target)).rows == 1

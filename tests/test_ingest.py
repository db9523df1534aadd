"""Tests for ingesting vendor downloads. All files are synthetic, including the malformed data."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barloom.conventions import BAR_COLUMNS
from barloom.jobs import ingest
from barloom.jobs.rebuild import Downloads, rebuild
from barloom.operators.columns import MissingColumnError
from barloom.plans.statements import load_statement
from barloom.sources.bars_store import count_bars, read_bars
from barloom.sources.panel_store import PanelStore
from barloom.sources.store import Store
from barloom.sources.tables import load_table
from barloom.sources.vendor import (
    HISTORY_HEADERS,
    read_history,
    read_index,
    read_snapshots,
)
from tests.builders import (
    at,
    make_bar,
    day,
    parquet_bytes,
    make_quote,
    reopen_store,
    stopped_before_publishing,
    table,
    write_files,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.vendor_files import HISTORY_FILES, SNAPSHOT_FILE


def snapshots(spark, *quotes):
    return table(spark, "vendor_snapshots", quotes)


def seed_store(store, *bars):
    ingest.import_bars(table(store.spark, "stock_daily", bars), store)


def read_closes(store):
    return collect_sorted_rows(
        read_bars(reopen_store(store)), "ts_code", "trade_date", "close"
    )


def test_backfill_overwrites_table_from_files_with_different_headers(
    spark, store, tmp_path, either_size
):
    seed_store(store, make_bar("SH000300", 2))
    history_df = read_history(spark, write_files(tmp_path / "history", HISTORY_FILES))
    listed_quotes = [
        make_quote(code, at(9, 15)) for code in ("000001", "000002", "000003", None)
    ]
    report = ingest.backfill_history(
        history_df,
        snapshots(spark, *listed_quotes, make_quote("delisted", at(8, 15))),
        store,
    )
    assert report == ingest.BackfillReport(3, 2, 5, 2)
    assert collect_sorted_rows(
        read_bars(store), "ts_code", "trade_date", "close", "pre_close", "vol"
    ) == [
        ("000001", day(2), 10.5, 10, 0),
        ("000001", day(3), 0, 10.5, 100),
        ("000001", day(4), 0, 10.7, 100),
        ("000001", day(5), 11, 0, 100),
        ("000002", day(2), 7, 6, 1),
    ]
    rejected_df = store.read(ingest.REJECTED_HISTORY)
    assert collect_sorted_rows(rejected_df, "raw_date", "reason") == [
        ("2024-01-02", "no code"),
        ("2024-02-30", "unusable date"),
    ]


def test_backfill_from_per_stock_sample_files_matches_reference_sql(
    store, tmp_path, data_root
):
    spark = store.spark
    sample_dir = str(data_root / "sf0.001")
    headers = {name: aliases[0] for name, aliases in HISTORY_HEADERS.items()}
    lines_by_code = {}
    for row in sorted(load_table(spark, sample_dir, "vendor_history").collect()):
        cells = ("" if row[name] is None else f'"{row[name]}"' for name in headers)
        lines_by_code.setdefault(row.ts_code, [",".join(headers.values())]).append(
            ",".join(cells)
        )
    files = {
        f"{i}.csv": "\n".join(lines) for i, lines in enumerate(lines_by_code.values())
    }

    history_df = read_history(spark, write_files(tmp_path / "history", files))
    ingest.backfill_history(
        history_df, load_table(spark, sample_dir, "vendor_snapshots"), store
    )
    assert_matches_sql(
        read_bars(store).select(*BAR_COLUMNS),
        load_statement("history_backfill"),
        sample_dir,
    )


def test_read_history_raises_if_any_file_lacks_required_column(spark, tmp_path):
    files = {**HISTORY_FILES, "000009.csv": "日期,开盘\n2024-01-02,1\n"}
    with pytest.raises(MissingColumnError, match="000009.csv has no column 收盘"):
        read_history(spark, write_files(tmp_path, files))


def test_snapshot_load_uses_given_date_and_is_idempotent(spark, store, tmp_path):
    input_dir = write_files(tmp_path / "landed", {"spot.csv": SNAPSHOT_FILE})
    with pytest.raises(MissingColumnError, match="fetched_at"):
        read_snapshots(spark, input_dir)
    snapshot_df = read_snapshots(spark, input_dir, day(6))
    assert ingest.load_snapshots(snapshot_df, store) == (ingest.LoadReport(1, 1), 1)
    assert ingest.load_snapshots(snapshot_df, store) == (ingest.LoadReport(0, 0), 1)
    assert store.version == 1
    assert tuple(read_bars(store).columns[: len(BAR_COLUMNS)]) == BAR_COLUMNS
    assert collect_sorted_rows(read_bars(store), *BAR_COLUMNS) == [
        ("000001", day(6), 11.5, 13, 11, 12, 11.9, 1, 1, 100, 1200, 3.5)
    ]
    assert collect_sorted_rows(store.read(ingest.REJECTED_SNAPSHOTS), "reason") == [
        ("no code",)
    ]


def test_appends_only_first_valid_snapshot_per_new_date(spark, store):
    seed_store(store, make_bar("SH000300", 2))
    snapshots_df = snapshots(
        spark,
        make_quote("A", at(2, 15)),
        make_quote("B", at(3, 15), "3"),
        make_quote("A", at(3, 11), "2"),
        make_quote(None, at(3, 10)),
    )
    with stopped_before_publishing():
        ingest.append_snapshots(snapshots_df, store)
    assert ingest.append_snapshots(snapshots_df, store) == ingest.LoadReport(1, 1)
    assert read_closes(store) == [("A", day(3), 2), ("SH000300", day(2), 10)]
    assert (count_bars(store), count_bars(store, day(2))) == (2, 1)


def test_empty_snapshot_input_writes_nothing(spark, store, tmp_path):
    empty_df = read_snapshots(spark, write_files(tmp_path / "landed", {}), day(2))
    assert ingest.load_snapshots(empty_df, store) == (ingest.LoadReport(0, 0), 0)
    assert not Path(store.path).exists()


def test_index_volume_resolves_aliases_and_defaults_to_zero(spark, tmp_path):
    price_header = "date,open,high,low,close"
    files = {
        "a.csv": f"{price_header},volume\n2024-01-02,1,1,1,1,5",
        "b.csv": f"{price_header},vol\n2024-01-03,1,1,1,1,6\n2024-01-04,1,1,1,1,",
        "c.csv": f"{price_header}\n2024-01-05,1,1,1,1",
    }
    index_df = read_index(spark, write_files(tmp_path, files))
    assert [
        row[1] for row in collect_sorted_rows(index_df, "row_id", "raw_volume")
    ] == ["5", "6", None, "0"]


def test_benchmark_refresh_does_not_rewrite_stock_files(spark, store):
    existing_df = table(
        spark, "stock_daily", [make_bar("IDX", 1), make_bar("idx", 1), make_bar("A", 1)]
    ).coalesce(1)
    ingest.import_bars(existing_df, store, "IDX")

    def list_stock_files():
        stocks_df = read_bars(store).filter("ts_code != 'IDX'")
        return collect_sorted_rows(stocks_df.select("ts_code", F.input_file_name()))

    files_before = list_stock_files()
    raw_prices = [
        ("2024-01-02", "100", "110"),
        ("2024-01-03", "0", "-"),
        ("2024-01-04", "0", "5"),
    ]
    rows = [dict(zip(("raw_date", "raw_open", "raw_close"), row)) for row in raw_prices]
    index_df = table(spark, "vendor_index", [*rows, {"raw_date": "NaT"}])
    for _ in range(2):
        assert ingest.refresh_benchmark(index_df, store, "IDX") == ingest.LoadReport(
            3, 1
        )
    benchmark_df = read_bars(store).filter("ts_code = 'IDX'")
    assert_same_rows(
        collect_sorted_rows(benchmark_df, "close", "pre_close", "change", "pct_chg"),
        [(110, 100, 10, 10), (None, 110, None, None), (5, 0, 5, None)],
    )
    assert ingest.refresh_benchmark(
        index_df.limit(0), store, "IDX"
    ) == ingest.LoadReport(0, 0)
    assert (
        read_closes(store) == [("A", day(1), 10), ("idx", day(1), 10)]
        and list_stock_files() == files_before
    )


def test_required_columns_are_validated_per_parquet_file(spark, tmp_path):
    prices = {name: [1] for name in ("open", "high", "low")}
    files = {
        "a.parquet": parquet_bytes(
            date=["2024-01-02"], close=[2], volume=[5], **prices
        ),
        "b [1].parquet": parquet_bytes(date=[day(3)], close=[2.5], **prices),
    }
    input_dir = write_files(tmp_path / "index.parquet", files)
    assert collect_sorted_rows(
        read_index(spark, input_dir), "row_id", "raw_date", "raw_close", "raw_volume"
    ) == [
        (1, "2024-01-02", "2", "5"),
        (2, "2024-01-03", "2.5", "0"),
    ]
    write_files(
        tmp_path / "index.parquet", {"c.parquet": parquet_bytes(date=["x"], **prices)}
    )
    with pytest.raises(MissingColumnError, match="c.parquet has no column close"):
        read_index(spark, input_dir)


def test_row_with_invalid_timestamp_is_rejected(spark, store, tmp_path):
    header, line, _ = SNAPSHOT_FILE.splitlines()
    text = f"{header},fetched_at\n{line},2024-01-08 15:00:00\n{line},yesterday\n"
    snapshots_df = read_snapshots(
        spark, write_files(tmp_path / "landed", {"spot.csv": text})
    )
    assert ingest.append_snapshots(snapshots_df, store) == ingest.LoadReport(1, 1)
    assert ingest.append_snapshots(snapshots_df, store) == ingest.LoadReport(0, 1)
    assert collect_sorted_rows(store.read(ingest.REJECTED_SNAPSHOTS), "reason") == [
        ("no time",)
    ]


def test_interrupted_rebuild_resumes_and_skips_completed_steps(spark, store, tmp_path):
    quotes = [
        make_quote("A", at(2, 15)),
        make_quote("A", at(4, 15)),
        make_quote("sh000300", at(4, 15)),
    ]
    index_rows = [
        {"raw_date": str(day(day_number)), "raw_close": "9"} for day_number in (4, 3)
    ]
    downloads = Downloads(
        table(spark, "vendor_history", [{"ts_code": "A", "raw_date": "2024-01-02"}]),
        snapshots(spark, *quotes),
        table(spark, "vendor_index", index_rows),
    )
    score_dfs = table(spark, "stock_news_sentiment"), table(spark, "stock_daily_alpha")
    panel_store = Store(spark, str(tmp_path / "panel"))
    with stopped_before_publishing(commit_number=3):
        rebuild(downloads, *score_dfs, store, panel_store, run_id="monday")
    rows_written = rebuild(
        downloads, *score_dfs, reopen_store(store), panel_store, run_id="monday"
    )
    assert rows_written == {"benchmark": 2, "panel": 5}
    assert collect_sorted_rows(
        PanelStore(panel_store).values(), "symbol", "date_idx", "close"
    ) == [
        ("A", 0, 0),
        ("A", 1, None),
        ("A", 2, 10),
        ("SH000300", 1, 9),
        ("SH000300", 2, 10),
    ]
    assert (
        rebuild(
            downloads, *score_dfs, reopen_store(store), panel_store, run_id="monday"
        )
        == {}
    )

"""End-to-end tests that chain CLI commands in the order a scheduler would run them."""

from __future__ import annotations

import pytest

from barloom.cli.main import build_parser, main
from barloom.sources.panel_store import PanelStore
from barloom.sources.store import Store
from tests.builders import make_bar, write_files, write_table
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.invented_market import CODES, NEW_SESSIONS, SESSIONS
from tests.vendor_files import HISTORY_FILES, INDEX_FILE, SNAPSHOT_FILE


@pytest.fixture
def barloom(spark, capsys):
    def run(command, status=0):
        assert main(command.split()) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run


def score_options(data_dir):
    return f"--news {data_dir}/stock_news_sentiment.parquet --alpha {data_dir}/stock_daily_alpha.parquet"


def test_ingests_vendor_files_into_bars_table(barloom, tmp_path):
    history = write_files(tmp_path / "history", HISTORY_FILES)
    spot = write_files(tmp_path / "spot", {"spot.csv": SNAPSHOT_FILE})
    index = write_files(tmp_path / "index", {"index.csv": INDEX_FILE})
    bars = tmp_path / "bars"

    assert "has no column" in barloom(
        f"refresh-benchmark --source {spot} --target {bars}", 1
    )
    assert not bars.exists()
    listing_args = (
        f"--listing {spot} --listing-date 2024-01-08 --period 2024-01-03:2024-12-31"
    )
    output = barloom(f"backfill --source {history} {listing_args} --target {bars}")
    assert "1 of 1 requested codes: 3 rows" in output
    output = barloom(
        f"load-snapshot --source {spot} --target {bars} --trade-date 2024-01-08"
    )
    assert "4 rows" in output
    assert "Inserted 1" in barloom(
        f"refresh-benchmark --source {index} --target {bars} --code IDX"
    )
    assert barloom(f"show {bars} bars").count("|2024-01-") == 5
    assert barloom(f"unused {bars}") == ""
    barloom(f"refresh-benchmark --source {index} --target {bars} --code IDX")
    assert f"{bars}/bars/written_in=00000003" in barloom(f"unused {bars}")


def test_csv_round_trip_matches_direct_panel_export(spark, barloom, market, tmp_path):
    source_args = f"--bars {market}/stock_daily.parquet {score_options(market)}"
    expected_summary = f"{len(CODES)} symbols on a calendar of {len(SESSIONS)}"
    assert expected_summary in barloom(
        f"export-panel {source_args} --target {tmp_path}/direct"
    )
    csv_dir = barloom(f"export-csv {source_args} --target {tmp_path}/csv").split()[-1]
    assert expected_summary in barloom(
        f"convert full --source {csv_dir} --target {tmp_path}/converted"
    )
    direct, converted = (
        PanelStore.at(spark, f"{tmp_path}/{n}") for n in ("direct", "converted")
    )
    assert_same_rows(
        collect_sorted_rows(converted.values()), collect_sorted_rows(direct.values())
    )
    assert str(SESSIONS[0]) in barloom(f"show {tmp_path}/direct day_calendar")
    assert CODES[0] in barloom(f"show {tmp_path}/direct day_instruments --rows 100")


def test_convert_preserves_source_fields(spark, barloom, tmp_path):
    csv_dir = write_files(
        tmp_path / "files", {"a.csv": "date,close,vwap,PE\n2024/01/02,1,2,3"}
    )
    convert_cmd = f"convert full --source {csv_dir} --target {tmp_path}/panel --date-formats common"
    for options, fields in [
        ("", ["close", "pe", "vwap"]),
        ("--include close,PE", ["close", "pe"]),
    ]:
        barloom(f"{convert_cmd} {options}")
        panel = PanelStore.at(spark, f"{tmp_path}/panel").read()
        assert panel.fields == fields and collect_sorted_rows(
            panel.values, "close", "pe"
        ) == [(1, 3)]
    assert "No file has the date column" in barloom(
        f"{convert_cmd} --date-column day", status=1
    )


def test_generates_picks_and_backtest_report_from_bars(
    spark, barloom, market, tmp_path
):
    score_args = score_options(market)
    bars, panel, models, picks, runs = (tmp_path / name for name in "abcde")
    report_cmd = f"report --reports {runs} --target {tmp_path}/curves"

    barloom(f"import-bars --source {market}/stock_daily.parquet --target {bars}")
    barloom(f"export-panel --bars {bars} {score_args} --target {panel}")
    research_output = barloom(
        f"research --panel {panel} --models {models} --trees 2 --depth 2 --picks 3"
    )
    assert research_output.count(str(SESSIONS[-1])) == research_output.count("%") == 3

    store_args = f"--bars {bars} --panel {panel} --models {models} --picks {picks}"
    barloom(
        f"nightly --snapshots {market}/vendor_snapshots.parquet {store_args} {score_args} --count 1"
    )
    published = collect_sorted_rows(
        Store(spark, str(picks)).read("picks"), "trade_date"
    )
    assert published == [(session,) for session in NEW_SESSIONS]

    assert "No backtest report" in barloom(report_cmd)
    backtest_output = barloom(
        f"backtest --panel {panel} --runs {runs} --trees 2 --picks 2 --capital 10"
    )
    assert "information_ratio" in backtest_output
    assert "Maximum drawdown" in barloom(report_cmd)


def test_rebuilds_and_updates_panel_from_archived_downloads(
    barloom, data_root, tmp_path
):
    data_dir = data_root / "sf0.001"
    bars = tmp_path / "bars"
    panel = tmp_path / "panel"
    download_args = " ".join(
        f"--{name} {data_dir}/vendor_{name}.parquet"
        for name in ("history", "snapshots", "index")
    )
    rebuild_output = barloom(
        f"rebuild {download_args} {score_options(data_dir)} --bars {bars} --panel {panel}"
    )
    assert rebuild_output.split()[::3] == [
        "backfill:",
        "snapshots:",
        "benchmark:",
        "panel:",
    ]

    archive_args = f"--archive --source {data_dir}/bar_files.parquet --target {panel}"
    assert "The panel has" in barloom(f"convert fix {archive_args} --folder history")
    assert "The panel has" in barloom(
        f"convert update {archive_args} --folder daily --exclude amount"
    )
    export_minutes_cmd = (
        f"export-minutes --source {data_dir}/minute_bars.parquet --target {panel}"
    )
    assert "The panel has" in barloom(export_minutes_cmd)

    update_cmd = f"update-factors --bars {bars} --target {tmp_path}/factors"
    assert [barloom(update_cmd) == "Changed 0 rows.\n" for _ in range(2)] == [
        False,
        True,
    ]
    walk_forward_cmd = f"walk-forward --panel {panel} --target {tmp_path}/signal --trees 1 --fold-months 18"
    assert "in 2 folds" in barloom(walk_forward_cmd)


def test_stream_and_query_commands_run_to_completion(spark, barloom, market, tmp_path):
    write_table(
        tmp_path / "data" / "stock_daily.parquet", "stock_daily", [make_bar("007", 2)]
    )
    path_args = f"--landing {tmp_path}/data --target {tmp_path}/list --checkpoint {tmp_path}/progress"
    barloom(f"stream enrichment {path_args} {score_options(market)}")
    assert "|007 " in barloom(f"show {tmp_path}/list enriched_bars")
    barloom(
        f"query bar_counts_by_date --data {tmp_path}/data --output {tmp_path}/counts"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/counts"), "total_rows"
    ) == [(1,)]


def test_user_errors_are_reported_on_one_line(barloom, store, tmp_path):
    with store.commit() as commit:
        commit.new_folder("calendar")
    expected_errors = {
        f"refresh-benchmark --source {tmp_path}/nowhere --target {store.path}": "There is nothing",
        f"show {store.path} bars": "Nothing named bars",
        f"show {store.path} calendar": "calendar is not a table",
        f"backtest --panel {store.path} --runs {store.path} --picks 0": "at least one symbol",
    }
    for command, message in expected_errors.items():
        (line,) = barloom(command, status=1).splitlines()
        assert message in line


def test_classifier_default_hyperparameters():
    options = build_parser().parse_args(["research", "--panel", "anywhere"])
    assert (options.trees, options.depth, options.rate) == (500, 7, 0.05)


@pytest.mark.parametrize("command", ["", "query", "stream", "convert", "backtest"])
def test_help_is_printed(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([*command.split(), "--help"])
    assert "usage: barloom" in capsys.readouterr().out

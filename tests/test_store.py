from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from barloom.runtime.files import Location
from barloom.runtime.frames import create_small_dataframe
from barloom.runtime.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from barloom.runtime.sizing import LookupTable
from barloom.sources.tables import read_table
from tests.builders import reopen_store, settings, stopped_before_publishing
from tests.comparison import executed_plan, collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, "k string, v int"
    ).coalesce(1)


def test_upsert_replaces_only_earlier_rows_with_matching_keys(
    store, pairs, either_size
):
    with store.commit() as commit:
        commit.append("t", pairs(("007", 1), ("007", 2), ("7", 3)))
        commit.upsert("t", pairs(("007", 4), ("8", 5)), ["k"])
    with store.commit() as commit:
        commit.append("t", pairs(("007", 6)).select("v", "k"))
    assert collect_sorted_rows(reopen_store(store).read("t")) == [
        ("007", 4),
        ("007", 6),
        ("7", 3),
        ("8", 5),
    ]
    assert collect_sorted_rows(store.written_since("t", 1)) == [("007", 6)]


def test_upsert_rewrites_only_matching_files_and_avoids_merge_on_read(store, pairs):
    three_rows_per_file = settings(
        store.spark, {"spark.sql.files.maxRecordsPerFile": "3"}
    )
    with three_rows_per_file, store.commit() as commit:
        commit.replace("t", pairs(("a", 1), ("b", 2), (None, 3), ("c", 4)))
    (unchanged_file,) = collect_sorted_rows(
        store.read("t").filter("k = 'c'").select(F.input_file_name())
    )[0]
    for value in (5, 6):
        with store.commit() as commit:
            commit.upsert("t", pairs(("a", value), (None, value)), ["k"])
    result_df = reopen_store(store).read("t")
    assert collect_sorted_rows(result_df) == [(None, 6), ("a", 6), ("b", 2), ("c", 4)]
    assert unchanged_file in result_df.inputFiles()
    assert "Join" not in executed_plan(result_df) and "Exchange" not in executed_plan(
        result_df
    )


def test_interrupted_commit_leaves_committed_state_unchanged(store, pairs):
    with store.commit() as commit:
        commit.replace("t", pairs(("kept", 1)))
    with stopped_before_publishing(), store.noting(
        "done", True
    ), store.commit() as commit:
        commit.replace("t", pairs(("lost", 2)))
        commit.replace("other", pairs(("lost", 2)))
    for reader in (store, reopen_store(store)):
        assert collect_sorted_rows(reader.read("t")) == [("kept", 1)]
        assert not reader.has("other") and not reader.notes
    assert len(store.unused_folders()) == 2


def test_second_concurrent_writer_fails_to_commit(store, pairs):
    stale_writer = reopen_store(store)
    with store.commit() as commit:
        commit.replace("t", pairs(("first", 1)))
    with pytest.raises(FileExistsError), stale_writer.commit() as commit:
        commit.replace("t", pairs(("second", 2)))
    assert collect_sorted_rows(reopen_store(store).read("t")) == [("first", 1)]


def test_reopened_store_loads_latest_version(store):
    for version in range(1, 12):
        with store.noting("count", version), store.commit():
            pass
        assert (reopen_store(store).version, reopen_store(store).notes) == (
            version,
            {"count": version},
        )


def test_append_rejects_mismatched_columns(store, pairs):
    with pytest.raises(ValueError, match="has the columns"), store.commit() as commit:
        commit.append("t", pairs())
        commit.append("t", pairs().drop("v"))
    with pytest.raises(FileNotFoundError):
        store.read("t")


def test_read_since_date_prunes_earlier_year_partitions(spark, store):
    rows = [(date(2023, 5, 1),), (date(2024, 1, 1),), (date(2024, 5, 1),)]
    with store.commit() as commit:
        commit.replace(
            "t", create_small_dataframe(spark, rows, "trade_date date"), "trade_date"
        )
    recent_df = store.read("t", since=date(2024, 2, 1))
    assert collect_sorted_rows(recent_df) == rows[2:]
    assert "PartitionFilters: [isnotnull(trade_year" in executed_plan(recent_df)


def test_read_table_accepts_store_or_path_or_catalog_table(spark, store, pairs):
    with store.commit() as commit:
        commit.replace("t", pairs(("a", 1))).createOrReplaceTempView("listed")
    for source in (store.path, store.folder("t"), "table:listed"):
        assert collect_sorted_rows(read_table(spark, source, stored_as="t")) == [
            ("a", 1)
        ]


def test_only_small_lookup_tables_get_broadcast_hint(pairs, as_if_large):
    small_lookup = LookupTable.of(pairs(("a", 1)))
    large_lookup = LookupTable.of(pairs(("a", 1), ("b", 2), ("c", 3)))
    assert (small_lookup.is_small, small_lookup.size) == (True, 1)
    assert (large_lookup.is_small, large_lookup.size, large_lookup.join_side) == (
        False,
        3,
        large_lookup.rows,
    )


def test_materialize_writes_to_shared_folder(spark, pairs):
    (file_path,) = materialize(pairs(("a", 1))).inputFiles()
    assert Path(shared_folder(spark)).name in Path(file_path).parts


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    outside = Location(spark, scratch_folder(spark, "outside"))
    with scratch_scope():
        inside = Location(spark, scratch_folder(spark, "inside"))
        assert inside.exists()
    assert outside.exists() and not inside.exists()


def test_cluster_requires_configured_shared_folder():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(mock_spark)

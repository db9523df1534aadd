from __future__ import annotations

import gc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis.extra.numpy import array_shapes, arrays

from barloom.llm.parcels import (
    PACKET_SCHEMA,
    SUMS,
    ShardedTable,
    packets_to_rows,
    pack,
    build_packet,
    deserialize_payload,
)
from barloom.llm.words import group_keys
from barloom.runtime.frames import create_small_dataframe
from barloom.runtime.workers import map_batches
from tests.comparison import collect_sorted_rows


@settings(deadline=None, database=None)
@given(arrays(np.uint64, array_shapes(min_dims=2, max_dims=2, min_side=0)))
def test_packing_round_trips(entries):
    assert np.array_equal(deserialize_payload(pack(entries)), entries)


def test_values_at_three_byte_boundary_round_trip():
    entries = np.array([[2**24 - 2, 2**24 - 1], [2**24, 2**64 - 1]], np.uint64).T
    assert np.array_equal(deserialize_payload(pack(entries)), entries)


def test_group_keys_separates_keys_differing_only_in_low_bits():
    keys = np.array([2**63 + 1, 2**63, 2**63 + 1, 5, 2**63], np.uint64)
    order, starts = group_keys(keys)
    assert keys[order].tolist() == sorted(keys.tolist()) and starts.tolist() == [
        0,
        1,
        3,
    ]


@pytest.mark.parametrize(
    "shards", [ShardedTable(11), ShardedTable(11, lanes=2, fan_out=3)]
)
def test_each_key_is_looked_up_in_its_shard_exactly_once(spark, shards):
    def send_requests(batches):
        for batch in batches:
            keys = batch["id"].to_numpy().view(np.uint64)
            yield shards.send(keys[None], shards.of(keys))

    def handle_requests(shard, tables, requests):
        for (keys,) in requests:
            yield build_packet(shard, SUMS, keys, np.full_like(keys, tables[1][0, 0]))

    rows = [
        (shard, 1, pack(np.array([[100 + shard]], np.uint64))) for shard in range(11)
    ]
    requests_df = map_batches(spark.range(0, 500, 1, 4), send_requests, PACKET_SCHEMA)
    responses_df = shards.visit(
        requests_df, handle_requests, create_small_dataframe(spark, rows, PACKET_SCHEMA)
    )
    actual = collect_sorted_rows(
        packets_to_rows(responses_df, SUMS, "key bigint, value bigint")
    )
    assert actual == [(key, 100 + key % 11) for key in range(500)]


def test_post_task_garbage_collection_skips_imported_modules(spark):
    def check_gc_tracking(batches):
        for _ in batches:
            yield [[any(obj is vars(np) for obj in gc.get_objects())]]

    assert collect_sorted_rows(
        map_batches(spark.range(0, 1, 1, 1), check_gc_tracking, "walked boolean")
    ) == [(False,)]

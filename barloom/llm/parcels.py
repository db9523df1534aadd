"""Compact shuffle format that stores per-token entries in a few bytes each.

As a Spark row, an n-gram is several times larger than its source text. To reduce shuffle size, each
task packs its entries for a shard into one compressed row, called a packet, and Spark shuffles the
packets. Entries are stored as the columns of a matrix of 64-bit fields.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from barloom.llm.batches import blocks, runs
from barloom.llm.words import hash_sequences
from barloom.runtime.workers import Batches, Columns, map_batches, tuples

PACKET_SCHEMA = "shard bigint, kind int, payload binary"
# Shards read packets in order of kind: computed sums, then lookup tables (1 to 98), then requests.
SUMS, SENT = 0, 99

ShardHandler = Callable[
    [int, dict[int, np.ndarray], Iterator[np.ndarray]], Iterable[Columns]
]

_HEADER = struct.Struct("<II")
_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()
_WIDE = 2**24 - 1
_ENTRIES_PER_BATCH = 2**18


def pack(entries: np.ndarray) -> bytes:
    """Serialize entries, compressing the three low bytes of each field as separate byte planes.

    Planes are separated because their distributions differ. The few values that overflow three
    bytes are appended at full width.
    """
    clipped = np.minimum(
        entries, _WIDE, out=np.empty(entries.shape, np.uint32), casting="unsafe"
    )
    byte_arrays = (
        shifted.astype(np.uint8) for shifted in (clipped, clipped >> 8, clipped >> 16)
    )
    planes = list(chain.from_iterable(zip(*byte_arrays)))
    planes.append(entries.flat[np.flatnonzero(clipped == _WIDE)].astype("<u8"))
    compressor = _COMPRESSOR.compressobj(sum(plane.nbytes for plane in planes))
    chunks = [_HEADER.pack(*entries.shape)]
    for plane in planes:
        chunks += compressor.compress(plane), compressor.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, compressor.flush()])


def deserialize_payload(payload: bytes) -> np.ndarray:
    n_fields, n_entries = _HEADER.unpack_from(payload)
    decompressed = _DECOMPRESSOR.decompress(payload[_HEADER.size :])
    planes = np.frombuffer(decompressed, np.uint8, 3 * n_fields * n_entries).reshape(
        n_fields, 3, n_entries
    )
    clipped = planes[:, 2].astype(np.uint32)
    for byte_idx in (1, 0):
        clipped <<= 8
        clipped |= planes[:, byte_idx]
    entries = clipped.ravel().astype(np.uint64)
    entries[np.flatnonzero(clipped == _WIDE)] = np.frombuffer(
        decompressed, "<u8", offset=planes.size
    )
    return entries.reshape(n_fields, n_entries)


def build_packet(shard: int, kind: int, *fields: np.ndarray) -> Columns:
    """Build one packet from integer or floating-point fields, as the columns of a one-row batch."""
    return (
        [shard],
        [kind],
        [pack(np.stack([field.view(np.uint64) for field in fields]))],
    )


def partition_into_packets(
    kind: int, entries: np.ndarray, shards: np.ndarray
) -> Columns:
    """Partition entries by shard and return one packet per non-empty shard."""
    min_shard = shards.min(initial=np.iinfo(np.int64).max)
    offsets = shards - min_shard
    order = np.argsort(
        offsets.astype(np.min_scalar_type(offsets.max(initial=0))), kind="stable"
    )
    entries, shards = entries.take(order, axis=1), shards[order]
    return list(
        zip(*((shards[run.start], kind, pack(entries[:, run])) for run in runs(shards)))
    )


def aggregate_by_document(
    shard: int, doc_ids: np.ndarray, *values: np.ndarray
) -> Columns:
    """Return a packet with the entry count and the sum of each value column per document."""
    doc_idx, unique_ids = pd.factorize(doc_ids)
    sums = (np.bincount(doc_idx, column).astype(float) for column in values)
    return build_packet(shard, SUMS, unique_ids, np.bincount(doc_idx), *sums)


def packets_to_rows(packets: DataFrame, kind: int, schema: str) -> DataFrame:
    """Unpack packets of the given kind into rows of ``bigint`` and ``double`` columns."""
    columns = StructType.fromDDL(schema)
    dtypes = [
        np.float64 if column.dataType == DoubleType() else np.int64
        for column in columns
    ]

    def unpack_batches(batches: Batches) -> Iterator[Columns]:
        for entries in _coalesce_parcels(_iter_rows(batches)):
            yield [
                field.view(dtype) for field, dtype in zip(entries, dtypes, strict=True)
            ]

    return map_batches(packets.where(F.col("kind") == kind), unpack_batches, schema)


@dataclass(frozen=True)
class ShardedTable:
    """Routes requests to a table partitioned into ``count`` shards.

    ``lanes`` is the number of replicas per shard, and each task sends requests to one replica set.
    Replication keeps a small table from limiting parallelism to a few large tasks. A task writes at
    most ``fan_out`` packets at a time. With more shards than that, entries are repacked in
    intermediate shuffle stages, which avoids small packets at any scale.
    """

    count: int
    lanes: int = 1
    fan_out: int = 256

    @property
    def _spans(self) -> list[int]:
        """The number of shards covered by one packet at each shuffle stage, ending with 1."""
        spans = [1]
        while spans[0] * self.fan_out < self.count:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard, ``key % count``, using division as numpy's modulo is much slower."""
        n_shards = np.uint64(self.count)
        multiples = keys // n_shards
        multiples *= n_shards
        return np.subtract(keys, multiples, out=multiples).view(np.int64)

    def send(self, entries: np.ndarray, shards: np.ndarray) -> Columns:
        """Pack entries for the first shuffle stage. Must be called from within a Spark task."""
        replica = TaskContext.get().partitionId() % self.lanes
        return _route_entries(
            entries, shards + replica * self._spans[0] * self.fan_out, self._spans[0]
        )

    def visit(
        self, sent: DataFrame, handler: ShardHandler, tables: DataFrame | None = None
    ) -> DataFrame:
        """Call ``handler(shard, tables_by_kind, requests)`` per shard and return its packets.

        Requests are streamed in chunks, so only the tables must fit in memory. Packets are read in
        a fixed order, so task retries are deterministic. ``SUMS`` packets pass through unchanged.
        """
        for span in self._spans[1:]:
            sent = _map_shards(sent, partial(_relay_entries, span))
        if tables is not None:
            replica = F.explode(F.sequence(F.lit(0), F.lit(self.lanes - 1))).alias(
                "lane"
            )
            replica_shard = (
                F.col("shard")
                + F.col("lane").cast("bigint") * self._spans[0] * self.fan_out
            )
            sent = sent.unionByName(
                tables.select("*", replica)
                .withColumn("shard", replica_shard)
                .drop("lane")
            )
        return _map_shards(sent, handler)

    def gather_sums(self, packets: DataFrame) -> DataFrame:
        """Repartition ``SUMS`` packets with one value column by document and sum the values.

        Before this step, a document has a partial sum from every shard that received its tokens.
        """

        def route_by_document(batches: Batches) -> Iterator[Columns]:
            for entries in _coalesce_parcels(_iter_rows(batches)):
                yield self.send(entries[::2], self.of(hash_sequences(entries[:1])))

        def merge_partial_sums(
            shard: int, _: dict, sent: Iterator[np.ndarray]
        ) -> Iterator[Columns]:
            for doc_ids, values in sent:
                yield aggregate_by_document(shard, doc_ids, values.view(np.float64))

        partial_sums = packets.where(F.col("kind") == SUMS)
        return self.visit(
            map_batches(partial_sums, route_by_document, PACKET_SCHEMA),
            merge_partial_sums,
        )


def _route_entries(entries: np.ndarray, shards: np.ndarray, span: int) -> Columns:
    """Route entries to one shard in their span, chosen by partition id to balance the load."""
    if span == 1:
        return partition_into_packets(SENT, entries, shards)
    relay_shards = shards - shards % span + TaskContext.get().partitionId() % span
    return partition_into_packets(
        SENT, np.vstack([entries, shards.view(np.uint64)]), relay_shards
    )


def _relay_entries(
    span: int, _shard: int, _tables: dict, sent: Iterator[np.ndarray]
) -> Iterator[Columns]:
    for entries in sent:
        yield _route_entries(entries[:-1], entries[-1].view(np.int64), span)


def _map_shards(packets: DataFrame, handler: ShardHandler) -> DataFrame:
    def process_partition(batches: Batches) -> Iterator[Columns]:
        for shard, shard_packets in groupby(_iter_rows(batches), itemgetter(0)):
            tables = {}
            for kind, kind_packets in groupby(shard_packets, itemgetter(1)):
                if kind == SUMS:
                    yield from ([[value] for value in row] for row in kind_packets)
                elif kind == SENT:
                    yield from handler(shard, tables, _coalesce_parcels(kind_packets))
                else:
                    tables[kind] = np.hstack(list(_coalesce_parcels(kind_packets)))

    sorted_packets = packets.repartition("shard").sortWithinPartitions(
        "shard", "kind", "payload"
    )
    return map_batches(sorted_packets, process_partition, PACKET_SCHEMA)


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    return chain.from_iterable(map(tuples, blocks(batches)))


def _coalesce_parcels(packets: Iterable[tuple]) -> Iterator[np.ndarray]:
    """Unpack packets and yield their entries in chunks large enough for efficient vectorisation."""
    buffer, n_entries = [], 0
    for *_, payload in packets:
        buffer.append(deserialize_payload(payload))
        if (n_entries := n_entries + buffer[-1].shape[1]) >= _ENTRIES_PER_BATCH:
            yield np.hstack(buffer)
            buffer, n_entries = [], 0
    if buffer:
        yield np.hstack(buffer)

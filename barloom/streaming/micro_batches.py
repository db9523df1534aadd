"""Stream files from a landing folder and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.runtime.scratch import scratch_scope
from barloom.runtime.session import default_setting
from barloom.sources.store import Store
from barloom.sources.tables import SCHEMAS

_APPLIED_BATCHES = "applied_batches"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Sink:
    """The output path, checkpoint location and trigger interval of a stream.

    With an ``interval`` such as ``1 minute``, the stream runs indefinitely. Without one, it
    processes the available data and stops, which suits scheduled jobs.
    """

    target: str
    checkpoint: str
    interval: str | None = None


def read_landing_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files under ``landing_dir`` using an input table's schema.

    Each micro-batch reads all available files, so a multi-file snapshot, date or delivery is never
    split across batches, provided its folder is moved into place atomically.
    """
    return spark.readStream.schema(SCHEMAS[table]).parquet(
        landing_dir, recursiveFileLookup=True
    )


def start(
    stream: DataFrame, sink: Sink, process_batch: Callable[[DataFrame, Store], object]
) -> StreamingQuery:
    """Start a stream that passes each batch to ``process_batch``, which may commit at most once.

    The batch ID is recorded in the same commit, making writes idempotent: if Spark replays a
    committed batch after a failure, it is not applied again.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = Store(spark, sink.target)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_batch_ids = store.notes.get(_APPLIED_BATCHES, {})
        if last_batch_ids.get(query_id, -1) >= batch_id:
            # A replayed batch must still be computed so that Spark's state store advances.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.noting(
            _APPLIED_BATCHES, {**last_batch_ids, query_id: batch_id}
        ):
            process_batch(batch, store)

    trigger = (
        {"processingTime": sink.interval} if sink.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    # Default to RocksDB: late data is never dropped, so state is unbounded and would outgrow the heap.
    with default_setting(stream.sparkSession, _STATE_STORE_SETTING, _ROCKSDB):
        return writer.start(checkpointLocation=sink.checkpoint)

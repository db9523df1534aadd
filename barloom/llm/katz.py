"""A Katz backoff language model over all n-grams of a corpus, with no pruning.

Each order is a sharded table built from the next lower order. An n-gram is first counted on its
suffix's shard, where the suffix probability is looked up, and then shuffled to its context's shard
to compute the backoff weight. Scoring starts at the highest order: if a token's n-gram is unseen,
the context's backoff weight is applied and the lookup continues at the next lower order.
See Katz, "Estimation of Probabilities from Sparse Data" (1987).

Hot keys are handled separately to prevent skew. An n-gram is frequent if its count exceeds both
1/16 of a shard's tokens and 1/2^20 of all tokens, so each order has at most 2^20 frequent n-grams.
These are broadcast, and the n-grams that extend them are distributed across all shards.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from math import ceil

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import katz_tables as tables
from barloom.llm.katz_tables import OrderSummary, ContextPartitioner, Table
from barloom.llm.parcels import (
    PACKET_SCHEMA,
    SENT,
    SUMS,
    ShardedTable,
    packets_to_rows,
    aggregate_by_document,
)
from barloom.llm.vocabulary import START, Corpus, Vocabulary, build_ngrams, read_blocks
from barloom.llm.words import hash_sequences
from barloom.runtime.files import Location
from barloom.runtime.scratch import materialize, materialize_and_clean_up
from barloom.runtime.sizing import shuffle_partitions
from barloom.runtime.threads import run_concurrently
from barloom.runtime.workers import Batches, Columns, map_batches

_SETTINGS_FILE = "katz.json"
_MAX_BUFFERED_WORD_BATCHES = 32
_MAX_FREQUENT_NGRAMS = 2**20
_FREQUENT_SHARD_FRACTION = 1 / 16


@dataclass(frozen=True)
class _ShardPass:
    """The shards processed in one pass: those where ``shard_id % count == number``."""

    number: int
    count: int

    def holds(self, shard_ids: np.ndarray) -> np.ndarray:
        return ShardedTable(self.count).of(shard_ids.view(np.uint64)) == self.number


@dataclass(frozen=True)
class _StoredOrder:
    """The broadcast summary and shards of one n-gram order, with one DataFrame per pass."""

    summary: Broadcast[OrderSummary]
    parts: dict[_ShardPass, DataFrame]

    @property
    def whole(self) -> DataFrame | None:
        return (
            reduce(DataFrame.unionByName, self.parts.values()) if self.parts else None
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. ``orders[n]`` holds the n-grams; ``orders[0]`` models the unknown word."""

    vocabulary: Vocabulary
    shards: ShardedTable
    orders: list[_StoredOrder]

    def score(self, corpus: Corpus) -> DataFrame:
        """Return ``doc_id, score``: each text's log10 probability, including its end token.

        Out-of-vocabulary words map to a single unknown word. A null or empty text is scored as just
        the end token. Rows with a null id are dropped, and scores for the same id are summed.
        Empty input returns no rows, and a model fitted on an empty corpus scores every document 0.
        """
        if corpus.vocabulary is not self.vocabulary:
            raise ValueError("Encode the corpus with the model's vocabulary")

        def compute_scores() -> DataFrame:
            size = len(self.orders) - 1
            results = [
                self._answer(size, self._first_requests(corpus, shard_pass), part)
                for shard_pass, part in self.orders[size].parts.items()
            ]
            all_results = self._back_off(
                size - 1, reduce(DataFrame.unionByName, results)
            )
            sums = materialize(self.shards.gather_sums(all_results))
            partial_scores = packets_to_rows(
                sums, SUMS, "doc_id bigint, parts bigint, score double"
            )
            return partial_scores.groupBy("doc_id").agg(F.sum("score").alias("score"))

        return materialize_and_clean_up(corpus.stored.sparkSession, compute_scores)

    def save(self, path: str) -> None:
        """Write the model to a new directory, partitioned by order and pass, for ``load_katz``."""
        parts = (
            part.withColumns({"order": F.lit(size), "share": F.lit(shard_pass.number)})
            for size, stored_order in enumerate(self.orders)
            for shard_pass, part in stored_order.parts.items()
        )
        ngrams = reduce(DataFrame.unionByName, parts)
        ngrams.write.partitionBy("order", "share").parquet(f"{path}/ngrams")
        self.vocabulary.words.write.parquet(f"{path}/words")
        settings = {
            "order": len(self.orders) - 1,
            "passes": len(self.orders[-1].parts),
            "shards": self.shards.count,
            "lower_case": self.vocabulary.codes.value.lower_case,
            "max_ranked": self.vocabulary.max_ranked,
        }
        Location(ngrams.sparkSession, path).publish_text(
            _SETTINGS_FILE, json.dumps(settings)
        )

    def _first_requests(self, corpus: Corpus, share: _ShardPass) -> DataFrame:
        """Build one pass's lookup requests: each token's highest-order n-gram and document id."""
        size = len(self.orders) - 1
        summary = self.orders[-1].summary
        shards = self.shards

        def build_requests(batches: Batches) -> Iterator[Columns]:
            for tokens, doc_ids in read_blocks(batches):
                ngrams = build_ngrams(tokens, size)
                shard_ids = summary.value.route(ngrams, doc_ids[None])
                in_pass = np.flatnonzero(share.holds(shard_ids))
                yield shards.send(
                    np.vstack([ngrams.take(in_pass, axis=1), doc_ids[in_pass]]),
                    shard_ids[in_pass],
                )

        return map_batches(corpus.stored, build_requests, PACKET_SCHEMA)

    def _back_off(self, size: int, results: DataFrame) -> DataFrame:
        """Recursively resolve the higher order's backoff requests and union all the results."""
        if size == 0:
            return results
        requests = results.where(F.col("kind") == SENT)
        lower_results = self._answer(size, requests, self.orders[size].whole)
        return results.unionByName(self._back_off(size - 1, lower_results))

    def _answer(
        self, size: int, requests: DataFrame, order_packets: DataFrame
    ) -> DataFrame:
        """Sum log probabilities and log backoff weights by document.

        Unseen n-grams are forwarded as requests to the next lower order.
        """
        summary = self.orders[size].summary
        lower_summary = self.orders[size - 1].summary
        shards = self.shards

        def score_shard(
            shard_id: int, shard_data: dict, request_batches: Iterator[np.ndarray]
        ) -> Iterator[Columns]:
            table = summary.value.open(shard_data)
            # Missing keys get index -1, so append a neutral factor of 1 at that position.
            probabilities = np.append(
                summary.value.probability(table.counts, table.totals), 1
            )
            weights = np.append(table.weights, 1)
            for entries in request_batches:
                indices = table.grams.get_indexer(hash_sequences(entries[:-1]))
                unseen = entries.compress(indices < 0, axis=1)
                factors = probabilities[indices]
                factors[indices < 0] = weights[
                    table.contexts.get_indexer(hash_sequences(unseen[:-2]))
                ]
                yield aggregate_by_document(shard_id, entries[-1], np.log10(factors))
                if size > 1:
                    yield shards.send(
                        unseen[1:], lower_summary.value.route(unseen[1:-1], unseen[-1:])
                    )

        shard_tables = order_packets.where(
            F.col("kind").isin(tables.CONTEXTS, tables.FOLLOWERS)
        )
        return materialize(shards.visit(requests, score_shard, shard_tables))


def fit_katz(
    corpus: Corpus, order: int = 3, shard_tokens: int = 2**20, passes: int = 4
) -> KatzModel:
    """Fit a model on all n-grams up to ``order``. The vocabulary must be built from this corpus.

    Each shard holds the n-grams of about ``shard_tokens`` tokens. The highest order is the largest,
    so its shards are built and queried in ``passes`` passes. Neither setting affects the results;
    they limit memory per task and the shuffle files on disk at any one time.
    """
    if min(order, shard_tokens, passes) < 1:
        raise ValueError("The order, the shard size and the passes must be at least 1")
    spark = corpus.stored.sparkSession
    n_tokens = corpus.vocabulary.n_tokens
    shards = ShardedTable(max(ceil(n_tokens / shard_tokens), shuffle_partitions(spark)))
    frequency_threshold = n_tokens * max(
        _FREQUENT_SHARD_FRACTION / shards.count, 1 / _MAX_FREQUENT_NGRAMS
    )
    build_part = partial(_build_pass_shards, corpus, frequency_threshold)
    return _build_orders(corpus.vocabulary, shards, order, passes, build_part)


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    """Load a saved model. Encode documents with its ``vocabulary`` before scoring them."""
    settings = json.loads((Location(spark, path) / _SETTINGS_FILE).read_text())
    words = spark.read.parquet(f"{path}/words")
    vocabulary = Vocabulary.from_counts(
        words, settings["lower_case"], settings["max_ranked"]
    )
    ngrams = spark.read.schema(f"{PACKET_SCHEMA}, order int, share int").parquet(
        f"{path}/ngrams"
    )

    def read_part(size: int, share: _ShardPass, *_: object) -> DataFrame:
        partition_filter = (F.col("order") == size) & (F.col("share") == share.number)
        return ngrams.where(partition_filter).drop("order", "share")

    return _build_orders(
        vocabulary,
        ShardedTable(settings["shards"]),
        settings["order"],
        settings["passes"],
        read_part,
    )


def _build_orders(
    vocabulary: Vocabulary,
    shards: ShardedTable,
    order: int,
    passes: int,
    get_part: Callable[[int, _ShardPass, _StoredOrder, ContextPartitioner], DataFrame],
) -> KatzModel:
    """Build orders from unigrams up. Frequent n-grams become the next order's hot contexts."""
    broadcast = vocabulary.words.sparkSession.sparkContext.broadcast
    orders = [_StoredOrder(broadcast(tables.unknown_word_order(shards)), {})]
    for size in range(1, order + 1):
        start_context = hash_sequences(np.full((size - 1, 1), START, np.uint64))
        hot_contexts = pd.Index(
            np.union1d(orders[-1].summary.value.common.grams, start_context)
        )
        partitioner, n_passes = ContextPartitioner(shards, hot_contexts), (
            passes if size == order else 1
        )
        shard_passes = (_ShardPass(number, n_passes) for number in range(n_passes))
        parts = {
            shard_pass: get_part(size, shard_pass, orders[-1], partitioner)
            for shard_pass in shard_passes
        }
        summary = _summarise_order(
            reduce(DataFrame.unionByName, parts.values()), partitioner
        )
        orders.append(_StoredOrder(broadcast(summary), parts))
    return KatzModel(vocabulary, shards, orders)


def _build_pass_shards(
    corpus: Corpus,
    common_count: float,
    size: int,
    share: _ShardPass,
    lower: _StoredOrder,
    placement: ContextPartitioner,
) -> DataFrame:
    """Build one pass's shards for the n-grams of order ``size``."""
    lower_summary = lower.summary
    shards = placement.shards
    codes = corpus.vocabulary.codes

    def route_by_suffix(ngram_counts: np.ndarray) -> Columns:
        return shards.send(
            ngram_counts,
            lower_summary.value.route(ngram_counts[1:-1], ngram_counts[:-1]),
        )

    def emit_unigram_counts(batches: Batches) -> Iterator[Columns]:
        while buffered := list(islice(batches, _MAX_BUFFERED_WORD_BATCHES)):
            word_counts = np.hstack([batch.columns for batch in buffered]).view(
                np.uint64
            )
            word_counts[0] = codes.value.of(word_counts[0])
            yield route_by_suffix(
                word_counts.compress(share.holds(placement.of(word_counts[:1])), axis=1)
            )

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        for tokens, _ in read_blocks(batches):
            ngrams = build_ngrams(tokens, size)
            if share.count > 1:
                ngrams = ngrams.compress(share.holds(placement.of(ngrams)), axis=1)
            yield route_by_suffix(
                tables.aggregate_ngram_counts(
                    [np.vstack([ngrams, np.ones_like(ngrams[0])])]
                )
            )

    def join_suffix_stats(
        _: int, shard_data: dict, batches: Iterator[np.ndarray]
    ) -> Iterator[Columns]:
        ngram_counts = tables.aggregate_ngram_counts(batches)
        table = lower_summary.value.open(shard_data)
        suffix_indices = table.grams.get_indexer(hash_sequences(ngram_counts[1:-1]))
        suffix_stats = np.stack(
            [table.counts[suffix_indices], table.totals[suffix_indices]]
        ).astype(np.uint64)
        yield shards.send(
            np.vstack([ngram_counts, suffix_stats]), placement.of(ngram_counts[:-1])
        )

    def build_shard(
        shard_id: int, _: dict, batches: Iterator[np.ndarray]
    ) -> Iterator[Columns]:
        entries = np.hstack(list(batches))
        suffix_probs = lower_summary.value.probability(*entries[-2:])
        return tables.serialize_shard(
            shard_id, entries[:-2], suffix_probs, placement.wide, common_count
        )

    if size == 1:
        partial_counts = map_batches(
            corpus.vocabulary.words, emit_unigram_counts, PACKET_SCHEMA
        )
    else:
        partial_counts = map_batches(corpus.stored, count_ngrams, PACKET_SCHEMA)
    return materialize(
        shards.visit(
            shards.visit(partial_counts, join_suffix_stats, lower.whole), build_shard
        )
    )


def _summarise_order(
    order_packets: DataFrame, placement: ContextPartitioner
) -> OrderSummary:
    """Aggregate per-shard statistics into an order summary.

    The data collected to the driver is bounded: six counts plus the frequent keys.
    """
    is_stats = F.col("kind").isin(tables.SPECTRUM, tables.WIDE_PARTS, tables.COMMON)
    shard_stats = materialize(order_packets.where(is_stats).hint("rebalance"))
    count_columns = [f"n{count}" for count in range(1, tables.MAX_DISCOUNTED_COUNT + 1)]
    count_schema = ", ".join(f"{name} bigint" for name in ["seen", *count_columns])
    partial_stats = packets_to_rows(
        shard_stats, tables.WIDE_PARTS, f"context bigint, taken double, {count_schema}"
    )
    sums = (F.sum(name).alias(name) for name in ["taken", "seen", *count_columns])
    spectra = packets_to_rows(
        shard_stats, tables.SPECTRUM, "place bigint, grams bigint"
    )
    spectrum_bins, hot_stats, frequent = run_concurrently(
        order_packets.sparkSession,
        [
            spectra.groupBy("place").agg(F.sum("grams").alias("grams")).toArrow,
            partial_stats.groupBy("context").agg(*sums).toArrow,
            packets_to_rows(
                shard_stats, tables.COMMON, "gram bigint, context bigint, count bigint"
            ).toArrow,
        ],
    )
    spectrum = np.zeros(tables.MAX_DISCOUNTED_COUNT + 1)
    spectrum[spectrum_bins["place"].to_numpy()] = spectrum_bins["grams"].to_numpy()
    discounts = tables.good_turing_discounts(spectrum)
    discount_sums = sum(
        hot_stats[name].to_numpy() * discount
        for name, discount in zip(count_columns, discounts[1:])
    )
    totals, weights = tables.normalise(
        hot_stats["seen"].to_numpy(), discount_sums, 1 - hot_stats["taken"].to_numpy()
    )
    contexts, ngrams, ngram_contexts = (
        pd.Index(keys.to_numpy().astype(np.uint64))
        for keys in (hot_stats["context"], frequent["gram"], frequent["context"])
    )
    counts = frequent["count"].to_numpy()
    ngram_totals = totals[contexts.get_indexer(ngram_contexts)]
    return OrderSummary(
        placement,
        discounts,
        Table(ngrams, counts, ngram_totals, contexts, totals, weights),
    )

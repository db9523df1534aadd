"""Interpolated modified Kneser-Ney language model, scored by joining against sharded counts.

    P(w | h) = (count(h w) - D(count)) / total(h) + backoff(h) * P(w | h without its first word)

Lower orders use continuation counts: the number of distinct words that precede the n-gram. Each
order has three discounts, for counts of 1, 2 and 3+; ``backoff`` is the probability mass they free.
See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

All n-grams needed to score a token share the same second-to-last word. Counts are sharded by that
word, so a single join covers every order. Unigrams and the counts for hot keys (the few words
frequent enough to skew a shard) are broadcast instead. The broadcast size is bounded by the size of
the training text, which the caller must limit; the scored text can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import blocks
from barloom.llm.parcels import (
    PACKET_SCHEMA,
    SUMS,
    ShardedTable,
    packets_to_rows,
    partition_into_packets,
    aggregate_by_document,
)
from barloom.llm.tables import select_doc_texts
from barloom.llm.vocabulary import (
    END,
    START,
    UNKNOWN,
    Vocabulary,
    WordCodes,
    build_ngrams,
    get_token_doc_ids,
)
from barloom.llm.words import hash_sequences
from barloom.runtime.scratch import materialize, scratch_folder, scratch_scope
from barloom.runtime.workers import Batches, Columns, map_batches

_ALL_WORDS = 2**31 - 8
# A word is a hot key if it would account for more than this fraction of a shard's requests.
_FREQUENT_FRACTION = 1 / 8
_TEXT_BYTES_PER_JOIN = 32 * 2**20


def modified_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the frequencies of counts 1 to 4.

    Falls back to half the count when sparse data puts an estimate out of range.
    """
    counts = np.arange(1, 4)
    with np.errstate(divide="ignore", invalid="ignore"):
        base = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimate = (
            counts - (counts + 1) * base * count_of_counts[1:] / count_of_counts[:-1]
        )
    is_valid = (estimate > 0) & (estimate < counts)
    return np.concatenate([[0], np.where(is_valid, estimate, counts / 2)])


class _OrderTable:
    """Probability lookup table for one n-gram order, built from a matrix of words and counts.

    The matrix may cover a subset of contexts, but must include every n-gram of those contexts.
    """

    def __init__(self, ngram_counts: np.ndarray, discounts: np.ndarray) -> None:
        counts = ngram_counts[-1].astype(np.intp)
        ngram_discounts = discounts[np.minimum(counts, len(discounts) - 1)]
        context_idx, contexts = pd.factorize(hash_sequences(ngram_counts[:-2]))
        totals = np.bincount(context_idx, counts)
        self._size = len(ngram_counts) - 1
        self._grams = pd.Index(hash_sequences(ngram_counts[:-1]))
        self._contexts = pd.Index(contexts)
        # Missing keys map to index -1, so append defaults: probability 0 and backoff weight 1.
        self._shares = np.append((counts - ngram_discounts) / totals[context_idx], 0)
        self._rests = np.append(np.bincount(context_idx, ngram_discounts) / totals, 1)

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        suffixes = ngrams[-self._size :]
        discounted_probs = self._shares[
            self._grams.get_indexer(hash_sequences(suffixes))
        ]
        return (
            discounted_probs
            + self._rests[self._contexts.get_indexer(hash_sequences(suffixes[:-1]))]
            * lower_order_probs
        )


@dataclass(frozen=True)
class _ModelSummary:
    """Broadcast model state: discounts by order, unigrams by word code, and hot-key counts."""

    discounts: Mapping[int, np.ndarray]
    unigrams: np.ndarray
    is_common: np.ndarray
    counted: Mapping[int, np.ndarray]

    @cached_property
    def orders(self) -> list[_OrderTable]:
        return self.orders_of(self.counted)

    def orders_of(self, counts_by_size: Mapping[int, np.ndarray]) -> list[_OrderTable]:
        return [
            _OrderTable(counts_by_size[size], self.discounts[size])
            for size in sorted(counts_by_size)
        ]

    def log_probabilities(
        self, ngrams: np.ndarray, order_tables: list[_OrderTable]
    ) -> np.ndarray:
        probabilities = self.unigrams[ngrams[-1].astype(np.intp)]
        for table in order_tables:
            probabilities = table.interpolate(ngrams, probabilities)
        return np.log10(probabilities)


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. ``counts`` holds packets of n-gram counts whose kind is the n-gram size."""

    order: int
    shards: int
    codes: Broadcast[WordCodes]
    common: Broadcast[_ModelSummary]
    counts: DataFrame

    def score(self, docs: DataFrame, text_bytes: int | None = None) -> DataFrame:
        """Return ``doc_id, n_tokens, score``: each text's log10 probability, end token included.

        ``text_bytes`` is the total text size and determines the number of replicas per shard; it is
        computed if omitted. Null or empty text is scored as a single end token. Rows with a null id
        are dropped, and results for duplicate ids are summed.
        """
        texts = select_doc_texts(docs)
        if text_bytes is None:
            text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        sharded_table = ShardedTable(
            self.shards, max(ceil(text_bytes / self.shards / _TEXT_BYTES_PER_JOIN), 1)
        )
        order = self.order
        codes_bc = self.codes
        summary_bc = self.common

        def score_or_route_ngrams(batches: Batches) -> Iterator[Columns]:
            for block in blocks(batches):
                tokens = _encode_for_scoring(block["text"], codes_bc.value)
                doc_ids = get_token_doc_ids(tokens, block["doc_id"].to_numpy())
                entries = np.vstack([build_ngrams(tokens, order), doc_ids])
                is_hot_key = summary_bc.value.is_common[entries[-3].astype(np.intp)]
                local, remote = (
                    entries.compress(mask, axis=1) for mask in (is_hot_key, ~is_hot_key)
                )
                scores = summary_bc.value.log_probabilities(
                    local[:-1], summary_bc.value.orders
                )
                yield aggregate_by_document(
                    TaskContext.get().partitionId(), local[-1], scores
                )
                yield sharded_table.send(remote, sharded_table.of(remote[-3]))

        def score_shard(
            shard: int, counts_by_size: dict, requests: Iterator[np.ndarray]
        ) -> Iterator[Columns]:
            order_tables = summary_bc.value.orders_of(counts_by_size)
            for entries in requests:
                scores = summary_bc.value.log_probabilities(entries[:-1], order_tables)
                yield aggregate_by_document(shard, entries[-1], scores)

        partial_sums = sharded_table.visit(
            map_batches(texts, score_or_route_ngrams, PACKET_SCHEMA),
            score_shard,
            self.counts,
        )
        return (
            packets_to_rows(
                materialize(partial_sums),
                SUMS,
                "doc_id bigint, n_tokens bigint, score double",
            )
            .groupBy("doc_id")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("score").alias("score"))
        )


def fit_kneser_ney(docs: DataFrame, order: int = 3, shards: int = 16) -> KneserNeyModel:
    """Train a model on rows of ``doc_id, text``, preserving case and punctuation."""
    if order < 2 or shards < 1:
        raise ValueError("The order must be at least 2, and there must be a shard")

    def shard_counts(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for size, ngram_counts in _group_by_ngram_size(batch).items():
                yield partition_into_packets(
                    size, ngram_counts, ShardedTable(shards).of(ngram_counts[-3])
                )

    spark = docs.sparkSession
    counts_path = scratch_folder(spark, "counts")
    with scratch_scope():
        texts = materialize(select_doc_texts(docs))
        vocabulary = Vocabulary.of(texts, lower_case=False, max_ranked=_ALL_WORDS)
        counts = _compute_adjusted_counts(texts, vocabulary.codes, order)
        is_hot_key = (
            vocabulary.codes.value.counts
            > _FREQUENT_FRACTION * vocabulary.n_tokens / shards
        )
        is_hot_key[[START, UNKNOWN]] = True
        should_broadcast = (F.col("size") == 1) | F.col("back1").isin(
            np.flatnonzero(is_hot_key).tolist()
        )
        summary = _summarise_model(
            counts.where(should_broadcast),
            _estimate_discounts(counts, order),
            is_hot_key,
        )
        sorted_counts = counts.where(~should_broadcast).sortWithinPartitions(
            "size", F.col("back1") % shards
        )
        map_batches(sorted_counts, shard_counts, PACKET_SCHEMA).write.mode(
            "append"
        ).parquet(counts_path)
    summary_bc = spark.sparkContext.broadcast(summary)
    sharded_counts = spark.read.parquet(counts_path)
    return KneserNeyModel(order, shards, vocabulary.codes, summary_bc, sharded_counts)


def _estimate_discounts(counts: DataFrame, order: int) -> dict[int, np.ndarray]:
    count_of_counts = np.zeros((order + 1, 4))
    histogram = (
        counts.where(F.col("count") <= 4).groupBy("size", "count").agg(F.count("*"))
    )
    for size, count, n_ngrams in histogram.collect():
        count_of_counts[size, count - 1] = n_ngrams
    return {
        size: modified_discounts(count_of_counts[size]) for size in range(1, order + 1)
    }


def _summarise_model(
    counts: DataFrame, discounts: Mapping, is_hot_key: np.ndarray
) -> _ModelSummary:
    """Build the model state to broadcast.

    The base distribution is uniform over the vocabulary plus the end and unknown tokens.
    """
    counts_by_size = _group_by_ngram_size(counts.toArrow())
    unigrams = np.full(len(is_hot_key), 1 / (len(is_hot_key) - 1))
    if 1 in counts_by_size:
        all_codes = np.arange(len(is_hot_key), dtype=np.uint64)[None]
        unigrams = _OrderTable(counts_by_size.pop(1), discounts[1]).interpolate(
            all_codes, unigrams
        )
    return _ModelSummary(discounts, unigrams, is_hot_key, counts_by_size)


def _encode_for_scoring(texts: pa.Array, codes: WordCodes) -> np.ndarray:
    """Encode texts as vocabulary codes, mapping unseen words and consecutive repeats to UNKNOWN.

    Without the repeat penalty, "the the the" would be among the highest-scoring texts.
    """
    tokens = codes.tokens(texts)
    is_repeat = np.concatenate([[False], tokens[1:] == tokens[:-1]]) & (tokens != END)
    tokens[is_repeat | (tokens >= len(codes.counts))] = UNKNOWN
    return tokens


def _compute_adjusted_counts(
    texts: DataFrame, codes_bc: Broadcast[WordCodes], order: int
) -> DataFrame:
    """Return ``size, count`` and word columns for each n-gram, where ``back0`` is the last word."""
    word_cols = [f"back{offset}" for offset in reversed(range(order))]

    def extract_ngrams(batches: Batches) -> Iterator[Columns]:
        for block in blocks(batches):
            yield build_ngrams(codes_bc.value.tokens(block["text"]), order).astype(
                np.int32
            )

    ngrams = map_batches(
        texts, extract_ngrams, ", ".join(f"{name} int" for name in word_cols)
    )
    count_dfs = [ngrams.groupBy(*word_cols).count().withColumn("size", F.lit(order))]
    for size in reversed(range(1, order)):
        # Only START can precede START, so n-grams that begin with it keep their raw count.
        count = F.when(F.col(word_cols[-size]) == START, F.sum("count")).otherwise(
            F.count("*")
        )
        lower_order_counts = (
            count_dfs[-1].groupBy(*word_cols[-size:]).agg(count.alias("count"))
        )
        count_dfs.append(lower_order_counts.withColumn("size", F.lit(size)))
    all_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    return materialize(all_counts.fillna(START))


def _group_by_ngram_size(counts: pa.Table | pa.RecordBatch) -> dict[int, np.ndarray]:
    """Group adjusted counts into one matrix of words and counts per n-gram size."""
    sizes = counts["size"].to_numpy()
    matrix = np.stack(
        [column.to_numpy() for column in counts.drop_columns(["size"]).columns]
    )
    return {
        size: matrix[-size - 1 :, sizes == size].astype(np.uint64, order="C")
        for size in np.unique(sizes).tolist()
    }

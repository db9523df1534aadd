"""Building a vocabulary from word counts, and encoding texts as sequences of word codes.

A text's tokens are its words followed by one ``END`` token. Each word is identified by a 63-bit
hash. The most frequent words, at most about a million, are broadcast and get a shorter code based
on their rank; every other word uses its hash as its code, so vocabulary size is unbounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import blocks
from barloom.llm.parcels import pack, deserialize_payload
from barloom.llm.tables import select_doc_texts
from barloom.llm.words import hash_words
from barloom.runtime.scratch import materialize
from barloom.runtime.workers import Batches, Columns, map_batches, tuples

START, END, UNKNOWN, FIRST_WORD = range(4)

_HASHED_FLAG = np.uint64(2**63)
_BLOCKS_PER_COUNT_BATCH = 6


@dataclass(frozen=True)
class WordCodes:
    """The hashes of the most frequent words in rank order, and token counts by short code."""

    lower_case: bool
    ranked: pd.Index
    counts: np.ndarray

    def tokens(self, texts: pa.Array) -> np.ndarray:
        """Encode texts as one flat array of codes, with ``END`` after each text."""
        hashes, end_offsets = _hash_and_flag_words(texts, self.lower_case)
        return np.insert(self.of(hashes), end_offsets, END)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        rank = self.ranked.get_indexer(hashes)
        return np.where(rank >= 0, (FIRST_WORD + rank).astype(np.uint64), hashes)


@dataclass(frozen=True)
class Vocabulary:
    """A table of word counts, with totals over all tokens, including ``END`` tokens."""

    words: DataFrame
    codes: Broadcast[WordCodes]
    n_tokens: int
    n_distinct: int
    max_ranked: int

    @staticmethod
    def of(
        docs: DataFrame, lower_case: bool = True, max_ranked: int = 2**20
    ) -> Vocabulary:
        """Build a vocabulary from all rows of ``doc_id, text``, with optional ASCII lowercasing."""

        def count_words(batches: Batches) -> Iterator[Columns]:
            hashed = (
                _hash_and_flag_words(block["text"], lower_case)
                for block in blocks(batches)
            )
            while chunk := list(islice(hashed, _BLOCKS_PER_COUNT_BATCH)):
                hashes, end_offsets = map(np.concatenate, zip(*chunk))
                yield np.unique(hashes.view(np.int64), return_counts=True)
                yield [END], [len(end_offsets)]

        partial_counts = map_batches(
            select_doc_texts(docs).select("text"),
            count_words,
            "word bigint, count bigint",
        )
        word_counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        return Vocabulary.from_counts(word_counts, lower_case, max_ranked)

    @staticmethod
    def from_counts(
        word_counts: DataFrame, lower_case: bool, max_ranked: int
    ) -> Vocabulary:
        """Build a vocabulary from word counts, ranking the most frequent words.

        The count cutoff is the smallest power of two that leaves at most ``max_ranked`` words.
        """
        magnitude = F.floor(F.log2("count"))
        end_count = F.sum(F.when(F.col("word") == END, F.col("count")).otherwise(0))
        buckets = (
            word_counts.groupBy(magnitude)
            .agg(F.count("*"), F.sum("count"), end_count)
            .collect()
        )
        n_distinct = 0
        n_tokens = 0
        n_ends = 0
        min_magnitude = float("inf")
        for bucket_magnitude, bucket_distinct, bucket_tokens, bucket_ends in sorted(
            buckets, reverse=True
        ):
            n_distinct += bucket_distinct
            n_tokens += bucket_tokens
            n_ends += bucket_ends
            min_magnitude = (
                bucket_magnitude if n_distinct <= max_ranked else min_magnitude
            )
        ranked = word_counts.where(
            (magnitude >= min_magnitude) & (F.col("word") != END)
        ).toArrow()
        ranked = ranked.sort_by([("count", "descending"), ("word", "ascending")])
        codes = WordCodes(
            lower_case,
            pd.Index(ranked["word"].to_numpy().astype(np.uint64)),
            np.concatenate([[0, n_ends, 0], ranked["count"].to_numpy()]),
        )
        broadcast_codes = word_counts.sparkSession.sparkContext.broadcast(codes)
        return Vocabulary(
            word_counts, broadcast_codes, n_tokens, n_distinct, max_ranked
        )

    def encode(self, docs: DataFrame) -> Corpus:
        """Encode and materialize the documents, using about two bytes per token."""
        codes = self.codes

        def encode_batches(batches: Batches) -> Iterator[Columns]:
            for block in blocks(batches):
                doc_ids = block["doc_id"].to_numpy().view(np.uint64)
                yield [pack(doc_ids[None])], [
                    pack(codes.value.tokens(block["text"])[None])
                ]

        encoded = map_batches(
            select_doc_texts(docs), encode_batches, "doc_ids binary, tokens binary"
        )
        return Corpus(self, materialize(encoded))


@dataclass(frozen=True)
class Corpus:
    """Documents encoded with one vocabulary; each row of ``stored`` holds a block of documents."""

    vocabulary: Vocabulary
    stored: DataFrame

    def union(self, other: Corpus) -> Corpus:
        if other.vocabulary is not self.vocabulary:
            raise ValueError("Both corpora must be encoded with one vocabulary")
        return replace(self, stored=self.stored.unionByName(other.stored))

    def unigram_scores(self) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score``, a baseline that any model should beat.

        The score is the unigram log10 probability with add-0.5 smoothing over the vocabulary and
        the unknown word. Rare words are scored by joining with the full word count table.
        """
        codes = self.vocabulary.codes
        smoothed_total = self.vocabulary.n_tokens + 0.5 * (
            self.vocabulary.n_distinct + 1
        )

        def score_frequent_words(batches: Batches) -> Iterator[Columns]:
            counts = codes.value.counts
            log_probability = np.log10((counts + 0.5) / smoothed_total)
            for tokens, doc_ids in read_blocks(batches):
                is_rare = tokens >= _HASHED_FLAG
                end_positions = np.flatnonzero(tokens == END)
                short_codes = tokens[~is_rare].astype(np.int64)
                doc_indices = np.cumsum(short_codes == END) - (short_codes == END)
                rare_offsets = np.concatenate([[0], np.cumsum(is_rare)[end_positions]])
                yield (
                    doc_ids[end_positions].view(np.int64),
                    np.bincount(doc_indices),
                    np.bincount(doc_indices, counts[short_codes] > 0).astype(np.int64),
                    np.bincount(doc_indices, log_probability[short_codes]),
                    pa.ListArray.from_arrays(
                        rare_offsets, tokens[is_rare].view(np.int64)
                    ),
                )

        schema = "doc_id bigint, tokens bigint, known bigint, score double, rare array<bigint>"
        partial_scores = materialize(
            map_batches(self.stored, score_frequent_words, schema)
        )
        count = F.coalesce("count", F.lit(0))
        rare_scores = (
            partial_scores.select("doc_id", F.explode("rare").alias("word"))
            .join(self.vocabulary.words, "word", "left")
            .select(
                "doc_id",
                F.lit(1).alias("tokens"),
                (count > 0).cast("int").alias("known"),
                F.log10((count + 0.5) / smoothed_total).alias("score"),
            )
        )
        return (
            rare_scores.unionByName(partial_scores.drop("rare"))
            .groupBy("doc_id")
            .agg(
                F.sum("tokens").alias("n_tokens"),
                F.sum("known").alias("n_known"),
                F.sum("score").alias("base_score"),
            )
        )


def read_blocks(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Deserialize stored corpus rows, yielding each block's tokens and per-token document ids."""
    for block in blocks(batches):
        for packed_ids, packed_tokens in tuples(block):
            tokens = deserialize_payload(packed_tokens)[0]
            yield tokens, get_token_doc_ids(tokens, deserialize_payload(packed_ids)[0])


def get_token_doc_ids(tokens: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the document id of each token."""
    return np.repeat(
        doc_ids.view(np.uint64), np.diff(np.flatnonzero(tokens == END), prepend=-1)
    )


def build_ngrams(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token as a column, left-padding each text with ``START``."""
    ngrams = np.empty((order, len(tokens)), np.uint64)
    ngrams[-1] = tokens
    doc_starts = np.concatenate([[0], np.flatnonzero(tokens[:-1] == END) + 1])
    for position in reversed(range(order - 1)):
        ngrams[position, 1:] = ngrams[position + 1, :-1]
        ngrams[position, doc_starts] = START
    return ngrams


def _hash_and_flag_words(
    texts: pa.Array, lower_case: bool
) -> tuple[np.ndarray, np.ndarray]:
    hashes, end_offsets = hash_words(pc.ascii_lower(texts) if lower_case else texts)
    return hashes | _HASHED_FLAG, end_offsets

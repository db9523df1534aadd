"""Katz backoff computations for a single shard of one n-gram order.

The probability of a seen n-gram is its discounted count divided by its context's total. The
discounted mass is redistributed to unseen words in proportion to their lower-order probabilities:

    weight(h) = (1 - sum of P(w | h)) / (1 - sum of P(w | h without its first word))

Both sums are over the words seen after ``h``, so every distribution sums to exactly one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from barloom.llm.parcels import ShardedTable, build_packet
from barloom.llm.words import group_keys, hash_sequences
from barloom.runtime.workers import Columns

# Counts up to this value are discounted; Katz found larger counts reliable.
MAX_DISCOUNTED_COUNT = 5
# Packet kinds in a stored order. The last three are read once, to build the order summary.
CONTEXTS, FOLLOWERS, SPECTRUM, WIDE_PARTS, COMMON = range(1, 6)

_FALLBACK_DISCOUNT = 0.5


def good_turing_discounts(spectrum: np.ndarray) -> np.ndarray:
    """Return the discounts to subtract from counts of 0, 1, ..., 6 or more.

    ``spectrum`` holds the number of n-grams seen 1 to 6 times. A discount falls back to 0.5 when
    small or heavily duplicated data puts Katz's formula out of range.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        adjusted_counts = (counts + 1) * spectrum[1:] / spectrum[:-1]
        cutoff_ratio = (MAX_DISCOUNTED_COUNT + 1) * spectrum[-1] / spectrum[0]
        discounts = (counts - adjusted_counts) / (1 - cutoff_ratio)
    is_valid = (discounts > 0) & (discounts < counts) & (cutoff_ratio < 1)
    return np.concatenate([[0], np.where(is_valid, discounts, _FALLBACK_DISCOUNT), [0]])


def lookup_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return discounts[np.minimum(counts, len(discounts) - 1).astype(np.intp)]


def normalise(
    context_counts: np.ndarray, discount_sums: np.ndarray, unseen_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total count and backoff weight.

    ``unseen_mass`` is the lower-order probability mass of words not seen after the context. A
    context with no discounted counts would leave no mass for backoff, so its total is incremented.
    """
    totals = context_counts + (discount_sums == 0)
    return totals, (discount_sums + (discount_sums == 0)) / totals / unseen_mass


@dataclass(frozen=True)
class Table:
    """N-gram and context statistics, indexed by 64-bit hash keys."""

    grams: pd.Index
    counts: np.ndarray
    totals: np.ndarray
    contexts: pd.Index
    context_totals: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ContextPartitioner:
    """Assigns n-grams to shards by context, splitting hot contexts (``wide``) across shards."""

    shards: ShardedTable
    wide: pd.Index

    def of(self, ngrams: np.ndarray) -> np.ndarray:
        return self.shards.of(self.keys(ngrams)[0])

    def keys(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's partition key, and the indices of n-grams with a hot context.

        The key is the context hash, or the hash of the full n-gram if the context is hot.
        """
        keys = hash_sequences(ngrams[:-1])
        candidates = np.flatnonzero(
            self._wide_endings.take(keys.astype(np.uint16), mode="clip")
        )
        hot_indices = candidates[self.wide.get_indexer(keys[candidates]) >= 0]
        keys[hot_indices] = hash_sequences(
            ngrams[-1][hot_indices][None], keys[hot_indices]
        )
        return keys, hot_indices

    @cached_property
    def _wide_endings(self) -> np.ndarray:
        """A bitmap of the hot keys' low 16 bits, which rejects most other keys without a lookup."""
        bitmap = np.zeros(2**16, bool)
        bitmap[self.wide.to_numpy().astype(np.uint16)] = True
        return bitmap


@dataclass(frozen=True)
class OrderSummary:
    """An order's discounts, hot contexts and frequent n-grams, broadcast to every task."""

    placement: ContextPartitioner
    cuts: np.ndarray
    common: Table

    def route(self, ngrams: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the shard to query for each n-gram.

        Frequent n-grams are available on every shard, so their lookups are salted to avoid skew.
        """
        if not len(ngrams):
            return self.placement.shards.of(hash_sequences(salts))
        keys, hot_indices = self.placement.keys(ngrams)
        frequent_indices = hot_indices[
            self.common.grams.get_indexer(keys[hot_indices]) >= 0
        ]
        keys[frequent_indices] = hash_sequences(salts.take(frequent_indices, axis=1))
        return self.placement.shards.of(keys)

    def probability(self, counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return (counts - lookup_discounts(counts, self.cuts)) / totals

    def open(self, shard_data: dict[int, np.ndarray]) -> Table:
        """Deserialize a shard and merge in the frequent n-grams and hot contexts."""
        if not shard_data:
            return self.common
        context_words, (sizes, unseen_mass) = (
            shard_data[CONTEXTS][:-2],
            shard_data[CONTEXTS][-2:],
        )
        next_words, counts = shard_data[FOLLOWERS]
        context_indices = np.repeat(np.arange(len(sizes)), sizes.astype(np.intp))
        context_counts = np.bincount(context_indices, counts)
        discount_sums = np.bincount(
            context_indices, lookup_discounts(counts, self.cuts)
        )
        totals, weights = normalise(
            context_counts, discount_sums, unseen_mass.view(np.float64)
        )
        context_keys = hash_sequences(context_words)
        hot_indices = self.common.contexts.get_indexer(context_keys)
        totals[hot_indices >= 0] = self.common.context_totals[
            hot_indices[hot_indices >= 0]
        ]
        ngram_keys = hash_sequences(next_words[None], context_keys[context_indices])
        is_local = self.common.grams.get_indexer(ngram_keys) < 0
        return Table(
            pd.Index(np.concatenate([self.common.grams, ngram_keys[is_local]])),
            np.concatenate([self.common.counts, counts[is_local]]),
            np.concatenate([self.common.totals, totals[context_indices[is_local]]]),
            pd.Index(
                np.concatenate([self.common.contexts, context_keys[hot_indices < 0]])
            ),
            np.concatenate([self.common.context_totals, totals[hot_indices < 0]]),
            np.concatenate([self.common.weights, weights[hot_indices < 0]]),
        )


def unknown_word_order(shards: ShardedTable) -> OrderSummary:
    """Return the order that unigrams back off to, with all probability mass on the unknown word."""
    empty_ngram = pd.Index(hash_sequences(np.empty((0, 1), np.uint64)))
    table = Table(
        empty_ngram, np.zeros(1), np.ones(1), empty_ngram, np.ones(1), np.ones(1)
    )
    return OrderSummary(ContextPartitioner(shards, empty_ngram), np.zeros(1), table)


def aggregate_ngram_counts(batches: Iterable[np.ndarray]) -> np.ndarray:
    """Incrementally sum counts by n-gram across batches whose last field is the count."""
    buffered: list[np.ndarray] = []
    for batch in batches:
        buffered.append(batch)
        if sum(pending.shape[1] for pending in buffered[1:]) > max(
            buffered[0].shape[1], 2**20
        ):
            buffered = [_merge_counts(np.hstack(buffered))]
    return _merge_counts(np.hstack(buffered))


def serialize_shard(
    shard_id: int,
    ngram_counts: np.ndarray,
    suffix_probs: np.ndarray,
    hot_contexts: pd.Index,
    frequency_threshold: float,
) -> Iterator[Columns]:
    """Yield a shard's packets, built from its n-gram counts and their lower-order probabilities."""
    keys = hash_sequences(ngram_counts[:-2])
    # Cluster contexts by their last word to improve compression.
    sort_order = group_keys(keys)[0]
    last_word = hash_sequences(ngram_counts[-3:-2]).astype(np.uint16)
    sort_order = sort_order[np.argsort(last_word[sort_order], kind="stable")]
    ngram_counts = ngram_counts.take(sort_order, axis=1)
    keys = keys[sort_order]
    ngrams = ngram_counts[:-1]
    counts = ngram_counts[-1]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    seen_mass = np.add.reduceat(suffix_probs[sort_order], starts)
    sizes = np.diff(starts, append=len(keys))
    yield build_packet(
        shard_id, CONTEXTS, *ngrams[:-1].take(starts, axis=1), sizes, 1 - seen_mass
    )
    yield build_packet(shard_id, FOLLOWERS, ngrams[-1], counts)

    spectrum = [
        np.count_nonzero(counts == count)
        for count in range(1, MAX_DISCOUNTED_COUNT + 2)
    ]
    yield build_packet(shard_id, SPECTRUM, np.arange(len(spectrum)), np.array(spectrum))
    is_hot = hot_contexts.get_indexer(keys[starts]) >= 0
    hot_counts = counts[np.repeat(is_hot, sizes)]
    hot_sizes = sizes[is_hot]
    count_columns = (
        hot_counts,
        *(hot_counts == count for count in range(1, MAX_DISCOUNTED_COUNT + 1)),
    )
    sums = (
        np.add.reduceat(column, np.cumsum(hot_sizes) - hot_sizes)
        for column in count_columns
    )
    yield build_packet(
        shard_id, WIDE_PARTS, keys[starts[is_hot]], seen_mass[is_hot], *sums
    )
    frequent = np.flatnonzero(counts > frequency_threshold)
    yield build_packet(
        shard_id,
        COMMON,
        hash_sequences(ngrams[:, frequent]),
        keys[frequent],
        counts[frequent],
    )


def _merge_counts(ngram_counts: np.ndarray) -> np.ndarray:
    """Deduplicate n-grams by summing their counts, preserving the order of the retained entries."""
    sort_order, starts = group_keys(hash_sequences(ngram_counts[:-1]))
    totals = np.zeros_like(ngram_counts[-1])
    totals[sort_order[starts]] = np.add.reduceat(ngram_counts[-1][sort_order], starts)
    ngram_counts[-1] = totals
    return ngram_counts.compress(totals > 0, axis=1)

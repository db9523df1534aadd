"""Parity sketches of shingle sets, and lossless candidate filters for a Jaccard similarity join.

Each shingle flips one bit of a sketch. Shared shingles cancel out, so the Hamming distance between
two sketches is at most the size of the sets' symmetric difference. Similar sets differ in at most
``d`` shingles, and so in at most ``d`` of the sketch's 64-bit blocks: if both select ``d + 1``
blocks by the same rule, at least one matches. ``d`` grows with set size, so sets are grouped into
size bands, each with its own sketch length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from barloom.llm.words import hash_words, hash_sequences

BAND_BITS = 7

# Maximum set size of each band; each bound is about 1.5 times the previous one.
_BAND_UPPER_BOUNDS = tuple(
    accumulate(range(60), lambda bound, _: (3 * bound + 1) // 2, initial=1)
)
# Add one extra block per this many, so a set can skip its sparsest, least selective blocks.
_EXTRA_BLOCK_INTERVAL = 6


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts match if the Jaccard similarity of their shingles is at least ``percent`` / 100."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must lie in 1 to 100"
            )

    def max_difference(
        self, size: int | np.ndarray, other_size: int
    ) -> int | np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def blocks(self, band: int) -> int:
        min_blocks = (
            self.max_difference(_BAND_UPPER_BOUNDS[band], _BAND_UPPER_BOUNDS[band]) + 1
        )
        return min_blocks + min_blocks // _EXTRA_BLOCK_INTERVAL + (min_blocks > 1)


def hash_shingles(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text shorter than ``shingle_words`` is a single shingle; a text without words has none.
    """
    hashes, end_offsets = hash_words(pc.ascii_lower(texts))
    hashes = np.append(hashes, np.zeros(shingle_words, np.uint64))
    shingle_hashes = hash_sequences(sliding_window_view(hashes, shingle_words).T)
    for start, end in pairwise([0, *end_offsets.tolist()]):
        if end - start < shingle_words:
            yield hash_sequences(hashes[start:end, None])[: end - start]
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]


def compute_parity_sketch(shingles: np.ndarray, n_blocks: int) -> np.ndarray:
    """Return two rows: each block's 64 parity bits, and the XOR of the hashes assigned to it."""
    flips = np.zeros((2, len(shingles) + 1), np.uint64)
    flips[0, 1:], flips[1, 1:] = np.uint64(1) << (shingles & np.uint64(63)), shingles
    block_ids = (shingles >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)
    boundaries = block_ids.searchsorted(np.arange(n_blocks + 1, dtype=np.uint64))
    prefix_xor = np.bitwise_xor.accumulate(flips, axis=1).take(boundaries, axis=1)
    return prefix_xor[:, 1:] ^ prefix_xor[:, :-1]


def compute_blocking_keys(shingles: np.ndarray, rule: SimilarityRule) -> np.ndarray:
    """Return a set's join keys. Any two matching sets share at least one key.

    A pair joins in the size band of its larger set, stored in the key's low bits. Each key hashes a
    block's XOR as well as its parity bits, to avoid collisions between unrelated sparse blocks.
    """
    size = len(shingles)
    max_match_size = 100 * size // rule.percent
    selected_keys = [shingles[:0]]
    bands = range(
        bisect_left(_BAND_UPPER_BOUNDS, size),
        bisect_left(_BAND_UPPER_BOUNDS, max_match_size) + 1,
    )
    for band in bands if size else ():
        sketch = compute_parity_sketch(shingles, rule.blocks(band))
        block_ids = np.arange(sketch.shape[1], dtype=np.uint64)
        keys = hash_sequences(np.vstack([block_ids, sketch])) << np.uint64(
            BAND_BITS
        ) | np.uint64(band)
        densest_first = np.lexsort((keys, ~np.bitwise_count(sketch[0])))
        n_keys = (
            rule.max_difference(size, min(max_match_size, _BAND_UPPER_BOUNDS[band])) + 1
        )
        selected_keys.append(keys[densest_first[:n_keys]])
    return np.concatenate(selected_keys).view(np.int64)


def linked_pairs(
    sets: Sequence[np.ndarray],
    sides: np.ndarray,
    labels: np.ndarray,
    band: int,
    rule: SimilarityRule,
    spanning: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices and Jaccard similarity of matching sets with different sides and labels.

    If ``spanning``, each match merges the two labels, so only spanning forest edges are yielded.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    labels = labels.copy()
    sketches = np.stack(
        [compute_parity_sketch(shingles, rule.blocks(band))[0] for shingles in sets]
    )
    for i in range(1, len(sets)):
        eligible = np.flatnonzero((labels[:i] != labels[i]) & (sides[:i] != sides[i]))
        distances = np.bitwise_count(sketches[eligible] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        candidates = eligible[
            distances <= rule.max_difference(sizes[eligible], sizes[i])
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            intersection_size = len(
                np.intersect1d(sets[i], sets[j], assume_unique=True)
            )
            union_size = sizes[i] + sizes[j] - intersection_size
            if 100 * intersection_size >= rule.percent * union_size:
                yield j, i, intersection_size / union_size
                if spanning:
                    labels[labels == labels[j]] = labels[i]
                    candidates = candidates[labels[candidates] != labels[i]]

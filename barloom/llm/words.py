"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Odd 64-bit constants: the golden ratio's fractional part and the first SplitMix64 multiplier.
_SEED = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
# Keys per chunk, sized to stay in the CPU cache while every sequence position is mixed in.
_CACHED_KEYS = 2**14
_SHORT_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and the cumulative word count at the end of each text.

    Words are delimited by ASCII whitespace (space and U+0009 to U+000D). Hashing is vectorized in
    eight-byte chunks; only unusually long words are hashed individually.
    """
    padded_texts = pc.binary_join_element_wise("", texts, " ")
    offsets = np.cumsum(pc.binary_length(padded_texts).to_numpy())
    buffer = padded_texts.buffers()[2][: offsets[-1]].to_pybytes() + b" " * 8
    byte_values = np.frombuffer(buffer, np.uint8)
    is_space = (byte_values == 0x20) | (byte_values - np.uint8(0x09) <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = lengths.view(np.uint64) * _SEED
    pending = slice(None)
    for byte_offset in range(0, _SHORT_WORD_BYTES, 8):
        masks = _BYTE_PREFIX_MASKS[np.minimum(lengths[pending] - byte_offset, 8)]
        chunks = uint64_view[starts[pending] + byte_offset] & masks
        hashes[pending] = _mix_bits(_mix_bits(_mix_bits(hashes[pending] ^ chunks)))
        pending = np.flatnonzero(lengths > byte_offset + 8)
    for index in pending:
        hashes[index] = xxh3_64_intdigest(
            buffer[starts[index] : starts[index] + lengths[index]]
        )
    return hashes, np.searchsorted(starts, offsets)


def hash_sequences(
    sequences: np.ndarray, prefix_hashes: np.ndarray | None = None
) -> np.ndarray:
    """Return a 64-bit hash per sequence, given a matrix with one sequence per column.

    If ``prefix_hashes`` is given, return the hash of each prefix followed by its sequence.
    """
    hashes = (
        np.full(sequences.shape[1], _SEED)
        if prefix_hashes is None
        else prefix_hashes.copy()
    )
    for start in range(0, len(hashes), _CACHED_KEYS):
        chunk = hashes[start : start + _CACHED_KEYS]
        for values in sequences:
            chunk ^= values[start : start + _CACHED_KEYS]
            _mix_bits(chunk)
    return hashes


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hash keys and the start offset of each group of equal keys.

    Sorting values is several times faster than argsort, so the indices are packed into the low
    bits. A second sort is only needed when distinct keys collide in all remaining bits.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed_keys = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    packed_keys.sort()
    order = (packed_keys & index_mask).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[order]
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    return order, np.flatnonzero(is_group_start)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective multiply-xorshift mix in place."""
    values *= _MULTIPLIER
    values ^= values >> np.uint64(31)
    return values

"""MinHash locality-sensitive hashing (LSH) band keys for near-duplicate detection.

Two texts whose three-word shingles have Jaccard similarity J match on a given band with probability
J^4. A match on at least one of the 16 bands is almost certain at J = 0.8, and about 1 in 40 at 0.2.
See Broder, "On the Resemblance and Containment of Documents" (1997).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from barloom.llm.vocabulary import END, build_ngrams
from barloom.llm.words import hash_words, hash_sequences

BANDS = 16
_HASHES_PER_BAND = 4
_SHINGLE_WORDS = 3


def compute_band_keys(texts: pa.Array) -> np.ndarray:
    """Return a row of ``BANDS`` keys per text. Boundary tokens ensure every text has a shingle."""
    word_hashes, ends = hash_words(texts)
    shingle_hashes = hash_sequences(
        build_ngrams(np.insert(word_hashes, ends, END), _SHINGLE_WORDS)
    )
    starts = np.concatenate([[0], ends[:-1]]) + np.arange(len(ends))
    signatures = np.empty((BANDS * _HASHES_PER_BAND, len(ends)), np.uint64)
    for min_hashes in signatures:
        shingle_hashes = hash_sequences(shingle_hashes[None])
        np.minimum.reduceat(shingle_hashes, starts, out=min_hashes)
    return np.stack(
        [hash_sequences(band) for band in np.split(signatures, BANDS)], axis=1
    ).view(np.int64)

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.words import hash_words

PIECES = [*"ab \t\n\x0b\r\x08\x0e\x00\xa0é", "a" * 7, "a" * 31]
TEXTS = st.lists(st.sampled_from(PIECES)).map("".join)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_words_map_one_to_one_to_hashes(texts):
    hashes, end_offsets = hash_words(pa.array(["sliced off", *texts])[1:])
    words = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert end_offsets.tolist() == [
        sum(map(len, words[: n + 1])) for n in range(len(texts))
    ]
    pairs = set(zip(sum(words, []), hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))

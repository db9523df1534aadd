from __future__ import annotations

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm.bpe import Encoder, decode_documents, encode_documents
from barloom.llm.bpe_automaton import Merge, compile_merges
from barloom.runtime.frames import create_small_dataframe
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import TextGenerator, make_documents, with_conflicting_columns

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Synthetic edge cases for normalization, pre-tokenization and special token handling.
EDGE_CASE_FRAGMENTS = [
    *"aab lthe'sS.!7²éßİΣ東😀\t\n\r\x00\x1c\x85\xa0́ ​",
    *[
        "  ",
        "'ll",
        "'RE",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "한",
    ],
]


@cache
def both(path: str) -> tuple[Encoder, Tokenizer]:
    return Encoder.from_file(path), Tokenizer.from_file(path)


def merge_by_rank(word: list[int], merges: list[Merge]) -> list[int]:
    for left, right, merged in merges:
        result = []
        for token in word:
            result.append(token)
            if result[-2:] == [left, right]:
                result[-2:] = [merged]
        word = result
    return word


@settings(deadline=None, database=None, max_examples=500)
@given(st.data())
def test_automaton_matches_rank_order_merging(data):
    merges = []
    for merged in range(2, data.draw(st.integers(2, 14))):
        existing_ids = st.integers(0, merged - 1)
        merges.append(Merge(data.draw(existing_ids), data.draw(existing_ids), merged))
    word = data.draw(st.lists(st.integers(0, 1), max_size=40))
    assert compile_merges([0, 1], merges).encode(word) == merge_by_rank(word, merges)


def test_rejects_merge_with_forward_reference():
    with pytest.raises(ValueError, match="Merge 0"):
        compile_merges([0], [Merge(0, 1, 2), Merge(0, 0, 1)])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=400)
@given(
    pieces=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(max_codepoint=0x52F)
    )
)
def test_token_ids_match_tokenizers_library(tokenizer_dir, name, pieces):
    encoder, reference = both(str(tokenizer_dir / name))
    (ids,) = encoder.encode_all(pa.array([text := "".join(pieces)])).to_pylist()
    assert ids == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_tokenizers_library_on_edge_cases(
    spark, tokenizer_dir, name
):
    path = str(tokenizer_dir / name)
    reference = both(path)[1]
    rows = [(1, None), (2, ""), (3, " \n"), (None, "No id"), (4, "twice"), (4, "twice")]
    rows += [
        (5, "".join(EDGE_CASE_FRAGMENTS)),
        (6, "ab" * 30_000),
        (7, TextGenerator(1).text(20_000)),
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(make_documents(spark, rows), "token_ids"), path
    )
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    texts = reference.decode_batch(ids, skip_special_tokens=False)
    expected = [
        (doc_id, *ids_and_text) for (doc_id, _), *ids_and_text in zip(rows, ids, texts)
    ]
    assert_same_rows(collect_sorted_rows(decode_documents(encoded_df, path)), expected)
    assert_same_rows(
        collect_sorted_rows(encode_documents(make_documents(spark, rows), path, True)),
        expected,
    )
    assert (
        collect_sorted_rows(
            decode_documents(encode_documents(make_documents(spark, []), path), path)
        )
        == []
    )


def test_cached_chunks_encode_correctly_across_blocks(spark, tokenizer_dir):
    path = str(tokenizer_dir / TOKENIZER_FILES[0])
    texts = [
        f"{TextGenerator(seed).text(300)}{' ' * 3_000_000}end" for seed in range(4)
    ]
    actual = collect_sorted_rows(
        encode_documents(make_documents(spark, enumerate(texts)).coalesce(1), path)
    )
    assert actual == [
        (doc_id, both(path)[0].encode(text)) for doc_id, text in enumerate(texts)
    ]


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, tokenizer_dir):
    rows = [(1, None), (2, [None, 0, -1, 10**6, 0]), (3, [158])]
    encoded_df = create_small_dataframe(
        spark, rows, "doc_id bigint, token_ids array<int>"
    ).coalesce(1)
    decoded_df = decode_documents(encoded_df, str(tokenizer_dir / TOKENIZER_FILES[1]))
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (1, ""),
        (2, "!!"),
        (3, "�"),
    ]

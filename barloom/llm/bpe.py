"""Encode documents as BPE token IDs with a tokenization automaton, and decode them back to text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import blocks
from barloom.llm.bpe_automaton import TokenAutomaton, compile_merges
from barloom.llm.bpe_vocabulary import BYTE_VALUES, PreTokenizer, Vocabulary
from barloom.llm.tables import id_column, text_column
from barloom.runtime.workers import Batches, Columns, map_batches

# When whitespace is preserved, it is safe to split before a leading space: no word spans it.
_BEFORE_LEADING_SPACE = regex.compile(r"(?<=\S)(?= \S)")
_MAX_CACHE_BYTES = 24 * 2**20
_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


@dataclass(frozen=True)
class Chunks:
    """The chunks of multiple texts, flattened in order and dictionary-encoded."""

    spellings: pa.Array
    index: np.ndarray
    ends: np.ndarray

    @staticmethod
    def of(chunk_lists: pa.ListArray) -> Chunks:
        encoded = chunk_lists.flatten().dictionary_encode()
        return Chunks(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            chunk_lists.offsets.to_numpy()[1:],
        )


@dataclass(frozen=True)
class Encoder:
    """Encodes text as token IDs. Its size is fixed by the vocabulary, so it can be broadcast."""

    splitter: PreTokenizer
    automaton: TokenAutomaton

    @staticmethod
    def from_file(tokenizer_path: str) -> Encoder:
        vocabulary = Vocabulary(tokenizer_path)
        automaton = compile_merges(vocabulary.alphabet(), vocabulary.merges())
        return Encoder(vocabulary.pre_splitter(), automaton)

    def encode(self, text: str) -> list[int]:
        # End-of-word byte symbols, if any, are numbered after the plain byte symbols.
        word_end_offset = self.automaton.symbols - BYTE_VALUES
        ids: list[int] = []
        for pre_token in self.splitter.split(text):
            if isinstance(pre_token, int):
                ids.append(pre_token)
            else:
                symbols = list(pre_token.encode())
                symbols[-1] += word_end_offset
                ids += self.automaton.encode(symbols)
        return ids

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode a block of texts, running the automaton at most once per distinct chunk."""
        chunks = self.chunks(texts)
        ids_by_chunk = self._memory.ids_of(chunks.spellings).take(chunks.index)
        offsets = ids_by_chunk.offsets.take(np.concatenate([[0], chunks.ends]))
        return pa.ListArray.from_arrays(offsets, ids_by_chunk.values)

    @cached_property
    def _memory(self) -> _ChunkCache:
        return _ChunkCache(self)

    def chunks(self, texts: pa.Array) -> Chunks:
        """Split texts on whitespace into chunks whose encoding is independent of context."""
        if self.splitter.drops_white_space:
            return Chunks.of(pc.ascii_split_whitespace(texts))
        chunk_lists = map(_BEFORE_LEADING_SPACE.split, texts.to_pylist())
        return Chunks.of(pa.array(chunk_lists, pa.list_(pa.string())))


class _ChunkCache:
    """Bounded per-worker cache of token IDs. It never evicts, as common chunks appear early."""

    def __init__(self, encoder: Encoder) -> None:
        self._encoder = encoder
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token IDs for each chunk, encoding cache misses. Chunks must be distinct."""
        positions = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        encoded = map(self._encoder.encode, misses.to_numpy(zero_copy_only=False))
        ids = pa.concat_arrays([self._ids, pa.array(encoded, self._ids.type)])
        if self._chunks.nbytes + misses.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._chunks, self._ids = pa.concat_arrays([self._chunks, misses]), ids
        return ids.take(cache_indices)


@dataclass(frozen=True)
class Decoder:
    """Decodes token IDs to text. The last label is a null sentinel for all unknown IDs."""

    labels: pa.Array
    separator: bytes

    @staticmethod
    def from_file(tokenizer_path: str) -> Decoder:
        labels, separator = Vocabulary(tokenizer_path).arc_labels()
        return Decoder(pa.array([*labels, None], pa.binary()), separator)

    def decode_all(self, id_lists: pa.ListArray) -> list[str]:
        unknown_id = len(self.labels) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self.labels.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            null_indices = np.flatnonzero(
                tokens.is_null().to_numpy(zero_copy_only=False)
            )
            tokens = tokens.drop_null()
            end_offsets = end_offsets - np.searchsorted(null_indices, end_offsets)
        token_lists = pa.ListArray.from_arrays(
            np.concatenate([[0], end_offsets]), tokens
        )
        texts = pc.binary_join(token_lists, pa.scalar(self.separator)).to_pylist()
        return [text.decode(errors="replace") for text in texts]


def encode_documents(
    docs: DataFrame, tokenizer_path: str, read_back: bool = False
) -> DataFrame:
    """Return ``doc_id, token_ids`` for each row of ``doc_id, text``.

    ``tokenizer_path`` is a ``tokenizer.json`` file on the driver. Special tokens in the text map
    to their IDs; none are added, and there is no padding or truncation. Texts and words may have
    any length. No shuffle is required. With ``read_back``, the same task also decodes the IDs into
    a ``text`` column, as ``decode_documents`` would.

    Null or empty text produces no tokens. Duplicate rows and rows with a null ID are each encoded,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    encoder = broadcast(Encoder.from_file(tokenizer_path))
    decoders = [broadcast(Decoder.from_file(tokenizer_path))] if read_back else []

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        for block in blocks(batches):
            ids = encoder.value.encode_all(block["text"])
            yield block["doc_id"], ids, *(
                decoder.value.decode_all(ids) for decoder in decoders
            )

    return map_batches(
        docs.select(id_column(), text_column()),
        encode_partition,
        _DECODED_SCHEMA if read_back else _ENCODED_SCHEMA,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id, token_ids, text`` for each row of ``doc_id, token_ids``.

    The text is built by joining each ID's arc label, including special tokens. A tokenizer with a
    byte-level decoder restores the original text; one without a decoder returns the raw vocabulary
    tokens separated by spaces. Null and unknown IDs are skipped, a null list decodes to an empty
    string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = encoded_df.sparkSession.sparkContext.broadcast(
        Decoder.from_file(tokenizer_path)
    )

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        for block in blocks(batches):
            yield *block.columns, decoder.value.decode_all(block["token_ids"])

    token_ids_df = encoded_df.select(id_column(), F.col("token_ids").cast("array<int>"))
    return map_batches(token_ids_df, decode_partition, _DECODED_SCHEMA)

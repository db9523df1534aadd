"""Load a byte-level BPE tokenizer from a ``tokenizer.json`` file."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import regex

from barloom.llm.bpe_automaton import Merge

BYTE_VALUES = 256

# Split pattern of a ByteLevel pre-tokenizer with use_regex enabled.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split pattern for tokenizers with an end-of-word suffix. It drops all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _bytes_to_unicode() -> list[str]:
    """Map visible Latin-1 bytes to themselves and all others to code points from U+0100 up."""
    spare_code_points = iter(range(BYTE_VALUES, 2 * BYTE_VALUES))
    latin1_chars = map(chr, range(BYTE_VALUES))
    return [
        c if c.isprintable() and c != " " else chr(next(spare_code_points))
        for c in latin1_chars
    ]


@dataclass(frozen=True)
class PreTokenizer:
    """Handles special tokens, normalisation and word splitting before BPE merges are applied.

    Characters are classified by Python's Unicode tables, so results for newer characters may
    differ from implementations that use older tables.
    """

    special_ids: Mapping[str, int]
    special_pattern: regex.Pattern
    normalisers: tuple[Callable[[str], str], ...]
    word_pattern: regex.Pattern

    @property
    def drops_white_space(self) -> bool:
        return self.word_pattern.pattern == _WORD_PATTERN

    def split(self, text: str) -> list[str | int]:
        """Split text into words, replacing each special token with its id."""
        pieces: list[str | int] = []
        for part in self.special_pattern.split(text):
            if part in self.special_ids:
                pieces.append(self.special_ids[part])
                continue
            for normalise in self.normalisers:
                part = normalise(part)
            pieces += self.word_pattern.findall(part)
        return pieces


class Vocabulary:
    """A parsed tokenizer file. Rejects unsupported options that would change the tokens."""

    def __init__(self, path: str) -> None:
        self._file = json.loads(Path(path).read_text(encoding="utf-8"))
        self._model = self._file["model"]
        self._ids: dict[str, int] = self._model["vocab"]
        self._added = self._file.get("added_tokens") or []
        self._special_ids = {token["content"]: token["id"] for token in self._added}
        _require_supported(
            self._model.get("type", "BPE") == "BPE", "a model other than BPE"
        )
        for option in _UNSUPPORTED_MODEL_OPTIONS:
            _require_supported(not self._model.get(option), option)
        for option in _UNSUPPORTED_TOKEN_OPTIONS:
            _require_supported(
                not any(token.get(option) for token in self._added), option
            )

    def alphabet(self) -> list[int]:
        """Return the token id of each byte, followed by the end-of-word variants, if any."""
        word_suffix = self._model.get("end_of_word_suffix")
        tokens = [
            c + suffix
            for suffix in ["", *filter(None, [word_suffix])]
            for c in _bytes_to_unicode()
        ]
        _require_supported(
            all(token in self._ids for token in tokens), "bytes without a token"
        )
        return [self._ids[token] for token in tokens]

    def merges(self) -> list[Merge]:
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in self._model["merges"]
        )
        return [Merge(self._ids[u], self._ids[v], self._ids[u + v]) for u, v in pairs]

    def pre_splitter(self) -> PreTokenizer:
        *splits, byte_level = _get_component_steps(
            self._file["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        _require_supported(
            byte_level.get("type") == "ByteLevel", "symbols other than bytes"
        )
        _require_supported(not byte_level["add_prefix_space"], "add_prefix_space")
        patterns = [_get_split_pattern(split) for split in splits]
        patterns += [_BYTE_LEVEL_PATTERN] * byte_level.get("use_regex", True)
        _require_supported(
            patterns in ([_WORD_PATTERN], [_BYTE_LEVEL_PATTERN]),
            f"the splits {patterns}",
        )
        steps = _get_component_steps(self._file["normalizer"], "normalizers")
        if steps:
            _require_supported(
                not any(token["normalized"] for token in self._added),
                "normalized tokens",
            )
        if patterns == [_WORD_PATTERN]:
            # Collapsing whitespace is redundant because this pattern drops all of it.
            collapse_whitespace = {
                "type": "Replace",
                "pattern": {"Regex": r"\s+"},
                "content": " ",
            }
            steps = [step for step in steps if step != collapse_whitespace]
        _require_supported(
            not regex.search(r"\s", "".join(self._special_ids)),
            "spaces in special tokens",
        )
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        normalisers = tuple(map(_build_normaliser, steps))
        return PreTokenizer(
            self._special_ids, special_pattern, normalisers, regex.compile(patterns[0])
        )

    def arc_labels(self) -> tuple[list[bytes | None], bytes]:
        """Return the decoded bytes for each token id and the separator between tokens."""
        decoder = (self._file["decoder"] or {}).get("type")
        _require_supported(decoder in (None, "ByteLevel"), f"the decoder {decoder}")
        char_to_byte = {
            character: byte for byte, character in enumerate(_bytes_to_unicode())
        }
        ids = self._ids | self._special_ids
        labels: list[bytes | None] = [None] * (max(ids.values()) + 1)
        for token_text, token_id in ids.items():
            is_bytes = decoder and all(
                character in char_to_byte for character in token_text
            )
            labels[token_id] = (
                bytes(map(char_to_byte.get, token_text))
                if is_bytes
                else token_text.encode()
            )
        return labels, b"" if decoder else b" "


def _get_component_steps(component: dict | None, sequence_field: str) -> list[dict]:
    if component is None:
        return []
    return component[sequence_field] if component["type"] == "Sequence" else [component]


def _get_split_pattern(step: dict) -> str | None:
    keeps_matches = (
        step["type"] == "Split" and step["behavior"] == "Removed" and step["invert"]
    )
    _require_supported(keeps_matches, f"the pre-tokenizer {step}")
    return step["pattern"].get("Regex")


def _build_normaliser(step: dict) -> Callable[[str], str]:
    _require_supported(
        step["type"] in ("NFC", "NFD", "Lowercase"), f"the normalizer {step}"
    )
    return (
        _lower
        if step["type"] == "Lowercase"
        else partial(unicodedata.normalize, step["type"])
    )


def _lower(text: str) -> str:
    """Lowercase each character independently, avoiding the final-sigma rule of ``str.lower``."""
    return text.replace("Σ", "σ").lower()


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"Tokenizers with {feature} are not supported")

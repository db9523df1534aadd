"""A deterministic automaton that accepts exactly the token sequences that BPE produces.

Construction starts from a single state with a self-loop for every symbol. Each merge
``u v -> uv`` is then applied in rank order: every state with a ``u`` arc gains a ``uv`` arc to the
target of ``v``, and the ``u`` arcs are redirected to a copy of their target that has no ``v`` arc.
Every word then matches exactly one path, whose labels are its tokens. See Berglund, Martens and
van der Merwe, "Constructing a BPE Tokenization DFA" (2024).

All arcs of a token share one target state, and most states have most arcs. The tables therefore
store each token's target and, for each state, bit masks of its missing arcs. There is one mask per
first symbol; a merge changes one of them, and the copied state shares the rest.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START_STATE = 0
NO_TOKEN = -1


class Merge(NamedTuple):
    left: int
    right: int
    merged: int


@dataclass(frozen=True)
class TokenAutomaton:
    """Compiled transition tables. Tokens are vocabulary ids, and symbols are numbered from 0."""

    symbols: int
    # Indexed by token: its target state, and its bit index in the masks of its first symbol.
    target: array
    bit: array
    # Indexed by state * symbols + first symbol: the index of the missing-arc mask in masks.
    mask_number: array
    masks: list[int]
    # Arc label trie: children keyed by node * symbols + symbol, and each node's longest token.
    children: dict[int, int]
    longest: array
    # Indexed by token: its length in symbols, and the longest token that is a proper prefix of it.
    length: array
    shorter: array

    def encode(self, word: Sequence[int]) -> list[int]:
        """Return the tokens along the unique path that matches a word.

        At each position the longest label with an arc is tried first. Each prefix also has a
        unique path, so no position is entered twice and the run time is linear in word length.
        """
        target = self.target
        length = self.length
        shorter = self.shorter
        bit = self.bit
        path: list[int] = []
        state = START_STATE
        position = 0
        token = self._longest_label(word, 0)
        while position < len(word):
            missing_arcs = self.masks[
                self.mask_number[state * self.symbols + word[position]]
            ]
            while token != NO_TOKEN and missing_arcs >> bit[token] & 1:
                token = shorter[token]
            if token != NO_TOKEN:
                path.append(token)
                state = target[token]
                position = position + length[token]
                token = self._longest_label(word, position)
            else:
                rejected_token = path.pop()
                state = target[path[-1]] if path else START_STATE
                position = position - length[rejected_token]
                token = shorter[rejected_token]
        return path

    def _longest_label(self, word: Sequence[int], start: int) -> int:
        node = 0
        get_child = self.children.get
        num_symbols = self.symbols
        for position in range(start, len(word)):
            if (child := get_child(node * num_symbols + word[position])) is None:
                break
            node = child
        return self.longest[node]


def compile_merges(alphabet: Sequence[int], merges: Sequence[Merge]) -> TokenAutomaton:
    """Build the automaton from each symbol's token id and the merges in rank order."""
    num_symbols = len(alphabet)
    symbols_by_token = _expand_tokens_to_symbols(alphabet, merges)
    vocab_size = max(symbols_by_token) + 1
    bit = array("i", [0]) * vocab_size
    next_bit = Counter()
    for token, symbols in symbols_by_token.items():
        bit[token] = next_bit[symbols[0]]
        next_bit[symbols[0]] += 1

    # A state is a mapping from first symbol to mask. Only tokens with arcs have a target.
    start_state: dict[int, int] = {}
    target_states = dict.fromkeys(alphabet, start_state)
    for (left, right, merged), removed_arcs in zip(
        merges, _compute_removed_arc_masks(merges, bit)
    ):
        if left not in target_states or right not in target_states:
            continue
        left_target = target_states[left]
        symbol = symbols_by_token[right][0]
        missing_arcs = left_target.get(symbol, 0)
        if not missing_arcs >> bit[right] & 1:
            target_states[merged] = target_states[right]
            target_states[left] = left_target | {symbol: missing_arcs | removed_arcs}

    states = {id(state): state for state in (start_state, *target_states.values())}
    state_indices = {key: index for index, key in enumerate(states)}
    target = array("i", [START_STATE]) * vocab_size
    length = array("i", [0]) * vocab_size
    for token, state in target_states.items():
        target[token], length[token] = state_indices[id(state)], len(
            symbols_by_token[token]
        )
    mask_number, masks = _build_mask_table(list(states.values()), num_symbols)
    labels = {token: symbols_by_token[token] for token in target_states}
    children, longest, shorter = _build_label_trie(labels, num_symbols, vocab_size)
    return TokenAutomaton(
        num_symbols, target, bit, mask_number, masks, children, longest, length, shorter
    )


def _expand_tokens_to_symbols(
    alphabet: Sequence[int], merges: Sequence[Merge]
) -> dict[int, tuple[int, ...]]:
    symbols_by_token = {token: (symbol,) for symbol, token in enumerate(alphabet)}
    for rank, (left, right, merged) in enumerate(merges):
        if (
            left not in symbols_by_token
            or right not in symbols_by_token
            or merged in symbols_by_token
        ):
            raise ValueError(
                f"Merge {rank} must make a new token out of two earlier ones"
            )
        symbols_by_token[merged] = symbols_by_token[left] + symbols_by_token[right]
    return symbols_by_token


def _compute_removed_arc_masks(merges: Sequence[Merge], bit: array) -> list[int]:
    """Return a mask per merge, covering its right token and that token's later extensions.

    A ``uv`` arc is only added alongside a ``u`` arc, so a state that loses ``u`` never gets ``uv``.
    Precomputing this avoids visiting every state on each merge.
    """
    extension_masks: dict[int, int] = {}

    def get_extension_mask(token: int) -> int:
        return extension_masks.get(token, 1 << bit[token])

    removed_masks = []
    for left, right, merged in reversed(merges):
        extension_masks[left] = get_extension_mask(left) | get_extension_mask(merged)
        removed_masks.append(get_extension_mask(right))
    return removed_masks[::-1]


def _build_mask_table(
    states: Sequence[Mapping[int, int]], num_symbols: int
) -> tuple[array, list[int]]:
    masks = list(
        dict.fromkeys([0, *(mask for state in states for mask in state.values())])
    )
    mask_indices = {mask: index for index, mask in enumerate(masks)}
    table = array("H" if len(masks) <= 2**16 else "I", [0]) * (
        len(states) * num_symbols
    )
    for index, state in enumerate(states):
        for symbol, mask in state.items():
            table[index * num_symbols + symbol] = mask_indices[mask]
    return table, masks


def _build_label_trie(
    labels: Mapping[int, Sequence[int]], num_symbols: int, vocab_size: int
) -> tuple[dict[int, int], array, array]:
    children: dict[int, int] = {}
    longest = array("i", [NO_TOKEN])
    shorter = array("i", [NO_TOKEN]) * vocab_size
    for token in sorted(labels, key=lambda token: len(labels[token])):
        node = 0
        for symbol in labels[token]:
            if (key := node * num_symbols + symbol) not in children:
                children[key] = len(longest)
                longest.append(longest[node])
            node = children[key]
        shorter[token], longest[node] = longest[node], token
    return children, longest, shorter

r"""Render canonical turns as training text with a loss mask, and parse them back.

    <s>[SYS] Be brief. [/SYS][INST] Hello [/INST][ANS] Hi </s>[ROLE] tool [TEXT] 42 [/TEXT]

A control string inside a text is escaped with a backslash after its first character, as in
``<\/s>``, or with one more if it already has some. This prevents content from terminating its
turn and keeps escaping reversible.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame

from barloom.llm.batches import map_rows
from barloom.llm.chat_layouts import ASSISTANT, SYSTEM, TURNS_TYPE, USER, Turn
from barloom.llm.tables import id_column, text_column

Span = tuple[int, int]

_BOS_TOKEN = "<s>"
# Opening and closing delimiters for each role. Any other role is written by name after [ROLE].
_ROLE_DELIMITERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANS]", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_TEXT_END = "[/TEXT]"
CONTROL_STRINGS = (
    _BOS_TOKEN,
    *chain(*_ROLE_DELIMITERS.values()),
    _ROLE,
    _TEXT,
    _TEXT_END,
)

_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()
}
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_CONTROL_LOOKAHEAD = rf"(?=\\*+(?:{'|'.join(re.escape(delimiter[1:]) for delimiter in CONTROL_STRINGS)}))"
_ESCAPE_PATTERN = re.compile(rf"([<\[]){_CONTROL_LOOKAHEAD}")
_UNESCAPE_PATTERN = re.compile(rf"([<\[])\\{_CONTROL_LOOKAHEAD}")


def format_chats(chats_df: DataFrame) -> DataFrame:
    """Return ``conv_id, formatted, loss_spans`` for each row of ``conv_id, turns``.

    The spans cover exactly the assistant texts, as half-open ``[start, stop)`` code point ranges.
    Null turns are skipped, and a null role or text is treated as empty. Texts may have any
    length. Duplicate rows and rows with a null id are each formatted, other columns are ignored,
    and empty input produces an empty result. No shuffle is needed.
    """

    def format_row(conv_id: int | None, turns: list[dict] | None) -> tuple:
        normalised_turns = [
            (turn["role"] or "", turn["text"] or "") for turn in turns or () if turn
        ]
        return conv_id, *render(normalised_turns)

    spans_type = "array<struct<start: bigint, stop: bigint>>"
    schema = f"conv_id bigint, formatted string, loss_spans {spans_type}"
    return map_rows(chats_df.select(id_column("conv_id"), "turns"), format_row, schema)


def parse_formatted_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse each ``format_chats`` output row into ``conv_id, turns, loss_text, formatted_chars``.

    ``loss_text`` is the unescaped text of all loss spans, concatenated without a separator.
    """

    def parse_row(conv_id: int | None, text: str, spans: list[dict] | None) -> tuple:
        loss_texts = (
            unescape(text[span["start"] : span["stop"]]) for span in spans or ()
        )
        return conv_id, parse(text), "".join(loss_texts), len(text)

    input_df = formatted_df.select(
        id_column("conv_id"), text_column("formatted"), "loss_spans"
    )
    schema = (
        f"conv_id bigint, turns {TURNS_TYPE}, loss_text string, formatted_chars bigint"
    )
    return map_rows(input_df, parse_row, schema)


def render(turns: Iterable[Turn]) -> tuple[str, list[Span]]:
    """Return the formatted text of a conversation and its loss spans."""
    pieces = [_BOS_TOKEN]
    spans = []
    offset = len(_BOS_TOKEN)
    for role, text in turns:
        opening, closing = _ROLE_DELIMITERS.get(role) or (
            f"{_ROLE} {escape(role)} {_TEXT}",
            _TEXT_END,
        )
        body = escape(text)
        if role == ASSISTANT:
            start = offset + len(opening) + 1
            spans.append((start, start + len(body)))
        pieces.append(f"{opening} {body} {closing}")
        offset += len(pieces[-1])
    return "".join(pieces), spans


def parse(formatted: str) -> list[Turn]:
    """Parse text produced by ``render`` back into the original turns."""
    pieces = _CONTROL_PATTERN.split(formatted)
    turns, custom_role = [], ""
    for delimiter, padded_text in zip(pieces[1::2], pieces[2::2]):
        if delimiter == _ROLE:
            custom_role = unescape(padded_text[1:-1])
        elif delimiter == _TEXT or delimiter in _ROLE_BY_OPENING_DELIMITER:
            turns.append(
                (
                    _ROLE_BY_OPENING_DELIMITER.get(delimiter, custom_role),
                    unescape(padded_text[1:-1]),
                )
            )
    return turns


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)

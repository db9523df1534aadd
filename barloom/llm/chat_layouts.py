"""Convert chat records with different layouts into canonical turns.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. Records
with the same fingerprint share a layout, so the layout is resolved once per fingerprint. Layouts
are declarative: they specify where the turns are and which fields hold the role and text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from barloom.llm.batches import map_rows
from barloom.llm.tables import id_column, text_column

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
TURNS_TYPE = "array<struct<role: string, text: string>>"

Turn = tuple[str, str]

_FINGERPRINT_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class TurnSpec:
    """Extracts one turn by joining the values at the ``text`` paths.

    The role is read from the ``role_at`` path if set, and is ``role`` otherwise. An ``optional``
    turn is skipped if it has no text.
    """

    text: tuple[str, ...]
    role: str = ""
    role_at: str | None = None
    joiner: str = "\n\n"
    optional: bool = False

    def turns(self, node: object) -> Iterator[Turn]:
        text = self.joiner.join(
            part for path in self.text for part in _texts_at(node, path)
        )
        if text or not self.optional:
            yield (
                "".join(_texts_at(node, self.role_at)) if self.role_at else self.role
            ), text


@dataclass(frozen=True)
class ForEach:
    """Extracts turns from each value at ``path``, resolving their paths relative to that value."""

    path: str
    each: tuple[TurnSpec, ...]

    def turns(self, node: object) -> Iterator[Turn]:
        for item in _values_at(node, self.path):
            for turn_spec in self.each:
                yield from turn_spec.turns(item)


@dataclass(frozen=True)
class Layout:
    """Extraction rules for records with all ``required`` paths. ``roles`` remaps role names."""

    name: str
    required: tuple[str, ...]
    parts: tuple[TurnSpec | ForEach, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: object) -> list[Turn]:
        raw_turns = (turn for part in self.parts for turn in part.turns(record))
        return [(self.roles.get(role, role), text) for role, text in raw_turns]


_SYSTEM_PROMPT = TurnSpec(("system", "system_prompt"), SYSTEM, optional=True)
_HISTORY = ForEach("history[]", (TurnSpec(("0",), USER), TurnSpec(("1",), ASSISTANT)))


def _build_single_turn_layout(
    prompt_path: str, response_path: str, *context_paths: str
) -> Layout:
    parts = (
        _SYSTEM_PROMPT,
        _HISTORY,
        TurnSpec((prompt_path, *context_paths), USER),
        TurnSpec((response_path,), ASSISTANT),
    )
    return Layout(f"{prompt_path}_{response_path}", (prompt_path, response_path), parts)


def _build_multi_turn_layout(
    name: str,
    turns_path: str,
    role_path: str,
    text_paths: tuple[str, ...],
    **roles: str,
) -> Layout:
    turns_spec = ForEach(
        f"{turns_path}[]", (TurnSpec(text_paths, role_at=role_path, joiner=""),)
    )
    required = (f"{turns_path}[].{role_path}", f"{turns_path}[].{text_paths[0]}")
    return Layout(name, required, (_SYSTEM_PROMPT, turns_spec), roles)


# The field names that public instruction and chat datasets commonly use.
LAYOUTS = (
    _build_multi_turn_layout(
        "message_parts", "messages", "role", ("content[].text", "content")
    ),
    _build_multi_turn_layout("messages", "messages", "role", ("content",)),
    _build_multi_turn_layout(
        "speakers", "conversations", "from", ("value",), human=USER, gpt=ASSISTANT
    ),
    _build_multi_turn_layout(
        "contents", "contents", "role", ("parts[].text",), model=ASSISTANT
    ),
    _build_single_turn_layout("instruction", "output", "input"),
    _build_single_turn_layout("instruction", "response", "context"),
    _build_single_turn_layout("prompt", "completion"),
    _build_single_turn_layout("prompt", "response"),
    _build_single_turn_layout("prompt", "chosen"),
    _build_single_turn_layout("question", "answer", "context"),
    _build_single_turn_layout("question", "response"),
)


def extract_canonical_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id, fingerprint, layout, turns`` for each row of ``conv_id, record``.

    ``record`` is JSON text of any length. It is converted with the first layout whose required
    paths are all present; extra fields are ignored. A null role or text becomes an empty string.
    If no layout matches, or the record is null or invalid JSON, ``layout`` and ``turns`` are null:
    count those rows by fingerprint to see which layouts are worth adding. No shuffle is needed.

    Duplicate rows and rows with a null id are each converted, other columns are ignored, and
    empty input produces an empty result.
    """
    layout_cache: dict[str, Layout | None] = {}

    def convert_row(conv_id: int | None, text: str) -> tuple:
        record = _try_parse_json(text)
        paths = field_paths(record)
        key = fingerprint(paths)
        if key not in layout_cache:
            if len(layout_cache) >= _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            layout_cache[key] = next(
                (
                    candidate
                    for candidate in layouts
                    if paths.issuperset(candidate.required)
                ),
                None,
            )
        if layout := layout_cache[key]:
            return conv_id, key, layout.name, layout.turns(record)
        return conv_id, key, None, None

    schema = f"conv_id bigint, fingerprint string, layout string, turns {TURNS_TYPE}"
    return map_rows(
        records_df.select(id_column("conv_id"), text_column("record")),
        convert_row,
        schema,
    )


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate per-turn rows of ``conv_id, turn, role, text`` into ``conv_id, turns``.

    Turns are sorted by ``turn`` with nulls last, then by role and text. A null role or text
    becomes an empty string, duplicate rows are kept, and rows with a null id are dropped. Each
    conversation becomes one training text, so like any document it must fit in a single task.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("last"), "turn", text_column("role"), text_column()
    )
    sorted_turns = F.sort_array(F.collect_list(turn))
    turns = F.transform(
        sorted_turns, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))
    )
    valid_df = turns_df.filter(F.col("conv_id").isNotNull())
    return valid_df.groupBy(id_column("conv_id")).agg(turns.alias("turns"))


def field_paths(record: object) -> set[str]:
    """Return the paths of all scalar values in a JSON object; ``[]`` denotes any list index."""
    paths: set[str] = set()
    stack = list(record.items()) if isinstance(record, dict) else []
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", child) for name, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
        else:
            paths.add(path)
    return paths


def fingerprint(paths: set[str]) -> str:
    """Hash field paths into a fingerprint independent of field order, values and list lengths."""
    return xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())


def _try_parse_json(text: str) -> object:
    try:
        return json.loads(text, parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return None


def _values_at(node: object, path: str) -> list[object]:
    """Resolve a path of field names, list indices and ``[]``, skipping missing or null values."""
    values = [node]
    for segment in path.split("."):
        name = segment.removesuffix("[]")
        values = [_child(value, name) for value in values]
        if name != segment:
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return [value for value in values if value is not None]


def _child(value: object, name: str) -> object:
    if isinstance(value, dict):
        return value.get(name)
    if isinstance(value, list) and name.isdigit() and int(name) < len(value):
        return value[int(name)]
    return None


def _texts_at(node: object, path: str) -> list[str]:
    """Return the non-empty strings at a path. Lone surrogates, which JSON allows, become ``?``."""
    values = (
        json.dumps(v) if isinstance(v, bool) else v for v in _values_at(node, path)
    )
    return [
        v.encode(errors="replace").decode() for v in values if isinstance(v, str) and v
    ]

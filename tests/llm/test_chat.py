"""Tests for chat normalization and templating. All chat turns are synthetic."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import chat_template
from barloom.llm.chat_layouts import (
    extract_canonical_turns,
    field_paths,
    fingerprint,
    collect_turns,
)
from barloom.llm.chat_template import (
    CONTROL_STRINGS,
    format_chats,
    parse_formatted_chats,
)
from barloom.runtime.frames import create_small_dataframe
from tests.llm.corpora import with_conflicting_columns

TEXTS = st.lists(st.sampled_from([*CONTROL_STRINGS, *"<[\\/ \n😀", "s>", "INST]"])).map(
    "".join
)
ROLES = st.sampled_from(["system", "user", "assistant"]) | TEXTS
EXCHANGE = [("user", "Q"), ("assistant", "A")]
PARTS = [{"text": "A"}, {"text": "B"}]
LONG = "x" * 10**6
RECORDS = [
    ({"prompt": "Q", "completion": "A", "meta": {"id": 7}}, EXCHANGE),
    ({"question": "Q", "answer": 1.50}, [("user", "Q"), ("assistant", "1.5")]),
    (
        {"instruction": "Q", "input": "", "output": "A", "history": [["Q", "A"]]},
        EXCHANGE * 2,
    ),
    (
        {"system": "S", "instruction": "Q", "input": "I", "output": None},
        [("system", "S"), ("user", "Q\n\nI"), ("assistant", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        EXCHANGE,
    ),
    ({"contents": [{"role": "model", "parts": [{"text": "A"}]}]}, EXCHANGE[1:]),
    (
        {"messages": [{"role": "user", "content": "Q"}, {"content": PARTS}]},
        [("user", "Q"), ("", "AB")],
    ),
    (
        {"messages": [{"role": "tool", "content": f"\ud800{LONG}"}]},
        [("tool", f"?{LONG}")],
    ),
    ({"text": "no layout has this"}, None),
    ([], None),
]


def as_tuples(turns):
    return None if turns is None else list(map(tuple, turns))


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.tuples(ROLES, TEXTS), max_size=4))
def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(turns):
    formatted, spans = chat_template.render(turns)
    masked = [formatted[start:stop] for start, stop in spans]
    assert chat_template.parse(formatted) == turns
    assert list(map(chat_template.unescape, masked)) == [
        t for r, t in turns if r == "assistant"
    ]
    assert not any(marker in text for text in masked for marker in CONTROL_STRINGS)


def test_fingerprint_depends_only_on_field_paths():
    def get_fingerprint(record):
        return fingerprint(field_paths(record))

    assert get_fingerprint({"a": [{"b": 1}], "c": "x"}) == get_fingerprint(
        {"c": None, "a": [{"b": 2}, {"b": 3}]}
    )
    assert get_fingerprint({"a": [{"b": 1}]}) != get_fingerprint({"a": {"b": 1}})


def test_all_layouts_normalize_to_canonical_turns_and_round_trip(spark):
    cases = [(json.dumps(record), turns) for record, turns in RECORDS]
    cases += [(None, None), ("", None), ("{broken", None), ("[" * 100_000, None)]
    rows = [(conv_id, text) for conv_id, (text, _) in enumerate(cases)]
    records_df = create_small_dataframe(
        spark, [*rows, rows[0]], "conv_id int, record string"
    ).coalesce(1)
    chats_df = extract_canonical_turns(
        with_conflicting_columns(records_df, "turns", "layout")
    )
    expected = [turns for _, turns in [*cases, cases[0]]]
    assert [as_tuples(row.turns) for row in chats_df.collect()] == expected
    parsed_rows = parse_formatted_chats(
        format_chats(with_conflicting_columns(chats_df, "formatted"))
    ).collect()
    assert [as_tuples(row.turns) for row in parsed_rows] == [
        turns or [] for turns in expected
    ]
    assert [row.loss_text for row in parsed_rows[:4]] == ["A", "1.5", "AA", ""]


def test_collect_turns_orders_rows_with_nulls_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, None, None),
        (1, 2, "user", "b"),
    ]
    rows += [(1, -1, "user", "first"), (None, 0, "user", "nobody's")]
    turns_df = create_small_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    ((conv_id, turns),) = collect_turns(
        with_conflicting_columns(turns_df, "turns", "last")
    ).collect()
    assert (conv_id, [turn.text for turn in turns]) == (
        1,
        ["first", "", "b", "b", "last"],
    )

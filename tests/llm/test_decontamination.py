from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from barloom.llm.decontamination import (
    LeakRule,
    find_leaks,
    flag_leaks,
    join_by_hamming_distance,
)
from barloom.runtime.frames import create_small_dataframe
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import TextGenerator, make_documents, with_conflicting_columns

RULE = LeakRule()


def make_benchmark(spark, rows):
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


def get_shingles(words: list[str]) -> set[str]:
    return set(map(" ".join, zip(words, words[1:], words[2:])))


def simhash(shingles: set[str]) -> int:
    weighted_hashes = [
        (xxh64_intdigest(shingle.encode(), 42), len(shingle)) for shingle in shingles
    ]
    votes = (
        sum(weight if key >> bit & 1 else -weight for key, weight in weighted_hashes)
        for bit in range(64)
    )
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def find_best_window(text: str, item: str) -> tuple | None:
    """Find the best window's (similarity, distance, start) by brute force, at any Hamming distance."""
    words, item_words = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    item_shingles = get_shingles(item_words)
    matches = []
    for start in range(max(len(words) - len(item_words), 0) + 1):
        window = get_shingles(words[start : start + len(item_words)])
        similarity = sum(map(len, window & item_shingles)) / sum(
            map(len, window | item_shingles)
        )
        if similarity >= RULE.threshold:
            distance = (simhash(window) ^ simhash(item_shingles)).bit_count()
            matches.append((similarity, distance, start))
    return min(matches, key=lambda match: (-match[0], *match[1:]), default=None)


def test_leaks_match_brute_force(spark, either_size):
    generator = TextGenerator(6)
    items = [generator.text(length) for length in (3, 8, 20, 20, 45)]
    texts = [generator.text(300) for _ in range(5)]
    for item in items:
        truncated = " ".join(item.split()[2:])
        leaks = [
            item.upper().replace(" ", ",\n"),
            *(generator.edited(item, n) for n in (0, 1, 2, 4)),
        ]
        texts += [
            f"{generator.text(30)} {leak} {generator.text(30)}"
            for leak in [*leaks, truncated]
        ]
        texts += [
            item,
            truncated,
            f"{generator.text(9)} {item}",
            f"{item} {item} {items[2]}",
        ]
    leaks_df = find_leaks(
        make_documents(spark, enumerate(texts)), make_benchmark(spark, enumerate(items))
    )
    expected = [
        (doc_id, item_id, *best)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (best := find_best_window(text, item))
    ]
    assert any(row[2] < 0.8 for row in expected)
    assert_same_rows(collect_sorted_rows(leaks_df.drop("n_words")), expected)


def test_finds_all_edited_items_that_meet_threshold(spark):
    generator = TextGenerator(7)
    item = generator.text(45)
    # Each synthetic leak is the benchmark item with three words replaced.
    texts = [generator.edited(item, 3) for _ in range(200)]
    expected = [
        (n, 0, *best)
        for n, text in enumerate(texts)
        if (best := find_best_window(text, item))
    ]
    assert any(distance > 20 for *_, distance, _ in expected)
    leaks_df = find_leaks(
        make_documents(spark, enumerate(texts)), make_benchmark(spark, [(0, item)])
    )
    assert_same_rows(collect_sorted_rows(leaks_df.drop("n_words")), expected)


@pytest.mark.parametrize("rule", [RULE, LeakRule(radius=3, blocks=4)])
def test_hamming_join_returns_exactly_the_fingerprints_within_radius(spark, rule):
    def make_bitmask(bits) -> int:
        return sum(1 << bit if bit < 63 else -(1 << bit) for bit in bits)

    rng = random.Random(1)
    block_radius = rule.radius // rule.blocks
    flips = [rng.sample(range(64), count) for count in range(65) for _ in range(8)]
    balanced_flips = [
        bit for bits in rule.block_bits for bit in bits[: block_radius + 1]
    ]
    flips += [balanced_flips, balanced_flips[1:], balanced_flips[:-1]]
    rows = [(number, 5, make_bitmask(bits)) for number, bits in enumerate(flips)]
    windows_df = create_small_dataframe(
        spark, rows, "number int, n_words int, simhash bigint"
    )
    items_df = create_small_dataframe(
        spark, [(1, 5, 0), (2, 6, 0)], "item int, n_words int, simhash bigint"
    )
    actual = collect_sorted_rows(
        join_by_hamming_distance(windows_df, items_df, rule),
        "number",
        "item",
        "distance",
    )
    assert actual == [
        (n, 1, len(bits)) for n, bits in enumerate(flips) if len(bits) <= rule.radius
    ]


def test_flag_leaks_handles_edge_case_rows(spark):
    item = "Which made-up river flows through the invented town of Émor?"
    rows = [
        (1, None),
        (2, ""),
        (3, "Yes"),
        (None, item),
        (4, item),
        (4, item),
        (4, "other text"),
    ]
    docs_df = make_documents(
        spark, [*rows, (5, f"{TextGenerator(1).text(200_000)} {item}")]
    )
    items_df = make_benchmark(
        spark, [(9, item), (8, item), (8, item), (7, None), (6, "Yes")]
    )
    conflicting_cols = "words", "start", "similarity", "item"
    flags_df = flag_leaks(
        with_conflicting_columns(docs_df, "item_id", *conflicting_cols),
        with_conflicting_columns(items_df, *conflicting_cols),
    )
    clean = (False, 0, None, None)
    leaked = (True, 2, 8, 1)
    assert collect_sorted_rows(flags_df) == [
        (1, *clean),
        (2, *clean),
        (3, *clean),
        (4, *leaked),
        (5, *leaked),
    ]

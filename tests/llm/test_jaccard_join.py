from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.components import connected_components
from barloom.llm.jaccard_join import find_duplicate_components, find_similar_pairs
from barloom.llm.parity_sketch import (
    SimilarityRule,
    compute_blocking_keys,
    compute_parity_sketch,
)
from barloom.runtime.frames import create_small_dataframe
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    TextGenerator,
    make_documents,
    with_conflicting_columns,
    split_words,
)

RULE = SimilarityRule(shingle_words=4, percent=85)


def get_shingles(text: str | None) -> frozenset:
    words = split_words(text)
    return frozenset(
        tuple(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    )


def brute_force_links(sets: dict[int, frozenset]) -> list[tuple[int, int, float]]:
    return [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]


def smallest_reachable(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    generator = TextGenerator(4)
    corpus = [
        None,
        "",
        " \t",
        "one",
        "ONE\n",
        "one two",
        "two one",
        "a b c d",
        "a b c d e",
        "É",
        "é",
    ]
    for length in (8, 12, 20, 30, 45, 70, 110, 160, 250):
        base = generator.text(length)
        corpus += [
            base,
            base.upper(),
            *(generator.edited(base, n) for n in (1, 1, 2, 4)),
        ]
        corpus += [
            f"{base} {generator.text(max(length // divisor, 1))}"
            for divisor in (5, 6, 7, 12)
        ]
    cluster_base = generator.text(120)
    corpus += [
        generator.edited(cluster_base, generator.random.choice([0, 1, 1, 2, 3, 4]))
        for _ in range(90)
    ]
    for _ in range(25):
        corpus.append(generator.edited(corpus[-1], 2))
    # Boundary cases: 17 of 20 shared shingles is exactly 85%, and 16 of 19 is just below it.
    corpus += [
        " ".join(f"{x}{n}" for n in range(k)) for x, k in zip("xxyy", (23, 20, 22, 19))
    ]
    return dict(zip(generator.random.sample(range(-50, 1000), len(corpus)), corpus))


@pytest.mark.parametrize("chunk_shingles", [2**18, 700])
def test_components_match_brute_force(spark, texts, chunk_shingles):
    sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    component_ids = smallest_reachable(sets, brute_force_links(sets))
    components_df = find_duplicate_components(
        make_documents(spark, texts.items()), RULE, chunk_shingles
    )
    assert collect_sorted_rows(components_df) == sorted(
        (n, len(sets[n]), component_ids[n]) for n in sets
    )


def test_pairs_match_brute_force(spark, texts):
    sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    representatives = {
        n: min(m for m in sets if sets[m] == sets[n]) if sets[n] else n for n in sets
    }
    result = find_similar_pairs(
        make_documents(spark, texts.items()), RULE, chunk_shingles=1500
    )
    assert collect_sorted_rows(result.members, "doc_id", "representative") == sorted(
        representatives.items()
    )
    assert_same_rows(
        collect_sorted_rows(result.links),
        brute_force_links({n: sets[n] for n in representatives.values()}),
    )


def test_find_duplicate_components_handles_edge_case_rows(spark):
    long_text = TextGenerator(5).text(150_000)
    rows = [
        (1, long_text),
        (2, f"{long_text} more"),
        (3, "a b"),
        (3, "a b"),
        (None, "a b"),
        (4, None),
    ]
    rows += [(6, "p q"), (7, "r s"), (8, "p q"), (8, "r s")]
    docs_df = with_conflicting_columns(
        make_documents(spark, rows), "component_id", "pivot", "key", "n_shingles"
    )
    actual = collect_sorted_rows(
        find_duplicate_components(docs_df), "doc_id", "component_id"
    )
    assert actual == [(1, 1), (2, 1), (3, 3), (4, 4), (6, 6), (7, 6), (8, 6)]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([30, 80, 85, 100]),
    st.integers(0),
)
def test_sets_at_threshold_share_blocking_key_and_pass_sketch_filter(
    n_shared, split, percent, seed
):
    n_differing = n_shared * 100 // percent - n_shared
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + n_differing, np.uint64
    )
    n_left_only = round(n_differing * split)
    left = np.sort(hashes[: n_left_only + n_shared])
    right = np.sort(hashes[n_left_only:])
    rule = SimilarityRule(percent=percent)
    assert np.intersect1d(
        compute_blocking_keys(left, rule), compute_blocking_keys(right, rule)
    ).size
    assert (
        np.bitwise_count(
            compute_parity_sketch(left, 7)[0] ^ compute_parity_sketch(right, 7)[0]
        ).sum()
        <= n_differing
    )


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (700, 700),
    ]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )

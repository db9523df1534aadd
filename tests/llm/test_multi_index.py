from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from barloom.llm.multi_index import Codebooks, build_index
from barloom.runtime.frames import create_small_dataframe
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns


def make_vectors(spark, rows):
    return create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def test_traverse_yields_all_cells_in_distance_order():
    rng = np.random.default_rng(1)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = np.ones(5)
    cells = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    assert (
        list(codebooks.traverse(query))
        == np.argsort(np.square(cells - query).sum(1)).tolist()
    )


@pytest.mark.parametrize("spread", [0, 4])
def test_recall_against_brute_force_with_one_third_duplicates(spark, spread):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 16)) + spread * rng.normal(size=(30, 16)).repeat(
        100, 0
    )
    points[1::3] = points[1]
    vectors_df = make_vectors(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, sample_rows=1000)
    results = collect_sorted_rows(index.search(vectors_df.filter("vec_id % 50 = 0")))
    assert index.entries.count() == 3000 and len(results) == 600
    hits = 0
    for query in range(0, 3000, 50):
        distances = np.linalg.norm(points - points[query], axis=1)
        ground_truth = [
            n for n in np.argsort(distances, kind="stable")[:11] if n != query
        ][:10]
        neighbors = [
            (score, vec_id)
            for query_id, _, vec_id, score in results
            if query_id == query
        ]
        assert neighbors == sorted(neighbors) and neighbors == [
            (pytest.approx(distances[n]), n) for _, n in neighbors
        ]
        hits += len({n for _, n in neighbors} & set(ground_truth))
    assert hits / 600 >= 0.9
    assert index.candidates < (300 if spread else 2500)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 0, 0]),
        (7, [1, 3, 4]),
        (5, [1, -3, 4]),
        (5, [1, -3, 4]),
        (-2, [1, 0, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [1, None, 0],
        [1, nan, 0],
        [1, -inf, 0],
        [1, 0],
    ]
    rows = [*valid_rows, (None, [1, 0, 0]), *enumerate(invalid_vectors, start=100)]
    vectors_df = with_conflicting_columns(
        make_vectors(spark, rows), "cell", "score", "rank", "query_id"
    )
    neighbors_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 100")
    )
    assert collect_sorted_rows(neighbors_df) == [
        (0, 1, -2, 0),
        (0, 2, 5, 5),
        (0, 3, 7, 5),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_returns_no_neighbors_for_empty_or_single_row_input(spark, rows):
    vectors_df = make_vectors(spark, rows)
    neighbors_df = build_index(vectors_df).search(vectors_df)
    assert collect_sorted_rows(neighbors_df) == [] and neighbors_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]

"""Approximate nearest neighbour search with an inverted multi-index.

The two halves of each vector are quantised separately, and each pair of centroids defines a cell.
A query probes cells in order of summed distance, using a heap to avoid a full sort, and the entries
in those cells are reranked by exact distance. See Babenko and Lempitsky, "The Inverted
Multi-Index" (2012).

The required search depth depends on the data, so it is calibrated against a brute-force search.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from math import ceil, isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.batches import blocks, runs
from barloom.llm.tables import id_column
from barloom.llm.words import hash_sequences
from barloom.runtime.scratch import materialize
from barloom.runtime.sizing import shuffle_partitions
from barloom.runtime.workers import Batches, Columns, map_batches

_ROWS_PER_CELL = 4
_MAX_CENTROIDS = 1024
_KMEANS_ITERATIONS = 12
_SAMPLE_VALUES = 2**22
_SHARD_VALUES = 2**21
_MIN_SHARD_ROWS = 128
_ASSIGN_BATCH_SIZE = 2048
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each half of a vector. Pair ``(i, j)`` maps to cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, n_centroids: int) -> Codebooks:
        halves = np.hsplit(sample, [sample.shape[1] // 2])
        return Codebooks(*(_k_means(half, n_centroids) for half in halves))

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first_half, second_half = np.hsplit(vectors, [self.first.shape[1]])
        return _assign_to_centroids(first_half, self.first) * len(
            self.second
        ) + _assign_to_centroids(second_half, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. Each pair is pushed when its predecessor is popped."""
        first_half, second_half = np.hsplit(query, [self.first.shape[1]])
        rows, row_distances = _rank_centroids(first_half, self.first)
        columns, column_distances = _rank_centroids(second_half, self.second)
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield rows[i] * len(columns) + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(
                    heap, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )


@dataclass(frozen=True)
class CellMap:
    """Range partitioning of cells into equal-sized shards; a large cell spans multiple shards.

    There are at most 1024 * 1024 cells, so the map is small enough to broadcast.
    """

    codebooks: Codebooks
    sizes: np.ndarray
    starts: np.ndarray
    shard_rows: int

    def shards_of(self, ids: np.ndarray, cells: np.ndarray) -> np.ndarray:
        salts = (hash_sequences(ids.view(np.uint64)[None]) >> np.uint64(1)).view(
            np.int64
        )
        return (self.starts[cells] + salts % self.sizes[cells]) // self.shard_rows

    def walk(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield each non-empty cell, nearest first, with the number of entries in earlier cells."""
        sizes, n_scanned = memoryview(self.sizes), 0
        for cell in self.codebooks.traverse(query):
            if sizes[cell]:
                yield cell, n_scanned
                n_scanned += sizes[cell]

    def visits(
        self, query: np.ndarray, n_candidates: int
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return the shards, and the cells in each, covering the nearest ``n_candidates`` entries."""
        selected_cells = []
        for cell, n_scanned in self.walk(query):
            if n_scanned >= n_candidates:
                break
            selected_cells.append(cell)
        cells = np.sort(selected_cells)
        first_shards = self.starts[cells] // self.shard_rows
        spans = (
            (self.starts[cells] + self.sizes[cells] - 1) // self.shard_rows
            - first_shards
            + 1
        )
        shards = np.repeat(first_shards - np.cumsum(spans) + spans, spans) + np.arange(
            spans.sum()
        )
        unique_shards, offsets = np.unique(shards, return_index=True)
        flat_cells = np.repeat(cells, spans).astype(np.int32)
        return unique_shards, pa.ListArray.from_arrays(
            np.append(offsets, len(shards)), flat_cells
        )


@dataclass(frozen=True)
class MultiIndex:
    """A vector index. ``entries`` maps vectors to cells; queries rerank at least ``candidates``."""

    entries: DataFrame
    cells: CellMap | None
    candidates: int

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for query rows of ``vec_id, embedding``.

        The score is the double-precision Euclidean distance, with ties broken by ascending id.
        Self-matches by id are excluded. Queries are filtered and deduplicated like index entries.
        """
        if self.cells is None:
            return _top_k_per_query(
                self.entries.sparkSession.createDataFrame([], _SEARCH_RESULT_SCHEMA), k
            )
        cell_map_bc = self.entries.sparkSession.sparkContext.broadcast(self.cells)
        n_candidates = max(self.candidates, k + 1)

        def assign_shards(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                ids = batch["vec_id"].to_numpy()
                cells = batch["cell"].to_numpy()
                yield cell_map_bc.value.shards_of(ids, cells), *batch.columns

        def route_queries(batches: Batches) -> Iterator[Columns]:
            for block in blocks(batches):
                for row_idx, query in enumerate(_to_embedding_matrix(block)):
                    shards, cells = cell_map_bc.value.visits(query, n_candidates)
                    yield shards, *block.take(
                        np.full(len(shards), row_idx)
                    ).columns, cells

        base_schema = "shard bigint, vec_id bigint, embedding array<double>"
        valid_queries = _deduplicate_by_id(
            _filter_by_dimension(
                _filter_valid_vectors(queries), self.cells.codebooks.dimensions
            )
        )
        routed_queries = map_batches(
            valid_queries, route_queries, f"{base_schema}, cells array<int>"
        )
        combined_df = (
            map_batches(self.entries, assign_shards, f"{base_schema}, cell int")
            .unionByName(routed_queries, allowMissingColumns=True)
            .repartition("shard")
            .sortWithinPartitions("shard", F.col("cell").asc_nulls_last())
        )
        return _top_k_per_query(
            map_batches(
                combined_df, lambda batches: _rerank(batches, k), _SEARCH_RESULT_SCHEMA
            ),
            k,
        )


def build_index(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    sample_rows: int = 50_000,
    n_calibration_queries: int = 200,
) -> MultiIndex:
    """Build an index over rows of ``vec_id, embedding``.

    The codebooks are fitted on a sample capped at ``sample_rows`` rows and 32 MB. The exact ``k``
    nearest neighbours of ``n_calibration_queries`` sampled rows are computed over the full dataset,
    and the search depth is calibrated to reach ``target_recall`` on them.

    Rows are dropped if the id is null or the vector is null, is all zeros, has non-finite values or
    differs from the most common dimension. Duplicate ids keep the lexicographically smallest
    vector. Extra columns are ignored, and an empty index returns no results.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("length")
    ).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return MultiIndex(valid_vectors, None, 0)
    dimensions, n_rows = most_common
    valid_vectors = materialize(
        _deduplicate_by_id(_filter_by_dimension(valid_vectors, dimensions))
    )
    sample = _sample(
        valid_vectors, n_rows, max(1, min(sample_rows, _SAMPLE_VALUES // dimensions))
    )
    n_centroids = min(max(isqrt(n_rows // _ROWS_PER_CELL), 1), _MAX_CENTROIDS)
    codebooks = Codebooks.fit(_to_embedding_matrix(sample), n_centroids)
    codebooks_bc = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def quantise(batches: Batches) -> Iterator[Columns]:
        for block in blocks(batches):
            yield *block.columns, codebooks_bc.value.cells_of(
                _to_embedding_matrix(block)
            )

    entries = materialize(
        map_batches(
            valid_vectors, quantise, "vec_id bigint, embedding array<double>, cell int"
        )
    )
    index = MultiIndex(entries, _build_cell_map(entries, codebooks), n_rows)
    return replace(
        index,
        candidates=_estimate_candidate_count(
            index, sample[:n_calibration_queries], k, target_recall
        ),
    )


def find_exact_neighbours(
    entries: DataFrame, queries: pa.RecordBatch, k: int = 10
) -> DataFrame:
    """Run brute-force k-NN for a batch of queries, with the same output schema as ``search``."""
    queries_bc = entries.sparkSession.sparkContext.broadcast(
        list(zip(queries["vec_id"].to_pylist(), _to_embedding_matrix(queries)))
    )

    def scan_entries(batches: Batches) -> Iterator[Columns]:
        for block in blocks(batches):
            ids, vectors = block["vec_id"].to_numpy(), _to_embedding_matrix(block)
            neighbours = [
                _find_nearest_vectors(*query, ids, vectors, k)
                for query in queries_bc.value
            ]
            yield [np.concatenate(column) for column in zip(*neighbours)]

    return _top_k_per_query(
        map_batches(
            entries.select("vec_id", "embedding"), scan_entries, _SEARCH_RESULT_SCHEMA
        ),
        k,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        id_column("vec_id"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return typed_df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _filter_by_dimension(vectors: DataFrame, dimensions: int) -> DataFrame:
    return vectors.filter(F.size("embedding") == dimensions)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample(vectors: DataFrame, n_rows: int, limit: int) -> pa.RecordBatch:
    """Sample the rows with the lowest id hashes. Prefiltering keeps the final sort small."""
    id_hash = F.pmod(F.xxhash64("vec_id"), F.lit(2**52))
    prefiltered_df = vectors.filter(id_hash < (2 * limit + 64) / n_rows * 2**52)
    sample = prefiltered_df.orderBy(id_hash, "vec_id").limit(limit).toArrow()
    return (
        (sample if len(sample) else vectors.limit(1).toArrow())
        .combine_chunks()
        .to_batches()[0]
    )


def _build_cell_map(entries: DataFrame, codebooks: Codebooks) -> CellMap:
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    rows_per_partition = ceil(sizes.sum() / shuffle_partitions(entries.sparkSession))
    shard_rows = max(
        min(rows_per_partition, _SHARD_VALUES // codebooks.dimensions), _MIN_SHARD_ROWS
    )
    return CellMap(codebooks, sizes, np.cumsum(sizes) - sizes, shard_rows)


def _estimate_candidate_count(
    index: MultiIndex, queries: pa.RecordBatch, k: int, target_recall: float
) -> int:
    """Estimate how many candidates are needed to reach the target recall on the given queries."""
    ground_truth = F.broadcast(find_exact_neighbours(index.entries, queries, k))
    cells_by_query = (
        index.entries.join(ground_truth, "vec_id")
        .groupBy("query_id")
        .agg(F.collect_list("cell"))
    )
    true_cells = dict(cells_by_query.collect())
    depths = []
    for query_id, query in zip(
        queries["vec_id"].to_pylist(), _to_embedding_matrix(queries)
    ):
        remaining_cells = true_cells.get(query_id, [])
        for cell, n_scanned in index.cells.walk(query):
            if not remaining_cells:
                break
            if cell in remaining_cells:
                depths += [n_scanned] * remaining_cells.count(cell)
                remaining_cells = [other for other in remaining_cells if other != cell]
    return int(np.quantile(depths or [0], target_recall, method="higher")) + 1


def _rerank(batches: Batches, k: int) -> Iterator[Columns]:
    """Buffer each shard's entries, then stream its queries and rerank their candidates.

    Within a shard, entries must precede queries and be sorted by cell.
    """
    chunks = (
        (batch["shard"][run.start].as_py(), batch[run])
        for batch in batches
        for run in runs(batch["shard"].to_numpy())
    )
    for _, shard_chunks in groupby(chunks, itemgetter(0)):
        buffer = []
        for _, chunk in shard_chunks:
            n_entries = len(chunk) - chunk["cell"].null_count
            if n_entries:
                buffer = [pa.concat_batches([*buffer, chunk[:n_entries]])]
            if buffer and n_entries < len(chunk):
                yield _answer(chunk[n_entries:], buffer[0], k)


def _answer(queries: pa.RecordBatch, entries: pa.RecordBatch, k: int) -> Columns:
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = _to_embedding_matrix(entries)
    neighbours = []
    for query_id, query, query_cells in zip(
        queries["vec_id"], _to_embedding_matrix(queries), queries["cells"]
    ):
        starts = np.searchsorted(cells, query_cells.values, "left")
        sizes = np.searchsorted(cells, query_cells.values, "right") - starts
        row_idx = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(
            sizes.sum()
        )
        neighbours.append(
            _find_nearest_vectors(
                query_id.as_py(), query, ids[row_idx], vectors[row_idx], k
            )
        )
    return [np.concatenate(column) for column in zip(*neighbours)]


def _find_nearest_vectors(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
):
    """Return ``query_id, vec_id, score`` for the ``k`` nearest vectors, excluding self-matches."""
    diffs = vectors - query
    scores = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))[ids != query_id]
    ids = ids[ids != query_id]
    if len(ids) > k:
        within_cutoff = scores <= np.partition(scores, k - 1)[k - 1]
        scores = scores[within_cutoff]
        ids = ids[within_cutoff]
    top_k_idx = np.lexsort((ids, scores))[:k]
    return np.full(len(top_k_idx), query_id), ids[top_k_idx], scores[top_k_idx]


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)


def _rank_centroids(
    point: np.ndarray, centroids: np.ndarray
) -> tuple[list[int], list[float]]:
    """Return the centroid indices and their squared distances to ``point``, nearest first."""
    distances = np.square(centroids - point).sum(axis=1)
    order = np.argsort(distances, kind="stable")
    return order.tolist(), distances[order].tolist()


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.square(centroids).sum(axis=1)
    chunks = np.split(
        points, range(_ASSIGN_BATCH_SIZE, len(points), _ASSIGN_BATCH_SIZE)
    )
    return np.concatenate(
        [np.argmin(squared_norms - 2 * chunk @ centroids.T, axis=1) for chunk in chunks]
    )


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first distinct points of a randomly ordered sample."""
    seeds = list({point.tobytes(): point for point in points}.values())[:n_centroids]
    centroids = np.array(seeds)
    for _ in range(_KMEANS_ITERATIONS):
        labels = _assign_to_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids

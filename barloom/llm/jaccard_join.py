"""Exact n-gram Jaccard similarity self-join using parity sketches.

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. Join representatives on blocking keys derived from their sketches. The smallest id with a shared
   key is its pivot, and documents with the same band and pivot form a bucket. Every matching pair
   shares a bucket, but pairs are not enumerated. The keys are larger than the texts once shuffled,
   so they are joined one key partition at a time, deleting each one's files before the next.
3. Compare sketches within tiles of bounded size, and verify candidate pairs against their
   shingles. A small bucket is a single tile. A large bucket is split into chunks, and each pair
   of chunks forms a tile.

For connected components, matches are first found within each chunk. This connects most of a large
near-duplicate cluster, so comparisons between chunks of the same component can be skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from barloom.llm.batches import blocks
from barloom.llm.components import connected_components
from barloom.llm.parity_sketch import (
    BAND_BITS,
    SimilarityRule,
    compute_blocking_keys,
    linked_pairs,
    hash_shingles,
)
from barloom.llm.tables import select_doc_texts
from barloom.runtime.scratch import materialize, materialize_and_clean_up
from barloom.runtime.workers import Batches, Columns, map_batches, tuples

CHUNK_SHINGLES = 2**18

_BUCKET_COLUMNS = ["band", "pivot"]
_TILE_COLUMNS = [*_BUCKET_COLUMNS, "first_chunk", "second_chunk"]
_MAX_CHUNK_DOCS = 1024
# Store each blocking key partition in its own column, so its join can prune the others.
_KEY_PARTITION_COLUMNS = [f"keys{partition}" for partition in range(3)]


@dataclass(frozen=True)
class SimilarPairs:
    """The result of a similarity self-join.

    ``members`` has ``doc_id, n_shingles, representative``, where the representative is the smallest
    id with the same shingle set. ``links`` has ``left_id, right_id, similarity`` for each matching
    pair of representatives, smaller id first.
    """

    members: DataFrame
    links: DataFrame


def find_duplicate_components(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id``, identifying each component by its smallest id.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased. The rule's similarity threshold is
    inclusive. Texts are compared in full regardless of length, with no false negatives;
    ``chunk_shingles`` only limits memory per task.

    Null or blank texts have no shingles and match nothing. Rows with a null id are dropped. Rows
    with the same id are merged into one row with the largest shingle count and the union of their
    matches. Other columns are ignored, and empty input returns an empty result.
    """

    def compute_components() -> DataFrame:
        join = _SimilarityJoin.prepare(docs, rule, chunk_shingles)
        large_buckets = join.crowded_neighbourhoods()
        initial_tiles = materialize(
            join.first_tiles(large_buckets).join(join.texts, "doc_id")
        )
        edges = join.verify(initial_tiles, spanning=True).select("left_id", "right_id")
        components = connected_components(
            edges.union(join.members.select("doc_id", "representative"))
        )
        if not large_buckets.isEmpty():
            remaining = join.neighbours.join(
                large_buckets, _BUCKET_COLUMNS, "left_semi"
            )
            texts = (
                initial_tiles.filter(F.col("chunks") > 1)
                .select("doc_id", "text")
                .distinct()
            )
            tiles = join.chunk_pairs(
                _with_component_id(remaining, components, "label")
            ).join(texts, "doc_id")
            new_edges = materialize(
                join.verify(tiles, spanning=True).select("left_id", "right_id")
            )
            components = (
                components
                if new_edges.isEmpty()
                else connected_components(components.union(new_edges))
            )
        shingle_counts = join.members.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        return _with_component_id(shingle_counts, components, "component_id")

    return materialize_and_clean_up(docs.sparkSession, compute_components)


def find_similar_pairs(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    chunk_shingles: int = CHUNK_SHINGLES,
) -> SimilarPairs:
    """Return all matching pairs of distinct shingle sets.

    The number of pairs is quadratic in the size of a near-duplicate cluster, so prefer
    ``find_duplicate_components`` unless you need every pair. See that function for edge cases.
    """
    join = _SimilarityJoin.prepare(docs, rule, chunk_shingles)
    tiles = join.chunk_pairs(join.neighbours.withColumn("label", F.col("doc_id")))
    matches = join.verify(tiles.join(join.texts, "doc_id"), spanning=False)
    links = matches.groupBy("left_id", "right_id").agg(
        F.max("similarity").alias("similarity")
    )
    return SimilarPairs(join.members, links)


@dataclass(frozen=True)
class _SimilarityJoin:
    """Intermediate state of the similarity join.

    ``neighbours`` has ``band, pivot, doc_id, load``, where ``load`` is the fraction of a chunk's
    capacity that the document uses.
    """

    texts: DataFrame
    rule: SimilarityRule
    members: DataFrame
    neighbours: DataFrame

    @staticmethod
    def prepare(
        docs: DataFrame, rule: SimilarityRule, chunk_shingles: int
    ) -> _SimilarityJoin:
        """Sketch and deduplicate the documents, then assign representatives to buckets.

        Aggregates are materialized before being joined back, so that Spark can split skewed keys.
        """

        def sketch_documents(batches: Batches) -> Iterator[Columns]:
            for block in blocks(batches):
                shingle_sets = list(hash_shingles(block["text"], rule.shingle_words))
                digests = [
                    xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                ]
                keys = [
                    compute_blocking_keys(shingles, rule) for shingles in shingle_sets
                ]
                yield block["doc_id"], list(
                    map(len, shingle_sets)
                ), digests, *_partition_keys(keys)

        texts = select_doc_texts(docs)
        key_columns = ", ".join(
            f"{column} array<bigint>" for column in _KEY_PARTITION_COLUMNS
        )
        schema = f"doc_id bigint, n_shingles bigint, digest binary, {key_columns}"
        sketched = materialize(map_batches(texts, sketch_documents, schema))
        duplicate_digests = _find_shared_keys(
            sketched.filter(F.col("n_shingles") > 0), "digest"
        )
        representative = F.coalesce("pivot", "doc_id").alias("representative")
        members = materialize(
            sketched.join(duplicate_digests, "digest", "left").select(
                "doc_id", "digest", "n_shingles", representative
            )
        )
        duplicates = members.filter(F.col("doc_id") != F.col("representative"))
        deduplicated = sketched.join(duplicates, ["doc_id", "digest"], "left_anti")
        neighbours_by_partition = [
            materialize_and_clean_up(
                docs.sparkSession,
                partial(_find_candidate_neighbours, deduplicated, keys, chunk_shingles),
            )
            for keys in _KEY_PARTITION_COLUMNS
        ]
        neighbours = reduce(DataFrame.union, neighbours_by_partition).distinct()
        return _SimilarityJoin(
            texts, rule, members.drop("digest"), materialize(neighbours)
        )

    def crowded_neighbourhoods(self) -> DataFrame:
        """Return the buckets that need more than one chunk, with the count in ``chunks``."""
        sizes = self.neighbours.groupBy(_BUCKET_COLUMNS).agg(
            F.ceil(F.sum("load")).alias("chunks")
        )
        return materialize(sizes.filter(F.col("chunks") > 1))

    def first_tiles(self, large_buckets: DataFrame) -> DataFrame:
        """Build one tile per chunk, replicating the pivot to every chunk to connect them."""
        n_chunks = F.coalesce("chunks", F.lit(1))
        is_pivot = F.col("doc_id") == F.col("pivot")
        pivot_chunks = F.when(is_pivot, F.sequence(F.lit(0), n_chunks - 1))
        return (
            self.neighbours.join(large_buckets, _BUCKET_COLUMNS, "left")
            .withColumn(
                "first_chunk",
                F.explode(pivot_chunks.otherwise(F.array(_assign_chunk(n_chunks)))),
            )
            .withColumns({"second_chunk": F.col("first_chunk")})
            .withColumns({"side": F.col("doc_id"), "label": F.col("doc_id")})
        )

    def chunk_pairs(self, labelled: DataFrame) -> DataFrame:
        """Build tiles covering every pair of documents with different labels in a bucket.

        A label with many documents gets dedicated chunks, which are never paired with each other.
        """
        labelled = materialize(labelled)
        large_labels = materialize(
            labelled.groupBy(*_BUCKET_COLUMNS, "label")
            .agg(F.sum("load").alias("total"))
            .filter(F.col("total") > 0.5)
            .select(*_BUCKET_COLUMNS, "label", F.ceil("total").alias("own_chunks"))
        )
        candidates = labelled.join(large_labels, [*_BUCKET_COLUMNS, "label"], "left")
        is_mixed = F.col("own_chunks").isNull()
        mixed_by_bucket = candidates.filter(is_mixed).groupBy(_BUCKET_COLUMNS)
        mixed_chunks = materialize(
            mixed_by_bucket.agg(F.ceil(F.sum("load")).alias("mixed_chunks"))
        )
        owner = F.when(~is_mixed, F.col("label"))
        chunk = F.xxhash64(
            is_mixed, owner, _assign_chunk(F.coalesce("own_chunks", "mixed_chunks"))
        )
        assignments = materialize(
            candidates.join(mixed_chunks, _BUCKET_COLUMNS, "left").select(
                *_BUCKET_COLUMNS,
                "doc_id",
                "label",
                owner.alias("owner"),
                chunk.alias("chunk"),
            )
        )
        return assignments.join(
            _pair_chunks(assignments), [*_BUCKET_COLUMNS, "chunk"]
        ).select(
            *_BUCKET_COLUMNS,
            F.least("chunk", "partner").alias("first_chunk"),
            F.greatest("chunk", "partner").alias("second_chunk"),
            F.when(F.col("chunk") == F.col("partner"), F.col("doc_id"))
            .otherwise(F.col("chunk"))
            .alias("side"),
            "doc_id",
            "label",
        )

    def verify(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return ``left_id, right_id, similarity`` for the matches within each tile.

        ``tiles`` must include the ``text`` column.
        """
        rule = self.rule
        n_tile_columns = len(_TILE_COLUMNS)

        def find_matches(batches: Batches) -> Iterator[Columns]:
            rows = (
                (*row, shingles)
                for block in blocks(batches)
                for row, shingles in zip(
                    tuples(block.drop_columns(["text"])),
                    hash_shingles(block["text"], rule.shingle_words),
                )
                if len(shingles)
            )
            matches = []
            for (band, *_), tile_rows in groupby(
                rows, itemgetter(*range(n_tile_columns))
            ):
                ids, sides, labels, shingle_sets = zip(
                    *(row[n_tile_columns:] for row in tile_rows)
                )
                pairs = linked_pairs(
                    shingle_sets,
                    np.array(sides),
                    np.array(labels),
                    band,
                    rule,
                    spanning,
                )
                matches += [
                    (ids[left], ids[right], similarity)
                    for left, right, similarity in pairs
                ]
                if len(matches) >= 10_000:
                    yield list(zip(*matches))
                    matches = []
            yield list(zip(*matches))

        by_tile = (
            tiles.select(*_TILE_COLUMNS, "doc_id", "side", "label", "text")
            .repartition(*_TILE_COLUMNS)
            .sortWithinPartitions(*_TILE_COLUMNS, "doc_id")
        )
        return map_batches(
            by_tile, find_matches, "left_id bigint, right_id bigint, similarity double"
        )


def _partition_keys(keys: list[np.ndarray]) -> Iterator[pa.ListArray]:
    """Partition each document's keys by value, so that equal keys land in the same partition."""
    flat_keys = np.concatenate(keys)
    offsets = np.cumsum([0, *map(len, keys)])
    partition_ids = (flat_keys >> BAND_BITS) % len(_KEY_PARTITION_COLUMNS)
    for partition_id in range(len(_KEY_PARTITION_COLUMNS)):
        indices = np.flatnonzero(partition_ids == partition_id)
        yield pa.ListArray.from_arrays(
            indices.searchsorted(offsets), flat_keys[indices]
        )


def _find_candidate_neighbours(
    sketched: DataFrame, keys: str, chunk_shingles: int
) -> DataFrame:
    """Return ``band, pivot, doc_id, load`` for documents sharing a key in the ``keys`` column."""
    doc_keys = sketched.select("doc_id", "n_shingles", F.explode(keys).alias("key"))
    load = F.least(
        F.col("n_shingles") / chunk_shingles + 1 / _MAX_CHUNK_DOCS, F.lit(0.5)
    )
    band = F.col("key").bitwiseAND(2**BAND_BITS - 1)
    return (
        doc_keys.join(_find_shared_keys(doc_keys, "key"), "key")
        .select(band.alias("band"), "pivot", "doc_id", load.alias("load"))
        .distinct()
    )


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys shared by multiple document ids, with the smallest id as ``pivot``."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    return materialize(id_ranges.filter(F.col("pivot") < F.col("last")).drop("last"))


def _pair_chunks(assignments: DataFrame) -> DataFrame:
    """Pair each chunk with the chunks in its bucket that it must be compared against."""
    owners = assignments.groupBy(*_BUCKET_COLUMNS, "owner").agg(
        F.collect_set("chunk").alias("chunks")
    )
    other_owners = owners.withColumnsRenamed({"owner": "other", "chunks": "partners"})
    return materialize(
        owners.join(other_owners, _BUCKET_COLUMNS)
        .filter(F.coalesce(F.col("owner") != F.col("other"), F.lit(True)))
        .select(*_BUCKET_COLUMNS, F.explode("chunks").alias("chunk"), "partners")
        .select(*_BUCKET_COLUMNS, "chunk", F.explode("partners").alias("partner"))
    )


def _assign_chunk(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_chunks)


def _with_component_id(
    df: DataFrame, components: DataFrame, output_column: str
) -> DataFrame:
    """Add each document's component id as ``output_column``, defaulting to its ``doc_id``."""
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn(output_column, F.coalesce("component", "doc_id")).drop(
        "component"
    )

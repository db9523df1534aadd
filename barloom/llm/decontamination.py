"""Detect benchmark contamination in documents with SimHash, using only DataFrame functions.

A window is a span of a document with the same word count as a benchmark item. Its SimHash is split
into blocks and joined with a multi-index of the items' fingerprints, which by the pigeonhole
principle yields every item within a Hamming radius (Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing", 2012). Candidates are then verified by the weighted
Jaccard similarity of their shingles. Shingles are weighted by character length, which down-weights
runs of short, common words.

There is a window for every word position and item length, and nearly all have no overlap with any
item. Prefix filtering prunes them: each item has a set of anchor shingles, large enough that a
window without any of them can't reach the threshold. Every document position is looked up among
the anchors, and every window containing an anchor is fingerprinted. The filter introduces no false
negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.tables import id_column, select_doc_texts, text_column
from barloom.runtime.scratch import materialize, materialize_and_clean_up
from barloom.runtime.sizing import max_broadcast_rows

_SIMHASH_BITS = 64
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_WINDOW_KEY_COLUMNS = ("doc_id", "copy", "start", "n_words")


@dataclass(frozen=True)
class LeakRule:
    """Leak criteria: Hamming distance at most ``radius`` and similarity at least ``threshold``.

    At a similarity of 0.6, fingerprints differ in about 15 bits, with a standard deviation of 3.4.
    The default radius is four standard deviations above that, so in practice only the threshold
    determines a match. A lower threshold needs a larger radius.
    """

    shingle_words: int = 3
    threshold: float = 0.6
    radius: int = 29
    blocks: int = 10

    def __post_init__(self) -> None:
        if not (self.shingle_words > 0 and 0 < self.threshold <= 1):
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]"
            )
        if not (
            0 <= self.radius <= _SIMHASH_BITS and 2 <= self.blocks <= _SIMHASH_BITS
        ):
            raise ValueError(
                f"The radius must lie in 0 to {_SIMHASH_BITS}, and blocks in 2 to {_SIMHASH_BITS}"
            )

    @property
    def block_bits(self) -> list[range]:
        boundaries = [
            _SIMHASH_BITS * block // self.blocks for block in range(self.blocks + 1)
        ]
        return [range(low, high) for low, high in pairwise(boundaries)]


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id, item_id, similarity, distance, start, n_words`` of each pair's best window.

    ``docs_df`` has ``doc_id, text`` and ``benchmark_df`` has ``item_id, text``. Words are
    lowercased runs of letters and digits, and ``start`` is a zero-based word offset. Similarity
    ties are broken by smallest Hamming distance, then earliest start. A document with fewer words
    than an item is treated as a single window; documents may have any length.

    Texts that are null or shorter than a shingle never match. Documents with a null id are
    dropped; items with a null id are kept. Rows that share an id are reported as one, other
    columns are ignored, and the result is empty if either input is empty.
    """

    def compute_leaks() -> DataFrame:
        items_df = _prepare_benchmark_items(benchmark_df, rule)
        windows_df = materialize(
            _extract_candidate_windows(
                select_doc_texts(docs_df), _select_anchor_shingles(items_df, rule), rule
            )
        )
        candidates_df = join_by_hamming_distance(
            compute_simhashes(windows_df, *_WINDOW_KEY_COLUMNS), items_df, rule
        )
        item_shingles_df = _broadcast_if_small(
            items_df.select("item", "item_id", F.col("shingles").alias("item_shingles"))
        )
        verified_df = (
            candidates_df.join(windows_df, list(_WINDOW_KEY_COLUMNS))
            .join(item_shingles_df, "item")
            .withColumn(
                "similarity",
                _weighted_jaccard(F.col("shingles"), F.col("item_shingles")),
            )
            .filter(F.col("similarity") >= rule.threshold)
        )
        negated_similarity = (-F.col("similarity")).alias("worse")
        best_match = F.min(
            F.struct(negated_similarity, "similarity", "distance", "start", "n_words")
        ).alias("best")
        best_matches_df = verified_df.groupBy("doc_id", "item_id").agg(best_match)
        return best_matches_df.select("doc_id", "item_id", "best.*").drop("worse")

    return materialize_and_clean_up(docs_df.sparkSession, compute_leaks)


def flag_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document id with ``contaminated``, ``n_items`` and the most similar item.

    ``item_id`` and ``similarity`` are null for a clean document. See ``find_leaks`` for details.
    """
    best_item_id = F.min(F.struct((-F.col("similarity")).alias("worse"), "item_id"))[
        "item_id"
    ]
    leaks_by_doc_df = (
        find_leaks(docs_df, benchmark_df, rule)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    doc_ids_df = select_doc_texts(docs_df).select("doc_id").distinct()
    return doc_ids_df.join(leaks_by_doc_df, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        "similarity",
    )


def compute_simhashes(shingled_df: DataFrame, *keys: str) -> DataFrame:
    """Compute a ``simhash`` per key; each bit is a length-weighted majority vote of ``shingles``."""
    weighted_hashes_df = shingled_df.select(
        *keys, F.explode("shingles").alias("shingle")
    ).select(
        *keys, F.xxhash64("shingle").alias("hash"), F.length("shingle").alias("weight")
    )
    bit_exprs = (
        f"if(2 * sum(getbit(hash, {bit}) * weight) > sum(weight), shiftleft(1L, {bit}), 0L)"
        for bit in range(_SIMHASH_BITS)
    )
    return weighted_hashes_df.groupBy(*keys).agg(
        F.expr(" | ".join(bit_exprs)).alias("simhash")
    )


def join_by_hamming_distance(
    windows_df: DataFrame, items_df: DataFrame, rule: LeakRule
) -> DataFrame:
    """Join windows to each ``item`` of equal ``n_words`` within the radius, adding ``distance``.

    Two such fingerprints differ by at most ``radius // blocks`` bits in at least one block. Each
    item is indexed under all such variants of its blocks, and pairs are deduplicated by keeping
    only the first matching block.
    """
    block_radius = rule.radius // rule.blocks
    flip_masks = [
        [
            sum(1 << bit for bit in flipped)
            for flipped in _subsets(range(len(bits)), block_radius)
        ]
        for bits in rule.block_bits
    ]
    block_flip_masks = F.from_json(F.lit(str(flip_masks)), "array<array<bigint>>")[
        F.col("block")
    ]
    index_df = (
        _explode_simhash_blocks(items_df.select("item", "n_words", "simhash"), rule)
        .withColumn("flip", F.explode(block_flip_masks))
        .withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
        .select(
            "n_words", "block", "value", "item", F.col("simhash").alias("item_simhash")
        )
    )
    diff_bits = F.col("simhash").bitwiseXOR(F.col("item_simhash"))
    block_matches = [
        F.bit_count(_extract_bits(diff_bits, bits)) <= block_radius
        for bits in rule.block_bits
    ]
    first_match = F.coalesce(
        *(F.when(match, block) for block, match in enumerate(block_matches))
    )
    return (
        _explode_simhash_blocks(windows_df, rule)
        .join(_broadcast_if_small(index_df), ["n_words", "block", "value"])
        .filter(
            (F.col("block") == first_match) & (F.bit_count(diff_bits) <= rule.radius)
        )
        .select(*windows_df.columns, "item", F.bit_count(diff_bits).alias("distance"))
    )


def _prepare_benchmark_items(benchmark_df: DataFrame, rule: LeakRule) -> DataFrame:
    """Return ``item, item_id, n_words, shingles, simhash`` for the benchmark items.

    ``item`` is a surrogate key that stays unique even if ids repeat.
    """
    shingled_df = (
        benchmark_df.select(id_column("item_id"), _words(text_column()).alias("words"))
        .filter(F.size("words") >= rule.shingle_words)
        .distinct()
        .select(
            F.xxhash64("item_id", "words").alias("item"),
            "item_id",
            F.size("words").alias("n_words"),
            _shingles(F.col("words"), rule).alias("shingles"),
        )
    )
    return materialize(shingled_df.join(compute_simhashes(shingled_df, "item"), "item"))


def _select_anchor_shingles(items_df: DataFrame, rule: LeakRule) -> DataFrame:
    """Return ``anchor, n_words`` for each item's rarest shingles.

    Shingles are selected until the remaining share of the item's weight is below the threshold.
    """
    shingles_df = items_df.select(
        "item", "n_words", F.explode("shingles").alias("shingle")
    )
    frequencies_df = shingles_df.groupBy("shingle").agg(F.count("*").alias("items"))
    item_window = Window.partitionBy("item")
    suffix_window = item_window.orderBy(
        "items", F.length("shingle").desc(), "shingle"
    ).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.sum(F.length("shingle"))
    return materialize(
        shingles_df.join(frequencies_df, "shingle")
        .withColumn("rest", weight.over(suffix_window) / weight.over(item_window))
        .filter(F.col("rest") >= rule.threshold)
        .select(
            _shingle_key(F.split("shingle", " "), F.lit(0), rule).alias("anchor"),
            "n_words",
        )
        .distinct()
    )


def _extract_candidate_windows(
    texts_df: DataFrame, anchors_df: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return the ``shingles`` of each window that contains an anchor.

    ``copy`` is a text hash that distinguishes different texts with the same id.
    """
    tokenized_df = texts_df.select(
        "doc_id", F.xxhash64("text").alias("copy"), _words("text").alias("words")
    )
    positions_df = tokenized_df.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    ).select(
        "doc_id",
        "copy",
        "position",
        F.size("words").alias("doc_words"),
        _shingle_key(F.col("words"), F.col("position"), rule).alias("anchor"),
    )
    last_start = F.greatest(F.col("doc_words") - F.col("n_words"), F.lit(0))
    starts = F.sequence(
        F.greatest(F.col("position") + rule.shingle_words - F.col("n_words"), F.lit(0)),
        F.least("position", last_start),
    )
    spans_df = materialize(
        positions_df.join(_broadcast_if_small(anchors_df), "anchor")
        .select("doc_id", "copy", "n_words", F.explode(starts).alias("start"))
        .groupBy("doc_id", "copy")
        .agg(F.collect_set(F.struct("start", "n_words")).alias("spans"))
    )
    candidate_docs_df = texts_df.join(
        _broadcast_if_small(spans_df.select("doc_id")), "doc_id", "left_semi"
    )
    window_words = F.slice("words", F.col("start") + 1, F.col("n_words"))
    return (
        candidate_docs_df.withColumn("copy", F.xxhash64("text"))
        .dropDuplicates(["doc_id", "copy"])
        .join(spans_df, ["doc_id", "copy"])
        .select("doc_id", "copy", _words("text").alias("words"), "spans")
        .select("doc_id", "copy", "words", F.inline("spans"))
        .select(*_WINDOW_KEY_COLUMNS, window_words.alias("window"))
        .select(
            *_WINDOW_KEY_COLUMNS, _shingles(F.col("window"), rule).alias("shingles")
        )
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if its count of rows plus array elements is within the limit."""
    array_sizes = [
        F.size(name) for name, dtype in df.dtypes if dtype.startswith("array")
    ]
    value_count = (
        df.agg(F.sum(reduce(Column.__add__, array_sizes, F.lit(1)))).first()[0] or 0
    )
    return F.broadcast(df) if value_count <= max_broadcast_rows(df.sparkSession) else df


def _words(text: Column | str) -> Column:
    return F.array_remove(F.split(F.lower(text), _NON_WORD_PATTERN), "")


def _shingle_key(words: Column, position: Column, rule: LeakRule) -> Column:
    return F.xxhash64(
        *(F.get(words, position + offset) for offset in range(rule.shingle_words))
    )


def _shingles(words: Column, rule: LeakRule) -> Column:
    """Return the distinct shingles of a word array, which must be at least one shingle long."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - rule.shingle_words + 1, F.lit(1))
    )
    return F.array_distinct(
        F.transform(
            starts,
            lambda start: F.array_join(F.slice(words, start, rule.shingle_words), " "),
        )
    )


def _weighted_jaccard(left: Column, right: Column) -> Column:
    intersection = F.array_intersect(left, right)
    union = F.array_union(left, right)
    return F.length(F.array_join(intersection, "")) / F.length(F.array_join(union, ""))


def _explode_simhash_blocks(simhashes_df: DataFrame, rule: LeakRule) -> DataFrame:
    block_values = F.array(
        *(_extract_bits(F.col("simhash"), bits) for bits in rule.block_bits)
    )
    return simhashes_df.select("*", F.posexplode(block_values).alias("block", "value"))


def _extract_bits(fingerprint: Column, bits: range) -> Column:
    return F.shiftrightunsigned(fingerprint, bits.start).bitwiseAND(2 ** len(bits) - 1)


def _subsets(values: range, max_size: int) -> list[tuple[int, ...]]:
    return [
        subset for size in range(max_size + 1) for subset in combinations(values, size)
    ]

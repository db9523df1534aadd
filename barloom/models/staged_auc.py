"""Exact ROC AUC of a classifier after each boosting iteration."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numbers import ratio
from barloom.models.boosting import TreeModel
from barloom.models.growing import BLOCK_ROWS
from barloom.models.trees import Booster, binned
from barloom.operators.evaluation import roc_auc
from barloom.runtime.frames import create_small_dataframe
from barloom.runtime.sizing import max_group_rows
from barloom.runtime.workers import Batches, Columns, map_batches

# Above this replication factor, it is cheaper to shuffle one margin per row and tree.
_MAX_REPLICATION = 32


def staged_auc(model: TreeModel, dataset: DataFrame) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` per ``tree_count`` and ``segment``.

    Each segment's positives and negatives are split into chunks of bounded size. Each pair of a
    positive and a negative chunk (a tile) goes to one task, which counts concordant pairs after
    every tree. This shuffles features instead of per-tree margins.
    """
    is_positive = F.col("label_class") == 1
    labeled_df = dataset.filter(F.col("label_class").isin(0, 1))
    layout, num_tiles, replication = _plan_tiles(labeled_df, is_positive)
    if not model.tree_count or not num_tiles or replication > _MAX_REPLICATION:
        margins_df = model.staged_margins(dataset, ["segment", "label_class"])
        return roc_auc(margins_df, "margin", "label_class", ["tree_count", "segment"])

    booster = model.used
    key_hash = F.xxhash64("symbol", "trade_date")
    grid_rows = F.col("_down")
    grid_cols = F.col("_across")
    row_start = F.pmod(key_hash, grid_rows) * grid_cols
    tile_offsets = F.when(
        is_positive, F.sequence(row_start, row_start + grid_cols - 1)
    ).otherwise(
        F.sequence(F.pmod(key_hash, grid_cols), grid_rows * grid_cols - 1, grid_cols)
    )
    tiled_df = (
        labeled_df.join(F.broadcast(layout), "segment")
        .withColumn("_place", F.explode(tile_offsets))
        .withColumn("_tile", (F.col("_first") + F.col("_place")).cast("int"))
        .repartitionById(num_tiles, "_tile")
        .select("_first", is_positive, *model.feature_columns())
    )

    def count_tile_pairs(batches: Batches) -> Iterator[Columns]:
        if tile_batches := list(batches):
            first_tile, labels, *features = pa.Table.from_batches(tile_batches).columns
            bins, labels = binned(features, booster.cuts), labels.to_numpy()
            class_margins = (
                _sorted_margins(booster, bins.compress(mask, 1))
                for mask in (labels, ~labels)
            )
            concordant = list(map(_count_concordant_pairs, *class_margins))
            yield [first_tile[0].as_py()] * len(concordant), range(
                1, len(concordant) + 1
            ), concordant

    count_columns = ["positives", "negatives"]
    total_pairs = F.col("positives").cast("double") * F.col("negatives")
    return (
        map_batches(
            tiled_df, count_tile_pairs, "_first bigint, tree_count int, _wins double"
        )
        .groupBy("_first", "tree_count")
        .agg(F.sum("_wins").alias("_wins"))
        .join(F.broadcast(layout), "_first")
        .select(
            "tree_count",
            "segment",
            *count_columns,
            ratio("_wins", total_pairs).alias("auc"),
        )
    )


def _plan_tiles(df: DataFrame, is_positive: Column) -> tuple[DataFrame, int, int]:
    """Return each segment's tile grid, the total tile count and the max majority-class replication."""
    spark = df.sparkSession
    class_counts = (
        df.groupBy("segment")
        .agg(F.count_if(is_positive), F.count_if(~is_positive))
        .collect()
    )
    rows_per_core = (
        sum(max(row[1:]) for row in class_counts)
        / spark.sparkContext.defaultParallelism
    )
    target_rows = max(rows_per_core, BLOCK_ROWS)
    max_rows = max_group_rows(spark)
    grids, num_tiles, replication = [], 0, 0
    for name, *counts in class_counts:
        grid_rows, grid_cols = (
            max(round(n / target_rows), ceil(n / max_rows), 1) for n in counts
        )
        grids.append((name, *counts, num_tiles, grid_rows, grid_cols))
        num_tiles = num_tiles + grid_rows * grid_cols
        replication = max(replication, min(grid_rows, grid_cols))
    column_names = ("positives", "negatives", "_first", "_down", "_across")
    schema = "segment string, " + ", ".join(f"{name} bigint" for name in column_names)
    return create_small_dataframe(spark, grids, schema), num_tiles, replication


def _sorted_margins(booster: Booster, bins: np.ndarray) -> Iterator[np.ndarray]:
    blocks = np.array_split(bins, bins.shape[1] // BLOCK_ROWS + 1, axis=1)
    for block_margins in zip(*map(booster.margins, blocks)):
        margins = np.concatenate(block_margins)
        margins.sort()
        yield margins


def _count_concordant_pairs(positives: np.ndarray, negatives: np.ndarray) -> float:
    """Count pairs where the positive scores higher, with ties as 0.5. Expects sorted arrays."""
    if not len(negatives):
        return 0.0
    num_lower = np.searchsorted(negatives, positives)
    is_tied = negatives.take(num_lower, mode="clip") == positives
    num_ties = (
        np.searchsorted(negatives, positives[is_tied], "right") - num_lower[is_tied]
    )
    return float(num_lower.sum() + num_ties.sum() / 2)

"""Compute connected components from an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.runtime.scratch import materialize, materialize_and_clean_up


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Return ``node, component`` for each non-root node of a two-column edge list.

    A component is identified by its root, the smallest node in it; unlisted nodes are their own
    roots. Each iteration hooks every node to its smallest neighbour and applies pointer jumping,
    which halves path lengths. Iterations are materialized to the shared scratch directory, which
    truncates lineage and lets Spark split joins that are skewed by high-degree nodes.
    """

    def compute_components() -> DataFrame:
        edges_df = materialize(
            _orient_edges(edge_list_df, *edge_list_df.columns, F.lit(True))
        )
        while not edges_df.filter("moved").isEmpty():
            edges_df = materialize(_hook_and_jump(edges_df))
        return edges_df.select("node", F.col("parent").alias("component"))

    return materialize_and_clean_up(edge_list_df.sparkSession, compute_components)


def _hook_and_jump(edges_df: DataFrame) -> DataFrame:
    min_parents_df = materialize(
        edges_df.groupBy("node").agg(F.min("parent").alias("least"))
    )
    grandparents_df = min_parents_df.select(
        F.col("node").alias("parent"), F.col("least").alias("above")
    )
    is_min_parent = F.col("parent") == F.col("least")
    return _orient_edges(
        edges_df.join(min_parents_df, "node").join(grandparents_df, "parent", "left"),
        F.when(is_min_parent, F.col("node")).otherwise(F.col("least")),
        F.coalesce("above", "parent"),
        ~is_min_parent | F.col("above").isNotNull(),
    )


def _orient_edges(
    edges_df: DataFrame, src: Column | str, dst: Column | str, has_moved: Column
) -> DataFrame:
    """Return distinct edges from the larger ``node`` to the smaller ``parent``, without self-loops."""
    return (
        edges_df.groupBy(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
        )
        .agg(F.max(has_moved).alias("moved"))
        .filter(F.col("node") != F.col("parent"))
    )

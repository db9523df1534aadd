"""Selection of the top-scoring symbols. Ties are always broken by ascending symbol."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numbers import is_finite
from barloom.functions.text import normalize_symbol
from barloom.operators.arrival import deduplicate_by_arrival
from barloom.runtime.sizing import LookupTable

SCORE_KEY = ["strategy_name", "symbol", "trade_date"]


def get_first_valid_scores(alpha: DataFrame) -> DataFrame:
    """Return the first finite ``score`` per strategy, symbol and date; reruns never overwrite it.

    Also supports streaming DataFrames.
    """
    has_keys = (
        F.isnotnull("strategy_name")
        & F.isnotnull("ts_code")
        & F.isnotnull("trade_date")
    )
    scores = alpha.filter(has_keys & is_finite("alpha_score")).select(
        "strategy_name",
        normalize_symbol("ts_code").alias("symbol"),
        "trade_date",
        F.col("alpha_score").alias("score"),
        "row_id",
    )
    return deduplicate_by_arrival(scores, SCORE_KEY)


def select_top_k(
    scores: DataFrame,
    k: int,
    group_cols: Sequence[str] = ("trade_date",),
    score_col: str = "score",
) -> DataFrame:
    """Return the ``k`` highest non-null scores per group, with a 1-based ``pick_rank``.

    Spark pushes the rank filter down as a limit before the shuffle, so each task shuffles only its
    local top ``k`` rows per group.
    """
    if k < 1:
        raise ValueError(f"At least one symbol must be picked, not {k}")
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc(score_col), "symbol")
    return (
        scores.filter(F.isnotnull(score_col))
        .withColumn("pick_rank", F.row_number().over(rank_window))
        .filter(F.col("pick_rank") <= k)
    )


def get_latest_cross_section(df: DataFrame) -> DataFrame:
    """Return the rows on the table's latest date, omitting symbols whose data ends earlier."""
    return df.filter(F.col("trade_date") == df.agg(F.max("trade_date")).scalar())


def limit_symbols(df: DataFrame, max_symbols: int) -> DataFrame:
    """Return all rows for the first ``max_symbols`` symbols in code-point order."""
    selected_symbols = LookupTable.of(
        df.select("symbol").distinct().orderBy("symbol").limit(max_symbols)
    )
    return df.join(selected_symbols.join_side, "symbol", "left_semi")

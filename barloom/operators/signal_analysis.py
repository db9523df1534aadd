"""Assessing outside strategies by whether their scores foretell next-session rises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.conventions import RISE_THRESHOLD
from barloom.functions.factors import (
    next_close_return,
    next_high_return,
    threshold_label,
)
from barloom.functions.numbers import ratio, relative_change
from barloom.functions.rolling import shift
from barloom.functions.times import calendar_year, month_start
from barloom.operators.evaluation import roc_auc
from barloom.operators.panel import Panel, with_factors
from barloom.operators.ranks import percentile, rank_cross_sections
from barloom.operators.selection import top_k
from barloom.runtime.scratch import materialize


def with_outcomes(scores: DataFrame, panel: Panel) -> DataFrame:
    """The scores dated on a session, with ``hit``: 1 for a rise, 0 for none, null if unknown."""
    outcomes = (
        with_factors(panel, {"outcome": next_high_return()}, reach=1)
        .filter(F.isnotnull("outcome"))
        .select("symbol", "trade_date", threshold_label("outcome").alias("hit"))
    )
    return panel.calendar.with_index(scores).join(
        outcomes, ["symbol", "trade_date"], "left"
    )


def monthly_hit_rates(outcomes: DataFrame, k: int) -> DataFrame:
    """Per strategy and month, how often its daily top ``k`` rose, against all that it scored."""
    outcomes = materialize(
        outcomes.select("strategy_name", "symbol", "trade_date", "score", "hit")
    )
    month = ["strategy_name", month_start()]
    hits = F.count_if(F.col("hit") == 1)
    known = F.count("hit")
    of_picks = (
        top_k(outcomes, k, ["strategy_name", "trade_date"])
        .groupBy(*month)
        .agg(
            F.count("*").alias("picks"),
            known.alias("known_picks"),
            hits.alias("hits"),
            ratio(hits, known).alias("hit_rate"),
        )
    )
    of_all = outcomes.groupBy(*month).agg(ratio(hits, known).alias("base_rate"))
    return of_picks.join(of_all, ["strategy_name", "month_start"])


def yearly_auc(outcomes: DataFrame) -> DataFrame:
    """Per strategy and year, how well the scores separate the known outcomes."""
    known = outcomes.filter(F.isnotnull("hit")).select("*", calendar_year())
    return roc_auc(known, "score", "hit", ["strategy_name", "calendar_year"])


def classify_bursts(
    panel: Panel, sector_scores: DataFrame, hot_above: float = 0.5
) -> DataFrame:
    """Each session on which a symbol's high burst above its last close, and what came after.

    ``sector_heat`` is the percentile of the symbol's score among all that are scored on the date.
    A burst is ``sector_backed`` above ``hot_above``, otherwise ``isolated`` or ``unscored``.
    """
    key = ["symbol", "trade_date"]
    score = F.col("score")
    heat = F.col("sector_heat")
    scored = sector_scores.select(
        *key, score.alias("sector_score"), score.alias("sector_heat")
    )
    ranked = rank_cross_sections(scored, ["sector_heat"], percentile, is_computed=False)
    moves = {
        "burst_return": relative_change("high", shift("close", 1)),
        "next_return": next_close_return(),
    }
    bursts = with_factors(panel, moves, reach=1).filter(
        F.col("burst_return") > RISE_THRESHOLD
    )
    kind = F.when(heat > hot_above, "sector_backed").when(heat <= hot_above, "isolated")
    return bursts.join(ranked, key, "left").select(
        *key,
        "burst_return",
        "sector_score",
        "sector_heat",
        kind.otherwise("unscored").alias("burst_kind"),
        "next_return",
    )

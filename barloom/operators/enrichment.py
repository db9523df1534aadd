"""Enrich bars with news sentiment and external alpha scores, joined on exact code and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.conventions import (
    COMBINED_STRATEGY,
    ENRICHED_FIELDS,
    SCORE_FIELDS,
    SECTOR_STRATEGY,
)
from barloom.functions.numbers import finite
from barloom.functions.text import normalize_symbol, safe_symbol
from barloom.operators.arrival import deduplicate_by_arrival
from barloom.operators.bars import clean_bars
from barloom.operators.calendar import Calendar
from barloom.operators.columns import fill_missing
from barloom.operators.panel import Panel, align_to_calendar, compute_instrument_ranges
from barloom.operators.skew import salted_left_join
from barloom.runtime.threads import run_concurrently

BAR_KEY = ["ts_code", "trade_date"]
STRATEGY_BY_FIELD = {"sector_score": SECTOR_STRATEGY, "total_score": COMBINED_STRATEGY}


def aggregate_daily_sentiment(news: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute row counts, the mean finite score and any extra aggregates per exact code and date.

    Also supports streaming input. Partial aggregation before the shuffle limits skew from stocks
    with heavy news coverage.
    """
    score = finite("score")
    return (
        news.filter(F.isnotnull("ts_code") & F.isnotnull("trade_date"))
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("news_rows"),
            F.count(score).alias("scored_rows"),
            F.avg(score).alias("sentiment"),
            *extra_aggs,
        )
    )


def filter_by_strategy(alpha: DataFrame, strategy: str) -> DataFrame:
    """Return the alpha rows whose strategy name matches exactly."""
    return alpha.filter(F.col("strategy_name") == strategy)


def filter_exported_strategies(alpha: DataFrame) -> DataFrame:
    """Return the alpha rows for the strategies used to enrich bars."""
    return alpha.filter(F.col("strategy_name").isin(*STRATEGY_BY_FIELD.values()))


def enrich_bars(stored_bars: DataFrame, news: DataFrame, alpha: DataFrame) -> DataFrame:
    """Return every stored bar with all eleven fields. Duplicate alpha keys fan out the join.

    ``arrival`` orders the rows by the arrival of the bar, then by the arrival of its scores.
    """
    scores = [
        filter_by_strategy(alpha, strategy).select(
            *BAR_KEY,
            F.col("alpha_score").alias(field),
            F.col("row_id").alias(f"{field}_row_id"),
        )
        for field, strategy in STRATEGY_BY_FIELD.items()
    ]
    joined = salted_left_join(
        clean_bars(stored_bars), BAR_KEY, [_mean_sentiment(news)], scores
    )
    arrival = F.struct("row_id", *(f"{field}_row_id" for field in STRATEGY_BY_FIELD))
    return _fill_defaults(joined).select(
        *BAR_KEY, "row_id", arrival.alias("arrival"), *ENRICHED_FIELDS
    )


def enrich_deduplicated_bars(
    stored_bars: DataFrame, news: DataFrame, alpha: DataFrame
) -> DataFrame:
    """Return the first bar per exact code and date, with its first scores and file-safe ``symbol``.

    All three tables are reduced to one row per key first, so the joins reuse that partitioning and
    don't fan out. Different spellings of a symbol still produce duplicates; ``row_id`` orders them.
    """
    bars = deduplicate_by_arrival(
        _clean_bars_with_code(stored_bars).withColumn("_arrival", F.col("row_id")),
        BAR_KEY,
    )
    with_news = bars.join(_mean_sentiment(news), BAR_KEY, "left")
    joined = with_news.join(_get_first_scores(alpha), BAR_KEY, "left")
    keys = (
        _panel_symbol().alias("symbol"),
        "trade_date",
        F.col("_arrival").alias("row_id"),
    )
    return _fill_defaults(joined).select(*keys, *ENRICHED_FIELDS)


def build_market_panel(
    stored_bars: DataFrame, news: DataFrame, alpha: DataFrame
) -> Panel:
    """Build the daily panel with all eleven enriched fields."""
    instruments = build_market_instruments(stored_bars)
    calendar, width = run_concurrently(
        stored_bars.sparkSession,
        [lambda: build_market_calendar(stored_bars), instruments.count],
    )
    values = align_to_calendar(
        enrich_deduplicated_bars(stored_bars, news, alpha), calendar, ["row_id"], width
    )
    return Panel(calendar, instruments, values, width)


def build_market_calendar(stored_bars: DataFrame) -> Calendar:
    """Build only the calendar used by ``build_market_panel``."""
    return Calendar.of(_clean_bars_with_code(stored_bars))


def build_market_instruments(stored_bars: DataFrame) -> DataFrame:
    """Build only the instrument list used by ``build_market_panel``."""
    return compute_instrument_ranges(
        _clean_bars_with_code(stored_bars).withColumn("symbol", _panel_symbol())
    )


def _panel_symbol() -> Column:
    return normalize_symbol(safe_symbol("ts_code"))


def _clean_bars_with_code(stored_bars: DataFrame) -> DataFrame:
    return clean_bars(stored_bars).filter(F.trim("ts_code") != "")


def _mean_sentiment(news: DataFrame) -> DataFrame:
    return aggregate_daily_sentiment(news).select(*BAR_KEY, "sentiment")


def _get_first_scores(alpha: DataFrame) -> DataFrame:
    """Return each strategy's first score per key, even if null, in a single scan."""
    strategy = F.col("strategy_name")
    first_scores = [
        F.min_by("alpha_score", F.when(strategy == name, F.col("row_id"))).alias(field)
        for field, name in STRATEGY_BY_FIELD.items()
    ]
    return filter_exported_strategies(alpha).groupBy(*BAR_KEY).agg(*first_scores)


def _fill_defaults(joined: DataFrame) -> DataFrame:
    """Fill missing scores with 0 and set ``factor`` to 1, since prices are already adjusted."""
    return fill_missing(joined, SCORE_FIELDS).withColumn("factor", F.lit(1.0))

"""Queries that compute factors and evaluate their predictive power."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.conventions import MINUTE
from barloom.functions import factors, limits
from barloom.functions.factors import (
    FACTOR_NAMES,
    MAX_LOOKBACK_SESSIONS,
    standard_factors,
)
from barloom.functions.numbers import if_else, indicator, round_to
from barloom.functions.rolling import rolling_mean, rolling_std, shift
from barloom.jobs.factor_store import upsert_factor_table
from barloom.operators import datasets, factor_analysis
from barloom.operators.bars import build_price_panel, validate_minute_bars
from barloom.operators.calendar import Calendar
from barloom.operators.columns import fill_missing
from barloom.operators.enrichment import build_market_panel
from barloom.operators.opening import compute_opening_flow
from barloom.operators.panel import Panel, build_panel, with_factors
from barloom.operators.ranks import estimate_percentiles, rank_cross_sections
from barloom.operators.selection import select_top_k
from barloom.plans.inputs import (
    load_bars_and_scores,
    load_daily_panel,
    create_scratch_store,
)
from barloom.sources.tables import load_table

SWEEP_WINDOWS = (5, 14, 20, 60)
NEW_SESSIONS = 5
SCREEN_SIZE = 10


def factor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight factors and both labels for each symbol and session."""
    return datasets.factor_table(load_daily_panel(spark, data_dir))


def factor_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last five sessions into a table of all earlier ones and return the changed rows."""
    bars = load_table(spark, data_dir, "stock_daily")
    store = create_scratch_store(spark, "factors")
    upsert_factor_table(
        bars.filter(F.col("trade_date") < _lookback_start_date(bars, NEW_SESSIONS)),
        store,
    )
    return upsert_factor_table(bars, store)


def factor_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five windowed factors at four window sizes."""
    return factor_analysis.sweep_window_sizes(
        load_daily_panel(spark, data_dir), SWEEP_WINDOWS
    )


def custom_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-defined factors from prices, sentiment and alpha scores."""
    factor_exprs = {
        "sentiment_mean_5d": rolling_mean("sentiment", 5),
        "score_change_1d": F.col("total_score") - shift("total_score", 1),
        "return_sd_20d": rolling_std(factors.momentum(1), 20),
        "good_news_share_14d": rolling_mean(indicator(F.col("sentiment") > 0), 14),
        "hot_sector_return_5d": if_else(
            F.col("sector_score") > 0.5, factors.momentum(5), 0.0
        ),
        "forward_return_5d": factors.next_close_return(5),
    }
    return with_factors(
        build_market_panel(*load_bars_and_scores(spark, data_dir)),
        factor_exprs,
        reach=20,
    )


def intraday_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and volume factors on the minute panel, with window sizes in minutes."""
    bars = validate_minute_bars(load_table(spark, data_dir, "minute_bars")).accepted
    factor_exprs = {
        "amplitude": factors.amplitude(),
        "lower_shadow_ratio": factors.lower_shadow_ratio(),
        "volume_ratio_20": factors.volume_shrink(20),
        "return_20": factors.momentum(20),
        "volatility_20": factors.volatility(20),
        "rsi_sim_14": factors.up_day_ratio(14),
    }
    return with_factors(build_panel(bars, MINUTE), factor_exprs, MAX_LOOKBACK_SESSIONS)


def opening_flow_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's return and share of daily traded value in the first 30 minutes."""
    return compute_opening_flow(
        validate_minute_bars(load_table(spark, data_dir, "minute_bars")).accepted
    )


def limit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each symbol and session as limit-up, limit-down, suspended or buyable."""
    flag_exprs = limits.limit_flags(previous_close=shift("close", 1))
    return with_factors(load_daily_panel(spark, data_dir), flag_exprs, reach=1)


def latest_factor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest session's top ten symbols by amplitude plus lower shadow ratio.

    Only the last 21 sessions are read, since no output factor needs a longer lookback.
    """
    bars = load_table(spark, data_dir, "stock_daily")
    start_date = _lookback_start_date(bars, MAX_LOOKBACK_SESSIONS + 1)
    recent_panel = build_price_panel(bars.filter(F.col("trade_date") >= start_date))
    factor_exprs = {
        "amplitude": factors.amplitude(),
        "lower_shadow_ratio": factors.lower_shadow_ratio(),
        "turnover": factors.turnover(),
        "return_20d": factors.momentum(20),
    }
    latest_df = with_factors(recent_panel, factor_exprs).filter(
        F.col("trade_date") == recent_panel.calendar.last_time()
    )
    score = round_to(F.col("amplitude") + F.col("lower_shadow_ratio"), 6)
    picks = select_top_k(
        fill_missing(latest_df, factor_exprs).withColumn("score", score), SCREEN_SIZE
    )
    return picks.select("pick_rank", "symbol", "trade_date", "score", *factor_exprs)


def factor_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each factor to a centred rank per date to remove scale and outlier effects."""
    panel = load_daily_panel(spark, data_dir)
    factors_df = _compute_standard_factors(panel)
    num_dates = panel.calendar.size
    return rank_cross_sections(
        factors_df, FACTOR_NAMES, width=panel.width, groups=num_dates
    )


def factor_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factor's cross-sectional percentile per date to within 0.01."""
    panel = load_daily_panel(spark, data_dir)
    return estimate_percentiles(
        _compute_standard_factors(panel), FACTOR_NAMES, panel.calendar.size
    )


def factor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factor's yearly quantiles to detect outliers and drift."""
    factors_df = _compute_standard_factors(load_daily_panel(spark, data_dir))
    return factor_analysis.estimate_yearly_quantiles(factors_df, FACTOR_NAMES)


def factor_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's AUC for predicting next-session rises, as a model baseline."""
    dataset = datasets.classifier_dataset(load_daily_panel(spark, data_dir))
    return factor_analysis.compute_single_factor_auc(dataset, FACTOR_NAMES)


def factor_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each factor's daily rank correlation (rank IC) with the next session's return."""
    panel = load_daily_panel(spark, data_dir)
    factors_df = datasets.factor_table(panel)
    num_dates = panel.calendar.size
    return factor_analysis.compute_daily_rank_correlation(
        factors_df, FACTOR_NAMES, panel.width, num_dates
    )


def factor_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-session return and hit rate for each factor's daily quintiles."""
    panel = load_daily_panel(spark, data_dir)
    factors_df = datasets.factor_table(panel)
    num_dates = panel.calendar.size
    return factor_analysis.compute_quintile_returns(
        factors_df, FACTOR_NAMES, panel.width, num_dates
    )


def factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of factor ranks to identify redundant factors."""
    return factor_analysis.compute_pairwise_correlations(
        factor_ranks(spark, data_dir), FACTOR_NAMES
    )


def _compute_standard_factors(panel: Panel) -> DataFrame:
    return with_factors(panel, standard_factors(), MAX_LOOKBACK_SESSIONS)


def _lookback_start_date(bars: DataFrame, sessions: int) -> Column:
    """Return the start of the last ``sessions`` sessions, clamped to the earliest date."""
    calendar = Calendar.of(bars)
    return F.lit(calendar.time_at(max(calendar.size - sessions, 0)))

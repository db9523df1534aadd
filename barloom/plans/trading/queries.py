"""Stock selection, backtesting and signal evaluation queries over the stored alpha scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.conventions import COMBINED_STRATEGY, SECTOR_STRATEGY
from barloom.operators import signal_analysis
from barloom.operators.bars import normalize_bars
from barloom.operators.calendar import Calendar
from barloom.operators.enrichment import filter_by_strategy
from barloom.operators.performance import summarize_performance, with_equity_curve
from barloom.operators.portfolio import PORTFOLIO, Backtest, TradingRules
from barloom.operators.selection import select_top_k, get_first_valid_scores
from barloom.operators.stress import find_bear_markets
from barloom.plans.inputs import load_daily_panel
from barloom.sources.tables import load_table

PORTFOLIO_SIZE = 5
SWEEP_SIZES = (1, 5, 10, 20)
HIT_RATE_PICKS = 10
# Fees and slippage as fractions of traded value; sells also incur stamp duty.
BUY_COST = 0.0015
SELL_COST = 0.0025


def daily_top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top five stocks by combined signal score for each date."""
    picks = select_top_k(
        get_first_valid_scores(_load_combined_alpha(spark, data_dir)), PORTFOLIO_SIZE
    )
    return picks.select("trade_date", "pick_rank", "symbol", "score")


def opening_order_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate next-open orders for the daily top five, unless they open limit-up or suspended."""
    orders = _build_top_five_backtest(spark, data_dir).opening_orders()
    return orders.select(
        "signal_date", "pick_rank", "symbol", "entry_date", "open_change", "status"
    )


def portfolio_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equal-weight positions in the daily top five, entered the next session if buyable."""
    holdings = _build_top_five_backtest(spark, data_dir).holdings()
    return holdings.select("trade_date", "symbol", "signal_date", "weight")


def rebalance_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positions to buy, sell and hold at each session's close."""
    trades = _build_top_five_backtest(spark, data_dir).trades()
    return trades.select("trade_date", "symbol", "side", "weight_change")


def portfolio_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-five portfolio's daily return and account value with the benchmark return."""
    report = _build_top_five_backtest(spark, data_dir).report(COMBINED_STRATEGY)
    return report.select("trade_date", "positions", "ret", "bench", "account_value")


def portfolio_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the portfolio's daily turnover, transaction costs and net return."""
    backtest = _build_top_five_backtest(spark, data_dir)
    report = backtest.with_costs(
        backtest.report(COMBINED_STRATEGY), BUY_COST, SELL_COST
    )
    return report.select(
        "trade_date", "bought", "sold", "cost", "ret", "net_ret", "account_value"
    )


def regime_filtered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest moving to cash whenever the index closes below its 20-session moving average."""
    backtest = _build_top_five_backtest(spark, data_dir)
    report = backtest.with_regime_filter(backtest.report(COMBINED_STRATEGY))
    return report.select(
        "trade_date", "in_cash", "ret", "filtered_ret", "account_value"
    )


def stop_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a stop-loss that sells a holding at the next open after it falls more than 5%."""
    backtest = _build_top_five_backtest(spark, data_dir)
    report = backtest.with_stop_loss(backtest.report(COMBINED_STRATEGY))
    return report.select(
        "trade_date", "stop_sales", "ret", "stopped_ret", "account_value"
    )


def bear_market_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-five portfolio's performance in each index drawdown of 10% or more."""
    backtest = _build_top_five_backtest(spark, data_dir)
    report = backtest.report(COMBINED_STRATEGY, period=None)
    return find_bear_markets(backtest.with_index_close(report), PORTFOLIO).drop(
        *PORTFOLIO
    )


def sector_heat_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each 4% price jump as sector-driven or isolated, with the next session's return."""
    alpha = filter_by_strategy(
        load_table(spark, data_dir, "stock_daily_alpha"), SECTOR_STRATEGY
    )
    return signal_analysis.classify_bursts(
        load_daily_panel(spark, data_dir), get_first_valid_scores(alpha)
    )


def return_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the portfolio's return to individual stocks to check for concentration."""
    return _build_top_five_backtest(spark, data_dir).attribution().drop(*PORTFOLIO)


def strategy_topk_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored strategy at four portfolio sizes in a single backtest."""
    alpha = load_table(spark, data_dir, "stock_daily_alpha")
    strategies = alpha.select("strategy_name").dropna().distinct()
    report = _build_backtest(spark, data_dir, alpha, TradingRules(SWEEP_SIZES)).report(
        strategies
    )
    summary = summarize_performance(with_equity_curve(report, PORTFOLIO), PORTFOLIO)
    return summary.drop("sessions", "bench_total_return")


def pick_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly hit rates (gain > 4%) of each strategy's daily top ten and scored universe."""
    return signal_analysis.compute_monthly_hit_rates(
        _load_score_outcomes(spark, data_dir), HIT_RATE_PICKS
    )


def signal_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each strategy's yearly AUC for predicting next-session rises."""
    return signal_analysis.compute_yearly_auc(_load_score_outcomes(spark, data_dir))


def _load_combined_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_strategy(
        load_table(spark, data_dir, "stock_daily_alpha"), COMBINED_STRATEGY
    )


def _build_top_five_backtest(spark: SparkSession, data_dir: str) -> Backtest:
    rules = TradingRules(sizes=[PORTFOLIO_SIZE])
    return _build_backtest(
        spark, data_dir, _load_combined_alpha(spark, data_dir), rules
    )


def _build_backtest(
    spark: SparkSession, data_dir: str, alpha: DataFrame, rules: TradingRules
) -> Backtest:
    bars = normalize_bars(load_table(spark, data_dir, "stock_daily"))
    return Backtest.of(get_first_valid_scores(alpha), bars, Calendar.of(bars), rules)


def _load_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = get_first_valid_scores(load_table(spark, data_dir, "stock_daily_alpha"))
    return signal_analysis.with_outcomes(scores, load_daily_panel(spark, data_dir))

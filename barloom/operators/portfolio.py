"""Backtests of equal-weight portfolios that rotate daily into the best-scored symbols.

Any holding may be replaced on any day, so the target is simply each session's top picks, and the
whole backtest is joins and windows with no loop over days. Sales are never blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.conventions import BENCHMARK, PRICE_LIMIT, TEST_PERIOD, Period
from barloom.functions.limits import limit_flags
from barloom.functions.numbers import if_else, is_true, relative_change
from barloom.functions.rolling import rolling_mean
from barloom.operators.arrival import first_arrivals
from barloom.operators.bars import with_row_id
from barloom.operators.calendar import Calendar
from barloom.operators.performance import net_asset_value
from barloom.operators.selection import top_k
from barloom.runtime.sizing import Lookup

PORTFOLIO = ["strategy_name", "top_k"]
_QUOTE_KEY = ["symbol", "date_idx"]
# An index close must lie this far below its mean to count, so that a flat market is never weak.
_WEAKNESS_MARGIN = 1e-6


@dataclass(frozen=True)
class TradingRules:
    """Every strategy is traded once for each of the portfolio ``sizes``."""

    sizes: Sequence[int] = (5,)
    entry_lag: int = 1
    price_limit: float = PRICE_LIMIT
    capital: float = 1_000_000.0
    benchmark: str = BENCHMARK

    def __post_init__(self) -> None:
        if min(self.sizes, default=0) < 1:
            raise ValueError(
                f"A portfolio holds at least one symbol, not {list(self.sizes)}"
            )
        if self.entry_lag < 0:
            raise ValueError("A pick cannot be entered before its signal")


@dataclass(frozen=True)
class Backtest:
    """The picks of any number of strategies, and just the prices needed to trade them."""

    calendar: Calendar
    picks: Lookup
    quotes: Lookup
    rules: TradingRules

    @staticmethod
    def of(
        scores: DataFrame, bars: DataFrame, calendar: Calendar, rules: TradingRules
    ) -> Backtest:
        """Read the scores and the bars once each; all else works on picks times sessions.

        ``scores`` has one ``score`` per ``strategy_name``, ``symbol`` and ``trade_date``. ``bars``
        are a panel's values, or bars by ``symbol`` with a ``row_id`` that settles repeats.
        """
        best = top_k(
            calendar.with_index(scores), max(rules.sizes), ["strategy_name", "date_idx"]
        )
        entries = best.select(
            "strategy_name",
            F.col("trade_date").alias("signal_date"),
            "pick_rank",
            "symbol",
            (F.col("date_idx") + rules.entry_lag).alias("date_idx"),
        )
        picks = Lookup.of(entries.filter(F.col("date_idx") < calendar.size))
        return Backtest(
            calendar, picks, _quotes(picks, bars, calendar, rules.benchmark), rules
        )

    def opening_orders(self) -> DataFrame:
        """Each pick as an order for its entry session's open: ``buy``, or why it is excluded."""
        flags = limit_flags("previous_close", self.rules.price_limit)
        status = (
            F.when(flags["suspended"], "suspended")
            .when(flags["limit_up_at_open"], "limit_up")
            .otherwise("buy")
        )
        orders = self.calendar.with_time(
            self._with_prices(self.picks.rows), time="entry_date"
        )
        return orders.withColumns(
            {"open_change": flags["open_change"], "status": status}
        )

    def holdings(self) -> DataFrame:
        """The positions at each close. Blocked and unfilled slots stay in cash.

        Within a run of picks on consecutive sessions, a symbol is held from the first session on
        which it can be bought to the end of the run.
        """
        slots = (
            self._with_prices(self.picks.rows)
            .withColumn("top_k", self._each_size())
            .filter(F.col("pick_rank") <= F.col("top_k"))
            .withColumn(
                "_run", F.col("date_idx") - F.row_number().over(_position_history())
            )
        )
        run_so_far = Window.partitionBy(*PORTFOLIO, "symbol", "_run").orderBy(
            "date_idx"
        )
        buyable = limit_flags("previous_close", self.rules.price_limit)["buyable"]
        held = slots.withColumn("_bought", F.max(buyable).over(run_so_far)).filter(
            "_bought"
        )
        return self.calendar.with_time(held).select(
            *PORTFOLIO,
            "date_idx",
            "trade_date",
            "symbol",
            "signal_date",
            (1 / F.col("top_k")).alias("weight"),
        )

    def trades(self) -> DataFrame:
        """What to ``buy``, ``hold`` and ``sell`` at each close."""
        session = F.col("date_idx")
        weight = F.col("weight")
        history = _position_history()

        def trade(at: Column, side: str, change: Column) -> Column:
            return F.struct(
                at.alias("date_idx"),
                F.lit(side).alias("side"),
                change.alias("weight_change"),
            )

        was_held = F.lag(session).over(history) == session - 1
        stays_held = is_true(F.lead(session).over(history) == session + 1)
        now = if_else(
            was_held, trade(session, "hold", F.lit(0.0)), trade(session, "buy", weight)
        )
        afterwards = F.when(~stays_held, trade(session + 1, "sell", -weight))
        trades = (
            self.holdings()
            .withColumn("_trades", F.array_compact(F.array(now, afterwards)))
            .select(*PORTFOLIO, "symbol", F.inline("_trades"))
        )
        return self.calendar.with_time(trades)

    def earnings(self) -> DataFrame:
        """Each position's ``symbol_return`` and ``contribution``, on the session it is earned."""
        earning = self.holdings().select(
            *PORTFOLIO, "symbol", "weight", (F.col("date_idx") + 1).alias("date_idx")
        )
        return (
            self.calendar.with_time(self._with_prices(earning))
            .withColumn("symbol_return", _session_return())
            .withColumn("contribution", F.col("weight") * F.col("symbol_return"))
        )

    def attribution(self, period: Period = TEST_PERIOD) -> DataFrame:
        """Each portfolio's return over the period, broken down by symbol."""
        return (
            self.earnings()
            .filter(period.covers())
            .groupBy(*PORTFOLIO, "symbol")
            .agg(
                F.count("*").alias("sessions_held"),
                F.count_if(F.col("symbol_return") > 0).alias("winning_sessions"),
                F.sum("contribution").alias("contribution"),
                F.max("symbol_return").alias("best_return"),
                F.min("symbol_return").alias("worst_return"),
            )
        )

    def report(
        self, strategies: DataFrame | str, period: Period | None = TEST_PERIOD
    ) -> DataFrame:
        """``positions``, ``ret``, ``bench`` and ``account_value`` per portfolio and session.

        ``strategies`` is one name or a table of distinct ``strategy_name`` values. Each is reported
        on every session of the period, or of all time, even if it never holds anything.
        """
        if isinstance(strategies, str):
            name = F.lit(strategies).alias("strategy_name")
            strategies = self.calendar.rows.sparkSession.range(
                1, numPartitions=1
            ).select(name)
        span = self.calendar.positions(period) if period else range(self.calendar.size)
        # A sequence is never empty, but the period may be, so it is made one too long and cut.
        positions = F.slice(
            F.sequence(F.lit(span.start), F.lit(span.stop)), 1, len(span)
        )
        sessions = strategies.withColumn("top_k", self._each_size()).withColumn(
            "date_idx", F.explode(positions)
        )
        earned = self.earnings().select(*PORTFOLIO, "date_idx", "contribution")
        returns = (
            sessions.join(earned, [*PORTFOLIO, "date_idx"], "left")
            .groupBy(*PORTFOLIO, "date_idx")
            .agg(
                F.count("contribution").alias("positions"),
                F.coalesce(F.sum("contribution"), F.lit(0.0)).alias("ret"),
            )
        )
        dated = self.calendar.with_time(self._with_benchmark_prices(returns))
        return dated.select(
            *PORTFOLIO,
            "date_idx",
            "trade_date",
            "positions",
            "ret",
            _session_return().alias("bench"),
            self._account_value("ret").alias("account_value"),
        )

    def with_regime_filter(self, report: DataFrame, sessions: int = 20) -> DataFrame:
        """Redo a report in cash after each session on which the index closed below its mean."""
        index = self._with_benchmark_prices(self.calendar.rows)
        is_weak = rolling_mean("close", sessions) - F.col("close") > _WEAKNESS_MARGIN
        regimes = index.select(
            (F.col("date_idx") + 1).alias("_next"), is_weak.alias("in_cash")
        )
        return (
            report.join(
                regimes.withColumnRenamed("_next", "date_idx"), "date_idx", "left"
            )
            .withColumn("in_cash", is_true(F.col("in_cash")))
            .withColumn("filtered_ret", if_else(F.col("in_cash"), 0.0, F.col("ret")))
            .withColumn("account_value", self._account_value("filtered_ret"))
        )

    def with_costs(
        self, report: DataFrame, buy_cost: float, sell_cost: float
    ) -> DataFrame:
        """Redo a report after costs, which are fractions of the weight ``bought`` and ``sold``."""
        key = [*PORTFOLIO, "date_idx"]
        change = F.col("weight_change")
        traded = (
            self.trades()
            .groupBy(*key)
            .agg(
                F.sum(F.when(change > 0, change)).alias("bought"),
                F.sum(F.when(change < 0, -change)).alias("sold"),
            )
        )
        return (
            report.join(traded, key, "left")
            .fillna(0.0, ["bought", "sold"])
            .withColumn("cost", F.col("bought") * buy_cost + F.col("sold") * sell_cost)
            .withColumn("net_ret", F.col("ret") - F.col("cost"))
            .withColumn("account_value", self._account_value("net_ret"))
        )

    def with_stop_loss(self, report: DataFrame, fall: float = 0.05) -> DataFrame:
        """Redo a report with each holding sold at the open after it fell by more than ``fall``.

        A fall on the day of purchase doesn't count. The slot stays in cash until the symbol drops
        out of the holdings; if it comes back, it is bought again.
        """
        key = [*PORTFOLIO, "date_idx"]
        session = F.col("date_idx")
        spell = Window.partitionBy(*PORTFOLIO, "symbol", "_spell")
        has_fallen = (_session_return() < -fall) & (
            session > F.min(session).over(spell)
        )
        positions = (
            self._with_prices(self.holdings())
            .withColumn("_spell", session - F.row_number().over(_position_history()))
            .withColumn("_fell_on", F.when(has_fallen, session))
            .withColumn("_stop", F.min("_fell_on").over(spell))
            .filter(~is_true(session > F.col("_stop")))
            .withColumns(
                {"_sold": is_true(session == F.col("_stop")), "date_idx": session + 1}
            )
            .select(*key, "symbol", "weight", "_sold")
        )
        overnight = F.coalesce(relative_change("open", "previous_close"), F.lit(0.0))
        earned = F.col("weight") * if_else(F.col("_sold"), overnight, _session_return())
        stopped = (
            self._with_prices(positions)
            .groupBy(*key)
            .agg(
                F.count_if("_sold").alias("stop_sales"),
                F.sum(earned).alias("stopped_ret"),
            )
        )
        return (
            report.join(stopped, key, "left")
            .fillna(0, ["stop_sales", "stopped_ret"])
            .withColumn("account_value", self._account_value("stopped_ret"))
        )

    def with_index_close(self, report: DataFrame) -> DataFrame:
        """Add the benchmark's ``index_close`` to a report; null unless it is above 0."""
        close = F.when(F.col("close") > 0, F.col("close")).alias("index_close")
        return self._with_benchmark_prices(report).select(*report.columns, close)

    def with_held_symbols(self, report: DataFrame) -> DataFrame:
        """Add ``held`` to a report: the at most ``top_k`` symbols at each close, in order."""
        key = [*PORTFOLIO, "date_idx"]
        held = self.holdings().groupBy(*key).agg(F.collect_list("symbol").alias("held"))
        return report.join(held, key, "left").withColumn(
            "held", F.sort_array(F.coalesce("held", F.array().cast("array<string>")))
        )

    def _each_size(self) -> Column:
        return F.explode(F.lit(sorted(set(self.rules.sizes))))

    def _account_value(self, ret: str) -> Column:
        return net_asset_value(ret, PORTFOLIO) * self.rules.capital

    def _with_prices(self, rows: DataFrame) -> DataFrame:
        """Add ``open``, ``close`` and ``previous_close`` for each row's symbol and session."""
        quotes = self.quotes.join_side
        previous = quotes.select(
            "symbol",
            (F.col("date_idx") + 1).alias("date_idx"),
            F.col("close").alias("previous_close"),
        )
        return rows.join(quotes, _QUOTE_KEY, "left").join(previous, _QUOTE_KEY, "left")

    def _with_benchmark_prices(self, rows: DataFrame) -> DataFrame:
        return self._with_prices(rows.withColumn("symbol", F.lit(self.rules.benchmark)))


def _quotes(
    picks: Lookup, bars: DataFrame, calendar: Calendar, benchmark: str
) -> Lookup:
    """Prices from the session before each entry to the one after it, and all the benchmark's."""
    session = F.col("date_idx")
    wanted = picks.rows.select(
        "symbol", F.explode(F.sequence(session - 1, session + 1)).alias("date_idx")
    ).union(calendar.rows.select(F.lit(benchmark), "date_idx"))
    indexed = calendar.with_index(with_row_id(bars).drop("date_idx"))
    prices = indexed.select(*_QUOTE_KEY, "row_id", "open", "close")
    if picks.is_small and calendar.slots.is_small:
        # Three keys per measured pick and one per session: unwanted bars never reach a shuffle.
        needed = prices.join(F.broadcast(wanted), _QUOTE_KEY, "left_semi")
        return Lookup.of(first_arrivals(needed, _QUOTE_KEY))
    return Lookup.of(
        first_arrivals(prices, _QUOTE_KEY).join(wanted, _QUOTE_KEY, "left_semi")
    )


def _position_history() -> WindowSpec:
    return Window.partitionBy(*PORTFOLIO, "symbol").orderBy("date_idx")


def _session_return() -> Column:
    return F.coalesce(relative_change("close", "previous_close"), F.lit(0.0))

"""Data-quality reports on the vendor feeds and the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.conventions import BAR_NUMERIC_COLUMNS, BENCHMARK, HISTORY_PERIOD, Period
from barloom.functions.numbers import finite, if_else
from barloom.functions.text import normalize_symbol, parse_number
from barloom.functions.times import month_start, parse_date
from barloom.operators.arrival import deduplicate_by_arrival
from barloom.operators.columns import null_non_finite, union_sources
from barloom.operators.enrichment import (
    BAR_KEY,
    STRATEGY_BY_FIELD,
    filter_exported_strategies,
)

_SYMBOL_DATE = ["symbol", "trade_date"]
# Half the tick size; any larger difference counts as a price change.
_PRICE_TOLERANCE = 0.005
# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14


def audit_history_coverage(
    universe: DataFrame, history: DataFrame, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Report the landed history rows and backfill coverage for each code in the universe."""
    loaded_date = F.when(period.covers(), F.col("trade_date"))
    counts = (
        history.withColumn("trade_date", parse_date("raw_date"))
        .groupBy("ts_code")
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_if(F.isnull("trade_date")).alias("bad_date_rows"),
            F.count(loaded_date).alias("loaded_rows"),
            F.min(loaded_date).alias("first_date"),
            F.max(loaded_date).alias("last_date"),
        )
    )
    coverage = universe.join(counts, "ts_code", "left").fillna(0)
    return coverage.withColumn("loaded", F.col("loaded_rows") > 0)


def count_daily_bars(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Count rows and symbols per date, alongside the expected number of listed symbols.

    The expected count is a running total of daily listings minus delistings, so the only
    unpartitioned window processes a single row per date.
    """
    bar_counts = bars.groupBy(
        normalize_symbol("ts_code").alias("symbol"), "trade_date"
    ).count()
    day = F.col("trade_date")
    symbol_window = Window.partitionBy("symbol")
    daily_counts = (
        bar_counts.withColumns(
            {
                "_first": F.min(day).over(symbol_window),
                "_last": F.max(day).over(symbol_window),
            }
        )
        .groupBy("trade_date")
        .agg(
            F.sum("count").alias("bar_rows"),
            F.count("*").alias("symbols"),
            F.count_if(day == F.col("_first")).alias("_starting"),
            F.count_if(day == F.col("_last")).alias("_ending"),
            F.bool_or(F.col("symbol") == benchmark).alias("has_index"),
        )
    )
    running_window = Window.orderBy("trade_date")
    delistings = F.col("_ending")
    return daily_counts.select(
        "trade_date",
        "bar_rows",
        "symbols",
        (
            F.sum(F.col("_starting") - delistings).over(running_window) + delistings
        ).alias("expected_symbols"),
        "has_index",
        F.sum("bar_rows").over(running_window).alias("total_rows"),
    )


def profile_numeric_strings(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, unparseable and numeric values per string column; empty input gives zeros."""

    def count_value_categories(name: str) -> Column:
        number = F.col(f"_number_{name}")
        return F.struct(
            F.count("*").alias("total_rows"),
            (F.count("*") - F.count(name)).alias("null_values"),
            (F.count(name) - F.count(number)).alias("junk_values"),
            F.count(number).alias("number_values"),
            F.count_if(number == 0).alias("zero_values"),
            F.count_if(number < 0).alias("negative_values"),
        ).alias(name)

    return (
        raw_df.withColumns({f"_number_{name}": parse_number(name) for name in columns})
        .agg(*map(count_value_categories, columns))
        .unpivot([], list(columns), "column_name", "classes")
        .select("column_name", "classes.*")
    )


def find_duplicate_bars(bars: DataFrame) -> DataFrame:
    """Report duplicate (symbol, date) keys and how much their values differ."""
    versions = (
        null_non_finite(bars, BAR_NUMERIC_COLUMNS)
        .groupBy(
            normalize_symbol("ts_code").alias("symbol"),
            "trade_date",
            *BAR_NUMERIC_COLUMNS,
        )
        .agg(F.count("*").alias("_copies"), F.min("row_id").alias("row_id"))
    )
    return (
        versions.groupBy(*_SYMBOL_DATE)
        .agg(
            F.sum("_copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("row_id").alias("kept_row_id"),
            F.min_by("close", "row_id").alias("kept_close"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .filter(F.col("copies") > 1)
    )


def audit_price_restatements(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Count shared, missing, new and restated dates per symbol in a new vendor download."""
    symbol = normalize_symbol("ts_code").alias("symbol")
    vendor_df = history.select(
        symbol,
        parse_date("raw_date").alias("trade_date"),
        "row_id",
        parse_number("raw_close").alias("fresh_close"),
    ).filter(F.isnotnull("trade_date"))
    stored_df = bars.select(
        symbol, "trade_date", "row_id", finite("close").alias("close")
    )
    joined_df = (
        deduplicate_by_arrival(stored_df, _SYMBOL_DATE)
        .withColumn("_stored", F.lit(True))
        .join(
            deduplicate_by_arrival(vendor_df, _SYMBOL_DATE).withColumn(
                "_fresh", F.lit(True)
            ),
            _SYMBOL_DATE,
            "full",
        )
    )
    is_restated = F.abs(F.col("close") - F.col("fresh_close")) > _PRICE_TOLERANCE
    changed_date = F.when(is_restated, F.col("trade_date"))
    return joined_df.groupBy("symbol").agg(
        F.count_if(F.col("_stored") & F.col("_fresh")).alias("shared_dates"),
        F.count_if(F.isnull("_fresh")).alias("stored_only_dates"),
        F.count_if(F.isnull("_stored")).alias("vendor_only_dates"),
        F.count(changed_date).alias("changed_dates"),
        F.min(changed_date).alias("first_changed"),
        F.max(changed_date).alias("last_changed"),
    )


def audit_score_coverage(
    bars: DataFrame, news: DataFrame, alpha: DataFrame
) -> DataFrame:
    """Report monthly join coverage between bars and each score source, on exact code and date.

    Join keys from all tables are counted in one aggregation to avoid fan-out on duplicate keys.
    """
    origin_by_source = {"sentiment": "news", **STRATEGY_BY_FIELD}
    join_keys = union_sources(
        [
            bars.select(*BAR_KEY, F.lit("bars").alias("_origin")),
            news.select(*BAR_KEY, F.lit("news").alias("_origin")),
            filter_exported_strategies(alpha).select(
                *BAR_KEY, F.col("strategy_name").alias("_origin")
            ),
        ]
    )
    key_counts = (
        join_keys.filter(F.isnotnull("trade_date"))
        .groupBy(*BAR_KEY)
        .agg(
            *(
                F.count_if(F.col("_origin") == origin).alias(name)
                for name, origin in {"bars": "bars", **origin_by_source}.items()
            )
        )
    )

    def count_matches(source: str) -> Column:
        bar_count = F.col("bars")
        source_count = F.col(source)
        return F.struct(
            F.sum(bar_count).alias("bar_rows"),
            F.sum(if_else(source_count > 0, bar_count, 0)).alias("matched_bars"),
            F.sum(if_else(source_count > 1, bar_count, 0)).alias("multi_matched_bars"),
            F.sum(source_count).alias("source_rows"),
            F.sum(if_else(bar_count == 0, source_count, 0)).alias("unmatched_rows"),
        ).alias(source)

    return (
        key_counts.groupBy(month_start())
        .agg(*map(count_matches, origin_by_source))
        .unpivot("month_start", list(origin_by_source), "source_name", "matches")
        .select("source_name", "month_start", "matches.*")
        .filter(F.col("bar_rows") + F.col("source_rows") > 0)
    )


def estimate_news_coverage(news: DataFrame) -> DataFrame:
    """Estimate the distinct stocks, distinct stock-days and median news score per month."""

    def estimate_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        )

    return (
        news.filter(F.isnotnull("ts_code") & F.isnotnull("trade_date"))
        .groupBy(month_start())
        .agg(
            F.count("*").alias("news_rows"),
            estimate_distinct("ts_code").alias("codes"),
            estimate_distinct("ts_code", "trade_date").alias("code_days"),
            F.percentile_approx(finite("score"), 0.5, 1000).alias("median_score"),
        )
    )

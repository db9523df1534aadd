"""Queries that audit the data that ingestion would drop, coerce to zero or duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators import audits
from barloom.operators.columns import union_sources
from barloom.operators.ingest import classify_snapshots, get_symbol_universe
from barloom.plans.inputs import load_bars_and_scores
from barloom.sources.tables import load_table
from barloom.sources.vendor import (
    HISTORY_HEADERS,
    INDEX_HEADERS,
    SNAPSHOT_HEADERS,
    numeric_columns,
)


def backfill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backfill status, row count and date range for each listed stock."""
    universe = get_symbol_universe(load_table(spark, data_dir, "vendor_snapshots"))
    return audits.audit_history_coverage(
        universe, load_table(spark, data_dir, "vendor_history")
    )


def snapshot_load_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the daily load ingests or skips each landed snapshot, and why."""
    decisions = classify_snapshots(
        load_table(spark, data_dir, "vendor_snapshots"),
        load_table(spark, data_dir, "stock_daily"),
    )
    return decisions.select(
        "fetched_at", "trade_date", "quote_rows", "stored_rows", "outcome"
    )


def bar_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored bars per date and in total to detect missing, partial and duplicate loads."""
    return audits.count_daily_bars(load_table(spark, data_dir, "stock_daily"))


def vendor_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each feed's numeric strings would be coerced to zero or null."""
    headers_by_table = {
        "vendor_history": HISTORY_HEADERS,
        "vendor_snapshots": SNAPSHOT_HEADERS,
        "vendor_index": INDEX_HEADERS,
    }

    def audit_table(table_name: str) -> DataFrame:
        raw_df = load_table(spark, data_dir, table_name)
        profile_df = audits.profile_numeric_strings(
            raw_df, numeric_columns(headers_by_table[table_name])
        )
        return profile_df.select(F.lit(table_name).alias("source_table"), "*")

    return union_sources(map(audit_table, headers_by_table))


def repeated_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (symbol, date) keys, whether their rows conflict and which row is kept."""
    return audits.find_duplicate_bars(load_table(spark, data_dir, "stock_daily"))


def history_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a fresh download with stored bars for restated prices and missing days per symbol."""
    return audits.audit_price_restatements(
        load_table(spark, data_dir, "vendor_history"),
        load_table(spark, data_dir, "stock_daily"),
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each score's monthly bar coverage and the number of scores with no matching bar."""
    return audits.audit_score_coverage(*load_bars_and_scores(spark, data_dir))


def news_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct stocks and stock-days with news and the median score per month."""
    return audits.estimate_news_coverage(
        load_table(spark, data_dir, "stock_news_sentiment")
    )

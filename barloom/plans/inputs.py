"""Input loaders and scratch store setup shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.bars import build_price_panel
from barloom.operators.panel import Panel
from barloom.runtime.scratch import scratch_folder
from barloom.sources.store import Store
from barloom.sources.tables import load_table


def create_scratch_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty temporary store for the lifetime of the application."""
    return Store(spark, scratch_folder(spark, purpose))


def load_daily_panel(spark: SparkSession, data_dir: str) -> Panel:
    """Load the stored daily bars as a price panel."""
    return build_price_panel(load_table(spark, data_dir, "stock_daily"))


def load_bars_and_scores(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the daily bars, news sentiment and alpha tables."""
    return (
        load_table(spark, data_dir, "stock_daily"),
        load_table(spark, data_dir, "stock_news_sentiment"),
        load_table(spark, data_dir, "stock_daily_alpha"),
    )

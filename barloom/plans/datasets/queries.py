"""Queries that build and summarize the model datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barloom.conventions import HISTORY_PERIOD
from barloom.functions.factors import next_high_return
from barloom.functions.text import normalize_symbol
from barloom.operators import datasets
from barloom.operators.ingest import get_symbol_universe
from barloom.plans.inputs import load_daily_panel
from barloom.sources.tables import load_table


def classifier_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled factors and the next-session 4% label, split by date."""
    return datasets.classifier_dataset(load_daily_panel(spark, data_dir))


def ranker_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank factors and next-session returns within each date, split into train, valid and test."""
    return datasets.ranker_dataset(load_daily_panel(spark, data_dir))


def listed_universe_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model dataset of currently listed stocks, ranked within that universe."""
    listed_symbols = get_symbol_universe(
        load_table(spark, data_dir, "vendor_snapshots")
    )
    universe = listed_symbols.select(normalize_symbol("ts_code").alias("symbol"))
    period = datasets.Segments().span()
    return datasets.build_universe_dataset(
        load_daily_panel(spark, data_dir), universe, period
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, positive labels and missing labels in the classifier's train and test splits."""
    label = {"label_max_ret": next_high_return()}
    df = datasets.load_dataset(
        load_daily_panel(spark, data_dir), label, HISTORY_PERIOD, reach=1
    )
    return datasets.compute_class_balance(datasets.split_by_date(df))

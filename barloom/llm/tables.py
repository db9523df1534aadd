"""Helpers for loading corpus tables from a data directory and normalising their columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table such as ``documents``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_column(name: str = "text") -> Column:
    """Cast a column to string, keeping its name and replacing nulls with empty strings."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def id_column(name: str = "doc_id") -> Column:
    """Cast an id column to bigint, keeping its name."""
    return F.col(name).cast("bigint").alias(name)


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    return docs.select(id_column(), text_column()).filter(F.col("doc_id").isNotNull())

"""Catalog of all named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barloom.plans.datasets import queries as datasets
from barloom.plans.factors import queries as factors
from barloom.plans.ingestion import queries as ingestion
from barloom.plans.learning import queries as learning
from barloom.plans.panels import queries as panels
from barloom.plans.performance import queries as performance
from barloom.plans.quality import queries as quality
from barloom.plans.trading import queries as trading

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (
        ingestion,
        quality,
        panels,
        factors,
        datasets,
        learning,
        trading,
        performance,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

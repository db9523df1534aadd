"""Commands that run named queries and inspect stores."""

from __future__ import annotations

import inspect
from argparse import Action, ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from barloom.cli.options import add_command
from barloom.conventions import Frequency
from barloom.plans.catalog import Query, discover_queries
from barloom.sources.panel_store import PanelStore
from barloom.sources.store import Store


def add_commands(subparsers: Action) -> None:
    query_parsers = add_command(subparsers, "query", _run_query).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, query in discover_queries().items():
        parser = query_parsers.add_parser(
            name, help=query.__doc__.splitlines()[0].replace("%", "%%")
        )
        parser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        for option, value in _get_query_params(query).items():
            parser.add_argument(
                f"--{option}", type=int, default=value, help=f"default: {value}"
            )
        parser.set_defaults(query=query)
        _add_output_options(parser)

    parser = add_command(subparsers, "show", _show)
    parser.add_argument("store")
    parser.add_argument("table", help="such as bars, day_values, day_calendar or picks")
    _add_output_options(parser)

    add_command(subparsers, "unused", _list_unused_folders).add_argument("store")


def _get_query_params(query: Query) -> dict[str, int]:
    """Return defaults for the query's parameters after the session and data path, e.g. ``trees``."""
    _, _, *extra_params = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in extra_params}


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: %(default)s)"
    )
    parser.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a folder of the input tables."""
    params = {name: getattr(options, name) for name in _get_query_params(options.query)}
    _write_or_show(options.query(spark, options.data, **params), options)


def _show(spark: SparkSession, options: Namespace) -> None:
    """Print a store's table, calendar or instrument list, or export it as plain Parquet."""
    store, (frequency, _, suffix) = Store(
        spark, options.store
    ), options.table.partition("_")
    panel = PanelStore(store, Frequency.named(frequency))
    readers = {
        "calendar": lambda: panel.calendar().rows,
        "instruments": panel.instruments,
    }
    _write_or_show(
        readers[suffix]() if suffix in readers else store.read(options.table), options
    )


def _list_unused_folders(spark: SparkSession, options: Namespace) -> None:
    """List folders that are not referenced by the store's current version."""
    for folder in Store(spark, options.store).unused_folders():
        print(folder)


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)

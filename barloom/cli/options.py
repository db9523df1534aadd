"""Shared command-line options and helpers."""

from __future__ import annotations

from argparse import Action, ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.conventions import Period
from barloom.sources.bars_store import BARS
from barloom.sources.tables import read_table

_TABLE_HELP = "a Parquet path or table:NAME"


def add_command(subparsers: Action, name: str, handler: Callable) -> ArgumentParser:
    """Add a subcommand that calls ``handler(spark, options)`` and uses its docstring as help."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_period(
    parser: ArgumentParser, flag: str, default: Period, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_period,
        default=default,
        metavar="START:END",
        help=f"{help_text}, both ends included (default: {default.start}:{default.end})",
    )


def add_bars_source(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--bars", required=True, help=f"daily bars: a store, {_TABLE_HELP}"
    )


def add_score_sources(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--news", required=required, help=f"scored news: {_TABLE_HELP}")
    parser.add_argument(
        "--alpha", required=required, help=f"alpha scores: {_TABLE_HELP}"
    )


def read_bars_source(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, stored_as=BARS)


def _period(text: str) -> Period:
    try:
        start, end = text.split(":")
        return Period(date.fromisoformat(start), date.fromisoformat(end))
    except ValueError as error:
        raise ArgumentTypeError(
            f"{text} is not a period like 2024-01-01:2024-06-30"
        ) from error

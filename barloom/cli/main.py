"""Command-line argument parsing and job dispatch."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from barloom.cli import loading, modelling, panels, streams, tables
from barloom.runtime.session import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="barloom", description="Market-data research on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", required=True, metavar="COMMAND"
    )
    for module in (loading, panels, modelling, streams, tables):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Results go to stdout and progress to stderr."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (ValueError, FileNotFoundError) as error:
        print(f"barloom: {error}", file=sys.stderr)
        return 1
    return 0

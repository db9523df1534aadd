"""DuckDB reference SQL that defines the expected results of some queries independently of Spark."""

from __future__ import annotations

from pathlib import Path


def load_statement(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text()

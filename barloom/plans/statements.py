"""DuckDB reference statements that define each query's expected result independently of Spark.

A statement may select from another by name after declaring it on a ``-- uses:`` line. A file
containing only ``-- same as: NAME with TABLE as OTHER`` reuses NAME with TABLE replaced by OTHER.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SAME_AS_PATTERN = re.compile(r"^-- same as: (\w+) with (\w+) as (\w+)$", re.MULTILINE)


@cache
def _find_statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _read_sql(name: str) -> str:
    sql = _find_statement_files()[name].read_text()
    if match := _SAME_AS_PATTERN.search(sql):
        return re.sub(rf"\b{match[2]}\b", match[3], _read_sql(match[1]))
    return sql


def has_statement(name: str) -> bool:
    return name in _find_statement_files()


def load_statement(name: str) -> str:
    """Load the named statement as self-contained SQL over the input tables."""
    return with_dependencies(_read_sql(name))


def with_dependencies(sql: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(statement))):
            if name not in dependencies:
                body = _read_sql(name)
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"

"""URL allow/block filtering with a trie over reversed host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import map_rows
from barloom.llm.tables import id_column, text_column

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(slots=True)
class _PathNode:
    """A path trie node. Children are keyed by full segment, and rules by final segment prefix."""

    children: dict[str, _PathNode] = field(default_factory=dict)
    rules: dict[str, UrlRule] = field(default_factory=dict)
    longest: int = 0

    def add(self, rule: UrlRule) -> None:
        *parent_segments, prefix = rule.path.split("/")
        node = self
        for segment in parent_segments:
            node = node.children.setdefault(segment, _PathNode())
        if prefix not in node.rules or rule.verdict == BLOCK:
            node.rules[prefix] = rule
        node.longest = max(node.longest, len(prefix))

    def match(self, segments: list[str]) -> UrlRule | None:
        node, best_match = self, None
        for segment in segments:
            for length in range(min(len(segment), node.longest) + 1):
                best_match = node.rules.get(segment[:length], best_match)
            if (node := node.children.get(segment)) is None:
                break
        return best_match


@dataclass(slots=True)
class UrlTrie:
    """A trie of host labels, top-level domain first. Each host with rules has a path trie."""

    children: dict[str, UrlTrie] = field(default_factory=dict)
    paths: _PathNode | None = None

    def add(self, rule: UrlRule) -> None:
        if rule.verdict not in (ALLOW, BLOCK) or not rule.host:
            raise ValueError(
                f"A rule needs a host and the verdict {ALLOW} or {BLOCK}: {rule}"
            )
        rule = UrlRule(rule.verdict, rule.host.translate(_LOWER_CASE), rule.path or "")
        node = self
        for label in reversed(rule.host.split(".")):
            node = node.children.setdefault(label, UrlTrie())
        node.paths = node.paths or _PathNode()
        node.paths.add(rule)

    def match(self, host: str, path: str) -> UrlRule | None:
        """Return the matching rule with the longest host, breaking ties by longest path."""
        node = self
        best_match = None
        segments = path.split("/")
        for label in reversed(host.split(".")):
            if (node := node.children.get(label)) is None:
                break
            if node.paths:
                best_match = node.paths.match(segments) or best_match
        return best_match


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    max_rules: int = 500_000,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for each row of ``page_id, url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    follows it up to ``?`` or ``#``. The longest matching rule applies, and block takes precedence
    on a tie. If no rule matches, ``rule`` is null and the verdict is ``default``. The trie is
    broadcast, so more than ``max_rules`` rules raise ``ValueError``. No shuffle is needed.

    A null or empty URL, or one without ``://``, has an empty host and path. URLs may have any
    length. Duplicate rows and rows with a null id are each classified, other columns are ignored,
    and empty input returns no rows.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}")
    rule_list = list(islice(rules, max_rules + 1))
    if len(rule_list) > max_rules:
        raise ValueError(
            f"More than {max_rules} rules; raise max_rules if executors have room"
        )
    trie = UrlTrie()
    for rule in rule_list:
        trie.add(UrlRule(*rule))
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)

    def classify_row(page_id: int | None, host: str, path: str) -> tuple:
        if rule := broadcast_trie.value.match(host, path):
            return page_id, host, path, rule.host + rule.path, rule.verdict
        return page_id, host, path, None, default

    host, path = (
        F.regexp_extract(text_column("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed_urls = pages.select(
        id_column("page_id"),
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    return map_rows(
        parsed_urls,
        classify_row,
        "page_id bigint, host string, path string, rule string, verdict string",
    )

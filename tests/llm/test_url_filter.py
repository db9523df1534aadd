"""Tests for URL filtering. All hostnames are fictitious."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.url_filter import ALLOW, BLOCK, UrlRule, UrlTrie, classify_urls
from barloom.runtime.frames import create_small_dataframe
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

HOSTS = st.text("ab.", min_size=1, max_size=4)
PATHS = st.text("ab/", max_size=4)
RULES = st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(RULES, min_size=1, max_size=25), st.text("ab.", max_size=3), PATHS)
def test_trie_returns_longest_matching_rule(rules, subdomain, path_suffix):
    host = subdomain + rules[0].host
    path = rules[0].path + path_suffix
    trie = UrlTrie()
    for rule in rules:
        trie.add(rule)
    matches = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    expected = max(
        matches,
        key=lambda r: (len(r.host), len(r.path), r.verdict == BLOCK),
        default=None,
    )
    assert trie.match(host, path) == expected


def test_classifies_edge_case_urls(spark):
    rules = [UrlRule(ALLOW, "TEST", "/"), UrlRule(BLOCK, "a.test", "/en/1")]
    deep_path = "/en/12" + "/x" * 200_000
    cases = {
        "HTTP://É.A.Test/en/12?q=/#f": ("É.a.test", "/en/12", "a.test/en/1", BLOCK),
        "http://ba.test/en/1#://x": ("ba.test", "/en/1", "test/", ALLOW),
        "http://a.test/EN/1": ("a.test", "/EN/1", "test/", ALLOW),
        f"://a.test{deep_path}": ("a.test", deep_path, "a.test/en/1", BLOCK),
        "http://a.test?/en/1": ("a.test", "", None, BLOCK),
        "a.test/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    rows = [*enumerate(cases), (None, ""), (None, "")]
    pages = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id int, url string"),
        "host",
        "verdict",
    )
    result_df = classify_urls(pages.coalesce(2), rules, default=BLOCK)
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(page_id, *cases[url]) for page_id, url in rows],
    )


def test_raises_when_rule_count_exceeds_broadcast_limit(spark):
    with pytest.raises(ValueError, match="More than 1 rules"):
        classify_urls(spark.range(1), [UrlRule(BLOCK, "test")] * 2, max_rules=1)

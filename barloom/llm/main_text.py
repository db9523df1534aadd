"""Main content extraction from HTML pages using tag-path ratios.

Blocks with the same root-to-leaf tag path are scored as a group, so a short paragraph is kept along
with its longer siblings. Each path gets a text ratio and a punctuation ratio. Both are smoothed
over nearby paths to include headings, lists and quotations, and then combined into one score.
Paths that score close to the page's maximum make up the main content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import map_rows
from barloom.llm.html_blocks import HEADINGS, Block, Element, Page
from barloom.llm.tables import id_column, text_column

# Sentence punctuation of Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?،؛؟।、。，；：！？]")
# Decay factors applied when smoothing propagates a ratio out of or into a layout element. Lists,
# quotations, headings and similar elements are part of the text flow and have no decay.
_UPWARD_DECAY = {"section": 0.8, "div": 0.6, "td": 0.3, "article": 0.3, "main": 0.3}
_DOWNWARD_DECAY = {"section": 0.35, "div": 0.35, "td": 0.8, "article": 0.3, "main": 0.3}
# Score multipliers for paths inside an element marked as content, and in the page title's section.
_MARKED_WEIGHT = 3.0
_TITLED_WEIGHT = 4.0
_MAX_LINK_DENSITY = 0.7
# Headings are a weak signal of the article's location. Titles get a lower effective threshold, so
# they are kept even when further from the article body.
_HEADING_WEIGHT = 0.01
_TITLE_REACH = 2.0


@dataclass(slots=True)
class _PathStats:
    """Totals for blocks with the same tag path and parent; ``leaf`` is the first block's element."""

    leaf: Element
    blocks: int = 0
    chars: int = 0
    marks: int = 0

    def add(self, block: Block) -> None:
        self.blocks += 1
        self.chars += len(block.text) - block.link_chars
        self.marks += len(_PUNCTUATION.findall(block.text))

    def ratio(self, total: float) -> float:
        """Normalise a total by the block count, damped so that many paragraphs outscore one."""
        return total / self.blocks**0.25


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each row of ``page_id, url, html``.

    A path is kept if its score is at least ``threshold`` times the page's maximum. Character
    references are decoded, whitespace is collapsed, and blocks are joined with a space in document
    order. Each page is parsed in full, in linear time. No shuffle is required.

    Null or empty HTML and boilerplate-only pages produce empty text. Null ids and URLs are
    preserved. Rows are not deduplicated, extra columns are ignored, and empty input produces an
    empty DataFrame.
    """

    def extract_row(page_id: int | None, url: str | None, html: str) -> tuple:
        text = extract_page_text(html, threshold)
        return page_id, url, text, len(text)

    input_df = pages.select(
        id_column("page_id"), F.col("url").cast("string"), text_column("html")
    )
    return map_rows(
        input_df, extract_row, "page_id bigint, url string, text string, n_chars bigint"
    )


def extract_page_text(html: str, threshold: float = 0.4) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    boilerplate = _find_boilerplate(page)
    blocks = [
        b for b in page.blocks if b.element not in boilerplate and not _is_link_heavy(b)
    ]
    path_stats: dict[tuple, _PathStats] = {}
    for block in blocks:
        leaf = block.element
        path_stats.setdefault((leaf.parent, leaf.hints.step), _PathStats(leaf)).add(
            block
        )
    paths = list(path_stats.values())
    scores = defaultdict(float)
    for path, score in zip(paths, _compute_path_scores(paths, page.elements)):
        scores[_tag_path(path.leaf)] = max(scores[_tag_path(path.leaf)], score)
    min_score = threshold * max(scores.values(), default=0)
    return " ".join(
        block.text
        for block in blocks
        if scores[_tag_path(block.element)]
        * _TITLE_REACH ** (block.element.tag == "h1")
        >= min_score
    )


def _tag_path(leaf: Element) -> tuple:
    return leaf.parent and leaf.parent.path, leaf.hints.step


def _is_link_heavy(block: Block) -> bool:
    is_heading = block.element.tag in HEADINGS
    return not is_heading and block.link_chars > _MAX_LINK_DENSITY * len(block.text)


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements inside menus, adverts, comments and other boilerplate.

    Ancestors of the main element or article title are treated as wrappers regardless of their
    hints, as are forms that contain any title. Headers inside the article are kept because they
    contain its title.
    """
    article_elements = _with_descendants(
        page.elements, {e for e in page.elements if e.hints.is_article}
    )
    titles = {element for element in page.elements if element.tag == "h1"}
    content_elements = titles & article_elements | {
        element for element in page.elements if element.tag == "main"
    }
    wrapper_forms = {
        element
        for element in _with_ancestors(page.elements, titles)
        if element.tag == "form"
    }
    candidates = {
        element
        for element in page.elements
        if element.hints.is_furniture
        or (element.hints.is_header and element not in article_elements)
    }
    return _with_descendants(
        page.elements,
        candidates - _with_ancestors(page.elements, content_elements) - wrapper_forms,
    )


def _with_ancestors(elements: list[Element], targets: set[Element]) -> set[Element]:
    """Return ``targets`` and all their ancestors."""
    result = set(targets)
    for element in reversed(elements[1:]):
        if element in result:
            result.add(element.parent)
    return result


def _with_descendants(elements: list[Element], roots: set[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def _compute_path_scores(
    paths: list[_PathStats], elements: list[Element]
) -> list[float]:
    """Score each path as the geometric mean of its smoothed text and punctuation ratios."""
    article_elements = _with_descendants(
        elements, {e for e in elements if e.hints.is_article}
    )
    title_section_elements = _with_descendants(
        elements, {_find_title_section(p.leaf) for p in paths if p.leaf.tag == "h1"}
    )
    weights = [
        _MARKED_WEIGHT ** (path.leaf in article_elements)
        * _TITLED_WEIGHT ** (path.leaf in title_section_elements)
        * _HEADING_WEIGHT ** (path.leaf.tag in HEADINGS)
        for path in paths
    ]
    text_ratios = {
        path.leaf: w * path.ratio(path.chars) for w, path in zip(weights, paths)
    }
    punct_ratios = {
        path.leaf: w * path.ratio(path.marks + 1) for w, path in zip(weights, paths)
    }
    text_scores = _smooth(text_ratios, elements)
    punct_scores = _smooth(punct_ratios, elements)
    return [sqrt(text_scores[path.leaf] * punct_scores[path.leaf]) for path in paths]


def _find_title_section(title: Element) -> Element:
    """Return the title's nearest ancestor that is not a header or ``hgroup``."""
    section = title.parent
    while section.hints.is_header or section.tag == "hgroup":
        section = section.parent
    return section


def _smooth(
    ratios: dict[Element, float], elements: list[Element]
) -> dict[Element, float]:
    """Propagate ratios through the tree with per-step decay, keeping the maximum at each element.

    One bottom-up pass and one top-down pass avoid a pairwise comparison of paths.
    """
    smoothed = dict.fromkeys(elements, 0.0) | ratios
    for element in reversed(elements[1:]):
        decayed = smoothed[element] * _UPWARD_DECAY.get(element.tag, 1)
        smoothed[element.parent] = max(smoothed[element.parent], decayed)
    for element in elements[1:]:
        smoothed[element] = max(
            smoothed[element],
            smoothed[element.parent] * _DOWNWARD_DECAY.get(element.tag, 1),
        )
    return smoothed

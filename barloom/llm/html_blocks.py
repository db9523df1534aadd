"""Parse possibly malformed HTML into text blocks annotated with their tag paths."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by parsing and layout behaviour.
HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_IMPLIED_TAGS = _name_set("body head html")
_BLOCK_TAGS = HEADINGS | _name_set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul"""
)
_WIDGET_TAGS = _name_set(
    "audio button canvas datalist label object select svg template video"
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_AUTO_CLOSE_RULES = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
    "tbody": _name_set("tbody td th thead tr"),
}
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = _name_set("aside dialog footer form menu nav search")
_BOILERPLATE_WORDS = _name_set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion disqus foot footer gdpr login masthead menu
    menubar modal nav navbar navigation newsletter notice pager pagination popup promo promotion
    recommended related replies reply respond share sharing side sidebar signup skip social sponsor
    sponsored subscribe teaser toolbar topbar widget"""
)
_HEADER_WORDS = _name_set("head header")
# Keywords in the same attributes that indicate the main content.
_ARTICLE_WORDS = _name_set("article content entry main post story")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
# Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Hints(NamedTuple):
    """The path segment and classification flags derived from an element's start tag."""

    step: str
    is_hidden: bool = False
    is_furniture: bool = False
    is_header: bool = False
    is_article: bool = False


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. Elements with equal ``path`` ids have the same path from the root."""

    tag: str
    hints: Hints
    parent: Element | None
    path: int


class Block(NamedTuple):
    """The text between two block-level tags, with the number of characters inside links."""

    text: str
    link_chars: int
    element: Element


class Page:
    """A parsed page, with its block-level elements and text blocks in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", Hints("body"), None, 0)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._paths: dict[tuple[int, str | int], int] = {}
        self._open: list[tuple[str, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._muted = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._read(html)

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            slash, name, attributes = markup.groups()
            if name is None or (tag := name.lower()) in _IMPLIED_TAGS:
                continue
            if tag == "br":
                self._pieces.append(" ")
            elif slash:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(html, position).start()
        self._add_text(html[position:])
        self._finish_block()

    def _add_text(self, raw_text: str) -> None:
        if self._muted:
            return
        text = (
            unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._pieces.append(text)
        if self._open_tags["a"]:
            self._link_chars += len(text)

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(self._link_chars, len(text)), self._current)
                )
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._finish_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _AUTO_CLOSE_RULES.get(tag, ())
            ):
                self._end(self._current.tag)
        elif tag == "a":
            self._end(tag)
            if "href" not in attributes.lower():
                return
        elif attributes.endswith("/"):
            return
        if tag in _VOID_TAGS:
            return
        hints = _parse_hints(tag, attributes)
        suppresses_text = hints.is_hidden or tag in _WIDGET_TAGS
        if is_block:
            # Containers without a class can only be distinguished by position.
            segment = (
                len(self.elements)
                if hints.step in ("article", "div", "td")
                else hints.step
            )
            path_id = self._paths.setdefault(
                (self._current.path, segment), len(self._paths) + 1
            )
            self._current = Element(tag, hints, self._current, path_id)
            self.elements.append(self._current)
        elif (
            hints.is_furniture
            and not self._open_tags["pre"]
            and not self._open_tags["code"]
        ):
            suppresses_text = True
        self._open.append((tag, suppresses_text))
        self._open_tags[tag] += 1
        self._muted += suppresses_text

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if there is one, and its descendants."""
        if tag in _BLOCK_TAGS:
            self._finish_block()
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag, suppresses_text = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._muted -= suppresses_text
            if closed_tag in _BLOCK_TAGS:
                self._finish_block()
                self._current = self._current.parent


@lru_cache(maxsize=1024)
def _parse_hints(tag: str, attributes: str) -> Hints:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    hint_text = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    # A heading's id usually repeats its text rather than describing its role.
    words = (
        set()
        if tag in HEADINGS
        else {word.lower() for word in _NAME_PART.findall(hint_text)}
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or bool(words & _BOILERPLATE_WORDS)
    is_header = tag == "header" or bool(words & _HEADER_WORDS)
    has_article_hint = bool(words & _ARTICLE_WORDS) and not (
        is_boilerplate or is_header
    )
    return Hints(
        step=".".join([tag, *attrs.get("class", "").split()]),
        is_hidden="hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", ""))),
        is_furniture=is_boilerplate,
        is_header=is_header,
        is_article=tag in ("article", "main") or has_article_hint,
    )

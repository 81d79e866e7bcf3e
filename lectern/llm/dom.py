"""Parse HTML pages into a tree of block elements with text nodes as leaves.

Malformed markup is repaired much as browsers repair it, in linear time and without recursion.
Scripts, styles, comments, form controls and hidden elements produce no text.
"""

from __future__ import annotations

import re
from enum import IntEnum, IntFlag
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np


class NodeKind(IntEnum):
    TEXT = 0
    BOX = 1
    MAIN = 2
    HEADER = 3
    SIDE = 4
    TITLE = 5
    HEADING = 6
    PARAGRAPH = 7
    LIST = 8
    TABLE = 9
    ARTICLE = 10


class AttributeHint(IntFlag):
    """Hints about an element's role, inferred from keywords in its attributes."""

    CONTENT = 1
    HEADER = 2
    CLUTTER = 4
    HIDDEN = 8


# Block-level HTML tags, grouped by node kind.
_BLOCK_TAGS_BY_KIND = {
    NodeKind.BOX: "address center details div fieldset figure hgroup section",
    NodeKind.MAIN: "main",
    NodeKind.ARTICLE: "article",
    NodeKind.HEADER: "header",
    NodeKind.SIDE: "aside dialog footer form menu nav search",
    NodeKind.TITLE: "h1",
    NodeKind.HEADING: "caption h2 h3 h4 h5 h6 legend summary",
    NodeKind.PARAGRAPH: "blockquote figcaption p pre",
    NodeKind.LIST: "dd dl dt li ol ul",
    NodeKind.TABLE: "table tbody td tfoot th thead tr",
}
_BLOCK_KIND_BY_TAG = {
    name: int(kind)
    for kind, names in _BLOCK_TAGS_BY_KIND.items()
    for name in names.split()
}
_BREAK_TAGS = frozenset(["br", "hr"])
_UNSCOPED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Common keywords in class names, ids and roles.
HINT_KEYWORDS = {
    AttributeHint.CONTENT: "article body content entry main post prose story text".split(),
    AttributeHint.HEADER: "head header masthead top topbar".split(),
    AttributeHint.CLUTTER: """
        breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toolbar
        bottom colophon contentinfo copyright disclaimer foot footer legal
        aside complementary popular rail recommended related side sidebar teaser trending widget
        alert consent cookie cookies dialog gdpr modal notice notification overlay paywall popup
        ad ads adsbygoogle advert advertisement advertising banner promo sponsor sponsored
        form login newsletter search signup subscribe
        byline meta share sharing social tags
        comment comments discussion replies reply respond responses
    """.split(),
}
_HINT_BY_KEYWORD = {
    word: int(hint) for hint, words in HINT_KEYWORDS.items() for word in words
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | !--(?:-?>|.*?(?:--!?>|\Z))
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HINT_ATTRIBUTES = frozenset(["aria-label", "class", "id", "itemprop", "role"])
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_IN_LINK = 1
_IN_CLUTTER = int(AttributeHint.CLUTTER)
_HIDDEN = int(AttributeHint.HIDDEN)


class Nodes(NamedTuple):
    """The nodes of a batch of pages in document order. Subtree ``i`` spans ``i`` to ``end[i]``.

    Each page has a root, which is its own parent. The counts apply to text nodes: total
    characters, characters inside links, characters inside inline boilerplate, and inline tags.
    """

    parent: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    cues: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    clutter_chars: np.ndarray
    inline_tags: np.ndarray
    text: list[str]

    @property
    def pages(self) -> np.ndarray:
        """The offsets of the page boundaries in the node arrays."""
        return np.append(
            np.flatnonzero(self.parent == np.arange(len(self.parent))), len(self.text)
        )


def parse_pages(pages: list[str | None]) -> Nodes:
    builder = _DomBuilder()
    for html in pages:
        builder.add_page(html or "")
    return Nodes(*np.array(builder.rows, np.int64).reshape(-1, 8).T, builder.texts)


class _DomBuilder:
    """Build node rows from HTML, one page at a time.

    ``open`` is the stack of open elements. Each entry holds the tag name, the node index and
    stack index of the enclosing block, and the inherited flags.
    """

    def __init__(self) -> None:
        self.rows: list[list[int]] = []
        self.texts: list[str] = []
        self.open: list[tuple[str, int, int, int]] = []
        self.places: dict[str, list[int]] = {}
        self.run: list[tuple[str, int]] = []

    def add_page(self, html: str) -> None:
        self._push("", self._add_node(len(self.rows), NodeKind.BOX, 0), 0, 0)
        parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self.run.append((parts[0], 0))
        for closing, name, attributes, text in zip(
            *(parts[group::5] for group in range(2, 6))
        ):
            if closing:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(name.lower(), attributes)
            if text and not self.open[-1][3] & _HIDDEN:
                self.run.append((text, self.open[-1][3]))
        self._close_from(0)

    def _start_tag(self, name: str, attributes: str) -> None:
        if name in _BREAK_TAGS:
            self._end_run()
        if name in _BREAK_TAGS or name in _UNSCOPED_TAGS:
            return
        kind = _BLOCK_KIND_BY_TAG.get(name, NodeKind.BOX if "-" in name else None)
        if kind is not None:
            tags_to_close = _IMPLIED_END_TAGS.get(name, ())
            while (
                block_tag := self.open[self.open[-1][2]][0]
            ) == "p" or block_tag in tags_to_close:
                self._close_from(self.open[-1][2])
        elif name in _NON_TEXT_TAGS and attributes.endswith("/"):
            return
        _, node, block_depth, flags = self.open[-1]
        hints = _parse_attribute_hints(attributes) if attributes else 0
        flags |= _HIDDEN if name in _NON_TEXT_TAGS else hints & _HIDDEN
        if kind is None:
            self._push(
                name,
                node,
                block_depth,
                flags | hints & _IN_CLUTTER | (name == "a") * _IN_LINK,
            )
        else:
            self._end_run()
            self._push(name, self._add_node(node, kind, hints), len(self.open), flags)

    def _end_tag(self, name: str) -> None:
        """Close the matching open element.

        An inline end tag crosses a block boundary only if its element changed the inherited
        flags. Unmatched end tags are ignored, except that ``p`` and ``br`` end the text run.
        """
        depths = self.places.get(name)
        if depths and (
            depths[-1] >= self.open[-1][2] or self.open[depths[-1]][2] == depths[-1]
        ):
            self._close_from(depths[-1])
        elif depths and self.open[depths[-1]][3] != self.open[depths[-1] - 1][3]:
            self._close_from(depths[-1])
        elif name in ("p", "br"):
            self._end_run()

    def _push(self, name: str, node: int, block_depth: int, flags: int) -> None:
        self.places.setdefault(name, []).append(len(self.open))
        self.open.append((name, node, block_depth, flags))

    def _close_from(self, depth: int) -> None:
        if depth <= self.open[-1][2]:
            self._end_run()
        while len(self.open) > depth:
            name, node, _, _ = self.open.pop()
            self.places[name].pop()
            self.rows[node][1] = len(self.rows)

    def _add_node(self, parent: int, kind: int, hints: int) -> int:
        self.rows.append([parent, 0, kind, hints, 0, 0, 0, 0])
        self.texts.append("")
        return len(self.rows) - 1

    def _end_run(self) -> None:
        if not self.run:
            return
        run, self.run = self.run, []
        if text := " ".join(
            "".join([_decode_entities(part) for part, _ in run]).split()
        ):
            link_chars = clutter_chars = 0
            for part, flags in run:
                link_chars += len(part) if flags & _IN_LINK else 0
                clutter_chars += len(part) if flags & _IN_CLUTTER else 0
            counts = (
                len(text),
                min(link_chars, len(text)),
                min(clutter_chars, len(text)),
                len(run) - 1,
            )
            self.rows.append(
                [self.open[-1][1], len(self.rows) + 1, NodeKind.TEXT, 0, *counts]
            )
            self.texts.append(text)


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight digits, which is already outside the Unicode range.
    """
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


@lru_cache(maxsize=1024)
def _parse_attribute_hints(attributes: str) -> int:
    hints = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in _HINT_ATTRIBUTES:
            for word in _WORD.findall(value):
                hints |= _HINT_BY_KEYWORD.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            hints |= _HIDDEN
    return hints

"""Parse possibly malformed HTML into a tree of layout elements and the text blocks they contain."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

# Layout and text structure elements always become nodes; other block elements only if they have a class or an id.
TEXT_STRUCTURE_TAGS = frozenset("details dl figure ol table td ul".split())
_LAYOUT_TAGS = TEXT_STRUCTURE_TAGS | frozenset(
    "article aside div footer form header main nav section".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | frozenset(
    "address blockquote body caption center dd dialog dt fieldset figcaption h1 h2 h3 h4 h5 h6 hgroup hr html legend "
    "li menu p pre summary tbody tfoot th thead tr".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
_BOILERPLATE_PATTERN = re.compile(
    "^(?:ads?|alert|complementary|contentinfo|foot|gdpr|modal|nav|promo|related|replies|search|share|side|social)$"
    "|advert|banner|breadcrumb|comment(?!ary)|consent|cookie|copyright|footer|header|masthead|menu|navbar|navigation"
    "|newsletter|notice|pagination|popup|sidebar|signup|sponsor|subscribe|toolbar|topbar"
)
# Classes such as "has-sidebar" or "tag-social" are modifiers and do not identify the element as boilerplate.
_QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>?|\Z)"
    r"""|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(slots=True)
class Node:
    """A layout element. ``style`` lists the labels of its direct child blocks."""

    parent: int
    label: str
    is_furniture: bool = False
    is_article: bool = False
    style: list[str] = field(default_factory=list)
    link_chars: int = 0


class Page:
    """A parsed page, with ``nodes`` in pre-order (root first) and ``blocks`` as ``(node index, text)`` pairs.

    Character references are decoded and whitespace is collapsed. Scripts, styles and comments are skipped.
    """

    def __init__(self, markup: str):
        self.nodes, self.blocks = [Node(-1, "")], []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        position = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            if position < match.start():
                self._add_text(markup[position : match.start()])
            position = match.end()
            if tag := match["tag"]:
                tag = tag.lower()
                if tag == "a":
                    self._in_link = (
                        not match["closing"] and "href" in match["attributes"].lower()
                    )
                elif tag == "br":
                    self._pieces.append(" ")
                elif match["closing"]:
                    self._close(tag)
                elif tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS:
                    self._start(tag, match["attributes"])
        self._add_text(markup[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._pieces.append(html.unescape(text))
        if self._in_link:
            self.nodes[self._open[-1][1]].link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._open[-1][1], text))
            self._pieces.clear()

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        if tag in ("html", "body", "hr") or (tag == "svg" and attributes.endswith("/")):
            return
        while tag in _BLOCK_TAGS and (
            self._open[-1][0] == "p"
            or self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(self._open[-1][0])
        label, is_boilerplate, is_article = _classify_element(tag, attributes)
        node_index = self._open[-1][1]
        self.nodes[node_index].style.append(label)
        if tag in _LAYOUT_TAGS or is_boilerplate or label != tag:
            self.nodes.append(Node(node_index, label, is_boilerplate, is_article))
            node_index = len(self.nodes) - 1
        self._open.append((tag, node_index))
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or self._n_open[tag]:
            self._end_block()
            self._in_link &= tag not in _LAYOUT_TAGS
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._n_open[closed_tag] -= 1


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return ``(label, is_boilerplate, is_article)``. The label omits digits because they vary between pages."""
    attrs = {
        name.lower(): value.strip("\"'").lower()
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [
        re.findall("[a-z]+", name)
        for key in ("id", "class", "role")
        for name in attrs.get(key, "").split()
    ]
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
        or any(
            any(map(_BOILERPLATE_PATTERN.search, words))
            and _QUALIFIERS.isdisjoint(words)
            for words in names
        )
    )
    is_article = tag in ("article", "main") or attrs.get("role") in ("article", "main")
    return ".".join([tag, *map("-".join, names)]), is_boilerplate, is_article

"""Parse possibly malformed HTML into blocks of visible text with their DOM positions."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | [!?][^>]*+>?
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Void tags have no content, inline tags don't break a line, and ignored tags contain no prose.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr"
    " picture q rp rt ruby s samp small source span strike strong sub sup svg time tt u var"
    " wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps each start tag to the open tags it implicitly closes.
IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``names`` holds its class, id and role."""

    tag: str
    names: str
    parent: "Element | None"
    depth: int


class Block(NamedTuple):
    """A text block. ``distance`` is the DOM path length from the previous block's element."""

    text: str
    element: Element
    link_share: float
    distance: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    unseen: bool


class Page:
    """A parsed page: ``blocks`` in document order and block-level ``elements``, parents first."""

    def __init__(self, html: str):
        self.elements = [Element("", "", None, 0)]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", self.elements[0], False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = self._shallowest = 0

        position = 0
        for markup in MARKUP_PATTERN.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, raw_attributes = markup.groups()
            if closing:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if not self._stack[-1].unseen:
            self._parts.append(unescape(raw_text))
            if self._open["a"]:
                self._linked += len(self._parts[-1].strip())

    def _start(self, tag: str, raw_attributes: str) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if tag not in INLINE_TAGS:
            self._end_block()
            if tag != "br" and self._open["p"] and not self._stack[-1].unseen:
                self._close("p")
        while self._stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._stack[-1].tag)
        if tag in VOID_TAGS or (raw_attributes.endswith("/") and tag in IGNORED_TAGS):
            return
        _, element, parent_hidden = self._stack[-1]
        if tag not in INLINE_TAGS:
            names = " ".join(
                attributes.get(key, "") for key in ("class", "id", "role")
            ).strip()
            element = Element(tag, names, element, element.depth + 1)
            self.elements.append(element)
        hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        self._stack.append(
            _OpenElement(
                tag, element, parent_hidden or tag in IGNORED_TAGS or bool(hidden)
            )
        )
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        if tag not in INLINE_TAGS:
            self._end_block()
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            if self._stack[-1].tag not in INLINE_TAGS:
                self._end_block()
            self._open[self._stack.pop().tag] -= 1
            self._shallowest = min(self._shallowest, self._stack[-1].element.depth)

    def _end_block(self) -> None:
        if not self._parts or self._stack[-1].unseen:
            return
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1].element
            previous_depth = self.blocks[-1].element.depth if self.blocks else 0
            distance = previous_depth + element.depth - 2 * self._shallowest
            self.blocks.append(
                Block(text, element, min(self._linked / len(text), 1), distance)
            )
            self._shallowest = element.depth
        self._parts, self._linked = [], 0

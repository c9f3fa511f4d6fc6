"""A parser that extracts a page's block structure and tolerates malformed HTML.

The tree contains the block-level elements, with text blocks as leaves. Inline markup only
determines whether text is linked or hidden, and which names (class, id, etc.) it carries. Parsing
is iterative and runs in linear time.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

TEXT_TAG = "#text"
# Prefix for an element's id, which comes last in its `names`.
ID_PREFIX = "#"

# HTML element categories.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object select svg template video".split()
)
DOCUMENT_TAGS = frozenset("html head body".split())
# Elements with optional end tags: start tag -> (tags it implicitly closes, tags that limit scope).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(script|style|textarea|title)(?=[\s/>])[^>]*>(.*?)(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | ([^<]+|<)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = ("class", "role", "itemprop", "aria-label", "id")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element or text block. Its subtree spans from its own index to `end` (exclusive)."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    link_chars: int = 0
    n_controls: int = 0
    end: int = 0


class Page(NamedTuple):
    """A parsed page: its title and its nodes in document order, starting with the root."""

    title: str
    nodes: list[Node]


def parse_page(markup: str) -> Page:
    """Parse a full HTML page, decoding entities and collapsing whitespace in each text block."""
    builder, title = _TreeBuilder(), ""
    for token in _TOKEN_PATTERN.finditer(markup):
        raw_tag, raw_text, closing, tag, attributes, text = token.groups()
        if text:
            builder.add_text(text)
        elif closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title":
            title = title or " ".join(_decode_entities(raw_text).split())
        elif raw_tag and raw_tag.lower() in FORM_CONTROL_TAGS:
            builder.count_control()
    return Page(title, builder.finish())


class _OpenElement(NamedTuple):
    """An open element and the state that applies to text directly inside it."""

    tag: str
    block: int
    block_level: int
    inline_names: str
    in_link: bool
    hidden: bool


class _TreeBuilder:
    def __init__(self):
        self._nodes = [Node("body", parent=-1, depth=0)]
        self._stack = [_OpenElement("body", 0, 0, "", False, False)]
        self._levels: dict[str, list[int]] = defaultdict(list)
        self._pending: list[tuple[str, _OpenElement]] = []

    def add_text(self, text: str) -> None:
        if not self._stack[-1].hidden:
            self._pending.append((_decode_entities(text), self._stack[-1]))

    def count_control(self) -> None:
        self._nodes[self._stack[-1].block].n_controls += 1

    def open(self, tag: str, attributes: str) -> None:
        if tag in FORM_CONTROL_TAGS:
            self.count_control()
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_text_block()
        if (
            tag in VOID_TAGS
            or tag in DOCUMENT_TAGS
            or (tag in NON_CONTENT_TAGS and attributes.endswith("/"))
        ):
            return
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
        elif tag == "a":
            self.close("a")
        names, hidden = _parse_attributes(attributes) if attributes else ("", False)
        parent, level = self._stack[-1], len(self._stack)
        hidden = hidden or parent.hidden or tag in NON_CONTENT_TAGS
        if tag in BLOCK_TAGS:
            element = _OpenElement(
                tag, self._add_node(tag, names), level, "", parent.in_link, hidden
            )
        else:
            names = names or parent.inline_names
            in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
            element = _OpenElement(
                tag, parent.block, parent.block_level, names, in_link, hidden
            )
        self._stack.append(element)
        self._levels[tag].append(level)

    def close(self, tag: str) -> None:
        level = self._innermost(tag)
        if tag in BLOCK_TAGS:
            self._end_text_block()
        elif tag not in NON_CONTENT_TAGS and level < self._stack[-1].block_level:
            return
        if level:
            self._close_from(level)

    def finish(self) -> list[Node]:
        self._end_text_block()
        self._close_from(1)
        self._nodes[0].end = len(self._nodes)
        return self._nodes

    def _close_implied(self, tag: str) -> None:
        if self._nodes[self._stack[-1].block].tag == "p":
            self._close_from(self._stack[-1].block_level)
        if tag in IMPLIED_END_TAGS:
            close_level, scope_level = (
                max(map(self._innermost, tags)) for tags in IMPLIED_END_TAGS[tag]
            )
            if close_level > scope_level:
                self._close_from(close_level)

    def _innermost(self, tag: str) -> int:
        levels = self._levels[tag]
        return levels[-1] if levels else 0

    def _close_from(self, level: int) -> None:
        while len(self._stack) > level:
            if self._stack[-1].tag in BLOCK_TAGS:
                self._end_text_block()
                self._nodes[self._stack[-1].block].end = len(self._nodes)
            self._levels[self._stack.pop().tag].pop()

    def _add_node(
        self, tag: str, names: str, text: str = "", link_chars: int = 0
    ) -> int:
        index = len(self._nodes)
        parent = self._stack[-1].block
        depth = self._nodes[parent].depth + 1
        self._nodes.append(
            Node(tag, parent, depth, names, text, link_chars, end=index + 1)
        )
        return index

    def _end_text_block(self) -> None:
        if not self._pending:
            return
        parts, self._pending = self._pending, []
        if text := " ".join("".join(part for part, _ in parts).split()):
            link_chars = sum(
                len(part.strip()) for part, element in parts if element.in_link
            )
            names = {
                element.inline_names for part, element in parts if not part.isspace()
            }
            shared_names = names.pop() if len(names) == 1 else ""
            self._add_node(TEXT_TAG, shared_names, text, min(link_chars, len(text)))


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's space-joined names (class, role, id, etc.) and whether it is hidden."""
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "id" in values:
        values["id"] = ID_PREFIX + values["id"]
    names = " ".join([values[name] for name in _NAMING_ATTRIBUTES if name in values])
    return names, "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub("&#xFFFD;", text))
        if "&" in text
        else text
    )

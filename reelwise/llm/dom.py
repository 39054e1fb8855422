"""Parse a batch of HTML pages into an array-based, block-level DOM.

Nodes are block elements, with the text blocks between their tags as leaves. Inline markup is flattened. The parser
accepts any input and runs in linear time: as in a browser, missing end tags are implied and unmatched ones are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

TEXT = "#text"
# HTML tags grouped by how they are rendered.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dt figcaption legend li p pre summary td th".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "article aside center details dialog div dl fieldset figure footer form header hgroup hr main menu nav ol search "
    "section table tbody tfoot thead tr ul".split()
)
_CONTROLS = frozenset("button input select textarea".split())
_RAW_TEXT_TAGS = frozenset("script style".split())
_NON_RENDERED_TAGS = _RAW_TEXT_TAGS | set(
    "audio button canvas iframe noscript object select svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Deeper nesting is flattened, as in browsers. No text is lost.
_MAX_DEPTH = 256

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in _NON_RENDERED_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(frozen=True)
class DomForest:
    """DOM nodes of several pages in document order, so the subtree of node ``i`` spans indices ``[i, ends[i])``.

    Attributes:
        parents: each node's parent index, or -1 for the root of a page.
        depths: each node's distance from its root.
        ends: the index after each node's last descendant.
        shapes: each node's index into ``markup``.
        link_chars: the number of characters of link text in each text block.
        controls: the number of form controls directly inside each node.
        texts: the decoded, whitespace-normalized text of each text block, or "" for an element.
        markup: the distinct ``(tag, attributes)`` pairs. Text blocks take an enclosing inline element's attributes.
        titles: each page's title.
    """

    parents: np.ndarray
    depths: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    link_chars: np.ndarray
    controls: np.ndarray
    texts: list[str]
    markup: list[tuple[str, str]]
    titles: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> DomForest:
        builder = _ForestBuilder()
        titles = [builder.add_page(page) for page in pages]
        return cls(
            *np.array(builder.nodes, np.int64).reshape(-1, 6).T,
            builder.texts,
            list(builder.markup),
            titles,
        )

    @property
    def page_bounds(self) -> np.ndarray:
        return np.append(np.flatnonzero(self.parents < 0), len(self.parents))

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]


class _ForestBuilder:
    """Accumulates nodes, each stored as a list of values for the first six ``DomForest`` fields."""

    _END, _SHAPE, _CONTROLS = 2, 3, 5

    def __init__(self) -> None:
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self.markup: dict[tuple[str, str], int] = {}
        self._open: list[tuple[str, int]] = []
        self._open_tags: Counter[str] = Counter()
        # Current block state: its text fragments, and its inline tags with the count of visible fragments before each.
        self._pieces: list[str] = []
        self._inline: list[tuple[str, str | None, int]] = []
        self._n_visible = self._link_chars = self._link_depth = 0

    def add_page(self, page: str) -> str:
        """Add a page's nodes and return its title."""
        root, title = len(self.nodes), ""
        self._start("body", "")
        for text, tag, attributes, non_rendered_content in _tokenize_html(page):
            if text:
                self._add_text(_decode_char_refs(text))
            if tag in _BLOCK_TAGS or "-" in tag:
                self._end_block()
                self._block_tag(tag, attributes)
            elif tag == "br":
                self._pieces.append(" ")
            elif tag == "title":
                title = title or " ".join(
                    _decode_char_refs(non_rendered_content).split()
                )
            elif tag == "body" and attributes:
                self.nodes[root][self._SHAPE] = self.markup.setdefault(
                    (tag, attributes), len(self.markup)
                )
            elif tag in _CONTROLS:
                self.nodes[self._open[-1][1]][self._CONTROLS] += 1
            elif tag == "a":
                self._link_depth = 0 if attributes is None else len(self._open)
                self._inline.append((tag, attributes, self._n_visible))
            elif tag:
                self._inline.append((tag, attributes, self._n_visible))
        self._end_block()
        while self._open:
            self._end()
        return title

    def _add_text(self, text: str) -> None:
        self._pieces.append(text)
        if not text.isspace():
            self._n_visible += 1
            self._link_chars += len(text) if self._link_depth else 0

    def _block_tag(self, tag: str, attributes: str | None) -> None:
        if attributes is None:
            while self._open_tags[tag] and self._end() != tag:
                continue
        else:
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._end()
            if tag != "hr":
                self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        node = (
            self._add_node(tag, attributes, "")
            if len(self._open) < _MAX_DEPTH
            else self._open[-1][1]
        )
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _end(self) -> str:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self.nodes[node][self._END] = len(self.nodes)
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if self._n_visible and (text := " ".join("".join(self._pieces).split())):
            end_positions = {
                tag: pos
                for tag, attributes, pos in reversed(self._inline)
                if attributes is None
            }
            enclosing_attrs = (
                attrs
                for tag, attrs, pos in self._inline
                if attrs and pos == 0 and end_positions.get(tag) == self._n_visible
            )
            self._add_node(TEXT, next(enclosing_attrs, ""), text)
        self._pieces, self._inline, self._n_visible, self._link_chars = [], [], 0, 0

    def _add_node(self, tag: str, attributes: str, text: str) -> int:
        node = len(self.nodes)
        markup_id = self.markup.setdefault((tag, attributes), len(self.markup))
        parent = self._open[-1][1] if self._open else -1
        depth = min(len(self._open), _MAX_DEPTH)
        self.nodes.append(
            [parent, depth, node + 1, markup_id, min(self._link_chars, len(text)), 0]
        )
        self.texts.append(text)
        return node


def _tokenize_html(page: str) -> Iterator[tuple[str, str, str | None, str]]:
    """Yield ``(preceding text, tag name, attributes, non-rendered content)`` per tag. End tags have None attributes."""
    position, unclosed_tags = 0, set()
    while match := _MARKUP_PATTERN.search(page, position):
        text = page[position : match.start()]
        position = match.end()
        non_rendered_content = ""
        tag = (match[2] or "").lower()
        attributes = None if match[1] else match[3]
        if (
            tag in _NON_RENDERED_TAGS
            and attributes is not None
            and not attributes.endswith("/")
            and tag not in unclosed_tags
        ):
            if end_match := _END_TAG_PATTERNS[tag].search(page, position):
                non_rendered_content = page[position : end_match.start()]
                position = end_match.end()
            elif tag in _RAW_TEXT_TAGS:
                position = len(page)
            else:
                unclosed_tags.add(tag)
        yield text, tag, attributes, non_rendered_content
    yield page[position:], "", None, ""


def _decode_char_refs(text: str) -> str:
    """Decode character references. Overlong numeric ones are truncated first to stay within Python's digit limit."""
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )

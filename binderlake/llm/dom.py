"""Parse the block structure of HTML pages into flat arrays with one entry per node.

Each page has a root node, a node per block element, and a leaf per text run between block boundaries.
Inline markup and wrappers that only repeat their parent produce no nodes, so redundant nesting does not
affect the result. Malformed markup is repaired in roughly the same way as in browsers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from html import unescape

import numpy as np

Kind = IntEnum(
    "Kind",
    "ROOT TEXT PARAGRAPH TITLE HEADING LIST ITEM QUOTE FIGURE TABLE CELL BOX SECTION ARTICLE "
    "HEADER FOOTER MENU ASIDE FORM CONTROL",
    start=0,
)
Hint = IntEnum(
    "Hint",
    "NONE CONTENT HEADER DETAILS FOOTER MENU ASIDE NOTICE ADVERT COMMENTS",
    start=0,
)
# The attribute a hint came from. Mixed names also contain non-layout words (e.g. "side-effects") and may be topics.
Naming = IntEnum("Naming", "NONE MIXED_ID MIXED_CLASS ID CLASS", start=0)

_TAGS_BY_KIND = {
    Kind.PARAGRAPH: "p",
    Kind.TITLE: "h1",
    Kind.HEADING: "h2 h3 h4 h5 h6 summary caption figcaption",
    Kind.LIST: "ul ol dl",
    Kind.ITEM: "li dt dd",
    Kind.QUOTE: "blockquote pre",
    Kind.FIGURE: "figure",
    Kind.TABLE: "table thead tbody tfoot tr",
    Kind.CELL: "td th",
    Kind.BOX: "div center details hgroup",
    Kind.SECTION: "section",
    Kind.ARTICLE: "article main",
    Kind.HEADER: "header",
    Kind.FOOTER: "footer address",
    Kind.MENU: "nav menu",
    Kind.ASIDE: "aside dialog",
    Kind.FORM: "form fieldset",
    Kind.CONTROL: "button select label input",
}
# Keywords in an element's class, id, role or label that hint at its purpose. Later hints take precedence.
HINT_WORDS = {
    Hint.CONTENT: "content article main post entry story body text prose",
    Hint.HEADER: "header masthead head top topbar logo brand",
    Hint.DETAILS: "meta byline author tags share sharing social tools",
    Hint.FOOTER: "footer foot bottom copyright legal contentinfo colophon",
    Hint.MENU: "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager links skip",
    Hint.ASIDE: "sidebar side aside rail widget related recommended popular trending teaser complementary",
    Hint.NOTICE: "cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login search",
    Hint.ADVERT: "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner",
    Hint.COMMENTS: "comment comments reply replies discussion responses thread",
}
# Generic layout words that do not indicate an element's purpose.
_LAYOUT_WORDS = frozenset(
    "area bar block box column container global inner item js left list module outer page panel primary right "
    "secondary section site slot unit wrap wrapper".split()
)
_KIND_BY_TAG = {
    tag: int(kind) for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}
_HINT_BY_WORD = {
    word: int(hint) for hint, words in HINT_WORDS.items() for word in words.split()
}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
# The open elements that each start tag implicitly closes. Every block element closes an open paragraph.
_IMPLIED_END_TAGS = {
    tag: {"p", *group.split()}
    for group in ("li", "dt dd", "td th")
    for tag in group.split()
}
_IMPLIED_END_TAGS["tr"] = {"p", "td", "th", "tr"}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z) | [!?][^>]*+>?
        | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile(r"\b(?:has|with|no)-\w+|[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE_RE = re.compile(r"&#\d{100,}")


@dataclass(frozen=True)
class Forest:
    """The DOM nodes of a batch of pages, in document order. Each root is its own parent."""

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hint: np.ndarray
    naming: np.ndarray
    style: np.ndarray
    letters: np.ndarray
    link_letters: np.ndarray
    leaf_texts: list[str]
    levels: list[np.ndarray]

    @property
    def page(self) -> np.ndarray:
        """The page index of each node."""
        return np.cumsum(self.depth == 0) - 1

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def path_sums(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` over each node and its ancestors using ``combine`` (addition by default)."""
        sums = values.astype(int)
        for level in self.levels:
            sums[level] = combine(sums[level], sums[self.parent[level]])
        return sums


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse full HTML pages into a ``Forest``, skipping scripts, styles, comments and hidden elements."""
    builder = _ForestBuilder()
    for html in pages:
        builder.add_page(html)
    parent, kind, hint, *_ = columns = (
        np.array(builder.nodes, np.int64).reshape(-1, 7).T
    )
    is_only_child = (np.bincount(parent)[parent] == 1) & (kind != Kind.ROOT)
    keep_mask = ~(is_only_child & (kind == kind[parent]) & (hint == hint[parent]))
    # Remap each dropped node to its parent, which immediately precedes it in document order.
    parent = (np.cumsum(keep_mask) - 1)[parent[keep_mask]]
    depth = _compute_depths(parent)
    levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth)))[
        1:-1
    ]
    return Forest(
        parent,
        depth,
        *np.ascontiguousarray(columns[1:, keep_mask]),
        builder.leaf_texts,
        levels,
    )


def _compute_depths(parent: np.ndarray) -> np.ndarray:
    """Compute each node's distance from its root using pointer jumping."""
    depth = (parent != np.arange(len(parent))).astype(np.int64)
    while depth[parent].any():
        depth = depth + depth[parent]
        parent = parent[parent]
    return depth


class _ForestBuilder:
    def __init__(self):
        self.nodes: list[tuple[int, ...]] = []
        self.leaf_texts: list[str] = []
        self._described: dict[tuple[str, str], tuple[int, int, int, bool]] = {}
        self._styles: dict[tuple[str, str], int] = {}

    def add_page(self, html: str) -> None:
        # Each entry on the open-element stack is (tag, node index, is hidden).
        self._open, self._open_tags = [("", len(self.nodes), False)], Counter()
        self._run, self._link_letters, self._link_depth, self._after_break = (
            [],
            0,
            0,
            False,
        )
        self.nodes.append((len(self.nodes), Kind.ROOT, 0, 0, 0, 0, 0))
        parts = _MARKUP_RE.split(_OVERLONG_REFERENCE_RE.sub("&#0", html))
        self._text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_run()

    def _text(self, text: str) -> None:
        if not self._open[-1][2]:
            self._run.append(unescape(text))
            self._after_break &= text.isspace()
            if self._link_depth:
                self._link_letters += len(self._run[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        kind = _KIND_BY_TAG.get(tag)
        hint, naming, style_id, is_hidden = self._described.get(
            (tag, attributes)
        ) or self._describe(tag, attributes)
        if kind or tag == "hr" or tag == "br" and self._after_break:
            self._end_run()
        elif tag == "br":
            self._run.append(" ")
            self._after_break = True
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)
        while kind and self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close_last()

        _, node, is_parent_hidden = self._open[-1]
        is_hidden = is_hidden or is_parent_hidden
        if kind and not is_hidden:
            self.nodes.append((node, kind, hint, naming, style_id, 0, 0))
            node = len(self.nodes) - 1
        if (
            kind or is_hidden and not attributes.endswith("/")
        ) and tag not in _VOID_TAGS:
            self._open.append((tag, node, is_hidden))
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            if tag in _KIND_BY_TAG:
                self._end_run()
            while self._close_last() != tag:
                pass

    def _close_last(self) -> str:
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self.nodes.append(
                (
                    self._open[-1][1],
                    Kind.TEXT,
                    0,
                    0,
                    0,
                    len(text),
                    min(self._link_letters, len(text)),
                )
            )
            self.leaf_texts.append(text)
        self._run, self._link_letters, self._after_break = [], 0, False

    def _describe(self, tag: str, attributes: str) -> tuple[int, int, int, bool]:
        """Parse and cache an element's ``(hint, naming, style_id, is_hidden)``, with one style ID per tag and class."""
        values = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_RE.findall(attributes)
        }
        classes = [
            *values.get("class", "").split(),
            values.get("role", ""),
            values.get("aria-label", ""),
        ]
        class_hints = (
            _parse_hint(name, Naming.CLASS, Naming.MIXED_CLASS) for name in classes
        )
        _, hint, naming = max(
            _parse_hint(values.get("id", ""), Naming.ID, Naming.MIXED_ID), *class_hints
        )
        style_id = self._styles.setdefault(
            (tag, values.get("class", "")), len(self._styles) + 1
        )
        inline_style = values.get("style", "").replace(" ", "").lower()
        is_hidden = (
            "hidden" in values
            or "display:none" in inline_style
            or "visibility:hidden" in inline_style
        )
        return self._described.setdefault(
            (tag, attributes), (hint, naming, style_id, is_hidden)
        )


def _parse_hint(
    name: str, layout_naming: Naming, mixed_naming: Naming
) -> tuple[bool, int, int]:
    """Return ``(is_layout_only, hint, naming)``. A layout-only name has a hint and only hint or layout words."""
    words = [word.lower() for word in _NAME_WORD_RE.findall(name)]
    if not (hint := max((_HINT_BY_WORD.get(word, 0) for word in words), default=0)):
        return False, Hint.NONE, Naming.NONE
    is_layout_only = all(
        word in _HINT_BY_WORD or word in _LAYOUT_WORDS for word in words
    )
    return is_layout_only, hint, layout_naming if is_layout_only else mixed_naming

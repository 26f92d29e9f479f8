"""Parse a page into a tree of layout elements and their text blocks.

Plain paragraphs, headings and list items are not separate nodes: they are the content of the
enclosing element. A node's key is a hash of the host and its path from the root, so equal keys on
two pages identify the same node in the site style tree. Siblings with the same label are
distinguished by position and count: the second of three differs from the second of four. Adjacent
siblings that also have the same inner structure, such as table rows or comments in a thread, are
treated as a list and share a node.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

from starloom.llm.markup import (
    BLOCK_TAGS,
    VOID_TAGS,
    parse_attributes,
    to_plain_text,
    tokenize_html,
)

# Roles inferred from markup. FURNITURE is boilerplate; DOUBTFUL is a partial boilerplate name match.
FURNITURE, DOUBTFUL, UNMARKED, MAIN, ARTICLE = range(5)
# Element kinds: a layout container, part of the running text, or part of a table.
BOX, FLOW, CELL = range(3)
NO_HEADING = 7

CONTENT_TAGS = frozenset(
    """address blockquote body caption dd dt figcaption h1 h2 h3 h4 h5 h6 head hgroup html legend li
    p pre summary tbody tfoot thead""".split()
)
FLOW_TAGS = CONTENT_TAGS | {"details", "dl", "figure", "header", "ol", "table", "ul"}
CELL_TAGS = frozenset(["td", "th", "tr"])
HEADING_LEVELS = {f"h{level}": level for level in range(1, NO_HEADING)}
# Inline elements that contain a UI control or an image rather than text.
CONTROL_TAGS = frozenset(["button", "select", "svg"])
# Tags, and words in class, id and role attributes, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies share sharing
    sidebar social sponsor sponsored subscribe toolbar
    anzeige comentario comentarios commentaire commentaires commenti kommentar kommentare
    pubblicita publicidad publicite reacties werbung""".split()
)
# Words that only describe position or presentation, so "ad-slot" is classified the same as "ad".
LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box buttons container form inline item left links list
    main page panel post posts right section site slot thread top unit widget wrap
    wrapper""".split()
)
# Words that indicate an article container, where a header belongs to the article, not the site.
ARTICLE_WORDS = frozenset("article content entry post story".split())
# Open elements implicitly closed by each start tag. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "li": ("p", "li"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Modifier classes, which describe an element's state or topic rather than its role.
_MODIFIER_RE = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
# Short numbers distinguish parts of a layout, as in "col-3". Longer ones vary from page to page.
_NAME_WORD_RE = re.compile(
    r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|(?<![0-9])[0-9]{1,2}(?![0-9])"
)
_DIGITS_RE = re.compile("[0-9]+")
_SEMANTIC_ATTRIBUTE_RE = re.compile(r"class|id\b|role|itemprop", re.IGNORECASE)
_HIDDEN_KEYWORD_RE = re.compile("hidden|none", re.IGNORECASE)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class LayoutNode(NamedTuple):
    """Node attributes shared by all pages with the same layout.

    ``kin`` is a hash of the node's path without sibling positions. ``heading`` is the level of its
    highest-ranking heading, and ``has_body`` indicates whether it has non-heading text.
    """

    node: int
    parent: int | None
    position: int
    kin: int
    role: int
    kind: int
    heading: int
    has_body: bool


PAGE_TREE_SCHEMA = """layout bigint, blocks array<struct<node: bigint, text: string>>,
    nodes array<struct<node: bigint, parent: bigint, position: int, kin: bigint, role: int,
        kind: int, heading: int, has_body: boolean, style: bigint, content: bigint, chars: bigint,
        link_chars: bigint, items: int>>"""


@dataclass(eq=False, slots=True)
class Element:
    """A layout element of one page. ``style`` lists the labels of all blocks directly within it."""

    tag: str
    label: str
    parent: Element | None
    role: int
    in_story: bool
    is_hidden: bool
    key: int = 0
    kin: int = 0
    shape: int = 0
    n_blocks: int = 0
    heading: int = NO_HEADING
    has_body: bool = False
    link_chars: int = 0
    children: list[Element] = field(default_factory=list)
    style: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)


class PageTree:
    """The elements and visible text blocks of a page, both in document order."""

    def __init__(self, page: str, site: str):
        root = Element("", "", None, UNMARKED, False, False, _hash(site))
        self.elements = [root]
        self.blocks: list[tuple[Element, str]] = []
        self._open = [("", root)]
        self._open_counts: Counter[str] = Counter()
        self._read(page)
        for element in reversed(self.elements[1:]):
            child_shapes = [child.shape for child in element.children]
            element.shape = _hash(f"{element.label}{element.style}{child_shapes}")
            element.parent.n_blocks += element.n_blocks
        for element in self.elements:
            if element.children:
                _assign_child_keys(element)

    def as_row(self) -> tuple:
        """Return a ``PAGE_TREE_SCHEMA`` row. Pages with equal layout nodes share a layout hash."""
        elements_by_key: dict[int, list[Element]] = {}
        for element in self.elements:
            elements_by_key.setdefault(element.key, []).append(element)
        layout_nodes = [
            _build_layout_node(position, elements)
            for position, elements in enumerate(elements_by_key.values())
        ]
        nodes = [
            (*layout_node, *_summarize_content(elements_by_key[layout_node.node]))
            for layout_node in layout_nodes
        ]
        blocks = [(element.key, text) for element, text in self.blocks]
        return _hash(repr(list(map(tuple, layout_nodes)))), blocks, nodes

    def _read(self, page: str) -> None:
        fragments, link_chars, in_link = [], 0, False
        # Skip an inline control or hidden element until its end tag or the end of the block.
        skipped_tag, skipped_depth = "", 0
        for text, tag, is_closing, raw_attrs in tokenize_html(page):
            if text and not skipped_depth:
                fragments.append(text)
                link_chars += len(text) if in_link else 0
            if tag in BLOCK_TAGS:
                if fragments:
                    self._add_block(to_plain_text(fragments), link_chars)
                fragments, link_chars, skipped_depth = [], 0, 0
                if is_closing:
                    in_link = False
                    self._close(tag)
                elif tag not in VOID_TAGS:
                    self._start(tag, raw_attrs)
            elif skipped_depth:
                skipped_depth += 0 if tag != skipped_tag else -1 if is_closing else 1
            elif is_closing:
                in_link &= tag != "a"
            elif tag not in VOID_TAGS:
                if (
                    tag in CONTROL_TAGS or _is_hidden(raw_attrs)
                ) and not raw_attrs.endswith("/"):
                    skipped_tag, skipped_depth = tag, 1
                elif tag == "a":
                    in_link = "href" in raw_attrs.lower()

    def _add_block(self, text: str, link_chars: int) -> None:
        tag, element = self._open[-1]
        if text and not element.is_hidden:
            element.texts.append(text)
            element.n_blocks += 1
            element.link_chars += 0 if tag == "h1" else min(link_chars, len(text))
            element.heading = min(element.heading, HEADING_LEVELS.get(tag, NO_HEADING))
            element.has_body |= tag not in HEADING_LEVELS
            self.blocks.append((element, text))

    def _start(self, tag: str, raw_attrs: str) -> None:
        while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close(self._open[-1][0])
        element = parent = self._open[-1][1]
        raw_attrs = "" if tag in ("body", "html") else raw_attrs
        label, role, in_article = _classify_element(tag, raw_attrs, parent.in_story)
        if is_hidden := _is_hidden(raw_attrs):
            label += ":hidden"
        parent.style.append(label)
        if label not in CONTENT_TAGS:
            element = Element(
                tag, label, parent, role, in_article, is_hidden or parent.is_hidden
            )
            parent.children.append(element)
            self.elements.append(element)
        self._open.append((tag, element))
        self._open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        remaining = max(self._open_counts[tag] - 1, 0)
        while self._open_counts[tag] > remaining:
            self._open_counts[self._open.pop()[0]] -= 1


def _assign_child_keys(parent: Element) -> None:
    """Key each child by its path and sibling position. Items of a list share one position."""
    label_counts = Counter()
    positions = []
    prev_shape = None
    for child in parent.children:
        is_list_item = child.tag in CONTENT_TAGS or (
            child.shape == prev_shape and child.n_blocks > 1
        )
        if not (is_list_item and label_counts[child.label]):
            label_counts[child.label] += 1
        positions.append(label_counts[child.label])
        prev_shape = child.shape
    for child, position in zip(parent.children, positions, strict=True):
        child.key = _hash(
            f"{parent.key}/{child.label}[{position}/{label_counts[child.label]}]"
        )
        child.kin = _hash(f"{parent.kin}/{child.label}")


def _build_layout_node(position: int, elements: list[Element]) -> LayoutNode:
    first = elements[0]
    return LayoutNode(
        node=first.key,
        parent=first.parent and first.parent.key,
        position=position,
        kin=first.kin,
        role=first.role,
        kind=(
            CELL if first.tag in CELL_TAGS else FLOW if first.tag in FLOW_TAGS else BOX
        ),
        heading=min(element.heading for element in elements),
        has_body=any(element.has_body for element in elements),
    )


def _summarize_content(
    elements: list[Element],
) -> tuple[int, int | None, int, int, int]:
    """Return a node's style hash, content hash, text length, link text length and element count."""
    texts = [text for element in elements for text in element.texts]
    content_hash = _hash("\n".join(texts)) if texts else None
    link_chars = sum(element.link_chars for element in elements)
    return (
        _hash(" ".join(elements[0].style)),
        content_hash,
        sum(map(len, texts)),
        link_chars,
        len(elements),
    )


def _is_hidden(raw_attrs: str) -> bool:
    if not (raw_attrs and _HIDDEN_KEYWORD_RE.search(raw_attrs)):
        return False
    attrs = parse_attributes(raw_attrs)
    return "hidden" in attrs or bool(_HIDDEN_STYLE_RE.search(attrs.get("style", "")))


def _classify_element(
    tag: str, raw_attrs: str, in_article: bool
) -> tuple[str, int, bool]:
    """Return an element's label, its role, and whether it is an article or is inside one."""
    name_word_sets: list[set[str]] = []
    if raw_attrs and _SEMANTIC_ATTRIBUTE_RE.search(raw_attrs):
        attrs = parse_attributes(raw_attrs)
        attr_values = [attrs.get(key, "") for key in ("class", "role", "itemprop")]
        # Ignore the id of a heading or paragraph, since it is an anchor generated from the text.
        if tag not in CONTENT_TAGS:
            attr_values.append(_DIGITS_RE.sub("-", attrs.get("id", "")))
        for name in _MODIFIER_RE.sub("", " ".join(attr_values)).split():
            name_word_sets.append(set(map(str.lower, _NAME_WORD_RE.findall(name))))
    words = set().union(*name_word_sets)
    boilerplate_qualifiers = [
        word_set - BOILERPLATE_WORDS - LAYOUT_WORDS
        for word_set in name_word_sets
        if word_set & BOILERPLATE_WORDS
    ]

    if tag in BOILERPLATE_TAGS or any(
        all(map(str.isdigit, qualifiers)) for qualifiers in boilerplate_qualifiers
    ):
        role = FURNITURE
    elif tag == "article":
        role = ARTICLE
    elif tag == "main" or words == {"main"} or words >= {"article", "body"}:
        role = MAIN
    else:
        role = DOUBTFUL if boilerplate_qualifiers else UNMARKED
    in_article = in_article or role > UNMARKED or bool(words & ARTICLE_WORDS)
    if (tag == "header" or "header" in words) and not in_article:
        role = FURNITURE
    return ".".join([tag, *sorted(words)]), role, in_article


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)

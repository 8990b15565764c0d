"""Parse an HTML page into a tree of layout nodes and their text blocks.

Containers such as ``div`` and ``td``, and any block element with an id or class, become nodes.
Plain paragraphs and headings belong to the enclosing node. A node's id is a hash of its site and
the labels on its path, so the same layout position has the same id on every page of a site.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags grouped by layout role.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset footer form header main menu nav ol "
    "section table td ul".split()
)
_FLOW_TAGS = frozenset(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li p pre summary "
    "tbody tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# For elements with optional end tags: start tag -> (tags it closes, tags that bound the search).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table", "tr"})),
    "tr": ({"tr"}, {"table"}),
}

# Tags, ARIA roles and class name keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "share sidebar sponsored".split()
)
_STATE_PREFIXES = frozenset("category has is no tag with without".split())
_BOILERPLATE_LABEL = "#furniture"

# Used to truncate numeric character references: Python refuses to parse integers with thousands of
# digits, and eight digits are already outside the Unicode range.
_NUMERIC_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Elements beyond these limits are merged into their ancestor's or sibling's node. No text is lost.
_MAX_DEPTH = 32
_MAX_SAME_LABEL_SIBLINGS = 8


def stable_id(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode(), seed) >> 1


@dataclass
class Node:
    """A node in the layout tree. ``path`` holds the ids from the root down to the node itself.

    ``own_chars`` excludes link text and text marked up as boilerplate: elements such as ``nav`` or
    ``class="ad"``, and everything outside ``article`` and ``main`` if the page has content in them.
    """

    path: tuple[int, ...]
    layout: list[str] = field(default_factory=list)
    namesakes: Counter = field(default_factory=Counter)
    contents: set[int] = field(default_factory=set)
    chars: int = 0
    own_chars: int = 0
    has_title: bool = False


class _Element(NamedTuple):
    tag: str
    node: Node
    is_unseen: bool = False
    is_furniture: bool = False
    in_article: bool = False


class _Block(NamedTuple):
    element: _Element
    text: str
    own_chars: int
    is_title: bool


def _is_boilerplate_name(name: str) -> bool:
    words = re.findall("[a-z]+", name) or [""]
    return words[0] not in _STATE_PREFIXES and bool(
        {words[0], words[-1]} & _BOILERPLATE_WORDS
    )


class _OutlineParser(HTMLParser):
    def __init__(self, site_id: int):
        super().__init__()
        self.nodes = {site_id: Node((site_id,))}
        self.blocks: list[_Block] = []
        self._stack = [_Element("", self.nodes[site_id])]
        self._open = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _CONTAINER_TAGS or tag in _FLOW_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or (tag == "a" and "href" not in dict(attrs))
        ):
            return
        if is_block:
            self._end_implied(tag)

        parent, attributes = self._stack[-1], dict(attrs)
        role = attributes.get("role")
        names = f"{attributes.get('id') or ''} {attributes.get('class') or ''}".lower().split()
        is_main = tag == "main" or role == "main"
        marked_boilerplate = not is_main and (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or (not parent.in_article and (tag == "header" or "header" in names))
            or any(map(_is_boilerplate_name, names))
        )
        is_hidden = (
            parent.is_unseen
            or tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or "display:none" in (attributes.get("style") or "").replace(" ", "")
            or (marked_boilerplate and not is_block)
        )
        node = parent.node
        if is_block and not is_hidden:
            node = self._place(
                node, tag, [*names, _BOILERPLATE_LABEL] if marked_boilerplate else names
            )
        is_boilerplate = marked_boilerplate or (parent.is_furniture and not is_main)
        in_article = parent.in_article or is_main or tag == "article"
        self._stack.append(_Element(tag, node, is_hidden, is_boilerplate, in_article))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            innermost = self._stack[-1].tag
            if innermost in _CONTAINER_TAGS or innermost in _FLOW_TAGS:
                self._end_block()
            self._open[self._stack.pop().tag] -= 1
            if innermost == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_unseen:
            self._pieces.append(data)
            self._link_chars += len(data) if self._open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; some versions of the base class raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, treating a truncated trailing tag or comment as markup, not text."""
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1]
            own_chars = (
                0 if element.is_furniture else max(len(text) - self._link_chars, 0)
            )
            self.blocks.append(_Block(element, text, own_chars, self._open["h1"] > 0))
        self._pieces, self._link_chars = [], 0

    def child(self, parent: Node, label: str) -> Node:
        node_id = stable_id(label, parent.path[-1])
        if node_id not in self.nodes:
            self.nodes[node_id] = Node((*parent.path, node_id))
        return self.nodes[node_id]

    def _end_implied(self, tag: str) -> None:
        self.handle_endtag("p")
        siblings, boundaries = _IMPLICIT_CLOSE_RULES.get(tag, ((), ()))
        if any(self._open[sibling] for sibling in siblings):
            open_tags = (element.tag for element in reversed(self._stack))
            nearest = next(
                other for other in open_tags if other in siblings or other in boundaries
            )
            if nearest in siblings:
                self.handle_endtag(nearest)

    def _place(self, parent: Node, tag: str, names: list[str]) -> Node:
        """Assign a block element to a node. Digits, as in ``post-17``, are stripped from names."""
        label = " ".join([tag, *sorted({re.sub("[0-9]+", "", name) for name in names})])
        if parent.layout[-1:] != [label]:
            parent.layout.append(label)
        if (tag in _FLOW_TAGS and not names) or len(parent.path) == _MAX_DEPTH:
            return parent
        parent.namesakes[label] += 1
        return self.child(
            parent, f"{label} {min(parent.namesakes[label], _MAX_SAME_LABEL_SIBLINGS)}"
        )


def parse_page_outline(
    html: str, site_id: int
) -> tuple[list[Node], list[tuple[int, str]]]:
    """Return a page's nodes, and its visible blocks as (node id, text) pairs in document order."""
    parser = _OutlineParser(site_id)
    parser.feed(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()

    has_article = any(
        block.own_chars and block.element.in_article for block in parser.blocks
    )
    text_blocks = []
    for element, text, own_chars, is_title in parser.blocks:
        node = element.node
        if has_article and own_chars and not element.in_article:
            node = parser.child(node, _BOILERPLATE_LABEL)
            own_chars = 0
        node.contents.add(stable_id(text))
        node.chars += len(text)
        node.own_chars += own_chars
        node.has_title |= is_title
        text_blocks.append((node.path[-1], text))
    return list(parser.nodes.values()), text_blocks

"""Parse HTML, including malformed markup, into block elements and their visible text."""

from __future__ import annotations

import json
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article center div form main section table tbody td tr".split())
_BLOCK_TAGS = (
    HEADINGS
    | CONTAINERS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup "
        "li menu nav ol p pre summary tfoot th thead ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block tag closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    **dict.fromkeys(HEADINGS, {"p", *HEADINGS}),
}
# Tag names and class, id or role tokens that mark an element as boilerplate.
_BOILERPLATE_HINTS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer form header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
_COMMENT_HINTS = frozenset("comment comments disqus replies reply".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TRUNCATED_TAG = re.compile(r"<[A-Za-z/!?][^>]*")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
# As in browsers, elements beyond a maximum depth are flattened; their text is preserved.
_MAX_DEPTH = 100


class Node:
    """A block element. ``label`` holds its tag and class, role and id tokens; ``hints`` is the boilerplate subset."""

    def __init__(self, tag: str, tokens: tuple[str, ...], parent: Node | None) -> None:
        self.tag = tag
        self.label = (tag, *tokens)
        self.parent = parent
        self.hints = _BOILERPLATE_HINTS.intersection(self.label)
        self.children: list[Node] = []
        self.depth = parent.depth + 1 if parent else 0
        self.article = parent and parent.article or (self if tag == "article" else None)

    def lineage(self) -> list[Node]:
        """Return this node followed by its ancestors, ending at the root."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


class Block(NamedTuple):
    """A run of text directly inside ``node``. ``linked`` is the number of characters of link text."""

    node: Node
    text: str
    linked: int


class Page(NamedTuple):
    root: Node
    blocks: list[Block]

    def lines(self) -> str:
        """Return the page text, one line per block."""
        return "\n".join(block.text for block in self.blocks)

    def markup(self) -> str:
        """Serialize everything except the text to JSON."""
        nodes = [self.root]
        for node in nodes:
            nodes.extend(node.children)
        node_ids = {node: index for index, node in enumerate(nodes)}
        tree = [(node_ids[node.parent], *node.label) for node in nodes[1:]]
        return json.dumps(
            [tree, [(node_ids[block.node], block.linked) for block in self.blocks]]
        )


def restore_page(lines: str, markup: str) -> Page:
    """Deserialize a page from its ``lines`` and ``markup``."""
    (tree, blocks), nodes = json.loads(markup), [Node("body", (), None)]
    for parent_id, tag, *tokens in tree:
        nodes.append(Node(tag, tuple(tokens), nodes[parent_id]))
        nodes[parent_id].children.append(nodes[-1])
    return Page(
        nodes[0],
        [
            Block(nodes[node_id], text, link_chars)
            for (node_id, link_chars), text in zip(blocks, lines.split("\n"))
        ],
    )


def parse_page(html: str) -> Page:
    """Parse HTML into a tree and its text blocks in document order, dropping blocks marked up as boilerplate."""
    parser = _Parser()
    parser.feed(
        _OVERLONG_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    parser.close()
    boilerplate = _find_boilerplate_nodes(parser.nodes, parser.blocks)
    return Page(
        parser.nodes[0],
        [block for block in parser.blocks if block.node not in boilerplate],
    )


def _find_boilerplate_nodes(nodes: list[Node], blocks: list[Block]) -> set[Node]:
    """Return the nodes with boilerplate hints, and their descendants.

    Hints are ignored if the node contains a landmark (``h1``, ``main`` or the first ``article``, unless that is a
    comment) and is either an article's own header or a container holding most of the page's text.
    """
    text_lengths = Counter()
    landmarks = {node for node in nodes if node.tag in ("h1", "main")}
    first_article = next((node for node in nodes if node.tag == "article"), None)
    if first_article and all(
        node.hints.isdisjoint(_COMMENT_HINTS) for node in first_article.lineage()
    ):
        landmarks.add(first_article)
    for block in blocks:
        text_lengths[block.node] += (
            0 if block.node.tag == "h1" else len(block.text) - block.linked
        )
    for node in reversed(nodes[1:]):
        text_lengths[node.parent] += text_lengths[node]
        if node in landmarks:
            landmarks.add(node.parent)
    boilerplate = set()
    for node in nodes:
        is_main_container = (
            node.tag in CONTAINERS and 2 * text_lengths[node] > text_lengths[nodes[0]]
        )
        ignore_hints = node in landmarks and (
            is_main_container or node.article and node.hints == {"header"}
        )
        if node.parent in boilerplate or node.hints and not ignore_hints:
            boilerplate.add(node)
    return boilerplate


class _OpenElement(NamedTuple):
    """A parser stack entry: an open tag, its enclosing block node, and whether its text is hidden or in a link."""

    tag: str
    node: Node
    hidden: bool
    linked: bool


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", (), None)]
        self.blocks = []
        self._stack = [_OpenElement("body", self.nodes[0], False, False)]
        self._open_tags = Counter()
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._stack[-1].hidden:
                self._end_block()
            return
        tokens, hidden = _parse_attributes(tag, dict(attrs)) if attrs else ((), False)
        if tag in _BLOCK_TAGS and not (
            self._stack[-1].hidden and self._stack[-1].tag in _INVISIBLE_TAGS
        ):
            self._end_block()
            while self._stack[-1].node.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close(self._stack[-1].node.tag)
        parent = self._stack[-1]
        node = parent.node
        if tag not in _BLOCK_TAGS:
            hidden = (
                hidden
                or tag in _INVISIBLE_TAGS
                or node.tag != "pre"
                and not _BOILERPLATE_HINTS.isdisjoint(tokens)
            )
        elif node.depth < _MAX_DEPTH:
            node = Node(tag, tokens, parent.node)
            parent.node.children.append(node)
            self.nodes.append(node)
        self._stack.append(
            _OpenElement(
                tag, node, parent.hidden or hidden, parent.linked or tag == "a"
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br") and not self._stack[-1].hidden:
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.hidden:
            self._parts.append(data)
            self._linked += len(data.strip()) if element.linked else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class raises on an unknown keyword."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing and discard any truncated trailing tag, which the base class would emit as text."""
        if _TRUNCATED_TAG.fullmatch(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(self._stack[-1].node, text, min(self._linked, len(text)))
                )
            self._parts, self._linked = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, and any elements still open inside it."""
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1].tag in _BLOCK_TAGS and not self._stack[-1].hidden:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1


def _parse_attributes(
    tag: str, attributes: dict[str, str | None]
) -> tuple[tuple[str, ...], bool]:
    """Return an element's class, role and id tokens, and whether it is hidden.

    A heading's id is ignored because it only repeats the heading text.
    """
    keys = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
    names = " ".join(filter(None, map(attributes.get, keys)))
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if style := attributes.get("style"):
        hidden = hidden or bool(_HIDDEN_STYLE.search(style))
    return (tuple(map(str.lower, _NAME_WORDS.findall(names))) if names else ()), hidden

"""Learn a host's template by aligning its pages with simple tree matching (Yang, 1991).

The wrapper is a tree of *slots*. Each page is matched against it, and unmatched nodes are inserted as new slots.
Repeated siblings, such as paragraphs, share one slot. A slot with the same text on nearly all pages is part of the
template; the remaining slots are candidate content.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from operator import attrgetter
from typing import NamedTuple

from ticketlens.llm.html.dom import HEADINGS, Block, Node, Page

PROSE_TAGS = HEADINGS - {"h1"} | {"blockquote", "dd", "dt", "li", "p", "pre"}
# Above this count, siblings with the same label are treated as list items rather than separate layout parts.
_MAX_LAYOUT_SIBLINGS = 8
# Template text must appear on at least SLOT_SHARE of the pages that populate its slot and HOST_SHARE of all pages.
SLOT_SHARE, HOST_SHARE = 0.9, 0.4


class Shape(NamedTuple):
    """The structure of a subtree, with text removed and repeated siblings merged."""

    label: tuple[str, ...]
    children: tuple[Shape, ...]


class OccurrenceCounts:
    """The number of pages that populate a layout position, in total and per distinct text."""

    def __init__(self) -> None:
        self.pages, self.texts = 0, Counter()


class Slot:
    """A wrapper tree node. Same-label siblings share ``sightings`` because matching cannot always distinguish them."""

    def __init__(self, label: tuple[str, ...], occurrences: OccurrenceCounts) -> None:
        self.label, self.sightings = label, occurrences
        self.children: list[Slot] = []
        self.child_sightings: dict[tuple[str, ...], OccurrenceCounts] = defaultdict(
            OccurrenceCounts
        )
        self.characters = self.linked = 0


class Matching(NamedTuple):
    """A matching between siblings, stored as a linked list.

    ``size`` is the total number of matched nodes, ``slot`` and ``shape`` are the indices of the last matched pair,
    ``inside`` is the matching of that pair's children, and ``before`` is the preceding matching.
    """

    size: int
    slot: int = -1
    shape: int = -1
    inside: Matching | None = None
    before: Matching | None = None


def match_children(slot: Slot | Shape, shape: Shape) -> Matching:
    """Return the maximum order-preserving matching between the descendants of two nodes.

    Matched nodes must have equal labels and matched parents. This is the dynamic programming algorithm for simple
    tree matching. It visits only child pairs with equal labels, and stores each table row sparsely as the points
    where its value increases.
    """
    indices_by_label = defaultdict(list)
    for slot_idx, child in enumerate(slot.children):
        indices_by_label[child.label].append(slot_idx)
    row = [Matching(0)]
    for shape_idx, child in enumerate(shape.children):
        for slot_idx in reversed(indices_by_label[child.label]):
            pos = bisect_left(row, slot_idx, key=attrgetter("slot"))
            child_match = match_children(slot.children[slot_idx], child)
            candidate = Matching(
                row[pos - 1].size + child_match.size + 1,
                slot_idx,
                shape_idx,
                child_match,
                row[pos - 1],
            )
            if (
                pos == len(row)
                or row[pos].slot > slot_idx
                or row[pos].size < candidate.size
            ):
                row[pos : bisect_right(row, candidate.size, key=attrgetter("size"))] = [
                    candidate
                ]
    return row[-1]


class Alignment:
    """An incrementally built slot tree. The result is order-dependent, so add shapes sorted by their JSON encoding."""

    def __init__(self) -> None:
        self._root = Slot(("body",), OccurrenceCounts())

    def add(self, shape: Shape) -> list[Slot]:
        """Merge a shape into the tree and return the slot of each of its parts, in preorder."""
        return _merge_shape(self._root, shape, match_children(self._root, shape))


class Wrapper:
    """A wrapper induced in memory. Pages are deduplicated by text so duplicates are not mistaken for the template."""

    def __init__(self, pages: list[Page]) -> None:
        page_shapes = [build_page_shape(page) for page in pages]
        alignment = Alignment()
        slots_by_shape = {
            shape: alignment.add(shape)
            for shape in sorted({shape for shape, _ in page_shapes}, key=json.dumps)
        }
        self.slots: dict[Node, Slot] = {}
        for shape, groups in page_shapes:
            self.slots.update(
                (node, slot)
                for nodes, slot in zip(groups, slots_by_shape[shape])
                for node in nodes
            )
        distinct_pages = {page.lines(): page for page in sorted(pages, key=Page.markup)}
        self._page_count = len(distinct_pages)
        for page in distinct_pages.values():
            self._observe(page)

    def is_template(self, block: Block, min_pages: int) -> bool:
        occurrences = self.slots[block.node].sightings
        threshold = max(
            min_pages, SLOT_SHARE * occurrences.pages, HOST_SHARE * self._page_count
        )
        return occurrences.texts[block.text] >= threshold

    def is_menu(self, block: Block) -> bool:
        """Check whether the block contains a link and its slot's link density across all pages exceeds 50%."""
        slot = self.slots[block.node]
        return block.linked > 0 and 2 * slot.linked > slot.characters

    def _observe(self, page: Page) -> None:
        seen_texts = defaultdict(set)
        for block in page.blocks:
            slot = self.slots[block.node]
            slot.characters += len(block.text)
            slot.linked += block.linked
            seen_texts[slot.sightings].add(block.text)
        for occurrences, texts in seen_texts.items():
            occurrences.pages += 1
            occurrences.texts.update(texts)


def build_page_shape(page: Page) -> tuple[Shape, list[list[Node]]]:
    """Return the page's shape and the nodes belonging to each of its parts, in preorder."""
    groups = []
    return _build_shape([page.root], groups), groups


def _build_shape(nodes: list[Node], groups: list[list[Node]]) -> Shape:
    """Build the merged shape of nodes that share a slot, appending each part's nodes to ``groups`` in preorder."""
    groups.append(nodes)
    children = [child for node in nodes for child in node.children]
    label_counts = Counter(child.label for child in children) if children else {}
    child_groups = defaultdict(list)
    for child in children:
        is_repeated = (
            len(nodes) > 1
            or child.tag in PROSE_TAGS
            or label_counts[child.label] > _MAX_LAYOUT_SIBLINGS
        )
        child_groups[child.label if is_repeated else child].append(child)
    return Shape(
        nodes[0].label,
        tuple(_build_shape(group, groups) for group in child_groups.values()),
    )


def _merge_shape(slot: Slot, shape: Shape, matching: Matching) -> list[Slot]:
    """Merge a shape into ``slot`` and return the slot of each of its parts, in preorder.

    An unmatched part gets a new slot, inserted directly after its previous sibling's slot.
    """
    matches_by_index = {}
    while matching.before:
        matches_by_index[matching.shape], matching = matching, matching.before
    slots, children, n_copied = [slot], [], 0
    for shape_idx, child in enumerate(shape.children):
        if pair := matches_by_index.get(shape_idx):
            children += slot.children[n_copied : pair.slot + 1]
            n_copied = pair.slot + 1
        else:
            children.append(Slot(child.label, slot.child_sightings[child.label]))
        slots += _merge_shape(children[-1], child, pair.inside if pair else Matching(0))
    slot.children = children + slot.children[n_copied:]
    return slots

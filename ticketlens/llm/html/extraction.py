"""Induce a wrapper from all pages of each host and use it to extract their articles."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    lower,
    regexp_extract,
    struct,
    xxhash64,
)

from ticketlens.llm.html.dom import (
    CONTAINERS,
    HEADINGS,
    Block,
    Node,
    Page,
    parse_page,
    restore_page,
)
from ticketlens.llm.html.induction import (
    LAYOUT_KEY,
    PageWrapper,
    align_layouts,
    explode_layout_parts,
    induce_layout_wrappers,
    map_pages,
    parse_pages,
)
from ticketlens.llm.html.wrapper import PROSE_TAGS, Slot, Wrapper
from ticketlens.llm.support.tables import materialize
from ticketlens.llm.support.texts import encode_utf8
from ticketlens.operators.joins import lookup_join

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
# Minimum share of non-template text for a container to count as the article, without and with a content hint.
# A content hint is the headline, or one of the words below in a class, id or role.
_DOMINANT_SHARE, _SIGNED_SHARE = 0.6, 0.15
_CONTENT_WORDS = frozenset("article content entry main post story".split())

AnyWrapper = Wrapper | PageWrapper
SlotSizes = dict[Slot | int, float]


def extract_articles(pages: DataFrame, group_bytes: int = 1 << 20) -> DataFrame:
    """Extract the article from each ``(page_id, url, html)`` row, returning ``page_id, url, text``.

    ``text`` is the article and its headline, one line per block in document order, with character references decoded
    and whitespace collapsed. It is empty if the HTML is null or contains no article. Pages without a host are grouped
    as one host, and ids may be null or duplicated. No template can be learned for a single-page host, so its
    boilerplate is detected only from markup and link density.

    Each host has one wrapper, induced from all of its distinct pages. A task processes about ``group_bytes`` of pages
    at a time; neither the batch size nor the partitioning affects the output.
    """
    host = lower(regexp_extract(coalesce(col("url").cast("string"), lit("")), _HOST, 1))
    rows = pages.select(
        "page_id", "url", host.alias("host"), encode_utf8("html").alias("html")
    )
    parsed = parse_pages(rows, group_bytes)
    layouts = align_layouts(parsed)
    wrappers = induce_layout_wrappers(parsed, layouts)
    wrappers = materialize(
        wrappers.join(
            _mean_slot_sizes_by_layout(parsed, layouts, wrappers, group_bytes),
            LAYOUT_KEY,
            "left",
        )
    )
    input_cols = ["lines", "markup", "wrapper", "yields"]
    joined = lookup_join(parsed, wrappers, LAYOUT_KEY).select(
        "page_id", "url", *input_cols
    )
    return map_pages(
        joined, input_cols, _extract_stored_article, "text string", group_bytes
    )


def extract_host_articles(htmls: list[str]) -> list[str]:
    """Extract the article from each page in memory. All pages must belong to the same host."""
    pages = [parse_page(html) for html in htmls]
    wrapper = Wrapper(pages)
    mean_sizes = _mean_slot_sizes(pages, wrapper)
    return [_extract_article(page, wrapper, mean_sizes) for page in pages]


def _mean_slot_sizes_by_layout(
    parsed: DataFrame, layouts: DataFrame, wrappers: DataFrame, group_bytes: int
) -> DataFrame:
    """Return ``(host, layout, yields)``, where ``yields`` is the host's ``_mean_slot_sizes`` for the layout's slots."""
    input_cols = ["lines", "markup", "wrapper"]
    version = xxhash64("content", "markup").alias("version")
    joined = lookup_join(parsed, wrappers, LAYOUT_KEY).select(
        "host", version, *input_cols
    )
    sizes = map_pages(
        joined,
        input_cols,
        _compute_stored_slot_sizes,
        "sizes array<struct<slot: int, size: long>>",
        group_bytes,
    )
    slots = sizes.selectExpr("host", "version", "inline(sizes)").distinct()
    mean_sizes = slots.groupBy("host", "slot").agg(
        (F.sum("size") / count("*")).alias("mean")
    )
    parts = lookup_join(explode_layout_parts(layouts), mean_sizes, ["host", "slot"])
    return parts.groupBy(*LAYOUT_KEY).agg(
        collect_list(struct("slot", "mean")).alias("yields")
    )


def _compute_stored_slot_sizes(lines: str, markup: str, wrapper: str) -> dict:
    page = restore_page(lines, markup)
    return {
        "sizes": list(_compute_slot_sizes(page, PageWrapper(page, wrapper)).items())
    }


def _extract_stored_article(
    lines: str, markup: str, wrapper: str, yields: list[dict] | None
) -> dict:
    page = restore_page(lines, markup)
    return {
        "text": _extract_article(
            page,
            PageWrapper(page, wrapper),
            {row["slot"]: row["mean"] for row in yields or ()},
        )
    }


def _extract_article(page: Page, wrapper: AnyWrapper, yields: SlotSizes) -> str:
    blocks = _find_semantic_article(page, wrapper) or _find_main_region(
        _get_non_template_blocks(page, wrapper), wrapper, yields
    )
    return "\n".join(block.text for block in blocks)


def _text_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _has_headline(blocks: list[Block]) -> bool:
    return any(block.node.tag == "h1" for block in blocks)


def _is_teaser(article: list[Block], non_template: list[Block]) -> bool:
    """Check whether an ``article`` element is too short, relative to the non-template text, to be the main content.

    If so, its tag counts only as a content hint.
    """
    outside = [block for block in non_template if not block.node.article]
    is_small = 3 * _text_length(article) < _text_length(non_template)
    if _has_headline(article):
        return (
            is_small
            and _has_headline(outside)
            and _text_length(article) < _text_length(outside)
        )
    return (
        is_small
        or _has_headline(outside)
        and _text_length(article) < _text_length(outside)
    )


def _find_semantic_article(page: Page, wrapper: AnyWrapper) -> list[Block]:
    """Return the blocks of the page's main ``article`` element, if any, ignoring teasers that use the same tag."""
    articles: dict[Node, list[Block]] = {}
    for block in page.blocks:
        if block.node.article and (
            block.node.tag in ("p", *HEADINGS) or not wrapper.is_menu(block)
        ):
            articles.setdefault(block.node.article, []).append(block)
    with_headline = [blocks for blocks in articles.values() if _has_headline(blocks)]
    blocks = max(with_headline or articles.values(), key=_text_length, default=[])
    if not blocks or _is_teaser(blocks, _get_non_template_blocks(page, wrapper)):
        return []
    # Require three pages, since two articles can share text by chance. Articles that share most of their text are
    # versions of the same story, so keep them whole.
    non_template = [
        block
        for block in blocks
        if block.node.tag == "h1" or not wrapper.is_template(block, min_pages=3)
    ]
    return (
        non_template
        if 2 * _text_length(non_template) > _text_length(blocks)
        else blocks
    )


def _get_non_template_blocks(page: Page, wrapper: AnyWrapper) -> list[Block]:
    return [
        block
        for block in page.blocks
        if not wrapper.is_template(block, min_pages=2)
        and (block.node.tag == "h1" or not wrapper.is_menu(block))
    ]


def _compute_slot_sizes(page: Page, wrapper: AnyWrapper) -> Counter:
    """Sum the non-template text length in each slot's subtree. The result is empty if there is a semantic article."""
    sizes = Counter()
    if not _find_semantic_article(page, wrapper):
        for block in _get_non_template_blocks(page, wrapper):
            for node in block.node.lineage():
                sizes[wrapper.slots[node]] += len(block.text)
    return sizes


def _mean_slot_sizes(pages: list[Page], wrapper: Wrapper) -> SlotSizes:
    """Average the non-template text length in each slot's subtree over the distinct pages where it is nonzero."""
    totals, page_counts = Counter(), Counter()
    for page in {(page.lines(), page.markup()): page for page in pages}.values():
        sizes = _compute_slot_sizes(page, wrapper)
        totals.update(sizes)
        page_counts.update(sizes.keys())
    return {slot: total / page_counts[slot] for slot, total in totals.items()}


def _find_main_region(
    blocks: list[Block], wrapper: AnyWrapper, yields: SlotSizes
) -> list[Block]:
    """Descend into the main container at each depth and return the last one's blocks, always keeping the headline."""
    paths = {block.node: block.node.lineage()[::-1] for block in blocks}
    region, depth = list(paths.values()), 1
    while container := _find_main_container(region, depth, wrapper, yields):
        region, depth = [
            path for path in region if path[depth : depth + 1] == [container]
        ], depth + 1
    region_nodes = {path[-1] for path in region}
    # A headline in an article element outside the region belongs to a teaser.
    return [
        block
        for block in blocks
        if block.node in region_nodes
        or block.node.tag == "h1"
        and not block.node.article
    ]


def _find_main_container(
    paths: list[list[Node]], depth: int, wrapper: AnyWrapper, yields: SlotSizes
) -> Node | None:
    """Return the single container at ``depth`` that holds the article, based on the mean slot sizes in ``yields``.

    Return None if no container qualifies, or if the article's own prose or sections are at this depth.
    """
    sizes = {
        path[depth]: yields[wrapper.slots[path[depth]]]
        for path in paths
        if len(path) > depth
    }
    if not sizes or any(candidate.tag in PROSE_TAGS for candidate in sizes):
        return None
    total = sum(sizes.values())
    if any(len(path) == depth for path in paths):
        total = max(total, yields[wrapper.slots[paths[0][depth - 1]]])
    hinted = [
        path[depth] for path in paths if len(path) > depth + 1 and path[-1].tag == "h1"
    ]
    hinted += (
        path[depth]
        for path in paths
        if any(_CONTENT_WORDS.intersection(node.label) for node in path[depth:])
    )
    if hinted := [
        candidate for candidate in hinted if sizes[candidate] >= _SIGNED_SHARE * total
    ]:
        best = hinted[0]
    elif sizes[best := max(sizes, key=sizes.get)] < _DOMINANT_SHARE * total:
        return None
    has_duplicate_label = any(
        candidate is not best and candidate.label == best.label for candidate in sizes
    )
    is_section = has_duplicate_label and (
        len(best.label) > 1 or best.tag == "section" or not best.children
    )
    return best if best.tag in CONTAINERS and not is_section else None

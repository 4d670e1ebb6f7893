"""Identify the text slots that hold a page's article, using statistics from its site's learned wrapper."""

from collections.abc import Container, Iterator
from functools import cache
from itertools import filterfalse, pairwise
from typing import NamedTuple

from wavepool.llm.markup import HEADING_TAGS, HIDDEN
from wavepool.llm.wrappers import LINK, TEXT, Node, iter_matching_nodes

# A slot is classified as template once it has at least this many distinct pages per distinct text.
MIN_TEMPLATE_PAGES = 4

# Tags, and words in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright disqus foot footer form gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe "
    f"toolbar topbar widget {HIDDEN}".split()
)
# Words that turn a boilerplate label into a layout modifier (as in "with-sidebar"), words that indicate the
# article itself, and tags that hold body text.
_STATE_WORDS = frozenset(("has", "no", "with", "without"))
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_MARKED_BONUS, _HEADLINE_BONUS = 3, 4
_MAX_AUTHOR_NAME_CHARS = 40
# A plain div is treated as an unrelated insert if its sibling paragraphs have over this many times its text.
_INSERT_RATIO = 3
# Override a boilerplate label if its varying text is over this many times that of any non-boilerplate container.
_OVERRIDE_RATIO = 3
_LIST_TAGS = frozenset(("li", "ol", "ul"))


class _NodeContext(NamedTuple):
    """A page node and its ancestors, outermost first."""

    node: Node
    around: tuple[Node, ...]

    def is_in(self, *tags: str) -> bool:
        return any(ancestor.tag in tags for ancestor in self.around)


def find_article_blocks(page: Node, wrapper: Node) -> list[int]:
    """Return the indices of the blocks that make up the article, in page order.

    The article is the ``article`` element that contains the headline. If there is none, it is the headline
    plus the container whose own paragraphs have the most text that varies across the site.
    """
    wrapper_nodes = dict(iter_matching_nodes(page, wrapper))
    candidates = _find_candidate_nodes(page, wrapper_nodes)
    slots = [
        ctx
        for ctx in candidates
        if ctx.node.blocks and _is_prose(ctx, wrapper_nodes.get(ctx.node, ctx.node))
    ]
    if not slots:
        return []
    headlines = [slot for slot in slots if slot.is_in("h1")]
    article_headline = next((slot for slot in headlines if slot.is_in("article")), None)
    if article_headline and _is_template(
        wrapper_nodes.get(article_headline.node, article_headline.node)
    ):
        # Pages that all share a headline are duplicates of one article, not a template, so ignore the wrapper.
        return find_article_blocks(page, page)
    anchor = article_headline or _find_best_container(
        candidates, slots, headlines, wrapper_nodes
    )
    region = _find_article_region(anchor)
    anchor_path = {*anchor.around, anchor.node}
    is_unrelated = cache(_is_unrelated_content)

    def is_in_article(slot: _NodeContext) -> bool:
        edges = (
            pair
            for pair in pairwise(slot.around)
            if pair[1] not in anchor_path and pair[1] not in region
        )
        is_in_region = slot.node in region or not region.isdisjoint(slot.around)
        return is_in_region and not any(
            is_unrelated(*(wrapper_nodes.get(node, node) for node in edge))
            for edge in edges
        )

    blocks = {
        block for slot in slots if is_in_article(slot) for block in slot.node.blocks
    }
    if blocks and not any(slot.node.blocks[0] in blocks for slot in headlines):
        varying_headlines = (
            slot.node
            for slot in headlines
            if not _is_template(wrapper_nodes.get(slot.node, slot.node), 2)
        )
        blocks.update(
            [
                node.blocks[0]
                for node in varying_headlines
                if node.blocks[0] < min(blocks)
            ][-1:]
        )
    if blocks and anchor.around:
        containers = {
            _find_container(slot) for slot in slots if slot.node.blocks[0] in blocks
        }
        unselected = (
            ctx
            for ctx in candidates
            if ctx.node.blocks and ctx.node.blocks[0] not in blocks
        )
        sibling_slots = [
            ctx
            for ctx in unselected
            if is_in_article(ctx) and _find_container(ctx) in containers
        ]
        blocks = _add_list_items_and_headings(blocks, sibling_slots, wrapper_nodes)
    return sorted(blocks)


def find_candidate_blocks(page: Node) -> list[int]:
    """Return the indices of all blocks that could be article content, based on the page's markup alone."""
    slots = (ctx for ctx in _find_candidate_nodes(page, {}) if ctx.node.blocks)
    return sorted(
        block
        for slot in slots
        if _is_prose(slot, slot.node)
        for block in slot.node.blocks
    )


def _find_container(slot: _NodeContext) -> Node:
    return next(
        ancestor
        for ancestor in reversed(slot.around)
        if ancestor.tag not in _PARAGRAPH_TAGS
    )


def _add_list_items_and_headings(
    blocks: set[int], sibling_slots: list[_NodeContext], wrapper_nodes: dict[Node, Node]
) -> set[int]:
    """Within an article, varying list items count even as links, and recurring headings if their text follows."""
    list_items = (
        slot.node for slot in sibling_slots if slot.around[-1].tag in _LIST_TAGS
    )
    first_block = min(blocks)
    varying_items = (
        node for node in list_items if not _is_template(wrapper_nodes.get(node, node))
    )
    blocks = blocks | {
        block for node in varying_items for block in node.blocks if block > first_block
    }
    headings = (
        block
        for slot in sibling_slots
        if slot.around[-1].tag in HEADING_TAGS
        for block in slot.node.blocks
    )
    for block in sorted(headings, reverse=True):
        if block > first_block and block + 1 in blocks:
            blocks.add(block)
    return blocks


def _find_candidate_nodes(
    page: Node, wrapper_nodes: dict[Node, Node]
) -> list[_NodeContext]:
    """Return the non-boilerplate nodes. Wrapper statistics can override a label such as ``category-social``.

    The override applies to one titled container per page, if it has far more varying text than any other candidate.
    """
    candidates = list(_iter_non_boilerplate_nodes(page, (), ()))
    if any(ctx.node.tag == "h1" and ctx.is_in("article") for ctx in candidates):
        return candidates

    def content_score(ctx: _NodeContext) -> float:
        return _count_varying_chars(wrapper_nodes.get(ctx.node, ctx.node))

    def is_article_candidate(ctx: _NodeContext) -> bool:
        has_title = any(member.tag in ("h1", "h2") for member in ctx.node.members())
        return has_title and not any(
            wrapper_nodes.get(node, node).repeated for node in (*ctx.around, ctx.node)
        )

    best = max(
        filter(
            is_article_candidate,
            _iter_non_boilerplate_nodes(page, (), set(_descendants(page))),
        ),
        key=content_score,
        default=None,
    )
    if best is None or content_score(best) <= _OVERRIDE_RATIO * max(
        map(content_score, candidates)
    ):
        return candidates
    return list(_iter_non_boilerplate_nodes(page, (), {*best.around, best.node}))


def _iter_non_boilerplate_nodes(
    node: Node, ancestors: tuple[Node, ...], exempt_nodes: Container[Node]
) -> Iterator[_NodeContext]:
    ctx = _NodeContext(node, ancestors)
    words = node.label.split()
    is_label_allowed = _BOILERPLATE_WORDS.isdisjoint(words) or (
        node in exempt_nodes and HIDDEN not in words
    )
    if words[0] in _BOILERPLATE_TAGS or not (
        is_label_allowed or _may_wrap_article(node)
    ):
        if "header" in words and ctx.is_in("article", "main"):
            for heading in (
                member for member in node.members() if member.tag in HEADING_TAGS
            ):
                yield from _iter_non_boilerplate_nodes(heading, ancestors, exempt_nodes)
        return
    yield ctx
    for member in node.members():
        yield from _iter_non_boilerplate_nodes(member, (*ancestors, node), exempt_nodes)


def _descendants(node: Node) -> list[Node]:
    nodes = [node]
    for descendant in nodes:
        nodes += descendant.children
    return nodes


def _may_wrap_article(node: Node) -> bool:
    """Return whether an element such as ``<div class="with-sidebar">`` may contain the article despite its label."""
    subtree = _descendants(node)
    tags = {descendant.tag for descendant in subtree}
    has_body = any(
        _has_article_label(descendant)
        or (descendant.tag == "p" and descendant.repeated)
        for descendant in subtree
    )
    return "main" in tags or (
        has_body and ("h1" in tags or not _STATE_WORDS.isdisjoint(node.label.split()))
    )


def _has_article_label(node: Node) -> bool:
    return not _ARTICLE_WORDS.isdisjoint(node.label.split())


def _is_template(slot: Node, min_pages: int = MIN_TEMPLATE_PAGES) -> bool:
    return 0 < min_pages * len(slot.texts) <= slot.n_pages


def _is_prose(slot: _NodeContext, wrapper_node: Node) -> bool:
    return slot.node.label == TEXT and (
        slot.around[-1].tag == "h1" or not _is_template(wrapper_node)
    )


def _is_paragraph(node: Node) -> bool:
    """Return whether a node is body text of its enclosing container, rather than a container itself."""
    if node.label in (TEXT, LINK) or node.tag in _PARAGRAPH_TAGS:
        return not any(
            item.tag == "li" and _looks_like_comment(item)
            for item in (node, *node.children)
        )
    has_single_text_child = (
        len(node.children) == 1
        and node.children[0].label == TEXT
        and not node.children[0].repeated
    )
    return has_single_text_child and (
        node.repeated or _ARTICLE_WORDS.isdisjoint(node.label.split())
    )


def _count_varying_chars(container: Node) -> float:
    """Count the characters in a container's own paragraphs that vary across pages, averaged per occurrence."""
    paragraphs = (
        m
        for m in container.members()
        if _is_paragraph(m) and _BOILERPLATE_WORDS.isdisjoint(m.label.split())
    )
    slots = (
        node
        for paragraph in paragraphs
        for node in _descendants(paragraph)
        if node.label == TEXT
    )
    return (
        sum(slot.n_chars for slot in slots if not _is_template(slot, 2))
        / container.n_seen
    )


def _find_best_container(
    candidates: list[_NodeContext],
    slots: list[_NodeContext],
    headlines: list[_NodeContext],
    wrapper_nodes: dict[Node, Node],
) -> _NodeContext:
    """Return the top-scoring container. Comments are scored individually so that many cannot outweigh the article."""
    containers = [
        ctx
        for ctx in candidates
        if not _is_paragraph(ctx.node) and not any(map(_is_paragraph, ctx.around[1:]))
    ]
    lead_slots = (
        slot for previous, slot in zip(slots, slots[1:]) if previous in headlines[:2]
    )
    lead_containers = {
        next(filterfalse(_is_paragraph, reversed(slot.around)), None)
        for slot in lead_slots
    }

    def content_score(ctx: _NodeContext) -> float:
        has_article_label = any(map(_has_article_label, (*ctx.around, ctx.node)))
        bonus = _MARKED_BONUS**has_article_label * _HEADLINE_BONUS ** (
            ctx.node in lead_containers
        )
        return bonus * _count_varying_chars(wrapper_nodes.get(ctx.node, ctx.node))

    return max(containers or candidates[:1], key=content_score)


def _find_article_region(anchor: _NodeContext) -> set[Node]:
    """Return the enclosing ``article`` element, or else the anchor and any sibling sections of the same text."""
    for element in reversed((*anchor.around, anchor.node)):
        if element.tag == "article":
            return {element}
    if not anchor.around or (
        anchor.node.label in ("div", "td") and not anchor.node.repeated
    ):
        return {anchor.node}
    siblings = anchor.around[-1].members()
    sections = {sibling for sibling in siblings if sibling.label == anchor.node.label}
    is_section = anchor.node.repeated or anchor.node.tag == "section"
    return sections | {
        sibling for sibling in siblings if is_section and sibling.tag in _PARAGRAPH_TAGS
    }


def _count_chars(node: Node) -> int:
    return sum(descendant.n_chars for descendant in _descendants(node))


def _is_unrelated_content(parent: Node, element: Node) -> bool:
    """Return whether an element inside the article is a nested article, an item in a comment list, or an insert."""
    if element.tag == "article" or (
        element.tag in ("div", "li")
        and element.repeated
        and _looks_like_comment(element)
    ):
        return True
    if element.tag != "div" or not {
        descendant.tag for descendant in _descendants(element)
    } <= {"div", "p", TEXT, LINK}:
        return False
    sibling_chars = sum(
        _count_chars(member) for member in parent.members() if member.tag == "p"
    )
    first_content = next(
        (
            member
            for member in parent.members()
            if member is element or member.tag == "p"
        ),
        None,
    )
    is_lead = first_content is element and any(
        member.tag == "p" for member in element.members()
    )
    return _INSERT_RATIO * _count_chars(element) < sibling_chars and not (
        is_lead or _has_article_label(element)
    )


def _looks_like_comment(element: Node) -> bool:
    """Return whether an element has a block short enough to be an author name, followed by paragraphs."""
    first, *rest = element.members() or [element]
    if first.tag not in ("div", "h4", "h5", "h6", "p") or not any(
        member.tag in ("div", "p") for member in rest
    ):
        return False
    return _count_chars(first) < _MAX_AUTHOR_NAME_CHARS * first.n_seen

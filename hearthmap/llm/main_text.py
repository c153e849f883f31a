"""Select a page's main content blocks using cross-page repetition within its host.

Unique text locates the article, and repeated text outside it is treated as boilerplate. HTML markup
resolves the cases that repetition cannot: reader comments and ads can be unique, and an article may
quote or reprint another.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

from hearthmap.llm.html_blocks import (
    CONTENT,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    Block,
    Element,
    Outline,
)

# Repetition levels: a block occurs on this page only, on some other pages, or on most host pages.
UNIQUE, REPEATED, TEMPLATE = range(3)


def select_main_blocks(page: Outline, repetition_levels: Sequence[int]) -> list[Block]:
    """Return the article's blocks in page order, given one repetition level per block."""
    levels = dict(zip(page.blocks, repetition_levels, strict=True))
    roles = _resolve_roles(page)
    blocks = [
        block
        for block in page.blocks
        if roles[block.element] == CONTENT
        or (roles[block.element] == HEADER and block.element.tag in HEADING_TAGS)
    ]
    unique_blocks = {
        block
        for block in blocks
        if levels[block] == UNIQUE and not block.is_mostly_links
    }
    article = _find_semantic_container(page, blocks, unique_blocks)
    if unique_blocks and not article:
        blocks = [block for block in blocks if levels[block] != TEMPLATE]
    if root := article or _find_titled_container(blocks, unique_blocks):
        in_root = _find_outermost_matches(page, lambda element: element is root)
        blocks = [block for block in blocks if in_root[block.element]]

    flows = {block.element.flow for block in unique_blocks}
    flows |= {
        article,
        _find_densest_container(blocks, unique_blocks, lambda element: element.flow),
    }

    def is_main_content(block: Block) -> bool:
        if block.element.tag == "h1" or (article and block.element.tag in ("td", "th")):
            return True
        return block.element.flow in flows and bool(
            article or not block.is_mostly_links
        )

    return list(filter(is_main_content, blocks))


def _find_densest_container(
    blocks: Sequence[Block],
    unique_blocks: set[Block],
    get_container: Callable[[Element], Element | None],
) -> Element | None:
    """Return the container with the most unique text, breaking ties by prose length."""
    unique_chars, prose_chars = Counter(), Counter()
    for block in blocks:
        if element := get_container(block.element):
            unique_chars[element] += len(block.text) * (block in unique_blocks)
            prose_chars[element] += len(block.text) * (not block.is_mostly_links)
    return max(
        prose_chars,
        key=lambda element: (unique_chars[element], prose_chars[element]),
        default=None,
    )


def _find_semantic_container(
    page: Outline, blocks: Sequence[Block], unique_blocks: set[Block]
) -> Element | None:
    """Return the page's primary `article` element, falling back to `main`."""
    for tag in ("article", "main"):
        containers = _find_outermost_matches(page, lambda element: element.tag == tag)
        titled = {
            containers[block.element] for block in blocks if block.element.tag == "h1"
        } - {None}
        candidates = [
            block for block in blocks if containers[block.element] in titled
        ] or blocks
        if article := _find_densest_container(
            candidates, unique_blocks, containers.get
        ):
            return article
    return None


def _find_titled_container(
    blocks: Sequence[Block], unique_blocks: set[Block]
) -> Element | None:
    """Return the lowest common ancestor of the densest text container and its preceding title."""
    body_blocks = [block for block in blocks if block.element.tag != "h1"]
    densest = _find_densest_container(
        body_blocks, unique_blocks, lambda element: element.flow
    )
    title = None
    for block in blocks:
        if block.element.tag == "h1":
            title = block.element
        elif block.element.flow is densest:
            break
    title_ancestors = set(_iter_self_and_ancestors(title))
    return next(
        (
            element
            for element in _iter_self_and_ancestors(densest)
            if element in title_ancestors
        ),
        None,
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_outermost_matches(
    page: Outline, predicate: Callable[[Element], bool]
) -> dict[Element, Element | None]:
    """Map each element to its outermost ancestor-or-self that satisfies `predicate`."""
    matches = {None: None}
    for element in page.elements:
        matches[element] = matches[element.parent] or (
            element if predicate(element) else None
        )
    return matches


def _resolve_roles(page: Outline) -> dict[Element, int]:
    """Resolve each element's role, inheriting from ancestors. Nested articles count as comments."""
    char_counts = Counter()
    title_ancestors = set()
    wrappers = set()
    for block in page.blocks:
        char_counts[block.element] += len(block.text)
    total_chars = char_counts.total()
    # Ignore boilerplate hints such as `has-sidebar` or `<form>` on elements that wrap the article.
    for element in reversed(page.elements):
        if element.tag == "h1" or element in title_ancestors:
            title_ancestors.add(element.parent)
        has_most_text = (
            element.role != HEADER and 2 * char_counts[element] > total_chars
        )
        is_article = element in title_ancestors and (
            element.tag == "article" or has_most_text
        )
        if is_article or element.tag == "main" or element in wrappers:
            wrappers |= {element, element.parent}
        char_counts[element.parent] += char_counts[element]

    roles = {None: CONTENT}
    articles = _find_outermost_matches(page, lambda element: element.tag == "article")
    for element in page.elements:
        is_nested_article = (
            element.tag == "article" and articles[element] is not element
        )
        own_role = FURNITURE if is_nested_article else element.role
        roles[element] = max(
            roles[element.parent], CONTENT if element in wrappers else own_role
        )
    return roles

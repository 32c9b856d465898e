"""Extract a page's article blocks using its markup and per-host block frequencies."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, groupby

from tillstar.llm.html_blocks import HEADINGS, Block, Element, Page

_REPEATED_WEIGHT = 0.05
# A run of many small containers is more likely to be a comment section than an article.
_SIBLING_WEIGHT = 0.25
_MIN_ARTICLE_RATIO = 0.15
# With fewer pages, a shared paragraph may be a coincidence and should not override an <article>.
_MIN_PAGES_TO_OVERRIDE_MARKUP = 8
_SITEWIDE_RATIO = 0.9
_SITEWIDE_MIN_PAGES = 3


def sitewide_threshold(page_count: int) -> float:
    """Return how many of ``page_count`` pages must contain a block for it to count as sitewide."""
    return max(_SITEWIDE_MIN_PAGES, _SITEWIDE_RATIO * page_count)


def extract_article_blocks(
    page: Page,
    repeat_counts: Sequence[int],
    is_sitewide: Sequence[bool],
    host_pages: int,
    pages_by_path: Mapping[int, int] | None = None,
) -> list[Block]:
    """Return the page's article blocks with boilerplate removed.

    For each block, ``repeat_counts`` holds the number of pages sharing it (0 if not repeated) and
    ``is_sitewide`` whether it appears across the host. ``pages_by_path`` maps a container path to
    the number of pages with text in that container, which estimates how many use a template.

    Blocks marked up as boilerplate are dropped first. The article is then the region with the most
    unique text, with the weight of a duplicated article divided among its copies. Repeated blocks
    within it are dropped unless their markup matches the body text; those are dropped only if they
    appear on nearly every page of the host or template and other content remains.
    """
    blocks = page.blocks
    candidates = _non_boilerplate_indices(page)
    if not candidates:
        return []
    is_repeated_or_link = [
        count > 0 or block.is_link for count, block in zip(repeat_counts, blocks)
    ]
    titles = [
        i for i in candidates if blocks[i].element.tag == "h1" and not is_sitewide[i]
    ]
    headline = min(
        titles,
        key=lambda i: (is_repeated_or_link[i], repeat_counts[i], i),
        default=None,
    )
    article_copies = 0 if headline is None else repeat_counts[headline]

    def get_weight(i: int) -> float:
        if 0 < repeat_counts[i] <= article_copies and not blocks[i].is_link:
            return max(_REPEATED_WEIGHT, 1 / repeat_counts[i])
        return _REPEATED_WEIGHT if is_repeated_or_link[i] else 1

    weights = {i: len(blocks[i].text) * get_weight(i) for i in candidates}
    container = _find_article_container(page, weights, titles, headline)
    has_article_markup = container.kind == "article"
    in_scope = [i for i in weights if container.first <= i < container.beyond]
    reference = _find_reference_paragraph(page, {i: weights[i] for i in in_scope})
    if not has_article_markup:
        article_range = _find_article_range(page, reference, headline)
        in_scope = [i for i in in_scope if i in article_range]

    selected = [
        i
        for i in in_scope
        if not is_repeated_or_link[i]
        or _is_body_text(blocks[i], reference, has_article_markup)
    ]
    if not has_article_markup or host_pages >= _MIN_PAGES_TO_OVERRIDE_MARKUP:
        selected = [i for i in selected if not is_sitewide[i]] or selected
    template_pages = (pages_by_path or {}).get(reference.holder.path) or host_pages
    if not has_article_markup or template_pages >= _MIN_PAGES_TO_OVERRIDE_MARKUP:
        boilerplate_threshold = max(
            sitewide_threshold(template_pages), article_copies + 1
        )
        selected = [
            i for i in selected if repeat_counts[i] < boilerplate_threshold
        ] or selected
    return [blocks[i] for i in selected]


def _non_boilerplate_indices(page: Page) -> list[int]:
    """Return the indices of blocks that are not marked up as boilerplate.

    A boilerplate-like name alone does not exclude an element that wraps the main content, or most
    of the page including its headline. Nested articles are treated as comments, and only the
    headings of an article's header are kept.
    """
    main_starts = [
        e.first for e in page.elements if e.kind == "main" and e.first < e.beyond
    ][:1]
    titles = [i for i, block in enumerate(page.blocks) if block.element.tag == "h1"][
        -1:
    ]
    offsets = list(accumulate((len(block.text) for block in page.blocks), initial=0))

    def wraps_content(element: Element) -> bool:
        has_most_text = (
            2 * (offsets[element.beyond] - offsets[element.first]) > offsets[-1]
        )
        return any(
            element.first <= i < element.beyond
            for i in main_starts + titles * has_most_text
        )

    regions = {None: ""}
    for element in page.elements:
        parent_region = regions[element.parent and element.parent.block]
        kind = element.kind
        if kind == "suspect" or element.tag == kind == parent_region == "article":
            kind = "" if wraps_content(element) else "furniture"
        elif kind == "header":
            kind = "title" if parent_region else "furniture"
        regions[element] = (
            parent_region if parent_region == "furniture" else kind or parent_region
        )

    def is_content(element: Element) -> bool:
        region = regions[element]
        return element.tag in HEADINGS if region == "title" else region != "furniture"

    return [i for i, block in enumerate(page.blocks) if is_content(block.element)]


def _find_article_container(
    page: Page, weights: dict[int, float], titles: list[int], headline: int | None
) -> Element:
    """Return the marked-up article, or else the headline's closest container with enough text."""
    prefix_sums = list(
        accumulate((weights.get(i, 0) for i in range(len(page.blocks))), initial=0)
    )

    def get_weight_ratio(element: Element) -> float:
        return (prefix_sums[element.beyond] - prefix_sums[element.first]) / prefix_sums[
            -1
        ]

    def has_title(element: Element) -> bool:
        return bisect_left(titles, element.first) < bisect_left(titles, element.beyond)

    articles = [element for element in page.elements if element.kind == "article"]
    best = max(
        articles, key=lambda e: (has_title(e), get_weight_ratio(e)), default=None
    )
    if best and (has_title(best) or get_weight_ratio(best) >= _MIN_ARTICLE_RATIO):
        return best
    main = next(
        (e for e in page.elements if e.kind == "main" and get_weight_ratio(e)),
        page.elements[0],
    )
    if headline is None or not main.first <= headline < main.beyond:
        return main
    element = page.blocks[headline].element
    min_ratio = weights[headline] / prefix_sums[-1] + _MIN_ARTICLE_RATIO
    while (
        element is not main and element.parent and get_weight_ratio(element) < min_ratio
    ):
        element = element.parent.block
    return element


def _find_reference_paragraph(page: Page, weights: dict[int, float]) -> Element:
    """Return the element of the highest-weight block in the best run sharing a container path."""

    def score_run(run: list[int]) -> float:
        container_weights: Counter[Element] = Counter()
        for i in run:
            container_weights[page.blocks[i].element.holder] += weights[i]
        max_weight = max(container_weights.values())
        return max_weight + _SIBLING_WEIGHT * (container_weights.total() - max_weight)

    body = [i for i in weights if page.blocks[i].element.tag != "h1"] or list(weights)
    runs = (
        list(run)
        for _, run in groupby(body, lambda i: page.blocks[i].element.holder.path)
    )
    return page.blocks[max(max(runs, key=score_run), key=weights.get)].element


def _find_article_range(page: Page, reference: Element, headline: int | None) -> range:
    """Return the block range from the heading through the last container like the reference's."""
    containers = [
        element for element in page.elements if element.path == reference.holder.path
    ]
    start = containers[0].first
    if headline is not None:
        start = min(start, headline)
    elif start and page.blocks[start - 1].element.tag in HEADINGS:
        start -= 1
    return range(start, containers[-1].beyond)


def _is_body_text(block: Block, reference: Element, has_article_markup: bool) -> bool:
    """Return whether a block's markup matches the article's body text."""
    element = block.element
    if block.is_link and not (
        has_article_markup or element.tag in HEADINGS or element.tag == "p"
    ):
        return False
    is_prose = element.holder.path == reference.holder.path or element.tag in (
        "td",
        "th",
    )
    return (
        element.tag == "h1"
        or element.path == reference.path
        or is_prose
        and not element.has_class
    )

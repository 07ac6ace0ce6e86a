"""Classify a page's lines as article content or boilerplate using only its markup."""

from bisect import bisect_right
from collections.abc import Iterable
from itertools import accumulate

from linkloom.llm.markup import BOILERPLATE_CAPTION, PROSE_TAGS, Element, Page

# Line roles: outside the article, not determined by the markup, or a paragraph of a declared article.
OUTSIDE, UNDECIDED, PARAGRAPH = range(3)


def classify_lines(page: Page) -> list[int]:
    """Assign each line a role, marking article paragraphs and ruling out boilerplate and text outside the article."""
    is_boilerplate = _element_line_mask(page, _find_boilerplate(page))
    weights = [
        0 if boilerplate or line.is_link else len(line.text)
        for line, boilerplate in zip(page.lines, is_boilerplate)
    ]
    region = _find_article_region(page, weights)
    start, end = (region.first, region.end) if region else (0, len(page.lines))
    is_declared = bool(region and region.is_article)
    # Treat nested <article> elements as comments on the enclosing article.
    nested_articles = [
        e
        for e in page.elements
        if e.tag == "article" and start <= e.first and e.end - e.first < end - start
    ]
    is_comment = _element_line_mask(
        page, nested_articles if region and region.tag == "article" else []
    )

    roles = []
    for index, line in enumerate(page.lines):
        is_leading_headline = (
            index == start - 1
            and line.element.block == "h1"
            and page.lines[start].element.block != "h1"
        )
        if (
            not (start <= index < end or is_leading_headline)
            or is_boilerplate[index]
            or is_comment[index]
        ):
            roles.append(OUTSIDE)
        elif (
            line.is_link
            and line.element.block != "h1"
            and not (is_declared and line.element.block in PROSE_TAGS - {"li"})
        ):
            roles.append(OUTSIDE)
        else:
            roles.append(
                PARAGRAPH
                if is_declared and line.element.block in PROSE_TAGS and not line.is_link
                else UNDECIDED
            )
    return roles


def _find_boilerplate(page: Page) -> list[Element]:
    """Find elements named or captioned as boilerplate, excluding article headers and wrappers like "has-sidebar"."""
    articles = [
        element
        for element in page.elements
        if element.is_article or element.tag == "main"
    ]
    in_article = _element_line_mask(page, articles)
    n_headlines = _cumulative_block_counts(page, "h1")
    n_paragraphs = _cumulative_block_counts(page, "p")
    main_starts = {element.first for element in articles if element.tag == "main"}
    n_mains = [0, *accumulate(index in main_starts for index in range(len(page.lines)))]

    def contains_article(element: Element) -> bool:
        headlines, paragraphs, mains = (
            n[element.end] - n[element.first]
            for n in (n_headlines, n_paragraphs, n_mains)
        )
        if element.tag in ("html", "body") or mains:
            return True
        if headlines:
            return in_article[element.first] or 2 * paragraphs > n_paragraphs[-1]
        return not n_headlines[-1] and paragraphs == n_paragraphs[-1] > 1

    def has_boilerplate_caption(element: Element) -> bool:
        is_candidate = (
            element.end > element.first
            and n_headlines[element.end] == n_headlines[element.first]
        )
        return (
            is_candidate
            and n_headlines[-1] > 0
            and bool(BOILERPLATE_CAPTION.fullmatch(page.lines[element.first].text))
        )

    return [
        e
        for e in page.elements
        if (e.is_chrome or has_boilerplate_caption(e)) and not contains_article(e)
    ]


def _find_article_region(page: Page, weights: list[int]) -> Element | None:
    """Find the declared article with the most text, falling back to the headline's nearest ancestor with enough body text."""
    cumulative_weights = [0, *accumulate(weights)]
    n_paragraphs = _cumulative_block_counts(page, "p")
    headline_indices = [
        index
        for index, line in enumerate(page.lines)
        if line.element.block == "h1" and weights[index]
    ]

    def get_weight(element: Element) -> int:
        return cumulative_weights[element.end] - cumulative_weights[element.first]

    def has_headline(element: Element) -> bool:
        return bisect_right(headline_indices, element.end - 1) > bisect_right(
            headline_indices, element.first - 1
        )

    # If the headline is elsewhere on the page, a declared article may be a teaser or comment, so require more text.
    min_weight = cumulative_weights[-1] / (2 if headline_indices else 5)
    declared_articles = [
        e
        for e in page.elements
        if e.is_article and (has_headline(e) or get_weight(e) > min_weight)
    ]
    if declared_articles:
        return max(
            declared_articles,
            key=lambda element: (has_headline(element), get_weight(element)),
        )
    main_elements = (element for element in page.elements if element.tag == "main")
    region = (
        page.lines[headline_indices[0]].element
        if headline_indices
        else next(main_elements, None)
    )
    headline_weight = weights[headline_indices[0]] if headline_indices else 0

    def has_body(element: Element) -> bool:
        """Check for enough body text. A lone paragraph needs a larger share, as it may be a summary next to the headline."""
        min_share = (
            1 / 6
            if n_paragraphs[element.end] - n_paragraphs[element.first] > 1
            else 1 / 2
        )
        return get_weight(element) - headline_weight > min_share * (
            cumulative_weights[-1] - headline_weight
        )

    while region and not has_body(region):
        region = region.parent
    return region if region and region.parent else None


def _cumulative_block_counts(page: Page, tag: str) -> list[int]:
    """Count the non-link ``tag`` blocks that precede each line."""
    return [
        0,
        *accumulate(
            line.element.block == tag and not line.is_link for line in page.lines
        ),
    ]


def _element_line_mask(page: Page, elements: Iterable[Element]) -> list[bool]:
    """Return a boolean mask of the lines contained in any of ``elements``."""
    depth_deltas = [0] * (len(page.lines) + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas)]

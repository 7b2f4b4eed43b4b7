"""Prune a page to its main text using its site's style tree.

A subtree is removed if its importance is well below that of the page's body text. Markup hints only
scale that importance, although they are the only signal for a single-page site. They never
penalize the subtree that contains the body text.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from itertools import takewhile
from typing import NamedTuple

from duecast.llm.html_tree import (
    HEADING_TAGS,
    LANDMARK_TAGS,
    PROSE_TAGS,
    Element,
    Page,
    hash_text_feature,
)

# Weight of content, as opposed to presentation, in a node's composite importance.
ATTENUATION = 0.9
# Lower bound on text importance, so that a site of duplicate pages still has a main subtree.
MIN_IMPORTANCE = 0.01
MAIN_CONTENT_RATIO = 1 / 3
MAX_LINK_DENSITY = 2 / 3
# Site-wide blocks exceeding this fraction of the text are treated as the article itself, on a site of near-duplicates.
MAX_BOILERPLATE_RATIO = 2 / 3
SENTENCE_TAGS = PROSE_TAGS - {"dl", "ol", "ul"} | {"td", "th"}
TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())


class StyleNode(NamedTuple):
    """A node's importance scores and, in ``stock``, the hashes of texts it contains on nearly all pages."""

    content: float = 1.0
    presentation: float = 1.0
    stock: Collection[int] = ()


DEFAULT_STYLE_NODE = StyleNode()


def extract_page_text(
    page: Page, style_tree: Mapping[int, StyleNode], min_importance: float
) -> str:
    """Return the text of the page's main subtree, excluding low-importance subtrees within it.

    A subtree is noise if nothing in it reaches ``min_importance`` times the importance of the body text.
    Plain prose in the main subtree is filtered per block instead, since articles can legitimately share
    sentences: only boilerplate blocks are removed, and headings and table cells are exempt.
    """
    nodes = {
        element: style_tree.get(element.node, DEFAULT_STYLE_NODE)
        for element in page.elements
    }
    chars = _sum_by_subtree(page, lambda element: element.chars)
    link_chars = _sum_by_subtree(page, lambda element: element.link_chars)
    raw_scores = {
        element: (element.chars - element.link_chars)
        * max(node.content, MIN_IMPORTANCE)
        for element, node in nodes.items()
    }
    scales = _compute_markup_scales(page, chars, raw_scores)
    max_importance = _max_importance_by_subtree(page, nodes)

    def score(element: Element) -> float:
        return raw_scores[element] * scales[element]

    threshold = min_importance * max(
        nodes[max(page.elements, key=score)].content, MIN_IMPORTANCE
    )
    link_lists = {
        element
        for element in page.elements
        if element.tag not in SENTENCE_TAGS
        and link_chars[element] > MAX_LINK_DENSITY * chars[element]
    }
    headline = _find_headline(
        page,
        {element for element, scale in scales.items() if scale < min_importance},
        max_importance,
    )
    body = {
        element
        for element, node in nodes.items()
        if score(element) and node.content * scales[element] >= threshold
    }
    body -= _with_descendants(page, link_lists.difference(_iter_ancestors(headline)))
    subtrees = _find_main_subtrees(page, headline, _sum_by_subtree(page, score), body)
    # Tables inside the article hold data. Tables that wrap it, or on pages with no article, may be layout tables.
    article = _with_descendants(
        page,
        takewhile(lambda subtree: subtree.tag not in ("html", *TABLE_TAGS), subtrees),
    )
    content_elements = {*subtrees, headline} - {None}
    for element in page.elements:
        is_prose = element.tag in PROSE_TAGS or (
            element.tag in TABLE_TAGS and element in article
        )
        is_noise = max_importance[element] * scales[element] < threshold and not (
            element.is_plain and is_prose
        )
        if element.parent in content_elements and not (
            is_noise or element in link_lists
        ):
            content_elements.add(element)
    return "\n".join(
        _remove_boilerplate_blocks(
            [block for block in page.blocks if block[0] in content_elements], nodes
        )
    )


def _remove_boilerplate_blocks(
    blocks: list[tuple[Element, str]], nodes: Mapping[Element, StyleNode]
) -> list[str]:
    def is_boilerplate(element: Element, text: str) -> bool:
        is_candidate = (
            nodes[element].stock
            and element.tag not in HEADING_TAGS
            and element.tag not in TABLE_TAGS
        )
        return (
            bool(is_candidate)
            and hash_text_feature(text.encode()) in nodes[element].stock
        )

    texts = [text for _, text in blocks]
    filtered = [text for element, text in blocks if not is_boilerplate(element, text)]
    return (
        filtered
        if sum(map(len, filtered)) >= (1 - MAX_BOILERPLATE_RATIO) * sum(map(len, texts))
        else texts
    )


def _sum_by_subtree(page: Page, value_fn: Callable[[Element], float]) -> Counter:
    """Sum ``value_fn`` over each element's subtree."""
    totals = Counter({element: value_fn(element) for element in page.elements})
    for element in page.elements[:0:-1]:
        totals[element.parent] += totals[element]
    return totals


def _max_importance_by_subtree(
    page: Page, nodes: Mapping[Element, StyleNode]
) -> Counter:
    """Return the maximum composite importance in each element's subtree."""
    chars = Counter()
    weighted_sums = Counter()
    max_importance = Counter()
    for element in reversed(page.elements):
        importance = max(nodes[element].content, MIN_IMPORTANCE)
        presentation = nodes[element].presentation
        size = chars[element] + element.chars
        if chars[element]:
            weighted_mean = (weighted_sums[element] + importance * element.chars) / size
            importance = ATTENUATION * weighted_mean + (1 - ATTENUATION) * presentation
        if size:
            max_importance[element] = max(max_importance[element], importance)
            max_importance[element.parent] = max(
                max_importance[element.parent], max_importance[element]
            )
            chars[element.parent] += size
            weighted_sums[element.parent] += importance * size
    return max_importance


def _compute_markup_scales(
    page: Page, chars: Counter, raw_scores: Mapping[Element, float]
) -> dict[Element, float]:
    """Return the minimum ``scale`` on the path to each element, ignoring wrappers of the article and body text.

    The body text is located in the element whose own text and paragraphs score highest after scaling.
    """
    headline_counts = _sum_by_subtree(page, lambda element: element.tag == "h1")
    article_counts = _sum_by_subtree(
        page, lambda element: element.tag in ("article", "main")
    )

    def wraps_article(element: Element) -> bool:
        has_main_content = (
            article_counts[element] or 2 * chars[element] > chars[page.elements[0]]
        )
        return (
            bool(headline_counts[element] and has_main_content)
            and element.tag not in LANDMARK_TAGS
        )

    def propagate_scales(exempt: set[Element]) -> dict[Element, float]:
        scales = {}
        for element in page.elements:
            scales[element] = min(
                scales.get(element.parent, 1.0),
                1.0 if element in exempt else element.scale,
            )
        return scales

    wrappers = set(filter(wraps_article, page.elements))
    container_scores = Counter()
    for element, scale in propagate_scales(wrappers).items():
        if element.tag not in HEADING_TAGS:
            container_scores[
                element.parent if element.tag in PROSE_TAGS else element
            ] += (raw_scores[element] * scale)
    return propagate_scales(
        wrappers.union(_iter_ancestors(max(container_scores, key=container_scores.get)))
    )


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _with_descendants(page: Page, roots: Iterable[Element]) -> set[Element]:
    result = set(roots)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


def _find_headline(
    page: Page, boilerplate: set[Element], max_importance: Counter
) -> Element | None:
    """Return the most important ``h1``, preferring one inside an article, even if nested in a header.

    Ties are broken by longest text, then by document order.
    """
    in_article = set()
    for element in page.elements:
        if element.parent in in_article or (
            element.tag == "article" and element not in boilerplate
        ):
            in_article.add(element)
    threshold = max_importance[page.elements[0]] / 2
    candidates = [
        element
        for element in page.elements
        if element.tag == "h1" and element.chars
        if element in in_article
        or (element not in boilerplate and max_importance[element] >= threshold)
    ]
    return max(
        candidates,
        key=lambda element: (
            element in in_article,
            max_importance[element],
            element.chars,
        ),
        default=None,
    )


def _find_main_subtrees(
    page: Page, headline: Element | None, scores: Counter, body: set[Element]
) -> list[Element]:
    """Return the roots of the nested subtrees that contain the main text, innermost first.

    Use the headline's ``article`` if it contains more than headings. Otherwise, start from the headline's
    nearest ancestor with at least ``MAIN_CONTENT_RATIO`` of the non-headline score, and expand to the
    enclosing ``main`` or, failing that, until all ``body`` elements are covered.
    """
    root = page.elements[0]
    if not headline:
        candidates = [
            element for element in page.elements if element.tag in ("article", "main")
        ]
        return [
            element for element in candidates if 2 * scores[element] > scores[root]
        ][-1:] or [root]
    ancestors = list(_iter_ancestors(headline.parent))
    tags = [element.tag for element in ancestors]
    text_counts = _sum_by_subtree(
        page,
        lambda element: element.chars
        and scores[element]
        and element.tag not in HEADING_TAGS,
    )
    if "article" in tags and text_counts[article := ancestors[tags.index("article")]]:
        return [article]
    min_score = scores[headline] + MAIN_CONTENT_RATIO * (
        scores[root] - scores[headline]
    )
    inner = next(
        (i for i, element in enumerate(ancestors) if scores[element] >= min_score),
        len(ancestors) - 1,
    )
    if "main" in tags[inner:]:
        return ancestors[inner : tags.index("main", inner) + 1]
    body_counts = _sum_by_subtree(page, lambda element: element in body)
    outer = next(
        i
        for i in range(inner, len(ancestors))
        if body_counts[ancestors[i]] == body_counts[root]
    )
    return ancestors[inner : outer + 1]

"""Main content extraction from web pages using tag-path ratios (Wu et al., 2013).

Article blocks tend to share a tag path from the root and contain long, punctuated text. Menus,
notices and comments have other paths and short or fragmented text. Each path is scored by text
length and punctuation, scores are smoothed over the tree, and paths below a threshold are dropped.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.arrays import limit_arrow_batch_size
from linemill.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from linemill.llm.html_marks import (
    find_boilerplate,
    has_article_marker,
    is_named_furniture,
)

# Sentence punctuation in Latin, Arabic, Indic and East Asian scripts.
_PUNCTUATION_PATTERN = re.compile("[.,;:!?،؛؟।。、，；：！？]")
_SENTENCE_TERMINATORS = tuple(".!?؟।。！？")
# Layout containers. All other elements structure the text within a container.
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form main nav section".split()
)
# Elements that count as body text even when wrapped in their own container.
_EMBEDDED_CONTENT_TAGS = frozenset(
    "blockquote caption h2 h3 h4 h5 h6 pre td th".split()
)

_MIN_NON_LINK_RATIO = 0.3
_NESTED_CONTAINER_WEIGHT = 0.35
_ARTICLE_BOOST = 4.0
_SCATTERED_WEIGHT = 0.1
_MAX_LABEL_CHARS = 80
_MIN_ARTICLE_CHARS = 80


@dataclass(eq=False)
class _TagPath:
    """The blocks that share a tag path, with their innermost common container (``box``).

    ``is_listing`` is true if the blocks belong to labelled entries, such as comments or teasers.
    """

    blocks: list[Block]
    box: Element
    score: float
    is_listing: bool


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from the full-page ``html``.

    A path is kept if its smoothed score is at least ``threshold`` times the page's best score.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. HTML that is null, empty or has no article yields an empty
    string. Rows are processed independently, with no deduplication or shuffle.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py() or "", threshold) for page in html),
            pa.string(),
        )

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn("text", extract("html"))


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single HTML page."""
    elements, all_blocks = parse_blocks(html, is_named_furniture)
    boilerplate = find_boilerplate(elements, all_blocks)
    blocks = [block for block in all_blocks if block.element not in boilerplate]
    container_of = _map_containers(elements)
    paths = [
        _TagPath(
            group,
            container_of[_common_ancestor(group[0].element, group[-1].element)],
            _content_score(group, container_of),
            _is_listing(group, all_blocks),
        )
        for group in _group_by_path(elements, blocks)
    ]
    if not any(path.score for path in paths):
        return ""

    headline, article = _PageOutline(paths, elements, container_of).story()
    for path in paths:
        path.score *= _position_weight(path, headline, article)
    content = {headline} | _select_content_elements(
        paths, threshold, headline, article, container_of
    )
    return "\n".join(block.text for block in blocks if block.element in content)


def _select_content_elements(
    paths: list[_TagPath],
    threshold: float,
    headline: Element | None,
    article: Element,
    container_of: dict[Element, Element],
) -> set[Element]:
    """Return the elements of all paths whose smoothed score meets the threshold.

    Smoothing runs twice: first around the best path, then around the containers selected by the
    first pass, so that a multi-section article keeps the headings and lists of every section.
    """
    best = max(paths, key=lambda path: path.score)
    scope = _smoothing_scope(best, headline, article, container_of)

    def smoothed_score(path: _TagPath, containers: set[Element]) -> float:
        if headline and _is_lead_paragraph(path, best, headline, article):
            return best.score
        in_scope = _contains(scope, path.blocks[0].element)
        return path.score + best.score * (
            in_scope and _proximity_weight(path, best, containers, container_of)
        )

    def expand_content(content: set[Element]) -> set[Element]:
        containers = {container_of[element] for element in content}
        selected = (
            p
            for p in paths
            if p.score and smoothed_score(p, containers) >= threshold * best.score
        )
        return {block.element for path in selected for block in path.blocks}

    return expand_content(expand_content({block.element for block in best.blocks}))


def _map_containers(elements: list[Element]) -> dict[Element, Element]:
    """Map each element to its innermost container. A multi-block table cell counts as one."""
    container_of = {}
    for element in elements:
        is_container = element.tag in _CONTAINER_TAGS or (
            element.tag == "td" and element.end > element.first + 1
        )
        container_of[element] = (
            element if is_container else container_of[element.parent]
        )
    return container_of


def _group_by_path(elements: list[Element], blocks: list[Block]) -> list[list[Block]]:
    """Group blocks by root-to-leaf tag path.

    Containers are also keyed by class or id, by having an ``h1`` child, and by being a menu.
    """
    h1_parents = {element.parent for element in elements if element.tag == "h1"}
    sole_blocks = (
        block for block in blocks if block.element.end == block.element.first + 1
    )
    menus = {
        block.element
        for block in sole_blocks
        if block.element.tag in _CONTAINER_TAGS and _is_link_heavy([block])
    }
    id_by_key: dict[tuple, int] = {}
    path_id_of = {None: -1}
    for element in elements:
        class_name = (
            _normalized_class(element)
            if element.tag in _CONTAINER_TAGS or element.tag == "td"
            else ""
        )
        key = (
            path_id_of[element.parent],
            element.tag,
            class_name,
            element in h1_parents,
            element in menus,
        )
        path_id_of[element] = id_by_key.setdefault(key, len(id_by_key))
    groups = defaultdict(list)
    for block in blocks:
        groups[path_id_of[block.element]].append(block)
    return list(groups.values())


def _normalized_class(element: Element) -> str:
    """Return the element's class, falling back to its id, with numeric suffixes removed."""
    if class_name := element.attributes.get("class"):
        return re.sub(r"[-_][0-9]+\b", "", class_name)
    return element.attributes.get("id", "").rstrip("0123456789")


def _contains(outer: Element, inner: Element) -> bool:
    return outer.first <= inner.first and inner.end <= outer.end


def _common_ancestor(element: Element, other: Element) -> Element:
    """Return the innermost element that contains the blocks of both elements."""
    while not _contains(element, other):
        element = element.parent
    return element


def _is_link_heavy(blocks: list[Block]) -> bool:
    non_link_chars = sum(block.own_chars for block in blocks)
    return non_link_chars < _MIN_NON_LINK_RATIO * sum(
        len(block.text) for block in blocks
    )


def _content_score(blocks: list[Block], container_of: dict[Element, Element]) -> float:
    """Score a path as a geometric mean of its text and punctuation counts.

    The mean combines total, per-block and per-container values: totals alone would favour a long
    comment thread, and ratios alone a single long notice. A link-heavy path scores zero.
    """
    if _is_link_heavy(blocks):
        return 0.0
    n_chars = sum(block.own_chars for block in blocks)
    n_punctuation = 1 + sum(
        len(_PUNCTUATION_PATTERN.findall(block.text)) for block in blocks
    )
    total = sqrt(n_chars * n_punctuation)
    per_block = total / len(blocks)
    per_container = total / len(
        {container_of[block.element.parent or block.element] for block in blocks}
    )
    return (total * per_block * per_container**2) ** 0.25


def _is_listing(blocks: list[Block], all_blocks: list[Block]) -> bool:
    """Check whether the blocks span multiple entries that each start with a name, date or link."""
    entries = {_enclosing_entry(block.element) for block in blocks}
    if len(entries) < 2 or blocks[0].element.tag in _EMBEDDED_CONTENT_TAGS:
        return False
    block_indices = {block.place for block in blocks}
    return all(_is_label(all_blocks[entry.first]) for entry in entries) and not all(
        entry.first in block_indices and entry.first + 1 in block_indices
        for entry in entries
    )


def _enclosing_entry(element: Element) -> Element:
    """Return the nearest ancestor-or-self with multiple blocks, falling back to the root."""
    while element.parent and element.end == element.first + 1:
        element = element.parent
    return element


def _is_label(block: Block) -> bool:
    is_short = len(block.text) <= _MAX_LABEL_CHARS and not block.text.endswith(
        _SENTENCE_TERMINATORS
    )
    return _is_link_heavy([block]) or (
        is_short and block.element.tag not in HEADING_TAGS
    )


class _PageOutline:
    """Locates a page's article from the positions of its prose, links and headings."""

    def __init__(
        self,
        paths: list[_TagPath],
        elements: list[Element],
        container_of: dict[Element, Element],
    ) -> None:
        self.root = elements[0]
        self.elements = elements
        self.box_of = container_of
        self.best_end = max(paths, key=lambda path: path.score).blocks[-1].element.end
        prose_chars = [0] * self.root.end
        link_chars = [0] * self.root.end
        headings = []
        for path in paths:
            for block in path.blocks:
                link_chars[block.place] = len(block.text) - block.own_chars
                if block.element.tag in ("h1", "h2"):
                    headings.append(block)
                elif path.score and not path.is_listing:
                    is_sentence = block.text.endswith(_SENTENCE_TERMINATORS)
                    prose_chars[block.place] = max(
                        block.own_chars, is_sentence * _MIN_ARTICLE_CHARS
                    )
        self.prose_before = list(accumulate(prose_chars, initial=0))
        self.links_before = list(accumulate(link_chars, initial=0))
        headings.sort(key=lambda block: block.place)
        self.headings = [
            block.element for block in headings if not self._names_site(block)
        ]

    def story(self) -> tuple[Element | None, Element]:
        """Return the headline, if any, and the article container.

        Prefer the innermost container around the ``h1`` that is an ``article`` or has more prose
        than a tagline. Fall back to a container with an article marker, then one that starts with
        an ``h2``, then the whole page.
        """
        h1s = [heading for heading in self.headings if heading.tag == "h1"]
        earlier_h1s = [heading for heading in h1s if heading.first < self.best_end]
        nested_h1s = (
            heading for heading in h1s if self._around(heading) is not self.root
        )
        if headline := earlier_h1s[-1] if earlier_h1s else next(nested_h1s, None):
            container = self._around(headline)
            return headline, (
                self._marked(headline.first) if container is self.root else container
            )

        marked_container = self._marked(0)
        leading_headings = [
            h for h in self.headings if h.first == self._around(h).first
        ]
        if marked_container is not self.root:
            return (
                next(
                    (h for h in leading_headings if h.first == marked_container.first),
                    None,
                ),
                marked_container,
            )
        fallback_h1 = next(
            (h for h in h1s if self.prose_before[h.end] < self.prose_before[-1]), None
        )
        headline = max(
            leading_headings,
            key=lambda h: self._prose(self._around(h)),
            default=fallback_h1,
        )
        return headline, self._around(headline) if headline else self.root

    def _prose(self, container: Element) -> int:
        return self.prose_before[container.end] - self.prose_before[container.first]

    def _holds_story(self, container: Element) -> bool:
        return (
            container is self.root
            or container.tag == "article"
            or self._prose(container) >= _MIN_ARTICLE_CHARS
        )

    def _around(self, heading: Element) -> Element:
        container = self.box_of[heading]
        while not self._holds_story(container):
            container = self.box_of[container.parent]
        return container

    def _names_site(self, heading: Block) -> bool:
        """Check whether a heading is a site title, i.e. its container is mostly navigation."""
        container = self.box_of[heading.element]
        link_chars = (
            self.links_before[container.end] - self.links_before[container.first]
        )
        is_link_heavy = len(heading.text) < _MIN_NON_LINK_RATIO * link_chars
        return is_link_heavy and not (
            self._holds_story(container) or has_article_marker(container)
        )

    def _marked(self, start: int) -> Element:
        """Return the best container with an article marker from block ``start`` on, or the root.

        Candidates rank higher with more prose, an earlier position and fewer similar siblings.
        """
        remaining = (element for element in self.elements if element.first >= start)
        candidates = [
            element
            for element in remaining
            if self._prose(element) and has_article_marker(element)
        ]
        sibling_counts = Counter(
            (element.parent, element.tag, _normalized_class(element))
            for element in candidates
        )
        weights = {
            element: self._prose(element)
            / sibling_counts[element.parent, element.tag, _normalized_class(element)]
            / rank
            for rank, element in enumerate(candidates, 1)
        }
        return self.box_of[max(candidates, key=weights.get, default=self.root)]


def _position_weight(
    path: _TagPath, headline: Element | None, article: Element
) -> float:
    """Weight a path by position, penalising paths outside the article unless they may continue it.

    An article without its own container starts at its ``h1``.
    """
    has_h1 = headline and headline.tag == "h1"
    start = headline.first if has_h1 and not article.parent else article.first
    if any(start <= block.place < article.end for block in path.blocks):
        return _SCATTERED_WEIGHT if path.is_listing else 1.0
    if path.is_listing or (headline and article.tag == "article"):
        return 0.0
    if has_h1 and path.blocks[-1].place < start:
        return _SCATTERED_WEIGHT**2
    indices = [article.end - 1, *(block.place for block in path.blocks)]
    has_adjacent_blocks = any(
        current == previous + 1 for previous, current in pairwise(indices)
    )
    return 1 / _ARTICLE_BOOST if has_adjacent_blocks else _SCATTERED_WEIGHT


def _is_lead_paragraph(
    path: _TagPath, best: _TagPath, headline: Element, article: Element
) -> bool:
    """Check whether a path contains only sentences between the headline and the best path."""
    scope = article if article.parent else headline.parent
    end = min(best.blocks[0].place, scope.end)
    return not path.is_listing and all(
        max(headline.end, scope.first) <= block.place < end
        and block.text.endswith(_SENTENCE_TERMINATORS)
        for block in path.blocks
    )


def _smoothing_scope(
    best: _TagPath,
    headline: Element | None,
    article: Element,
    container_of: dict[Element, Element],
) -> Element:
    """Return the container within which the best path boosts the scores of other paths."""
    if (
        article.parent
        and headline
        and headline.first == article.first
        and _contains(article, best.box)
    ):
        return article
    scope = best.box
    while scope.parent and container_of[scope.parent].tag in ("article", "section"):
        scope = container_of[scope.parent]
    return scope


def _proximity_weight(
    path: _TagPath,
    best: _TagPath,
    content_containers: set[Element],
    container_of: dict[Element, Element],
) -> float:
    """Return the fraction of the best score that smoothing adds to a path.

    The weight decays with each intervening container, which boosts the headings, lists and short
    lines among the article's paragraphs. ``content_containers`` holds the containers already known
    to belong to the article.
    """
    element = path.blocks[0].element
    container, weight = container_of[element], 1.0
    while (
        container not in content_containers
        and not _contains(container, best.box)
        and weight > 0.01
    ):
        if path.is_listing:
            return 0.0
        is_embed_wrapper = (
            element.tag in _EMBEDDED_CONTENT_TAGS
            and container.end - container.first <= len(path.blocks)
        )
        if container is element and best.blocks[0].element.tag not in _CONTAINER_TAGS:
            weight *= _NESTED_CONTAINER_WEIGHT
        if not (
            is_embed_wrapper
            or (container.tag == "section" and "class" not in container.attributes)
        ):
            weight *= _NESTED_CONTAINER_WEIGHT
        container = container_of[container.parent]
    return weight

"""Detect boilerplate and article markers from tags, attributes, input fields and leading text."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate

from linemill.llm.html_blocks import HEADING_TAGS, Block, Element

# Tags, roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Keywords distinctive enough to match as substrings, e.g. in "commentlist".
_BOILERPLATE_STEM_PATTERN = re.compile(
    "advert|breadcrumb|comment(?!ar)|cookie|footer|newsletter|sidebar"
)
# Boilerplate markers that can also appear on an element wrapping the whole page.
_LAYOUT_MARKERS = frozenset("form sidebar".split())
# Class/id keywords that mark an element as the article.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Names with these prefixes or suffixes describe a state, e.g. "has-sidebar" or "ad-free".
_LEADING_QUALIFIERS = frozenset("category has is no tag with without".split())
_TRAILING_QUALIFIERS = frozenset("closed disabled enabled free open".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Headings of comment and related-content sections, in English, German, French and Spanish.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments?|replies|leave a (?:comment|reply)|kommentare?"
    r"|commentaires?|comentarios?|related(?: articles| posts| stories)?|advertisement)[\W\d]*",
    re.IGNORECASE,
)
_COPYRIGHT_PATTERN = re.compile(
    r"©|\(c\) ?\d{4}|copyright (?:©|\(c\)|\d{4})", re.IGNORECASE
)
_MAX_NOTICE_BLOCKS = 3


def is_named_furniture(attributes: dict[str, str]) -> bool:
    """Check whether an inline element's class, id or role marks it as boilerplate."""
    return not _BOILERPLATE_WORDS.isdisjoint(_attribute_words("span", attributes))


def has_article_marker(element: Element) -> bool:
    """Check whether an element's tag, role, class or id marks it as an article."""
    if element.tag in ("article", "main") or element.attributes.get("role") == "main":
        return True
    return not _ARTICLE_WORDS.isdisjoint(
        _attribute_words(element.tag, element.attributes)
    )


def find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the elements marked as boilerplate, along with all their descendants.

    Markers are ignored on an article's header and on elements that wrap the whole page, as some
    forms do.
    """
    cum_chars = list(accumulate((block.own_chars for block in blocks), initial=0))
    cum_h1, cum_h2 = (
        list(accumulate((block.element.tag == tag for block in blocks), initial=0))
        for tag in ("h1", "h2")
    )
    boilerplate = set()
    article_elements = set()
    main_ancestors = set()
    for element in reversed(elements):
        if element.tag == "main" or element in main_ancestors:
            main_ancestors.update((element, element.parent))

    for element in elements:
        if element.parent in article_elements or has_article_marker(element):
            article_elements.add(element)
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif _is_notice(element, blocks, cum_chars, element in article_elements):
            boilerplate.add(element)
        elif element not in main_ancestors and (
            markers := _boilerplate_markers(element, blocks)
        ):
            n_chars, n_h1, n_h2 = (
                cum[element.end] - cum[element.first]
                for cum in (cum_chars, cum_h1, cum_h2)
            )
            wraps_article = n_h1 and (
                element.tag == "article" or 2 * n_chars > cum_chars[-1]
            )
            wraps_page = (
                markers <= _LAYOUT_MARKERS
                and n_chars > 0.9 * cum_chars[-1]
                and n_h1 == cum_h1[-1]
            )
            is_article_header = (
                markers == {"header"} and element in article_elements and n_h1 + n_h2
            )
            if not (
                wraps_article
                or is_article_header
                or (wraps_page and element.end > element.first + 1)
            ):
                boilerplate.add(element)
    return boilerplate


def _is_notice(
    element: Element, blocks: list[Block], cum_chars: list[int], in_article: bool
) -> bool:
    """Check whether an element is a small ``div`` with a text input or a page-ending copyright."""
    if (
        element.tag != "div"
        or not 0 < element.end - element.first <= _MAX_NOTICE_BLOCKS
    ):
        return False
    element_blocks = blocks[element.first : element.end]
    wraps_page = cum_chars[element.end] - cum_chars[element.first] > 0.9 * cum_chars[-1]
    if (
        wraps_page
        or has_article_marker(element)
        or any(b.element.tag == "h1" for b in element_blocks)
    ):
        return False
    is_page_footer = element.end == len(blocks) and not in_article
    return element.has_field or bool(
        is_page_footer and _COPYRIGHT_PATTERN.match(element_blocks[0].text)
    )


def _boilerplate_markers(element: Element, blocks: list[Block]) -> frozenset[str]:
    markers = _BOILERPLATE_WORDS & _attribute_words(element.tag, element.attributes)
    if element.tag in ("div", "section") and element.first < element.end:
        first_block = blocks[element.first]
        if first_block.element.tag in HEADING_TAGS - {
            "h1"
        } and _BOILERPLATE_HEADING_PATTERN.fullmatch(first_block.text):
            markers |= {"comments"}
    return markers | (_BOILERPLATE_TAGS & {element.tag})


def _attribute_words(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Tokenize an element's class, role and id. A heading's id is skipped as it repeats the text."""
    if not attributes:
        return frozenset()
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    return _tokenize_names(" ".join(attributes.get(key, "") for key in keys))


@lru_cache(maxsize=1024)
def _tokenize_names(names: str) -> frozenset[str]:
    tokens = set()
    for name in names.split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if (
            words
            and words[0] not in _LEADING_QUALIFIERS
            and words[-1] not in _TRAILING_QUALIFIERS
        ):
            tokens.update(words, _BOILERPLATE_STEM_PATTERN.findall(name.lower()))
    return frozenset(tokens)

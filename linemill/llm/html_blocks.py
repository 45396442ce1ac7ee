"""Fault-tolerant HTML parser that splits a page into text blocks linked to their DOM elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element categories, based on the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas object option select svg template video".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_TEXT_INPUT_TYPES = frozenset("email number password search tel text url".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning the text blocks with indices in ``[first, end)``.

    ``has_field`` is true if it contains a text input, directly or in a descendant without text.
    """

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    first: int
    end: int = 0
    has_field: bool = False


@dataclass(slots=True)
class Block:
    """A run of inline text. ``own_chars`` counts non-link characters; ``place`` is its index."""

    text: str
    own_chars: int
    element: Element
    place: int


def parse_blocks(
    html: str, is_aside: Callable[[dict[str, str]], bool]
) -> tuple[list[Element], list[Block]]:
    """Parse HTML into block-level elements (root first) and visible blocks, in document order.

    A block is dropped if all its text is in inline elements whose attributes match ``is_aside``.
    """
    parser, position = _BlockParser(is_aside), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, name, raw_attributes = markup.groups()
        tag = (name or "").lower()
        if not tag or tag in _IMPLIED_TAGS:
            continue
        if is_end_tag:
            parser.close(tag)
        elif tag not in _RAW_TEXT_TAGS:
            parser.open(tag, raw_attributes)
        elif not raw_attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.start() if end_tag else len(html)
    parser.add_text(html[position:])
    parser.close("body")
    return parser.elements, parser.blocks


class _OpenTag(NamedTuple):
    name: str
    hidden: bool
    aside: bool


class _BlockParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self, is_aside: Callable[[dict[str, str]], bool]) -> None:
        self.is_aside = is_aside
        self.current = Element("body", {}, None, 0)
        self.elements = [self.current]
        self.blocks: list[Block] = []
        self.open_tags = [_OpenTag("body", False, False)]
        self.n_open = Counter(["body"])
        self.pieces: list[str] = []
        self.link_chars = 0
        self.has_content = False

    @property
    def hidden(self) -> bool:
        return self.open_tags[-1].hidden

    def add_text(self, text: str) -> None:
        if text and not self.hidden:
            self.pieces.append(_unescape_html(text))
            self.has_content |= not (self.open_tags[-1].aside or text.isspace())
            if self.n_open["a"]:
                self.link_chars += len(" ".join(self.pieces[-1].split()))

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in ("br", "hr") and not self.hidden:
            self._end_block()
        if tag == "input" and not self.hidden:
            input_type = _parse_attributes(raw_attributes).get("type", "text")
            self.current.has_field |= input_type.lower() in _TEXT_INPUT_TYPES
        if tag in _VOID_TAGS or (
            tag in _NON_PROSE_TAGS and raw_attributes.endswith("/")
        ):
            return
        attributes = _parse_attributes(raw_attributes)
        if tag == "a":
            self.close("a")
            if "href" not in attributes:
                return
        if tag in _BLOCK_TAGS:
            while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.close(self.current.tag)
            self._end_block()
            self.current = Element(tag, attributes, self.current, len(self.blocks))
            self.elements.append(self.current)
        hidden = self.hidden or tag in _NON_PROSE_TAGS or _is_hidden(attributes)
        in_prose = not (tag in _BLOCK_TAGS or self.n_open["pre"] or self.n_open["code"])
        aside = in_prose and (self.open_tags[-1].aside or self.is_aside(attributes))
        self.open_tags.append(
            _OpenTag(tag, hidden, aside and self.current.tag not in HEADING_TAGS)
        )
        self.n_open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        if tag in HEADING_TAGS and self.current.tag in HEADING_TAGS:
            tag = self.current.tag
        while self.n_open[tag]:
            innermost = self.open_tags[-1].name
            if innermost in _BLOCK_TAGS or innermost == "body":
                if not (tag in _BLOCK_TAGS or tag in ("a", "body") or self.hidden):
                    return
                self._end_element()
            self.open_tags.pop()
            self.n_open[innermost] -= 1
            if innermost == tag:
                return

    def _end_element(self) -> None:
        self._end_block()
        closed, self.current = self.current, self.current.parent
        closed.end = len(self.blocks)
        if self.current and closed.first == closed.end:
            self.current.has_field |= closed.has_field

    def _end_block(self) -> None:
        if self.has_content and (text := " ".join("".join(self.pieces).split())):
            non_link_chars = max(len(text) - self.link_chars, 0)
            self.blocks.append(
                Block(text, non_link_chars, self.current, len(self.blocks))
            )
        self.pieces, self.link_chars, self.has_content = [], 0, False


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def _unescape_html(text: str) -> str:
    """Decode character references, truncating numeric ones that could be too long for ``int``."""
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)

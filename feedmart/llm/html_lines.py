"""Parse HTML into lines of text with per-line tag counts, using the standard library's HTML parser.

Most pages are served without line breaks, so a *line* here is text that a browser renders as one block. Malformed
markup is tolerated: unmatched end tags are ignored, missing ones are implied, and a truncated final tag is dropped.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML elements by category: headings, text blocks, other blocks, void elements and non-text elements.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary table tbody tfoot "
    "thead tr ul".split()
)
_BLOCK_TAGS = FLOW_TAGS | frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td th".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe label noframes noscript object script select style svg template textarea "
    "title video".split()
)

# The open elements that each start tag implicitly closes. Paragraphs and headings are handled separately.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that mark the boilerplate around a page's main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)

# In a class or id such as "has-sidebar", the text after the qualifier does not identify the element itself.
_QUALIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")
_MARKUP_START = re.compile(r"<[a-zA-Z!/?]")


@dataclass(eq=False, slots=True)
class Block:
    """A block element spanning the lines from ``start`` (inclusive) to ``stop`` (exclusive).

    Attributes:
        parent: The enclosing block, or None for the document root.
        tag: The tag name.
        role: The role declared by its attributes, such as ``main`` or ``article``. Defaults to the tag name.
        classes: The value of the class attribute.
        is_furniture: Whether the element is hidden or marked up as boilerplate, such as a menu or an ad.
    """

    parent: Block | None
    tag: str
    role: str
    classes: str
    is_furniture: bool
    start: int
    stop: int = 0


@dataclass(slots=True)
class Line:
    """Whitespace-normalized text, its innermost block, tag and link counts since the last line, and link text length."""

    text: str
    block: Block
    tags: int
    links: int
    link_chars: int


def parse_html_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's non-empty lines and its blocks in document order."""
    parser = _LineParser()
    # Python refuses to parse integers with thousands of digits. Truncate to eight, which is still outside Unicode.
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", html.removeprefix("\ufeff")
        )
    )
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Block(None, "", "", "", False, 0)]
        self._block = self.blocks[0]
        self._open: Counter[str] = Counter()
        self._link_in: Block | None = None
        self._muted_by: str | None = None
        self._muted: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._muted_by and tag != "body":
            self._muted[tag] += 1
            return
        self._muted_by = None
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag in ("br", "hr"):
            self._end_line()
        elif tag in _NON_TEXT_TAGS or (attributes and self._mutes(tag, attributes)):
            self._muted_by, self._muted = tag, Counter([tag])
        elif tag == "a" and "href" in attributes:
            self._link_in = self._block
            self._links += 1
        self._tags += 1

    def handle_endtag(self, tag: str) -> None:
        if self._muted_by:
            if self._muted[tag]:
                self._muted[tag] -= 1
                self._muted_by = self._muted_by if self._muted[self._muted_by] else None
                return
            if not self._open[tag]:
                return
            self._muted_by = None
        self._tags += 1
        if tag == "a":
            self._link_in = None
        elif tag in _BLOCK_TAGS or tag == "br":
            self._end_line()
            target_depth = self._open[tag] - 1
            while self._open[tag] > target_depth >= 0:
                self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._muted_by:
            self._parts.append(data)
            if self._link_in:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class would raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_line()
        while self._block:
            self._end_block()

    def _mutes(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether an inline element is boilerplate. In ``<pre>``, classes like "comment" only highlight syntax."""
        return (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not self._open["pre"]
            and _has_boilerplate_name(attributes)
        )

    def _start_block(self, tag: str, attributes: dict[str, str]) -> None:
        self._end_line()
        while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
            tag, HEADING_TAGS if tag in FLOW_TAGS else ()
        ):
            self._end_block()
        # A heading's id is usually a slug of its text, so exclude it from boilerplate detection.
        if tag in HEADING_TAGS:
            attributes.pop("id", None)
        is_boilerplate = tag in _BOILERPLATE_TAGS or bool(
            attributes and _has_boilerplate_name(attributes)
        )
        role = (
            "article"
            if attributes.get("itemprop") == "articleBody"
            else attributes.get("role") or tag
        )
        self._block = Block(
            self._block,
            tag,
            role,
            attributes.get("class", ""),
            is_boilerplate,
            len(self.lines),
        )
        self.blocks.append(self._block)
        self._open[tag] += 1

    def _end_block(self) -> None:
        if self._link_in is self._block:
            self._link_in = None
        self._open[self._block.tag] -= 1
        self._block.stop, self._block = len(self.lines), self._block.parent

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._block, self._tags, self._links, self._link_chars)
            )
            self._tags = self._links = self._link_chars = 0
        self._parts.clear()


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    if (
        "hidden" in attributes
        or attributes.get("role") in _BOILERPLATE_ROLES
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        return True
    names = _QUALIFIER.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, _NAME_WORD.findall(names)))

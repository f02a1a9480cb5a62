"""Parse a web page into lines, one per block, using the standard library's HTML parser.

All visible text is assigned to a line. Markup hints, such as a "sidebar" class, are only recorded
as weights.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article body center div form html main section td".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre "
    "summary table tbody tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCKS = CONTAINERS | TEXT_BLOCKS | BOILERPLATE_TAGS | {"header", "hr"}

# Keywords in class, id and role attributes that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog modal newsletter notice "
    "pagination popup promo recommended related replies share signup social sponsor sponsored "
    "subscribe".split()
)
# Boilerplate keywords that are also common on wrappers around the article.
LAYOUT_WORDS = frozenset(
    "footer form header masthead menu nav navbar navigation sidebar toolbar widget".split()
)
# Neutral words that only describe position or structure and don't change a name's meaning.
STRUCTURAL_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content global inner item "
    "js left links list main page panel post posts primary right section site slot stories text "
    "top user wrap wrapper".split()
)
FOREIGN_WEIGHT, LAYOUT_WEIGHT = 0.1, 0.3
# Weight for a keyword within a name that means something else, like "related-work" or "has-sidebar".
CONTENT_WEIGHT_THRESHOLD = 0.8

# A numeric character reference outside the Unicode range; thousands of digits crash the parser.
_OVERLONG_NUMERIC_ENTITY = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """An HTML element. Elements reference each other by ID (``number``); 0 is the document root.

    ``block``, ``box`` and ``article`` are the nearest enclosing block, container and declared
    article, including the element itself; an ``article`` element counts as a single container.
    ``hint`` is the heuristic weight from its attributes, and ``role`` the one from HTML semantics.
    """

    number: int = 0
    parent: int = 0
    tag: str = ""
    classes: str | None = None
    block: str = ""
    box: int = 0
    article: int = 0
    is_hidden: bool = False
    is_set_off: bool = False
    hint: float = 1.0
    role: float = 1.0

    @cached_property
    def style(self) -> tuple:
        """Grouping key shared by siblings with the same tag and classes."""
        return self.parent, self.tag, self.classes


class Line(NamedTuple):
    """A block's ``text`` and its counts of non-link characters (``prose``), links and tags."""

    text: str
    prose: int
    links: int
    tags: int
    element: Element

    @property
    def is_heading(self) -> bool:
        return self.element.block in HEADINGS


class Page(NamedTuple):
    lines: list[Line]
    elements: list[Element]


def parse_page(html: str) -> Page:
    parser = _LineParser()
    parser.feed(_OVERLONG_NUMERIC_ENTITY.sub("�", html))
    parser.close()
    return Page(parser.lines, parser.elements)


class _LineParser(HTMLParser):
    """Builds lines from parser events. A line's tag count is its inline tags plus 2 for the block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element()]
        self._stack = self.elements[:]
        self._open: Counter = Counter()
        self._parts: list[tuple[str, bool, Element]] = []
        self._tags = self._links = 0
        self._follows_break = self._has_paragraph = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS or (tag == "br" and self._follows_break):
            self._end_line()
            block = self._stack[-1].block
            if tag != "br" and (
                block == "p" or block == tag in ("dd", "dt", "li", "td", "th")
            ):
                self._close(block)
        else:
            self._tags += 1
            self._links += tag == "a"
        if tag == "br":
            self.handle_data(" ")
            self._follows_break = True
        elif tag not in VOID_TAGS:
            self.elements.append(self._child(tag, dict(attrs)))
            self._stack.append(self.elements[-1])
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        else:
            self._tags += 1
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._parts.append((data, self._open["a"] > 0, self._stack[-1]))
            self._follows_break &= data.isspace()

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment like browsers do; the base parser fails on unknown types."""
        return self.parse_bogus_comment(position)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def _child(self, tag: str, attrs: dict) -> Element:
        parent = self._stack[-1]
        element_id = len(self.elements)
        is_article = tag in ("article", "main") or attrs.get("role") == "main"
        # In HTML, nested articles after the outer article's text are comments or related items.
        is_reply = tag == "article" and self._open["article"] and self._has_paragraph
        hint = _compute_element_weight(tag, attrs)
        is_inline = tag not in BLOCKS and not self._open["pre"]
        return Element(
            element_id,
            parent.number,
            tag,
            attrs.get("class"),
            block=tag if tag in BLOCKS else parent.block,
            box=(
                element_id
                if tag in CONTAINERS and not self._open["article"]
                else parent.box
            ),
            article=element_id if is_article else parent.article,
            is_hidden=parent.is_hidden or tag in NON_TEXT_TAGS or _is_hidden(attrs),
            is_set_off=is_inline and (parent.is_set_off or hint == FOREIGN_WEIGHT),
            hint=hint,
            role=FOREIGN_WEIGHT if tag in BOILERPLATE_TAGS or is_reply else 1.0,
        )

    def _end_line(self) -> None:
        """Flush the current line. Inline boilerplate, such as an ad label, only adds to its tags."""
        parts, tag_count, link_count = self._parts, self._tags + 2, self._links
        self._parts, self._tags, self._links = [], 0, 0
        text_elements = [element for data, _, element in parts if data.strip()]
        if not text_elements:
            return
        line_element = min(
            text_elements, key=lambda element: (element.is_set_off, element.number)
        )
        parts = [
            part for part in parts if part[2].is_set_off <= line_element.is_set_off
        ]
        text = " ".join("".join(data for data, _, _ in parts).split())
        link_chars = sum(len(data.strip()) for data, is_link, _ in parts if is_link)
        self.lines.append(
            Line(
                text,
                max(len(text) - link_chars, 0),
                link_count,
                tag_count,
                line_element,
            )
        )
        self._has_paragraph |= line_element.block == "p" and self._open["article"] > 0


def _is_hidden(attrs: dict) -> bool:
    has_hidden_style = bool(_HIDDEN_STYLE.search(attrs.get("style") or ""))
    return has_hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"


def _compute_element_weight(tag: str, attrs: dict) -> float:
    weight = LAYOUT_WEIGHT if tag in ("form", "header") else 1.0
    if not attrs or tag in ("html", "body"):
        return weight
    # Ignore a heading's id, which usually just repeats its text.
    keys = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    for name in " ".join(attrs.get(key) or "" for key in keys).split():
        words = {word.lower() for word in _NAME_WORD.findall(name)} - STRUCTURAL_WORDS
        if keywords := words & (BOILERPLATE_WORDS | LAYOUT_WORDS):
            keyword_weight = (
                FOREIGN_WEIGHT if keywords & BOILERPLATE_WORDS else LAYOUT_WEIGHT
            )
            weight = min(
                weight,
                keyword_weight if keywords == words else CONTENT_WEIGHT_THRESHOLD,
            )
    return weight

"""Native Spark expressions that extract elements, links and text from HTML.

``to_fragment`` scans a page once and delimits every real tag with NUL characters, which cannot
occur in HTML text. Comments and scripts are reduced to an empty tag. A plain regex can then
distinguish tags from text that only looks like one. All other functions take these delimited
*fragments*: either a whole page or the content of an element returned by ``select``.
"""

import re
from dataclasses import dataclass, field
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from creatorloom.functions import text
from creatorloom.functions.expressions import ColumnOrName, apply_sql, let_sql

# Patterns escape the single quote as \x27 so that they can be embedded in SQL string literals.
_NAME_END = r"(?=[\s/>])"
_VALUE = r'(?:"[^"]*+"?|\x27[^\x27]*+\x27?|[^\s>]*+)'
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_CAPTURED_VALUE = r'(?:\s*+=\s*+["\x27]?+((?<=")[^"]*+|(?<=\x27)[^\x27]*+|[^\s>]*+))?'
_TO_TAG_END = r"[^\x00]*+\x00"

_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_SCRIPT = rf"(script|style){_NAME_END}(?:[^<]++|<(?!/\1{_NAME_END}))*+"
_TAG = rf"(/?[a-z](?:[^>=]++|=\s*+{_VALUE})*+>)"
_TRUNCATED_TAG = r"/?[a-z].*"
_DECLARATION = r"[!?/][^>]*+>?"
_MARKUP = f"(?is)<(?:{_SCRIPT}|{_TAG}|{_COMMENT}|{_TRUNCATED_TAG}|{_DECLARATION})"

# Void elements have no end tag and no content.
_VOID_ELEMENTS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"

# Named entities, plus numeric references 128 to 159, which HTML decodes as Windows-1252. A single
# string of ' name~character' records is far smaller per task than a map. Lookups scan from the end
# of the string, where the short, common names are.
_ENTITIES = html5 | {str(code): unescape(f"&#{code};") for code in range(128, 160)}
_ENTITY_RECORDS = "".join(
    f" {name}~{_ENTITIES[name]}" for name in sorted(_ENTITIES, key=len, reverse=True)
)
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if ";" not in name), key=len, reverse=True)
)
_CLOSED_ENTITY = r"#[0-9]+;?|#[xX]\p{XDigit}+;?|\p{Alnum}+;"
# In text, a legacy name (semicolon optional) matches as a prefix unless a longer entity matches.
_LEGACY_PREFIXED_NAMES = "|".join(
    name for name in html5 if re.fullmatch(rf"(?:{_LEGACY_ENTITY_NAMES})\w+;", name)
)
_TEXT_ENTITY = (
    f"&(?:{_LEGACY_PREFIXED_NAMES}|(?:{_LEGACY_ENTITY_NAMES});?|{_CLOSED_ENTITY})"
)
_ATTRIBUTE_ENTITY = rf"&(?:{_CLOSED_ENTITY}|\p{{Alnum}}++(?!=))"


@dataclass(frozen=True)
class Selector:
    """Selects elements by tag name and, optionally, a CSS class and exact attribute values."""

    tag: str
    css_class: str | None = None
    attributes: dict[str, str] = field(default_factory=dict)

    @property
    def pattern(self) -> str:
        """Regex for the tag name in the start tag of a matching element."""
        value_patterns = {
            name: _exact_value_pattern(value) for name, value in self.attributes.items()
        }
        if self.css_class:
            value_patterns["class"] = _class_token_pattern(self.css_class)
        lookaheads = (
            rf"(?={_through_attribute_pattern(name)}\s*+=\s*+(?:{regex}))"
            for name, regex in value_patterns.items()
        )
        return _tag_name_pattern(self.tag) + "".join(lookaheads)


ANCHOR = Selector("a")


def to_fragment(page: ColumnOrName) -> Column:
    """Convert raw HTML to a fragment with NUL-delimited tags."""
    return F.regexp_replace(
        F.replace(page, F.lit("\0"), F.lit("\ufffd")), _MARKUP, "\0<$2\0"
    )


def select(
    fragment: ColumnOrName, selector: Selector, limit: int | None = None
) -> Column:
    """Return the contents of the matching elements as an array of fragments in document order."""
    return apply_sql(
        f"fragment -> {_element_contents_sql('fragment', selector, limit)}", fragment
    )


def select_first(fragment: ColumnOrName, selector: Selector) -> Column:
    """Return the content of the first matching element, or null."""
    # A single regex finds the end of an element unless it has nested elements with the same tag.
    flat_content = rf"{_until_tag_pattern(selector.tag)}(?=\x00</)"
    first_match = F.regexp_extract(
        fragment, rf"(?s)\x00<({selector.pattern}(?:{flat_content}|.*))", 1
    )
    nested_sql = _element_contents_sql("chr(0) || '<' || found", selector, limit=1)
    return apply_sql(
        rf"""found -> CASE
            WHEN found RLIKE r'\x00<{_tag_name_pattern(selector.tag)}' THEN get({nested_sql}, 0)
            WHEN found != '' THEN chr(0) || found
        END""",
        first_match,
    )


def has_element(fragment: ColumnOrName, selector: Selector) -> Column:
    return F.rlike(fragment, F.lit(rf"\x00<{selector.pattern}"))


def links(fragment: ColumnOrName, selector: Selector = ANCHOR) -> Column:
    """Return the decoded ``href`` of each matching element that has one, in document order."""
    pattern = (
        rf"\x00<{selector.pattern}{_through_attribute_pattern('href')}{_CAPTURED_VALUE}"
    )
    raw_hrefs = F.regexp_extract_all(fragment, F.lit(pattern), 1)
    return _decode_entities(raw_hrefs, _ATTRIBUTE_ENTITY)


def first_link(fragment: ColumnOrName) -> Column:
    return F.get(links(fragment), 0)


def inner_text(fragment: ColumnOrName, trim_pieces: bool = False) -> Column:
    """Return the decoded text of a fragment, optionally trimming each text node."""
    text_node_pattern = rf"\G(?:\x00{_TO_TAG_END})*+([^\x00]++)"
    text_nodes = _decode_entities(
        F.regexp_extract_all(fragment, F.lit(text_node_pattern), 1), _TEXT_ENTITY
    )
    return F.array_join(
        F.transform(text_nodes, text.trimmed) if trim_pieces else text_nodes, ""
    )


def extract_single_text_nodes(fragment: ColumnOrName, tag: str) -> Column:
    """Return the decoded text of each ``tag`` element that contains only a single text node.

    The text node may be wrapped in other elements, as in ``<span><b>text</b></span>``.
    """
    name = _tag_name_pattern(tag)
    non_wrapper_name = _tag_name_pattern(f"{tag}|{_VOID_ELEMENTS}")
    wrapper_starts = rf"(?:\x00<(?!{non_wrapper_name})\p{{Alpha}}{_TO_TAG_END})*+"
    wrapper_ends = rf"(?:\x00</(?!{name}){_TO_TAG_END})*+"
    pattern = rf"\x00<{name}{_TO_TAG_END}{wrapper_starts}([^\x00]++){wrapper_ends}(?:\x00</{name}|\z)"
    return _decode_entities(
        F.regexp_extract_all(fragment, F.lit(pattern), 1), _TEXT_ENTITY
    )


def _element_contents_sql(fragment: str, selector: Selector, limit: int | None) -> str:
    """Build SQL that extracts the contents of the matching elements.

    The fragment is split into segments at each start or end tag with the selector's tag name.
    Sorting by depth, then position, puts each start tag directly before its end tag; an unclosed
    element extends to the end of the fragment. The element's own start tag is kept without the
    ``<`` so that it cannot match again. Integer pairs are packed into one bigint for faster sorting.
    """
    segment_pattern = (
        rf"\x00<(/?{_tag_name_pattern(selector.tag)}{_until_tag_pattern(selector.tag)})"
    )
    indices = "transform(pieces, (piece, i) -> i)"
    is_end = "startswith(pieces[i], '/')"
    start_keys = f"transform(filter({indices}, i -> NOT {is_end}), (i, k) -> (2 * k - i) * {2**32} + i)"
    end_keys = f"transform(filter({indices}, i -> {is_end}), (i, k) -> (i - 2 * k - 1) * {2**32} + i)"
    span_length = "least(get(tags, k + 1) - tag, size(pieces))"
    spans = f"transform(tags, (tag, k) -> shiftleft(tag, 32) + {span_length})"
    is_selected = f"pieces[int(shiftright(span, 32))] RLIKE r'^{selector.pattern}'"
    selected = f"sort_array(filter({spans}, span -> {is_selected}))"
    if limit is not None:
        selected = f"slice({selected}, 1, {limit})"
    segments = f"slice(pieces, int(shiftright(span, 32)) + 1, int(span % {2**32}))"
    contents = (
        f"transform({selected}, span -> chr(0) || concat_ws(chr(0) || '<', {segments}))"
    )
    return let_sql(
        "pieces",
        f"regexp_extract_all({fragment}, r'{segment_pattern}', 1)",
        let_sql("tags", f"sort_array(concat({start_keys}, {end_keys}))", contents),
    )


def _decode_entities(texts: Column, entity_pattern: str) -> Column:
    """Decode the HTML entities in each string of an array."""
    code_point = r"""CASE
        WHEN part RLIKE r'^&#0*[0-9]{1,7};?\z' THEN int(btrim(part, '&#;'))
        WHEN part RLIKE r'^&#[xX]0*\p{XDigit}{1,6};?\z' THEN int(conv(btrim(part, '&#xX;'), 16, 10))
        WHEN part RLIKE r'^&#(?:[0-9]|[xX]\p{XDigit})' THEN 0
    END"""
    records = " || chr(39) || ".join(
        f"r'{chunk}'" for chunk in _ENTITY_RECORDS.split("'")
    )
    key = "' ' || coalesce(string(code), substr(part, 2)) || '~'"
    lookup = f"substring_index(substring_index({records}, {key}, -1), ' ', 1)"
    character = f"""CASE
        WHEN code IS NULL OR (code >= 128 AND code < 160)
            THEN {let_sql("listed", lookup, "IF(listed = '', part, listed)")}
        WHEN code = 0 OR code > {0x10FFFF} OR (code >= {0xD800} AND code <= {0xDFFF}) THEN '\ufffd'
        ELSE decode(unhex(lpad(hex(code), 8, '0')), 'UTF-32')
    END"""
    decoded = let_sql("code", code_point, character)
    decode_lambda = f"""written -> IF(
        contains(written, '&'),
        array_join(
            transform(
                regexp_extract_all(written, r'(?s){entity_pattern}|&|[^&]++', 0),
                part -> IF(startswith(part, '&') AND part != '&', {decoded}, part)),
            ''),
        written)"""
    return F.call_function("transform", texts, F.expr(decode_lambda))


def _tag_name_pattern(tag: str) -> str:
    """Build a case-insensitive regex for a complete tag name."""
    return f"(?i:{tag}){_NAME_END}"


def _until_tag_pattern(tag: str) -> str:
    """Build a regex for everything up to the next start or end tag with this name."""
    return rf"(?:[^\x00]++|\x00(?!</?{_tag_name_pattern(tag)}))*+"


def _through_attribute_pattern(attribute: str) -> str:
    """Build a regex for a tag's attributes up to and including the name ``attribute``."""
    name_pattern = rf"[\s/]*+(?i:{attribute})(?=[\s/>=])"
    return f"(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}"


def _encoded_value_pattern(value: str) -> str:
    """Build a regex for ``value`` that allows any character to be encoded as a numeric entity."""
    return "".join(rf"(?:\x{{{c:x}}}|&#(?i:0*{c}|x0*{c:x});?)" for c in map(ord, value))


def _exact_value_pattern(value: str) -> str:
    pattern = _encoded_value_pattern(value)
    return rf'"{pattern}"|\x27{pattern}\x27|{pattern}[\s>]'


def _class_token_pattern(css_class: str) -> str:
    pattern = _encoded_value_pattern(css_class)
    return rf'"(?:[^"]*\s)?{pattern}[\s"]|\x27(?:[^\x27]*\s)?{pattern}[\s\x27]|{pattern}[\s>]'

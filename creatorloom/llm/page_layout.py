"""Compute per-line weights from page structure, before the text-to-tag ratio is considered.

Weights are relative to the page's *core*, the container with the most text net of its tag count.
Ancestors of the core are wrappers, so their class and id hints are ignored, even "sidebar" or
"ads". Other lines are down-weighted by their hints and position. Weights are never 0, and no
weight selects or drops a line on its own.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Container
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np

from creatorloom.llm.page_lines import (
    CONTAINERS,
    CONTENT_WEIGHT_THRESHOLD,
    Element,
    Line,
    Page,
)

# Weights for the title, other lines within the core, and lines in the same header as the title.
TITLE_WEIGHT = 5
FLOW_WEIGHT = 3
HEADER_WEIGHT = 0.7
# Weights for link lists, lines outside a declared article, and lines separated from the article.
LINK_WEIGHT = 0.1
OUTSIDE_WEIGHT = 0.2
APART_WEIGHT = 0.3

# Matches the heading of a comment section or of an individual comment.
_COMMENT_HEADING = re.compile(
    r"(\d+ |readers?['’]?s? |user |(leave|add|post) a )?(comment|repl(y|ie)|kommentar|commentaire"
    r"|comentario)[es]?( \(?\d+\)?)?:?|\d+ (comment|response|thought)s?( .*)?|.* (says|wrote):",
    re.IGNORECASE,
)
_MAX_LINK_SHARE, _MENU_LINKS = 0.75, 3
_TITLE_BONUS = 8
_MAX_LABEL_CHARS, _MIN_WRAPPED_CHARS = 100, 200


class Layout(NamedTuple):
    """Line weights, the container boundary count before each line, and the core's line indices."""

    weights: np.ndarray
    borders: np.ndarray
    core: list[int]


def compute_layout(page: Page) -> Layout:
    """Compute the layout of a page, which must have at least one line."""
    lines = page.lines
    regions = _group_lines_by_region(page)
    weights = _weights_by_markup(page, ())
    core = max(
        regions.values(), key=lambda indices: _score_region(page, indices, weights)
    )
    anchor_idx = max(
        core, key=lambda i: (not lines[i].is_heading, weights[i] * lines[i].prose)
    )
    has_enough_text = sum(lines[i].prose for i in core) >= _MIN_WRAPPED_CHARS
    wrapper_ids = (
        _ancestor_ids(page, anchor_idx)
        if has_enough_text or _has_title(page, core)
        else set()
    )
    weights = _weights_by_markup(page, wrapper_ids)

    sibling_key = _sibling_group_key(page, anchor_idx)
    siblings = [
        i for i in range(len(lines)) if _sibling_group_key(page, i) == sibling_key
    ]
    core = sorted(
        i
        for i in {*core, *siblings}
        if weights[i] >= CONTENT_WEIGHT_THRESHOLD or i == anchor_idx
    )
    body_start = next((i for i in core if not lines[i].is_heading), anchor_idx)
    title_idx = _find_title(page, body_start, weights)
    in_header = _header_line_mask(page, title_idx, body_start) & (
        weights < CONTENT_WEIGHT_THRESHOLD
    )
    weights[in_header] = HEADER_WEIGHT
    start = core[0] if title_idx is None else title_idx
    weights *= _weights_by_position(
        page, regions, anchor_idx, range(start, core[-1] + 1), weights
    )
    if title_idx is not None:
        weights[title_idx] = TITLE_WEIGHT
        weights[:title_idx] *= (
            APART_WEIGHT if lines[title_idx].element.block == "h1" else 1
        )

    boundaries = np.array(
        [0, *(_count_container_boundaries(page, *pair) for pair in pairwise(lines))]
    )
    boundaries[1:][in_header[1:] | in_header[:-1]] = 2
    return Layout(weights, boundaries, core)


def _is_link_list(line: Line) -> bool:
    is_prose_block = line.element.block == "p" or line.is_heading
    is_mostly_links = line.prose < (1 - _MAX_LINK_SHARE) * len(line.text)
    return is_mostly_links and not (is_prose_block and line.element.article)


def _ancestor_ids(page: Page, line_idx: int) -> set[int]:
    """Return the IDs of all elements that enclose a line."""
    element_ids = set()
    element = page.lines[line_idx].element
    while element.number:
        element_ids.add(element.number)
        element = page.elements[element.parent]
    return element_ids


def _element_line_mask(page: Page, element_id: int) -> np.ndarray:
    """Return a boolean mask of the lines inside an element."""
    subtree_ids = {element_id}
    for element in page.elements[element_id:]:
        if element.parent in subtree_ids:
            subtree_ids.add(element.number)
    return np.array([line.element.number in subtree_ids for line in page.lines])


def _weights_by_markup(page: Page, wrapper_ids: Container[int]) -> np.ndarray:
    """Multiply each line's ancestor weights, with a penalty for link lists and comments."""
    inherited = [1.0]
    for element in page.elements[1:]:
        hint = 1 if element.number in wrapper_ids else element.hint
        inherited.append(inherited[element.parent] * element.role * hint)
    weights, comment_heading_tag = [], ""
    for line in page.lines:
        if line.is_heading and (
            not comment_heading_tag or line.element.block <= comment_heading_tag
        ):
            is_comment_heading = (
                line.element.block != "h1" and _COMMENT_HEADING.fullmatch(line.text)
            )
            comment_heading_tag = line.element.block if is_comment_heading else ""
        line_weight = LINK_WEIGHT if _is_link_list(line) or comment_heading_tag else 1
        weights.append(inherited[line.element.number] * line_weight)
    return np.array(weights)


def _group_lines_by_region(page: Page) -> dict[int | tuple, list[int]]:
    """Group line indices by container, merging matching one-line siblings as paragraphs."""
    line_counts = Counter(line.element.box for line in page.lines)
    regions = defaultdict(list)
    for line_idx, line in enumerate(page.lines):
        container = page.elements[line.element.box]
        is_paragraph = (
            line.element.block in ("div", "td") and line_counts[container.number] == 1
        )
        regions[
            (
                container.style
                if is_paragraph and container.hint == 1
                else container.number
            )
        ].append(line_idx)
    return regions


def _sibling_group_key(page: Page, line_idx: int) -> int | tuple:
    """Return a key that groups sibling sections or divs of the same class into one text."""
    container = page.elements[page.lines[line_idx].element.box]
    return (
        container.style
        if container.tag == "section" or container.classes and container.tag == "div"
        else container.number
    )


def _has_title(page: Page, indices: list[int]) -> bool:
    return any(
        page.lines[i].element.block == "h1" for i in (max(indices[0] - 1, 0), *indices)
    )


def _score_region(page: Page, indices: list[int], weights: np.ndarray) -> float:
    """Score a region by weighted text length, favouring declared articles and text under an h1."""
    lines = [page.lines[i] for i in indices]
    weighted_length = weights[indices] @ [
        max(line.prose - line.tags, 1) for line in lines
    ]
    in_article = lines[0].element.article > 0
    has_body = (
        in_article
        or sum(line.prose for line in lines if not line.is_heading) > _MAX_LABEL_CHARS
    )
    bonus = _TITLE_BONUS if has_body and _has_title(page, indices) else 1
    return weighted_length * bonus * (1 if in_article else OUTSIDE_WEIGHT)


def _find_title(page: Page, body_start: int, weights: np.ndarray) -> int | None:
    """Return the index of the h1 before the body, falling back to a subheading just above the body.

    Three signals suggest that an h1 is the site title: a boilerplate hint, a later subheading and a
    later menu. At least two are required to reject it, since one alone may be coincidental.
    """
    subheading_idx, link_count = None, 0
    for line_idx in reversed(range(body_start)):
        line = page.lines[line_idx]
        if line.element.block == "h1":
            signals = [
                weights[line_idx] < CONTENT_WEIGHT_THRESHOLD,
                subheading_idx is not None,
                link_count >= _MENU_LINKS,
            ]
            return (
                line_idx
                if line.element.article or signals.count(True) < 2
                else subheading_idx
            )
        if line.is_heading and subheading_idx is None and body_start - line_idx <= 3:
            subheading_idx = line_idx
        link_count += line.links * _is_link_list(line)
    return subheading_idx


def _header_line_mask(page: Page, title_idx: int | None, body_start: int) -> np.ndarray:
    """Return a mask of header lines that count as content once title ancestor hints are ignored."""
    mask = np.zeros(len(page.lines), bool)
    if title_idx is not None and title_idx + 1 < body_start:
        weights = _weights_by_markup(
            page, _ancestor_ids(page, title_idx) | _ancestor_ids(page, body_start)
        )
        mask[title_idx + 1 : body_start] = (
            weights[title_idx + 1 : body_start] >= CONTENT_WEIGHT_THRESHOLD
        )
    return mask


def _weights_by_position(
    page: Page,
    regions: dict,
    anchor_idx: int,
    core_range: range,
    markup_weights: np.ndarray,
) -> np.ndarray:
    """Up-weight lines within the core and down-weight lines beyond either end of the article."""
    lines = page.lines
    weights = np.ones(len(page.lines))
    is_content = markup_weights >= CONTENT_WEIGHT_THRESHOLD
    # Exclude links with boilerplate hints, such as share buttons, which can appear mid-article.
    is_menu = ~is_content & (markup_weights >= LINK_WEIGHT * CONTENT_WEIGHT_THRESHOLD)
    weights[
        [i for i in core_range if is_content[i] and lines[i].element.block != "div"]
    ] = FLOW_WEIGHT
    if article_id := lines[anchor_idx].element.article:
        weights[~_element_line_mask(page, article_id)] = OUTSIDE_WEIGHT

    core_container = page.elements[lines[anchor_idx].element.box]
    headings = [lines[i].element for i in core_range if lines[i].is_heading]
    context = _MainContentContext(
        page,
        core_container,
        is_inside=_element_line_mask(page, core_container.number)
        & (core_container.tag not in ("", "html", "body")),
        deepest_heading=max((int(heading.block[1]) for heading in headings), default=6),
        is_whole=any(
            heading.block == "h1" and heading.box == core_container.number
            for heading in headings
        ),
    )
    region_by_line = {i: key for key, indices in regions.items() for i in indices}
    for scan_range in (
        range(core_range.stop, len(lines)),
        range(core_range.start - 1, -1, -1),
    ):
        has_ended, link_count = False, 0
        for _, group in groupby(scan_range, region_by_line.get):
            indices = sorted(group)
            link_count += sum(lines[i].links for i in indices if is_menu[i])
            has_ended = has_ended or link_count >= _MENU_LINKS
            if not has_ended and is_content[indices].any():
                has_ended = context.stands_apart(indices)
            weights[indices] *= APART_WEIGHT if has_ended else 1
    return weights


class _MainContentContext(NamedTuple):
    """The core's container, its line mask, its deepest heading level and whether it has an h1."""

    page: Page
    home: Element
    is_inside: np.ndarray
    deepest_heading: int
    is_whole: bool

    def stands_apart(self, region: list[int]) -> bool:
        """Return whether a region next to the article starts like a comment, callout or sidebar.

        A heading continues the article only if it fits the heading hierarchy, and either its
        container is inside or matches the core's, or the core is itself only part of the article.
        """
        first_line = self.page.lines[region[0]]
        is_inside = self.is_inside[region[0]]
        container = self.page.elements[first_line.element.box]
        if first_line.is_heading:
            is_unrelated = (
                self.is_whole and not is_inside and container.style != self.home.style
            )
            return (
                is_unrelated
                or int(first_line.element.block[1]) > self.deepest_heading + 1
            )
        if (
            first_line.element.block not in CONTAINERS
            or is_inside
            and container.tag == "td"
        ):
            return False
        is_sibling = (
            container.parent == self.home.parent != self.home.number
            and container.tag != "td"
        )
        return (
            first_line.prose <= _MAX_LABEL_CHARS or len(region) == 1 and not is_sibling
        )


def _count_container_boundaries(page: Page, prev_line: Line, line: Line) -> int:
    """Return 0 within continuous text, 1 if a container opens or closes, and 2 if both happen."""
    left = page.elements[prev_line.element.box]
    right = page.elements[line.element.box]
    if (
        left is right
        or prev_line.is_heading
        or left.style == right.style
        and left.classes
    ):
        return 0
    outer_left = page.elements[left.parent].box
    outer_right = page.elements[right.parent].box
    is_nested = outer_left == right.number or outer_right == left.number
    return 1 if is_nested or left.style == right.style else 2

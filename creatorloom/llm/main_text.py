"""Main text extraction from web pages using tag ratios (Weninger et al., "CETR", 2010).

Each visible line of a page (``page_lines``) has a text-to-tag ratio. The ratios are smoothed with a
Gaussian kernel, so that headings and short paragraphs inherit the density of the surrounding text.
Two-means clustering then sets the threshold between dense and sparse lines, and the dense lines
form the article. Element names and positions (``page_layout``) weight a line's density, but never
classify it on their own.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creatorloom.llm.frames import valid_text, with_text_results
from creatorloom.llm.page_layout import Layout, compute_layout
from creatorloom.llm.page_lines import Line, parse_page

# For smoothing, lines wrap at ROW_CHARS characters and a container border spans BORDER_ROWS rows.
ROW_CHARS, BORDER_ROWS = 80, 10
# Cap on the text-to-tag ratio; higher values carry no extra signal.
MAX_RATIO = 150

_CLUSTERING_ROUNDS = 10


def extract_main_text(
    pages: DataFrame, html_column: str = "html", sigma: float = 5.0
) -> DataFrame:
    """Add each page's article as a ``text`` column, replacing any existing one.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. ``sigma`` is the smoothing width, in rows. Lines exactly at the
    threshold are kept, and if two articles score equally the first is chosen.

    Null or empty HTML and pages without an article produce an empty string. Pages of any length or
    depth are parsed in full, and unclosed elements are tolerated. Duplicate rows get identical
    results, and empty input returns no rows.
    """

    def extract_batches(chunks: Iterator[pa.Array]) -> Iterator[list]:
        for chunk in chunks:
            yield [[main_text(html, sigma) for html in chunk.to_pylist()]]

    return with_text_results(
        pages, valid_text(html_column), "text string", extract_batches, 2**20
    )


def main_text(html: str, sigma: float = 5.0) -> str:
    """Extract the article text from a single page."""
    page = parse_page(html)
    if not page.lines:
        return ""
    layout = compute_layout(page)
    density = line_densities(page.lines, layout.borders, sigma)
    threshold = two_means_threshold(
        density, np.array([line.prose + 1 for line in page.lines]), layout
    )
    is_dense = density * layout.weights >= threshold
    return "\n".join(
        line.text for line, is_content in zip(page.lines, is_dense) if is_content
    )


def line_densities(lines: list[Line], borders: np.ndarray, sigma: float) -> np.ndarray:
    """Return the log of the smoothed ratio of non-link text to tags at each line's midpoint."""
    ratios = np.minimum([(line.prose + 1) / line.tags for line in lines], MAX_RATIO)
    heights = np.array([len(line.text) // ROW_CHARS + 1 for line in lines])
    run_lengths = np.column_stack([borders * BORDER_ROWS, heights]).ravel()
    row_ratios = np.repeat(np.column_stack([np.zeros(len(lines)), ratios]), run_lengths)
    midpoints = np.cumsum(run_lengths)[1::2] - 1 - heights // 2
    weighted_sums, total_weights = (
        gaussian_smooth(values, sigma)[midpoints]
        for values in (row_ratios, row_ratios > 0)
    )
    return np.log1p(weighted_sums / total_weights)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(3 * sigma) + 1
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_means_threshold(
    density: np.ndarray, text_lengths: np.ndarray, layout: Layout
) -> float:
    """Return the density threshold between the boilerplate and content clusters.

    The boilerplate centroid is fixed at zero, so a text-only page is all content. The content
    cluster is initialized from ``layout.core``, and its centroid is the mean density of its lines,
    weighted by text length. Lines are assigned by their layout-weighted density.
    """
    members, threshold = layout.core, None
    for _ in range(_CLUSTERING_ROUNDS):
        previous = threshold
        threshold = np.average(density[members], weights=text_lengths[members]) / 2
        members = np.flatnonzero(density * layout.weights >= threshold)
        if threshold == previous or not len(members):
            break
    return threshold

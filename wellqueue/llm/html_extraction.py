"""Extract the main content of a web page using text-to-tag ratios.

The method is from Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Each line's text-to-tag
ratio is smoothed with a Gaussian kernel, and the results are clustered to find the threshold between content and
non-content. The markup is used in two ways: link text and boilerplate are excluded from the ratios, and the content
is expanded or trimmed to its enclosing element so that short headings and list items are retained.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wellqueue.llm.arrays import prefix_sums
from wellqueue.llm.batches import with_arrow_columns
from wellqueue.llm.html_furniture import in_boilerplate
from wellqueue.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    LineParser,
)

SIGMA_LINES = 1.0
MAX_LINK_SHARE = 0.7

# The fraction of the content an element must contain to be selected as the article: for an <article> element, for
# an element containing the page's headline, and for any other element.
DECLARED_SHARE = 0.2
HEADLINE_SHARE = 0.3
PLAIN_SHARE = 0.7

# If at least this fraction of an article's content is in prose tags, bare text before and after it is dropped.
PROSE_SHARE = 0.9


def extract_main_text(
    pages: DataFrame, html: str = "html", sigma: float = SIGMA_LINES
) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column holding the `main_text` of the full page.

    Null, empty and boilerplate-only pages produce an empty string. Rows are processed independently, so duplicate rows
    get identical results and empty input gives empty output. An existing ``text`` column is overwritten.
    """

    def extract(sources: pa.Array) -> list[list[str]]:
        return [[main_text(source or "", sigma) for source in sources.to_pylist()]]

    renamed = (
        pages
        if html.lower() == "text"
        else pages.drop("text").withColumnRenamed(html, "text")
    )
    return with_arrow_columns(renamed, ["text"], extract, "text string")


def main_text(html: str, sigma: float = SIGMA_LINES) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    Character references are decoded and whitespace is collapsed.
    """
    page = LineParser(html)
    line_lengths = np.array([len(line.text) for line in page.lines], np.int64)
    non_link_chars = line_lengths - [line.link_chars for line in page.lines]
    is_candidate = ~in_boilerplate(page)
    ratios = non_link_chars * is_candidate / [max(line.tags, 1) for line in page.lines]
    if not ratios.any():
        return ""
    smoothed = np.log1p(smooth(ratios, sigma))
    is_content = (smoothed >= cluster_threshold(smoothed[ratios > 0])) & (ratios > 0)
    keep = (
        _select_content_regions(page, is_content, non_link_chars, is_candidate)
        & is_candidate
        & ~_in_link_list(page.lines)
    )
    return "\n\n".join(line.text for line in compress(page.lines, keep))


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel, padding with the edge values."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values.take(np.arange(-radius, len(values) + radius), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters of positive values, with the lower centroid fixed at zero."""
    threshold = values.max() / 2
    while (next_threshold := values[values >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


def _select_content_regions(
    page: LineParser,
    is_content: np.ndarray,
    non_link_chars: np.ndarray,
    is_candidate: np.ndarray,
) -> np.ndarray:
    """Return a mask of the lines in the article regions, chosen by where the content lines are concentrated."""
    lines = page.lines
    content_cumsum = prefix_sums(non_link_chars * is_content)
    is_headline = is_candidate & [line.block.tag == "h1" for line in lines]
    headline_cumsum = prefix_sums(is_headline)

    def content_share(element: Element) -> float:
        return element.total(content_cumsum) / content_cumsum[-1]

    def is_content_article(element: Element) -> bool:
        min_share = 0 if element.total(headline_cumsum) else DECLARED_SHARE
        return element.tag == "article" and content_share(element) > min_share

    def is_content_container(element: Element) -> bool:
        min_share = HEADLINE_SHARE if element.total(headline_cumsum) else PLAIN_SHARE
        return (
            element.tag in CONTAINER_TAGS
            and element.end - element.first > 1
            and content_share(element) >= min_share
        )

    if articles := list(filter(is_content_article, page.elements)):
        articles = [el for el in articles if el.total(headline_cumsum)] or articles
        keep = page.covered(articles)
    else:
        container = min(
            filter(is_content_container, page.elements),
            key=lambda el: el.end - el.first,
            default=page.elements[0],
        )
        sibling_key = (container.parent, container.tag, container.classes)
        merge_siblings = (
            container.classes
            or container.tag == "section"
            or not container.total(headline_cumsum)
        ) and container.parent
        siblings = [
            el
            for el in page.elements
            if merge_siblings and (el.parent, el.tag, el.classes) == sibling_key
        ]
        keep = page.covered([container, *filter(content_share, siblings)])
        # Without a qualifying <article>, lines outside the content range are kept only if marked up as prose.
        content_indices = np.flatnonzero(keep & is_content)
        is_prose = np.array(
            [
                line.block.tag not in CONTAINER_TAGS or line.block is container
                for line in lines
            ]
        )
        if (
            non_link_chars[content_indices[is_prose[content_indices]]].sum()
            >= PROSE_SHARE * non_link_chars[content_indices].sum()
        ):
            content_indices = content_indices[is_prose[content_indices]]
        is_prose[content_indices[0] : content_indices[-1] + 1] = True
        keep &= is_prose
    if not (keep & is_headline).any():
        # If the article has its own title, a link-only headline above it is the site name.
        first_line = keep.argmax()
        is_title = is_headline & (
            (non_link_chars > 0) | (lines[first_line].block.tag not in HEADING_TAGS)
        )
        keep[np.flatnonzero(is_title[:first_line])[-1:]] = True
    return keep


def _in_link_list(lines: list[Line]) -> np.ndarray:
    """Return a mask of lines with high link density, excluding headlines and isolated linked headings or paragraphs."""
    is_link = np.array(
        [
            False,
            *(line.link_chars > MAX_LINK_SHARE * len(line.text) for line in lines),
            False,
        ]
    )
    tags = np.array([line.block.tag for line in lines])
    is_isolated_prose = (
        np.isin(tags, [*HEADING_TAGS, "p"]) & ~is_link[:-2] & ~is_link[2:]
    )
    return is_link[1:-1] & ~is_isolated_prose & (tags != "h1")

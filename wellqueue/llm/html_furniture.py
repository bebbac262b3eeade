"""Detect boilerplate lines from a page's markup and structure.

Text-to-tag ratios alone are not enough: a cookie notice or user comment has the same text density as the article.
"""

import re
from collections import defaultdict
from itertools import pairwise

import numpy as np

from wellqueue.llm.arrays import prefix_sums
from wellqueue.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    LineParser,
)

# An element with more than this fraction of the page's text may be a page wrapper, even if marked as boilerplate.
WRAPPER_TEXT_SHARE = 0.7

POST_TAGS = frozenset("article div li section".split())
SIGNATURE_CHARS = 100

# Matches comment section headings in English, French, German and Spanish, with an optional count.
DISCUSSION_HEADING = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments?|replies|responses|leave a (?:comment|reply)"
    r"|commentaires|kommentare|comentarios)[\W\d]*",
    re.IGNORECASE,
)


def in_boilerplate(page: LineParser) -> np.ndarray:
    """Return a mask of boilerplate lines, such as menus, sidebars, comments and header text other than the headline."""
    line_lengths = np.array([len(line.text) for line in page.lines], np.int64)
    is_declared = _in_declared_boilerplate(page, line_lengths)
    prose_indices = np.flatnonzero(~is_declared & (line_lengths > SIGNATURE_CHARS))
    # Posts with no preceding prose are the main content rather than comments on it.
    start = next(
        (
            i + 1
            for i in prose_indices
            if 2 * page.lines[i].link_chars < line_lengths[i]
        ),
        len(line_lengths),
    )
    return is_declared | page.covered(
        [*_find_posts(page, start), *_find_comment_sections(page.lines, start)]
    )


def _in_declared_boilerplate(page: LineParser, line_lengths: np.ndarray) -> np.ndarray:
    """Return a mask of lines inside an element marked as boilerplate or outside the page's ``main`` element."""
    is_h1, in_main, in_article = (page.within(tag) for tag in ("h1", "main", "article"))
    is_headline = (in_article | in_main) & np.array(
        [line.block.tag in HEADING_TAGS for line in page.lines], bool
    )
    char_cumsum = prefix_sums(line_lengths)
    landmark_cumsum = prefix_sums(is_h1 | in_main)

    article_ancestors = set()
    for element in page.elements:
        if element.tag in ("article", "main") and element.total(landmark_cumsum):
            while element and element not in article_ancestors:
                article_ancestors.add(element)
                element = element.parent

    def is_page_wrapper(element: Element) -> bool:
        is_large = element.total(char_cumsum) > WRAPPER_TEXT_SHARE * char_cumsum[-1]
        if is_large and (element.tag == "form" or element.total(landmark_cumsum)):
            return element.end - element.first > 1
        return element.tag in CONTAINER_TAGS and element in article_ancestors

    flagged = [
        el
        for el in page.elements
        if (el.is_furniture or el.is_header) and not is_page_wrapper(el)
    ]
    in_header = page.covered([el for el in flagged if el.is_header])
    is_boilerplate = page.covered([el for el in flagged if el.is_furniture]) | (
        in_header & ~is_headline
    )
    return (
        is_boilerplate | ~(in_main | is_h1)
        if (in_main & ~is_boilerplate & ~is_headline).any()
        else is_boilerplate
    )


def _find_posts(page: LineParser, start: int) -> list[Element]:
    """Find nested articles and contiguous runs of similar siblings that all have bylines, from line ``start`` on."""
    posts = []
    sibling_groups = defaultdict(list)
    article_end = 0
    for element in page.elements:
        if element.tag == "article" and element.first < start:
            article_end = element.end
        elif element.tag == "article" and element.first < article_end:
            posts.append(element)
        elif element.tag in POST_TAGS and element.end - element.first > 1:
            sibling_groups[
                element.parent, element.tag, *element.classes.split()[:1]
            ].append(element)
    for siblings in sibling_groups.values():
        is_contiguous = len(siblings) > 1 and all(
            prev.end == curr.first for prev, curr in pairwise(siblings)
        )
        byline_flags = (
            _has_byline(page.lines[el.first], page.lines[el.end - 1]) for el in siblings
        )
        if is_contiguous and siblings[0].first >= start and all(byline_flags):
            posts += siblings
    return posts


def _has_byline(first_line: Line, last_line: Line) -> bool:
    """Return whether an untitled element starts or ends with a short line containing a link or timestamp."""
    candidates = (
        (first_line,)
        if last_line.block.tag in ("p", "li") and not last_line.has_time
        else (first_line, last_line)
    )
    return first_line.block.tag not in ("h1", "h2", "h3") and any(
        len(line.text) <= SIGNATURE_CHARS and (line.link_chars or line.has_time)
        for line in candidates
    )


def _find_comment_sections(lines: list[Line], start: int) -> list[Element]:
    """Find sections with a heading such as "3 Comments", from line ``start`` on, unless they continue the body text."""
    sections, end = [], 0
    for index, (heading, next_line) in enumerate(pairwise(lines[start:]), start):
        if (
            index >= end
            and heading.block.tag in HEADING_TAGS
            and DISCUSSION_HEADING.fullmatch(heading.text)
        ):
            tag, parent = heading.block.tag, heading.block.parent
            if (
                next_line.block.parent is not parent
                or next_line.block.tag in CONTAINER_TAGS
            ):
                remaining = ((i, lines[i].block) for i in range(index + 1, parent.end))
                end = next(
                    (
                        i
                        for i, block in remaining
                        if block.tag == tag and block.parent is parent
                    ),
                    parent.end,
                )
                sections.append(Element("section", first=index, end=end))
    return sections

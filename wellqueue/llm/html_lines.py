"""Parse HTML into lines with the standard library parser: one line per text block, with its tag count."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr "
        "legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open blocks it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_BY = {
    tag: peers
    for peers in (("li",), ("dt", "dd"), ("td", "th"), ("tr",))
    for tag in peers
}
SCOPE_TAGS = frozenset("dl menu ol table ul".split())

# Tags, and keywords in a class, id, role or label, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adslot adunit advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs byline comment commentbox commentlist comments complementary consent contentinfo cookie "
    "cookiebar cookies copyright dialog disclaimer discussion disqus foot footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond responses "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
HEADER_WORDS = frozenset(["header"])

# Class names such as ``has-sidebar`` describe an element's contents or state, not its role.
STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Long numeric character references are truncated to stay within Python's integer string conversion limit. Eight
# significant digits are already out of range for a code point.
LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    first: int = 0
    end: int = 0
    is_furniture: bool = False
    is_header: bool = False
    is_unread: bool = False
    in_link: bool = False

    def total(self, cumsum: np.ndarray) -> int:
        """Sum a per-line value over this element's lines, given its prefix sums."""
        return cumsum[self.end] - cumsum[self.first]


@dataclass(slots=True)
class Line:
    """A block's whitespace-collapsed text, its link character count, and the number of tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    block: Element
    has_time: bool


class LineParser(HTMLParser):
    """Collects ``lines`` and their enclosing block ``elements`` in document order. Tolerates malformed markup."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html")]
        self._open = self.elements.copy()
        self._blocks = self.elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = 0
        self._after_break = self._has_time = False
        self.feed(LONG_REFERENCE.sub(r"&#\1", html))
        # Leftover input starting with an opening bracket is an unterminated tag or comment, so don't flush it as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_line()
        while self._open:
            self._pop()

    def covered(self, elements: list[Element]) -> np.ndarray:
        """Return a mask of the lines inside any of ``elements``."""
        if not elements:
            return np.zeros(len(self.lines), bool)
        depth_deltas = np.zeros(len(self.lines) + 1, np.int64)
        for element in elements:
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
        return depth_deltas[:-1].cumsum() > 0

    def within(self, tag: str) -> np.ndarray:
        """Return a mask of the lines inside a block element with the given tag."""
        return self.covered(
            [element for element in self.elements if element.tag == tag]
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
            self._end_line()
        elif tag == "br":
            if self._after_break:
                self._end_line()
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a" and self._open[-1].tag == "a":
            self._pop()
        self._tags += 1
        if tag not in VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in HEADING_TAGS and self._blocks[-1].tag in HEADING_TAGS:
            tag = self._blocks[-1].tag
        # As in browsers, text after </body> is still part of the body.
        if self._open_tags[tag] and tag not in ("body", "html"):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        current = self._open[-1]
        if not current.is_unread:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if current.in_link else 0
            self._after_break &= data.isspace()
            self._has_time |= current.tag == "time"

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` like a comment, as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        element = Element(
            tag, attributes.get("class") or "", self._blocks[-1], len(self.lines)
        )
        element.is_furniture, element.is_header = (
            tag in BOILERPLATE_TAGS,
            tag == "header",
        )
        element.is_unread = parent.is_unread or tag in SKIPPED_TAGS
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        if attributes and tag not in ("html", "body", "main"):
            # A heading's id is usually just a slug of its text.
            attr_names = (
                ("class", "role")
                if tag in HEADING_TAGS
                else ("class", "id", "role", "itemprop")
            )
            attr_values = " ".join(attributes.get(name) or "" for name in attr_names)
            words = {
                word.lower()
                for word in NAME_WORD.findall(STATE_CLASS.sub("", attr_values))
            }
            # aria-label is free text, so match the full value rather than individual words.
            words.add((attributes.get("aria-label") or "").lower())
            element.is_furniture |= (
                not BOILERPLATE_WORDS.isdisjoint(words) and not self._open_tags["pre"]
            )
            element.is_header |= (
                not HEADER_WORDS.isdisjoint(words) and tag not in HEADING_TAGS
            )
            is_hidden = "hidden" in attributes or bool(
                HIDDEN_STYLE.search(attributes.get("style") or "")
            )
            element.is_unread |= is_hidden or (
                element.is_furniture and tag not in BLOCK_TAGS
            )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._blocks.append(element)
            self.elements.append(element)

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag in BLOCK_TAGS:
            self._end_line()
            self._blocks.pop().end = len(self.lines)
        return element.tag

    def _close(self, tag: str) -> None:
        while self._pop() != tag:
            pass

    def _close_implied(self, tag: str) -> None:
        if self._blocks[-1].tag == "p" or (
            self._blocks[-1].tag in HEADING_TAGS and (tag == "p" or tag in HEADING_TAGS)
        ):
            self._close(self._blocks[-1].tag)
        if any(self._open_tags[name] for name in IMPLICITLY_CLOSED_BY.get(tag, ())):
            nearest = next(
                block
                for block in reversed(self._blocks)
                if block.tag in (*IMPLICITLY_CLOSED_BY[tag], *SCOPE_TAGS)
            )
            if nearest.tag not in SCOPE_TAGS:
                self._close(nearest.tag)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.lines.append(
                Line(text, link_chars, self._tags, self._blocks[-1], self._has_time)
            )
            self._tags = 0
        self._parts, self._link_chars, self._after_break, self._has_time = (
            [],
            0,
            False,
            False,
        )

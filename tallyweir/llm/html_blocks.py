"""Split an HTML page into leaf text blocks, each with its ancestor tag path."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# The tags, ARIA roles and class or id tokens that identify each semantic role.
ROLE_NAMES = {
    "article": "article post entry story",
    "main": "main content",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager tags toc",
    "header": "header masthead topbar banner byline",
    "footer": "footer foot contentinfo copyright colophon",
    "aside": "aside sidebar side complementary widget related recommended share sharing social",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form button label search login signup",
    "comments": "comment comments reply replies respond responses discussion",
}
ROLE_BITS = {role: 1 << bit for bit, role in enumerate(ROLE_NAMES)}
ROLE_BIT_BY_NAME = {
    name: ROLE_BITS[role]
    for role, names in ROLE_NAMES.items()
    for name in names.split()
}
CONTENT_MASK = ROLE_BITS["article"] | ROLE_BITS["main"]
BOILERPLATE_MASK = sum(ROLE_BITS.values()) - CONTENT_MASK
# Class name prefixes that mark a modifier rather than the element's role, e.g. "has-sidebar".
MODIFIERS = frozenset("has with no is tag category".split())

PROSE_TAGS = "h1 h2 h3 h4 h5 h6 p li dt dd td th pre blockquote figcaption".split()
PROSE_BITS = {tag: 1 << bit for bit, tag in enumerate(PROSE_TAGS, len(ROLE_BITS))}
HEADING_MASK = sum(PROSE_BITS[tag] for tag in PROSE_TAGS[:6])
# A path is a bitmask of roles, prose tags, and hash buckets for all other tags and names.
NAMED_BITS = len(ROLE_BITS) + len(PROSE_TAGS)
PATH_BITS = 128
# A container counts as starting with a headline if an h1 is within this many blocks of its start.
MAX_HEADLINE_DISTANCE = 2

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas audio video select "
    "textarea".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
CELL_TAGS = ("td", "th")
# Maps a start tag to the elements it implicitly closes and the containers that limit its scope.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (CELL_TAGS, ("table",)),
    "th": (CELL_TAGS, ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
    "body": (("head",), ()),
}
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A text segment between block boundaries.

    ``closed`` and ``opened`` count the elements closed and opened since the previous block.
    ``in_densest`` is true inside the container with the most non-link text. ``in_headed`` is true
    inside the container with the most direct text among those that start with a headline.
    """

    text: str
    path: int
    link_share: float
    closed: int
    opened: int
    in_densest: bool
    in_headed: bool


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed.

    A ``<br>`` ends a block. Unclosed and unmatched tags are tolerated, as in browsers.
    """
    parser = _BlockParser()
    parser.feed(html)
    return parser.finish()


@dataclass(slots=True)
class _Element:
    tag: str
    path: int
    is_block: bool
    unseen: bool
    in_link: bool
    first_block: int
    depth: int
    mass: float = 0.0
    own_mass: int = 0


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [_Element("", 0, True, False, False, 0, 0)]
        self._depths: dict[str, list[int]] = {}
        self._pending: list[str] = []
        self._linked = 0
        self._blocks: list[tuple[str, int, float]] = []
        self._masses: Counter[range] = Counter({range(0): 0})
        self._headed: Counter[range] = Counter({range(0): 0})
        self._last_depth = self._least_depth = 0

    def finish(self) -> list[Block]:
        self.close()
        self._close_from(0)
        densest_range, headline_range = (
            max(scores, key=scores.get) for scores in (self._masses, self._headed)
        )
        return [
            Block(*block, i in densest_range, i in headline_range)
            for i, block in enumerate(self._blocks)
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].unseen:
                self._end_block()
            return
        element_bits, is_hidden = _classify_element(tag, attrs)
        # An inline element gets its own block only if it is boilerplate at the start of a block.
        starts_block = tag not in INLINE_TAGS or bool(
            element_bits & BOILERPLATE_MASK and not "".join(self._pending).strip()
        )
        is_block = starts_block and not is_hidden and not self._open[-1].unseen
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if is_block:
            self._end_block()
            if tag not in INLINE_TAGS:
                self.handle_endtag("p")
        parent = self._open[-1]
        path = parent.path | element_bits if is_block else parent.path
        # Some pages wrap everything in a form, or in a layout that is named after its sidebar.
        if tag == "main" or element_bits & CONTENT_MASK:
            path &= ~(BOILERPLATE_MASK if tag == "main" else ROLE_BITS["form"])
        in_link = parent.in_link or tag == "a"
        is_hidden = parent.unseen or is_hidden
        self._depths.setdefault(tag, []).append(len(self._open))
        first_block = len(self._blocks)
        depth = parent.depth + is_block
        self._open.append(
            _Element(tag, path, is_block, is_hidden, in_link, first_block, depth)
        )

    def handle_endtag(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            # A misnested formatting end tag must not close blocks that are still open inside it.
            if (
                tag not in INLINE_TAGS
                or tag == "a"
                or depths[-1] == len(self._open) - 1
            ):
                self._close_from(depths[-1])
            elif not any(element.is_block for element in self._open[depths[-1] + 1 :]):
                self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pending.append(data)
            self._linked += len(data.strip()) * element.in_link

    def parse_html_declaration(self, i: int) -> int:
        """Parse ``<![...`` as a comment, as browsers do. Some Python versions would raise."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            element = self._open[-1]
            depth_changes = (
                self._last_depth - self._least_depth,
                element.depth - self._least_depth,
            )
            self._blocks.append(
                (text, element.path, min(self._linked / len(text), 1.0), *depth_changes)
            )
            self._last_depth = self._least_depth = element.depth
            # Count boilerplate too, or the scores would leak roles masked in training examples.
            non_link_chars = max(len(text) - self._linked, 0)
            element.mass += non_link_chars
            element.own_mass += non_link_chars
        self._pending.clear()
        self._linked = 0

    def _close_from(self, depth: int) -> None:
        """Close elements at ``depth`` or deeper. A container passes half its score to its parent."""
        while len(self._open) > depth:
            if self._open[-1].is_block:
                self._end_block()
            element = self._open.pop()
            block_range = range(element.first_block, len(self._blocks))
            is_container = len(block_range) > 1 or not self._open
            if is_container and element.mass > self._masses[block_range]:
                self._masses[block_range] = element.mass
            if (
                is_container
                and self._is_headed(block_range)
                and element.own_mass > self._headed[block_range]
            ):
                self._headed[block_range] = element.own_mass
            if self._open:
                parent = self._open[-1]
                parent.mass += element.mass / (2 if is_container else 1)
                parent.own_mass += 0 if is_container else element.own_mass
                self._least_depth = min(self._least_depth, parent.depth)
                self._depths[element.tag].pop()

    def _is_headed(self, block_range: range) -> bool:
        nearby_blocks = self._blocks[
            max(block_range.start - MAX_HEADLINE_DISTANCE, 0) : block_range.start
            + MAX_HEADLINE_DISTANCE
        ]
        return any(path & PROSE_BITS["h1"] for _, path, *_ in nearby_blocks)


def _classify_element(
    tag: str, attrs: list[tuple[str, str | None]]
) -> tuple[int, bool]:
    """Return the bits that an element adds to the path, and whether it is hidden."""
    tokens = [] if tag in PROSE_BITS else [tag]
    is_hidden = tag in IGNORED_TAGS
    for name, value in attrs:
        if name in NAMING_ATTRIBUTES and value and tag not in ("html", "body", "main"):
            for name_tokens in map(NAME_TOKEN_PATTERN.findall, value.split()):
                if name_tokens and name_tokens[0].lower() not in MODIFIERS:
                    tokens += map(str.lower, name_tokens)
        elif name == "hidden" or (
            name == "style" and HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            is_hidden = True
    bits = PROSE_BITS.get(tag, 0)
    for token in tokens:
        bit_index = NAMED_BITS + zlib.crc32(token.encode()) % (PATH_BITS - NAMED_BITS)
        bits |= ROLE_BIT_BY_NAME.get(token) or 1 << bit_index
    return bits & ~CONTENT_MASK if bits & BOILERPLATE_MASK else bits, is_hidden

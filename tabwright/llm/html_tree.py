"""Read HTML, however sloppy, into a list of elements and a list of text blocks, both in page order.

The time is linear in the length of any page. Python's own parser takes quadratic time on unclosed tags and
comments, so that one damaged page of a crawl could stall its task for hours.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

# Tags that have no content, tags whose content is never shown as text, and tags that end a block of text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul".split()
)
# The end tag of one of these never ends a block that was opened inside it.
FORMATTING_TAGS = frozenset(
    "b big code em font i nobr s small strike strong tt u".split()
)
# A start tag ends the open element of one of the first names, unless one of the second was opened since.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "body": (("head",), ()),
}

# Markup that has begun always matches, if need be up to the end of the page, so no text is scanned twice.
MARKUP_PATTERN = re.compile(
    r"""<(?: (?P<slash>/?) (?P<tag>[A-Za-z][^\s/>]*) (?P<attributes>(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*) >?
           | !-- (?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
SELF_CLOSING_PATTERN = re.compile(r"""(?:^|[\s"'])/\Z""")
# The content of these tags is no markup, whatever it looks like.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
# Python refuses to read a character number of thousands of digits; browsers show the replacement character.
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,}")


@dataclass(eq=False)
class Element:
    """An element. It holds the blocks from ``first`` up to ``last``; ``box`` is the nearest block-level element."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    first: int
    depth: int = 0
    last: int = 0
    box: Element | None = None
    in_link: bool = False
    unseen: bool = False


@dataclass(eq=False)
class TextBlock:
    """A run of text between two block-level tags, as fragments with the element that each lies in."""

    box: Element
    fragments: list[tuple[str, Element]]


def parse_html(html: str) -> tuple[list[Element], list[TextBlock]]:
    """The elements, of which the first stands for the whole page, and the blocks that hold any text."""
    builder, place = _TreeBuilder(), 0
    while markup := MARKUP_PATTERN.search(html, place):
        builder.add_text(html[place : markup.start()])
        slash, tag, attributes = markup.groups()
        place = markup.end()
        if tag is None:
            continue
        tag = tag.lower()
        if not slash:
            builder.start_tag(tag, attributes)
        if slash or (
            tag not in VOID_TAGS and SELF_CLOSING_PATTERN.search(attributes[-2:])
        ):
            builder.end_tag(tag)
        elif tag in RAW_TEXT_END_PATTERNS:
            end = RAW_TEXT_END_PATTERNS[tag].search(html, place)
            place = end.start() if end else len(html)
    builder.add_text(html[place:])
    builder.close_from(0)
    return builder.elements, builder.blocks


class _TreeBuilder:
    """The elements and blocks so far, the ``stack`` of open elements, and for each tag its ``depths`` in the stack."""

    def __init__(self):
        page = Element("body", {}, None, 0)
        page.box = page
        self.elements, self.stack = [page], [page]
        self.blocks: list[TextBlock] = []
        self.fragments: list[tuple[str, Element]] = []
        self.depths: defaultdict[str, list[int]] = defaultdict(list, body=[0])

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_open(("p",))
            self.end_block()
        if tag in IMPLIED_END_TAGS:
            ended, barriers = IMPLIED_END_TAGS[tag]
            self.end_open(ended, self.innermost(barriers))
        elif tag == "a":
            self.end_open(("a",), self.stack[-1].box.depth)
        elif tag == "br":
            self.add_text(" ")
        if tag in VOID_TAGS:
            return
        parent = self.stack[-1]
        values = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        element = Element(tag, values, parent, len(self.blocks), len(self.stack))
        element.box = element if tag in BLOCK_TAGS else parent.box
        element.in_link = parent.in_link or (tag == "a" and "href" in values)
        element.unseen = parent.unseen or tag in NON_CONTENT_TAGS
        self.elements.append(element)
        self.stack.append(element)
        self.depths[tag].append(element.depth)

    def end_tag(self, tag: str) -> None:
        if tag == "br":
            self.add_text(" ")
        if tag in BLOCK_TAGS:
            self.end_block()
        barrier = self.stack[-1].box.depth if tag in FORMATTING_TAGS else 0
        self.end_open(HEADING_TAGS if tag in HEADING_TAGS else (tag,), barrier)

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(OVERSIZED_CHAR_REF_PATTERN.sub("&#65533", text))
        if (
            text
            and not self.stack[-1].unseen
            and (self.fragments or not text.isspace())
        ):
            self.fragments.append((text, self.stack[-1]))

    def innermost(self, tags: Iterable[str]) -> int:
        """The depth of the innermost open element among ``tags``, or 0."""
        return max([self.depths[tag][-1] for tag in tags if self.depths[tag]] or [0])

    def end_open(self, tags: Iterable[str], barrier: int = 0) -> None:
        """End the innermost open element among ``tags``, with all that it holds, if it is deeper than ``barrier``."""
        if (depth := self.innermost(tags)) > barrier:
            self.close_from(depth)

    def close_from(self, depth: int) -> None:
        while len(self.stack) > depth:
            if self.stack[-1].tag in BLOCK_TAGS:
                self.end_block()
            element = self.stack.pop()
            element.last = len(self.blocks)
            self.depths[element.tag].pop()

    def end_block(self) -> None:
        if self.fragments:
            self.blocks.append(TextBlock(self.fragments[0][1].box, self.fragments))
            self.fragments = []

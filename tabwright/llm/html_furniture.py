"""Detect boilerplate elements in a page, such as menus, notices, adverts and reader comments."""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

from tabwright.llm.html_tree import HEADING_TAGS, TextBlock, Element

# Tags, ARIA roles, and class, id or itemprop keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search "
    "toolbar".split()
)
COMMENT_KEYWORDS = frozenset(
    "comment discussion disqus replies reply respond responses".split()
)
BOILERPLATE_KEYWORDS = COMMENT_KEYWORDS | frozenset(
    "ad ads adsbygoogle advert alert aside banner breadcrumb consent cookie copyright foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice overlay pager pagination paywall popup promo rail "
    "recommended related share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Keywords that also match as substrings, e.g. in "usercomments".
BOILERPLATE_STEM_PATTERN = re.compile(
    r"advert|breadcrumb|comment(?!ary)|cookie|footer|menu|navbar|newsletter|sidebar"
)
# Keywords that indicate an article, and the superset that indicates any main content.
POST_KEYWORDS = frozenset("article entry post story".split())
ARTICLE_KEYWORDS = POST_KEYWORDS | frozenset("body content main text".split())
# Prefixes and suffixes of modifier classes, which only describe a state or topic, e.g. "has-sidebar", "comments-open".
MODIFIER_PREFIXES = frozenset("category has is no tag topic with without".split())
MODIFIER_SUFFIXES = frozenset("closed disabled enabled open".split())
# Headings that introduce reader comments, adverts or related stories.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:readers?'? |user )?(?:comments?|replies)|leave a (?:comment|reply)|kommentare|commentaires"
    r"|comentarios|advertisement|related (?:articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
PAGE_TAGS = ("html", "body", "main")


def find_boilerplate(elements: list[Element], blocks: list[TextBlock]) -> set[Element]:
    """Return the boilerplate elements and their descendants.

    Some sites use boilerplate names on a whole-page wrapper, so an element is exempt if it contains most of the
    text and either the title or the first article. If that still removes all content, fall back to accepting
    any main-content container in place of the first article.
    """
    heading_matches = _find_boilerplate_by_heading(blocks)
    flagged = heading_matches | {
        element for element in elements[1:] if _has_boilerplate_name(element)
    }
    offsets = [
        0,
        *accumulate(sum(len(text) for text, _ in block.fragments) for block in blocks),
    ]
    unflagged = [
        element
        for element in elements
        if element not in flagged and element.parent not in heading_matches
    ]
    title_starts = [
        element.first for element in unflagged if element.tag in ("main", "h1")
    ]
    heading_starts = [
        element.first for element in unflagged if element.tag in HEADING_TAGS
    ]

    def collect_boilerplate(content_elements: list[Element]) -> set[Element]:
        content_starts = [content.first for content in content_elements]
        boilerplate: set[Element] = set()
        in_article: set[Element] = set()

        def is_exempt(element: Element) -> bool:
            if is_header(element):
                return _contains_any_block(element, heading_starts) and bool(
                    element in in_article or POST_KEYWORDS & _get_name_tokens(element)
                )
            has_most_text = (
                2 * (offsets[element.last] - offsets[element.first]) > offsets[-1]
            )
            # Comment sections do not count as wrappers, since each comment may be an <article> with its own content.
            can_be_wrapper = (
                element not in heading_matches
                and COMMENT_KEYWORDS.isdisjoint(_get_name_tokens(element))
            )
            return has_most_text and (
                _contains_any_block(element, title_starts)
                or (can_be_wrapper and _contains_any_block(element, content_starts))
            )

        for element in elements[1:]:
            if element.tag in ("article", "main") or element.parent in in_article:
                in_article.add(element)
            if (
                element.parent in boilerplate
                or _is_hidden(element)
                or (element in flagged and not is_exempt(element))
            ):
                boilerplate.add(element)
        return boilerplate

    content_elements = [
        element
        for element in unflagged
        if element.tag == "article" or is_main_content(element)
    ]
    strict_result = collect_boilerplate(
        [element for element in content_elements if element.tag == "article"][:1]
    )
    return (
        collect_boilerplate(content_elements)
        if content_elements and strict_result.issuperset(content_elements)
        else strict_result
    )


def is_header(element: Element) -> bool:
    """Return whether the element's tag, class, id or itemprop marks it as a page or article header."""
    return element.tag == "header" or "header" in _get_name_tokens(element)


def is_main_content(element: Element) -> bool:
    """Return whether the element's tag, role, class, id or itemprop marks it as main content."""
    return "main" in (element.tag, element.attributes.get("role")) or bool(
        ARTICLE_KEYWORDS & _get_name_tokens(element)
    )


def _contains_any_block(element: Element, sorted_indices: list[int]) -> bool:
    return bisect_left(sorted_indices, element.first) < bisect_left(
        sorted_indices, element.last
    )


def _find_boilerplate_by_heading(blocks: list[TextBlock]) -> set[Element]:
    """Return the containers that start with a boilerplate heading such as "12 comments"."""
    containers = set()
    for index, block in enumerate(blocks):
        element = block.box
        if element.tag in HEADING_TAGS and BOILERPLATE_HEADING_PATTERN.fullmatch(
            "".join(text for text, _ in block.fragments)
        ):
            while element.parent and (element.first, element.last) == (
                index,
                index + 1,
            ):
                element = element.parent.box
            if element.first == index and element.tag not in (*PAGE_TAGS, "article"):
                containers.add(element)
    return containers


def _has_boilerplate_name(element: Element) -> bool:
    if (
        element.tag in BOILERPLATE_TAGS
        or element.attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    # On these elements, classes and ids describe the whole page, a heading anchor or syntax highlighting.
    if (
        element.tag in PAGE_TAGS
        or element.tag in HEADING_TAGS
        or element.box.tag == "pre"
    ):
        return False
    return not BOILERPLATE_KEYWORDS.isdisjoint(_get_name_tokens(element))


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    hidden_by_style = "style" in attributes and HIDDEN_STYLE_PATTERN.search(
        attributes["style"]
    )
    return bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or hidden_by_style
    )


def _get_name_tokens(element: Element) -> frozenset[str]:
    get_attribute = element.attributes.get
    return _tokenize_attribute_values(
        get_attribute("class", ""),
        get_attribute("id", ""),
        get_attribute("itemprop", ""),
    )


@lru_cache(maxsize=1024)
def _tokenize_attribute_values(*values: str) -> frozenset[str]:
    tokens: set[str] = set()
    for name in " ".join(values).split():
        words = [word.lower() for word in NAME_TOKEN_PATTERN.findall(name)]
        if MODIFIER_PREFIXES.isdisjoint(words[:1]) and MODIFIER_SUFFIXES.isdisjoint(
            words[-1:]
        ):
            tokens.update(words, BOILERPLATE_STEM_PATTERN.findall(name.lower()))
    return frozenset(tokens)

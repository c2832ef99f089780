"""Extract the main article text from a web page by scoring its DOM tree.

Boilerplate elements are removed first. Each remaining paragraph is scored by length and comma count, and
the score propagates to its ancestors with a weight that decays per level. Container scores are then
penalised by link density. The top-scoring container and its related siblings form the article.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.batches import map_texts
from tabwright.llm.html_furniture import find_boilerplate, is_header, is_main_content
from tabwright.llm.html_tree import HEADING_TAGS, Element, parse_html

# Paragraph and list tags, which contribute to their ancestors' scores but are not scored as containers.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)

MIN_PARAGRAPH_CHARS = 25
CHARS_PER_POINT = 100
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25
TEASER_CHARS = 500
# A sibling must reach SIBLING_SHARE of the top score, and either SIBLING_POINTS or PEER_SHARE of the top score.
SIBLING_SHARE = 0.2
SIBLING_POINTS = 10
PEER_SHARE = 0.6
SIBLING_LINK_DENSITY = 0.25
LINK_LIST_DENSITY = 0.5


def extract_articles(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the article ``text`` and its length in code points, ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document
    order. There is no limit on page length or nesting depth. Null, empty and boilerplate-only pages yield an
    empty string, and score ties go to the earlier container. Rows are processed independently and are not
    deduplicated. Existing ``text`` and ``n_chars`` columns are overwritten; other columns are preserved.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html or "") for html in batch.to_pylist()], pa.string()
        )

    extracted_df = pages.withColumn(
        "text", map_texts(extract_batch, "string", F.col("html"))
    ).drop("html")
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(html: str) -> str:
    """Return the article text of a single HTML page."""
    page = _ParsedPage(html)
    scores = page.container_scores()
    if not scores:
        return ""
    best = page.widen(
        max(scores, key=lambda element: (scores[element], -element.first))
    )
    selected = [
        element
        for element in page.elements
        if element is best or page.belongs_beside(element, best, scores)
    ]
    excluded = page.blocks_in_link_lists(selected)
    indices = (
        index
        for element in selected
        for index in range(element.first, element.last)
        if index not in excluded
    )
    return " ".join(page.texts[index] for index in indices if page.texts[index])


class _ParsedPage:
    """A parsed page with boilerplate text removed, and prefix sums for looking up text and link lengths."""

    def __init__(self, html: str):
        self.elements, self.blocks = parse_html(html)
        boilerplate = find_boilerplate(self.elements, self.blocks)
        self.texts, link_lengths = [], []
        for block in self.blocks:
            fragments = [
                (text, element)
                for text, element in block.fragments
                if element not in boilerplate
            ]
            self.texts.append(" ".join("".join(text for text, _ in fragments).split()))
            link_lengths.append(
                sum(
                    len(" ".join(text.split()))
                    for text, element in fragments
                    if element.in_link
                )
            )
        self._chars = [0, *accumulate(map(len, self.texts))]
        self._linked = [0, *accumulate(link_lengths)]

    def chars(self, element: Element) -> int:
        return self._chars[element.last] - self._chars[element.first]

    def link_density(self, element: Element) -> float:
        return (self._linked[element.last] - self._linked[element.first]) / max(
            self.chars(element), 1
        )

    def container_scores(self) -> dict[Element, float]:
        """Return the positive container scores, boosted for content markup and penalised by link density."""
        nearest_container: dict[Element | None, Element | None] = {None: None}
        for element in self.elements:
            is_container = element.box is element and element.tag not in PARAGRAPH_TAGS
            nearest_container[element] = (
                element if is_container else nearest_container[element.parent]
            )
        raw_scores: dict[Element, float] = defaultdict(float)
        for block, text in zip(self.blocks, self.texts):
            n_commas = text.count(",") + text.count("，")
            block_score = (1 + n_commas + len(text) / CHARS_PER_POINT) * min(
                1, len(text) / MIN_PARAGRAPH_CHARS
            )
            container = nearest_container[block.box] if text else None
            for weight in ANCESTOR_SCORE_WEIGHTS:
                if not container:
                    break
                raw_scores[container] += weight * block_score
                container = nearest_container[container.parent]
        scores = {
            node: self._weighted(node, raw) * (1 - self.link_density(node))
            for node, raw in raw_scores.items()
        }
        return {node: score for node, score in scores.items() if score > 0}

    def widen(self, best: Element) -> Element:
        """Return the ``<article>`` enclosing ``best``, or else its outermost wrapper with no additional text."""
        ancestor = best
        while ancestor and ancestor.tag != "article":
            ancestor = _get_parent_container(ancestor)
        if ancestor:
            return ancestor
        while (
            (parent := _get_parent_container(best))
            and self.chars(parent) == self.chars(best)
            and best.tag != "main"
        ):
            best = parent
        return best

    def belongs_beside(
        self, node: Element, best: Element, scores: dict[Element, float]
    ) -> bool:
        """Return whether ``node`` is a sibling of the best container and part of the same article."""
        is_sibling = node.box is node and _get_parent_container(
            node
        ) is _get_parent_container(best)
        if not is_sibling or self.link_density(node) > SIBLING_LINK_DENSITY:
            return False
        if node.tag == "h1" or (node.tag not in HEADING_TAGS and is_header(node)):
            return node.first < best.first
        same_tag_and_class = node.tag == best.tag and node.attributes.get(
            "class"
        ) == best.attributes.get("class")
        top_score = scores.get(best, SIBLING_POINTS)
        meets_threshold = scores.get(node, 0) >= max(
            SIBLING_SHARE * top_score, min(SIBLING_POINTS, PEER_SHARE * top_score)
        )
        if best.tag in ("article", "main"):
            return same_tag_and_class and meets_threshold
        if node.tag in PARAGRAPH_TAGS:
            return (
                node.tag != "p"
                or self.chars(node) > 80
                or "".join(self.texts[node.first : node.last]).endswith(".")
            )
        return meets_threshold or (
            same_tag_and_class and (node.tag == "section" or "class" in node.attributes)
        )

    def blocks_in_link_lists(self, selected: list[Element]) -> set[int]:
        """Return the block indices of link-heavy lists and containers nested in the selected elements."""
        indices: set[int] = set()
        cursor = selected[0].first
        selected_set = set(selected)
        for element in self.elements:
            is_list = element.tag in ("div", "ol", "section", "table", "ul")
            in_range = cursor <= element.first and element.last <= selected[-1].last
            if (
                is_list
                and in_range
                and self.link_density(element) > LINK_LIST_DENSITY
                and element not in selected_set
            ):
                indices.update(range(element.first, element.last))
                cursor = element.last
        return indices

    def _weighted(self, node: Element, score: float) -> float:
        """Boost the score of a container marked up as an article or, to a lesser degree, as main content."""
        if (node.tag == "article" and not self._is_teaser(node)) or node.attributes.get(
            "itemprop"
        ) == "articleBody":
            return 3 * score + ARTICLE_BONUS
        return 1.5 * score if is_main_content(node) else score

    def _is_teaser(self, element: Element) -> bool:
        """Return whether ``element`` is short and starts with a linked ``h2``-``h6`` heading."""
        first_block = self.blocks[element.first]
        has_linked_heading = (
            first_block.box.tag in HEADING_TAGS - {"h1"}
            and first_block.fragments[0][1].in_link
        )
        return has_linked_heading and self.chars(element) <= TEASER_CHARS


def _get_parent_container(element: Element) -> Element | None:
    return element.parent and element.parent.box

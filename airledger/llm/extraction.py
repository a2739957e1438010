"""Main-text extraction using a minimum graph cut.

A classifier assigns each text block of a page the log-odds of being content, which become the block's source or
sink capacity. Smoothness edges connect blocks that are adjacent or close in the DOM tree. Solving for maximum
flow then gives the labelling that minimises the combined classification and smoothness cost.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.frames import with_struct_fields
from airledger.llm.html_blocks import ARTICLE_ROLES, HEADING_TAGS, Block, Element, Page
from airledger.llm.min_cut import min_cut_source_set
from airledger.llm.texts import map_texts

# Initial feature weights (log-odds), before any training.
PRIOR_WEIGHTS = {
    "bias": -4.0,
    "log_words": 0.5,
    "ends_sentence": 0.5,
    "mostly_links": -10.0,
    "heading": 0.5,
    "headline": 6.0,
    "near_headline": 1.8,
    "in_body": 2.7,
    "in_card": -8.0,
    "notice_wording": -2.0,
}
# Log-odds implied by explicit markup. They are added to the classifier's log-odds and provide the training labels.
FURNITURE_ODDS, ARTICLE_ODDS = -20.0, 3.0
ADJACENT_WEIGHT, SIBLING_WEIGHT = 0.3, 0.7

_CAPACITY_UNITS = 20
# Longer page titles are keyword-stuffed and don't help identify the headline.
_MAX_TITLE_LENGTH = 1_000
_CARD_TAGS = {"article", "div", "li"}
_NO_LABELS = HEADING_TAGS | {"li", "dt", "td", "th"}
_SENTENCE_ENDS = tuple('.!?…。！？"”»')
# Typical wording of legal, cookie and sign-up notices, and of the headings above comments and teasers.
_BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|subscribe|sign up|log in|advertisement|sponsored"
)
_ASIDE_HEADING_PATTERN = re.compile(
    r"(\d+ |reader |leave an? )?(comments?|replies|reply|responses|related( \w+)?|most read|you may also like)[\W\d]*"
)


@dataclass(frozen=True)
class BlockClassifier:
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())


def fit_block_classifier(
    pages: DataFrame,
    sample_pages: int = 1_000,
    max_examples: int = 20_000,
    prior_strength: float = 0.1,
) -> BlockClassifier:
    """Fit the weights to a crawl using logistic regression, L2-regularised towards `PRIOR_WEIGHTS`.

    Pages with explicit article markup provide the labels, so the classifier can handle pages without it. Samples
    about ``sample_pages`` pages and uses at most ``max_examples`` distinct blocks from them. Returns the prior
    weights if there are no training examples.
    """
    sampled_df = pages.filter(
        F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1))) < sample_pages
    )
    labelled_blocks = map_texts(lambda: _label_pages, "array<array<double>>", "html")
    examples_df = (
        sampled_df.select(labelled_blocks.alias("blocks"))
        .select(F.explode("blocks").alias("block"))
        .distinct()
    )
    rows = examples_df.orderBy(F.xxhash64("block")).limit(max_examples).collect()
    if not rows:
        return BlockClassifier()

    training_data = np.array([row.block for row in rows])
    labels = training_data[:, 0]
    features = training_data[:, 1:]
    weights = prior = np.array(BlockClassifier().weights)
    # Scale the gradient by the inverse of an upper bound on the Hessian, so a step never overshoots.
    preconditioner = np.linalg.inv(
        features.T @ features / (4 * len(rows)) + prior_strength * np.eye(len(prior))
    )
    for _ in range(200):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        weights = weights - preconditioner @ (
            features.T @ errors / len(rows) + prior_strength * (weights - prior)
        )
    return BlockClassifier(tuple(weights.tolist()))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Extract the article from ``html`` into ``text``, one line per block, and add ``n_blocks`` and ``n_kept_blocks``.

    The full page is processed. HTML entities are decoded and whitespace within a block is collapsed. Null, empty
    and content-free pages produce an empty string. Ties between equal-cost labellings go to the one with less
    content. Returns one row per input row and does not shuffle.
    """

    def extract_batch(markups: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_article(Page(markup), classifier)
                for markup in markups.to_pylist()
            ]
        )

    return with_struct_fields(
        pages,
        map_texts(
            lambda: extract_batch,
            "text string, n_blocks long, n_kept_blocks long",
            "html",
        ),
    )


class _PageLayout:
    """Locates a page's boilerplate (``furniture``), headline and article body."""

    def __init__(self, page: Page):
        self._page = page
        self.furniture = self._within(self._furniture_roots())
        content_blocks = [
            block for block in page.blocks if block.element not in self.furniture
        ]
        self._headline, self._cards = self._find_headline(content_blocks), self._within(
            self._find_cards(content_blocks)
        )
        self._own_blocks = Counter(block.element for block in content_blocks)
        paragraphs = [
            block
            for block in content_blocks
            if block.link_share < 0.5 and block.element not in self._cards
        ]
        paragraphs = [block for block in paragraphs if block is not self._headline]

        # A paragraph's length counts fully towards its container and half towards the container's parent.
        density = Counter()
        for block in paragraphs:
            density[self.container(block)] += len(block.text)
            density[self.container(block).parent or page.root] += len(block.text) // 2
        region = self._find_region(self._prose(paragraphs), density)
        self._region = self._within({region})
        self.is_marked = region.role in ARTICLE_ROLES
        densest = max(
            (element for element in density if element in self._region),
            key=density.get,
            default=region,
        )
        sibling_key = (densest.parent, densest.tag, densest.names)
        sections = {
            element
            for element in self._region
            if (element.parent, element.tag, element.names) == sibling_key
        }
        self._body = self._within(
            sections if densest.names or densest.tag == "section" else {densest}
        )

        # A region with no article markup that includes a menu spans the whole page, so fall back to the body.
        outside_body = self._region - self._body
        if (
            not self.is_marked
            and sum(
                b.link_share >= 0.5 and b.element in outside_body
                for b in content_blocks
            )
            >= 3
        ):
            self._region = self._body

    def container(self, block: Block) -> Element:
        """Return the element that contains the block and its sibling paragraphs."""
        return (
            block.element
            if self._own_blocks[block.element] > 1
            else block.element.parent or self._page.root
        )

    def features(self, block: Block) -> list[float]:
        """Return the block's feature vector, in `PRIOR_WEIGHTS` order."""
        text, element = block.text, block.element
        return [
            1.0,
            math.log1p(min(len(text) / 6, 60)),
            text.endswith(_SENTENCE_ENDS),
            max(block.link_share - 0.25, 0) / 0.75,
            element.tag in HEADING_TAGS,
            block is self._headline,
            element in self._region,
            element in self._body,
            element in self._cards,
            len(text) < 300 and _BOILERPLATE_PATTERN.search(text.lower()) is not None,
        ]

    def declared_odds(self, block: Block) -> float:
        if block.element in self.furniture:
            return FURNITURE_ODDS
        return ARTICLE_ODDS if self.is_marked and block.element in self._region else 0.0

    def _within(self, roots: set[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self._page.elements:
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _prose(self, blocks: list[Block]) -> dict[Element, float]:
        """Count the non-link characters that the given blocks contribute to each element's subtree."""
        text_lengths = dict.fromkeys(self._page.elements, 0.0)
        for block in blocks:
            text_lengths[block.element] += len(block.text) * (1 - block.link_share)
        for element in self._page.elements[:0:-1]:
            text_lengths[element.parent] += text_lengths[element]
        return text_lengths

    def _furniture_roots(self) -> set[Element]:
        """Return elements whose markup or heading identifies them as boilerplate, excluding article wrappers."""
        page = self._page
        text_lengths = self._prose(page.blocks)
        h1_lengths = self._prose([b for b in page.blocks if b.element.tag == "h1"])
        roots = {
            element
            for element in page.elements
            if element.role in ("furniture", "header")
        }
        seen_parents = set()
        for block in page.blocks:
            if (
                block.element.parent not in seen_parents
                and _ASIDE_HEADING_PATTERN.fullmatch(block.text[:40].lower())
            ):
                roots.add(block.element.parent or page.root)
            seen_parents.add(block.element.parent)

        def wraps_article(element: Element) -> bool:
            if element.tag == "form" and text_lengths[element] > max(
                0.9 * text_lengths[page.root], 200
            ):
                return True
            return (
                h1_lengths[element] > 0
                and text_lengths[element] - h1_lengths[element]
                > text_lengths[page.root] / 2
            )

        return {element for element in roots if not wraps_article(element)}

    def _find_cards(self, content_blocks: list[Block]) -> set[Element]:
        """Find reader comments: similar siblings that all have a short label, such as a name, followed by prose."""
        first_blocks, last_blocks = {}, {}
        for block_by_element, blocks in (
            (first_blocks, content_blocks),
            (last_blocks, content_blocks[::-1]),
        ):
            for block in blocks:
                element = block.element
                while element and element not in block_by_element:
                    block_by_element[element], element = block, element.parent
        text_lengths = self._prose(content_blocks)
        sibling_groups = defaultdict(list)
        for element in first_blocks:
            sibling_groups[
                element.parent, element.tag, re.sub(r"\d", "", element.names)
            ].append(element)

        def is_card(element: Element) -> bool:
            label = first_blocks[element]
            is_label = len(label.text) < 60 and not label.text.endswith(_SENTENCE_ENDS)
            has_body = (
                label is not last_blocks[element]
                and text_lengths[element] > len(label.text) + 10
            )
            return (
                is_label
                and has_body
                and label.element.tag not in _NO_LABELS
                and element.tag in _CARD_TAGS
            )

        return {
            card
            for group in sibling_groups.values()
            if len(group) > 1 and all(map(is_card, group))
            for card in group
        }

    def _find_headline(self, content_blocks: list[Block]) -> Block | None:
        title = self._page.title if len(self._page.title) <= _MAX_TITLE_LENGTH else ""

        def rank_key(block: Block) -> tuple:
            return (
                block.element.in_article,
                block.text in title,
                block.link_share < 0.5,
                len(block.text),
            )

        headings = [
            block for block in content_blocks if block.element.tag in HEADING_TAGS
        ]
        candidates = [
            block
            for block in headings
            if block.element.tag == "h1" or block.text in title
        ]
        return max(candidates, key=rank_key, default=None)

    def _find_region(
        self, text_lengths: dict[Element, float], density: Counter
    ) -> Element:
        """Return the article element enclosing the headline, or else its nearest ancestor with enough text."""
        densest = max(density, key=density.get, default=self._page.root)
        articles = [
            element for element in self._page.elements if element.role in ARTICLE_ROLES
        ]
        region = (
            self._headline.element
            if self._headline
            else max(reversed(articles), key=text_lengths.get, default=densest)
        )
        min_length = min(0.3 * density[densest], 600)
        while (
            region.parent
            and region.role not in ARTICLE_ROLES
            and (region.in_article or text_lengths[region] < min_length)
        ):
            region = region.parent
        return region


def _smoothness_edges(
    blocks: list[Block], layout: _PageLayout
) -> list[tuple[int, int, int]]:
    """Connect each block to the preceding block and to the previous block in the same container.

    Explicit boilerplate gets no edges, so it cannot affect the labels of its neighbours.
    """
    adjacent_capacity, sibling_capacity = (
        int(weight * _CAPACITY_UNITS) for weight in (ADJACENT_WEIGHT, SIBLING_WEIGHT)
    )
    edges, last_index_by_container = [], {}
    for index, block in enumerate(blocks):
        if block.element not in layout.furniture:
            if index and blocks[index - 1].element not in layout.furniture:
                edges.append((index - 1, index, adjacent_capacity))
            if (container := layout.container(block)) in last_index_by_container:
                edges.append(
                    (last_index_by_container[container], index, sibling_capacity)
                )
            last_index_by_container[container] = index
    return edges


def _extract_article(page: Page, classifier: BlockClassifier) -> dict:
    layout = _PageLayout(page)
    logits = [
        math.sumprod(classifier.weights, layout.features(b)) + layout.declared_odds(b)
        for b in page.blocks
    ]
    content_indices = min_cut_source_set(
        [int(logit * _CAPACITY_UNITS) for logit in logits],
        _smoothness_edges(page.blocks, layout),
    )
    text = "\n".join(page.blocks[index].text for index in sorted(content_indices))
    return {
        "text": text,
        "n_blocks": len(page.blocks),
        "n_kept_blocks": len(content_indices),
    }


def _label_pages(markups: pa.Array) -> pa.Array:
    """Return a ``[label, *features]`` training example per block, for each page with explicit article markup."""

    def build_examples(page: Page) -> list[list[float]]:
        layout = _PageLayout(page)
        rows = (
            [layout.declared_odds(b) > 0 and b.link_share < 0.5, *layout.features(b)]
            for b in page.blocks
        )
        return [list(map(float, row)) for row in rows] if layout.is_marked else []

    return pa.array(
        [build_examples(Page(markup)) for markup in markups.to_pylist()],
        pa.list_(pa.list_(pa.float64())),
    )

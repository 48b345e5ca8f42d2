"""Extract the main text of web pages using tag path ratios (based on Wu, Li, Hu and Wu, 2013).

Article paragraphs share a root-to-leaf tag path and, unlike menus, are long and contain punctuation.

1. *Aggregate* the non-link text length and punctuation count of the blocks on each tag path.
2. *Fuse* length per block and punctuation per block into one score per path, down-weighting boilerplate markup.
3. *Smooth* the scores over the DOM tree, so that an element's score reflects its nearest descendants.
4. *Threshold*: select the elements that score close to the maximum, along with all paths through them except
   boilerplate and link lists. This keeps headings, short paragraphs and table cells, whose own ratios are low.
   A selected path applies to the whole page, so text that spans several containers is extracted in full.

Pages are processed independently, in a single pass with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.documents import unpack_row, pack_row
from loanloom.llm.html_blocks import Element, Page

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that hold part of an article and are never treated as its container.
TEXT_PART_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

_PUNCTUATION = re.compile("[.,;:!?…。、，；：！？]")
# Fraction of a container's score that propagates to its parent.
_DECAY = 0.5
# Weights for text outside the page's article or main element, and for text in a wrapper with a boilerplate-like name.
_OUTSIDE_LANDMARK_WEIGHT = 0.05
_BOILERPLATE_WRAPPER_WEIGHT = 0.02
_HEADLINE_WEIGHT = 2.0


def extract_main_text(
    pages: DataFrame, threshold: float = 0.8, max_link_share: float = 0.5
) -> DataFrame:
    """Add a ``text`` column to ``pages`` with the main content of the full-page ``html``, one block per line.

    Character references are decoded and whitespace within a block is collapsed. An element is selected if it reaches
    ``threshold`` times the highest smoothed score. Paths with a link density above ``max_link_share`` are dropped.
    Other paragraphs on the selected tag paths are also kept, unless they are in boilerplate or a link-heavy container.

    Null, empty and boilerplate-only pages produce an empty string. Elements with tied scores are all selected.
    Rows are processed independently, regardless of IDs or duplicates. An existing ``text`` column is replaced, and
    all other columns pass through.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1].")

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                (
                    extract_page_text(html.as_py(), threshold, max_link_share)
                    for html in batch
                ),
                pa.string(),
            )

    text = extract(F.expr("make_valid_utf8(coalesce(html, ''))"))
    return unpack_row(pages.select(pack_row(pages), text.alias("text")), ["text"])


def extract_page_text(
    html: str, threshold: float = 0.8, max_link_share: float = 0.5
) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    path_stats: dict[int, _TagPathStats] = defaultdict(_TagPathStats)
    weights = _compute_markup_weights(page)
    for block in page.blocks:
        if weights[block.element]:
            path_stats[block.element.path].add(block.text, block.link_chars)

    scores = _smooth_container_scores(
        page, {path: stats.fused() for path, stats in path_stats.items()}, weights
    )
    min_score = threshold * max(scores.values(), default=0)
    content = _expand_selection(
        page,
        [
            element
            for element, score in scores.items()
            if score >= min_score and score > 0
        ],
    )
    for element in page.elements:
        if element.parent in content and not element.is_furniture:
            content.add(element)
    content |= _select_by_content_paths(
        page, content, weights, threshold, max_link_share
    )

    def is_prose(element: Element) -> bool:
        return (
            element.tag in HEADING_TAGS
            or path_stats[element.path].link_share <= max_link_share
        )

    return "\n".join(
        block.text
        for block in page.blocks
        if block.element in content and is_prose(block.element)
    )


@dataclass(slots=True)
class _TagPathStats:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0

    def add(self, text: str, link_chars: int) -> None:
        self.blocks += 1
        self.chars += len(text)
        self.link_chars += link_chars
        self.punctuation += len(_PUNCTUATION.findall(text))

    @property
    def link_share(self) -> float:
        return self.link_chars / self.chars

    def fused(self) -> float:
        """Return the length ratio times the log-scaled punctuation ratio, both discounted by link density."""
        length_ratio, punctuation_ratio = (
            total * (1 - self.link_share) / self.blocks
            for total in (self.chars, self.punctuation)
        )
        return length_ratio * math.log(2 + punctuation_ratio)


def _compute_markup_weights(page: Page) -> dict[Element, float]:
    """Weight each element's text based on its markup, from 0 (boilerplate) to 1.

    Layout wrappers can have boilerplate-like names. They are detected by the ``h1`` or landmark they contain, and are
    down-weighted rather than excluded.
    """
    wrappers = set()
    for element in reversed(page.elements):
        if element in wrappers or element.is_landmark or element.tag == "h1":
            wrappers.update((element, element.parent))
    weights = {}
    for element in page.elements:
        weights[element] = weights.get(element.parent, 1.0)
        if element.is_furniture:
            is_wrapper = element in wrappers and element.tag not in (
                "aside",
                "footer",
                "header",
                "nav",
            )
            weights[element] *= _BOILERPLATE_WRAPPER_WEIGHT if is_wrapper else 0
    return {
        element: weight * (1 if element.in_landmark else _OUTSIDE_LANDMARK_WEIGHT)
        for element, weight in weights.items()
    }


def _smooth_container_scores(
    page: Page, path_scores: dict[int, float], weights: dict[Element, float]
) -> dict[Element, float]:
    """Score each container as the sum of its block scores plus the decayed scores of its child containers.

    Children on the same tag path are averaged, so a long list of comments or teasers scores no higher than one item.
    """
    block_scores: dict[Element, list[float]] = defaultdict(list)
    for block in page.blocks:
        block_scores[block.element].append(
            path_scores.get(block.element.path, 0) * weights[block.element]
        )
    parents = {element.parent for element in page.elements}
    h1_parents = {element.parent for element in page.elements if element.tag == "h1"}

    container_scores = {}
    child_scores: dict[Element, dict[int, list[float]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for element in reversed(page.elements):
        score = sum(block_scores[element]) + _DECAY * sum(
            sum(scores) / len(scores) for scores in child_scores[element].values()
        )
        is_paragraph = (
            element.tag == "div"
            and element not in parents
            and len(block_scores[element]) == 1
        )
        if element.tag in TEXT_PART_TAGS or is_paragraph:
            block_scores[element.parent].append(score)
        elif score:
            container_scores[element] = score * (
                _HEADLINE_WEIGHT if element in h1_parents else 1
            )
            child_scores[element.parent][element.path].append(score)
    return container_scores


def _select_by_content_paths(
    page: Page,
    content: set[Element],
    weights: dict[Element, float],
    threshold: float,
    max_link_share: float,
) -> set[Element]:
    """Select the text elements of other containers that have at least one block on a ``content`` tag path.

    Boilerplate and link-heavy containers are excluded. Text placed directly in a cell or container shares its path
    with the page layout, so it must also score at least ``threshold`` times as high as the content on that path.
    """
    containers: dict[Element, Element] = {}
    for element in page.elements:
        containers[element] = (
            containers[element.parent] if element.tag in TEXT_PART_TAGS else element
        )
    path_stats: dict[int, _TagPathStats] = defaultdict(_TagPathStats)
    container_stats: dict[Element, _TagPathStats] = defaultdict(_TagPathStats)
    path_weights: dict[int, float] = defaultdict(float)
    for block in page.blocks:
        element = block.element
        if element in content:
            path_stats[element.path].add(block.text, block.link_chars)
            path_weights[element.path] = max(
                path_weights[element.path], weights[element]
            )
        elif weights[element]:
            container_stats[containers[element]].add(block.text, block.link_chars)

    candidates = [
        block
        for block in page.blocks
        if block.element not in content and weights[block.element]
    ]
    selected_containers = set()
    for block in candidates:
        element = block.element
        container = containers[block.element]
        if (
            element.path in path_stats
            and element.tag not in HEADING_TAGS
            and weights[element] >= path_weights[element.path]
        ):
            block_stats = _TagPathStats()
            block_stats.add(block.text, block.link_chars)
            is_similar = (
                element is not container
                or block_stats.fused() >= threshold * path_stats[element.path].fused()
            )
            if (
                is_similar
                and max(block_stats.link_share, container_stats[container].link_share)
                <= max_link_share
            ):
                selected_containers.add(container)
    return {
        block.element
        for block in candidates
        if containers[block.element] in selected_containers
    }


def _expand_selection(page: Page, selected: list[Element]) -> set[Element]:
    """Expand each selected element to its enclosing article, or to its parent if it has similar siblings."""
    articles, sibling_counts = {}, defaultdict(int)
    for element in page.elements:
        parent_article = None if element.is_furniture else articles.get(element.parent)
        articles[element] = element if element.tag == "article" else parent_article
        sibling_counts[element.parent, element.path] += (
            element.has_class or element.tag == "section"
        )
    return {
        articles[element]
        or (
            element.parent
            if sibling_counts[element.parent, element.path] > 1
            else element
        )
        for element in selected
    }

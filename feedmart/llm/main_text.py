"""Extract the main text of a web page using text-to-tag ratios, following Weninger, Hsu and Han (WWW 2010).

A line's ratio is its content length divided by its tag count. Content excludes link text and *boilerplate*: anything
marked up as a menu, header, footer, sidebar, notice, advert, form or comment. The ratios are smoothed with a
Gaussian kernel and split into two clusters, whose boundary is the threshold for *dense* lines. Dense lines
that share an element form a region, and the region with the most content is the article. It is then expanded to
lines with the same layout, so that headings, lists and short paragraphs are not lost.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmart.llm.html_lines import (
    FLOW_TAGS,
    HEADING_TAGS,
    Block,
    Line,
    parse_html_lines,
)
from feedmart.llm.tasks import annotate, sanitize_text

# Separator characters allowed per link in a menu line.
_SEPARATOR_CHARS = 3


@dataclass(frozen=True)
class ExtractionConfig:
    """Settings for main text extraction.

    Attributes:
        sigma: Standard deviation of the smoothing kernel, in lines.
        menu_links: Minimum number of links for consecutive link-only lines to count as a menu.
        elsewhere: Weight multiplier for text outside the element that a page marks as its content or headline.
    """

    sigma: float = 1.0
    menu_links: int = 3
    elsewhere: float = 0.1


@dataclass(frozen=True, slots=True)
class _BlockContext:
    """A block's context in the DOM tree.

    Attributes:
        furniture: The outermost enclosing boilerplate element.
        article: The enclosing article element.
        region: The nearest enclosing article, or multi-line element that is not a flow element such as a list.
        layout: An id shared by blocks with the same path of tags and classes.
    """

    furniture: Block | None
    article: Block | None
    region: Block
    layout: int


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Extract the article from the full ``html``. Add ``text``, ``n_blocks`` (article lines) and ``n_page_blocks`` (all lines).

    Character references are decoded, all whitespace is collapsed to single spaces, and blocks are space-joined in page
    order. Null, empty or boilerplate-only pages yield empty text, and plain text passes through. Ties between
    regions go to the first one. Rows are processed independently, so duplicate rows get the same text and there is
    no shuffle. Existing columns are preserved unless they share a name with an output column.
    """

    def extract_batch(htmls: pa.Array) -> list[list]:
        results = [extract_main_lines(html, config) for html in htmls.to_pylist()]
        return [
            [" ".join(lines) for lines, _ in results],
            [len(lines) for lines, _ in results],
            [count for _, count in results],
        ]

    return annotate(
        pages,
        "text string, n_blocks int, n_page_blocks int",
        lambda: extract_batch,
        sanitize_text("html"),
    )


def extract_main_lines(
    html: str, config: ExtractionConfig = ExtractionConfig()
) -> tuple[list[str], int]:
    """Return a page's article lines and its total line count."""
    lines, blocks = parse_html_lines(html)
    contexts = _places(lines, blocks)
    eligible = np.array(
        [_is_content(line, contexts[line.block]) for line in lines], bool
    ) & ~_mark_menu_lines(lines, config)
    scores = eligible * np.array(
        [len(line.text) - line.link_chars for line in lines], float
    )
    if not scores.any():
        return [], len(lines)
    scores *= _compute_line_weights(lines, blocks, contexts, scores, config)
    ratios = gaussian_smooth(
        scores / np.array([max(line.tags, 1) for line in lines]), config.sigma
    )
    dense_indices = np.flatnonzero(
        (scores > 0) & (ratios >= cluster_threshold(ratios[scores > 0]))
    )
    start, stop = _find_article_span(
        lines, contexts, {i: scores[i] for i in dense_indices.tolist()}
    )
    preceding_lines = list(compress(lines[:start], eligible))
    body_lines = list(compress(lines[start:stop], eligible[start:stop]))
    intro_lines = (
        []
        if lines[start].block.tag == "h1"
        else _find_headline_and_lead(preceding_lines, contexts)
    )
    return [line.text for line in intro_lines + body_lines], len(lines)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a normalized Gaussian kernel truncated at three standard deviations."""
    radius = math.ceil(3 * sigma)
    kernel = np.exp(-0.5 * np.square(np.arange(-radius, radius + 1) / sigma))
    sums, weights = (
        np.convolve(series, kernel)[radius:-radius]
        for series in (values, np.ones(len(values)))
    )
    return sums / weights


def cluster_threshold(ratios: np.ndarray) -> float:
    """Return the optimal two-cluster boundary. One centroid is fixed at 0 so that a page can be all content."""
    top_sums = np.cumsum(np.sort(ratios)[::-1])
    means = top_sums / np.arange(1, len(ratios) + 1)
    return float(means[np.argmax(top_sums * means)] / 2)


def _places(lines: list[Line], blocks: list[Block]) -> dict[Block, _BlockContext]:
    root = blocks[0]
    wrappers = _find_page_wrappers(lines, blocks)
    layout_ids = {}
    contexts = {root: _BlockContext(None, None, root, 0)}
    for block in blocks[1:]:
        parent_context = contexts[block.parent]
        is_multiline = block.stop - block.start > 1
        is_article = block.role == "article"
        # Treat a nested article element as a comment on the outer article.
        is_comment = (
            block.tag == "article"
            and parent_context.article
            and parent_context.article.start < block.start
        )
        is_flow = block.tag in FLOW_TAGS or (
            block.tag in ("td", "th") and not is_multiline
        )
        layout_key = (parent_context.layout, block.tag, block.classes)
        contexts[block] = _BlockContext(
            parent_context.furniture
            or (
                block
                if (block.is_furniture or is_comment) and block not in wrappers
                else None
            ),
            parent_context.article or (block if is_article else None),
            (
                block
                if is_article or (is_multiline and not is_flow)
                else parent_context.region
            ),
            (
                parent_context.layout
                if is_flow
                else layout_ids.setdefault(layout_key, len(layout_ids) + 1)
            ),
        )
    return contexts


def _find_page_wrappers(lines: list[Line], blocks: list[Block]) -> set[Block]:
    """Find boilerplate false positives, such as a page-wide form, that contain a landmark and most of the text."""
    landmarks = [block for block in blocks if block.role == "main"] or [
        b for b in blocks if b.tag == "h1"
    ][-1:]
    if not landmarks:
        return set()
    char_offsets = np.cumsum(
        [
            0,
            *(
                (
                    0
                    if line.block.tag in HEADING_TAGS
                    else len(line.text) - line.link_chars
                )
                for line in lines
            ),
        ]
    )
    wrappers, block = set(), landmarks[0]
    while block:
        if (
            block.is_furniture
            and block.tag != "header"
            and 2 * (char_offsets[block.stop] - char_offsets[block.start])
            > char_offsets[-1]
        ):
            wrappers.add(block)
        block = block.parent
    return wrappers


def _is_content(line: Line, context: _BlockContext) -> bool:
    """Return whether a line is content rather than boilerplate. A headline in the article's own header is content."""
    if not context.furniture:
        return True
    is_headline = line.block.tag in (
        HEADING_TAGS if context.furniture.tag == "header" else ("h1",)
    )
    return is_headline and context.furniture.parent is context.article


def _mark_menu_lines(lines: list[Line], config: ExtractionConfig) -> np.ndarray:
    """Return a mask of consecutive lines that contain several links and little other text."""

    def is_link_line(line: Line) -> bool:
        non_link_chars = len(line.text) - line.link_chars
        return non_link_chars <= min(
            line.link_chars, _SEPARATOR_CHARS * line.links + line.link_chars // 8
        )

    mask = []
    for is_link_run, run in (
        (is_link_run, list(run)) for is_link_run, run in groupby(lines, is_link_line)
    ):
        mask += [
            is_link_run and sum(line.links for line in run) >= config.menu_links
        ] * len(run)
    return np.array(mask, bool)


def _compute_line_weights(
    lines: list[Line],
    blocks: list[Block],
    contexts: dict[Block, _BlockContext],
    scores: np.ndarray,
    config: ExtractionConfig,
) -> np.ndarray:
    """Compute line weights, penalizing lines outside the main element, all articles, or the headline regions."""
    headlines = (line for line in compress(lines, scores) if line.block.tag == "h1")
    headline_groups = {
        _region_group_key(contexts[line.block].region, contexts) for line in headlines
    }
    headline_regions = [
        block
        for block in blocks
        if _region_group_key(block, contexts) in headline_groups
    ]
    weights = np.ones(len(lines))
    for content_blocks in (
        *(
            [block for block in blocks if block.role == role]
            for role in ("main", "article")
        ),
        headline_regions,
    ):
        is_inside = np.zeros(len(lines), bool)
        for block in content_blocks:
            is_inside[block.start : block.stop] = True
        weights[~is_inside] *= config.elsewhere
    return weights


def _find_article_span(
    lines: list[Line],
    contexts: dict[Block, _BlockContext],
    dense_scores: dict[int, float],
) -> tuple[int, int]:
    """Return the article's half-open line range, given the weighted content length of each dense line."""
    region_scores: Counter[Block] = Counter()
    for i, score in dense_scores.items():
        context = contexts[lines[i].block]
        region_scores[context.article or context.region] += score
    best = max(region_scores, key=region_scores.get)
    if best.role == "article":
        return best.start, best.stop

    layout_ids = {
        context.layout
        for context in (contexts[lines[i].block] for i in dense_scores)
        if context.region is best
    }
    group, ancestor = [
        region
        for region in region_scores
        if _region_group_key(region, contexts) == _region_group_key(best, contexts)
    ], best
    start = min(region.start for region in group)
    stop = max(region.stop for region in group)
    while ancestor.start > start or ancestor.stop < stop:
        ancestor = ancestor.parent
    matching_indices = [
        i
        for i in range(ancestor.start, ancestor.stop)
        if contexts[lines[i].block].layout in layout_ids
    ]
    return matching_indices[0], matching_indices[-1] + 1


def _region_group_key(region: Block, contexts: dict[Block, _BlockContext]) -> object:
    """Return a key that groups a region with its continuations: further sections, or elements of the same class."""
    return (
        contexts[region].layout if region.tag == "section" or region.classes else region
    )


def _find_headline_and_lead(
    preceding_lines: list[Line], contexts: dict[Block, _BlockContext]
) -> list[Line]:
    """Return the headline and any lead lines with the same layout, if they directly precede the article body."""
    for i in reversed(range(len(preceding_lines))):
        if (
            contexts[preceding_lines[i].block].layout
            != contexts[preceding_lines[-1].block].layout
        ):
            break
        if preceding_lines[i].block.tag == "h1":
            return preceding_lines[i:]
    return []

"""Extract the main content of a web page using tag-path ratios (based on Wu, Li, Hu and Wu 2013).

An article's blocks share a few root-to-leaf tag paths that contain long, well-punctuated text.
Text length and punctuation are summed per path and fused into one score, which is weighted by
proximity to the page's main text container and by the tags and attributes on the path. Scores are
smoothed within each layout box and in document order, so that headings, lists and short paragraphs
benefit from the surrounding prose. Blocks that reach a given fraction of the maximum score are
kept as content; no other filter is applied.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from recordflow.llm.html_blocks import HEADING_TAGS, TextBlock, Box, ParsedPage, TagPath
from recordflow.llm.path_roles import classify_paths
from recordflow.llm.texts import make_text_udf, sanitise_text

SCORE_THRESHOLD = 0.4

# Score multipliers applied per content signal and per boilerplate signal on a path, respectively.
CONTENT_BONUS, FURNITURE_WEIGHT = 4, 2**-10
# Score of a block of one or two sentences. An ambiguous element that reaches it gets full weight.
PROSE_SCORE = 160
# Score divisors at a distance of 0, 1, 2 and 3+ boxes. A single box may be just a wrapper.
DISTANCE_PENALTIES = (1, 2, 9, 27)
# Minimum number of links with no other text that form a menu, or of similar boxes that form a record list.
SEVERAL = 3

_LISTING_TAGS = frozenset({"pre", "caption", "th"})
_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。、，；：！？،؛؟।]")


def extract_main_text(
    pages_df: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Add a `text` column with the main content of each page's `html`, one block per line, in order.

    Character references are decoded and whitespace within a block is collapsed to single spaces.
    One `<br>` counts as whitespace; two in a row end the block. A block is kept if its smoothed
    score is at least `threshold` times the maximum; tied paths are all kept. Runtime is linear in
    the page size.

    Rows are processed independently, so duplicates get identical results. Null, empty and
    boilerplate-only pages produce an empty string. An existing `text` column is overwritten; all
    other columns are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> list[str]:
        return [main_text(html, threshold) for html in html_batch.to_pylist()]

    return pages_df.withColumn(
        "text", make_text_udf(extract_batch, pa.string())(sanitise_text("html"))
    )


def main_text(html: str, threshold: float = SCORE_THRESHOLD) -> str:
    page = ParsedPage(html)
    scores = _BlockScorer(page).scores()
    min_score = threshold * max(scores, default=0)
    return "\n".join(
        block.text
        for block, score in zip(page.blocks, scores)
        if 0 < score >= min_score
    )


class _Ratios(NamedTuple):
    """Fused text length and punctuation scores for a whole path and for its average block."""

    fused: float
    per_block: float
    blocks: int

    @classmethod
    def of(cls, blocks: list[TextBlock]) -> "_Ratios":
        """Compute the ratios, excluding link text from the length. Unpunctuated text still scores."""
        length = sum(map(_unlinked_length, blocks))
        punctuation = sum(
            len(_PUNCTUATION_PATTERN.findall(block.text)) for block in blocks
        )
        text_ratio = length / len(blocks)
        punctuation_ratio = punctuation / len(blocks)
        fused = math.sqrt(
            length * text_ratio * (1 + math.sqrt(punctuation * punctuation_ratio))
        )
        return cls(fused, text_ratio * math.sqrt(1 + punctuation_ratio), len(blocks))


class _BlockScorer:
    """Compute content scores for the text blocks of one page."""

    def __init__(self, page: ParsedPage):
        self.page, self.blocks = page, page.blocks
        self.roles = classify_paths(page, _find_headline(page.blocks, page.title))
        non_boilerplate_blocks = [
            block for block in page.blocks if not self.roles[block.path].signs
        ]
        self.headline = _find_headline(non_boilerplate_blocks, page.title)

        # Map each box to its enclosing article and detect record boxes, such as user comments:
        # boxes that are repeated or that start with a bare label, such as an author's name.
        self.articles: dict[Box, Box | None] = {page.boxes[0]: None}
        self.records = {
            a.box for a, b in pairwise(page.blocks) if a.box is b.box and _is_label(a)
        }
        for box in page.boxes[1:]:
            self.articles[box] = (
                box if box.path.tag == "article" else self.articles[box.parent]
            )
            is_repeated = box.path.elements >= SEVERAL or box.parent in self.records
            if is_repeated and box.path.tag != "article":
                self.records.add(box)

        blocks_by_path = _group_blocks(page.blocks, lambda block: block.path)
        self.ratios = {
            path: _Ratios.of(blocks) for path, blocks in blocks_by_path.items()
        }
        self.weights, self.menus = self._weights(), self._menus()

    def scores(self) -> list[float]:
        fused_scores = [
            self.ratios[block.path].fused * self.weights[block] for block in self.blocks
        ]
        # Do not promote boilerplate to content just because the page has nothing else.
        if max(fused_scores, default=0) < 1:
            return []
        penalties = self._penalties(self._centre())
        raw_scores = {
            block: (
                0
                if block in self.menus
                else score * self._bonus(block) / penalties[block.box]
            )
            for block, score in zip(self.blocks, fused_scores)
        }
        # Scores inherited from neighbours are scaled by the block's weight relative to the top-scoring block's.
        top_block_weight = self.weights[max(raw_scores, key=raw_scores.get)] or 1
        relative_weights = {
            block: min(weight / top_block_weight, 1)
            for block, weight in self.weights.items()
        }
        return self._smooth_along_page(
            self._smooth_in_boxes(raw_scores, relative_weights), relative_weights
        )

    def _weights(self) -> dict[TextBlock, float]:
        """Weight each block from 0 to 1 by its path's boilerplate signals or, if ambiguous, its prose score.

        If the headline is in an article, a block outside any article that is the only one on its
        path gets one extra boilerplate signal.
        """
        prose_scores: dict[TagPath | None, float] = defaultdict(float)
        for path, ratios in self.ratios.items():
            if not (role := self.roles[path]).signs:
                prose_scores[role.doubtful] = max(
                    prose_scores[role.doubtful], ratios.per_block
                )
        prose_threshold = min(max(prose_scores.values(), default=0), PROSE_SCORE) or 1
        main_article = self.headline and self.articles[self.headline.box]
        weights = {}
        for block in self.blocks:
            role = self.roles[block.path]
            is_only_block = self.ratios[block.path].blocks == 1
            is_notice = (
                bool(main_article) and is_only_block and not self.articles[block.box]
            )
            confidence = (
                min(prose_scores[role.doubtful] / prose_threshold, 1)
                if role.doubtful and not role.signs
                else 1
            )
            weights[block] = confidence * FURNITURE_WEIGHT ** (role.signs + is_notice)
        return weights

    def _menus(self) -> set[TextBlock]:
        """Return the blocks of link-only (path, box) groups. Inside an article, `SEVERAL` links are required."""
        menus = set()
        for (_, box), blocks in _group_blocks(
            self.blocks, lambda block: (block.path, block.box)
        ).items():
            has_enough_links = sum(block.links for block in blocks) >= (
                SEVERAL if self.articles[box] else 1
            )
            if has_enough_links and not any(block.has_own_words for block in blocks):
                menus.update(blocks)
        return menus

    def _bonus(self, block: TextBlock) -> int:
        return CONTENT_BONUS ** self.roles[block.path].marks

    def _centre(self) -> Box:
        """Return the box with the most text in itself and its near descendants.

        Text is down-weighted if it is far from the headline or spread over many elements, as
        user comments are.
        """
        penalties = self._penalties(self.headline.box) if self.headline else {}
        weighted_lengths = dict.fromkeys(self.page.boxes, 0.0)
        for block in self.blocks:
            weight = (
                self.weights[block] * self._bonus(block) / penalties.get(block.box, 1)
            )
            for box, penalty in zip(_iter_ancestors(block.box), DISTANCE_PENALTIES):
                weighted_lengths[box] += (
                    weight * _unlinked_length(block) / block.box.elements / penalty
                )
        return max(weighted_lengths, key=weighted_lengths.get)

    def _penalties(self, origin: Box) -> dict[Box, int]:
        """Return each box's penalty, based on its tree distance from `origin`."""
        distances = {
            box: distance for distance, box in enumerate(_iter_ancestors(origin))
        }
        for box in self.page.boxes:
            if box not in distances:
                distances[box] = distances[box.parent] + 1
        return {
            box: DISTANCE_PENALTIES[: distance + 1][-1]
            for box, distance in distances.items()
        }

    def _smooth_in_boxes(
        self,
        raw_scores: dict[TextBlock, float],
        relative_weights: dict[TextBlock, float],
    ) -> list[float]:
        """Raise each block's score towards the maximum in its box, unless that is the root box.

        Articles and the headline's box also inherit the scores of their direct child boxes. An
        article propagates its score to all descendants except records. Code and tables also
        inherit from nearby ancestors, to skip over wrapper elements.
        """
        root = self.page.boxes[0]
        box_scores = dict.fromkeys([None, *self.page.boxes], 0.0)
        for block, score in raw_scores.items():
            if block.box is not root:
                box_scores[block.box] = max(box_scores[block.box], score)
        for box in reversed(self.page.boxes[1:]):
            parent_has_headline = self.headline and box.parent is self.headline.box
            if (
                box.parent.path.tag == "article" or parent_has_headline
            ) and box.parent is not root:
                box_scores[box.parent] = max(box_scores[box.parent], box_scores[box])

        def get_context_score(block: TextBlock) -> float:
            is_code_or_table = (
                block.path.tag in _LISTING_TAGS or block.box.path.tag == "td"
            )
            boxes = list(
                islice(_iter_ancestors(block.box), SEVERAL if is_code_or_table else 1)
            )
            if is_code_or_table or block.box not in self.records:
                boxes.append(self.articles[block.box])
            return 0 if block in self.menus else max(map(box_scores.get, boxes))

        return [
            max(score, relative_weights[block] * get_context_score(block))
            for block, score in raw_scores.items()
        ]

    def _smooth_along_page(
        self, scores: list[float], relative_weights: dict[TextBlock, float]
    ) -> list[float]:
        """Fill gaps between higher-scoring blocks, and score each heading by the content that follows it.

        Outside an article, a block that has a link, or is a `div` with a class, role or itemprop,
        is treated as an embed and is not gap-filled.
        """
        prefix_max = accumulate(scores, max)
        suffix_max = reversed(list(accumulate(reversed(scores), max)))
        smoothed = []
        for block, score, context_score in zip(
            self.blocks, scores, map(min, prefix_max, suffix_max)
        ):
            is_embed = block.links or block.path.tag == "div" and block.path.names
            should_fill = self.articles[block.box] or not is_embed
            smoothed.append(
                max(score, relative_weights[block] * context_score)
                if should_fill
                else score
            )

        next_score, next_article = 0.0, None
        for index, block in reversed(list(enumerate(self.blocks))):
            ends_article = self.articles[block.box] not in (None, next_article)
            if block is self.headline:
                smoothed[index], next_score = max(smoothed[index:]), 0.0
            elif block.path.tag in HEADING_TAGS and not ends_article:
                smoothed[index] = relative_weights[block] * next_score
            elif relative_weights[block] >= SCORE_THRESHOLD:
                next_score = smoothed[index]
            next_article = self.articles[block.box]
        return smoothed


def _find_headline(blocks: list[TextBlock], title: str) -> TextBlock | None:
    """Return the longest heading covering at least a third of the title, else the last unlinked `h1`."""
    headings = [block for block in blocks if block.path.tag in HEADING_TAGS]
    title_matches = [
        heading
        for heading in headings
        if 3 * len(heading.text) >= len(title) and heading.text in title
    ]
    if title_matches:
        return max(title_matches, key=lambda heading: len(heading.text))
    unlinked_h1s = (
        heading
        for heading in reversed(headings)
        if heading.path.tag == "h1" and not heading.link_length
    )
    return next(unlinked_h1s, None)


def _is_label(block: TextBlock) -> bool:
    return block.path.tag == "div" and not _PUNCTUATION_PATTERN.search(block.text)


def _iter_ancestors(box: Box | None) -> Iterator[Box]:
    while box:
        yield box
        box = box.parent


def _unlinked_length(block: TextBlock) -> int:
    return max(len(block.text) - block.link_length, 0)


def _group_blocks(
    blocks: list[TextBlock], key: Callable[[TextBlock], Hashable]
) -> dict[Hashable, list[TextBlock]]:
    groups = defaultdict(list)
    for block in blocks:
        groups[key(block)].append(block)
    return groups

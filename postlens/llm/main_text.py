"""Extract the main text of web pages with two-pass block classification (based on Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop word density: body text is long,
with few links and many stop words. Short blocks stay undecided, since these features cannot distinguish a heading
from a button. In the second pass they inherit the label of their nearest decided neighbours.

Semantic markup adjusts the rules where available. Marked menus, footers, adverts and comments are rejected without
scoring, as are blocks outside the titled article. Blocks inside a marked article use looser thresholds.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from postlens.llm.html_blocks import NO_STORY, Block, split_blocks
from postlens.llm.tasks import map_texts

# The most common function words in English, German, French and Spanish, two lines per language.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on are as with be by at this from or an not but have has had were they he
    she we you i his her their its which will would there been can if all so no when what who more about into than
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch es werden aus er hat dass sie
    nach wird bei einer um am sind noch wie einem über einen zum war haben nur oder aber
    de la le et les en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec ou son aux
    elle nous vous mais on sa ses cette l d à
    el y los del las por con una su para al lo como más pero sus ya o este sí porque esta
    entre cuando muy sin sobre
    """.split())

_WORD = re.compile(r"[^\W\d_]+")
_NOTICE = re.compile(r"©|\bcookies\b", re.IGNORECASE)
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:(?:reader )?comments?|replies|responses|leave a \w+|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)


class Label(Enum):
    """A block's first-pass classification. Only ``GOOD`` and ``BAD`` are final."""

    GOOD = "good"
    BAD = "bad"
    NEAR_GOOD = "near good"
    SHORT = "short"


class _Neighbour(NamedTuple):
    shared_depth: int
    is_good: bool
    depth: int


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters. Set ``stop_words`` for other languages."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.05
    high_stop_density: float = 0.15
    max_link_density: float = 0.33
    max_link_density_in_article: float = 0.7

    def judge(self, block: Block) -> Label:
        """Classify a block independently of its neighbours."""
        length = len(block.text)
        in_article = block.in_article
        if block.n_link_chars / length > (
            self.max_link_density_in_article if in_article else self.max_link_density
        ):
            return Label.SHORT if in_article and block.is_title else Label.BAD
        if (
            not in_article
            and length < 2 * self.long_length
            and _NOTICE.search(block.text)
        ):
            return Label.BAD
        if length < self.short_length:
            return Label.SHORT
        words = _WORD.findall(block.text.lower())
        stop_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        if stop_density >= self.high_stop_density and (
            in_article or length >= self.long_length
        ):
            return Label.GOOD
        if (
            in_article
            or block.element.block_tag == "p"
            or stop_density >= self.low_stop_density
        ):
            return Label.NEAR_GOOD
        return Label.BAD if length >= self.long_length else Label.SHORT


def main_text(html: Column | str = "html", rules: BlockRules = BlockRules()) -> Column:
    """Return a column with each full page's content blocks in order, joined by newlines. Requires no shuffle.

    Null, empty and boilerplate-only pages return an empty string. Malformed HTML is parsed on a best-effort basis.
    """
    return map_texts(
        html,
        lambda pages: pa.array(
            [extract_main_text(page, rules) for page in pages.to_pylist()]
        ),
        "string",
    )


def extract_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from one HTML page."""
    blocks = split_blocks(html)
    return "\n".join(
        block.text
        for block in compress(
            blocks, _resolve_undecided(blocks, _classify_blocks(blocks, rules))
        )
    )


def _classify_blocks(blocks: Sequence[Block], rules: BlockRules) -> list[Label]:
    """Return each block's first-pass label. Boilerplate and blocks outside the article are ``BAD``.

    If no block is ``GOOD``, promote the longest one that is ``NEAR_GOOD``, a title or in a marked region.
    """
    boilerplate_mask = _find_boilerplate(blocks)
    labels = [
        Label.BAD if is_boilerplate else rules.judge(block)
        for block, is_boilerplate in zip(blocks, boilerplate_mask)
    ]
    labels = list(_restrict_to_article(blocks, labels))
    candidates = (i for i, label in enumerate(labels) if label is not Label.BAD)
    fallbacks = [
        i
        for i in candidates
        if blocks[i].element.rank or labels[i] is Label.NEAR_GOOD or blocks[i].is_title
    ]
    if fallbacks and Label.GOOD not in labels:
        labels[max(fallbacks, key=lambda i: len(blocks[i].text))] = Label.GOOD
    return labels


def _restrict_to_article(
    blocks: Sequence[Block], labels: Sequence[Label]
) -> Iterator[Label]:
    """Relabel blocks outside the article as ``BAD``, since comments and teasers can look like body text.

    The article spans a title and its body. If either is missing, use the page's highest-ranked marked region.
    """
    elements = [block.element for block in blocks]
    candidates = [i for i, label in enumerate(labels) if label is not Label.BAD]
    top_rank = max((elements[i].rank for i in candidates), default=0)
    title_indices = [
        i for i in candidates if blocks[i].is_title and not elements[i].is_link
    ]
    titled_stories = {elements[i].story for i in title_indices} - {NO_STORY}
    text_indices = [i for i in candidates if not blocks[i].is_heading]
    prose_indices = [i for i in text_indices if elements[i].story in titled_stories]
    if not prose_indices:
        title_containers = (
            set() if titled_stories else {elements[i].container for i in title_indices}
        )
        region_indices = (
            i
            for i in text_indices
            if elements[i].rank == top_rank or elements[i].container in title_containers
        )
        prose_indices = [i for i in region_indices if labels[i] is not Label.SHORT]
    if not title_indices or not prose_indices:
        yield from (
            label if element.rank == top_rank else Label.BAD
            for element, label in zip(elements, labels)
        )
        return

    body_indices = _find_article_body(blocks, prose_indices)
    title_idx = max(
        (i for i in title_indices if i < body_indices[0]), default=body_indices[0]
    )
    body_element = elements[body_indices[0]]
    header_range = (
        range(0)
        if Label.BAD in labels[title_idx : body_indices[0]]
        else range(title_idx, body_indices[0])
    )
    article_range = (
        _article_range(blocks, labels, title_idx, body_indices)
        if title_idx < body_indices[0]
        else range(len(blocks))
    )
    for i, (element, label) in enumerate(zip(elements, labels)):
        if body_element.story in titled_stories:
            in_article = element.story in titled_stories
        else:
            in_article = element.rank == body_element.rank and (
                body_element.story != NO_STORY or i in article_range
            )
        if not in_article and i not in header_range:
            yield Label.BAD
        elif (
            label is Label.SHORT
            and element.block_tag == "p"
            and i > title_idx
            and element.container == body_element.container
        ):
            yield Label.NEAR_GOOD
        else:
            yield label


def _find_article_body(
    blocks: Sequence[Block], prose_indices: Sequence[int]
) -> list[int]:
    """Group ``prose_indices`` by container and return the group with the most text, or the first on a tie."""
    by_container = defaultdict(list)
    for i in prose_indices:
        by_container[blocks[i].element.container].append(i)
    return max(
        by_container.values(),
        key=lambda indices: sum(len(blocks[i].text) for i in indices),
    )


def _article_range(
    blocks: Sequence[Block],
    labels: Sequence[Label],
    title_idx: int,
    body_indices: Sequence[int],
) -> range:
    """Return the block range of the title and body's lowest common ancestor, plus trailing blocks up to body depth."""
    start, end = title_idx, body_indices[-1] + 1
    ancestor_depth = min(block.junction for block in blocks[start + 1 : end])
    while start and blocks[start].junction >= ancestor_depth:
        start -= 1
    while end < len(blocks) and blocks[end].junction >= ancestor_depth:
        end += 1
    while (
        end < len(blocks)
        and labels[end] is not Label.BAD
        and blocks[end].depth <= blocks[body_indices[0]].depth
    ):
        end += 1
    return range(start, end)


def _find_boilerplate(blocks: Sequence[Block]) -> list[bool]:
    """Flag blocks that are marked as boilerplate or follow a heading such as "3 comments" within its section.

    Boilerplate markers that enclose a titled article are part of the page layout and are ignored.
    """
    n_layout_markers = min(
        (
            block.element.n_furniture_marks
            for block in blocks
            if block.is_title and block.in_article
        ),
        default=0,
    )
    mask, section_depth = [], None
    for block in blocks:
        if section_depth is not None and block.junction < section_depth:
            section_depth = None
        if (
            section_depth is None
            and block.is_heading
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            section_depth = block.depth - 1
        mask.append(
            block.element.n_furniture_marks > n_layout_markers
            or section_depth is not None
        )
    return mask


def _resolve_undecided(
    blocks: Sequence[Block], labels: Sequence[Label]
) -> Iterator[bool]:
    """Yield whether to keep each block, resolving undecided blocks from their nearest decided neighbours.

    If the neighbours disagree, near-good blocks and headings above the good neighbour are kept when it is at least as
    close in the DOM tree. When it is strictly closer, short blocks in its parent element are also kept. Inside a marked
    article, one good neighbour is enough, and embedded adverts and link lists are skipped when finding neighbours.
    """
    depth_labels = [
        (b.depth, None if label is Label.BAD and b.in_article else label)
        for b, label in zip(blocks, labels)
    ]
    shared_depths = [block.junction for block in blocks]
    prev_neighbours = _nearest_decided(depth_labels, shared_depths)
    next_neighbours = _nearest_decided(depth_labels[::-1], [0, *shared_depths[:0:-1]])[
        ::-1
    ]
    for block, label, before, after in zip(
        blocks, labels, prev_neighbours, next_neighbours
    ):
        good, other = (before, after) if before.is_good else (after, before)
        if label in (Label.GOOD, Label.BAD):
            yield label is Label.GOOD
        elif before.is_good == after.is_good or block.in_article:
            yield good.is_good
        elif label is Label.NEAR_GOOD or block.is_heading and after.is_good:
            yield good.shared_depth >= other.shared_depth
        else:
            yield good.shared_depth > other.shared_depth and good.shared_depth >= good.depth - 1


def _nearest_decided(
    depth_labels: Sequence[tuple[int, Label | None]], shared_depths: Sequence[int]
) -> list[_Neighbour]:
    """Return the last decided block before each block. The page boundary counts as bad, with no common ancestor."""
    neighbours, last = [], _Neighbour(-1, False, 0)
    for (depth, label), shared_depth in zip(depth_labels, shared_depths):
        last = last._replace(shared_depth=min(last.shared_depth, shared_depth))
        neighbours.append(last)
        if label in (Label.GOOD, Label.BAD):
            last = _Neighbour(depth, label is Label.GOOD, depth)
    return neighbours

"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by length, link density and stop word density.
The second reclassifies the uncertain blocks from their nearest good or bad neighbours (based on
Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora", 2011).

Every visible block goes through both passes. Markup alone never removes a block; it only supplies a
`MarkupHint` that adjusts the thresholds, so a ``div``-only page is classified almost as accurately.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsieve.llm.batches import Columns, map_texts, text_or_empty
from starsieve.llm.page_blocks import (
    HEADINGS,
    Block,
    BoilerplateElement,
    ContentZone,
    extract_blocks,
)

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i if in is it its not of on or she
    that the their there they this to was we were which who will with would you
    au avec ce dans de des du elle en est et il la le les ne nous ou par pas pour que qui se son sur
    un une
    als auch auf aus das dem den der die ein eine er es für ich im ist mit nicht sich sie und von zu
    al como con del el las lo los más no para pero por su una y
    """.split())

# When locating a page's main content, text in an article or under the headline is upweighted by
# the first factor, and text in boilerplate elements is downweighted by the second.
DECLARED_WEIGHT = 4
BOILERPLATE_WEIGHT = 16

_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters.

    A block is good if its length is at least ``long`` and its stop word density is at least
    ``many_stop_words``. It is uncertain if it is shorter than ``short`` or its density is at least
    ``few_stop_words``. It is bad if its link density exceeds ``max_link_density``, or
    ``max_article_link_density`` inside the article. To override a markup hint, a block must be
    ``overriding`` times as long.
    """

    short: int = 70
    long: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.18
    max_link_density: float = 0.33
    max_article_link_density: float = 0.7
    overriding: float = 5
    stop_words: frozenset[str] = STOP_WORDS


class BlockQuality(Enum):
    BAD = "bad"
    SHORT = "short"
    NEAR_GOOD = "near good"
    GOOD = "good"


class MarkupHint(Enum):
    """A block's location in the markup: in boilerplate, outside a titled article, or in the article."""

    FURNITURE = "furniture"
    BESIDE = "beside"
    NONE = "none"
    ARTICLE = "article"


def stop_word_densities(blocks: Sequence[Block], rules: BlockRules) -> list[float]:
    """Return each block's stop word density, or 1 for all if the list doesn't match the language."""
    words = [_WORD.findall(block.text.lower()) for block in blocks]
    counts = [
        sum(map(rules.stop_words.__contains__, block_words)) for block_words in words
    ]
    if 2 * sum(counts) < rules.few_stop_words * sum(map(len, words)):
        return [1.0] * len(blocks)
    return [
        count / max(len(block_words), 1) for count, block_words in zip(counts, words)
    ]


def classify_block(
    block: Block, density: float, hint: MarkupHint, rules: BlockRules
) -> BlockQuality:
    """Classify a block by link density, length and stop word density.

    Articles may contain tables, code and single words, so their blocks skip the stop word check.
    """
    length = len(block.text)
    if hint is MarkupHint.ARTICLE:
        if block.link_density > rules.max_article_link_density and block.tag != "h1":
            return BlockQuality.BAD
        is_text = length >= rules.short or block.tag == "p" or block.tag in HEADINGS
        return BlockQuality.GOOD if is_text else BlockQuality.SHORT
    if block.link_density > rules.max_link_density:
        return BlockQuality.BAD
    is_prose = density >= rules.many_stop_words
    if hint is not MarkupHint.NONE:
        label = (
            BlockQuality.NEAR_GOOD if hint is MarkupHint.BESIDE else BlockQuality.SHORT
        )
        return (
            label
            if is_prose and length >= rules.overriding * rules.long
            else BlockQuality.BAD
        )
    if length < rules.short:
        return BlockQuality.SHORT
    if is_prose and length >= rules.long:
        return BlockQuality.GOOD
    return (
        BlockQuality.NEAR_GOOD if density >= rules.few_stop_words else BlockQuality.BAD
    )


def _get_neighbour_labels(
    labels: Sequence[BlockQuality],
) -> list[tuple[BlockQuality, BlockQuality]]:
    """Return the nearest good or bad label on each side of every block, counting its own label."""

    def forward_fill(sequence: Sequence[BlockQuality]) -> list[BlockQuality]:
        definite = (BlockQuality.GOOD, BlockQuality.BAD)
        default = BlockQuality.BAD
        return [
            *accumulate(
                sequence, lambda acc, x: x if x in definite else acc, initial=default
            )
        ]

    return list(zip(forward_fill(labels)[1:], forward_fill(labels[::-1])[:0:-1]))


def reclassify_by_context(
    blocks: Sequence[Block], labels: Sequence[BlockQuality], hints: Sequence[MarkupHint]
) -> list[bool]:
    """Resolve uncertain blocks from their neighbours and return a keep flag for every block.

    A near-good block needs one good neighbour, and a short heading needs a good one after it. Any
    other short block then needs two, or one inside an article. Page boundaries count as bad. If a
    page has no good block, its near-good blocks and short article blocks are promoted to good so
    that it does not lose all its text.
    """
    resolved = list(labels)
    has_good = BlockQuality.GOOD in labels
    for index, neighbours in enumerate(_get_neighbour_labels(labels)):
        is_short_in_article = (labels[index], hints[index]) == (
            BlockQuality.SHORT,
            MarkupHint.ARTICLE,
        )
        if labels[index] is BlockQuality.NEAR_GOOD or is_short_in_article:
            resolved[index] = (
                BlockQuality.GOOD
                if BlockQuality.GOOD in neighbours or not has_good
                else BlockQuality.BAD
            )
    return [
        after is BlockQuality.GOOD
        and (before is BlockQuality.GOOD or block.tag in HEADINGS)
        for block, (before, after) in zip(blocks, _get_neighbour_labels(resolved))
    ]


def _find_content_wrappers(
    blocks: Sequence[Block], lengths: Sequence[int]
) -> frozenset[BoilerplateElement]:
    """Find apparent boilerplate elements, like a page-wide form, that actually wrap the content."""
    h1_ancestors = {block.furniture for block in blocks if block.tag == "h1"}
    weights = Counter({frozenset(): 0})
    for block, length in zip(blocks, lengths):
        if block.furniture in h1_ancestors or all(
            element.may_wrap for element in block.furniture
        ):
            n_signals = (block.zone is ContentZone.ARTICLE) + (
                block.furniture in h1_ancestors
            )
            penalty = BOILERPLATE_WEIGHT ** len(block.furniture)
            weights[block.furniture] += length * DECLARED_WEIGHT**n_signals / penalty
    return max(weights, key=weights.get)


def get_markup_hints(
    blocks: Sequence[Block], densities: Sequence[float], rules: BlockRules
) -> list[MarkupHint]:
    """Return a hint per block, trusting the markup only where it matches the text distribution."""

    def get_content_length(block: Block, density: float) -> int:
        label = classify_block(block, density, MarkupHint.NONE, rules)
        if block.furniture and block.zone is not ContentZone.ARTICLE:
            return len(block.text) * (label is BlockQuality.GOOD)
        if block.zone:
            return len(block.text) * (
                block.link_density <= rules.max_article_link_density
            )
        return len(block.text) * (label in (BlockQuality.GOOD, BlockQuality.NEAR_GOOD))

    lengths = list(map(get_content_length, blocks, densities))
    wrappers = _find_content_wrappers(blocks, lengths)
    hints = [
        MarkupHint.NONE if block.furniture <= wrappers else MarkupHint.FURNITURE
        for block in blocks
    ]
    candidates = [index for index, hint in enumerate(hints) if hint is MarkupHint.NONE]
    for zone in (ContentZone.ARTICLE, ContentZone.MAIN):
        in_zone = {index for index in candidates if blocks[index].zone >= zone}
        if 2 * sum(lengths[i] for i in in_zone) > sum(lengths[i] for i in candidates):
            outside_hint = (
                MarkupHint.BESIDE
                if any(blocks[i].tag == "h1" for i in in_zone)
                else MarkupHint.NONE
            )
            for index in candidates:
                hints[index] = MarkupHint.ARTICLE if index in in_zone else outside_hint
            break
    return hints


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of the blocks kept after both passes, one block per line."""
    blocks = extract_blocks(html)
    densities = stop_word_densities(blocks, rules)
    hints = get_markup_hints(blocks, densities, rules)
    labels = [
        classify_block(*features, rules) for features in zip(blocks, densities, hints)
    ]
    keep_mask = reclassify_by_context(blocks, labels, hints)
    return "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page's ``html``, without a shuffle.

    HTML that is null, empty or has no content yields an empty string, and long pages are not
    truncated. Null ids and URLs are passed through, and duplicate rows are preserved. Other columns
    are ignored, and an empty input returns no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        html_bytes = batch["text"].cast(pa.large_binary()).to_pylist()
        texts = [
            extract_page_text(html.decode(errors="replace"), rules)
            for html in html_bytes
        ]
        return batch["page_id"], batch["url"], texts

    html_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("text"),
    )
    return map_texts(html_df, extract_batch, "page_id long, url string, text string")

"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

A word's score is its probability of being content and a tag's score is its log probability, so words score positively
and tags negatively. An article is a long run of words separated by low-penalty tags, and a single linear scan finds
the run with the highest total. The probabilities are estimated with Spark from counts over labelled pages. Pages that
declare their article in markup are labelled automatically and serve as training data for those that do not.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, length, lit, pmod, xxhash64

from cabinpulse.llm.batches import with_computed_columns
from cabinpulse.llm.columns import sanitize_text
from cabinpulse.llm.html_blocks import (
    INSIDE,
    LAYOUT_TAGS,
    OUTSIDE,
    PERIPHERAL,
    UNDECLARED,
    Block,
    Page,
)

# A feature is a token's zone, whether its block is mostly link text, and its type: word, inline tag or a specific
# block-level tag. There are at most a few hundred distinct features.
Feature = tuple[str, bool, str]
_WORD, _INLINE = "word", "inline"
_PRIOR_TOKENS = 20
_MENU_LINKS = 3


def _prior(zone: str, in_links: bool, token: str) -> float:
    if zone != UNDECLARED:
        return {INSIDE: 0.99, OUTSIDE: 0.01, PERIPHERAL: 0.2}[zone]
    if in_links:
        return 0.1
    return 0.05 if token.lstrip("/") in LAYOUT_TAGS else 0.9


@dataclass(frozen=True)
class TokenWeights:
    """Per-feature (content, total) counts of labelled tokens. Unseen features fall back to the prior."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def score(self, feature: Feature) -> float:
        content_count, total_count = self.counts.get(feature, (0, 0))
        probability = (content_count + _PRIOR_TOKENS * _prior(*feature)) / (
            total_count + _PRIOR_TOKENS
        )
        # Floor word scores at half the prior, so long text in an unusual zone can win even with skewed training data.
        return (
            max(probability, _prior(*feature) / 2)
            if feature[-1] == _WORD
            else math.log(probability)
        )


def _is_link_heavy(block: Block) -> bool:
    return 2 * block.link_words > block.words


def _gap_features(
    prev_block: Block, block: Block, use_zones: bool = True
) -> list[Feature]:
    """Return features for the tags between two blocks. End tags belong to the previous block, others to the next."""
    return [
        (
            zone if use_zones else UNDECLARED,
            _is_link_heavy(prev_block if tag.startswith("/") else block),
            tag,
        )
        for tag, zone in block.tags_before
    ]


def _block_features(block: Block, use_zones: bool = True) -> dict[Feature, int]:
    zone = block.zone if use_zones else UNDECLARED
    in_links = _is_link_heavy(block)
    word_zone = PERIPHERAL if zone == UNDECLARED and not block.central else zone
    return {
        (word_zone, in_links, _WORD): block.words,
        (zone, in_links, _INLINE): block.inline_tags,
    }


def find_best_region(block_scores: list[float], gap_scores: list[float]) -> slice:
    """Return the contiguous slice of blocks with the highest sum of block scores and the gap scores between them.

    `gap_scores[i]` scores the gap before block i. Ties go to the first slice, and the result is empty if no sum is
    positive.
    """
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, (block_score, gap_score) in enumerate(
        zip(block_scores, gap_scores, strict=True)
    ):
        running_sum += gap_score
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += block_score
        if running_sum > best_sum:
            best_region = slice(start, index + 1)
            best_sum = running_sum
    return best_region


def main_text(html: str, weights: TokenWeights) -> str:
    """Return the text of a page's highest-scoring region, excluding any link menus inside it."""
    blocks = Page(html).blocks()
    scores = [
        sum(weights.score(feature) * n for feature, n in _block_features(block).items())
        for block in blocks
    ]
    gap_scores = [
        sum(map(weights.score, _gap_features(*pair)))
        for pair in pairwise([Block(), *blocks])
    ]
    region, content_blocks = blocks[find_best_region(scores, gap_scores)], []
    for is_link_only, group in groupby(
        region, lambda block: block.links > 0 and not block.has_own_text
    ):
        group = list(group)
        if not is_link_only or sum(block.links for block in group) < _MENU_LINKS:
            content_blocks += group
    return "\n\n".join(block.text for block in content_blocks)


def _labelled_tokens(
    html: str, label: str | None, label_from_markup: bool
) -> Iterator[tuple[Feature, bool, int]]:
    page = Page(html)
    if label_from_markup and not page.declares_article:
        return
    if label_from_markup:
        content_texts = {block.text for block in page.blocks() if block.zone == INSIDE}
    else:
        content_texts = {
            " ".join(paragraph.split()) for paragraph in label.split("\n\n")
        }
    for prev_block, block in pairwise([Block(), *page.blocks(with_furniture=True)]):
        is_content = block.text in content_texts
        # Count each token a second time as if the page had no article markup.
        for use_zones in (True, False):
            for feature in _gap_features(prev_block, block, use_zones):
                yield feature, is_content and prev_block.text in content_texts, 1
            for feature, count in _block_features(block, use_zones).items():
                yield feature, is_content, count


def fit_token_weights(
    pages: DataFrame,
    label: str | None = None,
    max_pages: int = 1000,
    html: str = "html",
) -> TokenWeights:
    """Fit token weights from counts over a uniform, hash-based sample of at most `max_pages` distinct pages.

    The `label` column holds each page's main text, with blocks separated by a blank line, or null for unlabelled pages.
    If `label` is None, labels come from the article declared in the markup, and sampled pages without one are skipped.
    """
    label_col = lit("") if label is None else col(label)
    examples = (
        pages.select(sanitize_text(html), label_col)
        .toDF("html", "label")
        .filter(isnotnull("label"))
    )
    hash_bucket = pmod(xxhash64("html"), lit(max(examples.count(), 1)))
    sample = (
        examples.filter(hash_bucket < max_pages)
        .distinct()
        .orderBy(hash_bucket, "html", "label")
        .limit(max_pages)
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content_counts = Counter()
        total_counts = Counter()
        for page in (page for batch in batches for page in batch.to_pylist()):
            for feature, is_content, count in _labelled_tokens(
                page["html"], page["label"], label is None
            ):
                content_counts[feature] += count * is_content
                total_counts[feature] += count
        if total_counts:
            rows = [
                (*feature, content_counts[feature], count)
                for feature, count in total_counts.items()
            ]
            yield pa.record_batch(
                list(zip(*rows, strict=True)),
                ["zone", "in_links", "token", "content", "total"],
            )

    partial_counts = sample.repartition(1 + max_pages // 250).mapInArrow(
        count_tokens,
        "zone string, in_links boolean, token string, content long, total long",
    )
    totals = (
        partial_counts.groupBy("zone", "in_links", "token")
        .sum("content", "total")
        .collect()
    )
    return TokenWeights({tuple(row[:3]): tuple(row[3:]) for row in totals})


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's main text and an `n_chars` column with its length in code points.

    Scripts, styles, forms and elements marked as a menu, header, footer, sidebar, notice, ad or comment are excluded.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    Ties go to the first region. Null HTML and pages without content produce an empty string. There is no limit on
    page length or nesting depth. Duplicate rows are preserved, and existing `text` and `n_chars` columns are
    overwritten.
    """
    extracted_df = with_computed_columns(
        pages,
        sanitize_text(html),
        "text string",
        lambda batch: [[main_text(page, weights) for page in batch.to_pylist()]],
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))

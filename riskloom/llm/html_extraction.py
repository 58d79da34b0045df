"""Extract the main text of web pages by labelling text blocks with a minimum cut.

A classifier scores each block with its log odds of being content, which set the capacity of its source or sink edge.
Consecutive and sibling blocks are connected by smoothness edges whose weights decrease with tree distance. The
minimum cut therefore keeps an ambiguous block surrounded by content and drops one surrounded by boilerplate.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import sumprod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, length

from riskloom.arrays import sigmoid
from riskloom.llm.batches import append_columns, map_batches, to_valid_utf8
from riskloom.llm.html_blocks import Block, parse_page
from riskloom.llm.html_regions import Layout, Region
from riskloom.llm.min_cut import min_cut_source_side
from riskloom.llm.sampling import bounded_sample
from riskloom.sizing import collect_bounded


class BlockFeatures(NamedTuple):
    """Classifier features for a block, independent of markup naming. All feature values are small integers."""

    constant: float
    length_class: float
    link_quarters: float
    ends_sentence: float
    is_paragraph: float
    is_headline: float
    before_headline: float
    in_body: float
    reads_as_notice: float


# Initial weights and regularization target for training, and the fallback when no page has semantic markup.
PRIOR_WEIGHTS = BlockFeatures(-5.0, 0.3, -1.25, 0.5, 0.5, 7.5, -3.0, 7.0, -7.0)
# Base log odds for each markup region. Block features shift them by at most MAX_FEATURE_LOG_ODDS in either direction.
REGION_LOG_ODDS = {
    Region.FURNITURE: -12,
    Region.OUTSIDE: -4,
    Region.UNMARKED: 0,
    Region.MAIN: 1,
    Region.ARTICLE: 4,
}
MAX_FEATURE_LOG_ODDS = 3

_PRIOR_STRENGTH = 0.02
_CAPACITY_PER_LOG_ODDS = 20
# Matches the start of a copyright line or cookie notice.
_LEGAL_NOTICE_PATTERN = re.compile(
    r"©|copyright (?:©|\(c\)|\d{4})|(?:we|this (?:web)?site) uses? cookies",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockLabeller:
    """Labels blocks as content or boilerplate.

    ``weights`` are the classifier coefficients. ``smoothness`` is the penalty, in log odds, for assigning different
    labels to two adjacent paragraphs.
    """

    weights: BlockFeatures = PRIOR_WEIGHTS
    smoothness: float = 1.5

    def main_text(self, source: str) -> str:
        page = parse_page(source)
        log_odds = [
            REGION_LOG_ODDS[region]
            + min(
                max(sumprod(self.weights, features), -MAX_FEATURE_LOG_ODDS),
                MAX_FEATURE_LOG_ODDS,
            )
            for region, features in _extract_block_features(page.blocks, Layout(page))
        ]
        edges = (
            (u, v, _log_odds_to_capacity(self.smoothness * weight))
            for u, v, weight in _smoothness_edges(page.blocks)
        )
        return "\n".join(
            page.blocks[index].text
            for index in sorted(
                min_cut_source_side([*map(_log_odds_to_capacity, log_odds)], edges)
            )
        )


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller = BlockLabeller()
) -> DataFrame:
    """Add ``text``, the content blocks of each full ``html`` page (one per line), and its length ``n_chars``.

    Null or empty HTML, or a page without an article, yields an empty string. Blocks equally likely to be content or
    boilerplate are dropped. Rows are processed independently, so duplicate rows get the same text. Existing ``text``
    and ``n_chars`` columns are replaced and all others are preserved. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[labeller.main_text(source) for source in html_batch.to_pylist()]]

    extracted = append_columns(
        pages, extract_batch, [to_valid_utf8("html")], "text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def fit_block_labeller(pages: DataFrame, max_pages: int = 2000) -> BlockLabeller:
    """Train the block classifier on ``pages`` (page_id, html), using article and boilerplate markup as labels.

    Samples at most ``max_pages`` ids by hash. Only the counts of the few distinct feature vectors are collected to
    the driver. Falls back to the prior weights if there are no labelled blocks.
    """
    sampled_ids = bounded_sample(pages.select("page_id"), "page_id", max_pages)
    sample = pages.select("page_id", to_valid_utf8("html").alias("html")).join(
        broadcast(sampled_ids), "page_id", "left_semi"
    )
    partial_counts = map_batches(
        sample,
        _count_block_features,
        "shape array<bigint>, is_content boolean, n bigint",
    )
    feature_counts = sorted(
        collect_bounded(
            partial_counts.groupBy("shape", "is_content").sum("n"), "block shapes"
        )
    )
    return BlockLabeller(
        _fit_weights(feature_counts) if feature_counts else PRIOR_WEIGHTS
    )


def _fit_weights(
    feature_counts: Sequence[tuple[BlockFeatures, bool, int]],
) -> BlockFeatures:
    """Fit a logistic regression on (features, label, count) rows, regularized towards ``PRIOR_WEIGHTS``."""
    features, labels, counts = (
        np.array(column, float) for column in zip(*feature_counts, strict=True)
    )
    frequencies = counts / counts.sum()
    weights = np.array(PRIOR_WEIGHTS)
    # Using an upper bound on the log loss Hessian guarantees that every step reduces the loss.
    hessian_bound = (
        features.T * frequencies
    ) @ features / 4 + _PRIOR_STRENGTH * np.eye(len(weights))
    for _ in range(200):
        gradient = features.T @ (
            frequencies * (sigmoid(features @ weights) - labels)
        ) + _PRIOR_STRENGTH * (weights - PRIOR_WEIGHTS)
        weights -= np.linalg.solve(hessian_bound, gradient)
    return BlockFeatures(*weights.tolist())


def _count_block_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[Region, BlockFeatures]] = Counter()
    for batch in batches:
        for source in batch["html"]:
            page = parse_page(source.as_py())
            counts.update(_extract_block_features(page.blocks, Layout(page)))
    if rows := [
        {"shape": [*map(int, features)], "is_content": region is Region.ARTICLE, "n": n}
        for (region, features), n in counts.items()
        if region in (Region.ARTICLE, Region.FURNITURE)
    ]:
        yield pa.RecordBatch.from_pylist(rows)


def _extract_block_features(
    blocks: Sequence[Block], layout: Layout
) -> Iterator[tuple[Region, BlockFeatures]]:
    before_headline = layout.headline is not None
    for block in blocks:
        before_headline &= block is not layout.headline
        features = BlockFeatures(
            constant=1,
            length_class=min((len(block.text) // 16).bit_length(), 6),
            link_quarters=round(4 * block.link_share),
            ends_sentence=block.text.rstrip("\"')”»").endswith(
                (".", "!", "?", "…", "。")
            ),
            is_paragraph=block.element.holder.tag in ("p", "blockquote", "pre"),
            is_headline=block is layout.headline,
            before_headline=before_headline,
            in_body=block.element in layout.body,
            reads_as_notice=block.element.holder.tag != "p"
            and _LEGAL_NOTICE_PATTERN.match(block.text) is not None,
        )
        yield layout.region(block.element), features


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield weighted edges between blocks that should share a label. Adjacent sibling paragraphs have weight 1."""
    last_child_index: dict[object, int] = {}
    for index, block in enumerate(blocks):
        parent = block.element.holder.parent
        if index:
            yield index - 1, index, 0.5 ** max(block.distance - 2, 0)
        if last_child_index.get(parent, index) < index - 1:
            yield last_child_index[parent], index, 0.5
        last_child_index[parent] = index


def _log_odds_to_capacity(odds: float) -> int:
    return round(odds * _CAPACITY_PER_LOG_ODDS)

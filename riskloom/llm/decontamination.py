"""Benchmark decontamination using spaced seeds (Ma, Tromp and Li, 2002), implemented with DataFrame functions.

A seed is the hash of the tokens at a mask's 1 positions, so it tolerates substitutions at the 0 positions.
Benchmark seeds are joined with corpus seeds, and each hit is verified by aligning the two texts token by token.
The corpus is scanned but never shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom import storage
from riskloom.llm.batches import temp_column_name
from riskloom.sizing import broadcast_if_small

# At least one mask matches in any 16-token window with three substitutions, and in any 13-token window with two.
SEED_MASKS = ("11010111", "11110011", "11100010011")

MAX_BROADCAST_TOKENS = 500_000
_PASSAGE_TOKENS = 128
_CHUNK_TOKENS = 2048


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for counting a seed hit as an overlap.

    A hit counts if ``min_matches`` of any ``window`` consecutive tokens match, or if the matches cover at least
    ``min_share`` of the item's tokens and number at least ``min_tokens``. The default masks detect every overlap of
    the first kind, and every item that occurs verbatim.
    """

    window: int = 16
    min_matches: int = 13
    min_share: float = 0.7
    min_tokens: int = 8
    masks: Sequence[str] = SEED_MASKS


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Find the overlapping pairs between ``documents`` (doc_id, text) and ``benchmark`` items (item_id, text).

    Returns one row per pair with doc_id, item_id and, for the best alignment, n_matched (the number of matching
    tokens) and first_token (their start position in the document). Tokens are lower-cased runs of letters and digits.

    The benchmark is broadcast in parts of about ``max_broadcast_tokens``, with one scan of the corpus per part.

    Null and empty texts never match, nor do items with fewer than ``rule.min_tokens`` tokens. Long texts are
    searched in full, in overlapping chunks. Rows that share an id, including null, are reported as one. Other columns
    are ignored, and an empty input produces no rows.
    """
    passages = storage.checkpoint(_split_into_passages(benchmark, rule))
    n_tokens = passages.agg(F.sum(size("passage"))).first()[0] or 1
    n_parts = math.ceil(n_tokens / max_broadcast_tokens)
    chunks = documents.select("doc_id", _token_hashes().alias("tokens")).select(
        "doc_id",
        inline(_pieces("tokens", _CHUNK_TOKENS, _PASSAGE_TOKENS - 1)).alias(
            "chunk_start", "chunk"
        ),
    )
    parts = (
        passages.filter(pmod("passage_key", lit(n_parts)) == part)
        for part in range(n_parts)
    )
    alignments = reduce(
        DataFrame.union, (_align_hits(chunks, part, rule) for part in parts)
    )

    matched = col("matched")
    dense_windows = F.filter(
        matched,
        lambda pos, i: get(matched, i + rule.min_matches - 1) - pos < rule.window,
    )
    meets_coverage = size(matched) >= greatest(
        col("item_tokens") * rule.min_share, lit(rule.min_tokens)
    )
    score = struct(
        size(matched).alias("n_matched"),
        (-col("origin") - get(matched, 0)).alias("earliness"),
    )
    best_scores = alignments.groupBy("doc_id", "item_key").agg(
        F.max(when((size(dense_windows) > 0) | meets_coverage, score)).alias("best")
    )
    items = benchmark.select("item_id", xxhash64("text").alias("item_key")).distinct()
    return (
        best_scores.filter(col("best").isNotNull())
        .join(broadcast_if_small(items), "item_key")
        .groupBy("doc_id", "item_id")
        .agg(F.max("best").alias("best"))
        .select(
            "doc_id",
            "item_id",
            "best.n_matched",
            (-col("best.earliness")).alias("first_token"),
        )
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``contaminated``, the overlap count ``n_items``, and the largest overlap's ``item_id`` and ``n_matched``.

    Ties are broken by the larger item id. All rows are preserved, as are columns that do not share a new column's name.
    """
    key_col = temp_column_name()
    summary_col = temp_column_name()
    largest_overlap = F.max(struct("n_matched", "item_id")).alias("largest")
    overlaps = find_overlaps(documents, benchmark, rule).groupBy(
        col("doc_id").alias(key_col)
    )
    per_document = overlaps.agg(
        struct(count("*").alias("n_items"), largest_overlap).alias(summary_col)
    )
    summary = broadcast_if_small(
        storage.write_table(
            per_document, storage.new_temp_path(documents.sparkSession, "overlaps")
        )
    )
    new_columns = {
        "contaminated": col(summary_col).isNotNull(),
        "n_items": coalesce(col(summary_col)["n_items"], lit(0)),
        "item_id": col(summary_col)["largest"]["item_id"],
        "n_matched": coalesce(col(summary_col)["largest"]["n_matched"], lit(0)),
    }
    return (
        documents.join(summary, col("doc_id").eqNullSafe(col(key_col)), "left")
        .withColumns(new_columns)
        .drop(key_col, summary_col)
    )


def _split_into_passages(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Split the distinct item texts into bounded-length passages that overlap so every window fits within one."""
    items = (
        benchmark.select("text")
        .distinct()
        .select(xxhash64("text").alias("item_key"), _token_hashes().alias("tokens"))
    )
    passage_columns = inline(_pieces("tokens", _PASSAGE_TOKENS, rule.window - 1)).alias(
        "start", "passage"
    )
    passages = items.select(
        "item_key", size("tokens").alias("item_tokens"), passage_columns
    )
    return passages.select(
        xxhash64("item_key", "start").alias("passage_key"),
        "item_key",
        "item_tokens",
        "passage",
    )


def _align_hits(chunks: DataFrame, passages: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return, for each seed hit, the passage's offset in the document and the positions of its matching tokens."""
    span = max(map(len, rule.masks))
    benchmark_seeds = _with_seeds(
        passages, "passage", "passage_place", rule.masks
    ).select(
        "seed",
        "passage_key",
        "passage_place",
        _preceding_context_hash("passage", "passage_place", span).alias("lead_in"),
    )
    # If the texts match from the previous token to the end of the longest mask, an earlier hit has the same alignment.
    is_first_hit = coalesce(
        col("lead_in") != _preceding_context_hash("chunk", "place", span), lit(True)
    )
    hits = (
        _with_seeds(chunks, "chunk", "place", rule.masks)
        .join(broadcast(benchmark_seeds), "seed")
        .filter(is_first_hit)
    )

    offset = col("place") - col("passage_place")
    match_positions = transform(
        "passage", lambda token, pos: when(token == get("chunk", pos + offset), pos)
    )
    return hits.join(broadcast(passages), "passage_key").select(
        "doc_id",
        "item_key",
        "item_tokens",
        (col("chunk_start") + offset).alias("origin"),
        array_compact(match_positions).alias("matched"),
    )


def _with_seeds(
    df: DataFrame, tokens_col: str, pos_col: str, masks: Sequence[str]
) -> DataFrame:
    """Explode to one row per token position and mask. The seed is null where the mask extends past the last token."""
    last_pos = greatest(size(tokens_col) - min(map(len, masks)), lit(0))
    seeds = [
        when(
            col(pos_col) + len(mask) <= size(tokens_col),
            _masked_hash(tokens_col, col(pos_col), mask),
        )
        for mask in masks
    ]
    return df.withColumn(pos_col, explode(sequence(lit(0), last_pos))).withColumn(
        "seed", explode(array(seeds))
    )


def _preceding_context_hash(tokens_col: str, pos_col: str, span: int) -> Column:
    return when(
        col(pos_col) > 0, _masked_hash(tokens_col, col(pos_col) - 1, "1" * (span + 1))
    )


def _masked_hash(tokens_col: str, pos: Column, mask: str) -> Column:
    selected_tokens = (
        get(tokens_col, pos + offset) for offset, bit in enumerate(mask) if bit == "1"
    )
    return xxhash64(lit(int(mask, 2)), *selected_tokens)


def _pieces(tokens_col: str, length: int, overlap: int) -> Column:
    """Split the tokens into overlapping chunks, returned as an array of (start, piece) structs."""
    starts = sequence(
        lit(0), greatest(size(tokens_col) - overlap - 1, lit(0)), lit(length - overlap)
    )
    return transform(
        starts,
        lambda start: struct(
            start.alias("start"), F.slice(tokens_col, start + 1, length).alias("piece")
        ),
    )


def _token_hashes() -> Column:
    words = split(lower(coalesce("text", lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return transform(array_remove(words, ""), lambda word: xxhash64(word))

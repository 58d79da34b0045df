"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for scoring texts by perplexity.

Spark counts the words first, then the highest-order n-grams. Each lower order is derived from the one above it with
one more shuffle, without pruning. Tasks write the counts as sorted hash arrays that scoring tasks memory-map, so
scoring needs no shuffle and only a few totals are collected to the driver. If the model is too large for one worker,
each task instead maps a few shards and serves the lookups shuffled to it, which produces the same scores.

Texts are tokenized on ASCII whitespace, with A to Z lowercased and one end token appended. Each text is left-padded
with enough start tokens to fill the context.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from riskloom import storage
from riskloom.llm.batches import (
    append_columns,
    map_batches,
    offsets_to_parent_indices,
    slice_text_batches,
    temp_column_name,
    to_valid_utf8,
)
from riskloom.llm.count_blocks import (
    BLOCK_SCHEMA,
    MAX_BUFFERED_RECORDS,
    Counts,
    reduce_blocks,
    to_blocks,
)
from riskloom.llm.excerpts import Bundles, TableSubset, digest
from riskloom.llm.hash_arrays import HashArrays, downcast_unsigned
from riskloom.llm.words import Words, hash_columns

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Per-worker memory-mapping limits: about 30 GB, and half of Linux's default maximum number of mappings per process.
MAX_MAPPED_ENTRIES = 5 * 10**9
MAX_MAPPED_SHARDS = 2**15

_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
_END_HASH = 0
_START_ID = 1
_FIRST_WORD_ID = 2
_SLICE_BYTES = 2**21
# Row layout: the n-gram's count, the total count of its successors, and the number of successors with count 1, 2 and 3+.
_ROW_WIDTH = 5


class CountStats(NamedTuple):
    """Statistics of a table's counts: their sum, the number that are positive, and the counts of counts for 1 to 4."""

    total: int
    distinct: int
    n1: int
    n2: int
    n3: int
    n4: int

    def discounts(self) -> np.ndarray:
        """Return the Kneser-Ney discounts for counts of 0, 1, 2 and 3+."""
        n = (0, self.n1, self.n2, self.n3, self.n4)
        if all(n[1:]):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: a vocabulary of word counts and ids, and one n-gram table per order, starting with unigrams."""

    vocabulary: HashArrays | TableSubset
    tokens: CountStats
    tables: Sequence[HashArrays | TableSubset]
    tallies: Sequence[CountStats]

    def score(
        self, documents: DataFrame, max_mapped_entries: int = MAX_MAPPED_ENTRIES
    ) -> DataFrame:
        """Add score columns computed over each document's full ``text``.

        ``score`` is the log10 probability and ``perplexity`` the inverse probability per token. ``base_score`` is the
        log10 probability under a unigram model with add-one smoothing. ``n_tokens`` is the token count, and
        ``n_known`` the number of those tokens seen in training.

        A null or empty text is scored as just the end token. Identical texts get identical scores. Existing columns
        are preserved unless an output column has the same name. ``max_mapped_entries`` controls only where lookups
        run and does not affect the scores.
        """
        tables = [self.vocabulary, *self.tables]
        table_stats = [self.tokens, *self.tallies]
        if _publish_if_within_limits(
            documents.sparkSession, tables, table_stats, max_mapped_entries
        ):
            scored = append_columns(
                documents,
                self._score_batch,
                [to_valid_utf8()],
                _SCORES_SCHEMA,
                _SLICE_BYTES,
            )
        else:
            scored = self._score_from_excerpts(documents)
        return scored.withColumn(
            "perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens"))
        )

    def _score_from_excerpts(self, documents: DataFrame) -> DataFrame:
        order = len(self.tables)
        score_columns = StructType.fromDDL(_SCORES_SCHEMA).names

        def hash_bundle_ngrams(
            bundle: pa.RecordBatch, vocabulary: TableSubset
        ) -> Iterator[np.ndarray]:
            _, ids, offsets = _look_up_words(vocabulary, bundle["text"])
            return _ngram_hashes(_with_start_tokens(ids, offsets, order)[0], order)

        def score_bundle(
            bundle: pa.RecordBatch, vocabulary: TableSubset, *tables: TableSubset
        ) -> list[pa.RecordBatch]:
            scores = replace(self, vocabulary=vocabulary, tables=tables)._score_batch(
                bundle["text"]
            )
            return [
                pa.record_batch([bundle["digest"], *scores], ["digest", *score_columns])
            ]

        bundles = _bundles_with_vocabulary(documents, self.vocabulary).fetch(
            self.tables, hash_bundle_ngrams
        )
        # Materialize this side of the join so adaptive execution can split partitions skewed by a very frequent text.
        scores = storage.checkpoint(
            bundles.apply(score_bundle, f"digest binary, {_SCORES_SCHEMA}")
        )
        join_key = temp_column_name()
        scores_col = temp_column_name()
        scores_by_digest = scores.select(
            col("digest").alias(join_key), struct(score_columns).alias(scores_col)
        )
        joined = documents.join(
            scores_by_digest, digest(to_valid_utf8()) == col(join_key), "left"
        )
        return joined.withColumns(
            {name: col(scores_col)[name] for name in score_columns}
        ).drop(join_key, scores_col)

    def _score_batch(self, texts: pa.Array) -> list[np.ndarray]:
        counts, ids, offsets = _look_up_words(self.vocabulary, texts)
        base_log_probs = np.log10(
            (counts + 1) / (self.tokens.total + self.tokens.distinct + 1)
        )
        model_log_probs = np.log10(
            self._probabilities(*_with_start_tokens(ids, offsets, len(self.tables)))
        )
        token_metrics = ((counts > 0).astype(np.int64), base_log_probs, model_log_probs)
        return [
            np.diff(offsets),
            *(np.add.reduceat(values, offsets[:-1]) for values in token_metrics),
        ]

    def _probabilities(
        self, padded_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Interpolate each order with the one below, starting from a uniform distribution over known words plus unknown."""
        unigram_stats = self.tallies[0]
        probabilities = np.full(len(positions), 1 / (unigram_stats.distinct + 1))
        contexts = np.array(
            [
                [
                    0,
                    unigram_stats.total,
                    unigram_stats.n1,
                    unigram_stats.n2,
                    unigram_stats.distinct - unigram_stats.n1 - unigram_stats.n2,
                ]
            ]
        )
        ngrams = _ngram_hashes(padded_ids, len(self.tables))
        for table, stats, hashes in zip(self.tables, self.tallies, ngrams, strict=True):
            rows = table.look_up(hashes)
            discounts = stats.discounts()
            counts = rows[positions, 0]
            totals = contexts[:, 1]
            mass = (
                counts
                - discounts[np.minimum(counts, 3)]
                + contexts[:, 2:] @ discounts[1:] * probabilities
            )
            np.divide(mass, totals, out=probabilities, where=totals > 0)
            contexts = rows.take(positions - 1, axis=0)
        return probabilities


def fit_language_model(
    documents: DataFrame,
    order: int = 3,
    tokens_per_shard: int = MAX_BUFFERED_RECORDS,
    max_mapped_entries: int = MAX_MAPPED_ENTRIES,
) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens in each ``text`` and write them to new directories in shared storage.

    A null or empty text contributes one end token. Rows are not deduplicated, and other columns are ignored.
    Empty input gives a model that has only the unknown word and assigns every token probability 1. A vocabulary of
    more than ``max_mapped_entries`` words is looked up through a shuffle, which does not affect the counts.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    texts = documents.select(to_valid_utf8().alias("text"))

    vocabulary = HashArrays.create(
        spark, "vocabulary", max(texts.rdd.getNumPartitions(), 1), 2
    )
    blocks = map_batches(
        texts, partial(_count_words, vocabulary.n_shards), BLOCK_SCHEMA
    )
    reduce_blocks(
        blocks, vocabulary.n_shards, 1, 1, partial(_store_words, vocabulary)
    ).count()
    (token_stats,) = _compute_count_stats(spark, [vocabulary])

    n_shards = max(math.ceil(token_stats.total / tokens_per_shard), vocabulary.n_shards)
    widths = {n: 1 if n == order else _ROW_WIDTH for n in range(1, order + 1)}
    tables = {
        n: HashArrays.create(spark, f"{n}-grams", n_shards, width)
        for n, width in widths.items()
    }
    if _publish_if_within_limits(
        spark, [vocabulary], [token_stats], max_mapped_entries
    ):
        blocks = map_batches(
            texts, partial(_count_ngrams, vocabulary, order, n_shards), BLOCK_SCHEMA
        )
    else:
        blocks = _bundles_with_vocabulary(texts, vocabulary).apply(
            partial(_count_bundle_ngrams, order, n_shards), BLOCK_SCHEMA
        )
    for n in reversed(tables):
        blocks = reduce_blocks(
            blocks, n_shards, n, widths[n], partial(_store_ngrams, tables[n])
        )
    blocks.count()
    return LanguageModel(
        vocabulary,
        token_stats,
        [*tables.values()],
        _compute_count_stats(spark, [*tables.values()]),
    )


def _publish_if_within_limits(
    spark: SparkSession,
    tables: Sequence[HashArrays],
    table_stats: Sequence[CountStats],
    max_entries: int,
) -> bool:
    """Publish the tables to all workers if they fit the memory-mapping limits, and return whether they were published."""
    n_entries = sum(stats.distinct for stats in table_stats)
    n_shards = sum(table.n_shards for table in tables)
    if n_entries > max_entries or n_shards > MAX_MAPPED_SHARDS:
        return False
    for table in tables:
        table.publish(spark)
    return True


def _bundles_with_vocabulary(documents: DataFrame, vocabulary: HashArrays) -> Bundles:
    bundles = Bundles.of(documents.select(to_valid_utf8().alias("text")))
    return bundles.fetch(
        [vocabulary], lambda bundle: [hash_columns([_tokenize(bundle["text"])[1]])]
    )


def _count_words(
    n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> Counts:
        codes, unique_hashes, _ = _tokenize(batch["text"])
        return Counts([unique_hashes], [downcast_unsigned(np.bincount(codes))])

    return to_blocks(
        map(count_batch, slice_text_batches(batches, _SLICE_BYTES)), n_shards
    )


def _store_words(vocabulary: HashArrays, shard: int, words: Counts) -> list[Counts]:
    """Assign word ids and write one vocabulary shard.

    Frequent words get small ids, which compress well. Ids are interleaved across shards, so no coordination is needed.
    """
    (counts,) = words.values
    ids = np.empty(words.size, np.int64)
    frequency_order = np.lexsort([*words.keys, counts])[::-1]
    ids[frequency_order] = (
        np.arange(words.size) * vocabulary.n_shards + shard + _FIRST_WORD_ID
    )
    vocabulary.write_shard(shard, hash_columns(words.keys), [counts, ids])
    return []


def _count_ngrams(
    vocabulary: HashArrays, order: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> Counts:
        return _ngram_occurrences(
            vocabulary, order, batch["text"], np.ones(len(batch), np.uint8)
        )

    return to_blocks(
        map(count_batch, slice_text_batches(batches, _SLICE_BYTES)), n_shards
    )


def _count_bundle_ngrams(
    order: int, n_shards: int, bundle: pa.RecordBatch, vocabulary: TableSubset
) -> Iterator[pa.RecordBatch]:
    return to_blocks(
        [
            _ngram_occurrences(
                vocabulary,
                order,
                bundle["text"],
                downcast_unsigned(bundle["copies"].to_numpy()),
            )
        ],
        n_shards,
    )


def _ngram_occurrences(
    vocabulary: HashArrays | TableSubset,
    order: int,
    texts: pa.Array,
    text_counts: np.ndarray,
) -> Counts:
    """Return the n-gram ending at each token, weighted by the number of times its text occurs."""
    _, ids, offsets = _look_up_words(vocabulary, texts)
    padded_ids, positions = _with_start_tokens(ids, offsets, order)
    return Counts(
        [padded_ids[positions - lag] for lag in reversed(range(order))],
        [text_counts.repeat(np.diff(offsets))],
    )


def _store_ngrams(table: HashArrays, shard: int, ngrams: Counts) -> list[Counts]:
    """Write one n-gram shard and return its partial counts for the next lower order.

    Each n-gram adds to the continuation count of its suffix and to the successor statistics of its prefix.
    """
    table.write_shard(shard, hash_columns(ngrams.keys), ngrams.values)
    if len(ngrams.keys) == 1:
        return []
    is_observed = ngrams.values[0] > 0
    keys = [column[is_observed] for column in ngrams.keys]
    counts = ngrams.values[0][is_observed]
    ones = np.ones(len(counts), np.uint8)
    zeros = np.zeros(len(counts), np.uint8)
    return [
        Counts(keys[1:], [ones, zeros, zeros, zeros, zeros]),
        Counts(
            keys[:-1],
            [
                zeros,
                counts,
                ones * (counts == 1),
                ones * (counts == 2),
                ones * (counts > 2),
            ],
        ),
    ]


def _compute_count_stats(
    spark: SparkSession, tables: Sequence[HashArrays]
) -> list[CountStats]:
    """Compute the count statistics of each table. All tables must have the same number of shards."""

    def compute_shard_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for table_no, table in enumerate(tables):
                shard = table.reopened().shard(shard_id)
                counts, row_frequencies = shard.rows[:, 0].astype(
                    np.int64
                ), np.bincount(shard.codes, minlength=len(shard.rows))
                stats = CountStats(
                    *(
                        int(row_frequencies @ values)
                        for values in (
                            counts,
                            counts > 0,
                            *(counts == k for k in range(1, 5)),
                        )
                    )
                )
                yield pa.RecordBatch.from_pylist(
                    [{"table_no": table_no, **stats._asdict()}]
                )

    schema = ", ".join(f"`{name}` bigint" for name in ("table_no", *CountStats._fields))
    totals = (
        map_batches(spark.range(tables[0].n_shards), compute_shard_stats, schema)
        .groupBy("table_no")
        .sum(*CountStats._fields)
    )
    return [CountStats(*row[1:]) for row in sorted(totals.collect())]


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's index into the unique hashes, the unique hashes, and the token offsets of the texts."""
    words = Words.of(texts)
    codes, unique_hashes = pd.factorize(
        np.insert(words.hashes(), words.offsets[1:], _END_HASH)
    )
    return codes, unique_hashes, words.offsets + np.arange(len(words.offsets))


def _look_up_words(
    vocabulary: HashArrays | TableSubset, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's count and id (both 0 if out of vocabulary), and the token offsets of the texts."""
    codes, unique_hashes, offsets = _tokenize(texts)
    counts, ids = vocabulary.look_up(hash_columns([unique_hashes])).T
    return counts[codes], downcast_unsigned(ids)[codes], offsets


def _ngram_hashes(padded_ids: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For each n from 1 to ``order``, yield the hashes of the n-grams ending at each position."""
    columns: list[np.ndarray] = []
    for lag in range(order):
        columns.insert(0, np.roll(padded_ids, lag))
        yield hash_columns(columns)


def _with_start_tokens(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with start tokens, and return the flat id array and the positions of the original tokens."""
    positions = np.arange(len(ids)) + (offsets_to_parent_indices(offsets) + 1) * (
        order - 1
    )
    padded_ids = np.full(positions[-1] + 1, _START_ID, ids.dtype)
    padded_ids[positions] = ids
    return padded_ids, positions

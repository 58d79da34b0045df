"""Toxicity scoring with a factorization machine over hashed terms.

Terms are words and their stems, and a term's feature value increases with its density in the text. In addition to
per-term weights, the model learns pairwise interactions, such as an insult co-occurring with the name of a group.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, log, when

from riskloom.llm.batches import (
    append_columns,
    map_batches,
    offsets_to_parent_indices,
    slice_text_batches,
    get_bytes_and_offsets,
    to_valid_utf8,
)
from riskloom.llm.factorization_machine import (
    VALUE_STEP,
    FactorizationMachine,
    FitSettings,
)
from riskloom.llm.sampling import bounded_sample
from riskloom.llm.scratch import Scratch
from riskloom.llm.words import NOT_SPACE_OR_PUNCTUATION, Words

STEM_BYTES = (4, 5, 6, 7, 8)
# Term density is measured per passage. The passage count is capped so that very long texts do not dilute abuse.
PASSAGE_WORDS = 200
MAX_PASSAGES = 10
# G-test critical value: a term independent of the label exceeds it with probability 0.005.
MIN_EVIDENCE = 7.9
# Latin-1, general and CJK punctuation, and emoji.
_UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}\x{1f300}-\x{1faff}]"
)
_COUNTING_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term hashes and the factorization machine trained on them."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score``, the toxicity probability of the full ``text``, and ``predicted``, 1 if ``score >= threshold``.

        The score depends only on the text. Null or empty text is scored as text with no known terms. Other columns
        are preserved unless they share a name with an output column. No shuffle is required.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [
                self.machine.probabilities(
                    *_extract_term_features(self.terms, texts), len(texts)
                )
            ]

        scored = append_columns(
            documents, score_batch, [to_valid_utf8()], "score double"
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 1024,
    n_common_terms: int = 64,
    settings: FitSettings = FitSettings(),
) -> ToxicityModel:
    """Fit a toxicity model on the ``documents`` (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, toxic).

    At most ``max_examples`` labelled rows are sampled by a hash of the id. Spark counts their terms and selects the
    ``max_terms`` most predictive, plus the ``n_common_terms`` most frequent, which may matter only in interactions.
    The driver collects one byte per example and selected term: 33 MB with the defaults, regardless of text length.

    Rows with a null id or any other label value are ignored. A document with multiple labels is toxic if any label is
    1, and identical texts are deduplicated. With no training examples, every text scores 0.5.
    """
    valid_labels = labels.where(
        col("toxic").cast("int").isin(0, 1) & col("doc_id").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sample = bounded_sample(
        doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        max_examples,
    )
    labelled = documents.select("doc_id", to_valid_utf8().alias("text")).join(
        broadcast(sample), "doc_id"
    )

    with Scratch("toxicity") as scratch:
        examples = scratch.write(
            labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        terms = _select_terms(examples, max_terms, n_common_terms, scratch)
        packed = map_batches(
            examples, partial(_pack_examples, terms), "levels binary, toxic int"
        ).toArrow()

    packed = packed.sort_by([("levels", "ascending"), ("toxic", "ascending")])
    levels = get_bytes_and_offsets(packed["levels"].combine_chunks())[0].reshape(
        len(packed), len(terms)
    )
    return ToxicityModel(
        terms, FactorizationMachine.fit(levels, packed["toxic"].to_numpy(), settings)
    )


def _select_terms(
    examples: DataFrame, max_terms: int, n_common_terms: int, scratch: Scratch
) -> np.ndarray:
    n_examples, n_toxic = examples.agg(
        F.count("*"), count_if(col("toxic") == 1)
    ).first()
    if n_toxic in (0, n_examples):
        return np.empty(0, np.int64)
    partial_counts = map_batches(
        examples, _count_terms, "term bigint, n bigint, n_toxic bigint"
    )
    totals = ((F.sum(name) * VALUE_STEP).alias(name) for name in ("n", "n_toxic"))
    counts = scratch.write(
        partial_counts.groupBy("term").agg(*totals).where(col("n") > 1)
    )

    freq, toxic_freq = col("n"), col("n_toxic")
    split_loglik = _log_likelihood(toxic_freq, freq) + _log_likelihood(
        n_toxic - toxic_freq, n_examples - freq
    )
    g_statistic = 2 * (split_loglik - _log_likelihood(lit(n_toxic), lit(n_examples)))
    is_predictive = (g_statistic >= MIN_EVIDENCE) & (
        toxic_freq * n_examples > freq * n_toxic
    )
    predictive_terms = (
        counts.where(is_predictive).orderBy(g_statistic.desc(), "term").limit(max_terms)
    )
    common_terms = counts.orderBy(freq.desc(), "term").limit(n_common_terms)
    return np.unique(
        predictive_terms.union(common_terms).select("term").toArrow()["term"].to_numpy()
    )


def _log_likelihood(n_toxic: Column, n: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``n`` labels at their observed toxic rate."""
    return sum(
        when(count > 0, count * log(count / n)).otherwise(0.0)
        for count in (n_toxic, n - n_toxic)
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield document frequencies in ``VALUE_STEP`` units. Less than one occurrence per passage counts fractionally."""
    for batch in slice_text_batches(batches, _COUNTING_SLICE_BYTES):
        rows, hashes, n_words = _extract_terms(batch["text"])
        codes, terms = pd.factorize(hashes)
        rows, codes, levels = _term_frequency_levels(rows, codes, n_words)
        levels, labels = (
            np.minimum(levels, 1 / VALUE_STEP),
            batch["toxic"].to_numpy()[rows],
        )
        n, n_toxic = (
            np.bincount(codes, weights).astype(np.int64)
            for weights in (levels, levels * labels)
        )
        yield pa.record_batch({"term": terms, "n": n, "n_toxic": n_toxic})


def _pack_examples(
    terms: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        rows, features, levels = _extract_term_features(terms, batch["text"])
        matrix = np.zeros((len(batch), len(terms)), np.uint8)
        matrix[rows, features] = levels
        yield pa.record_batch(
            {
                "levels": pa.array(map(bytes, matrix), pa.binary()),
                "toxic": batch["toxic"],
            }
        )


def _extract_term_features(
    terms: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and quantized frequency of each known term in each text."""
    rows, hashes, n_words = _extract_terms(texts)
    features = pd.Index(terms).get_indexer(hashes)
    in_vocab = np.flatnonzero(features >= 0)
    return _term_frequency_levels(rows[in_vocab], features[in_vocab], n_words)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every term occurrence, and the word count of each text."""
    words = Words.of(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        ),
        NOT_SPACE_OR_PUNCTUATION,
    )
    text_indices = offsets_to_parent_indices(words.offsets)
    stems = [words.stems(n_bytes) for n_bytes in STEM_BYTES]
    rows = np.concatenate(
        [text_indices, *(text_indices[word_indices] for word_indices, _ in stems)]
    )
    hashes = np.concatenate([words.hashes(), *(hashes for _, hashes in stems)])
    return rows, hashes.view(np.int64), np.diff(words.offsets)


def _term_frequency_levels(
    rows: np.ndarray, codes: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text, term) pairs with their term frequencies quantized in ``VALUE_STEP`` units.

    Before quantization, one occurrence per passage has the value 1, and the value saturates at 2.
    """
    pairs, counts = np.unique(rows << 32 | codes, return_counts=True)
    rows, codes = pairs >> 32, pairs & (2**32 - 1)
    density = counts / np.clip(n_words / PASSAGE_WORDS, 1, MAX_PASSAGES)[rows]
    return rows, codes, (2 * density / (1 + density) / VALUE_STEP).astype(np.uint8)

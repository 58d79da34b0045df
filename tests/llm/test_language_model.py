import math
import random
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from riskloom.llm import excerpts, hash_arrays, queries_sql
from riskloom.llm.hash_arrays import HashArrays, hash_to_shard
from riskloom.llm.language_model import FALLBACK_DISCOUNTS, fit_language_model
from riskloom.llm.queries import language_model_scores
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    get_physical_plan,
    make_words,
)

START, END = "< s>", "< /s>"


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.followers = defaultdict(list)
        for counts in self.counts.values():
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)
        self.discounts = {
            n: self.estimate_discounts(Counter(counts.values()))
            for n, counts in self.counts.items()
        }

    @staticmethod
    def estimate_discounts(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = (
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            )
            if min(discounts) > 0:
                return (0, *discounts)
        return (0, *FALLBACK_DISCOUNTS)

    def ngrams(self, text):
        lowercased = (text or "").encode().lower().decode()
        tokens = (
            [START] * (self.order - 1) + re.findall(r"[^ \t-\r]+", lowercased) + [END]
        )
        return zip(*(tokens[start:] for start in range(self.order)))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        successor_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not successor_counts:
            return lower_order_prob
        count = self.counts[len(ngram)][ngram]
        discount_mass = sum(discounts[min(c, 3)] for c in successor_counts)
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(successor_counts)

    def score(self, text):
        return sum(
            n * math.log10(self.probability(ngram))
            for ngram, n in Counter(self.ngrams(text)).items()
        )


def make_zipf_texts(count):
    rng = random.Random(5)
    vocabulary = ["The", "the", "É", "é", "x" * 40, "x" * 39 + "y", *make_words(1, 600)]
    weights = [1 / rank**1.1 for rank in range(1, len(vocabulary) + 1)]
    return [
        rng.choice(" \n\t").join(rng.choices(vocabulary, weights, k=rng.randint(0, 40)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("order", "tokens_per_shard"),
    [(1, 150_000), (3, 150_000), (3, 25_000), (4, 150_000)],
)
def test_scores_match_reference_model(spark, order, tokens_per_shard):
    texts = [
        None,
        "",
        "a b \0",
        "the é " * 200_000,
        "twice over",
        "twice over",
        *make_zipf_texts(260),
    ]
    train_texts = texts[:200]
    model = fit_language_model(
        make_documents(spark, enumerate(train_texts), "shard"), order, tokens_per_shard
    )
    scored_df = model.score(
        make_documents(spark, enumerate(texts), "score", "n_tokens")
    )
    actual = collect_by_id(scored_df)
    reference = ReferenceKneserNey(train_texts, order)

    assert [actual[n].score for n in range(len(texts))] == pytest.approx(
        [reference.score(text) for text in texts], rel=1e-9
    )
    assert actual[0].n_tokens == 1 and actual[0].perplexity == pytest.approx(
        10 ** -actual[0].score
    )
    assert reference.discounts[1][
        1:
    ] != FALLBACK_DISCOUNTS and "Exchange" not in get_physical_plan(scored_df)


@pytest.mark.parametrize(
    "context", [(START, START), ("the", "the"), ("unseen", "the"), ("unseen", "unseen")]
)
def test_reference_model_probabilities_sum_to_one(context):
    reference = ReferenceKneserNey(make_zipf_texts(100), 3)
    assert sum(
        reference.probability(context + word)
        for word in [*reference.counts[1], ("unseen",)]
    ) == pytest.approx(1)


@pytest.mark.parametrize("limit", [{}, {"max_mapped_entries": -1}])
def test_model_fitted_on_empty_input_can_score_documents(spark, limit):
    model = fit_language_model(make_documents(spark, []), **limit)
    (row,) = model.score(
        make_documents(spark, [(None, "two words")]), **limit
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert model.score(make_documents(spark, []), **limit).collect() == []


def test_model_too_large_to_memory_map_returns_same_scores(spark, monkeypatch):
    texts = [None, "", "the é " * 20_000, *["many copies"] * 300, *make_zipf_texts(150)]
    documents_df = make_documents(
        spark,
        [*enumerate(texts), (None, "no id")],
        "score",
        "bundle",
        "digest",
        "copies",
    )
    train_df = documents_df.filter("doc_id < 400")
    mapped_df = fit_language_model(train_df).score(documents_df)

    monkeypatch.setattr(hash_arrays, "MOUNTED_SCHEMES", ())
    monkeypatch.setattr(excerpts, "BUNDLE_BYTES", 20_000)
    model = fit_language_model(train_df, tokens_per_shard=1300, max_mapped_entries=100)
    routed_df = model.score(documents_df, max_mapped_entries=100)
    assert (
        Counter(routed_df.collect()) == Counter(mapped_df.collect())
        and routed_df.dtypes == mapped_df.dtypes
    )
    assert model.tables[0].n_shards > excerpts.SHARDS_PER_SECTION
    assert not any(arrays.is_published for arrays in (model.vocabulary, *model.tables))


def test_remote_model_is_memory_mapped_from_copies_distributed_by_spark(
    spark, monkeypatch
):
    monkeypatch.setattr(hash_arrays, "MOUNTED_SCHEMES", ())
    texts = make_zipf_texts(20)
    documents_df = make_documents(spark, enumerate(texts))
    model = fit_language_model(documents_df, order=2)
    actual = collect_by_id(model.score(documents_df))
    reference = ReferenceKneserNey(texts, 2)
    assert not model.vocabulary.is_mounted
    assert [actual[n].score for n in range(20)] == pytest.approx(
        [reference.score(text) for text in texts]
    )


def test_hash_arrays_are_memory_mapped_and_match_only_stored_hashes(tmp_path):
    hashes = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    stored_hashes = hashes[:100_000]
    values = np.arange(1, 100_001) * 2**20
    table = HashArrays(tmp_path.as_uri(), 3, 1)
    for shard in (0, 1, 2, 2):
        shard_mask = hash_to_shard(stored_hashes, 3) == shard
        table.write_shard(shard, stored_hashes[shard_mask], [values[shard_mask]])
    assert np.array_equal(table.look_up(hashes)[:, 0], np.r_[values, np.zeros(100_000)])
    assert (
        not table.shard(0).fingerprints.flags.owndata
        and len(list(tmp_path.iterdir())) == 3
    )


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, medium_data
):
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    connection.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
    expected = sorted(connection.sql(queries_sql.WORD_FREQUENCY_SCORES).fetchall())
    actual = sorted(language_model_scores(spark, medium_data).collect())

    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0

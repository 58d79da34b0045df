"""The insults and groups here are made up for the tests."""

import random

import pytest

from riskloom.llm.factorization_machine import FitSettings
from riskloom.llm.queries import toxicity_scores
from riskloom.llm.tables import read_corpus_table
from riskloom.llm.toxicity import fit_toxicity
from riskloom.sizing import create_small_dataframe
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    get_physical_plan,
    make_words,
)

FILLER_WORDS = make_words(0, 300)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int")


def make_post(seed, *extra_words, length=30):
    return " ".join(
        [*random.Random(seed).choices(FILLER_WORDS, k=length), *extra_words]
    )


@pytest.fixture(scope="module")
def insult_model(spark):
    rows = [
        (n, make_post(n, *["Blorf" + FILLER_WORDS[n % 50]] * (n % 4 == 0)))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
    ]
    return fit_toxicity(
        make_documents(spark, [*rows, rows[0], (None, None)], "toxic", "term"),
        labels(spark, label_rows),
    )


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    """Each of two insults is toxic only when paired with one of two groups, so no single word predicts the label."""
    rows = [
        (n, make_post(n, ("zub", "vex")[n % 2], ("elf", "orc")[n // 2 % 2]))
        for n in range(800)
    ]
    true_labels = {n: int(n % 2 == n // 2 % 2) for n in range(800)}
    posts_df = make_documents(spark, rows)
    labels_df = labels(spark, list(true_labels.items())[:600])

    def compute_held_out_accuracy(n_factors):
        scored = collect_by_id(
            fit_toxicity(
                posts_df, labels_df, settings=FitSettings(n_factors=n_factors)
            ).score(posts_df)
        )
        return sum(scored[n].predicted == true_labels[n] for n in range(600, 800)) / 200

    assert compute_held_out_accuracy(8) > 0.97 and compute_held_out_accuracy(0) < 0.7


def test_stems_generalize_to_unseen_words_and_long_texts_are_not_truncated(
    spark, insult_model
):
    texts = [
        make_post(1, "“BLORFISH!”"),
        make_post(2),
        make_post(3, *["blorfy"] * 10, length=200_000),
        make_post(3, length=200_000),
    ]
    scored = collect_by_id(insult_model.score(make_documents(spark, enumerate(texts))))
    assert [scored[n].predicted for n in range(4)] == [1, 0, 1, 0]


def test_dropout_learns_rare_toxic_term_that_always_cooccurs_with_common_term(spark):
    rows = [
        (n, make_post(n, *["zub"] * (n % 4 == 0), *["vex"] * (n % 12 == 0)))
        for n in range(400)
    ]
    labels_df = labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    rare_term_df = make_documents(spark, [(0, make_post(999, "vex"))])

    def is_flagged(settings):
        return (
            fit_toxicity(make_documents(spark, rows), labels_df, settings=settings)
            .score(rare_term_df)
            .first()
            .predicted
        )

    assert is_flagged(FitSettings()) and not is_flagged(FitSettings(dropout=0))


def test_scores_null_empty_and_duplicate_rows(spark, insult_model):
    scored_df = insult_model.score(
        make_documents(
            spark, [(1, None), (2, ""), (2, ""), (None, " ?")], "score", "predicted"
        )
    )
    rows = scored_df.collect()
    assert (
        len(rows) == 4
        and len({row.score for row in rows}) == 1
        and 0 < rows[0].score < 0.5
    )
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and insult_model.score(make_documents(spark, [])).collect() == []
    )


def test_empty_or_single_class_sample_predicts_sample_base_rate(spark):
    posts_df = make_documents(spark, [(n, make_post(n)) for n in range(20)])
    assert {
        row.score
        for row in fit_toxicity(posts_df, labels(spark, [])).score(posts_df).collect()
    } == {0.5}
    balanced_labels_df = labels(spark, [(n, n % 2) for n in range(20)])
    (score,) = {
        row.score
        for row in fit_toxicity(posts_df, balanced_labels_df, max_examples=1)
        .score(posts_df)
        .collect()
    }
    assert min(score, 1 - score) < 0.01


def test_toxicity_scores_are_accurate_on_held_out_documents(spark, medium_data):
    scored_df = toxicity_scores(spark, medium_data).join(
        read_corpus_table(spark, medium_data, "labels"), "doc_id"
    )
    held_out = scored_df.filter("held_out").collect()
    assert sum(row.predicted == row.toxic for row in held_out) / len(held_out) > 0.95
    assert all(row.predicted == (row.score >= 0.7) for row in held_out)

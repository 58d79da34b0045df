import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import chosen_path
from riskloom.llm.chosen_path import (
    SIGNATURE_LENGTH,
    min_signature_matches,
    required_repetitions,
)
from riskloom.llm.components import connected_components, local_connected_components
from riskloom.llm.jaccard_join import JoinSettings, cluster_near_duplicates
from riskloom.llm.queries import near_duplicate_classes
from riskloom.llm.scratch import Scratch
from riskloom.llm.shingles import ShingleSets
from riskloom.llm.tables import read_corpus_table
from riskloom.sizing import create_small_dataframe
from tests.llm.corpus import make_documents, make_text, make_words


def get_shingles(text):
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def reference_duplicate_classes(texts):
    """Return sorted (doc_id, class_id, class_size, n_links) tuples using an all-pairs Jaccard comparison."""
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    clusters, n_links = {doc_id: {doc_id} for doc_id in texts}, Counter()
    for left, right in combinations(texts, 2):
        n_shared = len(shingles[left] & shingles[right])
        if 5 * n_shared >= 4 * (len(shingles[left]) + len(shingles[right]) - n_shared):
            n_links.update((left, right))
            if clusters[left] is not clusters[right]:
                clusters |= dict.fromkeys(
                    merged := clusters[left] | clusters[right], merged
                )
    return sorted(
        (doc_id, min(cluster), len(cluster), n_links[doc_id])
        for doc_id, cluster in clusters.items()
    )


def replace_random_words(words, rng, n_edits):
    edit_positions = rng.sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{rng.getrandbits(30)}" if pos in edit_positions else word
        for pos, word in enumerate(words)
    )


def test_classes_and_links_match_reference_when_buckets_split_and_clusters_span_blocks(
    spark, cluster_plans
):
    rng = random.Random(8)
    near_duplicates = [
        replace_random_words(make_words(1, 200), rng, rng.choice([0, 1, 1, 2, 3, 6]))
        for _ in range(90)
    ]
    shared_prefix_texts = [
        f"{make_text(2, 40)} {make_text(100 + n // 2, 40)} {n}" for n in range(60)
    ]
    sliding_windows = [
        " ".join(make_words(3, 400)[start : start + 104]) for start in range(0, 200, 8)
    ]
    texts = dict(
        zip(
            rng.sample(range(-500, 500), 175),
            near_duplicates + shared_prefix_texts + sliding_windows,
        )
    )
    classes_df = cluster_near_duplicates(
        make_documents(spark, texts.items()), JoinSettings(bucket_size=6, block_sets=16)
    )
    assert sorted(classes_df.collect()) == reference_duplicate_classes(texts)


def test_long_shared_prefix_triggers_deep_splits_and_extra_repetitions(
    spark, monkeypatch
):
    batches = []
    original_run = chosen_path._BucketSplitter.run
    monkeypatch.setattr(
        chosen_path._BucketSplitter,
        "run",
        lambda *args: batches.append(args[-1]) or original_run(*args),
    )
    rows = [
        (n, f"{make_text(1, 70)} {make_text(100 + n // 2, 40)} {n}")
        for n in range(1600)
    ]
    classes_df = cluster_near_duplicates(
        make_documents(spark, rows), JoinSettings(bucket_size=70)
    )
    assert (
        sorted(classes_df.collect()) == [(n, n - n % 2, 2, 1) for n in range(1600)]
        and len(batches) > 1
    )


def test_meets_target_recall_at_threshold_and_excludes_pairs_below_it(spark):
    rows = []
    for pair in range(600):
        words = make_words(pair, 54)
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 44 if pair < 500 else 43])),
        ]
    linked_ids = [
        row.doc_id
        for row in cluster_near_duplicates(make_documents(spark, rows)).collect()
        if row.n_links
    ]
    assert len(linked_ids) >= 2 * 497 and max(linked_ids) < 1000


def test_handles_edge_case_rows(spark):
    long_text = make_text(1, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, "a b"),
        (4, "a b"),
        (4, "a b"),
        (5, "A\nb"),
        (6, "a b c"),
    ]
    rows += [(7, long_text), (8, long_text + " tail"), (9, make_text(1, 100_000))]
    classes_df = cluster_near_duplicates(
        make_documents(spark, rows, "set_id", "class_id", "text_hash")
    )
    singletons = [(doc_id, doc_id, 1, 0) for doc_id in (1, 2, 3, 6, 9)]
    assert sorted(classes_df.collect()) == sorted(
        singletons + [(4, 4, 2, 1), (5, 4, 2, 1), (7, 7, 2, 1), (8, 7, 2, 1)]
    )


def test_query_matches_all_pairs_reference(spark, small_data):
    texts = dict(
        read_corpus_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        near_duplicate_classes(spark, small_data).collect()
    ) == reference_duplicate_classes(texts)


def test_signature_match_rates_are_consistent_with_independent_hashes():
    texts = [
        " ".join(make_words(pair, 104)[:length])
        for pair in range(500)
        for length in (104, 84)
    ]
    signatures = ShingleSets.of(pa.array(texts), 5).signatures(SIGNATURE_LENGTH)
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert (match_rates.mean(), match_rates.std()) == pytest.approx(
        (0.8, 0.05), abs=0.01
    )


def test_higher_recall_or_depth_requires_more_repetitions():
    assert (
        required_repetitions(0.8, 0.9, 3)
        < required_repetitions(0.8, 0.999, 3)
        < required_repetitions(0.8, 0.999, 8)
    )
    assert (
        min_signature_matches(0.8, 0.999)
        < min_signature_matches(0.8, 0.9)
        < 0.8 * SIGNATURE_LENGTH
    )
    assert required_repetitions(1, 0.999, 3) == 1


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(9).sample(range(16), 16)
    edges = [*zip(path, path[1:]), *((300, leaf) for leaf in range(16, 300))]
    expected = [0] * 16 + [16] * 285
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node bigint, root bigint"
    )
    with Scratch("test") as scratch:
        roots = dict(connected_components(edges_df, scratch).collect())
    assert (
        [roots.get(node, node) for node in range(301)]
        == expected
        == local_connected_components(301, *np.array(edges).T).tolist()
    )

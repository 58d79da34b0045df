"""Tests for decontamination. Benchmark items are synthetic, and their copies are deliberately corrupted."""

import random
import re
from itertools import combinations

import pytest

from riskloom.llm.decontamination import SEED_MASKS, find_overlaps, flag_contaminated
from riskloom.llm.queries import benchmark_contamination
from riskloom.llm.tables import read_corpus_table
from riskloom.sizing import create_small_dataframe
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    get_physical_plan,
    make_text,
    with_extra_columns,
    make_words,
)


def make_benchmark(spark, rows):
    return with_extra_columns(
        create_small_dataframe(spark, rows, "item_id bigint, text string"),
        "doc_id",
        "tokens",
    )


def has_seed(matched):
    masks = [
        {offset for offset, bit in enumerate(mask) if bit == "1"} for mask in SEED_MASKS
    ]
    return any(
        all(start + offset in matched for offset in mask)
        for mask in masks
        for start in matched
    )


def reference_overlap(doc_tokens, item_tokens):
    """Return the maximum number of matching tokens in any qualifying alignment, or 0 if none qualifies."""
    max_matched = 0
    for shift in range(-len(item_tokens), len(doc_tokens)):
        matched = [
            pos
            for pos, token in enumerate(item_tokens)
            if pos + shift >= 0 and doc_tokens[pos + shift :][:1] == [token]
        ]
        is_dense = any(last - first < 16 for first, last in zip(matched, matched[12:]))
        if is_dense or (
            len(matched) >= max(0.7 * len(item_tokens), 8) and has_seed(matched)
        ):
            max_matched = max(max_matched, len(matched))
    return max_matched


@pytest.mark.parametrize(("window", "substitutions"), [(16, 3), (13, 2), (8, 0)])
def test_seed_masks_tolerate_substitutions_at_any_position(window, substitutions):
    assert all(map(has_seed, combinations(range(window), window - substitutions)))


def test_overlaps_match_reference_when_benchmark_is_broadcast_in_batches(
    spark, cluster_plans
):
    rng = random.Random(10)
    items = {item_id: make_words(item_id, rng.randint(6, 40)) for item_id in range(12)}
    tokens_by_doc = {}
    for doc_id in range(200):
        substitution_rate, item = rng.choice([0, 0.1, 0.2, 0.35]), items[doc_id % 12]
        corrupted = [
            "other" if rng.random() < substitution_rate else token
            for token in item[rng.choice([0, 0, 5, 15]) :]
        ]
        tokens_by_doc[doc_id] = (
            make_words(100 + doc_id, rng.randint(0, 9))
            + corrupted
            + make_words(500 + doc_id, rng.randint(0, 9))
        )
    expected_sizes = {
        (doc_id, doc_id % 12): reference_overlap(tokens, items[doc_id % 12])
        for doc_id, tokens in tokens_by_doc.items()
    }

    documents_df = make_documents(
        spark,
        [
            (doc_id, ", ".join(tokens).replace("a", "A"))
            for doc_id, tokens in tokens_by_doc.items()
        ],
    )
    benchmark_df = make_benchmark(
        spark, [(item_id, " ".join(tokens)) for item_id, tokens in items.items()]
    )
    overlaps_df = find_overlaps(documents_df, benchmark_df, max_broadcast_tokens=150)
    actual = {(row.doc_id, row.item_id): row.n_matched for row in overlaps_df.collect()}
    assert (
        actual == {pair: size for pair, size in expected_sizes.items() if size}
        and 50 < len(actual) < 150
    )
    assert "Python" not in get_physical_plan(overlaps_df)


def test_finds_overlaps_across_chunk_boundaries(spark):
    item = make_words(1, 400)
    filler = make_words(2, 4200)
    offsets = [
        (start, 100 + n)
        for n, start in enumerate([*range(1905, 1930), *range(2030, 2052), 0, 4200])
    ]
    rows = [
        (
            start,
            " ".join(
                filler[:start] + item[item_start : item_start + 13] + filler[start:]
            ),
        )
        for start, item_start in offsets
    ]
    actual = find_overlaps(
        make_documents(spark, rows), make_benchmark(spark, [(1, " ".join(item))])
    ).collect()
    assert sorted(actual) == sorted((start, 1, 13, start) for start, _ in offsets)


def test_handles_edge_case_rows(spark):
    item = make_text(1, 20)
    benchmark_df = make_benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, item),
            (3, None),
            (4, ""),
            (5, "too short"),
            (None, "z " * 30),
        ],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, item),
        (4, item),
        (None, item),
        (5, "z " * 3000),
    ]
    flagged_df = flag_contaminated(
        make_documents(spark, rows, "item_id", "seed", "chunk"), benchmark_df
    )
    actual = {
        doc_id: (row.contaminated, row.n_items, row.item_id, row.seed)
        for doc_id, row in collect_by_id(flagged_df).items()
    }
    clean = (False, 0, None, "extra")
    contaminated = (True, 2, 2, "extra")
    assert actual == {
        1: clean,
        2: clean,
        3: clean,
        4: contaminated,
        None: contaminated,
        5: (True, 1, None, "extra"),
    }
    assert flagged_df.count() == len(rows)
    assert (
        find_overlaps(make_documents(spark, rows), make_benchmark(spark, [])).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, small_data):
    def normalize_text(row):
        return f" {' '.join(re.findall(r'[^\W_]+', row.text.lower()))} "

    documents, benchmark = (
        read_corpus_table(spark, small_data, name).collect()
        for name in ("documents", "benchmark")
    )
    items = [normalize_text(item) for item in benchmark]
    expected = {
        row.doc_id: any(map(normalize_text(row).__contains__, items))
        for row in documents
    }
    assert (
        dict(
            benchmark_contamination(spark, small_data)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )
    assert any(expected.values())

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskloom.llm.merge_agenda import is_merge_skipped
from riskloom.llm.piece_model import load_piece_model
from riskloom.llm.queries import sampled_pieces
from riskloom.llm.sentence_pieces import (
    DEFAULT_MODEL_FILE,
    decode_batch,
    decode_pieces,
    encode_batch,
    encode_pieces,
)
from riskloom.llm.words import mix64
from riskloom.sizing import create_small_dataframe
from tests.llm.corpus import collect_by_id, make_documents, get_physical_plan, make_text

SERIALIZED_MODEL = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE).read_bytes()
MODEL = load_piece_model(SERIALIZED_MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=SERIALIZED_MODEL)
SYLLABLES = [
    "the",
    "ing",
    "tion",
    "a",
    "aa",
    "re",
    "inter",
    "é",
    " ",
    " ",
    "   ",
    "==",
    ".",
]


def encode(texts, dropout, key=0):
    return encode_batch(
        MODEL,
        pa.array(texts, pa.string()),
        np.full(len(texts), key, np.uint64),
        dropout,
    )


def make_random_texts(fragments, count):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(count)
    ]
    return texts + [text.replace(" ", "") for text in texts]


def reference_encoding(text, dropout):
    """Encode text with naive BPE-dropout, rescanning all adjacent pairs for each merge."""
    pieces = list(enumerate(("▁" + text).replace(" ", "▁"))) if text else []
    keys = mix64(np.arange(len(pieces), dtype=np.uint64)).tolist()
    while True:
        candidates = []
        for index, ((_, left), (offset, right)) in enumerate(zip(pieces, pieces[1:])):
            merged_id = REFERENCE_PROCESSOR.piece_to_id(left + right)
            if merged_id != REFERENCE_PROCESSOR.unk_id() and not is_merge_skipped(
                keys[offset], merged_id, dropout
            ):
                candidates.append((-REFERENCE_PROCESSOR.get_score(merged_id), index))
        if not candidates:
            return [REFERENCE_PROCESSOR.piece_to_id(piece) for _, piece in pieces]
        _, index = min(candidates)
        pieces[index : index + 2] = [
            (pieces[index][0], pieces[index][1] + pieces[index + 1][1])
        ]


def test_encoding_without_dropout_matches_sentencepiece():
    texts = make_random_texts(
        [*SYLLABLES, "\n", ";\r", "12", "</s>", "梦", "🫠", "\0"], 300
    ) + make_random_texts(SYLLABLES, 100)
    texts += [" " * length for length in range(80)] + ["a" * 1000]
    assert encode(texts, 0).to_pylist() == REFERENCE_PROCESSOR.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1])
def test_dropout_matches_reference_on_short_and_long_sequences(dropout):
    texts = make_random_texts(SYLLABLES, 40)
    assert max(map(len, texts[40:])) > 64
    assert encode(texts, dropout).to_pylist() == [
        reference_encoding(text, dropout) for text in texts
    ]


def test_merges_are_skipped_at_dropout_rate():
    (ids,) = encode([" ".join("a" * 20_000)], 0.1).to_pylist()
    assert len(ids) / 20_000 == pytest.approx(1.1, abs=0.01)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.text(" ▁a\n"), min_size=1),
    st.floats(0, 1),
    st.integers(0, 2**64 - 1),
)
def test_encode_decode_round_trip_is_lossless(texts, dropout, key):
    assert decode_batch(MODEL, encode(texts, dropout, key)).to_pylist() == texts


def test_segmentation_depends_on_seed_and_doc_id_not_partitioning(spark):
    duplicates_df = make_documents(
        spark, [(doc_id, make_text(1, 200)) for doc_id in range(4)]
    )
    baseline = collect_by_id(encode_pieces(duplicates_df))
    assert len({tuple(row.token_ids) for row in baseline.values()}) == 4
    assert (
        collect_by_id(encode_pieces(duplicates_df.repartition(3)))
        == baseline
        != collect_by_id(encode_pieces(duplicates_df, seed=1))
    )


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " ▁ </s>"),
        (3, make_text(2, 100_000)),
        (4, "x" * 50_000),
        (4, "x" * 50_000),
    ]
    encoded_df = encode_pieces(make_documents(spark, rows, "token_ids", "n_tokens"))
    decoded = decode_pieces(encoded_df.withColumnRenamed("text", "original")).collect()
    assert len(decoded) == len(rows) and "Exchange" not in get_physical_plan(encoded_df)
    assert all(row.lossless and row.text == (row.original or "") for row in decoded)
    assert all(
        row.n_tokens == len(row.token_ids) and bool(row.n_tokens) == bool(row.original)
        for row in decoded
    )
    assert decode_pieces(encode_pieces(make_documents(spark, []))).collect() == []


def test_decode_skips_null_control_and_out_of_range_ids(spark):
    word_id = REFERENCE_PROCESSOR.piece_to_id("▁the")
    lead_byte_id = REFERENCE_PROCESSOR.piece_to_id("<0xC3>")
    df = create_small_dataframe(
        spark,
        [(None,), ([1, word_id, None, -5, 10**6, 2],), ([lead_byte_id],)],
        "token_ids array<int>",
    )
    assert [row.text for row in decode_pieces(df).collect()] == ["", "the", "�"]


def test_sampled_pieces_encodes_all_documents_losslessly(spark, small_data):
    assert {row.lossless for row in sampled_pieces(spark, small_data).collect()} == {
        True
    }

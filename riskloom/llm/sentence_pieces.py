"""SentencePiece encoding with seeded BPE-dropout, and decoding. Neither requires a shuffle."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from riskloom.llm.batches import (
    append_columns,
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_valid_utf8,
)
from riskloom.llm.merge_agenda import TOMBSTONE, merge_runs
from riskloom.llm.piece_model import NO_PIECE, PieceModel, load_piece_model
from riskloom.llm.words import mix64

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
_SLICE_BYTES = 2**19


def encode_pieces(
    documents: DataFrame,
    model_path: str | None = None,
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Tokenize the full ``text``, adding ``token_ids``, ``n_tokens`` and ``lossless`` (whether the text round-trips).

    Each candidate merge is skipped with probability ``dropout``, based on a hash of the seed, ``doc_id``, position and
    piece. Segmentation therefore varies by seed and document but is deterministic across task retries. Without
    dropout the ids match SentencePiece, except that a literal whitespace marker in the text is encoded as bytes.

    ``model_path`` is a BPE model file on the submitting machine, by default in ``TOKENIZER_DIR``. Strings such as
    ``</s>`` are treated as plain text. Null or empty text yields no tokens, a null id is hashed like any other, and
    duplicate rows get identical tokens. Other columns are preserved unless they share a name with an output column.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    model_broadcast = _broadcast_model(documents, model_path)

    def encode(texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
        model = load_piece_model(model_broadcast.value)
        ids = encode_batch(model, texts, keys.to_numpy().view(np.uint64), dropout)
        return [
            ids,
            pc.list_value_length(ids),
            pc.equal(decode_batch(model, ids), texts),
        ]

    inputs = [to_valid_utf8(), xxhash64(lit(seed), "doc_id")]
    schema = "token_ids array<int>, n_tokens bigint, lossless boolean"
    return append_columns(documents, encode, inputs, schema, _SLICE_BYTES)


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into ``text``, replacing the column if it exists.

    A null list decodes to an empty string. Control, null and out-of-vocabulary ids are skipped, and invalid UTF-8
    bytes become U+FFFD.
    """
    model_broadcast = _broadcast_model(encoded, model_path)

    def decode(ids: pa.Array) -> list[pa.Array]:
        return [decode_batch(load_piece_model(model_broadcast.value), ids)]

    return append_columns(encoded, decode, [col("token_ids")], "text string")


def encode_batch(
    model: PieceModel, texts: pa.Array, text_keys: np.ndarray, dropout: float
) -> pa.ListArray:
    """Encode each text as token ids. A character's dropout key is derived from its text's key and its position."""
    prefixed = [text and model.prefix + text for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in prefixed])
    offsets = lengths_to_offsets(lengths)
    code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
    symbols = model.character_ids.take(code_points)
    keys = np.repeat(text_keys - offsets[:-1].astype(np.uint64), lengths) + np.arange(
        len(symbols), dtype=np.uint64
    )

    # A merge cannot span two characters that are never adjacent in a piece, so splitting there gives independent runs.
    is_run_start = np.ones(len(symbols), bool)
    is_run_start[1:] = ~model.may_join(symbols)
    is_run_start[offsets[:-1][lengths > 0]] = True
    merge_runs(model, symbols, np.flatnonzero(is_run_start), mix64(keys), dropout)

    positions = np.flatnonzero(symbols != TOMBSTONE)
    ids, counts = _apply_byte_fallback(
        model, symbols[positions], code_points[positions]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts)[np.searchsorted(positions, offsets)].astype(
            np.int32
        ),
        ids,
    )


def decode_batch(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to text."""
    ids = id_lists.flatten().fill_null(model.size).to_numpy()
    data, id_offsets = get_bytes_and_offsets(
        model.spellings.take(np.where((ids < 0) | (ids > model.size), model.size, ids))
    )
    text_offsets = id_offsets[
        lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ]
    texts = (
        text_bytes.tobytes().decode(errors="replace")
        for text_bytes in np.split(data, text_offsets[1:-1])
    )
    return pa.array([text.removeprefix(model.prefix) for text in texts], pa.string())


def _apply_byte_fallback(
    model: PieceModel, pieces: np.ndarray, code_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace unknown characters with UTF-8 byte tokens. Return the ids and the number of ids per input piece."""
    unknown_indices = np.flatnonzero(pieces == NO_PIECE)
    counts = np.ones(len(pieces), np.int64)
    counts[unknown_indices] += np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[unknown_indices], side="right"
    )
    utf8_bytes = code_points[unknown_indices].tobytes().decode("utf-32-le").encode()
    ids = np.repeat(pieces, counts)
    ids[ids == NO_PIECE] = model.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
    return ids, counts


def _broadcast_model(df: DataFrame, model_path: str | None) -> Broadcast:
    model_bytes = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    ).read_bytes()
    # Load on the driver so that an unsupported model fails before any task starts.
    load_piece_model(model_bytes)
    return df.sparkSession.sparkContext.broadcast(model_bytes)

"""Lookup tables for a SentencePiece BPE vocabulary."""

import sys
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

NO_PIECE = -1
_SPACE_MARK = "▁"


class PieceModel:
    """Vocabulary pieces indexed by id, with the SentencePiece whitespace marker replaced by a space.

    A literal marker in the input is therefore an unknown character. It is encoded with byte fallback and decodes to
    itself rather than to a space.
    """

    def __init__(self, serialized: bytes):
        model = SentencePieceProcessor(model_proto=serialized)
        self.size = model.get_piece_size()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        probe = "a  ﬁ\tA "
        if (
            not all(map(model.is_byte, self.byte_ids.tolist()))
            or model.decode(model.encode(probe)) != probe
        ):
            raise ValueError(
                "lossless encoding needs a model with byte fallback and without normalisation"
            )
        self.prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else ""
        )

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        ]
        piece_to_id = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }

        # Lower ranks merge first. The extra last entry is the rank of NO_PIECE, which never merges.
        scores = np.array([model.get_score(piece_id) for piece_id in range(self.size)])
        self.ranks = np.append(
            np.unique(-scores, return_inverse=True)[1], self.size
        ).astype(np.int32)
        self.spellings = self._spellings(piece_to_id)
        self._index_characters(piece_to_id)
        self.merges = {
            piece_to_id[piece[:split]] * self.size
            + piece_to_id[piece[split:]]: piece_id
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        self._pairs = pd.Index(list(self.merges), dtype=np.int64)
        self._merged = np.array([*self.merges.values(), NO_PIECE], np.int32)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or ``NO_PIECE`` if the pair has no merge."""
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) * self.size + right)
        ]

    def may_join(self, character_ids: np.ndarray) -> np.ndarray:
        """Return whether each adjacent pair of single-character pieces occurs as a substring of any piece."""
        adjacency_indices = self._letters.take(character_ids)
        return self._side_by_side.take(
            adjacency_indices[:-1] * len(self._side_by_side) + adjacency_indices[1:]
        )

    def _spellings(self, piece_to_id: dict[str, int]) -> pa.Array:
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        return pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self.size + 1)],
            pa.large_binary(),
        )

    def _index_characters(self, piece_to_id: dict[str, int]) -> None:
        self.character_ids = np.full(sys.maxunicode + 1, NO_PIECE, np.int32)
        for piece, piece_id in piece_to_id.items():
            if len(piece) == 1:
                self.character_ids[ord(piece)] = piece_id
        pairs = {
            pair
            for piece in piece_to_id
            for pair in pairwise(piece)
            if piece_to_id.keys() >= set(pair)
        }
        id_pairs = np.array(
            [(piece_to_id[left], piece_to_id[right]) for left, right in pairs], np.int32
        ).reshape(-1, 2)
        mergeable_ids = np.unique(id_pairs)
        self._letters = np.zeros(self.size + 1, np.int32)
        self._letters[mergeable_ids] = np.arange(1, len(mergeable_ids) + 1)
        self._side_by_side = np.zeros((len(mergeable_ids) + 1,) * 2, bool)
        self._side_by_side[*self._letters[id_pairs].T] = True


@lru_cache(maxsize=2)
def load_piece_model(serialized: bytes) -> PieceModel:
    """Build the lookup tables for a serialized model, cached per worker."""
    return PieceModel(serialized)

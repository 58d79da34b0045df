"""Tokenize batches of text and hash the tokens directly on Arrow buffers."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.batches import get_bytes_and_offsets

# SplitMix64 constants: the finaliser's multipliers, and the odd integer nearest to 2^64 divided by the golden ratio.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def _non_separator_mask(separators: str) -> np.ndarray:
    return np.array([chr(byte) not in separators for byte in range(256)])


NOT_SPACE = _non_separator_mask(string.whitespace)
NOT_SPACE_OR_PUNCTUATION = _non_separator_mask(string.whitespace + string.punctuation)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def extend_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Return the updated hashes after appending one value to each hashed sequence."""
    return mix64(
        (hashes + np.uint64(1)) * _GOLDEN_GAMMA
        + np.asarray(values).astype(np.uint64, copy=False)
    )


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash count or id columns row-wise. Only the last column may hold arbitrary 64-bit values."""
    combined = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        combined *= _GOLDEN_GAMMA
        np.add(combined, column, out=combined, dtype=np.uint64, casting="unsafe")
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text ``i`` have indices ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_mask: np.ndarray = NOT_SPACE) -> "Words":
        """Lowercase ASCII and split into maximal runs of bytes in ``word_byte_mask``. Texts must be non-null."""
        # Trailing spaces terminate each text's last word and keep eight-byte reads in bounds.
        padding = pa.scalar(" " * 8, texts.type)
        separator = pa.scalar("", texts.type)
        data, text_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(pc.ascii_lower(texts), padding, separator)
        )
        boundaries = np.flatnonzero(np.diff(word_byte_mask.take(data), prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = extend_hashes(
            self.lengths.astype(np.uint64), self._eight_bytes(self.starts, self.lengths)
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = extend_hashes(
                hashes[pending],
                self._eight_bytes(self.starts[pending] + offset, remaining),
            )
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] :][: self.lengths[word_idx]]
            )
        return hashes

    def stems(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and hashes of their first ``n_bytes`` bytes (at most eight), skipping shorter words."""
        word_indices = np.flatnonzero(self.lengths >= n_bytes)
        return word_indices, mix64(
            self._eight_bytes(self.starts[word_indices], n_bytes)
        )

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        sliding_windows = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=1
        )
        return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

"""Shingle sets (word n-grams) and MinHash signatures for a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from riskloom.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from riskloom.llm.words import Words, extend_hashes, mix64

_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class ShingleSets:
    """Hashed shingle sets. The distinct n-grams of text ``i`` are ``hashes[offsets[i] : offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "ShingleSets":
        """Build the shingle sets. A text shorter than ``n_words`` is a single shingle, or none if it has no words."""
        words = Words.of(texts)
        word_hashes = words.hashes()
        lengths = np.diff(words.offsets)
        offsets = lengths_to_offsets(
            np.minimum(lengths, np.maximum(lengths - n_words + 1, 1))
        )
        text_indices = offsets_to_parent_indices(offsets)
        starts = np.arange(len(text_indices)) + (words.offsets - offsets)[text_indices]
        text_lengths = lengths[text_indices]
        hashes = np.zeros(len(starts), np.uint64)
        for shift in range(n_words):
            hashes = extend_hashes(
                hashes,
                word_hashes.take(starts + shift, mode="clip") * (shift < text_lengths),
            )

        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return cls(hashes[is_first], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.offsets]).view(np.int64)

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Compute MinHash signatures. Two sets match at a position with probability equal to their Jaccard index."""
        non_empty = np.flatnonzero(self.sizes)
        elements = self.hashes.astype(np.uint32)
        permuted = np.empty(len(self.hashes), np.uint32)
        signatures = np.zeros((len(self.sizes), n_permutations), np.uint32)
        seeds = (
            mix64(np.arange(1, n_permutations + 1, dtype=np.uint64))
            .view(np.uint32)
            .reshape(n_permutations, 2)
        )
        for i, (xor_mask, multiplier) in enumerate(seeds):
            np.multiply(
                np.bitwise_xor(elements, xor_mask, out=permuted),
                multiplier | 1,
                out=permuted,
            )
            signatures[non_empty, i] = np.minimum.reduceat(
                permuted, self.offsets[non_empty]
            )
        return signatures.view(np.int32)

    def similarities(self, left: slice, right: slice) -> np.ndarray:
        """Compute exact pairwise Jaccard similarities between two slices of sets. All sets must be non-empty."""
        codes, _ = pd.factorize(self.hashes)
        doc_freqs = np.bincount(codes)
        # Only shingles that occur in more than one set, but not in all, need a column in the incidence matrix.
        needs_column = (doc_freqs > 1) & (doc_freqs < len(self.sizes))
        entries = np.flatnonzero(needs_column[codes])
        rows = offsets_to_parent_indices(self.offsets)[entries]
        columns = lengths_to_offsets(needs_column)[codes[entries]]
        order = np.argsort(columns)
        splits = np.searchsorted(
            columns[order],
            np.arange(_MATRIX_COLUMNS, needs_column.sum(), _MATRIX_COLUMNS),
        )

        size_sums = self.sizes[left, None] + self.sizes[right]
        intersection_sizes = np.full(
            size_sums.shape, float((doc_freqs == len(self.sizes)).sum())
        )
        for chunk in np.split(order, splits):
            incidence = np.zeros(
                (len(self.sizes), min(len(chunk), _MATRIX_COLUMNS)), np.float32
            )
            incidence[rows[chunk], columns[chunk] % _MATRIX_COLUMNS] = 1
            intersection_sizes += incidence[left] @ incidence[right].T
        return intersection_sizes / (size_sums - intersection_sizes)

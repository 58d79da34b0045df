"""One-bit quantization of randomly rotated vectors for inner product estimation (Gao and Long, 2024)."""

from functools import lru_cache
from typing import NamedTuple

import numpy as np


class OneBitCodes(NamedTuple):
    """A block of vectors, each encoded as the sign bits of its rotated residual from the centroid, plus two scalars.

    ``scales`` makes the inner product estimate unbiased, and ``errors`` is its standard deviation for a unit query.
    """

    center: np.ndarray
    bits: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, rotation: np.ndarray) -> "OneBitCodes":
        center = vectors.mean(axis=0)
        norms, unit_vectors = _norms_and_unit_vectors(vectors - center)
        rotated = unit_vectors.astype(np.float32) @ rotation
        n_bits = rotation.shape[1]
        # Cosine similarity of each unit vector to its code. A vector at the centroid has no direction and zero error.
        cosines = np.where(
            norms > 0,
            np.abs(rotated).sum(axis=1, dtype=np.float64) / np.sqrt(n_bits),
            1,
        )
        errors = norms * np.sqrt(np.maximum(1 - cosines**2, 0) / (n_bits - 1)) / cosines
        return cls(
            center,
            np.packbits(rotated > 0, axis=1),
            norms / (cosines * np.sqrt(n_bits)),
            errors,
        )

    def signs(self) -> np.ndarray:
        """Unpack the bits into a matrix of -1 and +1 for batched multiplication with queries."""
        return np.array([-1, 1], np.float32).take(np.unpackbits(self.bits, axis=1))

    def estimate(
        self, queries: np.ndarray, rotation: np.ndarray, signs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product and its standard deviation for each query-vector pair."""
        norms, unit_vectors = _norms_and_unit_vectors(queries)
        code_dot_products = (unit_vectors.astype(np.float32) @ rotation) @ signs.T
        estimates = (
            code_dot_products * self.scales * norms[:, None]
            + (queries @ self.center)[:, None]
        )
        return estimates, np.outer(norms, self.errors)


@lru_cache(maxsize=4)
def random_rotation(n_dimensions: int, min_bits: int, seed: int) -> np.ndarray:
    """Return a random matrix with orthonormal rows whose output dimension is a multiple of 64 and at least ``min_bits``."""
    n_bits = -(-max(n_dimensions, min_bits) // 64) * 64
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_bits, n_dimensions)))
    return (q * np.sign(np.diag(r))).T.astype(np.float32)


def _norms_and_unit_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.where(norms > 0, norms, 1)[:, None]

"""Histogram-based split selection.

A histogram holds three statistics per feature and bin: row count, target sum and weight sum. For classification,
the target is the weight of a row with label 1. For boosting, target and weight are the negative gradient and the
Hessian of the log loss (Chen and Guestrin 2016). In both cases, a leaf's value is target divided by weight.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from riskloom.models.trees.settings import TreeSettings

ROWS, TARGET, WEIGHT = range(3)


class Splits(NamedTuple):
    """The best split per node: its gain (``-inf`` if no split is valid), feature slot, bin and statistics."""

    gain: np.ndarray
    slot: np.ndarray
    bin: np.ndarray
    left_sums: np.ndarray
    sums: np.ndarray

    WIDTH = 9

    @classmethod
    def none(cls, n_nodes: int) -> np.ndarray:
        """Return a split matrix initialized with no valid split for any node."""
        matrix = np.zeros((n_nodes, cls.WIDTH))
        matrix[:, 0] = -np.inf
        return matrix

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Splits":
        return cls(
            matrix[:, 0], *matrix[:, 1:3].astype(int).T, matrix[:, 3:6], matrix[:, 6:]
        )


def best_splits(
    cumulative: Sequence[np.ndarray],
    settings: TreeSettings,
    excluded_slots: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the ``Splits`` matrix from three cumulative histograms of shape (node, feature slot, bin).

    ``settings`` has one entry per node, and ``excluded_slots`` marks slots that a node must not use. Ties are
    broken by the lowest slot, then the lowest bin.
    """
    n_nodes, n_slots, n_bins = cumulative[ROWS].shape
    left = [stat.reshape(n_nodes, -1) for stat in cumulative]
    sums = [stat[:, -1:] for stat in left]
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = _GAIN_FUNCTIONS[settings.criterion](left, sums, settings)

    is_invalid = _violates_leaf_minimum(
        settings.min_samples_leaf, left[ROWS], sums[ROWS]
    )
    if settings.min_leaf_weight.any():
        is_invalid |= _violates_leaf_minimum(
            settings.min_leaf_weight, left[WEIGHT], sums[WEIGHT]
        )
    if excluded_slots is not None:
        is_invalid |= excluded_slots.repeat(n_bins, axis=1)
    np.putmask(gains, is_invalid, -np.inf)

    best_indices = gains.argmax(axis=1)
    flat_indices = best_indices + np.arange(0, gains.size, n_slots * n_bins)
    columns = [
        gains.take(flat_indices),
        *np.divmod(best_indices, n_bins),
        *(stat.flat[flat_indices] for stat in left),
    ]
    return np.array(columns + [stat[:, 0] for stat in sums]).T


def leaf_values(sums: np.ndarray, settings: TreeSettings) -> np.ndarray:
    thresholded = sums[TARGET] - np.clip(sums[TARGET], -settings.l1, settings.l1)
    weight = sums[WEIGHT] + settings.l2
    return settings.learning_rate * thresholded / np.where(weight > 0, weight, 1)


def _violates_leaf_minimum(
    minimum: np.ndarray, left: np.ndarray, total: np.ndarray
) -> np.ndarray:
    minimum = minimum[:, None].astype(float)
    return (left < minimum) | (left > total - minimum)


def _squared_error_gains(
    left: Sequence[np.ndarray], sums: Sequence[np.ndarray], size_stat: int
) -> np.ndarray:
    """Compute the increase in ``target**2 / size``, where ``size_stat`` selects row count or weight as the size.

    This formulation avoids catastrophic cancellation in large nodes.
    """
    gains = left[size_stat] * (sums[TARGET] / sums[size_stat])
    gains -= left[TARGET]
    gains *= gains
    gains *= sums[size_stat]
    denominator = sums[size_stat] - left[size_stat]
    denominator *= left[size_stat]
    gains /= denominator
    return gains


def _variance_gains(
    left: Sequence[np.ndarray], sums: Sequence[np.ndarray], _: TreeSettings
) -> np.ndarray:
    return _squared_error_gains(left, sums, ROWS)


def _gini_gains(
    left: Sequence[np.ndarray], sums: Sequence[np.ndarray], _: TreeSettings
) -> np.ndarray:
    return 2 * _squared_error_gains(left, sums, WEIGHT)


def _entropy_gains(
    left: Sequence[np.ndarray], sums: Sequence[np.ndarray], _: TreeSettings
) -> np.ndarray:
    def xlog2x(weight: np.ndarray) -> np.ndarray:
        return weight * np.log2(np.maximum(weight, np.finfo(float).tiny))

    def weighted_entropy(target: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return xlog2x(weight) - xlog2x(target) - xlog2x(weight - target)

    right = sums[TARGET] - left[TARGET], sums[WEIGHT] - left[WEIGHT]
    return (
        weighted_entropy(*sums[TARGET:])
        - weighted_entropy(*left[TARGET:])
        - weighted_entropy(*right)
    )


def _newton_gains(
    left: Sequence[np.ndarray], sums: Sequence[np.ndarray], settings: TreeSettings
) -> np.ndarray:
    l1 = settings.l1[:, None]
    l2 = settings.l2[:, None]
    if not (l1.any() or l2.any()):
        return _squared_error_gains(left, sums, WEIGHT)

    def score_leaf(target: np.ndarray, penalised_weight: np.ndarray) -> np.ndarray:
        score = np.abs(target)
        score -= np.minimum(score, l1)
        score *= score
        score /= penalised_weight
        return score

    gains = score_leaf(left[TARGET], left[WEIGHT] + l2)
    gains += score_leaf(sums[TARGET] - left[TARGET], sums[WEIGHT] + l2 - left[WEIGHT])
    gains -= score_leaf(sums[TARGET], sums[WEIGHT] + l2)
    return gains


_GAIN_FUNCTIONS = {
    "gini": _gini_gains,
    "entropy": _entropy_gains,
    "variance": _variance_gains,
    "newton": _newton_gains,
}

"""Brute-force reference decision trees that evaluate every candidate split directly on the rows."""

import math
from collections.abc import Callable

import numpy as np


def grow_leaves(
    inputs: np.ndarray,
    split_thresholds: np.ndarray,
    sample_mask: np.ndarray,
    score_node: Callable[[np.ndarray], float],
    max_depth: float = math.inf,
    max_leaves: float = math.inf,
    min_split: int = 2,
    is_big_enough: Callable[[np.ndarray], bool] = np.any,
    min_gain: float = 1e-9,
) -> list[np.ndarray]:
    """Return the leaves of a best-first tree as masks over all rows. ``score_node`` scores a mask of sampled rows."""
    split_masks = [
        column <= threshold
        for column, thresholds in zip(inputs.T, split_thresholds)
        for threshold in thresholds[np.isfinite(thresholds)]
    ]

    def find_best_split(node_mask: np.ndarray, depth: int) -> tuple:
        best_gain = min_gain
        best_split = None
        node_samples = node_mask & sample_mask
        if depth < max_depth and node_samples.sum() >= min_split:
            for split in split_masks:
                if is_big_enough(node_samples & split) and is_big_enough(
                    node_samples & ~split
                ):
                    gain = (
                        score_node(node_samples & split)
                        + score_node(node_samples & ~split)
                        - score_node(node_samples)
                    )
                    if gain > best_gain + 1e-10:
                        best_gain, best_split = gain, split
        return best_gain, best_split, node_mask, depth

    leaves = [find_best_split(np.ones(len(inputs), bool), 0)]
    while len(leaves) < max_leaves and any(
        split is not None for _, split, _, _ in leaves
    ):
        _, split, node_mask, depth = leaves.pop(
            int(np.argmax([gain for gain, *_ in leaves]))
        )
        leaves += [
            find_best_split(node_mask & split, depth + 1),
            find_best_split(node_mask & ~split, depth + 1),
        ]
    return [node_mask for _, _, node_mask, _ in leaves]


def weighted_impurity(
    criterion: str, positive_weight: float, total_weight: float
) -> float:
    """Return a node's Gini impurity or entropy multiplied by its total weight."""
    class_probs = [
        p
        for p in (positive_weight / total_weight, 1 - positive_weight / total_weight)
        if p > 0
    ]
    return total_weight * sum(
        p * (1 - p if criterion == "gini" else -math.log2(p)) for p in class_probs
    )

"""Post-pruning, so a search can reuse one tree for every maximum depth, minimum split size and pruning penalty."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np

from riskloom.models.trees.ensemble import NO_CHILD
from riskloom.models.trees.growth import Nodes
from riskloom.models.trees.settings import UNLIMITED
from riskloom.models.trees.splits import ROWS, WEIGHT


class PruningParams(NamedTuple):
    """Pruning limits. ``ccp_alpha`` is the per-leaf penalty, in impurity scaled by the leaf's share of total weight."""

    max_depth: int = UNLIMITED
    min_samples_split: int = 2
    ccp_alpha: float = 0.0


def surviving_nodes(trees: Nodes, param_sets: Sequence[PruningParams]) -> np.ndarray:
    """For each parameter set, map every node to itself if retained, or else to the leaf it is collapsed into.

    After the depth and size limits are applied, cost-complexity pruning (Breiman et al. 1984) selects the
    smallest subtree that maximizes total gain minus the leaf penalty.
    """
    max_depth, min_rows, alpha = (
        np.array(values)[:, None] for values in zip(*param_sets)
    )
    keep_split = (trees.depth < max_depth) & (trees.sums[:, ROWS] >= min_rows)
    is_split = trees.left != NO_CHILD
    levels = [
        np.flatnonzero(is_split & (trees.depth == depth))
        for depth in range(trees.depth.max())
    ]

    if alpha.any():
        gain = trees.gain / trees.sums[trees.roots[trees.tree], WEIGHT]
        subtree_gain = np.zeros(keep_split.shape)
        for level in reversed(levels):
            left = trees.left[level]
            net_gain = (
                gain[level] - alpha + subtree_gain[:, left] + subtree_gain[:, left + 1]
            )
            keep_split[:, level] &= net_gain > 0
            subtree_gain[:, level] = net_gain * keep_split[:, level]

    node_map = np.tile(np.arange(len(trees)), (len(param_sets), 1))
    for level in levels:
        stays_split = keep_split[:, level] & (node_map[:, level] == level)
        for child in (trees.left[level], trees.left[level] + 1):
            node_map[:, child] = np.where(stays_split, child, node_map[:, level])
    return node_map


def pruned(trees: Nodes, params: PruningParams) -> Nodes:
    """Return the trees with pruned splits collapsed into leaves."""
    (node_map,) = surviving_nodes(trees, [params])
    return replace(
        trees, left=np.where(node_map[trees.left] == trees.left, trees.left, NO_CHILD)
    )

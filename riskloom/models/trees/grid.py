"""Split finding for classification trees with few enough inputs to fit all bin combinations in one joint histogram.

Rows in the same grid cell follow the same path in any tree, so a single aggregation is reused at every level.
"""

import numpy as np

from riskloom.models.trees.growth import Nodes, Question, SplitFinder
from riskloom.models.trees.histograms import Block, effective_row_weight
from riskloom.models.trees.settings import CLASS_CRITERIA, TreeSettings
from riskloom.models.trees.splits import ROWS, Splits

MAX_GRID_CELLS = 2**13


def supports_grid_scan(
    settings: TreeSettings, n_rows: int, n_inputs: int, n_bins: int
) -> bool:
    return settings.criterion in CLASS_CRITERIA and n_bins**n_inputs <= min(
        MAX_GRID_CELLS, n_rows
    )


def cell_sums(settings: TreeSettings, block: Block) -> np.ndarray:
    """Return per-cell row counts, target sums and weight sums, concatenated into one row per tree."""
    shape = (block.n_bins,) * block.bins.shape[1]
    sums = np.zeros((settings.n_trees, 3, np.prod(shape)))
    cells = np.ravel_multi_index(block.bins.T, shape)
    labelled_cells = 2 * cells + block.labels
    for tree, (neg_weight, pos_weight) in enumerate(
        effective_row_weight(settings.class_weights)
    ):
        (draws,) = block.draws(settings.take(slice(tree, tree + 1)))
        neg_counts, pos_counts = (
            np.bincount(labelled_cells, draws, 2 * sums.shape[2]).reshape(-1, 2).T
        )
        row_counts = np.bincount(cells, draws > 0, sums.shape[2])
        sums[tree] = (
            row_counts,
            pos_counts * pos_weight,
            neg_counts * neg_weight + pos_counts * pos_weight,
        )
    return sums.reshape(settings.n_trees, -1)


class GridScanner(SplitFinder):
    """Finds splits from ``cell_sums`` by routing the non-empty grid cells through the trees."""

    def __init__(self, sums: np.ndarray, n_inputs: int, n_bins: int):
        self.n_inputs = n_inputs
        self._n_bins = n_bins
        self._bins = np.indices((n_bins,) * n_inputs, np.uint8).reshape(n_inputs, -1).T
        sums = sums.reshape(len(sums), 3, -1).swapaxes(0, 1)
        self._at, self._cells = np.nonzero(sums[ROWS])
        self._sums = sums[:, self._at, self._cells]

    def find(self, trees: Nodes, query: Question) -> Splits:
        n_nodes = len(query.nodes)
        position = np.full(len(trees), n_nodes)
        position[query.nodes] = np.arange(n_nodes)
        nodes = trees.routes.descend(self._bins, self._cells, self._at)
        active = np.flatnonzero(position.take(nodes) < n_nodes)
        self._at, self._cells, self._sums = (
            nodes.take(active),
            self._cells.take(active),
            self._sums.take(active, axis=1),
        )

        node_positions = position.take(self._at)
        bins = self._bins.take(self._cells, axis=0)
        if query.inputs is not None:
            bins = np.take_along_axis(bins, query.inputs[node_positions], axis=1)
        sums = np.zeros((3, n_nodes, bins.shape[1], self._n_bins))
        for slot, flat_indices in enumerate(node_positions * self._n_bins + bins.T):
            for histogram, values in zip(sums, self._sums):
                histogram[:, slot] = np.bincount(
                    flat_indices, values, n_nodes * self._n_bins
                ).reshape(n_nodes, -1)
        return Splits.from_matrix(query.answer(slice(None), sums.cumsum(axis=3)))

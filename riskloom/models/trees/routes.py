"""Vectorized tree traversal for binned rows."""

from typing import NamedTuple

import numpy as np

from riskloom.models.trees.ensemble import NO_CHILD

_LAST_BIN = 255
_MAX_MASKED_SPLITS = 63
# Evaluating a split as a mask over all rows has a fixed overhead that is not worthwhile below this row count.
_MIN_MASKED_ROWS = 8192


class Routes(NamedTuple):
    """Split structure of a batch of trees, without node statistics so that it is cheap to send to tasks.

    ``bins`` must be a contiguous byte matrix of shape (row, feature), in row-major or column-major order.
    """

    roots: np.ndarray
    left: np.ndarray
    input: np.ndarray
    bin: np.ndarray

    def descend(
        self, bins: np.ndarray, row_indices: np.ndarray, start_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each selected row of ``bins`` reaches from its start node."""
        is_split = self.left != NO_CHILD
        # Leaves point to themselves, so finished rows only need to be filtered out periodically.
        left = np.where(is_split, self.left, np.arange(len(self.left)))
        last_left_bin = np.where(is_split, self.bin, _LAST_BIN)
        flat_bins = bins.ravel("K")
        input_offsets = self.input.astype(np.intp) * bins.strides[1]

        def traverse(nodes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            while True:
                nodes = left.take(nodes) + (
                    flat_bins.take(offsets + input_offsets.take(nodes))
                    > last_left_bin.take(nodes)
                )
                if 2 * np.count_nonzero(is_active := is_split.take(nodes)) <= len(
                    nodes
                ):
                    break
            if len(active_indices := np.flatnonzero(is_active)):
                nodes[active_indices] = traverse(
                    nodes.take(active_indices), offsets.take(active_indices)
                )
            return nodes

        return traverse(start_nodes, row_indices * bins.strides[0])

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf that each row reaches in each tree, as an array of shape (tree, row)."""
        roots, rows = self.roots, np.arange(len(bins))
        if len(rows) >= _MIN_MASKED_ROWS:
            return np.array([self.reached(bins, root, rows) for root in roots])
        return self.descend(
            bins, np.tile(rows, len(roots)), roots.repeat(len(rows))
        ).reshape(len(roots), len(rows))

    def reached(
        self, bins: np.ndarray, root: int, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each selected row reaches in one tree."""
        frontier, frontier_indices = self._through_top(bins, root)
        nodes = frontier.take(frontier_indices.take(row_indices))
        return (
            nodes
            if (self.left[frontier] == NO_CHILD).all()
            else self.descend(bins, row_indices, nodes)
        )

    def look_up(
        self, bins: np.ndarray, root: int, node_values: np.ndarray
    ) -> np.ndarray:
        """Return each row's leaf value in one tree."""
        frontier, frontier_indices = self._through_top(bins, root)
        if (self.left[frontier] == NO_CHILD).all():
            return node_values[frontier].take(frontier_indices)
        return node_values.take(
            self.descend(bins, np.arange(len(bins)), frontier.take(frontier_indices))
        )

    def _through_top(
        self, bins: np.ndarray, root: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the frontier nodes below a tree's top splits, and each row's index into that frontier.

        Each top split is evaluated on all rows, which is faster than per-row traversal for column-major bins.
        """
        queue, masked_splits = [root], {}
        for node in queue:
            if (
                len(masked_splits) < _MAX_MASKED_SPLITS
                and (left := int(self.left[node])) != NO_CHILD
            ):
                queue += [left, left + 1]
                masked_splits[node] = left
        frontier = []
        frontier_indices = self._masked(bins, root, masked_splits, frontier)
        return np.array(frontier), np.broadcast_to(frontier_indices, len(bins))

    def _masked(
        self,
        bins: np.ndarray,
        node: int,
        masked_splits: dict[int, int],
        frontier: list[int],
    ) -> np.ndarray:
        """Fill ``frontier`` and return each row's index into it. Runs depth-first to keep masks in the CPU cache."""
        if node not in masked_splits:
            frontier.append(node)
            return np.uint8(len(frontier) - 1)
        left_indices, right_indices = (
            self._masked(bins, masked_splits[node] + side, masked_splits, frontier)
            for side in (0, 1)
        )
        selected = (bins[:, self.input[node]] <= self.bin[node]).view(np.uint8)
        selected *= left_indices ^ right_indices
        selected ^= right_indices
        return selected

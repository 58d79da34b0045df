"""Representation of fitted tree ensembles for scoring and serialization."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Trees are broadcast for scoring, so cap the number of nodes held in memory at once (about 500 MB).
MAX_NODES = 10_000_000

NO_CHILD = -1

_MAX_SMALL_TREE_NODES = 255


@dataclass(frozen=True)
class TreeEnsemble:
    """Tree nodes stored as parallel arrays. Tree t occupies the slice ``starts[t]:starts[t + 1]``, root first.

    A row goes to the left child if its input value is at or below the split threshold, ``cut``.
    """

    starts: np.ndarray
    input: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @property
    def n_trees(self) -> int:
        return len(self.starts) - 1

    @classmethod
    def of_stumps(
        cls, stumps: Sequence[tuple[int, float, float, float]]
    ) -> "TreeEnsemble":
        """Build an ensemble with one decision stump per (input index, threshold, left value, right value)."""
        nodes = []
        for input_idx, threshold, left_value, right_value in stumps:
            nodes.append(
                (input_idx, float(threshold), len(nodes) + 1, len(nodes) + 2, 0.0, 0.0)
            )
            nodes += [
                (0, 0.0, NO_CHILD, NO_CHILD, float(value), 0.0)
                for value in (left_value, right_value)
            ]
        return cls(np.arange(0, len(nodes) + 1, 3), *map(np.array, zip(*nodes)))

    @classmethod
    def from_table(cls, nodes: pa.Table, input_names: Sequence[str]) -> "TreeEnsemble":
        """Load one model's rows of the saved node table. Rows may be unordered and their numbering may have gaps."""
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        columns = {
            name: nodes[name].to_numpy()
            for name in nodes.column_names
            if name != "input_name"
        }
        tree_base = columns["tree_no"].astype(np.int64) << 32
        node_keys = tree_base + columns["node_no"]
        is_split = columns["left_no"] != NO_CHILD

        def to_global_indices(child_numbers: np.ndarray) -> np.ndarray:
            if not np.isin((tree_base + child_numbers)[is_split], node_keys).all():
                raise ValueError("a saved tree refers to a node that it lacks")
            return np.where(
                is_split,
                np.searchsorted(node_keys, tree_base + child_numbers),
                NO_CHILD,
            )

        inputs = (
            pc.index_in(nodes["input_name"], pa.array(input_names, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        if (inputs[is_split] < 0).any():
            raise ValueError(
                "a saved tree splits on an input that its preprocessor lacks"
            )
        starts = np.r_[np.flatnonzero(columns["node_no"] == 0), len(nodes)]
        left = to_global_indices(columns["left_no"])
        right = to_global_indices(columns["right_no"])
        return cls(
            starts,
            inputs,
            columns["cut"],
            left,
            right,
            columns["leaf_value"],
            columns["gain"],
        )

    def to_table(self, input_names: Sequence[str]) -> pa.Table:
        tree_ids = np.repeat(np.arange(self.n_trees), np.diff(self.starts))
        is_split = self.left != NO_CHILD

        def to_node_numbers(indices: np.ndarray) -> np.ndarray:
            return np.where(
                indices == NO_CHILD, NO_CHILD, indices - self.starts[tree_ids]
            ).astype(np.int32)

        return pa.table(
            {
                "tree_no": tree_ids.astype(np.int32),
                "node_no": to_node_numbers(np.arange(len(tree_ids))),
                "input_name": pa.array(["", *input_names]).take(
                    np.where(is_split, self.input + 1, 0)
                ),
                "cut": np.where(is_split, self.cut, 0.0),
                "left_no": to_node_numbers(self.left),
                "right_no": to_node_numbers(self.right),
                "leaf_value": np.where(is_split, 0.0, self.value),
                "gain": np.where(is_split, self.gain, 0.0),
            }
        )

    def leaf_sums(self, inputs: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values for each row of the input matrix, accumulated in tree order."""
        columns = np.ascontiguousarray(inputs.T)
        sums = np.zeros(len(inputs))
        for root, end in zip(self.starts.tolist(), self.starts[1:].tolist()):
            if end - root <= _MAX_SMALL_TREE_NODES:
                sums += self.value[root:end].take(
                    self._leaves_by_masks(columns, root, root)
                )
            else:
                sums += self.value[self._leaves_by_walking(columns, root)]
        return sums

    def _leaves_by_masks(self, columns: np.ndarray, root: int, node: int) -> np.ndarray:
        """Find leaf offsets by evaluating every split on every row, which is faster than traversal for small trees."""
        if self.left[node] == NO_CHILD:
            return np.uint8(node - root)
        left = self._leaves_by_masks(columns, root, self.left[node])
        right = self._leaves_by_masks(columns, root, self.right[node])
        goes_left = (columns[self.input[node]] <= self.cut[node]).view(np.uint8)
        return right ^ ((left ^ right) * goes_left)

    def _leaves_by_walking(self, columns: np.ndarray, root: int) -> np.ndarray:
        row_nodes = np.full(columns.shape[1], root)
        rows = np.arange(len(row_nodes))
        while len(rows := rows[self.left[row_nodes[rows]] != NO_CHILD]):
            idx = row_nodes[rows]
            row_nodes[rows] = np.where(
                columns[self.input[idx], rows] <= self.cut[idx],
                self.left[idx],
                self.right[idx],
            )
        return row_nodes

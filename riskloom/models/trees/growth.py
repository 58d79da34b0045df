"""Tree growth strategies. This module never reads rows directly; it sends batched queries to a ``SplitFinder``."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from riskloom.models.trees import ensemble, splits
from riskloom.models.trees.ensemble import NO_CHILD, TreeEnsemble
from riskloom.models.trees.routes import Routes
from riskloom.models.trees.settings import (
    CLASS_CRITERIA,
    UNLIMITED,
    TreeSettings,
    sample_inputs,
    splitmix64,
    shuffle_inputs,
)
from riskloom.models.trees.splits import ROWS, TARGET, WEIGHT, Splits

# Gains up to this fraction of the node's weight are treated as rounding error.
_GAIN_TOLERANCE = 1e-12


@dataclass
class Nodes:
    """Nodes of multiple trees stored as parallel arrays. A right child directly follows its left sibling.

    ``key`` seeds a node's input sampling. It is derived from the node's path, so a shallow tree matches the top
    levels of a deeper one, and a subtree is identical regardless of where it is built.
    """

    tree: np.ndarray
    depth: np.ndarray
    left: np.ndarray
    input: np.ndarray
    bin: np.ndarray
    key: np.ndarray
    sums: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def blank(cls, size: int) -> "Nodes":
        int_fields = (
            np.zeros(size, dtype)
            for dtype in (np.intp, np.intp, np.intp, np.intp, np.uint8, np.uint64)
        )
        return cls(*int_fields, np.zeros((size, 3)), np.zeros(size), np.zeros(size))

    @classmethod
    def concatenate(cls, parts: Sequence["Nodes"]) -> "Nodes":
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))

    def __len__(self) -> int:
        return len(self.tree)

    def __getitem__(self, indices: np.ndarray | slice) -> "Nodes":
        return Nodes(*(values[indices] for values in vars(self).values()))

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.depth == 0)

    @property
    def routes(self) -> Routes:
        inputs = self.input.astype(np.min_scalar_type(self.input.max()))
        return Routes(self.roots, self.left.astype(np.int32), inputs, self.bin)


class Question(NamedTuple):
    """A best-split query for a batch of nodes, with their settings and candidate inputs.

    ``inputs`` holds each node's input indices, one per slot; None means all inputs in order.
    ``barred`` masks the slots excluded from the node's tree by column subsampling.
    """

    nodes: np.ndarray
    settings: TreeSettings
    inputs: np.ndarray | None
    barred: np.ndarray | None

    def take(self, subset: slice) -> "Question":
        inputs, excluded = (
            None if values is None else values[subset]
            for values in (self.inputs, self.barred)
        )
        return Question(
            self.nodes[subset], self.settings.take(subset), inputs, excluded
        )

    def answer(
        self, subset: np.ndarray | slice, cumulative: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a matrix of the best splits for the nodes at the given positions in the query."""
        excluded = None if self.barred is None else self.barred[subset]
        return splits.best_splits(cumulative, self.settings.take(subset), excluded)


class SplitFinder(ABC):
    n_inputs: int

    # Whether the fixed overhead per query is high enough to justify evaluating splits speculatively.
    looks_ahead = False

    # When a level exceeds ``max_level_nodes``, nodes with up to ``max_subtree_rows`` rows go to ``grow_subtrees``.
    max_level_nodes = math.inf

    def max_subtree_rows(self, remaining_depth: np.ndarray) -> np.ndarray:
        """Return the row limit for delegating each node to ``grow_subtrees``, given its remaining depth."""
        return np.zeros(len(remaining_depth))

    @abstractmethod
    def find(self, trees: Nodes, query: Question) -> Splits:
        """Return the best split for each node in the query."""

    def grow_subtrees(
        self, trees: Nodes, leaves: np.ndarray
    ) -> Iterable[tuple[int, Nodes]]:
        """Grow a complete subtree from each leaf and return (leaf, subtree) pairs."""
        raise NotImplementedError


def grow(
    settings: TreeSettings, finder: SplitFinder, root_keys: np.ndarray | None = None
) -> Nodes:
    """Grow a batch of trees level-wise, or leaf-wise (Ke et al. 2017) when ``max_leaves`` is set."""
    builder = _TreeBuilder(
        settings, finder, settings.keys if root_keys is None else root_keys
    )
    nodes = (
        builder.by_levels()
        if (settings.max_leaves == UNLIMITED).all()
        else builder.best_first()
    )
    nodes.value = splits.leaf_values(nodes.sums.T, settings.take(nodes.tree))
    return nodes


def to_ensemble(batches: Iterable[Nodes], cuts: np.ndarray) -> TreeEnsemble:
    """Concatenate batches of fitted trees in order, converting their bin indices back to split thresholds."""
    parts, n_nodes = [], 0
    for batch in batches:
        order = _breadth_first_order(batch)
        new_ids = np.zeros(len(batch), int)
        new_ids[order] = n_nodes + np.arange(len(order))
        parts.append(
            replace(
                batch,
                left=np.where(batch.left == NO_CHILD, NO_CHILD, new_ids[batch.left]),
            )[order]
        )
        check_node_limit(n_nodes := n_nodes + len(order))
    nodes = Nodes.concatenate(parts)
    starts = np.r_[nodes.roots, n_nodes]
    right = np.where(nodes.left == NO_CHILD, NO_CHILD, nodes.left + 1)
    return TreeEnsemble(
        starts,
        nodes.input,
        cuts[nodes.input, nodes.bin],
        nodes.left,
        right,
        nodes.value,
        nodes.gain,
    )


def check_node_limit(n_nodes: int) -> None:
    if n_nodes > ensemble.MAX_NODES:
        raise ValueError(
            f"the trees outgrow {ensemble.MAX_NODES:,} nodes; limit their depth or raise min_samples_leaf"
        )


class _TreeBuilder:
    """Builds trees. An evaluated leaf's input, bin and gain describe its candidate split; gain 0 means no split."""

    def __init__(
        self, settings: TreeSettings, finder: SplitFinder, root_keys: np.ndarray
    ):
        self._settings = settings
        self._finder = finder
        self._size = 0
        self._nodes = Nodes.blank(0)
        self._left_sums = np.zeros((0, 3))
        self._barred = None
        if (settings.input_share < 1).any():
            n_sampled_inputs = np.maximum(
                1, np.floor(settings.input_share * finder.n_inputs)
            )
            self._barred = (
                shuffle_inputs(settings.keys, finder.n_inputs)
                >= n_sampled_inputs[:, None]
            )

        roots = self._roots = self._add(settings.n_trees)
        self._nodes.tree[roots], self._nodes.key[roots] = roots, root_keys
        # Evaluating the roots also populates their sums.
        self._examine(roots)
        self._nodes.gain[roots[~self._may_split(roots)]] = 0

    def by_levels(self) -> Nodes:
        level, delegated = self._roots, []
        while len(level := level[self._nodes.gain[level] > 0]):
            level = self._split(level)
            if len(level) > self._finder.max_level_nodes:
                remaining_depth = (
                    self._settings.max_depth[self._nodes.tree[level]]
                    - self._nodes.depth[level]
                )
                is_small = self._nodes.sums[
                    level, ROWS
                ] <= self._finder.max_subtree_rows(remaining_depth)
                # Delegating subtrees costs an extra pass, so only start once most of the level's nodes qualify.
                if delegated or is_small.mean() > 0.5:
                    delegated += level[is_small].tolist()
                    level = level[~is_small]
            self._examine(level)
        base = self._nodes[: self._size]
        return (
            _attach_subtrees(
                base, self._finder.grow_subtrees(base, np.array(delegated))
            )
            if delegated
            else base
        )

    def best_first(self) -> Nodes:
        """Split each tree's highest-gain leaf until it has ``max_leaves``, then prune unused speculative splits."""
        if self._finder.looks_ahead:
            self._split_on_trial()
        limits = self._settings.max_leaves
        n_leaves = np.ones(len(limits), int)
        leaves = np.zeros((len(limits), limits.max()), int)
        gains = np.zeros((len(limits), limits.max()))
        leaves[:, 0], gains[:, 0] = self._roots, self._nodes.gain[self._roots]

        while len(tree_ids := np.flatnonzero((n_leaves < limits) & gains.any(axis=1))):
            best_slots = gains[tree_ids].argmax(axis=1)
            left = self._nodes.left[leaves[tree_ids, best_slots]]
            is_split = left != NO_CHILD
            if not is_split.any():
                self._examine(self._split(leaves[tree_ids, best_slots]))
                continue
            tree_ids = tree_ids[is_split]
            for slot, child in (
                (best_slots[is_split], left[is_split]),
                (n_leaves[tree_ids], left[is_split] + 1),
            ):
                leaves[tree_ids, slot], gains[tree_ids, slot] = (
                    child,
                    self._nodes.gain[child],
                )
            n_leaves[tree_ids] += 1
        self._nodes.left[leaves[np.arange(limits.max()) < n_leaves[:, None]]] = NO_CHILD
        return self._nodes[: self._size]

    def _split_on_trial(self) -> None:
        """Speculatively split every node that could be selected within ``max_leaves``, using one query per level.

        Best-first growth visits nodes in priority order, where priority is the minimum gain on the path from the root.
        """
        level, priority = self._roots, self._nodes.gain[self._roots]
        top_k: list[list[float]] = [[] for _ in level]
        while len(level):
            tree_ids = self._nodes.tree[level]
            thresholds = np.zeros(len(top_k))
            for tree, n_splits in enumerate(self._settings.max_leaves - 1):
                top_k[tree] = sorted(
                    [*top_k[tree], *priority[tree_ids == tree]], reverse=True
                )[:n_splits]
                thresholds[tree] = min(top_k[tree], default=math.inf)
            is_candidate = (priority > 0) & (priority >= thresholds[tree_ids])
            first_child = self._size
            self._examine(level := self._split(level[is_candidate]))
            priority = np.minimum(
                priority[is_candidate][(level - first_child) // 2],
                self._nodes.gain[level],
            )

    def _split(self, parents: np.ndarray) -> np.ndarray:
        """Split the given leaves and return the children that are eligible for further splitting."""
        children = self._add(2 * len(parents))
        nodes = self._nodes
        left = children[::2]
        right = children[1::2]
        nodes.left[parents] = left
        nodes.tree[children] = nodes.tree[parents].repeat(2)
        nodes.depth[children] = nodes.depth[parents].repeat(2) + 1
        nodes.sums[left] = self._left_sums[parents]
        nodes.sums[right] = nodes.sums[parents] - nodes.sums[left]
        if self._settings.inputs_per_split:
            nodes.key[left], nodes.key[right] = splitmix64(
                nodes.key[parents]
            ), splitmix64(~nodes.key[parents])
        return children[self._may_split(children)]

    def _may_split(self, node_ids: np.ndarray) -> np.ndarray:
        settings = self._settings
        tree_ids = self._nodes.tree[node_ids]
        sums = self._nodes.sums[node_ids].T
        min_rows = np.maximum(settings.min_samples_split, 2 * settings.min_samples_leaf)
        can_split = (self._nodes.depth[node_ids] < settings.max_depth[tree_ids]) & (
            sums[ROWS] >= min_rows[tree_ids]
        )
        if settings.criterion in CLASS_CRITERIA:
            can_split &= (sums[TARGET] > 0) & (sums[TARGET] < sums[WEIGHT])
        return can_split

    def _examine(self, node_ids: np.ndarray) -> None:
        if not len(node_ids):
            return
        nodes = self._nodes
        tree_ids = self._nodes.tree[node_ids]
        settings = self._settings.take(tree_ids)
        inputs = None
        if settings.inputs_per_split:
            inputs = sample_inputs(
                nodes.key[node_ids], self._finder.n_inputs, settings.inputs_per_split
            )
        excluded = None if self._barred is None else self._barred[tree_ids]
        best = self._finder.find(
            nodes[: self._size], Question(node_ids, settings, inputs, excluded)
        )

        exceeds_min_gain = (
            best.gain > settings.min_gain + _GAIN_TOLERANCE * best.sums[:, WEIGHT]
        )
        nodes.gain[node_ids] = np.where(exceeds_min_gain, best.gain, 0)
        nodes.input[node_ids] = (
            best.slot if inputs is None else inputs[np.arange(len(node_ids)), best.slot]
        )
        nodes.bin[node_ids], nodes.sums[node_ids], self._left_sums[node_ids] = (
            best.bin,
            best.sums,
            best.left_sums,
        )

    def _add(self, count: int) -> np.ndarray:
        new_ids = np.arange(self._size, self._size + count)
        self._size += count
        check_node_limit(self._size)
        if self._size > len(self._nodes):
            extra = Nodes.blank(self._size)
            self._nodes, self._left_sums = (
                Nodes.concatenate([self._nodes, extra]),
                np.r_[self._left_sums, extra.sums],
            )
        self._nodes.left[new_ids] = NO_CHILD
        return new_ids


def _attach_subtrees(base: Nodes, subtrees: Iterable[tuple[int, Nodes]]) -> Nodes:
    """Replace each given leaf of ``base`` with its subtree and return the combined nodes."""
    parts, size = [base], len(base)
    for leaf, subtree in subtrees:
        left = np.where(subtree.left == NO_CHILD, NO_CHILD, subtree.left + size - 1)
        base.left[leaf], base.gain[leaf] = left[0], subtree.gain[0]
        base.input[leaf], base.bin[leaf] = subtree.input[0], subtree.bin[0]
        rebased = replace(
            subtree,
            tree=subtree.tree + base.tree[leaf],
            depth=subtree.depth + base.depth[leaf],
            left=left,
        )
        parts.append(rebased[1:])
        size += len(subtree) - 1
    return Nodes.concatenate(parts)


def _breadth_first_order(nodes: Nodes) -> np.ndarray:
    """Return the indices of nodes reachable from a root, ordered by tree, then by depth, then left to right."""
    levels = [nodes.roots]
    while len(
        left := np.extract(nodes.left[levels[-1]] != NO_CHILD, nodes.left[levels[-1]])
    ):
        levels.append(np.column_stack([left, left + 1]).ravel())
    reachable = np.concatenate(levels)
    return reachable[np.argsort(nodes.tree[reachable], kind="stable")]

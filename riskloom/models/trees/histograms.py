"""Per-task operations on a block of binned rows: sampling rows for each tree and aggregating node histograms."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import methodcaller
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom import arrays
from riskloom.models.trees.ensemble import NO_CHILD
from riskloom.models.trees.growth import Nodes, Question, SplitFinder
from riskloom.models.trees.routes import Routes
from riskloom.models.trees.settings import CLASS_CRITERIA, TreeSettings, uniform_draws
from riskloom.models.trees.splits import ROWS, Splits
from riskloom.operators.splitting import HOLDOUT_FOLD

# Targets and weights are quantized to this step, so their sums are exact for up to MAX_BLOCK_ROWS rows per block and
# 2^38 rows in total. This makes the trees independent of partitioning and task completion order.
_QUANTIZATION_STEP = 2.0**-15
MAX_BLOCK_ROWS = 500_000

# Bootstrap sampling draws each row a Poisson(1) number of times. This table is that distribution's inverse CDF.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])),
    (np.arange(2**16) + 0.5) / 2**16,
)

# Nodes are processed in chunks of about this many array elements so that each chunk fits in the CPU cache.
_CHUNK_ELEMENTS = 2**15

# With at least this many rows per bin pair, it is faster to build a joint histogram of two inputs and marginalize it.
_MIN_ROWS_PER_PAIR = 2


def effective_row_weight(class_weight: float) -> float:
    """Return the quantized weight that one row with this class weight contributes in a classification tree."""
    return np.ceil(class_weight / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


class Sample(NamedTuple):
    """The sampling mask and each row's histogram contribution, both with shape (tree, row).

    Scatter-adding into bins dominates training time, so the three statistics are packed into one complex number:
    the target in the real part, and the weight plus one ``row_unit`` per row in the imaginary part.
    """

    drawn: np.ndarray
    values: np.ndarray
    row_unit: float

    def unpack(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack complex sums into row counts, target sums and weight sums."""
        weights = sums.imag * (1 / self.row_unit)
        row_counts = np.floor(weights)
        weights -= row_counts
        weights *= self.row_unit
        return row_counts, sums.real, weights


@dataclass
class Block:
    """A block of binned rows. ``scores`` has one row per model and one column per account."""

    keys: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    bins: np.ndarray
    n_bins: int
    scores: np.ndarray | None = None

    @classmethod
    def from_arrow(cls, rows: pa.Table | pa.RecordBatch, n_bins: int) -> "Block":
        folds, bins = (
            arrays.unpack(rows[name], np.uint8) for name in ("folds", "bins")
        )
        return cls(
            rows["key"].to_numpy().view(np.uint64),
            rows["label"].to_numpy(),
            folds,
            bins,
            n_bins,
        )

    def take(self, rows: np.ndarray | slice, inputs: slice = slice(None)) -> "Block":
        scores = None if self.scores is None else self.scores[:, rows]
        bins = np.ascontiguousarray(self.bins[rows, inputs])
        return Block(
            self.keys[rows],
            self.labels[rows],
            self.folds[rows],
            bins,
            self.n_bins,
            scores,
        )

    def draws(self, settings: TreeSettings) -> np.ndarray:
        """Return how many times each tree samples each row, with shape (tree, row)."""
        outer, inner = settings.fold.T
        fold_ids = np.ascontiguousarray(self.folds.T)[outer]
        train_mask = (fold_ids != HOLDOUT_FOLD) & (
            fold_ids != inner[:, None].astype(np.uint8)
        )
        if not settings.bootstrap and (settings.row_share == 1).all():
            return train_mask
        unique_keys, inverse = np.unique(settings.keys, return_inverse=True)
        uniforms = uniform_draws(unique_keys, self.keys)[inverse]
        train_mask &= uniforms < settings.row_share[:, None]
        if settings.bootstrap:
            uniforms *= len(_POISSON_LOOKUP) / settings.row_share[:, None]
            return train_mask * _POISSON_LOOKUP.take(uniforms.astype(int), mode="clip")
        return train_mask

    def drawn_at(
        self, settings: TreeSettings, trees: Routes, tree: int, position: np.ndarray
    ) -> tuple:
        """Return one tree's sampled row indices, draw counts and leaf positions, skipping leaves with position -1."""
        (draws,) = self.draws(settings.take(slice(tree, tree + 1)))
        rows = np.flatnonzero(draws > 0)
        leaf_positions = position.take(
            trees.reached(self.bins, trees.roots[tree], rows)
        )
        if len(selected := np.flatnonzero(leaf_positions >= 0)) < len(rows):
            rows = rows.take(selected)
            leaf_positions = leaf_positions.take(selected)
        return rows, draws.take(rows), leaf_positions

    def sample(self, settings: TreeSettings) -> Sample:
        draws = self.draws(settings)
        values = np.empty(draws.shape, complex)
        labels = self.labels.astype(float)
        is_positive = self.labels == 1
        max_total_weight = 0.0
        for tree, (neg_weight, pos_weight) in enumerate(
            settings.class_weights / _QUANTIZATION_STEP
        ):
            weights = np.where(is_positive, pos_weight, neg_weight)
            if settings.criterion in CLASS_CRITERIA:
                weights = np.ceil(weights) * draws[tree]
                targets = weights * labels
            else:
                probability = arrays.sigmoid(self.scores[tree])
                targets = np.rint(weights * (labels - probability))
                weights = np.floor(weights * probability * (1 - probability) + 1)
            values[tree].real, values[tree].imag = (
                targets * _QUANTIZATION_STEP,
                weights * _QUANTIZATION_STEP,
            )
            max_total_weight = max(max_total_weight, weights.sum() * _QUANTIZATION_STEP)
        row_unit = 2 ** np.ceil(np.log2(max_total_weight + 1))
        values += 1j * row_unit
        return Sample(draws > 0, values, row_unit)


class LevelScanner(SplitFinder):
    """Routes a block's sampled rows through the growing trees and builds histograms for the queried nodes."""

    def __init__(self, block: Block, settings: TreeSettings):
        self.n_inputs = block.bins.shape[1]
        self._block = block
        self._sample = block.sample(settings)
        self._at, self._rows = np.divmod(
            sampled := np.flatnonzero(self._sample.drawn), len(block.bins)
        )
        self._values = self._sample.values.take(sampled)

    def histograms(
        self, trees: Nodes, nodes: np.ndarray, inputs: np.ndarray | None
    ) -> Iterator[tuple]:
        """Yield chunks of (positions in ``nodes``, cumulative histograms). Permanently drop rows outside ``nodes``."""
        bins = self._block.bins
        n_bins = self._block.n_bins
        position = np.full(len(trees.tree), len(nodes), np.min_scalar_type(len(nodes)))
        position[nodes] = np.arange(len(nodes))
        node_positions = position.take(trees.routes.descend(bins, self._rows, self._at))
        sizes = np.bincount(node_positions, minlength=len(nodes) + 1)[:-1]
        order = np.argsort(node_positions, kind="stable")[: sizes.sum()]
        self._at, self._rows, self._values = (
            nodes.repeat(sizes),
            self._rows.take(order),
            self._values.take(order),
        )

        nonempty = np.flatnonzero(sizes)
        sizes = sizes[nonempty]
        starts = np.r_[0, sizes.cumsum()]
        # Sampled inputs are aggregated one slot at a time, so only the histogram cost scales with the slot count.
        cost = (
            (self.n_inputs, n_bins) if inputs is None else (1, inputs.shape[1] * n_bins)
        )
        for chunk in _chunk_slices(sizes, *cost):
            span = slice(starts[chunk.start], starts[chunk.stop])
            counts = sizes[chunk]
            if inputs is None:
                sums = _cumulative_histograms(
                    bins.take(self._rows[span], axis=0),
                    counts,
                    self._values[span],
                    n_bins,
                )
            else:
                offsets, slots = (
                    self._rows[span] * self.n_inputs,
                    inputs[nonempty[chunk]].T,
                )
                row_nodes = np.arange(len(counts)).repeat(counts)
                columns = (bins.take(offsets + slot.take(row_nodes)) for slot in slots)
                sums = _scattered(
                    columns,
                    row_nodes,
                    self._values[span],
                    (len(slots), len(counts), n_bins),
                )
                sums = np.ascontiguousarray(sums.swapaxes(0, 1)).cumsum(axis=2)
            yield nonempty[chunk], self._sample.unpack(sums)

    def find(self, trees: Nodes, query: Question) -> Splits:
        best_splits = Splits.none(len(query.nodes))
        for chunk, cumulative in self.histograms(trees, query.nodes, query.inputs):
            best_splits[chunk] = query.answer(chunk, cumulative)
        return Splits.from_matrix(best_splits)


class SiblingScanner(SplitFinder):
    """Finds splits for shallow trees whose training rows are all in one block, using histogram subtraction.

    Caches each leaf's histogram and a bitset of its rows. Only the smaller sibling is aggregated; the larger
    sibling's histogram is derived by subtracting the result from the parent's.
    """

    def __init__(self, block: Block):
        self.n_inputs = block.bins.shape[1]
        self._block = block
        self._columns = np.ascontiguousarray(block.bins.T)
        self._pairs = np.column_stack(list(_paired(self._columns, block.n_bins)))
        self._histograms = np.empty((0, self.n_inputs, block.n_bins), complex)
        self._everyone = np.packbits(np.ones(len(block.bins), bool))
        self._members = np.empty((0, len(self._everyone)), np.uint8)
        self._left_sides: dict[tuple[int, int], np.ndarray] = {}

    def begin(self, settings: TreeSettings) -> None:
        """Reset the scanner for a new batch of trees and build their root histograms."""
        self._sample = self._block.sample(settings)
        self._drawn = np.packbits(self._sample.drawn, axis=1)
        self._n_slots = 0
        self._slots = self._reserve(settings.n_trees)
        self._members[self._slots] = self._everyone
        self._sum(self._slots, self._slots, self._sample.drawn.sum(axis=1))

    def find(self, trees: Nodes, query: Question) -> Splits:
        smaller, larger = self._divide(trees)
        is_queried = np.zeros(len(trees.tree), bool)
        is_queried[query.nodes] = True
        needs_histogram = is_queried[smaller] | is_queried[larger]
        smaller = smaller[needs_histogram]
        larger = larger[needs_histogram]
        self._sum(
            self._slots[smaller],
            trees.tree[smaller],
            trees.sums[smaller, ROWS].astype(int),
            self._slots[larger],
        )

        best_splits = Splits.none(len(query.nodes))
        slots = self._slots[query.nodes]
        for chunk in _chunk_slices(
            np.zeros(len(best_splits), int), self.n_inputs, self._block.n_bins
        ):
            best_splits[chunk] = query.answer(
                chunk, self._sample.unpack(self._histograms[slots[chunk]])
            )
        return Splits.from_matrix(best_splits)

    def add_leaf_values(self, trees: Nodes) -> None:
        """Add the fitted trees' leaf values to the log odds of all rows, including unsampled rows."""
        self._divide(trees)
        leaves = np.flatnonzero(trees.left == NO_CHILD)
        tree_ids = trees.tree[leaves]
        for tree, log_odds in enumerate(self._block.scores[: len(self._drawn)]):
            tree_leaves = leaves[tree_ids == tree]
            bitsets = self._members[self._slots[tree_leaves]]
            ordinals = np.arange(len(tree_leaves))
            leaf_idx = np.zeros(len(log_odds), np.min_scalar_type(len(tree_leaves)))
            # Build each row's leaf index bit by bit, so a tree with 256 leaves unpacks only 8 bitsets.
            for bit in reversed(range((len(tree_leaves) - 1).bit_length())):
                leaf_idx += leaf_idx
                leaf_idx += np.unpackbits(
                    np.bitwise_or.reduce(bitsets[(ordinals >> bit) % 2 == 1]),
                    count=len(leaf_idx),
                )
            log_odds += trees.value[tree_leaves].take(leaf_idx)

    def _left_side(self, cut: tuple[int, int]) -> np.ndarray:
        """Return the bitset of rows that go left at this (input, bin) split, cached across all trees."""
        if cut not in self._left_sides:
            self._left_sides[cut] = np.packbits(self._columns[cut[0]] <= cut[1])
        return self._left_sides[cut]

    def _divide(self, trees: Nodes) -> tuple[np.ndarray, np.ndarray]:
        """Partition the rows of newly split nodes between their children. The larger child reuses its parent's slot."""
        parents = np.flatnonzero(trees.left >= len(self._slots))
        left = trees.left[parents]
        right_is_smaller = trees.sums[left + 1, ROWS] < trees.sums[left, ROWS]
        smaller = left + right_is_smaller
        larger = left + ~right_is_smaller
        parent_slots = self._slots[parents]
        new_slots = self._reserve(len(parents))
        self._slots = np.concatenate([self._slots, new_slots, new_slots])
        self._slots[smaller], self._slots[larger] = new_slots, parent_slots

        cuts = zip(trees.input[parents].tolist(), trees.bin[parents].tolist())
        smaller_bitsets = np.array([*map(self._left_side, cuts)], np.uint8).reshape(
            len(parents), len(self._everyone)
        )
        smaller_bitsets ^= right_is_smaller[:, None] * np.uint8(0xFF)
        smaller_bitsets &= self._members[parent_slots]
        self._members[new_slots] = smaller_bitsets
        self._members[parent_slots] ^= smaller_bitsets
        return smaller, larger

    def _sum(
        self,
        slots: np.ndarray,
        tree: np.ndarray,
        sizes: np.ndarray,
        siblings: np.ndarray | None = None,
    ) -> None:
        is_large = sizes >= _MIN_ROWS_PER_PAIR * self._block.n_bins**2
        for use_pairs in set(is_large.tolist()):
            group = np.flatnonzero(is_large == use_pairs)
            for chunk, cumulative in self._sums(
                slots[group], tree[group], sizes[group], use_pairs
            ):
                self._histograms[slots[group[chunk]]] = cumulative
                if siblings is not None:
                    self._histograms[siblings[group[chunk]]] -= cumulative

    def _sums(
        self, slots: np.ndarray, tree: np.ndarray, sizes: np.ndarray, use_pairs: bool
    ) -> Iterator[tuple]:
        bins = self._block.bins
        n_bins = self._block.n_bins
        for chunk in (
            _chunk_slices(sizes, 2, n_bins**2)
            if use_pairs
            else _chunk_slices(sizes, self.n_inputs, n_bins)
        ):
            counts = sizes[chunk]
            rows = _bitsets_to_row_indices(
                self._members[slots[chunk]] & self._drawn[tree[chunk]], counts
            )
            values = self._sample.values.take(
                rows + (tree[chunk] * len(bins)).repeat(counts)
            )
            if use_pairs:
                pairs = self._pairs.take(rows, axis=0).T
                nodes = np.arange(len(counts)).repeat(counts)
                sums = _marginalize_pair_sums(
                    _scattered(
                        pairs, nodes, values, (len(pairs), len(counts), n_bins**2)
                    ),
                    n_bins,
                )
                yield chunk, sums[: self.n_inputs].cumsum(axis=2).swapaxes(0, 1)
            else:
                yield chunk, _cumulative_histograms(
                    bins.take(rows, axis=0), counts, values, n_bins
                )

    def _reserve(self, count: int) -> np.ndarray:
        self._n_slots += count
        if self._n_slots > len(self._members):
            self._members = np.pad(self._members, ((0, self._n_slots), (0, 0)))
            self._histograms = np.pad(
                self._histograms, ((0, self._n_slots), (0, 0), (0, 0))
            )
        return np.arange(self._n_slots - count, self._n_slots)


def accumulate_counts(
    counts: np.ndarray,
    block: Block,
    inputs: np.ndarray | None,
    rows: np.ndarray,
    draws: np.ndarray,
    nodes: np.ndarray,
) -> None:
    """Accumulate rows from column-major bins into ``counts``, which has shape (slot, node, label, bin).

    Each counter packs the row count into its upper 32 bits and the draw count into its lower 32 bits.
    """
    offsets = (2 * nodes + block.labels.take(rows)) * block.n_bins
    increments = draws + np.int64(1 << 32)
    flat_bins = block.bins.T.ravel()
    for slot, slot_counts in enumerate(counts.reshape(len(counts), -1)):
        starts = (
            slot * len(block.bins)
            if inputs is None
            else (inputs[:, slot] * len(block.bins)).take(nodes)
        )
        np.add.at(slot_counts, offsets + flat_bins.take(starts + rows), increments)


def unpack_counts(counts: np.ndarray) -> np.ndarray:
    """Unpack the counters, replacing the label axis with (total row count, label 0 draws, label 1 draws)."""
    row_counts = (counts.sum(axis=2, keepdims=True) >> 32).astype(np.uint32)
    return np.concatenate([row_counts, counts.astype(np.uint32)], axis=2)


def leaf_histograms(
    block: Block,
    settings: TreeSettings,
    tree: Routes,
    leaves: np.ndarray,
    inputs: np.ndarray,
) -> np.ndarray:
    """Build cumulative histograms (leaf, input, statistic, bin) for one tree's given leaves from column-major bins.

    Sampling and gradients are computed only for rows in those leaves, and only the given inputs are aggregated.
    """
    position = np.full(len(tree.left), len(leaves), np.min_scalar_type(len(leaves)))
    position[leaves] = np.arange(len(leaves))
    leaf_positions = tree.look_up(block.bins, 0, position)
    rows = np.flatnonzero(leaf_positions < len(leaves))
    sample = block.take(rows, inputs=slice(0)).sample(settings)
    # When most rows are sampled, adding zeros for the rest is cheaper than filtering every column.
    if len(rows) == len(leaf_positions) and 3 * np.count_nonzero(
        sample.drawn
    ) > 2 * len(rows):
        select = np.asarray
        values = (sample.values * sample.drawn)[0]
    else:
        sampled = np.flatnonzero(sample.drawn)
        select = methodcaller("take", rows.take(sampled))
        values = sample.values.take(sampled)

    columns = [block.bins[:, i] for i in inputs]
    nodes = select(leaf_positions).astype(np.intp)
    n_bins = block.n_bins
    if len(values) >= _MIN_ROWS_PER_PAIR * len(leaves) * n_bins**2:
        shape = ((len(inputs) + 1) // 2, len(leaves), n_bins**2)
        sums = _marginalize_pair_sums(
            _scattered(map(select, _paired(columns, n_bins)), nodes, values, shape),
            n_bins,
        )[: len(inputs)]
    else:
        sums = _scattered(
            map(select, columns), nodes, values, (len(inputs), len(leaves), n_bins)
        )
    return np.stack(sample.unpack(sums.cumsum(axis=2)), axis=2).swapaxes(0, 1)


def _paired(columns: Sequence[np.ndarray], n_bins: int) -> Iterator[np.ndarray]:
    """Encode each consecutive pair of columns as a joint bin index. A leftover final column is paired with bin 0."""
    for start in range(0, len(columns), 2):
        joint_bins = np.multiply(
            columns[start], n_bins, dtype=np.min_scalar_type(n_bins**2 - 1)
        )
        if start + 1 < len(columns):
            joint_bins += columns[start + 1]
        yield joint_bins


def _marginalize_pair_sums(sums: np.ndarray, n_bins: int) -> np.ndarray:
    """Marginalize joint histograms (input pair, node, bin pair) into per-input histograms (input, node, bin)."""
    joint = sums.reshape(*sums.shape[:2], n_bins, n_bins)
    second_marginal = (np.ones(n_bins) @ joint.view(float)).view(complex)
    return np.stack(
        [joint @ np.ones(n_bins, complex), second_marginal], axis=1
    ).reshape(-1, sums.shape[1], n_bins)


def _scattered(
    columns: Iterable[np.ndarray],
    nodes: np.ndarray,
    values: np.ndarray,
    shape: tuple[int, int, int],
) -> np.ndarray:
    """Scatter-add each row's value into its node and bin for every column. The result has shape (column, node, bin)."""
    sums = np.zeros(shape, complex)
    offsets = nodes * shape[2]
    for column, column_sums in zip(columns, sums.reshape(len(sums), -1)):
        np.add.at(
            column_sums,
            offsets + column if shape[1] > 1 else column.astype(np.intp),
            values,
        )
    return sums


def _cumulative_histograms(
    bins: np.ndarray, sizes: np.ndarray, values: np.ndarray, n_bins: int
) -> np.ndarray:
    """Build cumulative histograms (group, input slot, bin) for consecutive groups of rows with the given sizes."""
    n_slots = bins.shape[1]
    sums = np.zeros((len(sizes), n_slots, n_bins), complex)
    offsets = np.arange(0, sums.size, n_bins, np.min_scalar_type(sums.size)).reshape(
        -1, n_slots
    )
    flat_indices = offsets.repeat(sizes, axis=0) + bins
    chunk_size = max(1, _CHUNK_ELEMENTS // n_slots)
    for start in range(0, len(values), chunk_size):
        rows = slice(start, start + chunk_size)
        np.add.at(
            sums.ravel(),
            flat_indices[rows].ravel().astype(np.intp),
            values[rows].repeat(n_slots),
        )
    return sums.cumsum(axis=2)


def _bitsets_to_row_indices(bitsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each bitset's row indices, concatenated in order. For sparse bitsets, only nonzero bytes are unpacked."""
    if 4 * sizes.sum() > bitsets.size > 1024 * len(bitsets):
        return np.concatenate(
            [np.flatnonzero(bits) for bits in np.unpackbits(bitsets, axis=1).view(bool)]
        )
    byte_idx = np.flatnonzero(bitsets != 0)
    bits = np.flatnonzero(np.unpackbits(bitsets.take(byte_idx)).view(bool))
    return (
        byte_idx.take(bits >> 3)
        - np.arange(0, bitsets.size, bitsets.shape[1]).repeat(sizes)
    ) * 8 + (bits & 7)


def _chunk_slices(sizes: np.ndarray, n_slots: int, n_bins: int) -> Iterator[slice]:
    chunk_ids = ((sizes + 2 * n_bins) * n_slots).cumsum() // _CHUNK_ELEMENTS
    ends = [*(np.flatnonzero(chunk_ids[1:] != chunk_ids[:-1]) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in zip([0, *ends], ends) if start < end)

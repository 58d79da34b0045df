"""Distributed split finding with Spark (based on Panda et al. 2009).

Near the root, each tree level takes one pass: partitions compute partial histograms, a shuffle aggregates them by
node and feature, and only the best splits are collected. Deeper levels have too many nodes for this, but few rows
per node, so the rows are shuffled to one task per node, which grows the remaining subtree. Large nodes near the
depth limit are cheaper to finish with passes, which shuffle histograms instead of one copy of each row per tree.
"""

import pickle
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import arrays, storage
from riskloom.models.trees import growth, splits
from riskloom.models.trees.binning import BINNED_COLUMNS, BINNED_SCHEMA
from riskloom.models.trees.ensemble import NO_CHILD
from riskloom.models.trees.growth import Nodes, Question, SplitFinder
from riskloom.models.trees.histograms import (
    Block,
    LevelScanner,
    leaf_histograms,
    effective_row_weight,
    unpack_counts,
    accumulate_counts,
)
from riskloom.models.trees.routes import Routes
from riskloom.models.trees.settings import CLASS_CRITERIA, TreeSettings
from riskloom.models.trees.splits import ROWS, Splits
from riskloom.operators.array_sums import ArraySummer
from riskloom.session import get_shuffle_partitions

MAX_HISTOGRAM_CELLS = 2**22
MAX_SUBTREE_ROWS = 100_000
ROWS_PER_BLOCK = 2**17

# Chunk size, in rows, used when computing histograms for many trees at once.
_ROWS_PER_SCAN = 2**13
# Shuffling this many rows costs about as much as aggregating the histograms of two sibling nodes.
_ROWS_PER_HISTOGRAM = 256

# Each row holds either a serialized block or its file path, plus any cached scores.
BLOCK_SCHEMA = "block binary, file string, scores binary"
TREE_BATCH_SCHEMA = "number bigint, n_nodes bigint, nodes binary"


@dataclass(frozen=True)
class BlockReader:
    """Deserializes ``BLOCK_SCHEMA`` rows and applies the ``pending`` trees grown since scores were last cached."""

    n_bins: int
    starting_scores: np.ndarray | None = None
    pending: tuple[tuple[Routes, np.ndarray], ...] = ()

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        return map(self._block, _iter_single_rows(batches))

    def with_current_scores(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_rows(batches):
            yield row.drop_columns("scores").append_column(
                "scores", pa.array([self._block(row).scores.tobytes()])
            )

    def _block(self, row: pa.RecordBatch) -> Block:
        serialized, path, cached_scores = (column[0] for column in row.columns)
        block = (
            _mapped(path.as_py(), self.n_bins)
            if path.is_valid
            else pickle.loads(serialized.as_buffer())
        )
        if cached_scores.is_valid:
            block.scores = (
                np.frombuffer(cached_scores.as_buffer())
                .reshape(-1, len(block.labels))
                .copy()
            )
        elif self.starting_scores is not None:
            block.scores = np.tile(self.starting_scores[:, None], len(block.labels))
        for routes, node_values in self.pending:
            for root, scores in zip(routes.roots, block.scores):
                scores += routes.look_up(block.bins, root, node_values)
        return block


def pack_blocks(
    binned_df: DataFrame, n_bins: int, shared_dir: str | None = None
) -> DataFrame:
    """Pack binned rows into column-major ``BLOCK_SCHEMA`` blocks, so passes read whole blocks instead of rows.

    If ``shared_dir`` is given, it must be mounted on all executors. Each block is written there once and
    memory-mapped by later passes, which avoids copying the same bytes out of the JVM at every tree level.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"block": pa.binary(), "file": pa.string(), "scores": pa.binary()}
        )
        for batch in arrays.rebatch(batches, ROWS_PER_BLOCK):
            block = Block.from_arrow(batch, n_bins)
            block = replace(
                block,
                folds=np.asfortranarray(block.folds),
                bins=np.asfortranarray(block.bins),
            )
            row = (
                {"file": _write_block(block, shared_dir)}
                if shared_dir
                else {"block": pickle.dumps(block)}
            )
            yield pa.RecordBatch.from_pylist([row], schema)

    return binned_df.mapInArrow(pack_partition, BLOCK_SCHEMA)


class DistributedSplitFinder(SplitFinder):
    """Finds the best splits for the requested nodes with distributed passes over the rows."""

    looks_ahead = True

    def __init__(
        self,
        summer: ArraySummer,
        reader: BlockReader,
        settings: TreeSettings,
        n_inputs: int,
    ):
        self.n_inputs = n_inputs
        self._summer = summer
        self._reader = reader
        self._settings = settings
        self._n_slots = settings.inputs_per_split or n_inputs
        self.max_level_nodes = max(
            1, MAX_HISTOGRAM_CELLS // (self._n_slots * 3 * reader.n_bins)
        )

    def max_subtree_rows(self, remaining_depth: np.ndarray) -> np.ndarray:
        # Disabled for boosting: the trees are shallow, and scores would have to be shuffled with the rows.
        row_limit = (
            MAX_SUBTREE_ROWS if self._settings.criterion in CLASS_CRITERIA else 0
        )
        return np.minimum(
            row_limit,
            _ROWS_PER_HISTOGRAM * (2.0 ** np.minimum(remaining_depth - 1, 64) - 1),
        )

    def find(self, trees: Nodes, question: Question) -> Splits:
        split_matrix = Splits.none(len(question.nodes))
        by_counts = self._settings.criterion in CLASS_CRITERIA
        for start in range(0, len(split_matrix), self.max_level_nodes):
            chunk = question.take(slice(start, start + self.max_level_nodes))
            if by_counts:
                partition_fn = partial(
                    _partition_counts, trees.routes, trees.tree[chunk.nodes]
                )
            else:
                partition_fn = partial(_partition_histograms, trees)
            keys, best_splits = self._summer.reduce(
                partial(
                    partition_fn,
                    self._reader,
                    self._settings,
                    chunk.nodes,
                    chunk.inputs,
                    self._n_slots,
                ),
                (len(chunk.nodes), self._n_slots * 3 * self._reader.n_bins),
                partial(_reduce_best_splits, chunk, self._n_slots, by_counts),
                Splits.WIDTH,
            )
            split_matrix[start + keys] = best_splits
        return Splits.from_matrix(split_matrix)

    def grow_subtrees(
        self, trees: Nodes, leaves: np.ndarray
    ) -> Iterable[tuple[int, Nodes]]:
        blocks_df = self._summer.rows
        settings = self._settings
        n_bins = self._reader.n_bins

        def grow_subtree(leaf_rows: pa.Table) -> pa.Table:
            leaf = leaf_rows["leaf"][0].as_py()
            subtree_settings = settings.take(trees.tree[[leaf]])
            subtree_settings = subtree_settings._replace(
                max_depth=subtree_settings.max_depth - trees.depth[leaf]
            )
            subtree = growth.grow(
                subtree_settings,
                LevelScanner(Block.from_arrow(leaf_rows, n_bins), subtree_settings),
                trees.key[[leaf]],
            )
            return pa.table(serialize_trees(leaf, subtree))

        route_rows = partial(
            _route_rows_to_leaves, self._reader, settings, trees.routes, leaves
        )
        routed_df = blocks_df.mapInArrow(route_rows, f"{BINNED_SCHEMA}, leaf bigint")
        leaf_groups = routed_df.repartition(
            get_shuffle_partitions(blocks_df.sparkSession), "leaf"
        ).groupBy("leaf")
        return collect_trees(leaf_groups.applyInArrow(grow_subtree, TREE_BATCH_SCHEMA))


class SiblingSubtractionSplitFinder(SplitFinder):
    """Caches the leaf histograms of one shallow tree, so each pass aggregates only the smaller of two siblings."""

    looks_ahead = True

    def __init__(
        self,
        summer: ArraySummer,
        reader: BlockReader,
        settings: TreeSettings,
        n_inputs: int,
    ):
        self.n_inputs = n_inputs
        self._summer = summer
        self._reader = reader
        self._settings = settings
        self._histograms: dict[int, np.ndarray] = {}

    def find(self, trees: Nodes, question: Question) -> Splits:
        parents = np.array(
            [node for node in self._histograms if trees.left[node] != NO_CHILD], int
        )
        left = trees.left[parents]
        right_is_smaller = trees.sums[left + 1, ROWS] < trees.sums[left, ROWS]
        nodes_to_scan = left + right_is_smaller if len(parents) else question.nodes

        inputs = (
            np.arange(self.n_inputs)
            if question.barred is None
            else np.flatnonzero(~question.barred[0])
        )
        partition_fn = partial(
            _leaf_histograms,
            self._reader,
            self._settings,
            trees.routes,
            nodes_to_scan,
            inputs,
        )
        totals = self._summer.total(
            partition_fn, (len(nodes_to_scan), len(inputs) * 3 * self._reader.n_bins)
        )
        totals = totals.reshape(len(nodes_to_scan), len(inputs), 3, -1).swapaxes(1, 2)
        self._histograms.update(zip(nodes_to_scan, totals))
        for parent, larger_child, sibling_histogram in zip(
            parents, left + ~right_is_smaller, totals
        ):
            self._histograms[larger_child] = (
                self._histograms.pop(parent) - sibling_histogram
            )
        node_histograms = np.stack(
            [self._histograms[node] for node in question.nodes], axis=1
        )
        best_splits = Splits.from_matrix(
            splits.best_splits(node_histograms, question.settings)
        )
        return best_splits._replace(slot=inputs[best_splits.slot])


def create_split_finder(
    summer: ArraySummer, reader: BlockReader, settings: TreeSettings, n_inputs: int
) -> SplitFinder:
    """Create a split finder for the given settings. The choice does not affect the resulting trees.

    Sibling subtraction is used for a single tree whose leaf histograms fit within ``MAX_HISTOGRAM_CELLS`` and
    whose nodes all use the same features.
    """
    max_leaves = np.minimum(
        settings.max_leaves, 2.0 ** np.minimum(settings.max_depth, 64)
    ).sum()
    fits_in_memory = max_leaves * n_inputs * 3 * reader.n_bins <= MAX_HISTOGRAM_CELLS
    finder_cls = (
        SiblingSubtractionSplitFinder
        if fits_in_memory and settings.n_trees == 1 and not settings.inputs_per_split
        else DistributedSplitFinder
    )
    return finder_cls(summer, reader, settings, n_inputs)


def serialize_trees(number: int, nodes: Nodes) -> pa.RecordBatch:
    """Serialize a batch of trees as one ``TREE_BATCH_SCHEMA`` row."""
    return pa.record_batch(
        {"number": [number], "n_nodes": [len(nodes)], "nodes": [pickle.dumps(nodes)]}
    )


def collect_trees(grown: DataFrame) -> list[tuple[int, Nodes]]:
    """Check the node limit, then collect the tree batches to the driver, sorted by ``number``."""
    with storage.cached(grown) as cached_df:
        growth.check_node_limit(cached_df.agg(F.sum("n_nodes")).first()[0] or 0)
        collected = cached_df.toArrow().sort_by("number")
    return list(
        zip(
            collected["number"].to_pylist(),
            map(pickle.loads, collected["nodes"].to_pylist()),
        )
    )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _write_block(block: Block, shared_dir: str) -> str:
    """Write an Arrow file with one list per column. A unique name keeps task retries from affecting readers."""
    path = f"{shared_dir}/{uuid.uuid4().hex}.arrow"
    columns = (block.keys, block.labels, block.folds.T, block.bins.T)
    batch = pa.record_batch(
        [arrays.from_matrix(column.reshape(1, -1)) for column in columns],
        list(BINNED_COLUMNS),
    )
    with pa.OSFile(path, "wb") as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write_batch(batch)
    return path


def _mapped(path: str, n_bins: int) -> Block:
    with pa.memory_map(path) as file:
        keys, labels, folds, bins = (
            column.values.to_numpy()
            for column in pa.ipc.open_file(file).get_batch(0).columns
        )
    return Block(
        keys,
        labels,
        folds.reshape(-1, len(keys)).T,
        bins.reshape(-1, len(keys)).T,
        n_bins,
    )


def _iter_block_chunks(
    reader: BlockReader, batches: Iterator[pa.RecordBatch]
) -> Iterator[Block]:
    for block in reader.blocks(batches):
        for start in range(0, len(block.labels), _ROWS_PER_SCAN):
            yield block.take(slice(start, start + _ROWS_PER_SCAN))


def _leaf_histograms(
    reader: BlockReader,
    settings: TreeSettings,
    tree: Routes,
    leaves: np.ndarray,
    inputs: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Compute a cumulative histogram per leaf and feature (map step for a single tree)."""
    sums = np.zeros((len(leaves), len(inputs), 3, reader.n_bins))
    for block in reader.blocks(batches):
        sums += leaf_histograms(block, settings, tree, leaves, inputs)
    return sums.reshape(len(leaves), -1)


def _partition_histograms(
    trees: Nodes,
    reader: BlockReader,
    settings: TreeSettings,
    nodes: np.ndarray,
    inputs: np.ndarray | None,
    n_slots: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Compute a cumulative histogram per node and feature slot (map step for boosted trees)."""
    sums = np.zeros((len(nodes), n_slots, 3, reader.n_bins))
    for block in _iter_block_chunks(reader, batches):
        for node_chunk, cumulative in LevelScanner(block, settings).histograms(
            trees, nodes, inputs
        ):
            sums[node_chunk] += np.stack(cumulative, axis=2)
    return sums.reshape(len(nodes), -1)


def _partition_counts(
    trees: Routes,
    owners: np.ndarray,
    reader: BlockReader,
    settings: TreeSettings,
    nodes: np.ndarray,
    inputs: np.ndarray | None,
    n_slots: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Count rows and per-label sample draws by node, slot and bin (map step for classification trees)."""
    packed_counts = np.zeros((n_slots, len(nodes), 2, reader.n_bins), np.int64)
    node_positions = np.full(len(trees.left), -1)
    node_positions[nodes] = np.arange(len(nodes))
    for block in reader.blocks(batches):
        for tree in np.unique(owners):
            accumulate_counts(
                packed_counts,
                block,
                inputs,
                *block.drawn_at(settings, trees, tree, node_positions),
            )
    return unpack_counts(packed_counts).swapaxes(0, 1).reshape(len(nodes), -1)


def _reduce_best_splits(
    question: Question,
    n_slots: int,
    by_counts: bool,
    keys: np.ndarray,
    sums: np.ndarray,
) -> np.ndarray:
    """Select each node's best split from its aggregated histograms or counts (reduce step)."""
    cumulative = np.moveaxis(sums.reshape(len(keys), n_slots, 3, -1), 2, 0)
    if by_counts:
        row_counts, negatives, positives = (
            counts.cumsum(axis=2) for counts in cumulative
        )
        neg_weight, pos_weight = effective_row_weight(
            question.settings.class_weights[keys]
        ).T[:, :, None, None]
        cumulative = (
            row_counts,
            positives * pos_weight,
            negatives * neg_weight + positives * pos_weight,
        )
    return question.answer(keys, cumulative)


def _route_rows_to_leaves(
    reader: BlockReader,
    settings: TreeSettings,
    trees: Routes,
    leaves: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each tree, yield the sampled rows that reach one of ``leaves``, tagged with the leaf ID."""
    leaf_lookup = np.full(len(trees.left), -1)
    leaf_lookup[leaves] = leaves
    for block in reader.blocks(batches):
        columns = [
            block.keys.view(np.int64),
            block.labels,
            arrays.pack_rows(block.folds),
            arrays.pack_rows(block.bins),
        ]
        binned_batch = pa.record_batch(columns, list(BINNED_COLUMNS))
        for tree in range(settings.n_trees):
            row_indices, _, leaf_ids = block.drawn_at(
                settings, trees, tree, leaf_lookup
            )
            yield binned_batch.take(row_indices).append_column(
                "leaf", pa.array(leaf_ids)
            )

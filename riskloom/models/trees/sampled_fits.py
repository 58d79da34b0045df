"""Run the thousands of fits in a search in parallel, each on the same bounded sample of the labelled rows.

Fitting every model on the full table would take millions of passes. Instead, each model is trained once, in a task
that receives the sample, and is then scored on every slice (partition) of the table, so validation covers all rows.
The sample and slices are serialized once for all search steps and cross joined with the models without a shuffle.
"""

import math
import pickle
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import lru_cache, partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from riskloom import arrays, storage
from riskloom.models.development import SCORES_SCHEMA, Fold
from riskloom.models.trees import grid, growth, passes
from riskloom.models.trees.growth import Nodes
from riskloom.models.trees.histograms import (
    MAX_BLOCK_ROWS,
    Block,
    LevelScanner,
    SiblingScanner,
)
from riskloom.models.trees.rows import BinnedTable, FitFunction
from riskloom.models.trees.settings import TreeSettings

SLICE_ROWS = MAX_BLOCK_ROWS

# Approximate number of (tree, row) pairs that a task holds in memory at once.
_MAX_TREE_ROWS = 2**18
# Fits with many features are slow, so they go into smaller bundles to avoid straggler tasks.
_MAX_FIT_INPUTS = 720
_TASKS_PER_CORE = 4
_SAMPLING_HASH_RANGE = 2**48


class ValidationRows(NamedTuple):
    """A slice's deduplicated, binned validation rows for one fold, in column-major order, with their label counts."""

    bins: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray

    @classmethod
    def of(cls, block: Block, fold: Fold) -> "ValidationRows":
        row_indices = np.flatnonzero(fold.validates(block.folds))
        bins, inverse = arrays.distinct_rows(block.bins.take(row_indices, axis=0))
        negatives, positives = (
            np.bincount(
                2 * inverse + block.labels[row_indices], minlength=2 * len(bins)
            )
            .reshape(-1, 2)
            .T
        )
        return cls(np.asfortranarray(bins), positives, negatives)

    def scored(self, trial: int, scores: np.ndarray) -> pa.RecordBatch:
        label_counts = {"positives": self.positives, "negatives": self.negatives}
        return pa.record_batch(
            {"trial": np.full(len(scores), trial, np.int32), "score": scores}
            | label_counts
        )


ValidationLoader = Callable[[Fold], ValidationRows]
ScoreFunction = Callable[[Any, Iterable, ValidationLoader], Iterable[pa.RecordBatch]]


class SampledFits:
    """Fit models on about ``max_rows`` rows, sampled by key hash. ``batch_size`` trees can be trained together."""

    def __init__(self, table: BinnedTable, max_rows: int):
        if not 0 < max_rows <= MAX_BLOCK_ROWS // 2:
            raise ValueError(
                f"a search can learn from 1 to {MAX_BLOCK_ROWS // 2:,} rows"
            )
        self._table = table
        self._share = min(max_rows / table.size, 1.0)
        self._n_slices = math.ceil(table.size / SLICE_ROWS)
        self._spark = table.rows.sparkSession
        self._cores = self._spark.sparkContext.defaultParallelism
        self._packed: dict[str, DataFrame] = {}
        self._packing_lock = threading.Lock()
        self.batch_size = max(1, _MAX_TREE_ROWS // min(table.size, max_rows))

    def divide(self, fits: Sequence, folds: Sequence[Fold]) -> list[Sequence]:
        """Split the fits into bundles that are trained together, creating enough bundles to keep all cores busy.

        If there are enough fits per fold to fill a bundle, they are grouped by fold, so each bundle needs only that
        fold's training rows. Those are about half of the sample, which leaves room for twice as many trees.
        """
        max_size = min(
            math.ceil(_MAX_FIT_INPUTS / len(self._table.cuts)),
            math.ceil(len(fits) / self._cores),
        )
        groups, bundle_size = [fits], min(self.batch_size, max_size)
        if len(fits) >= bundle_size * len(set(folds)):
            groups, bundle_size = _group_by_fold(fits, folds), min(
                2 * self.batch_size, max_size
            )
        splits = (
            (
                group,
                np.array_split(range(len(group)), math.ceil(len(group) / bundle_size)),
            )
            for group in groups
        )
        return [
            [group[index] for index in chunk]
            for group, index_chunks in splits
            for chunk in index_chunks
        ]

    def scores(
        self,
        fit: FitFunction,
        score: ScoreFunction,
        bundles: Sequence,
        folds: Sequence[Fold] = (),
    ) -> DataFrame:
        """Run ``fit(rows, bundle)`` for each bundle, then ``score(bundle, models, load_validation)`` on each slice.

        If ``folds`` gives each bundle's fold, a task handles one fold and prepares a slice's validation rows only once.
        """
        tasks_df, lanes = self._lanes(bundles, folds)
        slices_df = self._table.rows.repartitionById(
            self._n_slices, pmod("key", lit(self._n_slices)).cast("int")
        )
        # With a single slice, trees are scored as they are trained, so no checkpoint is needed.
        if self._n_slices > 1:
            tasks_df = storage.checkpoint(
                tasks_df.mapInArrow(
                    partial(_fit_lane, fit, lanes), "lane bigint, grown binary"
                )
            )
        return self._paired(tasks_df, slices_df, "slice").mapInArrow(
            partial(_score_lane, fit, score, lanes), SCORES_SCHEMA
        )

    def trees(self, fit: FitFunction, bundle: Any) -> list[Nodes]:
        """Run ``fit(rows, bundle)`` and collect the fitted trees it yields."""
        tasks_df, lanes = self._lanes([bundle])
        trees_df = tasks_df.mapInArrow(
            partial(_fit_tree_batches, fit, lanes), passes.TREE_BATCH_SCHEMA
        )
        return [nodes for _, nodes in passes.collect_trees(trees_df)]

    def _lanes(
        self, bundles: Sequence, folds: Sequence[Fold] = ()
    ) -> tuple[DataFrame, Broadcast]:
        """Distribute the bundles across lanes, where a lane is the list of bundles that one task processes.

        Return one task row per lane, joined with the sample, and a broadcast of each lane's serialized bundles.
        """
        groups = _group_by_fold(bundles, folds) or [bundles]
        lanes_per_group = max(1, _TASKS_PER_CORE * self._cores // len(groups))
        lane_bundles = [
            group[lane::lanes_per_group]
            for group in groups
            for lane in range(min(len(group), lanes_per_group))
        ]
        lanes = self._spark.sparkContext.broadcast([*map(pickle.dumps, lane_bundles)])
        n_lanes = len(lane_bundles)
        sample_df = self._table.rows.filter(
            pmod(xxhash64("key"), lit(_SAMPLING_HASH_RANGE))
            < self._share * _SAMPLING_HASH_RANGE
        )
        tasks_df = self._spark.range(n_lanes, numPartitions=n_lanes).toDF("lane")
        return self._paired(tasks_df, sample_df.repartition(1), "sample"), lanes

    def _paired(self, tasks_df: DataFrame, rows: DataFrame, name: str) -> DataFrame:
        """Cross join the tasks with each partition of ``rows``, serialized only once as a block in column ``name``."""
        with self._packing_lock:
            if name not in self._packed:
                blocks_df = rows.mapInArrow(
                    partial(_serialize_block, name, self._table.n_bins),
                    f"{name} binary",
                )
                self._packed[name] = storage.checkpoint(blocks_df)
        return tasks_df.crossJoin(self._packed[name].hint("shuffle_replicate_nl"))


class SampledRows:
    """``TrainingRows`` implementation backed by a single in-memory block within a task."""

    def __init__(self, block: Block):
        self.block = replace(block)
        self._scanner: SiblingScanner | None = None

    def total(
        self, aggregate_block: Callable[[Block], np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        return aggregate_block(self.block).reshape(shape)

    def grow(self, settings: TreeSettings) -> Nodes:
        (n_rows, n_features), n_bins = self.block.bins.shape, self.block.n_bins
        if grid.supports_grid_scan(settings, n_rows, n_features, n_bins):
            return growth.grow(
                settings,
                grid.GridScanner(
                    grid.cell_sums(settings, self.block), n_features, n_bins
                ),
            )
        return growth.grow(settings, LevelScanner(self.block, settings))

    def start_scores(self, initial_scores: np.ndarray, folds: Iterable[Fold]) -> None:
        train_mask = np.any([fold.trains(self.block.folds) for fold in folds], axis=0)
        if train_mask.any():
            self.block = self.block.take(np.flatnonzero(train_mask))
        self.block.scores = np.tile(initial_scores[:, None], len(self.block.labels))
        self._scanner = SiblingScanner(self.block)

    def boost(self, settings: TreeSettings) -> Nodes:
        self._scanner.begin(settings)
        trees = growth.grow(settings, self._scanner)
        self._scanner.add_leaf_values(trees)
        return trees


def _group_by_fold(items: Sequence, folds: Sequence[Fold]) -> list[list]:
    return [
        [item for item, item_fold in zip(items, folds) if item_fold == fold]
        for fold in dict.fromkeys(folds)
    ]


def _serialize_block(
    name: str, n_bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield pa.record_batch(
            {
                name: [
                    pickle.dumps(
                        Block.from_arrow(pa.Table.from_batches(batches), n_bins)
                    )
                ]
            }
        )


def _iter_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (task for batch in batches for task in batch.to_pylist())


def _load_or_fit_models(
    fit: FitFunction, lanes: Broadcast, task: dict
) -> Iterator[tuple[Any, Iterable]]:
    """Pair each bundle in the task's lane with its trees, loading them from the task if present or else fitting them."""
    bundles = pickle.loads(lanes.value[task["lane"]])
    if "grown" in task:
        return zip(bundles, pickle.loads(task.pop("grown")))
    sample = pickle.loads(task.pop("sample"))
    return ((bundle, fit(SampledRows(sample), bundle)) for bundle in bundles)


def _fit_lane(
    fit: FitFunction, lanes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for task in _iter_tasks(batches):
        models = [list(trees) for _, trees in _load_or_fit_models(fit, lanes, task)]
        yield pa.record_batch({"lane": [task["lane"]], "grown": [pickle.dumps(models)]})


def _score_lane(
    fit: FitFunction,
    score: ScoreFunction,
    lanes: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for task in _iter_tasks(batches):
        load_validation = lru_cache(maxsize=1)(
            partial(ValidationRows.of, pickle.loads(task.pop("slice")))
        )
        for bundle, models in _load_or_fit_models(fit, lanes, task):
            yield from score(bundle, models, load_validation)


def _fit_tree_batches(
    fit: FitFunction, lanes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for task in _iter_tasks(batches):
        ((_, tree_batches),) = _load_or_fit_models(fit, lanes, task)
        yield from (
            passes.serialize_trees(batch_index, trees)
            for batch_index, trees in enumerate(tree_batches)
        )

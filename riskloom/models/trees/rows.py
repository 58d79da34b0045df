"""Distributed tree training on the full partitioned dataset, with one pass per tree level."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import replace
from functools import partial
from typing import Any, Protocol

import numpy as np
from pyspark.sql import DataFrame

from riskloom import storage
from riskloom.models.development import DevelopmentSet, Fold
from riskloom.models.trees import binning, grid, growth, passes
from riskloom.models.trees.growth import Nodes
from riskloom.models.trees.histograms import Block
from riskloom.models.trees.routes import Routes
from riskloom.models.trees.settings import TreeSettings
from riskloom.operators.array_sums import ArraySummer

# Caching scores costs as much as replaying _REPLAYS_PER_WRITE trees on every row, plus a fixed job overhead
# equivalent to one task replaying a single tree on _ROW_REPLAYS_PER_JOB rows.
_REPLAYS_PER_WRITE = 20
_ROW_REPLAYS_PER_JOB = 4_000_000
# Task startup costs more than aggregating this many rows.
_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 2_000_000


class TrainingRows(Protocol):
    """Training operations on binned rows. Each row holds a running score for each model being fitted."""

    def total(
        self, block_fn: Callable[[Block], np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        """Apply ``block_fn`` to every block and sum the resulting matrices."""

    def grow(self, settings: TreeSettings) -> Nodes:
        """Grow classification trees."""

    def start_scores(self, initial_scores: np.ndarray, folds: Iterable[Fold]) -> None:
        """Initialize every row's scores. Rows that are in no fold's training set may be dropped."""

    def boost(self, settings: TreeSettings) -> Nodes:
        """Run one boosting round, adding a new tree to each of the first ``settings.n_trees`` log-odds scores."""


FitFunction = Callable[[TrainingRows, Any], Iterable]


class BinnedTable:
    """A development set with binned features."""

    def __init__(self, data: DevelopmentSet, n_bins: int):
        self.n_bins = n_bins
        self.size = data.size
        self.cuts = binning.find_cuts(data, n_bins)
        self.rows = storage.checkpoint(binning.binned_rows(data, self.cuts))

    def trees(
        self, fit: FitFunction, bundle: Any, trees_at_once: int = 1
    ) -> Iterator[Nodes]:
        """Yield the trees from ``fit(rows, bundle)``. Only aggregates and splits are collected to the driver."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        max_tasks = cores * math.ceil(self.size / (cores * _MAX_ROWS_PER_TASK))
        n_tasks = max(
            2, min(max_tasks, self.size * trees_at_once // _MIN_ROWS_PER_TASK)
        )
        partitioned_df = self.rows.repartition(n_tasks, "key")
        with (
            storage.mounted_scratch(
                partitioned_df.sparkSession, "tree-blocks"
            ) as shared_dir,
            storage.cached(
                storage.checkpoint(
                    passes.pack_blocks(partitioned_df, self.n_bins, shared_dir)
                )
            ) as blocks_df,
            closing(
                PartitionedRows(blocks_df, self.size, len(self.cuts), self.n_bins)
            ) as rows,
        ):
            yield from fit(rows, bundle)


class PartitionedRows:
    """``TrainingRows`` implementation backed by an arbitrarily large DataFrame of packed blocks.

    Each pass replays the trees grown since the scores were last cached. The cache is refreshed once the cumulative
    replay cost reaches the cost of refreshing it: every few trees on a large table, and rarely on a small one.
    """

    def __init__(self, blocks_df: DataFrame, n_rows: int, n_inputs: int, n_bins: int):
        self._binned = blocks_df
        self._n_rows = n_rows
        self._n_inputs = n_inputs
        self._reader = passes.BlockReader(n_bins)
        self._summer = ArraySummer(blocks_df)
        self._grown: list[tuple[Routes, np.ndarray]] = []
        self._replays = 0
        concurrent_tasks = min(
            blocks_df.rdd.getNumPartitions(),
            blocks_df.sparkSession.sparkContext.defaultParallelism,
        )
        rows_per_core = max(n_rows / concurrent_tasks, _MIN_ROWS_PER_TASK)
        self._max_replays = _REPLAYS_PER_WRITE + _ROW_REPLAYS_PER_JOB / rows_per_core

    def total(
        self, block_fn: Callable[[Block], np.ndarray], shape: tuple[int, int]
    ) -> np.ndarray:
        read_blocks = self._reader.blocks
        return self._summer.total(
            lambda batches: sum(map(block_fn, read_blocks(batches)), np.zeros(shape)),
            shape,
        )

    def grow(self, settings: TreeSettings) -> Nodes:
        n_inputs = self._n_inputs
        n_bins = self._reader.n_bins
        if grid.supports_grid_scan(settings, self._n_rows, n_inputs, n_bins):
            sums = self.total(
                partial(grid.cell_sums, settings),
                (settings.n_trees, 3 * n_bins**n_inputs),
            )
            return growth.grow(settings, grid.GridScanner(sums, n_inputs, n_bins))
        return growth.grow(
            settings,
            passes.create_split_finder(self._summer, self._reader, settings, n_inputs),
        )

    def start_scores(self, initial_scores: np.ndarray, folds: Iterable[Fold]) -> None:
        self._reader = replace(self._reader, starting_scores=initial_scores)

    def boost(self, settings: TreeSettings) -> Nodes:
        trees = self.grow(settings)
        self._grown.append((trees.routes, trees.value))
        self._reader = replace(
            self._reader, pending=(*self._reader.pending, self._grown[-1])
        )
        # Use this tree's depth to estimate how many passes the next tree will need.
        self._replays += len(self._reader.pending) * max(trees.depth.max(), 1)
        if self._replays >= self._max_replays + len(self._grown):
            self._cache_scores()
        return trees

    def close(self) -> None:
        if self._summer.rows is not self._binned:
            self._summer.rows.unpersist()

    def _cache_scores(self) -> None:
        """Cache scores recomputed from the original blocks and all trees so far, keeping the lineage one step long."""
        compute_scores = replace(
            self._reader, pending=tuple(self._grown)
        ).with_current_scores
        self.close()
        self._summer = ArraySummer(
            self._binned.mapInArrow(compute_scores, passes.BLOCK_SCHEMA).persist()
        )
        self._reader, self._replays = replace(self._reader, pending=()), 0

"""Decision tree and random forest learners. A leaf's probability is its weighted default rate.

Hyperparameters that only prune trees or reduce their number do not affect tree growth. Trials that differ
only in those share one set of trees, so the 1,792 combinations in the default tree grid need just 16 trees.
"""

import logging
import math
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.models.additive import AdditiveModel
from riskloom.models.development import ALL_ROWS, Fold, Settings, Trial
from riskloom.models.trees import ensemble, growth
from riskloom.models.trees.binning import MAX_BINS
from riskloom.models.trees.ensemble import NO_CHILD
from riskloom.models.trees.growth import Nodes
from riskloom.models.trees.histograms import Block, effective_row_weight
from riskloom.models.trees.learner import TreeLearner, depth_limit
from riskloom.models.trees.pruning import PruningParams, pruned, surviving_nodes
from riskloom.models.trees.routes import Routes
from riskloom.models.trees.rows import TrainingRows
from riskloom.models.trees.sampled_fits import ValidationLoader, ValidationRows
from riskloom.models.trees.settings import TreeSettings
from riskloom.models.trees.splits import ROWS, TARGET
from riskloom.operators.splitting import balanced_weights
from riskloom.sizing import create_small_dataframe

logger = logging.getLogger(__name__)

_INPUTS_PER_SPLIT = {"sqrt": math.sqrt, "log2": math.log2}
_TREES_PER_PASS = 125


class _TrialSpec(NamedTuple):
    """The tree count and pruning parameters that a trial applies to a shared set of trees."""

    trial: int
    n_trees: int
    pruning: PruningParams


class _TreeGroup(NamedTuple):
    """A set of trees shared across trials, given as batches of tree indices that are grown together."""

    settings: TreeSettings
    batches: Sequence[range]
    uses: Sequence[_TrialSpec] = ()


class _AveragedTrees(TreeLearner):
    @abstractmethod
    def _growth(self, fold: Fold, settings: Settings) -> TreeSettings:
        """Return the settings that affect tree growth."""

    def _bundles(self, trials: Sequence[Trial]) -> list[_TreeGroup]:
        specs_by_settings = defaultdict(list)
        for trial_id, (fold, settings) in enumerate(trials):
            specs_by_settings[self._growth(fold, settings)].append(
                _TrialSpec(
                    trial_id, settings.get("n_estimators", 1), _build_pruning(settings)
                )
            )
        bundles = []
        for tree_settings, specs in specs_by_settings.items():
            merged_settings = tree_settings._replace(
                max_depth=max(spec.pruning.max_depth for spec in specs),
                min_samples_split=min(spec.pruning.min_samples_split for spec in specs),
            )
            batches = _batches(
                max(spec.n_trees for spec in specs), self.sample.batch_size
            )
            bundles.append(_TreeGroup(merged_settings, batches, specs))
        # Schedule the largest groups first to avoid straggler tasks.
        return sorted(
            bundles,
            key=lambda bundle: (-len(bundle.batches), bundle.settings.min_samples_leaf),
        )

    def _whole_model(self, settings: Settings) -> _TreeGroup:
        """Build the tree group for one model, using all rows unless that could make it too large to broadcast.

        In that case each tree trains on its own subsample, sized so its leaves fit within its share of the node limit.
        """
        ((tree_settings, _, (spec,)),) = self._bundles([Trial(ALL_ROWS, settings)])
        max_leaves = ensemble.MAX_NODES // (2 * spec.n_trees)
        # Leave 10% headroom for random variation in the sample size.
        max_rows = 0.9 * max_leaves * tree_settings.min_samples_leaf
        if (
            tree_settings.max_depth > math.log2(max_leaves)
            and self.data.size > max_rows
        ):
            logger.warning(
                "%s: each tree learns from about %d of %d rows",
                self.family,
                max_rows,
                self.data.size,
            )
            tree_settings = tree_settings._replace(row_share=max_rows / self.data.size)
        return _TreeGroup(
            tree_settings, _batches(spec.n_trees, _TREES_PER_PASS), [spec]
        )

    def model_of(self, batches: Iterable[Nodes]) -> AdditiveModel:
        return AdditiveModel(
            self.data.input_names,
            "average",
            trees=growth.to_ensemble(batches, self.table.cuts),
        )


class DecisionTree(_AveragedTrees):
    """A single tree split by Gini impurity or entropy, with optional class balancing and cost-complexity pruning."""

    family = "decision_tree"
    has_few_scores = True
    default_bins = tuning_bins = MAX_BINS
    defaults = {
        "criterion": "gini",
        "max_depth": 5,
        "min_samples_split": 50,
        "min_samples_leaf": 20,
        "balanced": True,
        "ccp_alpha": 0.0,
    }

    def grow(self, **settings) -> "GrownTree":
        """Fit a tree on the development rows like ``fit``, but retain the per-node statistics."""
        bundle = self._whole_model(self._complete(settings))
        (nodes,) = self.table.trees(_grow_trees, bundle)
        return GrownTree(
            self, pruned(nodes, bundle.uses[0].pruning), bundle.settings.class_weights
        )

    def _fit(self, settings: Settings) -> AdditiveModel:
        return self.grow(**settings).model()

    def _validation_scores(self, trials: Sequence[Trial]) -> DataFrame:
        bundles = self._bundles(trials)
        return self.sample.scores(
            _grow_trees,
            _score_tree,
            bundles,
            [bundle.settings.fold for bundle in bundles],
        )

    def _growth(self, fold: Fold, settings: Settings) -> TreeSettings:
        if settings["criterion"] not in ("gini", "entropy"):
            raise ValueError("criterion must be 'gini' or 'entropy'")
        weights = (
            balanced_weights(*self.data.class_counts(fold))
            if settings["balanced"]
            else (1.0, 1.0)
        )
        return TreeSettings(
            settings["criterion"],
            fold=fold,
            class_weights=weights,
            min_samples_leaf=settings["min_samples_leaf"],
        )


class GrownTree(NamedTuple):
    """A fitted decision tree with node statistics, which can be pruned further or exported as a table."""

    learner: DecisionTree
    nodes: Nodes
    class_weights: tuple[float, float]

    def model(self) -> AdditiveModel:
        return self.learner.model_of([self.nodes])

    def pruned(self, ccp_alpha: float) -> "GrownTree":
        return self._replace(
            nodes=pruned(self.nodes, PruningParams(ccp_alpha=ccp_alpha))
        )

    def node_table(self) -> DataFrame:
        """Return one row per node. Paths are 'T' plus an 'L' or 'R' per level; leaves have null input_name and cut."""
        nodes = self.nodes
        data = self.learner.data
        cuts = self.learner.table.cuts
        negative_weight, positive_weight = self.class_weights
        defaults_per_target = 1 / effective_row_weight(positive_weight)
        rows, stack = [], [("T", 0)]
        while stack:
            path, node = stack.pop()
            n_rows = int(nodes.sums[node, ROWS])
            n_defaults = round(nodes.sums[node, TARGET] * defaults_per_target)
            total_weight = (
                n_defaults * positive_weight + (n_rows - n_defaults) * negative_weight
            )
            split = (None, None)
            if (left := nodes.left[node]) != NO_CHILD:
                split = (
                    data.input_names[nodes.input[node]],
                    cuts[nodes.input[node], nodes.bin[node]],
                )
                stack += [(path + "R", left + 1), (path + "L", left)]
            rows.append(
                (
                    path,
                    *split,
                    n_rows,
                    n_defaults,
                    n_defaults * positive_weight / total_weight,
                )
            )
        schema = "path string, input_name string, cut double, n_rows bigint, n_defaults bigint, probability double"
        return create_small_dataframe(data.spark, rows, schema)


class RandomForest(_AveragedTrees):
    """Gini trees on bootstrap samples, with class weights balanced within each sample."""

    family = "random_forest"
    defaults = {
        "n_estimators": 100,
        "max_depth": 10,
        "min_samples_split": 10,
        "min_samples_leaf": 5,
        "max_features": "sqrt",
    }

    def _fit(self, settings: Settings) -> AdditiveModel:
        bundle = self._whole_model(settings)
        return self.model_of(
            self.table.trees(_grow_trees, bundle, trees_at_once=len(bundle.batches[0]))
        )

    def _validation_scores(self, trials: Sequence[Trial]) -> DataFrame:
        return self.sample.scores(_grow_forest, _score_forest, self._bundles(trials))

    def _growth(self, fold: Fold, settings: Settings) -> TreeSettings:
        if settings["max_features"] not in _INPUTS_PER_SPLIT:
            raise ValueError("max_features must be 'sqrt' or 'log2'")
        n_inputs = max(
            1,
            int(
                _INPUTS_PER_SPLIT[settings["max_features"]](len(self.data.input_names))
            ),
        )
        return TreeSettings(
            "gini",
            bootstrap=True,
            inputs_per_split=n_inputs,
            fold=fold,
            min_samples_leaf=settings["min_samples_leaf"],
        )


def _build_pruning(settings: Settings) -> PruningParams:
    return PruningParams(
        depth_limit(settings["max_depth"]),
        settings["min_samples_split"],
        settings.get("ccp_alpha", 0.0),
    )


def _batches(n_trees: int, size: int) -> list[range]:
    return [
        range(start, min(start + size, n_trees)) for start in range(0, n_trees, size)
    ]


def _grow_trees(rows: TrainingRows, bundle: _TreeGroup) -> Iterator[Nodes]:
    for tree_indices in bundle.batches:
        settings = TreeSettings.stack(
            [bundle.settings._replace(tree_no=tree_idx) for tree_idx in tree_indices]
        )
        if settings.bootstrap:
            class_counts = rows.total(
                partial(_bootstrap_class_counts, settings), (len(tree_indices), 2)
            )
            settings = settings._replace(
                class_weights=np.array(
                    [balanced_weights(*counts) for counts in class_counts]
                )
            )
        yield rows.grow(settings)


def _bootstrap_class_counts(settings: TreeSettings, block: Block) -> np.ndarray:
    bootstrap_counts = (
        block.draws(settings.take(slice(tree, tree + 1)))[0]
        for tree in range(settings.n_trees)
    )
    return np.array(
        [np.bincount(block.labels, counts, 2) for counts in bootstrap_counts]
    )


def _score_tree(
    bundle: _TreeGroup, grown: Iterable[Nodes], validation: ValidationLoader
) -> Iterator[pa.RecordBatch]:
    (tree,) = grown
    yield from _leaf_scores(bundle, tree, validation(bundle.settings.fold))


def _leaf_scores(
    bundle: _TreeGroup, tree: Nodes, rows: ValidationRows
) -> Iterator[pa.RecordBatch]:
    """Count validation rows once per node of the unpruned tree, then reuse the counts for each pruned tree's leaves."""
    row_leaves = tree.routes.look_up(rows.bins, 0, np.arange(len(tree)))
    counts = np.array(
        [
            np.bincount(row_leaves, labels, len(tree))
            for labels in (rows.positives, rows.negatives)
        ],
        np.int64,
    )
    is_split = tree.left != NO_CHILD
    for depth in reversed(range(tree.depth.max())):
        parents = np.flatnonzero(is_split & (tree.depth == depth))
        counts[:, parents] = (
            counts[:, tree.left[parents]] + counts[:, tree.left[parents] + 1]
        )

    is_retained = surviving_nodes(
        tree, [spec.pruning for spec in bundle.uses]
    ) == np.arange(len(tree))
    spec_idx, leaf_idx = np.nonzero(
        is_retained & ~(is_split & is_retained[:, tree.left]) & counts.any(axis=0)
    )
    columns = {
        "trial": np.array([spec.trial for spec in bundle.uses], np.int32)[spec_idx],
        "score": tree.value[leaf_idx],
    }
    yield pa.record_batch(
        columns | {"positives": counts[0, leaf_idx], "negatives": counts[1, leaf_idx]}
    )


def _grow_forest(
    rows: TrainingRows, bundle: _TreeGroup
) -> Iterator[tuple[Routes, np.ndarray]]:
    """Grow each batch of trees and yield its routes and its node values under each trial's pruning."""
    for trees in _grow_trees(rows, bundle):
        yield trees.routes, trees.value[
            surviving_nodes(trees, [spec.pruning for spec in bundle.uses])
        ]


def _score_forest(
    bundle: _TreeGroup,
    grown: Iterable[tuple[Routes, np.ndarray]],
    validation: ValidationLoader,
) -> Iterator[pa.RecordBatch]:
    rows = validation(bundle.settings.fold)
    sums = np.zeros((len(bundle.uses), len(rows.bins)))
    for tree_indices, (routes, node_values) in zip(bundle.batches, grown):
        leaves = routes.leaves(rows.bins)
        for spec, values, trial_sums in zip(bundle.uses, node_values, sums):
            trial_sums += sum(
                values.take(leaves[: max(0, spec.n_trees - tree_indices.start)])
            )
    for spec, trial_sums in zip(bundle.uses, sums):
        yield rows.scored(spec.trial, trial_sums / spec.n_trees)

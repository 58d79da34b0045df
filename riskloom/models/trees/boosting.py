"""Three families of gradient-boosted trees trained on log loss.

A model with fewer trees is a prefix of one with more, so trials that differ only in ``n_estimators`` share one
boosting run, which is scored each time it reaches a trial's tree count.
"""

import math
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.models.additive import AdditiveModel
from riskloom.models.development import ALL_ROWS, Fold, Settings, Trial
from riskloom.models.trees import growth
from riskloom.models.trees.growth import Nodes
from riskloom.models.trees.learner import TreeLearner, depth_limit
from riskloom.models.trees.routes import Routes
from riskloom.models.trees.rows import BinnedTable, TrainingRows
from riskloom.models.trees.sampled_fits import SampledFits, ValidationLoader
from riskloom.models.trees.settings import TreeSettings
from riskloom.operators.splitting import balanced_weights, positive_weights

# Lower bound on a class's total weight, which keeps the initial log odds finite if a class is absent.
_MIN_CLASS_WEIGHT = 1e-6


class _BoostingRun(NamedTuple):
    """Configuration of one boosted model. ``trials_at`` maps a tree count to the trials scored at that count."""

    settings: TreeSettings
    intercept: float
    trials_at: dict[int, list[int]]

    @property
    def n_trees(self) -> int:
        return max(self.trials_at)


class _BoostedTrees(TreeLearner):
    candidates_per_step = 27

    @abstractmethod
    def _growth(self, fold: Fold, settings: Settings) -> TreeSettings:
        """Build the per-tree settings for the given fold and hyperparameters."""

    def _fit(self, settings: Settings) -> AdditiveModel:
        return self._fit_on(self.table, settings)

    def refit(self, **settings) -> AdditiveModel:
        """Refit the selected model on the search sample, because its tree count was tuned for that sample size."""
        return self._fit_on(self.sample, self._complete(settings))

    def _fit_on(
        self, rows: BinnedTable | SampledFits, settings: Settings
    ) -> AdditiveModel:
        (run,) = self._runs([Trial(ALL_ROWS, settings)])
        trees = growth.to_ensemble(rows.trees(_boost, [run]), self.table.cuts)
        return AdditiveModel(
            self.data.input_names, "logistic", run.intercept, trees=trees
        )

    def _validation_scores(self, trials: Sequence[Trial]) -> DataFrame:
        # Batch trees of similar size together, since a batch takes as many steps as its largest tree.
        runs = sorted(
            self._runs(trials),
            key=lambda run: (run.settings.max_leaves, run.settings.max_depth),
        )[::-1]
        run_groups = self.sample.divide(runs, [run.settings.fold for run in runs])
        batches = [sorted(group, key=lambda run: -run.n_trees) for group in run_groups]
        return self.sample.scores(_boost_routes, _score, batches)

    def _runs(self, trials: Sequence[Trial]) -> list[_BoostingRun]:
        grouped = defaultdict(dict)
        for trial_idx, (fold, settings) in enumerate(trials):
            grouped[self._growth(fold, settings)].setdefault(
                settings["n_estimators"], []
            ).append(trial_idx)
        return [
            _BoostingRun(settings, self._base_log_odds(settings), trials_at)
            for settings, trials_at in grouped.items()
        ]

    def _base_log_odds(self, settings: TreeSettings) -> float:
        weighted_counts = np.multiply(
            self.data.class_counts(settings.fold), settings.class_weights
        )
        negatives, positives = np.maximum(weighted_counts, _MIN_CLASS_WEIGHT)
        return math.log(positives / negatives)


class GradientBoosting(_BoostedTrees):
    """Unweighted stochastic gradient boosting (Friedman 2002) with least-squares splits and a Newton step per leaf."""

    family = "gradient_boosting"
    defaults = {
        "n_estimators": 100,
        "learning_rate": 0.1,
        "max_depth": 3,
        "subsample": 0.8,
        "min_samples_split": 2,
    }

    def _growth(self, fold: Fold, settings: Settings) -> TreeSettings:
        return TreeSettings(
            "variance",
            fold=fold,
            max_depth=depth_limit(settings["max_depth"]),
            min_samples_split=settings["min_samples_split"],
            row_share=settings["subsample"],
            learning_rate=settings["learning_rate"],
        )


class RegularizedBoosting(_BoostedTrees):
    """Second-order boosting with L1 (reg_alpha), L2 (reg_lambda) and split (gamma) penalties.

    The positive (default) class is upweighted by the class ratio of the full development set in every fold.
    """

    family = "regularized_boosting"
    defaults = {
        "max_depth": 4,
        "n_estimators": 100,
        "learning_rate": 0.05,
        "subsample": 0.8,
        "colsample_bytree": 0.8,
        "gamma": 0.1,
        "reg_alpha": 0.1,
        "reg_lambda": 5.0,
    }

    def _growth(self, fold: Fold, settings: Settings) -> TreeSettings:
        return TreeSettings(
            "newton",
            fold=fold,
            class_weights=positive_weights(*self.data.class_counts()),
            max_depth=depth_limit(settings["max_depth"]),
            min_leaf_weight=1.0,
            min_gain=settings["gamma"],
            l1=settings["reg_alpha"],
            l2=settings["reg_lambda"],
            row_share=settings["subsample"],
            input_share=settings["colsample_bytree"],
            learning_rate=settings["learning_rate"],
        )


class LeafwiseBoosting(_BoostedTrees):
    """Class-balanced second-order boosting. Trees grow leaf-wise (best-first), with at least 20 rows per leaf."""

    family = "leafwise_boosting"
    defaults = {
        "n_estimators": 100,
        "learning_rate": 0.05,
        "num_leaves": 31,
        "max_depth": None,
    }

    def _growth(self, fold: Fold, settings: Settings) -> TreeSettings:
        return TreeSettings(
            "newton",
            fold=fold,
            class_weights=balanced_weights(*self.data.class_counts(fold)),
            max_depth=depth_limit(settings["max_depth"]),
            max_leaves=settings["num_leaves"],
            min_samples_leaf=20,
            min_leaf_weight=1e-3,
            learning_rate=settings["learning_rate"],
        )


def _boost(rows: TrainingRows, runs: Sequence[_BoostingRun]) -> Iterator[Nodes]:
    """Yield each boosting round's trees, one per active run. ``runs`` must be sorted by descending tree count."""
    settings = TreeSettings.stack([run.settings for run in runs])
    tree_counts = np.array([run.n_trees for run in runs])
    rows.start_scores(
        np.array([run.intercept for run in runs]), {run.settings.fold for run in runs}
    )
    for tree_no in range(tree_counts[0]):
        n_active = np.count_nonzero(tree_counts > tree_no)
        yield rows.boost(
            settings.take(slice(n_active))._replace(tree_no=np.full(n_active, tree_no))
        )


def _boost_routes(
    rows: TrainingRows, runs: Sequence[_BoostingRun]
) -> Iterator[tuple[Routes, np.ndarray]]:
    return ((trees.routes, trees.value) for trees in _boost(rows, runs))


def _score(
    runs: Sequence[_BoostingRun],
    grown: Iterable[tuple[Routes, np.ndarray]],
    validation: ValidationLoader,
) -> Iterator[pa.RecordBatch]:
    rounds = list(grown)
    for run_idx, run in enumerate(runs):
        rows = validation(run.settings.fold)
        log_odds = np.full(len(rows.bins), run.intercept)
        for n_trees, (routes, values) in enumerate(rounds[: run.n_trees], 1):
            log_odds = log_odds + routes.look_up(
                rows.bins, routes.roots[run_idx], values
            )
            yield from (
                rows.scored(trial_idx, log_odds)
                for trial_idx in run.trials_at.get(n_trees, ())
            )

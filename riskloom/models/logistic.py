"""Class-balanced logistic regression with an L2 penalty, fitted by Newton's method.

With a few dozen inputs the Hessian is small, and Newton's method converges in about eight passes over the data
even on collinear inputs, where L-BFGS needs hundreds. All trials in a search share those passes.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom import arrays, storage
from riskloom.models.additive import AdditiveModel
from riskloom.models.development import (
    ALL_ROWS,
    SCORES_SCHEMA,
    DevelopmentSet,
    Fold,
    Learner,
    Settings,
    Trial,
    to_scores_batch,
)
from riskloom.operators.array_sums import ArraySummer
from riskloom.operators.splitting import balanced_weights

MAX_ITERATIONS = 2000

# A fit has converged when the predicted decrease in mean loss from a full Newton step is below this.
_TOLERANCE = 1e-13


class LogisticRegression(Learner):
    """Minimises ``c`` times the weighted log loss plus half the squared L2 norm; the intercept is not penalised."""

    family = "logistic_regression"
    defaults = {"c": 1.0}

    def __init__(self, data: DevelopmentSet):
        super().__init__(data)
        # Warm-start each refit from a solution found in the same search with the same penalty.
        self._solutions: dict[tuple[int, float], np.ndarray] = {}

    def _fit(self, settings: Settings) -> AdditiveModel:
        intercept, *weights = self._minimise([Trial(ALL_ROWS, settings)])[0].tolist()
        names = self.data.input_names
        return AdditiveModel(names, "logistic", intercept, dict(zip(names, weights)))

    def _validation_scores(self, trials: Sequence[Trial]) -> DataFrame:
        scorer = partial(
            _score_validation_rows,
            [trial.fold for trial in trials],
            self._minimise(trials),
        )
        return self.data.rows.mapInArrow(scorer, SCORES_SCHEMA)

    def _minimise(self, trials: Sequence[Trial]) -> np.ndarray:
        """Solve for the intercept and coefficients of each trial."""
        if any(trial.settings["c"] <= 0 for trial in trials):
            raise ValueError("c must be positive")
        keys = [(trial.fold.outer, trial.settings["c"]) for trial in trials]
        initial_points = np.array(
            [
                self._solutions.get(key, np.zeros(len(self.data.input_names) + 1))
                for key in keys
            ]
        )
        with storage.cached(
            self.data.rows.drop("id").mapInArrow(_packed, "block binary")
        ) as blocks:
            solutions = self._iterate(ArraySummer(blocks), trials, initial_points)
        self._solutions.update(zip(keys, solutions))
        return solutions

    def _iterate(
        self, aggregator: ArraySummer, trials: Sequence[Trial], points: np.ndarray
    ) -> np.ndarray:
        """Run Newton iterations from ``points``, halving any step that increases the loss."""
        n_params = points.shape[1]
        class_weights = np.array(
            [balanced_weights(*self.data.class_counts(trial.fold)) for trial in trials]
        )
        penalties = np.outer(
            [1 / trial.settings["c"] for trial in trials], np.arange(n_params) > 0
        )
        tolerance = _TOLERANCE * self.data.size

        steps = np.zeros_like(points)
        losses = np.full(len(trials), np.inf)
        active = list(range(len(trials)))
        for _ in range(MAX_ITERATIONS):
            candidates = points + steps
            compute_terms = partial(
                _newton_terms,
                [trials[i].fold for i in active],
                class_weights[active],
                candidates[active],
            )
            for i, sums in zip(
                active.copy(),
                aggregator.total(
                    compute_terms, (len(active), 1 + n_params + n_params**2)
                ),
            ):
                loss = sums[0] + penalties[i] @ candidates[i] ** 2 / 2
                if loss > losses[i] + tolerance:
                    steps[i] /= 2
                    continue
                gradient = sums[1 : 1 + n_params] + penalties[i] * candidates[i]
                hessian = sums[1 + n_params :].reshape(n_params, n_params) + np.diag(
                    penalties[i]
                )
                points[i], losses[i], steps[i] = (
                    candidates[i],
                    loss,
                    -np.linalg.lstsq(hessian, gradient)[0],
                )
                if -gradient @ steps[i] < tolerance:
                    active.remove(i)
            if not active:
                return points + steps
        raise ArithmeticError(
            f"logistic regression did not converge in {MAX_ITERATIONS} iterations"
        )


def _newton_terms(
    folds: Sequence[Fold],
    class_weights: np.ndarray,
    points: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Compute a partition's weighted loss, gradient and flattened Hessian, concatenated into one row per trial."""
    n_params = points.shape[1]
    sums = np.zeros((len(folds), 1 + n_params + n_params**2))
    blocks = (
        pickle.loads(block.as_buffer()) for batch in batches for block in batch["block"]
    )
    for trial_indices, design, labels in _rows_by_fold(folds, Fold.trains, blocks):
        for i in trial_indices:
            sample_weights = class_weights[i, labels]
            log_odds = design @ points[i]
            probability = arrays.sigmoid(log_odds)
            scaled = (
                design
                * np.sqrt(sample_weights * probability * (1 - probability))[:, None]
            )
            sums[i, 0] += sample_weights @ (
                np.logaddexp(0, log_odds) - labels * log_odds
            )
            sums[i, 1 : 1 + n_params] += (
                sample_weights * (probability - labels)
            ) @ design
            sums[i, 1 + n_params :] += (scaled.T @ scaled).ravel()
    return sums


def _score_validation_rows(
    folds: Sequence[Fold], points: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for trial_indices, design, labels in _rows_by_fold(
        folds, Fold.validates, map(_batch_to_arrays, batches)
    ):
        # Sum column by column so identical rows get identical scores, which a blocked matmul does not guarantee.
        log_odds = sum(
            np.outer(weights, column)
            for weights, column in zip(points[trial_indices].T, design.T)
        )
        yield to_scores_batch(trial_indices, log_odds, labels)


def _batch_to_arrays(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a record batch to a block of (design matrix, labels, fold assignments)."""
    design = np.column_stack([np.ones(len(batch)), arrays.to_matrix(batch["inputs"])])
    return design, batch["label"].to_numpy(), arrays.to_matrix(batch["folds"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pickle each block into a single binary value so Spark avoids per-element conversion on every pass."""
    return (
        pa.record_batch(
            {"block": [pickle.dumps(_batch_to_arrays(batch), pickle.HIGHEST_PROTOCOL)]}
        )
        for batch in batches
    )


def _rows_by_fold(
    folds: Sequence[Fold],
    row_filter,
    blocks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield (trial indices, design matrix, labels) per block and fold, for the rows matching ``row_filter``."""
    trials_by_fold = defaultdict(list)
    for i, fold in enumerate(folds):
        trials_by_fold[fold].append(i)
    for design, labels, row_folds in blocks:
        for fold, trial_indices in trials_by_fold.items():
            mask = row_filter(fold, row_folds)
            yield trial_indices, design[mask], labels[mask]

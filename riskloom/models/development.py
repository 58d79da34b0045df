"""The development dataset and the interface for fitting and tuning a model family."""

import hashlib
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, expr, xxhash64

from riskloom import storage
from riskloom.operators.preprocessing import PreparedData, input_vector
from riskloom.operators.splitting import HOLDOUT_FOLD, assign_folds, development_rows
from riskloom.session import ship_library
from riskloom.sizing import collect_bounded

Settings = Mapping[str, Any]

# Validation output: counts of positive and negative rows by trial and score.
SCORES_SCHEMA = "trial int, score double, positives bigint, negatives bigint"

_MIN_ROWS_PER_TASK = 2000


class Fold(NamedTuple):
    """A nested cross-validation split: within search ``outer``, validate on fold ``inner`` and train on the rest.

    If ``inner`` is ``HOLDOUT_FOLD``, train on all of the search's rows and validate on the outer fold.
    """

    outer: int
    inner: int

    def trains(self, folds: np.ndarray) -> np.ndarray:
        return (folds[:, self.outer] != HOLDOUT_FOLD) & ~self.validates(folds)

    def validates(self, folds: np.ndarray) -> np.ndarray:
        return folds[:, self.outer] == self.inner


ALL_ROWS = Fold(0, HOLDOUT_FOLD)


class Trial(NamedTuple):
    fold: Fold
    settings: Settings


class SharedFolds:
    """Caches fold assignments for reuse across feature sets with the same ids and labels."""

    def __init__(self):
        self._dealt: dict[tuple, DataFrame] = {}
        self._lock = threading.Lock()

    def of(self, accounts: DataFrame) -> DataFrame:
        digest = tuple(
            accounts.agg(
                count("*"), F.sum(xxhash64("id", "label").cast("decimal(20)"))
            ).first()
        )
        with self._lock:
            if digest not in self._dealt:
                self._dealt[digest] = storage.checkpoint(assign_folds(accounts))
            return self._dealt[digest]


class DevelopmentSet:
    """The train and validation accounts of a feature set, checkpointed as (id, label, folds, inputs)."""

    def __init__(
        self,
        prepared: PreparedData,
        with_folds: bool = True,
        shared_folds: SharedFolds | None = None,
    ):
        self.preprocessor = prepared.preprocessor
        self.input_names = prepared.preprocessor.input_names
        self.spark = prepared.rows.sparkSession
        if not self.input_names:
            raise ValueError(
                "there is nothing to learn from: no input has a value in the train split"
            )
        ship_library(self.spark)

        accounts = development_rows(prepared.rows)
        if with_folds:
            fold_assignments = (
                shared_folds.of(accounts) if shared_folds else assign_folds(accounts)
            )
            accounts = accounts.join(fold_assignments.drop("label"), "id")
        else:
            accounts = accounts.withColumn("folds", expr("array(1Y)"))
        rows = accounts.select(
            "id", "label", "folds", input_vector(self.input_names).alias("inputs")
        )
        self.rows = storage.checkpoint(rows)

        strata = self.rows.groupBy("label", "folds").agg(
            count("*"), bit_xor(xxhash64("id"))
        )
        self._strata = sorted(
            collect_bounded(strata, "combinations of label and folds")
        )
        labels, folds, sizes, _ = map(np.array, zip(*self._strata))
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("labels must be 0 or 1")
        self._labels = labels
        self._folds = folds
        self._sizes = sizes
        self._class_counts: dict[Fold, tuple[int, int]] = {}
        self._shared: dict[Hashable, Any] = {}
        self._sharing_lock = threading.Lock()
        self.size = int(sizes.sum())
        self.n_searches = folds.shape[1]

        min_partitions = min(
            self.spark.sparkContext.defaultParallelism, self.size // _MIN_ROWS_PER_TASK
        )
        if self.rows.rdd.getNumPartitions() < min_partitions:
            self.rows = storage.checkpoint(self.rows.repartition(min_partitions, "id"))

    def shared(self, key: Hashable, factory: Callable[[], Any]) -> Any:
        """Return the value cached under ``key``, calling ``factory`` on a miss. All learners share the cache."""
        with self._sharing_lock:
            if key not in self._shared:
                self._shared[key] = factory()
            return self._shared[key]

    def class_counts(self, fold: Fold = ALL_ROWS) -> tuple[int, int]:
        """Return the (negative, positive) counts of the fold's training rows."""
        if fold not in self._class_counts:
            negatives, positives = np.bincount(
                self._labels, self._sizes * fold.trains(self._folds), 2
            )
            self._class_counts[fold] = int(negatives), int(positives)
        return self._class_counts[fold]

    @property
    def default_rate(self) -> float:
        return self.class_counts()[1] / self.size

    @property
    def fingerprint(self) -> str:
        """A digest of the ids, labels, folds and input statistics that identifies the dataset across restarts."""
        statistics = [
            f"{item.name} {item.center:.9g} {item.spread:.9g}"
            for item in self.preprocessor.inputs
        ]
        return hashlib.sha256(
            repr((list(map(tuple, self._strata)), statistics)).encode()
        ).hexdigest()


class Learner(ABC):
    """Base class for fitting one model family on a development set."""

    family: ClassVar[str]
    defaults: ClassVar[Settings]
    # Candidates evaluated between writes to the search log. Use None when candidates share most of their computation.
    candidates_per_step: ClassVar[int | None] = None
    # Whether the model's scores have low cardinality regardless of the validation set size.
    has_few_scores: ClassVar[bool] = False

    def __init__(self, data: DevelopmentSet):
        self.data = data

    @classmethod
    def for_tuning(cls, data: DevelopmentSet) -> "Learner":
        """Create a learner configured for the tuning jobs."""
        return cls(data)

    @property
    def options(self) -> Mapping[str, Any]:
        """Learner options that affect fitting, excluding the hyperparameters."""
        return {}

    def fit(self, **settings: Any) -> Model:
        """Fit on all development rows. The model adds probability and prediction columns to preprocessed rows."""
        return self._fit(self._complete(settings))

    def refit(self, **settings: Any) -> Model:
        """Refit with the best hyperparameters from a search."""
        return self.fit(**settings)

    def validation_scores(self, trials: Sequence[Trial]) -> DataFrame:
        """Fit every trial and return its validation scores as ``SCORES_SCHEMA``, with trials indexed from 0.

        Trials are batched so they can share passes over the data and often reuse entire trees.
        """
        return self._validation_scores(
            [Trial(fold, self._complete(settings)) for fold, settings in trials]
        )

    @abstractmethod
    def _fit(self, settings: Settings) -> Model: ...

    @abstractmethod
    def _validation_scores(self, trials: Sequence[Trial]) -> DataFrame: ...

    def _complete(self, settings: Settings) -> Settings:
        if unknown := sorted(settings.keys() - self.defaults.keys()):
            raise ValueError(f"{self.family} has no setting {', '.join(unknown)}")
        return {**self.defaults, **settings}


def to_scores_batch(
    trial_ids: Sequence[int], scores: np.ndarray, labels: np.ndarray
) -> pa.RecordBatch:
    """Convert a score matrix of shape (len(trial_ids), len(labels)) to a ``SCORES_SCHEMA`` record batch."""
    positives = np.tile(labels.astype(np.int64), len(trial_ids))
    trial_column = np.repeat(np.asarray(trial_ids, np.int32), len(labels))
    return pa.record_batch(
        {
            "trial": trial_column,
            "score": scores.ravel(),
            "positives": positives,
            "negatives": 1 - positives,
        }
    )

"""Base class for tree learners, which bin the development set once and reuse it across fits."""

import threading
from typing import ClassVar

from riskloom.models.development import DevelopmentSet, Learner
from riskloom.models.trees.rows import BinnedTable
from riskloom.models.trees.sampled_fits import SampledFits
from riskloom.models.trees.settings import UNLIMITED

MAX_SEARCH_ROWS = 50_000


class TreeLearner(Learner):
    """Base learner that discretizes each feature into at most ``n_bins`` bins, regardless of table size.

    ``fit`` trains on all rows. Hyperparameter search trials train on a sample of about ``max_search_rows``
    labelled rows, and are validated against the full table.
    """

    default_bins: ClassVar[int] = 64
    # Tuning an ensemble grows hundreds of thousands of trees, and split cost scales with the number of bins.
    tuning_bins: ClassVar[int] = 16

    def __init__(
        self,
        data: DevelopmentSet,
        n_bins: int | None = None,
        max_search_rows: int = MAX_SEARCH_ROWS,
    ):
        super().__init__(data)
        self.n_bins = n_bins or self.default_bins
        self.max_search_rows = max_search_rows
        # Search steps start concurrently; the lock ensures that only the first one creates the sample.
        self._lock = threading.Lock()
        self._sample: SampledFits | None = None

    @classmethod
    def for_tuning(cls, data: DevelopmentSet) -> "TreeLearner":
        return cls(data, cls.tuning_bins)

    @property
    def options(self) -> dict[str, int]:
        return {"n_bins": self.n_bins, "max_search_rows": self.max_search_rows}

    @property
    def table(self) -> BinnedTable:
        return self.data.shared(
            ("bins", self.n_bins), lambda: BinnedTable(self.data, self.n_bins)
        )

    @property
    def sample(self) -> SampledFits:
        with self._lock:
            self._sample = self._sample or SampledFits(self.table, self.max_search_rows)
            return self._sample


def depth_limit(max_depth: int | None) -> int:
    return UNLIMITED if max_depth is None else max_depth

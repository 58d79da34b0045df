"""Tree hyperparameters and deterministic, hash-based random sampling."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from riskloom.models.development import ALL_ROWS, Fold
from riskloom.operators.splitting import SEED

UNLIMITED = 2**31 - 1

# Classification criteria. The others, 'variance' and 'newton', fit the gradients of the log loss.
CLASS_CRITERIA = ("gini", "entropy")

_SHARED_FIELDS = 3


class TreeSettings(NamedTuple):
    """Hyperparameters for one tree. After ``stack``, each field holds an array with one entry per tree.

    The first three fields remain scalars, because all trees in a batch must share them.
    """

    criterion: str
    bootstrap: bool = False
    inputs_per_split: int | None = None
    fold: Fold = ALL_ROWS
    tree_no: int = 0
    class_weights: tuple[float, float] = (1.0, 1.0)
    max_depth: int = UNLIMITED
    max_leaves: int = UNLIMITED
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    min_leaf_weight: float = 0.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0
    row_share: float = 1.0
    input_share: float = 1.0
    learning_rate: float = 1.0

    @classmethod
    def stack(cls, trees: Sequence["TreeSettings"]) -> "TreeSettings":
        (shared_fields,) = {tree[:_SHARED_FIELDS] for tree in trees}
        return cls(
            *shared_fields,
            *map(np.array, zip(*(tree[_SHARED_FIELDS:] for tree in trees)))
        )

    def take(self, indices: np.ndarray | slice) -> "TreeSettings":
        return TreeSettings(
            *self[:_SHARED_FIELDS], *(field[indices] for field in self[_SHARED_FIELDS:])
        )

    @property
    def n_trees(self) -> int:
        return len(self.tree_no)

    @property
    def keys(self) -> np.ndarray:
        """Per-tree random keys. Trees with the same ``tree_no`` share a key, which reduces noise between trials."""
        return splitmix64(splitmix64(self.tree_no.astype(np.uint64)) + np.uint64(SEED))


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash the keys with SplitMix64 (Steele, Lea and Flood 2014)."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def uniform_draws(keys: np.ndarray, item_keys: np.ndarray) -> np.ndarray:
    """Return a uniform value in [0, 1) for each key and item, deterministic across tasks and retries."""
    return (splitmix64(keys[:, None] ^ item_keys) >> np.uint64(11)) * 2.0**-53


def shuffle_inputs(keys: np.ndarray, n_inputs: int) -> np.ndarray:
    """Return a random permutation of the feature indices for each key."""
    return uniform_draws(
        keys, splitmix64(np.arange(n_inputs, dtype=np.uint64))
    ).argsort(axis=1)


def sample_inputs(keys: np.ndarray, n_inputs: int, sample_size: int) -> np.ndarray:
    """Sample ``sample_size`` feature indices per key, uniformly without replacement (Floyd's algorithm)."""
    upper_bounds = np.arange(n_inputs - sample_size, n_inputs)
    sampled = (
        uniform_draws(splitmix64(upper_bounds.astype(np.uint64)), keys)
        * (upper_bounds[:, None] + 1)
    ).astype(np.intp)
    for step in range(1, sample_size):
        sampled[step, (sampled[:step] == sampled[step]).any(axis=0)] = upper_bounds[
            step
        ]
    return np.ascontiguousarray(sampled.T)

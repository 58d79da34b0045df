"""Deterministic stratified splits and cross-validation folds.

Accounts are ordered by a hash of their id, so assignment depends only on ids and labels, not on row
order, partitioning or task retries. Class proportions are exact, not expected values.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    struct,
    substring,
    when,
)

from riskloom import storage
from riskloom.operators.running_totals import running_totals_by_range
from riskloom.schema import require_columns
from riskloom.session import get_shuffle_partitions
from riskloom.sizing import collect_bounded

SEED = 42
OUTER_FOLDS = 5
INNER_FOLDS = 3

# Sentinel in ``folds`` for the outer fold in which the account is held out.
HOLDOUT_FOLD = 0

_FIRST_SCAN_DIGITS = 2
_DIGITS_PER_SCAN = 3
_MAX_LISTED_KEYS = 4096
_MAX_RANGE_DIGITS = 5
_HASH_DIGITS = 32


class SplitOptions(NamedTuple):
    """The arguments of ``with_split``."""

    val_percent: int = 15
    test_percent: int = 15
    seed: int = SEED


@dataclass(frozen=True)
class _SplitBoundary:
    """Search state for a split's last account: its ``rank`` among the ``size`` accounts with hash prefix ``prefix``."""

    label: int
    split: str
    rank: int
    size: int
    prefix: str = ""
    account_id: int | None = None


def with_split(
    accounts: DataFrame, val_percent: int = 15, test_percent: int = 15, seed: int = SEED
) -> DataFrame:
    """Add a split column ('train', 'val' or 'test') with the given percentages, stratified by label.

    Only the last account of each split has to be found, which takes a few count aggregations over id and label.
    Rows are then compared with these boundaries as literals, so the accounts are neither sorted nor shuffled.
    """
    require_columns(accounts, "id", "label")
    if min(val_percent, test_percent) < 0 or val_percent + test_percent >= 100:
        raise ValueError(
            "the validation and test shares must leave some accounts for training"
        )
    hashed = accounts.withColumn("_hash", _shuffle_hash("split", seed))
    cumulative_percents = {
        "train": 100 - val_percent - test_percent,
        "val": 100 - test_percent,
    }
    split = lit("test")
    for boundary in reversed(_find_boundaries(hashed, cumulative_percents)):
        within_boundary = expr(
            f"label = {boundary.label} AND (_hash, bigint(id)) <= ('{boundary.prefix}', {boundary.account_id}L)"
        )
        split = when(within_boundary, boundary.split).otherwise(split)
    return hashed.withColumn("split", split).drop("_hash")


def development_rows(split_accounts: DataFrame) -> DataFrame:
    """Return the train and validation rows, which are used to tune and fit models."""
    return split_accounts.filter("split != 'test'")


def holdout_rows(split_accounts: DataFrame) -> DataFrame:
    return split_accounts.filter("split = 'test'")


def assign_folds(
    accounts: DataFrame,
    outer_folds: int = OUTER_FOLDS,
    inner_folds: int = INNER_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign accounts to stratified nested cross-validation folds, returning (id, label, folds).

    ``folds[k]`` is the account's 1-based inner fold in the hyperparameter search of outer fold k, or ``HOLDOUT_FOLD``.
    Outer fold 0 is the final search and has no holdout.
    """
    outer_ranked = _running_totals_by_hash(
        accounts.select("id", "label", lit(1).alias("one")), "outer", seed, ["one"]
    )
    membership_columns = [f"in_fold_{fold}" for fold in range(outer_folds + 1)]
    fold_membership = outer_ranked.selectExpr(
        "id",
        "label",
        *(
            f"int(1 + (running_one - 1) % {outer_folds} != {fold}) AS {name}"
            for fold, name in enumerate(membership_columns)
        ),
    )
    # All searches use the same account ordering, so a single window computes the ranks for all of them.
    inner_ranked = _running_totals_by_hash(
        storage.checkpoint(fold_membership), "inner", seed, membership_columns
    )
    inner_fold_exprs = (
        f"tinyint(IF({name} = 1, 1 + (running_{name} - 1) % {inner_folds}, {HOLDOUT_FOLD}))"
        for name in membership_columns
    )
    return inner_ranked.selectExpr(
        "id", "label", f"array({', '.join(inner_fold_exprs)}) AS folds"
    )


def with_class_weights(accounts: DataFrame) -> DataFrame:
    """Add default_rate and two weight columns that correct for class imbalance.

    balanced_weight gives both classes the same total weight. positive_weight leaves non-defaults at 1 and
    scales defaults up to match them.
    """
    negatives, positives = accounts.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()

    def weight_by_label(weights: tuple[float, float]) -> Column:
        return when(col("label") == 1, weights[1]).otherwise(weights[0])

    return accounts.withColumns(
        {
            "default_rate": lit(positives / max(negatives + positives, 1)),
            "balanced_weight": weight_by_label(balanced_weights(negatives, positives)),
            "positive_weight": weight_by_label(positive_weights(negatives, positives)),
        }
    )


def balanced_weights(negatives: float, positives: float) -> tuple[float, float]:
    """Return the weights for labels 0 and 1 that give each class a total weight of half the row count."""
    weight_per_class = (negatives + positives) / 2
    return weight_per_class / max(negatives, 1), weight_per_class / max(positives, 1)


def positive_weights(negatives: float, positives: float) -> tuple[float, float]:
    """Return the weights for labels 0 and 1 that balance the classes by scaling only the positives."""
    return 1.0, negatives / max(positives, 1)


def _shuffle_hash(salt: str, seed: int) -> Column:
    return md5(concat(lit(f"{salt}:{seed}:"), col("id").cast("string")))


def _running_totals_by_hash(
    rows: DataFrame, salt: str, seed: int, measures: Sequence[str]
) -> DataFrame:
    """Compute running totals per label in hash order. Hashes are uniform, so their prefixes give balanced ranges."""
    prefix_length = min(
        1 + math.ceil(math.log(get_shuffle_partitions(rows.sparkSession), 16)),
        _MAX_RANGE_DIGITS,
    )
    bucketed = rows.withColumn("_hash", _shuffle_hash(salt, seed)).withColumns(
        {
            "_range": substring("_hash", 1, prefix_length),
            "_order": struct("_hash", "id"),
        }
    )
    return running_totals_by_range(bucketed, ["label"], "_range", "_order", measures)


def _find_boundaries(
    hashed: DataFrame, cumulative_percents: dict[str, int]
) -> list[_SplitBoundary]:
    """Find split boundaries by radix selection: each scan counts the remaining candidates by a longer hash prefix."""
    prefix_counts = _count_by_prefix(hashed, _FIRST_SCAN_DIGITS)
    boundaries = []
    for label in sorted({row.label for row in prefix_counts}):
        class_size = sum(row.size for row in prefix_counts if row.label == label)
        cutoffs = (
            _SplitBoundary(label, split, percent * class_size // 100, class_size)
            for split, percent in cumulative_percents.items()
        )
        boundaries += [
            _narrow_boundary(cutoff, prefix_counts)
            for cutoff in cutoffs
            if cutoff.rank > 0
        ]

    while boundaries and (prefix_length := len(boundaries[0].prefix)) < _HASH_DIGITS:
        can_collect_keys = (
            max(boundary.size for boundary in boundaries) <= _MAX_LISTED_KEYS
        )
        prefixes = [f"{boundary.label}:{boundary.prefix}" for boundary in boundaries]
        candidates = hashed.filter(
            concat_ws(":", "label", substring("_hash", 1, prefix_length)).isin(prefixes)
        )
        prefix_counts = _count_by_prefix(
            candidates,
            _HASH_DIGITS if can_collect_keys else prefix_length + _DIGITS_PER_SCAN,
        )
        boundaries = [
            _narrow_boundary(boundary, prefix_counts) for boundary in boundaries
        ]
    return boundaries


def _count_by_prefix(hashed: DataFrame, prefix_length: int) -> list[Row]:
    account_id = col("id") if prefix_length >= _HASH_DIGITS else lit(0)
    counts = hashed.groupBy(
        "label",
        substring("_hash", 1, prefix_length).alias("prefix"),
        account_id.alias("account_id"),
    ).agg(count("*").alias("size"))
    prefix_counts = collect_bounded(counts, "pairs of label and hash prefix")
    if any(row.label is None or row.prefix is None for row in prefix_counts):
        raise ValueError("every account needs an id and a label")
    return sorted(prefix_counts)


def _narrow_boundary(
    boundary: _SplitBoundary, prefix_counts: Sequence[Row]
) -> _SplitBoundary:
    rank = boundary.rank
    for label, prefix, account_id, size in prefix_counts:
        if label == boundary.label and prefix.startswith(boundary.prefix):
            if rank <= size:
                return replace(
                    boundary, rank=rank, size=size, prefix=prefix, account_id=account_id
                )
            rank -= size
    raise ValueError("the accounts changed while they were being split")

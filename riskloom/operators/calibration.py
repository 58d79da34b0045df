"""Distributed isotonic calibration using the pool adjacent violators algorithm (PAVA).

Rows pooled within any probability range are also pooled in the global solution. Each task runs PAVA on its own
sorted range partition and only the resulting steps are merged, which avoids sending all of a model's scores to one task.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from riskloom.operators.metrics import MODEL_KEYS
from riskloom.session import ship_library


def isotonic_steps(scores: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Fit an isotonic regression of label on probability for each group and return its steps.

    Rows with a null probability are excluded. Calibrated probabilities are strictly increasing across steps.
    """
    ship_library(scores.sparkSession)
    score_counts = (
        scores.where("probability IS NOT NULL")
        .groupBy(*keys, col("probability").alias("probability_low"))
        .agg(count("*").alias("n"), count_if(col("label") == 1).alias("n_defaults"))
        .withColumns(
            {
                "probability_high": col("probability_low"),
                "total": col("probability_low") * col("n"),
            }
        )
    )
    partitioned = score_counts.repartitionByRange(
        *keys, "probability_low"
    ).sortWithinPartitions(*keys, "probability_low")
    pooled = partitioned.mapInPandas(
        partial(_pool_partition_steps, list(keys)), score_counts.schema
    )

    def merge_and_number_steps(steps: pd.DataFrame) -> pd.DataFrame:
        steps = _pool_adjacent_violators(steps.sort_values("probability_low"))
        return steps.assign(step_no=np.arange(1, len(steps) + 1))

    steps = pooled.groupBy(*keys).applyInPandas(
        merge_and_number_steps, score_counts.withColumn("step_no", lit(0)).schema
    )
    return steps.selectExpr(
        *keys,
        "step_no",
        "probability_low",
        "probability_high",
        "total / n AS mean_probability",
        "n",
        "n_defaults",
        "n_defaults / n AS calibrated_probability",
    )


def _pool_partition_steps(
    keys: list[str], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    pending: list[pd.DataFrame] = []
    for batch in batches:
        *completed, last = (
            _pool_adjacent_violators(group)
            for _, group in pd.concat([*pending, batch]).groupby(keys, sort=False)
        )
        pending = [last]
        yield from completed
    yield from pending


def _pool_adjacent_violators(steps: pd.DataFrame) -> pd.DataFrame:
    """Merge one group's sorted steps until their default rates, compared as exact fractions, strictly increase."""
    pools: list[tuple[int, int, int]] = []
    for start, (n, n_defaults) in enumerate(
        zip(steps["n"].tolist(), steps["n_defaults"].tolist())
    ):
        while pools and pools[-1][2] * n >= n_defaults * pools[-1][1]:
            start, prev_n, prev_defaults = pools.pop()
            n = n + prev_n
            n_defaults = n_defaults + prev_defaults
        pools.append((start, n, n_defaults))
    starts, sizes, default_counts = np.array(pools).T
    return steps.iloc[starts].assign(
        n=sizes,
        n_defaults=default_counts,
        probability_high=np.maximum.reduceat(
            steps["probability_high"].to_numpy(), starts
        ),
        total=np.add.reduceat(steps["total"].to_numpy(), starts),
    )

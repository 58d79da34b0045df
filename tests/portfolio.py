"""A small synthetic portfolio with nulls, ties, a constant column and many duplicate feature vectors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom import arrays
from riskloom.models.development import DevelopmentSet

COLUMNS = ("limit_bal", "age", "pay_0", "pay_2", "bill_amt1", "pay_amt1")


def make_synthetic_accounts(spark: SparkSession, n_rows: int = 600) -> DataFrame:
    rng = np.random.default_rng(7)
    columns = {
        "limit_bal": rng.integers(1, 40, n_rows) * 10_000.0,
        "age": np.full(n_rows, 40.0),
        "pay_0": rng.choice([-2.0, -1, 0, 0, 0, 1, 2, 3], n_rows),
        "pay_2": rng.choice([-1.0, 0, 0, 2], n_rows),
        "bill_amt1": rng.lognormal(9, 1.5, n_rows).round() - 500,
        "pay_amt1": rng.lognormal(7, 1.5, n_rows).round(),
    }
    is_dormant = rng.random(n_rows) < 1 / 3
    for name, value in zip(COLUMNS, (50_000, 40, -2, -1, 0, 0)):
        columns[name][is_dormant] = value
    logits = (
        columns["pay_0"].clip(0)
        + 1.5 * (columns["bill_amt1"] > columns["limit_bal"] / 10)
        - 2
    )
    labels = (rng.random(n_rows) < arrays.sigmoid(logits)).astype(np.int32)
    with_nulls = {
        name: pa.array(values, mask=rng.random(n_rows) < 0.03)
        for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"id": np.arange(n_rows) * 3 - 30, **with_nulls, "label": labels})
    ).coalesce(3)


class LocalRows(NamedTuple):
    """A development set collected to the driver as NumPy arrays, sorted by id."""

    ids: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    inputs: np.ndarray

    @classmethod
    def of(cls, dataset: DevelopmentSet) -> "LocalRows":
        table = dataset.rows.toArrow().sort_by("id")
        return cls(
            *(table[name].to_numpy() for name in ("id", "label")),
            *(arrays.to_matrix(table[name]) for name in ("folds", "inputs")),
        )

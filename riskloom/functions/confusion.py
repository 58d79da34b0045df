"""Confusion matrix counts and metrics derived from the tp, fp, fn and tn columns. The positive class is 1."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def counts() -> list[Column]:
    """Return aggregate expressions that compute tp, fp, fn and tn from the label and prediction columns."""
    return [
        expr(f"count_if(label = {label} AND prediction = {prediction})").alias(cell)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either operand is null."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def accuracy() -> Column:
    return safe_divide("tp + tn", "tp + fp + fn + tn")


def precision() -> Column:
    return safe_divide("tp", "tp + fp")


def recall() -> Column:
    return safe_divide("tp", "tp + fn")


def f1() -> Column:
    return safe_divide("2 * tp", "2 * tp + fp + fn")


_METRICS = {"accuracy": accuracy, "precision": precision, "recall": recall, "f1": f1}


def metric_column(name: str) -> Column:
    if name not in _METRICS:
        raise ValueError(
            f"the metric must be one of {', '.join(_METRICS)}, not {name!r}"
        )
    return _METRICS[name]()


def metric_columns() -> list[Column]:
    """Return the accuracy, precision, recall and F1 columns, each aliased to its metric name."""
    return [metric_column(name).alias(name) for name in _METRICS]

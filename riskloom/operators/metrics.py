"""Exact classification metrics for scored accounts.

Scores are rows of (keys..., label, prediction, probability), one per account and model. The probability
is null for models that do not output one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from riskloom.functions import confusion
from riskloom.operators.running_totals import running_totals

MODEL_KEYS = ("feature_set", "model")
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc")


def ranking_score() -> Column:
    """Return the score used to rank accounts: the probability, falling back to the 0/1 prediction if null."""
    return coalesce("probability", col("prediction").cast("double"))


def class_counts() -> list[Column]:
    """Return aggregate expressions that count positives and negatives in the label column."""
    return [
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    ]


def threshold_table(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute running totals of positives and negatives over each group's distinct scores, in descending order.

    Adds point_no (1-based), tp and fp (counts at or above the score), the class totals total_positives and
    total_negatives, and next_positives and next_negatives for the next lower score.
    """
    points = score_counts.withColumn("points", lit(1))
    totals = running_totals(
        points, keys, desc("score"), ["positives", "negatives", "points"]
    )
    return totals.withColumnsRenamed(
        {
            "running_positives": "tp",
            "running_negatives": "fp",
            "running_points": "point_no",
        }
    )


def roc_auc() -> Column:
    """Return the ROC AUC aggregate expression for a threshold table.

    This is the probability that a default scores higher than a non-default, counting ties as one half.
    """
    concordant_pairs = "sum(negatives * (tp - positives / 2))"
    return expr(
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS roc_auc"
    )


def average_precision() -> Column:
    """Return the average precision aggregate expression for a threshold table, without interpolation."""
    return confusion.safe_divide(
        "sum(positives * (tp / (tp + fp)))", "sum(positives)"
    ).alias("pr_auc")


def confusion_metrics(scores: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute tp, fp, fn, tn, accuracy, precision, recall and F1 per group. Supports streaming DataFrames."""
    return (
        scores.groupBy(*keys)
        .agg(*confusion.counts())
        .select("*", *confusion.metric_columns())
    )


def confusion_matrix(scores: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Return the four (label, prediction, n) cells for each group, including those with a zero count."""
    cells = ", ".join(
        f"{label}, {prediction}, {cell}"
        for cell, (label, prediction) in confusion.CONFUSION_CELLS.items()
    )
    return confusion_metrics(scores, keys).selectExpr(
        *keys, f"stack(4, {cells}) AS (label, prediction, n)"
    )


def score_thresholds(scores: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Build a threshold table with true positive, false positive and null probability counts per ranking score."""
    score_counts = scores.groupBy(*keys, ranking_score().alias("score")).agg(
        *class_counts(),
        expr("count_if(label = 1 AND prediction = 1) AS caught"),
        expr("count_if(label = 0 AND prediction = 1) AS false_alarms"),
        expr("count_if(probability IS NULL) AS ungraded"),
    )
    return threshold_table(score_counts, keys)


def metrics_table(scores: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute n, n_defaults and the six ``METRICS`` per group, without binning the scores."""
    return metrics_from_thresholds(score_thresholds(scores, keys), keys)


def metrics_from_thresholds(
    thresholds: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute ``metrics_table`` from the output of ``score_thresholds``."""
    totals = thresholds.groupBy(*keys).agg(
        roc_auc(),
        average_precision(),
        expr("sum(caught) AS tp"),
        expr("sum(false_alarms) AS fp"),
        expr("sum(positives - caught) AS fn"),
        expr("sum(negatives - false_alarms) AS tn"),
    )
    count_columns = expr("tp + fp + fn + tn AS n"), expr("tp + fn AS n_defaults")
    return totals.select(
        *keys, *count_columns, *confusion.metric_columns(), "roc_auc", "pr_auc"
    )

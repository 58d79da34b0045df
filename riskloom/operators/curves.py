"""ROC curves, precision-recall curves and decision threshold sweeps.

Rows with a null probability are excluded, so a model that outputs no probabilities has no curve.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number

from riskloom import storage
from riskloom.functions import confusion, decisions, literals
from riskloom.functions.buckets import with_bucket_index
from riskloom.operators import metrics
from riskloom.operators.metrics import MODEL_KEYS
from riskloom.operators.running_totals import running_totals
from riskloom.operators.summaries import SKETCH_ACCURACY
from riskloom.sizing import broadcast_if_small

# Two classes of 120 steps give at most 243 points, less than 0.01 apart on either axis.
_COMPACT_CURVE_STEPS = 120

# With s steps per class, the error is below 1/s for ROC AUC and below 3/s for average precision.
_APPROXIMATE_METRIC_STEPS = 500

_MAX_BROADCAST_EDGES = 2_000_000


def roc_curve(scores: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute the exact ROC curve from the origin, dropping redundant thresholds between identical steps."""
    return roc_curve_from_thresholds(_thresholds(scores, keys), keys)


def roc_curve_from_thresholds(
    thresholds: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute ``roc_curve`` from a threshold table."""
    corners = thresholds.filter(
        "point_no = 1 OR NOT (positives <=> next_positives AND negatives <=> next_negatives)"
    )
    points = corners.select(
        *keys, "score", "tp", "fp", "total_positives", "total_negatives", "points"
    )
    numbered = running_totals(points, keys, desc("score"), ["points"])
    return _roc_points(numbered.withColumnRenamed("running_points", "point_no"), keys)


def pr_curve(scores: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute precision and recall at every distinct probability, preceded by a starting point at recall 0."""
    return pr_curve_from_thresholds(_thresholds(scores, keys), keys)


def pr_curve_from_thresholds(
    thresholds: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute ``pr_curve`` from a threshold table."""
    return _with_origin(thresholds, keys).selectExpr(
        *keys,
        "point_no",
        "threshold",
        "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
        "IF(point_no = 0, 0D, coalesce(try_divide(tp, total_positives), 1D)) AS recall",
    )


def compact_roc_curve(scores: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Downsample the ROC curve to at most 250 exact points, without sorting the scores.

    Every omitted point is within 0.01 of a returned point.
    """
    ranking_scores = scores.filter("probability IS NOT NULL").selectExpr(
        *keys, "label", "probability AS score"
    )
    thresholds = _coarse_thresholds(
        ranking_scores, keys, _COMPACT_CURVE_STEPS, col("edges_passed")
    )
    return _roc_points(thresholds, keys)


def approximate_ranking_metrics(
    scores: DataFrame, keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Approximate ROC AUC to within 0.005 and average precision to within 0.01, without sorting the scores."""
    ranking_scores = scores.select(
        *keys, "label", metrics.ranking_score().alias("score")
    )
    # A heavily tied score is always a bin edge. Giving each edge its own step keeps such ties exact.
    step_index = expr("2 * edges_passed - int(score <=> get(edges, edges_passed - 1))")
    return (
        _coarse_thresholds(ranking_scores, keys, _APPROXIMATE_METRIC_STEPS, step_index)
        .groupBy(*keys)
        .agg(
            expr("sum(positives + negatives) AS n"),
            expr("sum(positives) AS n_defaults"),
            metrics.roc_auc(),
            metrics.average_precision(),
        )
    )


def threshold_sweep(scores: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Count accounts and defaults in each risk band at every allowed threshold, in steps of one percent.

    Probabilities are pre-aggregated between consecutive band limits, so only those counts are exploded per threshold.
    """
    percents = range(
        round(100 * decisions.MIN_THRESHOLD), round(100 * decisions.MAX_THRESHOLD) + 1
    )
    limits = sorted(
        {percent / 100 / divisor for percent in percents for divisor in (1, 2)}
    )
    scores_with_limits = scores.filter("probability IS NOT NULL").withColumn(
        "limits", expr(literals.double_array(limits))
    )
    bucket_counts = (
        with_bucket_index(
            scores_with_limits, "limits_passed", "probability", "limits", len(limits)
        )
        .groupBy(*keys, "limits_passed")
        .agg(
            F.min("probability").alias("probability"),
            count("*").alias("n"),
            F.sum("label").alias("defaults"),
        )
    )
    exploded = bucket_counts.selectExpr(
        "*", f"explode(sequence({percents[0]}, {percents[-1]})) AS threshold_pct"
    )
    threshold = col("threshold_pct") / 100
    band_totals = {
        f"{measure}_{band.lower()}": expr(f"sum(IF(band = '{band}', {measure}, 0))")
        for measure in ("n", "defaults")
        for band in reversed(decisions.RISK_BANDS)
    }
    return (
        exploded.withColumn("band", decisions.risk_band(col("probability"), threshold))
        .groupBy(
            *keys, "threshold_pct", decisions.lending_policy(threshold).alias("policy")
        )
        .agg(*(total.alias(name) for name, total in band_totals.items()))
        .withColumn("precision", confusion.safe_divide("defaults_high", "n_high"))
        .withColumn(
            "recall",
            confusion.safe_divide(
                "defaults_high", "defaults_high + defaults_medium + defaults_low"
            ),
        )
    )


def _thresholds(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    score_counts = (
        scores.filter("probability IS NOT NULL")
        .groupBy(*keys, col("probability").alias("score"))
        .agg(*metrics.class_counts())
    )
    return metrics.threshold_table(score_counts, keys)


def _coarse_thresholds(
    ranking_scores: DataFrame, keys: Sequence[str], n_steps: int, step_index: Column
) -> DataFrame:
    """Build a compact threshold table with exact counts, binned at approximate quantiles of each class's scores."""
    ranking_scores = storage.checkpoint(ranking_scores)
    max_edges = 2 * (n_steps + 1)
    quantile_levels = literals.double_array(i / n_steps for i in range(n_steps + 1))
    edges = (
        ranking_scores.groupBy(*keys, "label")
        .agg(
            expr(
                f"percentile_approx(score, {quantile_levels}, {SKETCH_ACCURACY}) AS edges"
            )
        )
        .groupBy(*keys)
        .agg(expr("sort_array(array_distinct(flatten(collect_list(edges)))) AS edges"))
    )
    scores_with_edges = ranking_scores.join(
        broadcast_if_small(edges, _MAX_BROADCAST_EDGES // max_edges), list(keys)
    )
    step_counts = (
        with_bucket_index(
            scores_with_edges, "edges_passed", "score", "edges", max_edges
        )
        .groupBy(*keys, step_index.alias("step"))
        .agg(F.min("score").alias("score"), *metrics.class_counts())
    )
    running_window = Window.partitionBy(*keys).orderBy(desc("step"))
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return step_counts.withColumns(
        {
            "point_no": row_number().over(running_window),
            "tp": F.sum("positives").over(running_window),
            "fp": F.sum("negatives").over(running_window),
            "total_positives": F.sum("positives").over(group_window),
            "total_negatives": F.sum("negatives").over(group_window),
        }
    )


def _with_origin(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepend point 0 (no predicted positives) to each curve, deriving it from point 1 to avoid a second scan."""
    exploded = points.selectExpr(
        "*", "explode(IF(point_no = 1, array(true, false), array(false))) AS is_origin"
    )
    return exploded.selectExpr(
        *keys,
        "total_positives",
        "total_negatives",
        "IF(is_origin, NULL, score) AS threshold",
        *(f"IF(is_origin, 0, {name}) AS {name}" for name in ("point_no", "tp", "fp")),
    )


def _roc_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _with_origin(points, keys).selectExpr(
        *keys,
        "point_no",
        "threshold",
        "tp",
        "fp",
        "try_divide(tp, total_positives) AS tpr",
        "try_divide(fp, total_negatives) AS fpr",
    )

"""Model comparison within each feature set. Window functions here operate on one row per model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bround,
    col,
    expr,
    max_by,
    row_number,
    struct,
    when,
)

from riskloom.functions import confusion
from riskloom.operators.metrics import METRICS, MODEL_KEYS
from riskloom.schema import FEATURE_SETS
from riskloom.sizing import broadcast_if_small

_GAIN_TOLERANCE = 1e-12


def metrics_long(metrics: DataFrame) -> DataFrame:
    """Unpivot a metrics table to (feature_set, model, metric, score), keeping rows for null metrics."""
    return metrics.unpivot(list(MODEL_KEYS), list(METRICS), "metric", "score")


def with_rankings(metrics: DataFrame) -> DataFrame:
    """Add composite_score, composite_rank and f1_rank within each feature set, breaking ties by model name.

    The composite score is the mean of the metrics after min-max scaling each to [0, 1] across models. A metric
    that is constant across models scales to 0.
    """
    feature_set_window = Window.partitionBy("feature_set")

    def min_max_scale(metric: str) -> Column:
        low = F.min(metric).over(feature_set_window)
        high = F.max(metric).over(feature_set_window)
        return when(high > low, (col(metric) - low) / (high - low)).otherwise(0.0)

    composite = (
        metrics.withColumn(
            "_scaled", array_compact(array(*map(min_max_scale, METRICS)))
        )
        .withColumn(
            "composite_score",
            expr("aggregate(_scaled, 0D, (sum, x) -> sum + x) / size(_scaled)"),
        )
        .drop("_scaled")
    )
    return composite.withColumns(
        {
            "composite_rank": _rank_by(F.round("composite_score", 9)),
            "f1_rank": _rank_by(col("f1")),
        }
    )


def composite_ranking(metrics: DataFrame) -> DataFrame:
    return with_rankings(metrics).select(
        *MODEL_KEYS, "composite_score", "composite_rank"
    )


def summary_table(metrics: DataFrame) -> DataFrame:
    """Rank models by unrounded F1 and round their metrics to three decimal places."""
    rounded_metrics = (bround(metric, 3).alias(metric) for metric in METRICS)
    return with_rankings(metrics).select(*MODEL_KEYS, "f1_rank", *rounded_metrics)


def feature_set_gain(metrics: DataFrame) -> DataFrame:
    """Return each feature set's score, its gain over the next smaller set, and the best set, per model and metric."""
    sizes = sorted(FEATURE_SETS)
    is_candidate = col("score").isNotNull() & col("feature_set").isin(sizes)
    ranking_key = when(is_candidate, struct(F.round("score", 9), -col("feature_set")))
    scores = {
        f"score_{size}": F.max(when(col("feature_set") == size, col("score")))
        for size in sizes
    }
    pivoted = (
        metrics_long(metrics)
        .groupBy("model", "metric")
        .agg(
            *(score.alias(name) for name, score in scores.items()),
            max_by("feature_set", ranking_key).alias("best_set"),
        )
    )

    def compute_gain(smaller: int, larger: int) -> Column:
        delta = col(f"score_{larger}") - col(f"score_{smaller}")
        return (
            when(F.abs(delta) < _GAIN_TOLERANCE, 0.0)
            .otherwise(delta)
            .alias(f"gain_{larger}")
        )

    return pivoted.select(
        "model", "metric", *scores, *map(compute_gain, sizes, sizes[1:]), "best_set"
    )


def best_model(scores: DataFrame) -> DataFrame:
    """Return the model with the highest F1 in each feature set."""
    return _select_best_models(scores).selectExpr(
        *MODEL_KEYS, "f1", "low IS NOT NULL AS has_probability"
    )


def probability_histogram(scores: DataFrame, bins: int = 25) -> DataFrame:
    """Compute a density histogram of the best model's probabilities per label, using the same bins for all labels."""
    bounds = (
        _select_best_models(scores)
        .filter("low IS NOT NULL")
        .selectExpr(
            *MODEL_KEYS,
            "IF(low = high, low - 0.5D, low) AS low",
            "IF(low = high, high + 0.5D, high) AS high",
        )
    )
    bin_no = expr(
        f"int(least(floor({bins} * (probability - low) / (high - low)), {bins - 1})) AS bin_no"
    )
    group_keys = [*MODEL_KEYS, "label", "low", "high"]
    histograms = (
        scores.filter("probability IS NOT NULL")
        .join(broadcast_if_small(bounds), list(MODEL_KEYS))
        .groupBy(*group_keys, bin_no)
        .count()
        .groupBy(*group_keys)
        .agg(
            expr("map_from_entries(collect_list((bin_no, count))) AS counts"),
            F.sum("count").alias("total"),
        )
    )
    all_bins = histograms.selectExpr(
        "*",
        f"(high - low) / {bins} AS width",
        f"explode(sequence(0, {bins - 1})) AS bin_no",
    ).selectExpr(
        "*", "low + bin_no * width AS bin_low", "coalesce(counts[bin_no], 0) AS n"
    )
    return all_bins.selectExpr(
        *MODEL_KEYS,
        "label",
        "bin_no",
        "bin_low",
        "bin_low + width AS bin_high",
        "n",
        "n / total / width AS density",
    )


def _select_best_models(scores: DataFrame) -> DataFrame:
    model_stats = scores.groupBy(*MODEL_KEYS).agg(
        *confusion.counts(),
        F.min("probability").alias("low"),
        F.max("probability").alias("high"),
    )
    return (
        model_stats.withColumn("f1", confusion.f1())
        .withColumn("rank", _rank_by(col("f1")))
        .filter("rank = 1")
    )


def _rank_by(score: Column) -> Column:
    return row_number().over(
        Window.partitionBy("feature_set").orderBy(score.desc(), "model")
    )

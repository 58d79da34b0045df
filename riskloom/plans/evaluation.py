"""Evaluate and compare models using logged holdout predictions or by scoring with saved models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom import storage
from riskloom.operators import (
    calibration,
    comparison,
    curves,
    importances,
    metrics,
    scoring,
    significance,
)
from riskloom.operators.splitting import holdout_rows, with_split
from riskloom.plans import common
from riskloom.plans.common import holdout_scores
from riskloom.session import map_concurrently
from riskloom.sizing import collect_bounded
from riskloom.sources import model_store
from riskloom.sources.tables import read_accounts


def metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1, ROC AUC and average precision for each logged model."""
    return metrics.metrics_table(holdout_scores(spark, data_dir)).drop("n_defaults")


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the six metrics to long format for bar charts."""
    return comparison.metrics_long(metrics_table(spark, data_dir))


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC within 0.005 and average precision within 0.01, for holdout sets too large to sort."""
    return curves.approximate_ranking_metrics(holdout_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve."""
    return curves.roc_curve(holdout_scores(spark, data_dir))


def roc_curve_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to at most 250 exact points for plotting."""
    return curves.compact_roc_curve(holdout_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve."""
    return curves.pr_curve(holdout_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by actual and predicted class for each model."""
    return metrics.confusion_matrix(holdout_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts and defaults in each risk band at every decision threshold."""
    return curves.threshold_sweep(holdout_scores(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the highest F1 for each feature set."""
    return comparison.best_model(holdout_scores(spark, data_dir))


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the best model's predicted probabilities for each actual class."""
    return comparison.probability_histogram(holdout_scores(spark, data_dir))


def composite_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models within each feature set by the mean of their six min-max scaled metrics."""
    return comparison.composite_ranking(metrics_table(spark, data_dir))


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary for publication: models ranked by F1, with metrics rounded to three decimals."""
    return comparison.summary_table(metrics_table(spark, data_dir))


def feature_set_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each metric per model family when going from 3 to 18 to 44 features."""
    return comparison.feature_set_gain(metrics_table(spark, data_dir))


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten features of each saved decision tree, random forest and regularised boosting model."""
    return _top_importances(spark, [data_dir])


def score_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_set: int | None = None,
) -> DataFrame:
    """Score the test split with the saved models of one or all feature sets; write ``predictions`` in long format."""
    models = load_saved_models(spark, data_dir, feature_set)
    scores = scoring.score_accounts(
        holdout_rows(with_split(read_accounts(spark, data_dir))), models
    )
    return write_predictions(
        scores,
        [model.feature_set for model in models],
        common.resolve_output_folder(spark, output_dir),
    )


def model_comparison_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_set: int | None = None,
) -> DataFrame:
    """Score the test split with the saved models, write every comparison table, and return the ranked metrics.

    If ``feature_set`` is given, only that set is evaluated and existing results for the others are preserved.
    """
    folder = common.resolve_output_folder(spark, output_dir)
    scores = score_saved_models(spark, data_dir, folder, feature_set)
    return write_comparison(scores, [data_dir], folder).drop("n_defaults")


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's probabilities to observed default rates using isotonic regression.

    Class weighting inflates the raw probabilities; calibration corrects this while preserving their order.
    """
    return calibration.isotonic_steps(holdout_scores(spark, data_dir))


def model_difference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models within a feature set for a statistically significant difference in ROC AUC."""
    return significance.auc_differences(holdout_scores(spark, data_dir))


def load_saved_models(
    spark: SparkSession, store: str, feature_set: int | None
) -> list[model_store.SavedModel]:
    """Load the store's models for one or all feature sets. Raise ``ValueError`` if there are none."""
    models = [
        model
        for model in model_store.load_models(spark, store)
        if feature_set in (None, model.feature_set)
    ]
    if not models:
        raise ValueError(
            f"{store} has no saved models of feature set {feature_set or 'any'}"
        )
    return models


def write_predictions(
    scores: DataFrame, feature_sets: Sequence[int], folder: str
) -> DataFrame:
    """Overwrite the prediction partitions for these feature sets, then read them back."""
    path = f"{folder}/predictions"
    scores.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", "feature_set"
    )
    written_df = scores.sparkSession.read.schema(scores.schema).parquet(path)
    return written_df.filter(col("feature_set").isin(*set(feature_sets))).select(
        scores.columns
    )


def write_comparison(
    scores: DataFrame, stores: Sequence[str], folder: str
) -> DataFrame:
    """Write ``results/set_<size>/<table>`` from the scores of the models in ``stores``, and return their metrics."""
    spark = scores.sparkSession
    # A saved model outputs probabilities for all accounts or for none, so the metrics and both curves share one sort.
    thresholds_df = storage.checkpoint(metrics.score_thresholds(scores))
    probability_thresholds_df = thresholds_df.filter("ungraded = 0")
    metrics_df = storage.checkpoint(metrics.metrics_from_thresholds(thresholds_df))
    feature_sets = [
        row.feature_set
        for row in collect_bounded(
            metrics_df.select("feature_set").distinct(), "feature sets"
        )
    ]
    table_builders = {
        "roc_curve": lambda: curves.roc_curve_from_thresholds(
            probability_thresholds_df
        ),
        "pr_curve": lambda: curves.pr_curve_from_thresholds(probability_thresholds_df),
        "probability_histogram": lambda: comparison.probability_histogram(scores),
        "confusion_matrix": lambda: metrics.confusion_matrix(scores),
        "top_feature_importances": lambda: _top_importances(spark, stores),
        "metrics_long": lambda: comparison.metrics_long(metrics_df),
        "summary_table": lambda: comparison.summary_table(metrics_df),
        "composite_ranking": lambda: comparison.composite_ranking(metrics_df),
    }

    def write_result_table(name: str) -> None:
        result_df = storage.checkpoint(table_builders[name]())
        for feature_set in feature_sets:
            storage.write_table(
                result_df.filter(col("feature_set") == feature_set),
                f"{folder}/results/set_{feature_set}/{name}",
            )

    map_concurrently(spark, write_result_table, table_builders)
    return comparison.with_rankings(metrics_df).drop("composite_rank")


def _top_importances(spark: SparkSession, stores: Sequence[str]) -> DataFrame:
    table_names = ("saved_models", "saved_inputs", "saved_nodes")
    return importances.top_feature_importances(
        *(model_store.read_stores(spark, stores, name) for name in table_names)
    )

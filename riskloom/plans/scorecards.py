"""Apply, backtest and select rule-based scorecards on features standardised with train split statistics."""

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.models.scorecard import SETTINGS, Scorecard
from riskloom.operators import metrics
from riskloom.operators.splitting import development_rows, holdout_rows
from riskloom.plans import common
from riskloom.sources.tables import read_table
from riskloom.tuning import scorecards


def scorecard_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's score and prediction using the default scorecard."""
    return (
        Scorecard()
        .apply(_load_standardized_accounts(spark, data_dir))
        .select("id", "split", "label", "score", "prediction")
    )


def scorecard_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for the default scorecard on the test split."""
    return metrics.confusion_metrics(
        holdout_rows(scorecard_predict(spark, data_dir)), keys=()
    )


def scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank every candidate scorecard on all development accounts."""
    return scorecards.backtest(
        development_rows(_load_standardized_accounts(spark, data_dir)),
        read_table(spark, data_dir, "scorecards"),
    )


def scorecard_nested_cv(
    spark: SparkSession, data_dir: str, metric: Column | None = None
) -> DataFrame:
    """Return the candidate scorecard selected in each outer fold, with its score on that fold's held-out rows."""
    fold_winners_df = _select_fold_winners(
        _load_standardized_accounts(spark, data_dir),
        read_table(spark, data_dir, "scorecards"),
        metric,
    )
    return fold_winners_df.select(
        "outer_fold", "card_id", "inner_score", "n_held_out", "outer_score"
    )


def scorecard_modal_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard settings selected in the most outer folds, with their accuracy on the test split."""
    accounts_df = _load_standardized_accounts(spark, data_dir)
    selection_df, _ = scorecards.elect(
        _select_fold_winners(accounts_df, read_table(spark, data_dir, "scorecards")),
        holdout_rows(accounts_df),
    )
    return selection_df.filter("is_final").selectExpr(
        *SETTINGS,
        "votes",
        "outer_fold AS first_fold",
        "cv_mean",
        "cv_std",
        "test_accuracy"
    )


def _load_standardized_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.prepared_accounts(spark, data_dir, 3).rows


def _select_fold_winners(
    rows: DataFrame, candidates_df: DataFrame, metric: Column | None = None
) -> DataFrame:
    return scorecards.fold_winners(
        scorecards.cross_validate(development_rows(rows), candidates_df, metric)
    )

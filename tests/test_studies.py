"""Test the what-if studies and the options of the preparation, scorecard and evaluation jobs."""

import numpy as np
import pytest
from riskloom.models.logistic import LogisticRegression
from riskloom.models.trees.bagging import DecisionTree
from riskloom.operators.splitting import assign_folds, development_rows
from riskloom.plans import evaluation, studies
from riskloom.sources.model_store import load_model
from tests.helpers import collect_by_key, roc_auc


def test_evaluating_one_feature_set_does_not_overwrite_others(
    spark, small_data, tmp_path
):
    evaluation.score_saved_models(spark, small_data, str(tmp_path), feature_set=18)
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("**/*.parquet")
    }
    report_df = evaluation.model_comparison_report(
        spark, small_data, str(tmp_path), feature_set=3
    )
    assert [row.feature_set for row in report_df.collect()] == [3] * 7
    assert [path.name for path in (tmp_path / "results").iterdir()] == ["set_3"]
    assert original_mtimes and original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_new_and_saved_models_are_evaluated_on_same_sheet_accounts(
    spark, small_data, tmp_path
):
    with pytest.raises(ValueError, match="no saved models of feature set 7"):
        studies.refresh_models_from_sheets(spark, small_data, feature_set=7)
    job_args = (spark, small_data, str(tmp_path), 3)
    assert (
        studies.refresh_models_from_sheets(
            *job_args, ["train"], [LogisticRegression, DecisionTree]
        ).count()
        == 2
    )
    actual = collect_by_key(
        studies.refresh_models_from_sheets(*job_args, ["evaluate"]), "model", "metric"
    )

    assert len(actual) == 7 * 6 and actual["scorecard", "f1"].new_score is None
    for version in ("saved", "new"):
        for model, group in (
            spark.read.parquet(str(tmp_path / version / "predictions"))
            .toPandas()
            .groupby("model")
        ):
            row = actual[model, "roc_auc"]
            expected = roc_auc(group.label, group.probability.fillna(group.prediction))
            assert (row.n, row.n_defaults, row[f"{version}_score"]) == pytest.approx(
                (len(group), group.label.sum(), expected)
            )

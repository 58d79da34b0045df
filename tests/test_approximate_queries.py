"""Tests that approximate queries match exact results within their documented error bounds."""

import numpy as np
import pytest

from riskloom.plans import (
    accounts,
    accounts_sql,
    evaluation,
    evaluation_sql,
    preparation,
    preparation_sql,
)
from tests.helpers import collect_by_key, run_sql


def is_approximate_quantile(values, estimate, quantile):
    tolerance = 0.001 * len(values) + 1
    return (
        (values < estimate).sum() - tolerance
        <= quantile * len(values)
        <= (values <= estimate).sum() + tolerance
    )


def test_approximate_column_summaries(spark, medium_data):
    accounts_pdf = (
        run_sql("FROM card_accounts", medium_data).to_pandas().drop(columns="id")
    )
    actual = collect_by_key(
        accounts.describe_columns_approx(spark, medium_data), "column_name"
    )
    assert actual.keys() == set(accounts_pdf)
    for name, row in actual.items():
        values = accounts_pdf[name].dropna()
        assert (row.n, row.mean, row.minimum, row.maximum) == pytest.approx(
            values.agg(["size", "mean", "min", "max"])
        )
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        assert all(
            is_approximate_quantile(values, row[column], k / 4)
            for k, column in enumerate(["q1", "median", "q3"], 1)
        )


def test_scaling_with_approximate_medians(spark, medium_data):
    train_sql = accounts_sql.features_sql("(FROM split_accounts WHERE split = 'train')")
    train_pdf = run_sql(
        f"WITH {preparation_sql.SPLIT_AND_FOLDS} FROM {train_sql}", medium_data
    ).to_pandas()
    actual = collect_by_key(
        preparation.preprocessor_fit_approx(spark, medium_data), "input_name"
    )
    assert len(actual) == 43
    for name, row in actual.items():
        values = train_pdf[name].dropna()
        imputed = train_pdf[name].fillna(row.fill)
        assert is_approximate_quantile(
            values.round(9), round(row.fill, 9), 0.5
        ) and row.n_missing == len(train_pdf) - len(values)
        assert (row.n, row.mean, row.deviation) == pytest.approx(
            (len(values), imputed.mean(), imputed.std(ddof=0))
        )


def test_approximate_roc_and_pr_auc(spark, medium_data):
    actual = collect_by_key(
        evaluation.ranking_metrics_approx(spark, medium_data), "feature_set", "model"
    )
    for exact in run_sql(evaluation_sql.METRICS_TABLE, medium_data).to_pylist():
        row = actual.pop((exact["feature_set"], exact["model"]))
        assert row.n == exact["n"] and row.roc_auc == pytest.approx(
            exact["roc_auc"], abs=0.005
        )
        assert row.pr_auc == pytest.approx(exact["pr_auc"], abs=0.01)
    assert not actual


def test_compact_roc_curves_are_within_tolerance_of_exact_curves(spark, medium_data):
    compact_curves = (
        evaluation.roc_curve_compact(spark, medium_data)
        .toPandas()
        .groupby(["feature_set", "model"])
    )
    for key, exact in (
        run_sql(evaluation_sql.ROC_CURVE, medium_data)
        .to_pandas()
        .groupby(["feature_set", "model"])
    ):
        points, exact_points = (
            curve[["tpr", "fpr"]].to_numpy()
            for curve in (compact_curves.get_group(key), exact)
        )
        assert (
            len(points) <= 250
            and np.abs(exact_points[:, None] - points).max(axis=2).min(axis=1).max()
            <= 0.01
        )

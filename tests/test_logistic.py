"""Tests that logistic regression satisfies the first-order optimality condition of its objective."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.arrays import sigmoid
from riskloom.models.development import DevelopmentSet
from riskloom.models.logistic import LogisticRegression
from riskloom.operators.array_sums import ArraySummer
from riskloom.operators.preprocessing import PreparedData
from tests.helpers import average_precision
from tests.portfolio import LocalRows


def gradient(inputs, labels, c, coefficients):
    design_matrix = np.column_stack([np.ones(len(labels)), inputs])
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
    return (
        c
        * design_matrix.T
        @ (sample_weights * (sigmoid(design_matrix @ coefficients) - labels))
        + np.r_[0, coefficients[1:]]
    )


@pytest.mark.parametrize("c", [0.001, 10.0])
def test_fit_minimizes_objective(development, local, c):
    model = LogisticRegression(development).fit(c=c)
    assert (
        np.abs(
            gradient(
                local.inputs,
                local.labels,
                c,
                [model.intercept, *model.weights.values()],
            )
        ).max()
        < 1e-8
    )


def test_converges_with_collinearity_and_perfect_separation(prepared):
    df = prepared.rows.withColumns({"pay_2": col("pay_0"), "age": col("label") * 50.0})
    dataset = DevelopmentSet(PreparedData(df, prepared.preprocessor), with_folds=False)
    model = LogisticRegression(dataset).fit(c=10.0)
    local = LocalRows.of(dataset)
    assert (
        np.abs(
            gradient(
                local.inputs,
                local.labels,
                10,
                [model.intercept, *model.weights.values()],
            )
        ).max()
        < 1e-6
    )
    assert model.weights["pay_0"] == pytest.approx(model.weights["pay_2"])


def test_newton_iterations_read_blocks_instead_of_rows(development, monkeypatch):
    row_counts = set()
    original_total = ArraySummer.total

    def spy_total(summer, *args):
        row_counts.add(summer.rows.count())
        return original_total(summer, *args)

    monkeypatch.setattr(ArraySummer, "total", spy_total)
    LogisticRegression(development).fit()
    assert max(row_counts) <= development.rows.rdd.getNumPartitions()


def test_rejects_unknown_hyperparameters(development):
    with pytest.raises(ValueError, match="no setting depth"):
        LogisticRegression(development).fit(depth=3)

"""Edge-case tests for correlations, box plot statistics and density estimates."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.operators import correlation, profiling, summaries
from riskloom.sizing import create_small_dataframe
from tests.helpers import collect_by_key


@pytest.fixture(scope="module")
def gappy():
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.normal(size=(400, 3)) @ rng.normal(size=(3, 3)), columns=["a", "b", "far"]
    )
    pdf = pdf.assign(far=pdf.far + 1e8, constant=0.1, empty=np.nan).mask(
        rng.random((400, 5)) < 0.2
    )
    return pdf.assign(constant_with_a=np.where(pdf.a.isna(), rng.random(400), 0.3))


@pytest.mark.parametrize(
    "columns", [["a", "b", "far", "constant", "constant_with_a"], ["a", "empty"]]
)
def test_correlations_use_pairwise_complete_rows(spark, gappy, columns):
    df = spark.createDataFrame(pa.Table.from_pandas(gappy))
    matrix = collect_by_key(
        correlation.correlation_matrix(df, columns), "column_a", "column_b"
    )
    anchor_correlations = collect_by_key(
        correlation.anchor_correlations(df, columns, "a"), "column_name"
    )
    assert len(matrix) == len(columns) ** 2
    for (a, b), row in matrix.items():
        pair_pdf = gappy[[a, b]].dropna()
        expected = (
            np.corrcoef(pair_pdf.T)[0, 1] if pair_pdf.nunique().min() > 1 else None
        )
        assert (row.n, row.r) == pytest.approx((len(pair_pdf), expected), abs=1e-7)
        if b == "a":
            assert (
                anchor_correlations[a].n,
                anchor_correlations[a].abs_corr,
            ) == pytest.approx((len(pair_pdf), expected and abs(expected)), abs=1e-7)


def test_empty_dataframe_profile_includes_all_columns(spark):
    df = create_small_dataframe(spark, [], "a double, b int")
    assert [row[1:4] for row in profiling.describe(df, ["a", "b"]).collect()] == [
        (0, 0, None)
    ] * 2
    assert [
        row[2:] for row in correlation.correlation_matrix(df, ["a", "b"]).collect()
    ] == [(0, None)] * 4


def test_zero_iqr_marks_all_non_median_values_as_outliers(spark):
    df = create_small_dataframe(
        spark, [(0, value) for value in (-1, *[0] * 9, 2, 2, None)], "label int, x int"
    )
    assert profiling.box_stats(summaries.unpivot_columns(df, ["x"], ["label"])).first()[
        2:
    ] == (12, 0, 0, 0, 0, 0, 1, 2)


def test_density_integrates_to_one_and_requires_two_distinct_values(spark):
    rows = [
        (0, float(value)) for value in np.random.default_rng(4).normal(size=300)
    ] + [(1, 5.0), (1, 5.0), (2, None)]
    df = create_small_dataframe(spark, rows, "label int, x double")
    curve = profiling.density_by_label(df, "x").toPandas().sort_values("point_no")
    assert curve.label.tolist() == [0] * 100
    assert np.trapezoid(curve.density, curve.amount) == pytest.approx(1, abs=0.01)


def test_class_percentages_round_half_to_even(spark):
    distribution = collect_by_key(
        profiling.class_distribution(
            spark.range(400).selectExpr("int(id < 85) AS label")
        ),
        "label",
    )
    assert (distribution[1].share_text, distribution[0].share_text) == (
        "21.2%",
        "78.8%",
    )

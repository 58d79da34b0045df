"""Test distributed running totals and quantiles against NumPy."""

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from riskloom.operators import summaries
from riskloom.operators.running_totals import running_totals
from riskloom.sizing import create_small_dataframe
from tests.helpers import collect_by_key

RNG = np.random.default_rng(1)
SAMPLES = {
    "amounts": RNG.lognormal(8, 2, 2001) * RNG.choice([-1, 0, 1, 1], 2001),
    "one bucket": 1e9 + RNG.random(1500),
    "ties": RNG.choice([0.0, 0, 0, 1, 7], 1000),
    "extremes": np.array([-1e150, -5e-324, -0.0, 0.0, 5e-324, 1e150]),
    "four": np.array([1.0, 2, 3, 4]),
    "one": np.array([0.1]),
}


def make_sample_table(spark):
    rows = [(name, value) for name, values in SAMPLES.items() for value in values]
    return create_small_dataframe(
        spark, [*rows, ("four", None), ("none", None)], "name string, value double"
    )


def test_running_totals_spread_skewed_key_across_partitions(spark, cluster_plans):
    skewed_df = spark.range(3000).selectExpr(
        "IF(id % 3 < 2, -1, id % 7) AS key", "id", "id % 5 AS size"
    )
    actual = (
        running_totals(skewed_df, ["key"], desc("id"), ["size"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    for _, group in actual.sort_values("id", ascending=False).groupby("key"):
        assert group.running_size.tolist() == group["size"].cumsum().tolist()
        assert set(group.total_size) == {group["size"].sum()}
        np.testing.assert_array_equal(group.next_size, group["size"].shift(-1))
    assert len(actual) == 3000 and actual[actual.key == -1].task.nunique() > 2


@pytest.mark.parametrize("max_window_rows", [summaries.MAX_WINDOW_ROWS, 10])
def test_exact_summaries(spark, cluster_plans, monkeypatch, max_window_rows):
    monkeypatch.setattr(summaries, "MAX_WINDOW_ROWS", max_window_rows)
    actual = collect_by_key(
        summaries.summarize(make_sample_table(spark), ["name"], summaries.QUARTILES),
        "name",
    )
    for name, values in SAMPLES.items():
        row = actual[name]
        order_statistics = [row.minimum, row.q1, row.median, row.q3, row.maximum]
        assert order_statistics == pytest.approx(
            np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), rel=1e-15
        )
        assert row.n == len(values)
        assert (row.mean, row.squares) == pytest.approx(
            (values.mean(), values.var() * len(values)), rel=1e-5
        )
    assert (
        actual["four"].n_missing,
        actual["none"].n,
        actual["none"].n_missing,
        actual["none"].median,
    ) == (1, 0, 1, None)


def test_approximate_summaries_stay_within_error_bounds(spark):
    actual = collect_by_key(
        summaries.summarize_approximately(
            make_sample_table(spark), ["name"], summaries.QUARTILES
        ),
        "name",
    )
    for name, values in SAMPLES.items():
        assert actual[name].n_distinct == pytest.approx(len(set(values)), rel=0.05)
        for quartile, probability in summaries.QUARTILES.items():
            assert (values < actual[name][quartile]).sum() <= (
                probability + 0.001
            ) * len(values) + 1
            assert (values <= actual[name][quartile]).sum() >= (
                probability - 0.001
            ) * len(values) - 1
    assert (actual["none"].n, actual["none"].n_distinct, actual["none"].median) == (
        0,
        0,
        None,
    )

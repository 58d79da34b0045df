"""Test reports on inputs small enough to verify by hand."""

from riskloom.operators import comparison, importances, monitoring
from riskloom.operators.metrics import METRICS
from riskloom.plans import preparation, preparation_sql
from riskloom.sizing import has_few_input_splits, create_small_dataframe
from riskloom.sources.tables import read_accounts
from tests.helpers import assert_same_rows, collect_by_key, run_sql, make_input_table


def make_metrics_table(spark, rows):
    """Build a metrics DataFrame from (feature_set, model, value) rows, using the value for all six metrics."""
    schema = ", ".join(
        ["feature_set int, model string", *(f"{name} double" for name in METRICS)]
    )
    return create_small_dataframe(
        spark,
        [
            (feature_set, model, *[value] * len(METRICS))
            for feature_set, model, value in rows
        ],
        schema,
    )


def test_importance_uses_normalized_gain_for_forests_and_mean_gain_for_regularized_boosting(
    spark,
):
    families = ("random_forest", "regularized_boosting", "leafwise_boosting")
    models_df = make_input_table(
        spark,
        "saved_models",
        [{"model_key": key, "model": key, "feature_set": 3} for key in families],
    )
    inputs = [
        {"feature_set": 3, "input_no": input_no, "input_name": name}
        for input_no, name in enumerate("cab")
    ]
    splits = [(0, "a", 6.0, 1), (0, "b", 2.0, 3), (0, "", 0.0, -1), (1, "b", 1.0, 1)]
    columns = ("tree_no", "input_name", "gain", "left_no")
    nodes_df = make_input_table(
        spark,
        "saved_nodes",
        [dict(zip(columns, row), model_key=key) for key in families for row in splits],
    )

    actual_df = importances.top_feature_importances(
        models_df, make_input_table(spark, "saved_inputs", inputs), nodes_df
    )
    expected_forest = [("b", 0.625), ("a", 0.375), ("c", 0)]
    expected_boosting = [("a", 0.8), ("b", 0.2), ("c", 0)]
    assert [
        row[3:] for row in sorted(actual_df.collect())
    ] == expected_forest + expected_boosting


def test_feature_set_gain_requires_both_sets_and_prefers_smaller_set_on_ties(spark):
    metrics_df = make_metrics_table(
        spark,
        [
            (3, "a", 0.5),
            (18, "a", 0.75),
            (44, "a", 0.75 + 1e-14),
            (3, "b", 0.25),
            (44, "b", 0.5),
        ],
    )
    actual = collect_by_key(comparison.feature_set_gain(metrics_df), "model", "metric")
    assert actual["a", "f1"][5:] == (0.25, 0, 18) and actual["b", "f1"][2:] == (
        0.25,
        None,
        0.5,
        None,
        None,
        44,
    )


def test_summary_ranks_before_half_even_rounding(spark):
    metrics_df = make_metrics_table(
        spark, [(3, "a", 0.0624), (3, "b", 0.0625), (3, "c", 0.0625), (3, "d", 0.1875)]
    )
    actual_df = comparison.summary_table(metrics_df).select("f1_rank", "model", "f1")
    assert sorted(actual_df.collect()) == [
        (1, "d", 0.188),
        (2, "b", 0.062),
        (3, "c", 0.062),
        (4, "a", 0.062),
    ]


def test_default_profile_drift_is_scaled_by_iqr(spark):
    accounts_df = make_input_table(
        spark,
        "card_accounts",
        [{"age": age, "pay_0": 1} for age in (20, 30, 40, 50, 90)],
    )
    actual = collect_by_key(
        monitoring.default_profile_drift(accounts_df), "column_name"
    )
    assert [actual[name][1:] for name in ("age", "pay_0", "pay_2")] == [
        (34, 40, 0.3),
        (0, 1, None),
        (0, None, None),
    ]


def test_prepare_dataset_matches_for_multi_file_and_single_file_input(
    spark, small_data, tmp_path
):
    n_files = spark.sparkContext.defaultParallelism + 1
    read_accounts(spark, small_data).repartition(n_files).write.parquet(
        str(tmp_path / "card_accounts.parquet")
    )
    assert not has_few_input_splits(read_accounts(spark, str(tmp_path)))
    expected = run_sql(preparation_sql.PREPARED_ACCOUNTS, small_data)
    assert_same_rows(preparation.prepare_dataset(spark, str(tmp_path)), expected)

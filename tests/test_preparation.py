"""Tests for dataset splitting, fold assignment and preprocessing."""

import hashlib

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import expr

from riskloom.operators import splitting
from riskloom.operators.preprocessing import (
    FittedPreprocessor,
    ModelInput,
    Preprocessor,
    prepare,
    scaling_statistics,
)
from riskloom.sizing import create_small_dataframe
from tests.helpers import collect_by_key, get_physical_plan
from tests.portfolio import COLUMNS, make_synthetic_accounts

LABELS = {
    account_id: int(account_id % 5 == 0) for account_id in range(-40, 2000, 3)
} | {2**62: 1}


def reference_shuffle(salt, label, account_ids):
    stratum_ids = [
        account_id for account_id in account_ids if LABELS[account_id] == label
    ]
    return sorted(
        stratum_ids,
        key=lambda account_id: hashlib.md5(
            f"{salt}:42:{account_id}".encode()
        ).hexdigest(),
    )


@pytest.mark.parametrize("max_listed_keys", [4096, 0])
def test_split_is_stratified_by_label_in_hash_order(
    spark, monkeypatch, max_listed_keys
):
    monkeypatch.setattr(splitting, "_MAX_LISTED_KEYS", max_listed_keys)
    split_df = splitting.with_split(
        create_small_dataframe(spark, LABELS.items(), "id bigint, label int")
    )
    actual = collect_by_key(split_df, "id")
    for label in (0, 1):
        ordered_ids = reference_shuffle("split", label, LABELS)
        train_end = 70 * len(ordered_ids) // 100
        val_end = 85 * len(ordered_ids) // 100
        expected = (
            ["train"] * train_end
            + ["val"] * (val_end - train_end)
            + ["test"] * (len(ordered_ids) - val_end)
        )
        assert [actual[account_id].split for account_id in ordered_ids] == expected
    assert "Exchange" not in get_physical_plan(split_df)


def test_split_handles_tiny_classes_and_empty_input(spark):
    accounts_df = create_small_dataframe(
        spark, [(1, 0), (2, 0), (3, 1)], "id int, label int"
    )
    assignments = splitting.with_split(accounts_df).drop("id").collect()
    assert sorted(assignments) == [(0, "test"), (0, "train"), (1, "test")]
    assert splitting.with_split(accounts_df.limit(0)).isEmpty()


def test_split_requires_non_null_labels(spark):
    with pytest.raises(ValueError, match="absent: label"):
        splitting.with_split(spark.range(3))
    with pytest.raises(ValueError, match="needs an id and a label"):
        splitting.with_split(spark.range(3).selectExpr("id", "nullif(id, 1) AS label"))


def test_folds_are_assigned_round_robin_in_hash_order(spark, cluster_plans):
    accounts_df = create_small_dataframe(
        spark, LABELS.items(), "id bigint, label int"
    ).repartition(5)
    actual = collect_by_key(splitting.assign_folds(accounts_df), "id")
    for label in (0, 1):
        outer_folds = {
            account_id: 1 + rank % 5
            for rank, account_id in enumerate(reference_shuffle("outer", label, LABELS))
        }
        assert all(
            actual[account_id].folds[fold] == splitting.HOLDOUT_FOLD
            for account_id, fold in outer_folds.items()
        )
        for outer in range(6):
            ordered_ids = reference_shuffle(
                "inner",
                label,
                [
                    account_id
                    for account_id in outer_folds
                    if outer_folds[account_id] != outer
                ],
            )
            assert [actual[account_id].folds[outer] for account_id in ordered_ids] == [
                1 + rank % 3 for rank in range(len(ordered_ids))
            ]


def test_imputation_scaling_and_one_hot_encoding(spark):
    schema = "x double, constant int, empty double, education int"
    rows = [
        (1, 7, None, 2),
        (2, 7, None, 2),
        (3, 7, None, 1),
        (4, 7, None, 1),
        (None, None, None, None),
    ]
    train_df = create_small_dataframe(spark, rows, schema)
    model = Pipeline(
        stages=[Preprocessor(["education", "x", "constant", "empty"])]
    ).fit(train_df)
    input_names = model.stages[0].input_names
    assert input_names == ["x", "constant", "education_1", "education_2"]

    test_df = create_small_dataframe(
        spark, [(1, 9, 5, 2), (None, None, None, None), (4, 7, 5, 3)], schema
    )
    assert model.transform(test_df).select(input_names).collect() == [
        (-1.5, 2, 0, 1),
        (0, 0, 1, 0),
        (1.5, 0, 0, 0),
    ]


def test_missing_column_defaults_to_zero_before_scaling(spark):
    preprocessor = FittedPreprocessor(
        [ModelInput("gone", "gone", fill_value=9.0, center=2.0, spread=4.0)]
    )
    assert preprocessor.transform(spark.range(1)).first().gone == -0.5


def test_moments_are_exact_with_approximate_median_imputation(spark):
    accounts_df = make_synthetic_accounts(spark)
    accounts_pdf = accounts_df.toPandas()
    for name, row in collect_by_key(
        scaling_statistics(accounts_df, COLUMNS, exact_medians=False), "input_name"
    ).items():
        imputed = accounts_pdf[name].fillna(row.fill)
        assert row.n_missing == accounts_pdf[name].isna().sum()
        assert (row.mean, row.deviation) == pytest.approx(
            (imputed.mean(), np.std(imputed) or 1)
        )


def test_preprocessor_is_fitted_on_train_split_only(spark, prepared):
    split_df = splitting.with_split(make_synthetic_accounts(spark))
    perturbed_df = split_df.withColumns(
        {name: expr(f"IF(split = 'train', {name}, 1e9)") for name in COLUMNS}
    )
    assert prepare(perturbed_df.drop("split"), COLUMNS).preprocessor.matches(
        prepared.preprocessor
    )

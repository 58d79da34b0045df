"""Tests for engineered features against manually computed values."""

import pytest

from riskloom.functions.features import (
    SERVING_FORMULAS,
    SKEWED_FEATURES,
    TRAINING_FORMULAS,
    with_features,
)
from riskloom.plans.accounts import delinquency_features
from riskloom.schema import BILL_COLUMNS, FEATURES, PAYMENT_COLUMNS, STATUS_COLUMNS
from tests.helpers import get_physical_plan, make_input_table

# Covers utilisation of exactly 0.8, a pay ratio of exactly 0.2, and zero and negative bills.
BOUNDARY_ACCOUNT = (
    999,
    (2, 1, 0, -1, -2, 3),
    (900, 800, 0, -99, 399, 1000),
    (100, 400, 70, 0, 80, 1000),
)


def compute_account_features(
    spark, credit_limit, statuses, bills, payments, formulas=TRAINING_FORMULAS
) -> dict:
    monthly_values = [
        *zip(STATUS_COLUMNS, statuses),
        *zip(BILL_COLUMNS, bills),
        *zip(PAYMENT_COLUMNS, payments),
    ]
    account_df = make_input_table(
        spark, "card_accounts", [dict(monthly_values, limit_bal=credit_limit)]
    )
    return with_features(account_df, formulas).select(*FEATURES).first().asDict()


def test_training_formulas(spark):
    delinquency = [3, 0.5, 3, 2, 2, -1, 1]
    amounts = [500, 1000, 473.07547, -100, 275, 1000, 381.45773, -900, 1]
    ratios = [0.5, 1, 2, 11.968227, 0, 2]
    expected = [*delinquency, *amounts, *ratios, 225, 800]
    assert list(
        compute_account_features(spark, *BOUNDARY_ACCOUNT).values()
    ) == pytest.approx(expected)


def test_serving_formulas_change_exactly_eight_features(spark):
    serving_overrides = dict(
        zip(
            SKEWED_FEATURES,
            (431.856844, 348.221673, 0.500501, 1.001001, 3, 0.635269, 0.111111, 3),
        )
    )
    expected = compute_account_features(spark, *BOUNDARY_ACCOUNT) | serving_overrides
    assert compute_account_features(
        spark, *BOUNDARY_ACCOUNT, SERVING_FORMULAS
    ) == pytest.approx(expected, abs=1e-6)


def test_missing_months_are_skipped_and_counts_are_never_null(spark):
    actual = compute_account_features(
        spark, 999, (), (499,), (50, 0, None, None, None, 10)
    )
    delinquency = [None, None, 0, 0, None, None, 0]
    amounts = [499, 499, 0, None, 20, 50, 26.457513, 40, 1]
    assert list(actual.values()) == pytest.approx(
        [*delinquency, *amounts, 0.499, 0.499, 0, 0.1, 0.1, 1, 479, 449]
    )


def test_extreme_values_do_not_fail(spark):
    actual = compute_account_features(
        spark, -1, (2**31 - 1,) * 5 + (-(2**31),), (0.1,) * 6, ()
    )
    assert (actual["bill_utilization_mean"], actual["high_util_count"]) == (None, 0)
    assert (actual["bill_std"], actual["delq_trend"]) == (0, None)


def test_features_avoid_shuffle_and_prune_unused_columns(spark, small_data):
    plan = get_physical_plan(delinquency_features(spark, small_data))
    assert "Exchange" not in plan and "Python" not in plan and "bill_amt" not in plan

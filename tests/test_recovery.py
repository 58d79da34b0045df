"""Model fits are deterministic under task retries and cache eviction."""

import numpy as np
from pyspark import TaskContext

from riskloom.models.trees import passes, rows
from riskloom.models.trees.boosting import GradientBoosting
from riskloom.operators.array_sums import ArraySummer

SETTINGS = {"n_estimators": 5, "max_depth": 2, "subsample": 0.7}


def fit_and_predict_log_odds(estimator, local):
    return estimator.fit(**SETTINGS).trees.leaf_sums(local.inputs)


def test_boosting_is_unaffected_by_cache_eviction_before_each_pass(
    spark, development, local, monkeypatch
):
    expected = fit_and_predict_log_odds(GradientBoosting(development), local)
    original_find = passes.SiblingSubtractionSplitFinder.find

    def clear_cache_and_find(*args):
        spark.catalog.clearCache()
        return original_find(*args)

    monkeypatch.setattr(
        passes.SiblingSubtractionSplitFinder, "find", clear_cache_and_find
    )
    monkeypatch.setattr(rows, "_REPLAYS_PER_WRITE", 6)
    monkeypatch.setattr(rows, "_ROW_REPLAYS_PER_JOB", 0)
    np.testing.assert_array_equal(
        fit_and_predict_log_odds(GradientBoosting(development), local), expected
    )


def test_retried_task_samples_same_rows_without_double_counting(
    development, local, monkeypatch
):
    expected = fit_and_predict_log_odds(GradientBoosting(development), local)
    original_reduce = ArraySummer.reduce
    failure_schedule = iter([True, False, False, True])

    def flaky_reduce(summer, partial_sums, *args):
        def fail_first_attempt(batches):
            sums = partial_sums(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for the test")
            return sums

        return original_reduce(
            summer,
            fail_first_attempt if next(failure_schedule, False) else partial_sums,
            *args
        )

    monkeypatch.setattr(ArraySummer, "reduce", flaky_reduce)
    np.testing.assert_array_equal(
        fit_and_predict_log_odds(GradientBoosting(development), local), expected
    )

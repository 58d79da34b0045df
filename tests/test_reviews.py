"""Test calibration, significance, drift and decision reasons against known values and reference implementations."""

import math
import random
import re
from fractions import Fraction
from itertools import combinations
from statistics import mean, variance

import pytest

from riskloom.models.additive import AdditiveModel
from riskloom.models.trees.ensemble import TreeEnsemble
from riskloom.operators import (
    calibration,
    drift,
    metrics,
    reviews,
    scoring,
    significance,
)
from riskloom.operators.preprocessing import FittedPreprocessor, ModelInput
from riskloom.plans import common, evaluation, serving
from riskloom.schema import INPUTS
from riskloom.sizing import create_small_dataframe
from riskloom.sources.model_store import SavedModel
from tests.helpers import collect_by_key, get_physical_plan, make_input_table


def scores(spark, rows):
    columns = ("model", "id", "label", "probability")
    return make_input_table(
        spark,
        "holdout_scores",
        [dict(zip(columns, row), feature_set=3, prediction=0) for row in rows],
    )


def test_calibration_matches_max_min_formula_across_partitions_and_batches(
    spark, cluster_plans
):
    rng = random.Random(1)
    rows = [
        (model, n, int(rng.random() < n % 40 / 40), n % 40 / 40)
        for model in "ab"
        for n in range(200)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        edge_case_rows = [("constant", n, n % 2, 0.3) for n in range(4)] + [
            ("none", 1, 1, None)
        ]
        steps = sorted(
            calibration.isotonic_steps(scores(spark, rows + edge_case_rows)).collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    assert steps[-1] == (3, "constant", 1, 0.3, 0.3, 0.3, 4, 2, 0.5)
    for model in "ab":
        defaults = [
            sum(row[2] for row in rows if row[0] == model and row[1] % 40 == level)
            for level in range(40)
        ]
        expected = [
            max(
                min(
                    Fraction(sum(defaults[a:b]), 5 * (b - a))
                    for b in range(level + 1, 41)
                )
                for a in range(level + 1)
            )
            for level in range(40)
        ]
        model_steps = [step for step in steps if step.model == model]
        assert [
            Fraction(step.n_defaults, step.n)
            for step in model_steps
            for _ in range(step.n // 5)
        ] == expected
        assert [step.step_no for step in model_steps] == list(
            range(1, len(set(expected)) + 1)
        )
        assert [s.mean_probability for s in model_steps] == pytest.approx(
            [(s[3] + s[4]) / 2 for s in model_steps]
        )


def test_calibration_query_counts_each_scored_row_once(spark, small_data):
    steps = evaluation.probability_calibration(spark, small_data).toPandas()
    assert (
        steps.n.sum()
        == common.holdout_scores(spark, small_data)
        .where("probability IS NOT NULL")
        .count()
    )


def test_auc_differences_match_known_values(spark):
    labels = [1, 1, 0, 0]
    scores_by_model = {"a": [0.9, 0.8, 0.2, 0.1], "b": [0.9, 0.3, 0.3, 0.5]}
    rows = [
        (model, n, labels[n], score)
        for model, model_scores in scores_by_model.items()
        for n, score in enumerate(model_scores)
    ]
    actual = collect_by_key(
        significance.auc_differences(
            scores(spark, [*rows, ("c", 0, 1, 0.5), ("d", 0, 0, 0.5)])
        ),
        1,
        2,
    )
    # Under model b, DeLong placement values drop by 0 and 0.75 for defaults, and by 0.25 and 0.5 for non-defaults.
    assert actual["a", "b"][3:] == pytest.approx(
        (4, 2, 1, 0.625, math.sqrt(0.28125 / 2 + 0.03125 / 2), False)
    )
    assert actual["a", "c"][3:] == (1, 1, None, None, None, None)
    assert actual["a", "d"][3:] == (0, 0, None, None, None, None) and len(actual) == 6


def reference_auc_difference(rows, model_a, model_b):
    paired_rows = [
        (a[2], a[3], b[3])
        for a in rows
        for b in rows
        if (a[0], b[0], a[1:3]) == (model_a, model_b, b[1:3])
    ]

    def compute_placements(label, score_index):
        other_class_scores = [
            row[score_index] for row in paired_rows if row[0] == 1 - label
        ]
        class_scores = (row[score_index] for row in paired_rows if row[0] == label)
        return [
            mean(
                0.5 if score == other else (score > other) == label
                for other in other_class_scores
            )
            for score in class_scores
        ]

    differences = [
        [
            a - b
            for a, b in zip(compute_placements(label, 1), compute_placements(label, 2))
        ]
        for label in (0, 1)
    ]
    std_error = math.sqrt(
        sum(variance(class_diffs) / len(class_diffs) for class_diffs in differences)
    )
    return (
        len(paired_rows),
        len(differences[1]),
        mean(compute_placements(1, 1)),
        mean(compute_placements(1, 2)),
        std_error,
    )


def test_each_model_is_ranked_once_when_accounts_partially_overlap(
    spark, cluster_plans, monkeypatch
):
    rng = random.Random(2)
    labels = {None: 1, 100: None} | {n: n % 2 for n in range(30)}
    rows = [
        (model, n, label, rng.randrange(8) / 8)
        for model in "abcde"
        for n, label in labels.items()
    ]
    rows = [row for row in rows if row[0] in "ab" or rng.random() < 0.8]
    rows += [
        ("e", 200, 1, 0.5),
        *((model, 300, int(model < "c"), 0.25) for model in "abcd"),
        rows[-1],
    ]
    ranked_row_counts = []
    original_threshold_table = metrics.threshold_table

    def threshold_table_spy(counts_df, keys):
        ranked_row_counts.append(counts_df.count())
        return original_threshold_table(counts_df, keys)

    monkeypatch.setattr(metrics, "threshold_table", threshold_table_spy)
    actual = collect_by_key(
        significance.auc_differences(scores(spark, [*rows, (None, 1, 1, 0.5)])), 1, 2
    )
    expected = {
        pair: pytest.approx(reference_auc_difference(rows, *pair))
        for pair in combinations("abcde", 2)
    }
    assert {pair: row[3:8] for pair, row in actual.items()} == expected
    assert sum(ranked_row_counts) <= len({(row[0], row[3]) for row in rows}) + 1


def test_auc_differences_handle_empty_input_null_feature_set_and_null_score(spark):
    assert significance.auc_differences(scores(spark, [])).isEmpty()

    columns = ("feature_set", "model", "id", "label", "probability")
    rows = [
        (feature_set, model, n, n % 2, n / 4)
        for feature_set in (3, None)
        for model in "ab"
        for n in range(2)
    ]
    rows += [(3, "a", 2, 0, None), (3, "b", 2, 0, 0.9)]
    scores_df = make_input_table(
        spark, "holdout_scores", [dict(zip(columns, row)) for row in rows]
    )
    actual = collect_by_key(significance.auc_differences(scores_df), "feature_set")
    assert {feature_set: row[3:7] for feature_set, row in actual.items()} == {
        3: (2, 1, 1, 0.5),
        None: (0, 0, None, None),
    }


def test_stability_index_matches_known_values(spark):
    baseline_df = create_small_dataframe(
        spark, [(1.0, None)] * 6 + [(2.0, None)] * 2, "x double, empty double"
    )
    observed_df = create_small_dataframe(
        spark, [(7, 1.5, 0.0), (7, None, None)], "week int, x double, empty double"
    )
    actual = collect_by_key(
        drift.stability_index(baseline_df, observed_df, ["x", "empty"], "week"),
        "variable",
    )
    # The bins of x are: null, up to 1, up to 2, and above 2.
    proportions = zip([1.5 / 4, 0.5 / 4, 1.5 / 4, 0.5 / 4], [0.05, 0.65, 0.25, 0.05])
    assert actual["x"][2:] == pytest.approx(
        (2, 1, 4, sum((a - b) * math.log(a / b) for a, b in proportions))
    )
    assert actual["empty"][2:5] == (2, 1, 2)


def test_decision_reasons_are_inputs_whose_omission_lowers_risk_most(spark, small_data):
    forms = [
        row.asDict()
        for row in common.read_applications(spark, small_data)
        .orderBy("application_id")
        .head(150)
    ]
    variants = [
        form | {name: None, "customer_id": n}
        for form in forms
        for n, name in enumerate([*INPUTS, "nothing"])
    ]
    decisions = scoring.with_decisions(
        make_input_table(spark, "applications", variants),
        common.load_served_model(spark, small_data),
    )
    decisions = collect_by_key(decisions, "application_id", "customer_id")

    def log_odds(row):
        return math.log(row.probability / (1 - row.probability))

    expected = []
    for form in forms:
        *ablated, baseline = (
            decisions[form["application_id"], n] for n in range(len(INPUTS) + 1)
        )
        if baseline.risk_band in ("Medium", "High"):
            deltas = sorted(
                (round(log_odds(row) - log_odds(baseline), 9), n)
                for n, row in enumerate(ablated)
            )
            for rank, (delta, n) in enumerate(
                (pair for pair in deltas[:3] if pair[0] < 0), 1
            ):
                reason = (
                    INPUTS[n],
                    form[INPUTS[n]],
                    -delta,
                    ablated[n].probability,
                    ablated[n].risk_band,
                )
                expected.append(
                    (
                        baseline.application_id,
                        rank,
                        baseline.probability,
                        baseline.risk_band,
                        *reason,
                    )
                )

    actual = sorted(serving.decision_reasons(spark, small_data).collect())
    assert len(expected) > 100 and actual[: len(expected)] == [
        pytest.approx(row, abs=1e-8) for row in expected
    ]


@pytest.fixture
def stump_model(spark):
    """Build a stump model where late payments raise the log odds (pay_4 only by rounding error) and age lowers them."""
    stumps = {
        "pay_0": (0, 2),
        "pay_2": (0, 1),
        "pay_3": (0, 1),
        "pay_4": (0, 1e-12),
        "age": (40, -0.5),
    }
    trees = TreeEnsemble.of_stumps(
        [
            (index, threshold, 0, effect)
            for index, (threshold, effect) in enumerate(stumps.values())
        ]
    )
    preprocessor = FittedPreprocessor([ModelInput(name, name, 0.0) for name in stumps])
    return SavedModel(
        "stumps",
        44,
        preprocessor,
        AdditiveModel(list(stumps), "logistic", -1.5, trees=trees),
    )


def test_decision_reasons_filter_before_sorting_and_score_each_input_once(
    spark, stump_model
):
    form = {"application_id": 1, "pay_0": 2, "pay_4": 1, "age": 50, "limit_bal": 5000.0}
    reasons_df = reviews.decision_reasons(
        make_input_table(spark, "applications", [form]), stump_model
    )
    assert [row.input_name for row in reasons_df.collect()] == ["pay_0"]

    final_plan = get_physical_plan(reasons_df).partition("Initial Plan")[0]
    assert final_plan.count("ArrowEvalPython") == 2
    assert re.search(r"Filter .*strength#\d+ > 0", final_plan.rpartition("Sort ")[2])


def test_decision_reasons_handle_null_duplicate_empty_and_rejected_applications(
    spark, stump_model
):
    forms = [
        {"application_id": None, "pay_3": 1, "pay_2": 1, "pay_0": 1},
        *[{"application_id": 1, "pay_0": 1, "pay_2": 1}] * 2,
        {"application_id": 2, "threshold": 0.1},
        {"application_id": 3, "threshold": 0.1, "age": 60, "pay_4": 1},
        {"application_id": 4, "threshold": 0.95, "pay_0": 1},
    ]
    reasons_df = reviews.decision_reasons(
        make_input_table(spark, "applications", forms), stump_model
    )
    assert {
        key: (row.input_name, row.effect)
        for key, row in collect_by_key(reasons_df, 0, 1).items()
    } == {
        (None, 1): ("pay_0", 2),
        (None, 2): ("pay_2", 1),
        (None, 3): ("pay_3", 1),
        (1, 1): ("pay_0", 2),
        (1, 2): ("pay_0", 2),
        (1, 3): ("pay_2", 1),
    }
    assert reviews.decision_reasons(
        make_input_table(spark, "applications", []), stump_model
    ).isEmpty()

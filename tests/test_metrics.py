"""Tests for metrics, curves and model comparisons, covering ties, missing classes and models without probabilities."""

import numpy as np
import pytest

from riskloom.operators import comparison, curves, metrics
from riskloom.sizing import create_small_dataframe
from tests.helpers import average_precision, collect_by_key, roc_auc

SCHEMA = "feature_set int, model string, label int, prediction int, probability double"


def make_scores_table(spark, cases):
    rows = [
        (3, model, int(label), int(score > 0.5), float(score))
        for model, pairs in cases.items()
        for label, score in pairs
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def large_cases():
    rng = np.random.default_rng(5)
    labels = rng.random(4000) < 0.2
    noise = rng.random(4000)
    smooth_scores = (noise + 0.4 * labels) / 1.4
    cases = {
        "smooth": (labels, smooth_scores),
        "narrow": (labels, 0.21 + smooth_scores * 1e-9),
        "half tied": (labels, np.where(noise < 0.5, 0.6, smooth_scores)),
        "constant": (labels, np.full(4000, 0.3)),
        "rare": (labels & (noise > 0.98), noise),
    }
    return {model: list(zip(*columns)) for model, columns in cases.items()}


def test_auc_matches_manually_computed_values(spark):
    cases = {
        "distinct": [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)],
        "tied": [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.5), (0, 0.1)],
        "constant": [(1, 0.2), (0, 0.2), (0, 0.2), (0, 0.2)],
        "no defaults": [(0, 0.2), (0, 0.7)],
        "only defaults": [(1, 0.2)],
    }
    hard_predictions = [
        (3, "hard", label, prediction, None)
        for label, prediction in [(1, 1), (1, 0), (0, 1), (0, 0), (0, 0)]
    ]
    actual = collect_by_key(
        metrics.metrics_table(
            make_scores_table(spark, cases).union(
                create_small_dataframe(spark, hard_predictions, SCHEMA)
            )
        ),
        "model",
    )
    expected = [
        (3 / 4, 5 / 6),
        (5 / 6, 3 / 4),
        (1 / 2, 1 / 4),
        (None, 0),
        (None, 1),
        (7 / 12, 0.45),
    ]
    assert [actual[model][-2:] for model in (*cases, "hard")] == [
        pytest.approx(pair) for pair in expected
    ]
    assert [
        actual["constant"][metric]
        for metric in ("accuracy", "precision", "recall", "f1")
    ] == [0.75, 0, 0, 0]


def test_exact_and_approximate_auc_match_brute_force(spark, cluster_plans, large_cases):
    scores_df = make_scores_table(spark, large_cases)
    exact = collect_by_key(metrics.metrics_table(scores_df), "model")
    approximate = collect_by_key(curves.approximate_ranking_metrics(scores_df), "model")
    for model, pairs in large_cases.items():
        expected_roc_auc = roc_auc(*zip(*pairs))
        expected_pr_auc = average_precision(*zip(*pairs))
        assert exact[model][-2:] == pytest.approx(
            (expected_roc_auc, expected_pr_auc), abs=1e-12
        )
        assert approximate[model].roc_auc == pytest.approx(expected_roc_auc, abs=0.005)
        assert approximate[model].pr_auc == pytest.approx(expected_pr_auc, abs=0.01)
        assert (approximate[model].n, approximate[model].n_defaults) == (
            len(pairs),
            sum(label for label, _ in pairs),
        )


def test_compact_roc_curve_has_exact_points_near_every_threshold(spark, large_cases):
    curves_pdf = (
        curves.compact_roc_curve(make_scores_table(spark, large_cases))
        .toPandas()
        .sort_values("point_no")
    )
    for model, pairs in large_cases.items():
        curve, (labels, scores) = curves_pdf[curves_pdf.model == model], map(
            np.array, zip(*pairs)
        )
        assert curve.point_no.tolist() == list(range(len(curve))) and len(curve) <= 250
        predicted_positive = scores >= curve.threshold.to_numpy()[:, None]
        assert curve.tp.tolist() == (predicted_positive & labels).sum(1).tolist()
        assert (
            curve.fp.tolist() == (predicted_positive & ~labels).sum(1).tolist()
            and predicted_positive[-1].all()
        )
        exact_points = np.column_stack(
            [(scores[mask] >= scores[:, None]).mean(1) for mask in (labels, ~labels)]
        )
        assert (
            np.abs(exact_points[:, None] - curve[["tpr", "fpr"]].to_numpy())
            .max(2)
            .min(1)
            .max()
            <= 0.01
        )


def test_roc_curve_drops_collinear_points_across_partitions(spark, cluster_plans):
    cases = {"steps": [(60 <= rank < 150, 1 - rank / 200) for rank in range(200)]}
    curve_df = (
        curves.roc_curve(make_scores_table(spark, cases))
        .orderBy("point_no")
        .select("point_no", "tp", "fp")
    )
    assert curve_df.collect() == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 0, 60),
        (3, 90, 60),
        (4, 90, 110),
    ]


def test_composite_ranking_scores_constant_metrics_as_zero_and_skips_nulls(spark):
    schema = "feature_set int, model string, " + ", ".join(
        f"{metric} double" for metric in metrics.METRICS
    )
    rows = [
        (3, "a", *[0.9] * 5, 0.5),
        (3, "b", *[0.1] * 5, 0.5),
        (3, "c", *[0.9] * 4, None, 0.5),
        (18, "lone", *[0.7] * 6),
    ]
    actual = collect_by_key(
        comparison.composite_ranking(create_small_dataframe(spark, rows, schema)),
        "model",
    )
    assert [actual[model][2:] for model in ("a", "c", "b", "lone")] == [
        (5 / 6, 1),
        (4 / 5, 2),
        (0, 3),
        (0, 1),
    ]


def test_histogram_is_centered_on_constant_probability(spark):
    bins = (
        comparison.probability_histogram(
            make_scores_table(spark, {"flat": [(0, 0.3)] * 4})
        )
        .orderBy("bin_no")
        .collect()
    )
    assert [row.n for row in bins] == [0] * 12 + [4] + [0] * 12
    assert (bins[0].bin_low, bins[-1].bin_high, bins[12].density) == pytest.approx(
        (-0.2, 0.8, 25)
    )


def test_risk_band_lower_bounds_are_inclusive(spark):
    sweep = collect_by_key(
        curves.threshold_sweep(
            make_scores_table(spark, {"m": [(1, 0.3), (0, 0.15), (0, 0.0)]})
        ),
        "threshold_pct",
    )
    assert [
        (sweep[pct].n_high, sweep[pct].n_medium, sweep[pct].n_low)
        for pct in (15, 30, 31, 61)
    ] == [
        (2, 0, 1),
        (1, 1, 1),
        (0, 1, 2),
        (0, 0, 3),
    ]

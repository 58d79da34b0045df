"""Test optimized aggregation and routing of binned rows against naive implementations. All rows are synthetic."""

import numpy as np
import pytest

from riskloom.models.development import Fold
from riskloom.models.trees import boosting, growth, histograms
from riskloom.models.trees.histograms import Block
from riskloom.models.trees.routes import Routes
from riskloom.models.trees.sampled_fits import SampledRows
from riskloom.models.trees.settings import TreeSettings


def make_random_block(n_rows=6000, n_inputs=5, n_bins=8):
    rng = np.random.default_rng(11)
    bins = rng.integers(0, n_bins, (n_rows, n_inputs), np.uint8)
    folds = rng.integers(0, 4, (n_rows, 2), np.uint8)
    labels = (
        rng.random(n_rows) < (1 + bins[:, 0] / n_bins + bins[:, -1] / n_bins) / 4
    ).astype(np.int8)
    return Block(np.arange(n_rows, dtype=np.uint64), labels, folds, bins, n_bins)


def run_boosting(block, *trial_settings):
    return list(
        boosting._boost(
            SampledRows(block),
            [
                boosting._BoostingRun(settings, 0.0, {3: [0]})
                for settings in trial_settings
            ],
        )
    )


def batches_to_table(batches):
    return growth.to_ensemble(batches, np.tile(np.arange(256.0), (5, 1))).to_table(
        list("abcde")
    )


def record_calls(monkeypatch, target, name):
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


@pytest.mark.parametrize("n_inputs, n_bins", [(1, 8), (4, 16), (5, 20)])
def test_large_node_histograms_aggregate_features_in_pairs(
    monkeypatch, n_inputs, n_bins
):
    block = make_random_block(12_000, n_inputs, n_bins)
    settings = [
        TreeSettings("variance", max_depth=depth, row_share=0.8) for depth in (2, 6)
    ]
    scatter_calls = record_calls(monkeypatch, histograms, "_scattered")
    actual = batches_to_table(run_boosting(block, *settings))
    assert {shape[0] for *_, shape in scatter_calls} == {(n_inputs + 1) // 2}
    monkeypatch.setattr(histograms, "_MIN_ROWS_PER_PAIR", np.inf)
    assert actual.equals(batches_to_table(run_boosting(block, *settings)))


def test_single_fold_boosting_trials_process_only_training_rows(monkeypatch):
    block = make_random_block()
    settings = TreeSettings(
        "newton", fold=Fold(1, 2), max_leaves=9, min_samples_leaf=20
    )
    multi_fold_batches = run_boosting(
        block, settings, settings._replace(fold=Fold(0, 1))
    )
    sample_calls = record_calls(monkeypatch, Block, "sample")
    for single_fold, multi_fold in zip(
        run_boosting(block, settings), multi_fold_batches, strict=True
    ):
        np.testing.assert_array_equal(
            single_fold.value, multi_fold.value[multi_fold.tree == 0]
        )
    assert {len(sampled_block.labels) for sampled_block, _ in sample_calls} == {
        settings.fold.trains(block.folds).sum()
    }


def test_deep_trees_use_per_row_traversal_only_below_top_levels(monkeypatch):
    block = make_random_block(9000)
    forest = SampledRows(block).grow(
        TreeSettings.stack([TreeSettings("gini", True, 2, tree_no=n) for n in (0, 1)])
    )
    bins = np.asfortranarray(block.bins)
    row_indices = np.arange(9000)
    expected = [
        forest.routes.descend(bins, row_indices, np.full(9000, root))
        for root in forest.roots
    ]
    descend_calls = record_calls(monkeypatch, Routes, "descend")
    np.testing.assert_array_equal(forest.routes.leaves(bins), expected)
    np.testing.assert_array_equal(
        forest.routes.look_up(bins, 1, forest.value), forest.value[expected[1]]
    )
    assert (
        min(forest.depth[start_nodes].mean() for *_, start_nodes in descend_calls) > 5
    )


def test_deep_boosted_trees_cache_split_masks_and_score_every_row(monkeypatch):
    rows = SampledRows(make_random_block())
    settings = TreeSettings("newton", max_depth=10, l2=1.0, row_share=0.8)
    left_side_calls = record_calls(monkeypatch, histograms.SiblingScanner, "_left_side")
    tree_batches = list(
        boosting._boost(rows, [boosting._BoostingRun(settings, 0.0, {3: [0]})])
    )
    assert len(left_side_calls) > 3 * 256 and len(rows._scanner._left_sides) <= 5 * 7
    expected = sum(
        trees.value[trees.routes.leaves(rows.block.bins)] for trees in tree_batches
    )
    np.testing.assert_array_equal(rows.block.scores, expected)


@pytest.mark.parametrize("depth, row_share", [(0, 0.8), (0, 0.3), (2, 0.8)])
def test_large_leaf_histograms_aggregate_features_in_pairs(
    monkeypatch, depth, row_share
):
    block = make_random_block()
    tree_settings = TreeSettings("variance", max_depth=depth, row_share=row_share)
    block.folds[:], block.scores = 1, np.linspace(-2, 2, 6000)[None]
    routes = run_boosting(block, tree_settings)[0].routes
    stacked_settings = TreeSettings.stack([tree_settings])
    feature_indices = np.array([0, 2, 3])
    sample, (leaf_by_row,) = block.sample(stacked_settings), routes.leaves(block.bins)
    leaves = np.unique(leaf_by_row)[:3]
    scatter_calls = record_calls(monkeypatch, histograms, "_scattered")
    actual = histograms.leaf_histograms(
        block, stacked_settings, routes, leaves, feature_indices
    )
    masked_values = (leaf_by_row == leaves[:, None]) * sample.drawn * sample.values
    expected = np.tensordot(
        masked_values, block.bins[:, feature_indices, None] <= np.arange(8), 1
    )
    np.testing.assert_array_equal(actual, np.stack(sample.unpack(expected), axis=2))
    assert [shape for *_, shape in scatter_calls] == [(2, len(leaves), 64)]

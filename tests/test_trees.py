"""Test tree models against reference implementations, for both data-parallel and task-parallel training."""

from collections import Counter
from contextlib import nullcontext
from functools import cache

import numpy as np
import pytest

from riskloom import storage
from riskloom.arrays import sigmoid
from riskloom.models.development import Fold, Trial
from riskloom.models.trees import (
    bagging,
    binning,
    ensemble,
    grid,
    passes,
    rows,
    sampled_fits,
)
from riskloom.models.trees.bagging import DecisionTree, RandomForest
from riskloom.models.trees.boosting import (
    GradientBoosting,
    LeafwiseBoosting,
    RegularizedBoosting,
)
from riskloom.models.trees.ensemble import NO_CHILD
from riskloom.models.trees.histograms import Block
from riskloom.models.trees.settings import TreeSettings, sample_inputs
from riskloom.operators import array_sums
from tests.helpers import average_precision, collect_by_key
from tests.plain_trees import grow_leaves, weighted_impurity

SMALL_MODELS = {
    DecisionTree: {
        "criterion": "entropy",
        "max_depth": None,
        "min_samples_leaf": 10,
        "min_samples_split": 2,
    },
    RandomForest: {"n_estimators": 7, "max_depth": 6, "min_samples_leaf": 1},
    GradientBoosting: {"n_estimators": 5, "max_depth": 2},
    RegularizedBoosting: {"n_estimators": 3, "max_depth": 3, "colsample_bytree": 0.6},
    LeafwiseBoosting: {"n_estimators": 3, "num_leaves": 6},
}


def compute_balanced_weights(labels, train_mask):
    return train_mask.sum() / (2 * np.bincount(labels[train_mask])[labels])


def assert_distributed_fit_matches_single_task(learner, settings):
    actual = learner.fit(**settings).trees
    if isinstance(learner, DecisionTree | RandomForest):
        bundle = learner._whole_model(learner.defaults | settings)
        expected = learner.model_of(
            learner.sample.trees(bagging._grow_trees, bundle)
        ).trees
    else:
        expected = learner.refit(**settings).trees
    assert actual.to_table(learner.data.input_names).equals(
        expected.to_table(learner.data.input_names)
    )


def test_binning_uses_midpoints_for_low_cardinality_and_quantiles_for_high(
    development, local
):
    cuts = dict(zip(development.input_names, binning.find_cuts(development, 16)))
    values = dict(zip(development.input_names, local.inputs.T))
    statuses = np.unique(values["pay_0"])
    np.testing.assert_allclose(
        cuts["pay_0"][: len(statuses)], [*(statuses[1:] + statuses[:-1]) / 2, np.inf]
    )
    assert np.isinf(cuts["age"]).all()
    assert (
        np.sort(np.bincount(np.searchsorted(cuts["pay_amt1"], values["pay_amt1"])))[-2]
        < 2 * development.size / 16
    )


def test_row_sampling_has_expected_distribution_and_uses_only_training_rows():
    folds = np.arange(60_000, dtype=np.uint8)[:, None] % 4
    block = Block(np.arange(60_000, dtype=np.uint64), folds[:, 0] % 2, folds, folds, 4)
    train_mask = Fold(0, 1).trains(folds)
    for options, mean, variance in (
        ({"bootstrap": True}, 1, 1),
        ({"row_share": 0.8}, 0.8, 0.16),
    ):
        trees = [
            TreeSettings("gini", fold=Fold(0, 1), tree_no=tree_no, **options)
            for tree_no in (0, 1)
        ]
        draws = block.draws(TreeSettings.stack(trees))
        assert not draws[:, ~train_mask].any()
        assert (
            draws[:, train_mask].mean(),
            draws[:, train_mask].var(),
        ) == pytest.approx((mean, variance), rel=0.03)
        assert abs(np.corrcoef(draws[:, train_mask])[0, 1]) < 0.03


def test_node_table_counts_rows_per_node(development, local):
    nodes = collect_by_key(DecisionTree(development).grow().node_table(), "path")
    columns = dict(zip(development.input_names, local.inputs.T))
    node_masks = {"T": np.ones(development.size, bool)}
    for path, node in sorted(nodes.items()):
        assert (node.n_rows, node.n_defaults) == (
            node_masks[path].sum(),
            local.labels[node_masks[path]].sum(),
        )
        assert len(path) <= 6 and node.n_rows >= (50 if node.input_name else 20)
        if node.input_name:
            goes_left = columns[node.input_name] <= node.cut
            node_masks |= {
                path + "L": node_masks[path] & goes_left,
                path + "R": node_masks[path] & ~goes_left,
            }
    assert node_masks.keys() == nodes.keys() and nodes[
        "T"
    ].probability == pytest.approx(0.5, abs=1e-12)


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_pruning_minimizes_cost_complexity(development, criterion):
    size_limits = {"max_depth": 8, "min_samples_leaf": 5, "min_samples_split": 2}
    tree = DecisionTree(development).grow(
        criterion=criterion, balanced=False, **size_limits
    )
    nodes = collect_by_key(tree.node_table(), "path")

    @cache
    def find_best_subtree(path, alpha):
        leaf_cost = (
            weighted_impurity(criterion, nodes[path].n_defaults, nodes[path].n_rows)
            / development.size
            + alpha
        )
        if nodes[path].input_name:
            (left_cost, left), (right_cost, right) = find_best_subtree(
                path + "L", alpha
            ), find_best_subtree(path + "R", alpha)
            if left_cost + right_cost < leaf_cost:
                return left_cost + right_cost, left | right
        return leaf_cost, frozenset([path])

    alphas = (0.001, 0.005, 0.01, 1.0)
    for alpha in alphas:
        assert (
            collect_by_key(
                tree.pruned(alpha).node_table().where("cut IS NULL"), "path"
            ).keys()
            == find_best_subtree("T", alpha)[1]
        )
    assert len({find_best_subtree("T", alpha)[1] for alpha in alphas}) > 2


@pytest.mark.parametrize(
    "learner_type", [GradientBoosting, RegularizedBoosting, LeafwiseBoosting]
)
def test_boosting_matches_reference_implementation(development, local, learner_type):
    labels = local.labels
    all_rows_mask = np.ones(development.size, bool)
    weights, l1, l2 = np.ones(len(labels)), 0, 0
    if learner_type is GradientBoosting:
        settings = {"subsample": 1.0, "max_depth": 2, "min_samples_split": 150}
        limits = {"max_depth": 2, "min_split": 150}
    elif learner_type is RegularizedBoosting:
        weights, l1, l2 = (
            np.where(labels, (1 - labels).sum() / labels.sum(), 1),
            0.7,
            3.0,
        )
        penalties = {"gamma": 1.5, "reg_alpha": l1, "reg_lambda": l2}
        settings = {
            "subsample": 1.0,
            "colsample_bytree": 1.0,
            "max_depth": 4,
        } | penalties
        limits = {
            "max_depth": 4,
            "min_gain": 1.5,
            "is_big_enough": lambda mask: hessians[mask].sum() >= 1,
        }
    else:
        weights = compute_balanced_weights(labels, all_rows_mask)
        settings = {"num_leaves": 7}
        limits = {"max_leaves": 7, "is_big_enough": lambda mask: mask.sum() >= 20}

    def soft_threshold_gradient(mask):
        return np.sign(gradients[mask].sum()) * max(abs(gradients[mask].sum()) - l1, 0)

    def score_node(mask):
        denominator = (
            mask.sum()
            if learner_type is GradientBoosting
            else hessians[mask].sum() + l2
        )
        return soft_threshold_gradient(mask) ** 2 / denominator

    learner = learner_type(development)
    log_odds = np.full(
        len(labels), np.log((weights @ labels) / (weights @ (1 - labels)))
    )
    for _ in range(4):
        probability = sigmoid(log_odds)
        gradients, hessians = weights * (
            probability - labels
        ), weights * probability * (1 - probability)
        for leaf in grow_leaves(
            local.inputs, learner.table.cuts, all_rows_mask, score_node, **limits
        ):
            log_odds[leaf] -= (
                0.3 * soft_threshold_gradient(leaf) / (hessians[leaf].sum() + l2)
            )

    model = learner.fit(n_estimators=4, learning_rate=0.3, **settings)
    np.testing.assert_allclose(
        model.intercept + model.trees.leaf_sums(local.inputs), log_odds, atol=1e-3
    )


@pytest.mark.parametrize("learner_type", SMALL_MODELS)
def test_distributed_fit_matches_single_task_fit(
    development, monkeypatch, learner_type
):
    monkeypatch.setattr(rows, "_REPLAYS_PER_WRITE", 6)
    monkeypatch.setattr(rows, "_ROW_REPLAYS_PER_JOB", 0)
    assert_distributed_fit_matches_single_task(
        learner_type(development), SMALL_MODELS[learner_type]
    )


@pytest.mark.parametrize("learner_type", [DecisionTree, RandomForest])
def test_task_local_subtrees_match_single_task_fit(
    development, monkeypatch, learner_type
):
    monkeypatch.setattr(passes, "MAX_HISTOGRAM_CELLS", 1000)
    monkeypatch.setattr(passes, "MAX_SUBTREE_ROWS", 200)
    assert_distributed_fit_matches_single_task(
        learner_type(development), SMALL_MODELS[learner_type]
    )


@pytest.mark.parametrize("learner_type", [DecisionTree, RandomForest, LeafwiseBoosting])
def test_fit_with_shuffled_histograms_matches_single_task_fit(
    development, monkeypatch, learner_type
):
    monkeypatch.setattr(array_sums, "MAX_UNSHUFFLED_BYTES", 0)
    monkeypatch.setattr(passes, "MAX_HISTOGRAM_CELLS", 4000)
    assert_distributed_fit_matches_single_task(
        learner_type(development), SMALL_MODELS[learner_type] | {"max_depth": 3}
    )


@pytest.mark.parametrize("learner_type", [DecisionTree, RandomForest, LeafwiseBoosting])
def test_search_trains_on_sample_and_scores_each_validation_row_once(
    development, local, monkeypatch, learner_type
):
    size_params = (
        [{}]
        if learner_type is DecisionTree
        else [{"n_estimators": 1}, {"n_estimators": 3}]
    )
    trials = [
        Trial(Fold(1, 2), params | {"max_depth": depth})
        for params in size_params
        for depth in (1, 3)
    ]
    trials.append(Trial(Fold(4, 0), size_params[0] | {"max_depth": 2}))

    def collect_scores(max_search_rows):
        scores_pdf = (
            learner_type(development, max_search_rows=max_search_rows)
            .validation_scores(trials)
            .toPandas()
        )
        return scores_pdf.groupby(["trial", "score"]).sum()

    unsampled = collect_scores(development.size)
    single_slice = collect_scores(250)
    monkeypatch.setattr(sampled_fits, "SLICE_ROWS", 150)
    assert collect_scores(250).equals(single_slice) and not single_slice.equals(
        unsampled
    )
    expected = [trial.fold.validates(local.folds).sum() for trial in trials]
    assert single_slice.groupby("trial").sum().sum(axis=1).tolist() == expected


def test_feature_subsets_are_sampled_uniformly():
    subset_counts = Counter(
        map(
            frozenset, sample_inputs(np.arange(100_000, dtype=np.uint64), 6, 3).tolist()
        )
    )
    assert set(map(len, subset_counts)) == {3} and list(
        subset_counts.values()
    ) == pytest.approx([5000] * 20, rel=0.06)


def test_forest_trees_differ_and_use_balanced_class_weights(development):
    trees = RandomForest(development).fit(n_estimators=20).trees
    roots = trees.starts[:-1]
    np.testing.assert_allclose(trees.value[roots], 0.5, atol=1e-4)
    assert (
        len(set(trees.input[roots])) > 2
        and ((0 <= trees.value) & (trees.value <= 1)).all()
    )


def test_column_sampling_limits_features_per_tree(development):
    trees = (
        RegularizedBoosting(development)
        .fit(n_estimators=10, colsample_bytree=0.34, gamma=0.0)
        .trees
    )
    split_features = np.where(trees.left == NO_CHILD, -1, trees.input)
    features_per_tree = [
        set(features) - {-1}
        for features in np.split(split_features, trees.starts[1:-1])
    ]
    assert (
        max(map(len, features_per_tree)) == 2 and len(set.union(*features_per_tree)) > 2
    )


def test_boosting_raises_when_trees_exceed_broadcast_limit(development, monkeypatch):
    monkeypatch.setattr(ensemble, "MAX_NODES", 4)
    with pytest.raises(ValueError, match="outgrow"):
        GradientBoosting(development).fit()


def test_search_fits_each_model_once_across_validation_slices(
    spark, development, monkeypatch
):
    n_fits = spark.sparkContext.accumulator(0)
    original_grow = bagging._grow_trees

    def spy_grow(training_rows, bundle):
        n_fits.add(1)
        return original_grow(training_rows, bundle)

    monkeypatch.setattr(sampled_fits, "SLICE_ROWS", 150)
    learner = DecisionTree(development, max_search_rows=250)
    bundles = learner._bundles(
        [Trial(Fold(1, inner), learner.defaults) for inner in (1, 2)]
    )
    assert (
        learner.sample.scores(spy_grow, bagging._score_tree, bundles).count()
        and n_fits.value == 2
    )


def test_forest_on_small_grid_takes_two_passes_and_matches_non_grid_fit(
    development, monkeypatch
):
    learner = RandomForest(development, n_bins=2)
    shapes = []
    original_reduce = array_sums.ArraySummer.reduce

    def spy_reduce(summer, partial_sums, shape, *args):
        shapes.append(shape)
        return original_reduce(summer, partial_sums, shape, *args)

    monkeypatch.setattr(array_sums.ArraySummer, "reduce", spy_reduce)
    actual = learner.fit(**SMALL_MODELS[RandomForest]).trees.to_table(
        development.input_names
    )
    assert len(shapes) == 2
    monkeypatch.setattr(grid, "MAX_GRID_CELLS", 0)
    assert actual.equals(
        learner.fit(**SMALL_MODELS[RandomForest]).trees.to_table(
            development.input_names
        )
    )


def test_boosting_passes_read_whole_blocks_and_match_single_task_fit(
    development, monkeypatch
):
    block_counts = set()
    original_reduce = array_sums.ArraySummer.reduce

    def spy_reduce(summer, *args):
        block_counts.add(summer.rows.count())
        return original_reduce(summer, *args)

    monkeypatch.setattr(array_sums.ArraySummer, "reduce", spy_reduce)
    monkeypatch.setattr(passes, "ROWS_PER_BLOCK", 100)
    assert_distributed_fit_matches_single_task(
        LeafwiseBoosting(development), {"n_estimators": 2, "num_leaves": 4}
    )
    assert (
        development.size / 100
        <= min(block_counts)
        <= max(block_counts)
        <= development.size / 100 + 2
    )


def test_learners_with_same_bin_count_share_binned_table(development):
    assert RandomForest(development).table is LeafwiseBoosting(development).table
    assert (
        DecisionTree(development).table.n_bins == 256
        and RandomForest(development).table.n_bins == 64
    )


def test_blocks_are_memory_mapped_from_mounted_storage_or_stored_inline(
    spark, development, monkeypatch
):
    inline_block_counts = set()
    original_reduce = array_sums.ArraySummer.reduce

    def spy_reduce(summer, *args):
        inline_block_counts.add(summer.rows.where("block IS NOT NULL").count())
        return original_reduce(summer, *args)

    def fit_trees():
        return (
            GradientBoosting(development)
            .fit(n_estimators=2, max_depth=2)
            .trees.to_table(development.input_names)
        )

    monkeypatch.setattr(array_sums.ArraySummer, "reduce", spy_reduce)
    monkeypatch.setattr(rows, "_REPLAYS_PER_WRITE", 0)
    monkeypatch.setattr(rows, "_ROW_REPLAYS_PER_JOB", 0)
    mmap_trees = fit_trees()
    assert inline_block_counts == {0}
    assert not any(
        name.startswith("tree-blocks")
        for name in storage.list_folder(spark, storage.get_shared_root(spark))
    )
    monkeypatch.setattr(storage, "mounted_scratch", lambda *_: nullcontext())
    assert fit_trees().equals(mmap_trees) and inline_block_counts == {0, 2}


def test_tree_search_prepares_validation_rows_once_per_fold(
    spark, development, monkeypatch
):
    n_cache_misses = spark.sparkContext.accumulator(0)
    score_leaves = bagging._leaf_scores

    def spy_score(bundle, fit_result, get_validation_rows):
        misses_before = get_validation_rows.cache_info().misses
        yield from score_leaves(
            bundle, *fit_result, get_validation_rows(bundle.settings.fold)
        )
        n_cache_misses.add(get_validation_rows.cache_info().misses - misses_before)

    monkeypatch.setattr(bagging, "_score_tree", spy_score)
    monkeypatch.setattr(sampled_fits, "_TASKS_PER_CORE", 1)
    learner = DecisionTree(development)
    learner.sample._cores = 2
    trials = [
        Trial(Fold(1, inner), {"min_samples_leaf": size})
        for inner in (1, 2, 3)
        for size in (5, 10, 20, 40)
    ]
    assert learner.validation_scores(trials).count() and n_cache_misses.value == 3


def test_passes_aggregate_only_sampled_features(development, monkeypatch):
    cell_counts = set()
    original_reduce = array_sums.ArraySummer.reduce

    def spy_reduce(summer, partial_sums, shape, *args):
        cell_counts.add(shape[0] * shape[1])
        return original_reduce(summer, partial_sums, shape, *args)

    monkeypatch.setattr(array_sums.ArraySummer, "reduce", spy_reduce)
    settings = {"n_estimators": 3, "max_depth": 2, "colsample_bytree": 0.5}
    assert_distributed_fit_matches_single_task(
        RegularizedBoosting(development), settings
    )
    assert cell_counts == {len(development.input_names) // 2 * 3 * 64}


def test_large_nodes_near_max_depth_are_split_without_copying_rows(
    development, monkeypatch
):
    monkeypatch.setattr(passes, "MAX_HISTOGRAM_CELLS", 3000)
    monkeypatch.setattr(
        passes.DistributedSplitFinder,
        "grow_subtrees",
        lambda *_: pytest.fail("rows were copied for each tree"),
    )
    assert_distributed_fit_matches_single_task(
        RandomForest(development), SMALL_MODELS[RandomForest] | {"max_depth": 2}
    )


def test_sums_counts_with_different_integer_widths(spark):
    def make_partial_counts(batches):
        return np.array(
            [[256 ** next(batches)["id"][0].as_py(), 255], [0, 0]], np.uint32
        )

    total = array_sums.ArraySummer(spark.range(4, numPartitions=4)).total(
        make_partial_counts, (2, 2)
    )
    assert total.tolist() == [[1 + 256 + 256**2 + 256**3, 1020], [0, 0]]

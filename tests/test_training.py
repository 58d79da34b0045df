"""Test model persistence, holdout accuracy and end-to-end training."""

import logging

import numpy as np
import pytest

from riskloom.models.development import DevelopmentSet
from riskloom.models.trees import ensemble
from riskloom.models.trees.bagging import RandomForest
from riskloom.operators.splitting import holdout_rows
from riskloom.plans import common
from riskloom.sources.model_store import SavedModel, load_model, save_model
from tests.helpers import average_precision, roc_auc


@pytest.fixture(scope="module")
def portfolio(spark, medium_data):
    prepared = common.prepared_accounts(spark, medium_data, 44)
    return (
        DevelopmentSet(prepared, with_folds=False),
        holdout_rows(prepared.rows).checkpoint(),
    )


def test_small_and_large_tree_traversals_give_same_leaf_sums(
    development, local, monkeypatch
):
    trees = RandomForest(development).fit(n_estimators=5).trees
    mask_based_sums = trees.leaf_sums(local.inputs)
    monkeypatch.setattr(ensemble, "_MAX_SMALL_TREE_NODES", 0)
    np.testing.assert_array_equal(trees.leaf_sums(local.inputs), mask_based_sums)

"""Feature sets built from the same accounts share one cross-validation fold assignment."""

from dataclasses import replace

import numpy as np

from riskloom.models.development import DevelopmentSet, SharedFolds
from riskloom.operators.splitting import assign_folds
from tests.portfolio import COLUMNS, LocalRows


def test_folds_are_reassigned_only_when_accounts_change(prepared, local, monkeypatch):
    calls, folds = [], SharedFolds()
    monkeypatch.setattr(
        "riskloom.models.development.assign_folds",
        lambda df: calls.append(1) or assign_folds(df),
    )
    for columns in (COLUMNS, COLUMNS[:2]):
        dataset = DevelopmentSet(prepared.restricted_to(columns), shared_folds=folds)
        np.testing.assert_array_equal(LocalRows.of(dataset).folds, local.folds)
    assert len(calls) == 1
    subset = DevelopmentSet(
        replace(prepared, rows=prepared.rows.filter("id > 300")), shared_folds=folds
    )
    assert len(calls) == 2 and subset.size == (local.ids > 300).sum()

"""Tests for the k-nearest-neighbor join against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom import arrays
from riskloom.models.development import Fold, Trial
from riskloom.models.knn import NearestNeighbors, vote_probability
from riskloom.operators import neighbors
from riskloom.operators.neighbor_geometry import BlockIndex, AxisScaler
from riskloom.operators.neighbors import NeighborIndex, IndexView
from riskloom.sizing import create_small_dataframe
from tests.helpers import average_precision, collect_by_key, get_physical_plan


def make_points_table(spark, *point_sets):
    rows = [
        (problem, n, n % 2, list(point))
        for problem, points in enumerate(point_sets)
        for n, point in enumerate(points)
    ]
    return create_small_dataframe(
        spark, rows, "problem int, id bigint, label int, vector array<double>"
    )


def nearest(points, query, p, k):
    return np.argsort(
        np.linalg.norm(points - query, p, axis=1).round(9), kind="stable"
    )[:k].tolist()


def test_knn_join_is_exact_with_ties_duplicates_outliers_and_few_rows(
    spark, cluster_plans, monkeypatch
):
    monkeypatch.setattr(neighbors, "QUERIES_PER_TASK", 40)
    rng = np.random.default_rng(2)
    lattice = rng.integers(0, 6, (700, 3)) / 10 * (rng.random((700, 1)) > 1 / 3)
    heavy_tailed = rng.standard_cauchy((500, 3))
    points = [lattice[100:], heavy_tailed[60:], lattice[:3]]
    queries = [lattice[:100], heavy_tailed[:60], heavy_tailed[:2]]

    index = NeighborIndex(
        make_points_table(spark, *points), k=7, rows_per_cell=50, rows_per_block=16
    )
    actual = collect_by_key(
        index.search(make_points_table(spark, *queries), (1, 2)), "problem", "id", "p"
    )
    assert len(actual) == 2 * 162
    for (problem, n, p), row in actual.items():
        assert [neighbor.id for neighbor in row.neighbors] == nearest(
            points[problem], queries[problem][n], p, 7
        )


def test_queries_are_shuffled_once_regardless_of_block_count(spark):
    points, queries = np.split(np.random.default_rng(4).normal(size=(430, 20)), [400])
    index = NeighborIndex(
        make_points_table(spark, points), k=5, rows_per_cell=20, rows_per_block=40
    )
    result_df = index.search(make_points_table(spark, queries), (1, 2))
    plan = get_physical_plan(result_df)
    assert plan.count("Exchange hashpartitioning") == 1 and "Generate" not in plan
    expected = {
        (n, p): nearest(points, query, p, 5)
        for n, query in enumerate(queries)
        for p in (1, 2)
    }
    assert {
        key: [neighbor.id for neighbor in row.neighbors]
        for key, row in collect_by_key(result_df, "id", "p").items()
    } == expected


def test_calibrated_search_radius_approximates_target_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "_CALIBRATION_QUERIES", 60)
    points, queries = np.split(np.random.default_rng(6).normal(size=(2200, 12)), [2000])
    index = NeighborIndex(make_points_table(spark, points), k=10, rows_per_cell=50)
    queries_df = make_points_table(spark, queries)
    radius_factor = index.reach_for(queries_df, recall=0.96)
    rows = index.search(queries_df, reach=radius_factor).collect()
    hits = [
        neighbor.id in nearest(points, queries[row.id], 2, 10)
        for row in rows
        for neighbor in row.neighbors
    ]
    assert radius_factor < 0.7 and len(hits) == 2000 and 0.9 < np.mean(hits) < 1


@pytest.mark.parametrize("p", [1, 2])
def test_initial_radius_is_tight_upper_bound_on_kth_neighbor_distance(p):
    points, queries = np.split(np.random.default_rng(5).normal(size=(1100, 3)), [1000])
    block = pa.table(
        {
            "id": np.arange(1000),
            "label": np.zeros(1000, np.int32),
            "vector": arrays.from_matrix(points),
        }
    )
    radius = BlockIndex(block, rows_per_cell=100, max_copies=5).first_radius(
        5, queries, p
    )
    kth_distance = np.sort(np.linalg.norm(points - queries[:, None], p, axis=2))[:, 4]
    assert (radius >= kth_distance).all() and np.median(radius / kth_distance) < 1.5


def test_uniform_and_distance_weighted_voting(spark):
    no_exact_matches = [(1, 1, 1), (2, 2, 0), (4, 4, 0), (5, 5, 1)]
    with_exact_matches = [(0, 1e-12, 1), (0, 0, 0), (1, 1, 0)]
    schema = "neighbors array<struct<rounded: double, distance: double, label: int>>"
    df = create_small_dataframe(
        spark, [(no_exact_matches,), (with_exact_matches,)], schema
    )
    assert df.select(
        vote_probability(3, "uniform"), vote_probability(3, "distance")
    ).collect() == [(1 / 3, 4 / 7), (1 / 3, 1 / 2)]


def test_index_is_written_once_for_all_folds(development, monkeypatch):
    row_counts = []
    original_write_blocks = neighbors._write_blocks

    def spy_write_blocks(df, *args):
        row_counts.append(df.count())
        return original_write_blocks(df, *args)

    monkeypatch.setattr(neighbors, "_write_blocks", spy_write_blocks)
    NearestNeighbors(development).validation_scores(
        [Trial(Fold(outer, 1), {}) for outer in range(6)]
    )
    assert row_counts == [development.size]


def test_search_views_is_exact_with_extreme_scaling_and_duplicates(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(500, 3)) * (rng.random((500, 1)) > 0.3)
    tags = np.arange(500)[:, None] % 4
    df = make_points_table(spark, points).selectExpr(
        "*", "array(tinyint(id % 4)) AS tags"
    )
    scalers = {
        1: AxisScaler(np.array([5.0, 0, -2]), np.array([0.02, 1, 30])),
        2: AxisScaler(np.zeros(3), np.array([9.0, 7, 8])),
    }
    views = {
        inner: IndexView(Fold(0, inner).trains, Fold(0, inner).validates, scaler)
        for inner, scaler in scalers.items()
    }
    index = NeighborIndex(df, k=6, rows_per_cell=10, rows_per_block=120)
    actual = collect_by_key(
        index.search_views(df, views, (1, 2), queries_per_task=60), "problem", "id", "p"
    )
    assert len(actual) == 2 * 125 * 2
    for (inner, n, p), row in actual.items():
        train_ids = np.flatnonzero(views[inner].knows(tags))
        scaled = scalers[inner].apply(points)
        assert [neighbor.id for neighbor in row.neighbors] == train_ids[
            nearest(scaled[train_ids], scaled[n], p, 6)
        ].tolist()

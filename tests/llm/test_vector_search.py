import duckdb
import numpy as np
import pytest

from riskloom.llm import queries_sql
from riskloom.llm.one_bit_codes import OneBitCodes, random_rotation
from riskloom.llm.queries import nearest_vectors
from riskloom.llm.vector_search import SearchSettings, VectorIndex
from riskloom.sizing import create_small_dataframe
from tests.llm.corpus import with_extra_columns


def vectors(spark, rows):
    return with_extra_columns(
        create_small_dataframe(spark, rows, "vec_id bigint, embedding array<double>"),
        "block",
        "score",
        "ids",
    )


def make_clustered_vectors(count, n_dimensions):
    rng = np.random.default_rng(0)
    centers = rng.normal(1, 2, (5, n_dimensions))
    return (
        centers[rng.integers(0, 5, count)] + rng.normal(size=(count, n_dimensions))
    ) * rng.random((count, 1))


def test_inner_product_estimates_are_unbiased_with_calibrated_errors():
    data = np.random.default_rng(1).normal(0.2, 1, (2000, 64))
    rotation = random_rotation(64, 256, 0)
    codes = OneBitCodes.of(data, rotation)
    estimates, std_errors = codes.estimate(data[:100], rotation, codes.signs())
    z_scores = (estimates - data[:100] @ data.T) / std_errors
    assert codes.bits.shape == (2000, 32) and (np.abs(z_scores) > 3).mean() < 0.005
    assert (z_scores.mean(), z_scores.std()) == pytest.approx((0, 1), abs=0.05)


def test_recall_against_brute_force_over_many_blocks(spark, cluster_plans):
    data = make_clustered_vectors(3000, 48)
    df = vectors(spark, enumerate(data.tolist()))
    result_df = VectorIndex.build(df, SearchSettings(block_values=64 * 200)).search(
        df.filter("vec_id < 300"), 10
    )
    scores = data[:300] @ data.T
    np.fill_diagonal(scores, -np.inf)

    rows = sorted(result_df.collect())
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in range(300) for rank in range(1, 11)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in rows], rel=1e-12
    )
    exact_neighbors = np.argsort(-scores, axis=1)[:, :10]
    assert np.mean([row.vec_id in exact_neighbors[row.query_id] for row in rows]) > 0.99


def test_search_breaks_ties_by_lowest_id_and_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [9.0, float("nan")],
        [9.0, float("inf")],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (8, [1.0, 2.0, 3.0]),
        (9, [-1.0, 0.0, 0.0]),
        (10, [0.5, 0.25]),
    ]
    df = vectors(spark, rows + [(vec_id, [0.5, 0.25]) for vec_id in range(10, 200)])
    result_df = VectorIndex.build(df, SearchSettings(block_values=64 * 50)).search(
        df.filter("vec_id <= 10"), 3
    )
    ties = [(10, rank, 10 + rank, 0.3125) for rank in (1, 2, 3)]
    assert sorted(result_df.collect()) == [(8, 1, 9, -1.0), (9, 1, 8, -1.0), *ties]


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    assert (
        VectorIndex.build(empty_df).search(single_row_df, 5).collect()
        == VectorIndex.build(single_row_df).search(empty_df, 5).collect()
        == []
    )


def test_nearest_vectors_recall_against_exact_sql(spark, small_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{small_data}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = {
        (row[0], row[2])
        for row in connection.sql(queries_sql.EXACT_NEAREST_VECTORS).fetchall()
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in nearest_vectors(spark, small_data).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.99 * len(
        expected
    )

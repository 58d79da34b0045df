"""Brute-force DuckDB SQL equivalents of the nearest-neighbour queries in ``fitting``."""

from collections.abc import Sequence

from riskloom.plans.accounts_sql import unpivot_sql
from riskloom.plans.preparation_sql import NUMERIC_INPUTS, preparation_ctes
from riskloom.schema import FEATURE_SETS


def _nearest_neighbor_ctes(input_columns: Sequence[str], role_source: str) -> str:
    """Build the k-NN search CTEs, ending in ``nearest``. ``role_source`` must provide (problem, id, is_query)."""
    differences = [
        f"q.vector[{axis}] - k.vector[{axis}]"
        for axis in range(1, len(input_columns) + 1)
    ]
    manhattan_distance = " + ".join(
        f"coalesce(abs({difference}), 0)" for difference in differences
    )
    return f"""
        coordinates AS (
            SELECT *, avg(value) FILTER (NOT is_query) OVER axis AS center,
                coalesce(nullif(stddev_pop(value) FILTER (NOT is_query) OVER axis, 0), 1) AS spread
            FROM {unpivot_sql("prepared", input_columns)} JOIN {role_source} USING (id) WHERE value IS NOT NULL
            WINDOW axis AS (PARTITION BY problem, column_name)
        ), points AS (
            SELECT problem, id, label, is_query, list((value - center) / spread ORDER BY column_name) AS vector
            FROM coordinates GROUP BY ALL
        ), pairs AS (
            SELECT problem, q.id, q.label, k.id AS neighbor_id, k.label AS vote, unnest([1, 2]) AS p,
                unnest([{manhattan_distance}, list_distance(q.vector, k.vector)]) AS distance
            FROM points q JOIN points k USING (problem) WHERE q.is_query AND NOT k.is_query
        ), nearest AS (
            SELECT *, IF(min(round(distance, 9)) OVER query = 0, (round(distance, 9) = 0)::INT, 1 / distance) AS weight
            FROM (
                SELECT *,
                    row_number() OVER (PARTITION BY problem, id, p ORDER BY round(distance, 9), neighbor_id) AS place
                FROM pairs QUALIFY place <= 25
            ) WINDOW query AS (PARTITION BY problem, id, p)
        )"""


_TEST_ROLES = (
    "(SELECT 0 AS problem, id, split = 'test' AS is_query FROM split_accounts)"
)
_FOLD_ROLES = """(
    SELECT problem, id, inner_fold = problem AS is_query FROM folds, range(1, 4) t(problem) WHERE outer_fold = 0
)"""

NEAREST_NEIGHBOR_VOTES = f"""
    WITH {preparation_ctes(NUMERIC_INPUTS)},
    {_nearest_neighbor_ctes([*NUMERIC_INPUTS, "ever_severe_delq_0", "ever_severe_delq_1"], _TEST_ROLES)}
    SELECT id, p, label, list(neighbor_id ORDER BY place) AS neighbor_ids, avg(vote) AS uniform_probability,
        sum(vote * weight) / sum(weight) AS weighted_probability,
        (uniform_probability > 0.5)::INT AS uniform_prediction, (weighted_probability > 0.5)::INT AS weighted_prediction
    FROM nearest GROUP BY id, p, label"""

NEAREST_NEIGHBOR_GRID = f"""
    WITH {preparation_ctes(FEATURE_SETS[3])}, {_nearest_neighbor_ctes(FEATURE_SETS[3], _FOLD_ROLES)}, votes AS (
        SELECT n_neighbors, p, weights, problem, id, label,
            round(IF(weights = 'uniform', avg(vote), sum(vote * weight) / sum(weight)), 9) AS probability
        FROM nearest, unnest([5, 11, 15, 21, 25]) k(n_neighbors), unnest(['uniform', 'distance']) w(weights)
        WHERE place <= n_neighbors GROUP BY n_neighbors, p, weights, problem, id, label
    ), precisions AS (
        SELECT *, avg(label) OVER (PARTITION BY n_neighbors, p, weights, problem ORDER BY probability DESC) AS hit_rate
        FROM votes
    ), scores AS (
        SELECT n_neighbors, p, weights,
            coalesce(avg(hit_rate) FILTER (label = 1 AND problem = 1), 0) AS score_1,
            coalesce(avg(hit_rate) FILTER (label = 1 AND problem = 2), 0) AS score_2,
            coalesce(avg(hit_rate) FILTER (label = 1 AND problem = 3), 0) AS score_3,
            (score_1 + score_2 + score_3) / 3 AS mean_score
        FROM precisions GROUP BY n_neighbors, p, weights
    )
    SELECT *, row_number() OVER (ORDER BY round(mean_score, 12) DESC, n_neighbors, p, weights DESC) = 1 AS is_best
    FROM scores"""

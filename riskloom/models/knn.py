"""K-nearest-neighbours classifier. Each fit re-standardises the inputs using its own training rows."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    explode,
    expr,
    lit,
    posexplode,
)

from riskloom import arrays
from riskloom.functions.decisions import predicted_class
from riskloom.models.development import Fold, Learner, Settings, Trial
from riskloom.operators.neighbor_geometry import AxisScaler
from riskloom.operators.neighbors import (
    QUERIES_PER_TASK,
    ROWS_PER_BLOCK,
    ROWS_PER_CELL,
    NeighborIndex,
    IndexView,
)
from riskloom.operators.preprocessing import input_vector
from riskloom.operators.splitting import HOLDOUT_FOLD, INNER_FOLDS
from riskloom.sizing import collect_bounded, broadcast_if_small, create_small_dataframe

VOTE_WEIGHTINGS = ("uniform", "distance")


def vote_probabilities(vote_configs: Sequence[tuple[int, str]]) -> Column:
    """For each (n_neighbors, weights), compute the default rate of the first n_neighbors in the ``neighbors`` column.

    'distance' uses inverse-distance weighting; if any neighbours are at distance 0, only those are counted.
    Higher-order array functions would also work, but Spark interprets them, making them slower than the search itself.
    """
    if any(weights not in VOTE_WEIGHTINGS for _, weights in vote_configs):
        raise ValueError(f"weights must be one of {VOTE_WEIGHTINGS}")

    @arrow_udf("array<double>")
    def count_votes(neighbors: pa.Array) -> pa.Array:
        sizes = neighbors.value_lengths().to_numpy()
        flattened = neighbors.flatten()
        label, distance, rounded = (
            flattened.field(name).to_numpy()
            for name in ("label", "distance", "rounded")
        )
        row_idx = np.arange(len(sizes)).repeat(sizes)
        row_start = (sizes.cumsum() - sizes).repeat(sizes)
        with np.errstate(divide="ignore"):
            weightings = {
                "uniform": 1.0,
                "distance": np.where(
                    rounded[row_start] == 0, rounded == 0, 1 / distance
                ),
            }
        vote_weights = (
            weightings[weights] * (np.arange(len(row_idx)) - row_start < k)
            for k, weights in vote_configs
        )
        return arrays.from_matrix(
            np.column_stack(
                [
                    np.bincount(row_idx, w * label) / np.bincount(row_idx, w)
                    for w in vote_weights
                ]
            )
        )

    return count_votes("neighbors")


def vote_probability(n_neighbors: int, weights: str) -> Column:
    return vote_probabilities([(n_neighbors, weights)])[0]


class NeighborModel(Model):
    """Predicts by neighbour vote over ``train_df`` (id, label, inputs), which remains a distributed DataFrame."""

    def __init__(
        self,
        train_df: DataFrame,
        input_names: Sequence[str],
        n_neighbors: int,
        p: int,
        weights: str,
    ):
        super().__init__()
        self.known = train_df.select("id", "label", "inputs")
        self.input_names = list(input_names)
        self.n_neighbors = n_neighbors
        self.p = p
        self.weights = weights

    def neighbors(
        self,
        prepared_rows: DataFrame,
        distance_orders: Sequence[int] | None = None,
        recall: float = 1.0,
    ) -> DataFrame:
        """Return (id, p, label, neighbors) for preprocessed rows, which must have unique ids.

        A ``recall`` below 1 runs an approximate search that finds about that fraction of the true neighbours.
        """
        label = (
            col("label") if "label" in prepared_rows.columns else lit(None).cast("int")
        )
        query_df = prepared_rows.select(
            "id", label.alias("label"), input_vector(self.input_names).alias("inputs")
        )
        train_df, query_df = _standardise(
            _with_single_problem_key(self.known),
            _with_single_problem_key(query_df),
            len(self.input_names),
        )
        index = NeighborIndex(train_df, self.n_neighbors)
        reach = index.reach_for(query_df, recall) if recall < 1 else 1.0
        return index.search(query_df, distance_orders or [self.p], reach).drop(
            "problem"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores_df = self.neighbors(dataset).select(
            "id", vote_probability(self.n_neighbors, self.weights).alias("probability")
        )
        return dataset.join(scores_df, "id").withColumn(
            "prediction", predicted_class(col("probability"))
        )


class NearestNeighbors(Learner):
    """Exact k nearest neighbours under Manhattan (p = 1) or Euclidean (p = 2) distance."""

    family = "knn"
    defaults = {"n_neighbors": 25, "p": 2, "weights": "uniform"}

    def _fit(self, settings: Settings) -> NeighborModel:
        return NeighborModel(self.data.rows, self.data.input_names, **settings)

    def _views(self, folds: Sequence[Fold]) -> dict[int, IndexView]:
        """Map each fold's position to an index view scaled on its training rows, omitting folds that have none."""
        train_folds = [
            (fold.outer, inner_fold, fold_idx)
            for fold_idx, fold in enumerate(folds)
            for inner_fold in range(INNER_FOLDS + 1)
            if inner_fold not in (fold.inner, HOLDOUT_FOLD)
        ]
        train_folds = create_small_dataframe(
            self.data.spark, train_folds, "outer_fold int, part tinyint, problem int"
        )
        rows = self.data.rows.select(
            "inputs", posexplode("folds").alias("outer_fold", "part")
        )
        scaling_stats = collect_bounded(
            _compute_scaling_stats(
                rows.join(broadcast(train_folds), ["outer_fold", "part"])
            ),
            "folds",
        )
        return {
            fold_idx: IndexView(
                folds[fold_idx].trains,
                folds[fold_idx].validates,
                AxisScaler(np.array(mean), np.array(std)),
            )
            for fold_idx, mean, std in scaling_stats
        }

    def _validation_scores(self, trials: Sequence[Trial]) -> DataFrame:
        """Score all trials using one index shared across folds and a single search at the largest k."""
        folds = sorted({trial.fold for trial in trials})
        distance_orders = sorted({trial.settings["p"] for trial in trials})
        rows = _with_single_problem_key(
            self.data.rows.selectExpr(
                "id", "label", "inputs AS vector", "folds AS tags"
            )
        )
        # Each fold trains on about half of the rows and queries about a quarter, so scale up cell and batch sizes.
        max_k = max(trial.settings["n_neighbors"] for trial in trials)
        index = NeighborIndex(rows, max_k, 2 * ROWS_PER_CELL, 2 * ROWS_PER_BLOCK)
        rows_per_core = math.ceil(
            self.data.size / self.data.spark.sparkContext.defaultParallelism
        )
        neighbors_df = index.search_views(
            rows,
            self._views(folds),
            distance_orders,
            min(4 * QUERIES_PER_TASK, rows_per_core),
        )

        vote_configs = sorted(
            {(settings["n_neighbors"], settings["weights"]) for _, settings in trials}
        )
        trial_lookup = [
            (
                folds.index(fold),
                settings["p"],
                vote_configs.index((settings["n_neighbors"], settings["weights"])),
                trial_id,
            )
            for trial_id, (fold, settings) in enumerate(trials)
        ]
        trial_lookup = create_small_dataframe(
            self.data.spark, trial_lookup, "problem int, p int, ballot int, trial int"
        )
        votes_df = neighbors_df.withColumn("votes", vote_probabilities(vote_configs))
        # Round so that scores differing only by floating-point summation order are treated as ties.
        return (
            votes_df.select(
                "problem",
                "p",
                "label",
                posexplode("votes").alias("ballot", "probability"),
            )
            .join(broadcast(trial_lookup), ["problem", "p", "ballot"])
            .selectExpr(
                "trial",
                "rint(probability * 1e9) / 1e9 AS score",
                "bigint(label) AS positives",
                "1L - label AS negatives",
            )
        )


def _with_single_problem_key(df: DataFrame) -> DataFrame:
    """Add a constant join key via explode. A literal would be constant-folded, turning hash joins into nested loops."""
    return df.withColumn("problem", explode(array(lit(0))))


def _compute_scaling_stats(train_df: DataFrame) -> DataFrame:
    """Return (problem, center, spread), with arrays of per-axis means and standard deviations (1 if constant)."""
    return (
        train_df.select("problem", posexplode("inputs").alias("axis", "value"))
        .groupBy("problem", "axis")
        .agg(
            avg("value").alias("center"),
            expr("IF(min(value) = max(value), 1D, stddev_pop(value)) AS spread"),
        )
        .groupBy("problem")
        .agg(expr("sort_array(collect_list((axis, center, spread))) AS scale"))
        .select("problem", "scale.center", "scale.spread")
    )


def _standardise(
    train_df: DataFrame, query_df: DataFrame, n_inputs: int
) -> tuple[DataFrame, DataFrame]:
    """Standardise both DataFrames with each problem's training statistics, returning (problem, id, label, vector)."""
    scaling_stats = broadcast_if_small(_compute_scaling_stats(train_df))
    vector_sql = ", ".join(
        f"(inputs[{axis}] - center[{axis}]) / spread[{axis}]"
        for axis in range(n_inputs)
    )
    return tuple(
        df.join(scaling_stats, "problem").selectExpr(
            "problem", "id", "label", f"array({vector_sql}) AS vector"
        )
        for df in (train_df, query_df)
    )

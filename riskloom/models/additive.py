"""Shared scoring model for additive families: the sum of an intercept, weighted inputs and tree leaf values."""

from collections.abc import Mapping, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp, expr, lit

from riskloom import arrays
from riskloom.functions import literals
from riskloom.functions.decisions import predicted_class
from riskloom.models.trees.ensemble import TreeEnsemble
from riskloom.operators.preprocessing import input_vector
from riskloom.session import ship_library

COMBINE_RULES = ("logistic", "average", "points")


class AdditiveModel(Model):
    """Adds probability and prediction columns to preprocessed rows without a shuffle.

    ``combine`` sets how the sum is interpreted: as log odds ('logistic'), as leaf probabilities to average
    ('average'), or as points that flag an account at 0 or above, with a null probability ('points').
    """

    def __init__(
        self,
        input_names: Sequence[str],
        combine: str,
        intercept: float = 0.0,
        weights: Mapping[str, float] | None = None,
        trees: TreeEnsemble | None = None,
    ):
        super().__init__()
        if combine not in COMBINE_RULES:
            raise ValueError(f"combine must be one of {COMBINE_RULES}, not {combine!r}")
        if combine == "average" and trees is None:
            raise ValueError("an averaging model needs trees")
        self.input_names = list(input_names)
        self.combine = combine
        self.intercept = float(intercept)
        self.weights = dict(weights or {})
        self.trees = trees

    def raw_score(self) -> Column:
        """Return the raw score of a preprocessed row: log odds, mean leaf value or points."""
        if self.combine == "average":
            return self.leaf_sum / self.trees.n_trees
        terms = (
            f"{literals.double(weight)} * `{name}`"
            for name, weight in self.weights.items()
        )
        linear = expr(" + ".join([literals.double(self.intercept), *terms]))
        return linear if self.trees is None else linear + self.leaf_sum

    def outputs(self, raw_score: Column) -> dict[str, Column]:
        """Derive the probability and prediction columns from the raw score."""
        if self.combine == "points":
            return {
                "probability": lit(None).cast("double"),
                "prediction": (raw_score >= 0).cast("int"),
            }
        probability = (
            raw_score if self.combine == "average" else 1 / (1 + exp(-raw_score))
        )
        return {"probability": probability, "prediction": predicted_class(probability)}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return (
            dataset.withColumn("_raw", self.raw_score())
            .withColumns(self.outputs(col("_raw")))
            .drop("_raw")
        )

    @cached_property
    def leaf_sum(self) -> Column:
        """The sum of a preprocessed row's leaf values across all trees.

        Thousands of nested CASE branches would exceed the JVM method size limit, so an Arrow UDF traverses the trees.
        The broadcast size is bounded by the node limit enforced when trees are grown or loaded.
        """
        spark = SparkSession.active()
        ship_library(spark)
        broadcast_trees = spark.sparkContext.broadcast(self.trees)
        n_inputs = len(self.input_names)

        @arrow_udf("double")
        def leaf_sum(inputs: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_trees.value.leaf_sums(arrays.to_matrix(inputs, n_inputs))
            )

        return leaf_sum(input_vector(self.input_names))

"""Feature importances of saved tree models, based on split gain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    row_number,
    try_divide,
)

REPORTED_FAMILIES = ("decision_tree", "random_forest", "regularized_boosting")


def feature_importances(
    models: DataFrame, inputs: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return (feature_set, model, importance_rank, input_name, importance) for all inputs of ``REPORTED_FAMILIES``.

    Decision trees and random forests use an input's share of each tree's total gain. Regularised boosting uses
    the mean gain of the input's splits. A model's importances sum to 1, unless its total gain is zero.
    """
    tree_gains = (
        nodes.filter("left_no >= 0")
        .groupBy("model_key", "tree_no", "input_name")
        .agg(F.sum("gain").alias("gain"), count("*").alias("splits"))
        .withColumn(
            "tree_gain", F.sum("gain").over(Window.partitionBy("model_key", "tree_no"))
        )
    )
    input_gains = tree_gains.groupBy("model_key", "input_name").agg(
        expr("sum(try_divide(gain, tree_gain)) AS gain_share"),
        expr("sum(gain) / sum(splits) AS mean_gain"),
    )
    model_window = Window.partitionBy("model_key")
    rank_window = model_window.orderBy(F.round("importance", 12).desc(), "input_no")
    return (
        models.filter(col("model").isin(*REPORTED_FAMILIES))
        .join(inputs, "feature_set")
        .join(input_gains, ["model_key", "input_name"], "left")
        .withColumn(
            "credit",
            expr(
                "coalesce(IF(model = 'regularized_boosting', mean_gain, gain_share), 0D)"
            ),
        )
        .withColumn(
            "importance",
            coalesce(
                try_divide("credit", F.sum("credit").over(model_window)), lit(0.0)
            ),
        )
        .withColumn("importance_rank", row_number().over(rank_window))
        .select("feature_set", "model", "importance_rank", "input_name", "importance")
    )


def top_feature_importances(
    models: DataFrame, inputs: DataFrame, nodes: DataFrame, top_n: int = 10
) -> DataFrame:
    return feature_importances(models, inputs, nodes).filter(
        col("importance_rank") <= top_n
    )

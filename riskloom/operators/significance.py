"""DeLong test for the difference between two models' ROC AUCs on the same accounts (DeLong et al. 1988).

Each model's scores are ranked once, regardless of the number of comparisons. Accounts that the other model did
not score are subtracted from the running totals. Model pairs are generated only in the last step and partially
aggregated in the same task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_sort,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from riskloom import storage
from riskloom.operators import metrics
from riskloom.operators.metrics import MODEL_KEYS
from riskloom.operators.running_totals import running_totals
from riskloom.sizing import collect_bounded

_ACCOUNT_KEYS = ["feature_set", "id", "label"]
_MODEL_PAIR_KEYS = ["feature_set", "model_a", "model_b"]
_CLASSES = {"positives": 1, "negatives": 0}
# A difference is significant if it exceeds this many standard errors plus the rounding tolerance.
_CRITICAL_VALUE = 1.96
_ROUNDING_TOLERANCE = 1e-12


def auc_differences(scores: DataFrame) -> DataFrame:
    """Compare the AUCs of each model pair in a feature set, on the accounts both scored with the same label.

    Adds the standard error of the difference and a significance flag, both null unless each class has at least two
    accounts. An account's placement value is the fraction of the opposite class it is correctly ranked against.
    """
    ranking_scores = scores.select(
        "feature_set", "model", "id", "label", metrics.ranking_score().alias("score")
    )
    accounts = storage.checkpoint(
        _collect_list_by_key(ranking_scores, _ACCOUNT_KEYS, "score")
    )
    shared_scores = accounts.filter("size(rivals) > 1").selectExpr(
        *_ACCOUNT_KEYS, "rivals.model AS scored_by", "inline(rivals)"
    )
    incomplete_models = _incomplete_models(shared_scores)
    placements = storage.checkpoint(_placements(shared_scores, incomplete_models))
    # Both join sides are checkpointed, so AQE can split the skewed partitions caused by heavily tied scores.
    account_placements = shared_scores.join(
        placements, [*MODEL_KEYS, "score"]
    ).selectExpr(
        *_ACCOUNT_KEYS, "model", "IF(label = 1, of_positive, of_negative) AS placements"
    )

    def placement_index(other_model_column: str) -> Column:
        return array_position(
            lit(incomplete_models).cast("array<string>"), col(other_model_column)
        )

    paired = _pairs(account_placements, _ACCOUNT_KEYS, "placements").withColumns(
        {
            "a": col("placements_a")[placement_index("model_b")],
            "b": col("placements_b")[placement_index("model_a")],
        }
    )
    variance_terms = (
        f"try_divide(var_samp(a - b) FILTER (WHERE label = {label}), count_if(label = {label}))"
        for label in (0, 1)
    )
    pair_stats = paired.groupBy(*_MODEL_PAIR_KEYS).agg(
        count("*").alias("n"),
        expr("count_if(label = 1) AS n_defaults"),
        *(expr(f"avg({side}) FILTER (WHERE label = 1) AS auc_{side}") for side in "ab"),
        expr(f"sqrt({' + '.join(variance_terms)}) AS std_error"),
    )
    models = accounts.selectExpr(
        "feature_set", "explode(rivals.model) AS model", "0D AS score"
    ).distinct()
    all_pairs = (
        _pairs(models, ["feature_set"], "score")
        .select(*_MODEL_PAIR_KEYS)
        .join(pair_stats, _MODEL_PAIR_KEYS, "left")
    )
    is_significant = expr(
        f"abs(auc_a - auc_b) > {_CRITICAL_VALUE}D * std_error + {_ROUNDING_TOLERANCE}"
    )
    return all_pairs.fillna(0, ["n", "n_defaults"]).withColumn(
        "significant", is_significant
    )


def _collect_list_by_key(
    df: DataFrame, keys: list[str], value_column: str
) -> DataFrame:
    """Collect each group's (model, value) structs into an array.

    Repartitions first: a group has one row per model, so map-side aggregation would only enlarge the shuffled rows.
    """
    return (
        df.repartition(*keys)
        .groupBy(*keys)
        .agg(collect_list(struct("model", value_column)).alias("rivals"))
    )


def _pairs(df: DataFrame, keys: list[str], value_column: str) -> DataFrame:
    """Return each group's model pairs (model_a < model_b) with both values. Assumes few models per group."""
    exploded = _collect_list_by_key(df, keys, value_column).select(
        "*", inline("rivals").alias("model_a", f"{value_column}_a")
    )
    pairs = exploded.select("*", inline("rivals").alias("model_b", f"{value_column}_b"))
    return pairs.filter("model_a < model_b").drop("rivals")


def _count_model_scores(model: Column) -> Column:
    return size("scored_by") - size(array_remove("scored_by", model))


def _incomplete_models(shared_scores: DataFrame) -> list[str]:
    """Return the models that did not score every shared account of their feature set exactly once."""
    model_groups = shared_scores.select(
        "feature_set", array_sort("scored_by").alias("scored_by")
    ).distinct()
    models = model_groups.select(
        "feature_set", explode("scored_by").alias("model")
    ).distinct()
    incomplete = model_groups.join(models, "feature_set").filter(
        _count_model_scores(col("model")) != 1
    )
    return sorted(
        row.model
        for row in collect_bounded(incomplete.select("model").distinct(), "models")
    )


def _placements(shared_scores: DataFrame, incomplete_models: list[str]) -> DataFrame:
    """Compute arrays of placement values for non-defaults and defaults, per model and score.

    Element 0 applies to comparisons with any complete model, followed by one element per ``incomplete_models`` entry.
    """
    adjustments = {
        f"{name}_{index}": F.sum(
            when(
                col("label") == label, 1 - _count_model_scores(lit(other_model))
            ).otherwise(0)
        )
        for index, other_model in enumerate(incomplete_models)
        for name, label in _CLASSES.items()
    }
    counts = shared_scores.groupBy(*MODEL_KEYS, "score").agg(
        *metrics.class_counts(),
        *(adjustment.alias(name) for name, adjustment in adjustments.items()),
    )
    if adjustments:
        counts = running_totals(counts, MODEL_KEYS, desc("score"), list(adjustments))
        counts = storage.checkpoint(
            counts.selectExpr(
                *MODEL_KEYS,
                "score",
                *_CLASSES,
                *(
                    f"running_{adjustment} - {adjustment} / 2 AS above_{adjustment}"
                    for adjustment in adjustments
                ),
                *(f"total_{adjustment}" for adjustment in adjustments),
            )
        )

    negative_placements = ["try_divide(tp - positives / 2, total_positives)"]
    positive_placements = [
        "try_divide(total_negatives - fp + negatives / 2, total_negatives)"
    ]
    for index in range(len(incomplete_models)):
        shared_positives, shared_negatives = (
            f"total_{name} - total_{name}_{index}" for name in _CLASSES
        )
        negative_placements += [
            f"try_divide(tp - positives / 2 - above_positives_{index}, {shared_positives})"
        ]
        positive_placements += [
            f"try_divide({shared_negatives} - fp + negatives / 2 + above_negatives_{index}, {shared_negatives})"
        ]
    return metrics.threshold_table(counts, MODEL_KEYS).selectExpr(
        *MODEL_KEYS,
        "score",
        f"IF(negatives > 0, array({', '.join(negative_placements)}), NULL) AS of_negative",
        f"IF(positives > 0, array({', '.join(positive_placements)}), NULL) AS of_positive",
    )

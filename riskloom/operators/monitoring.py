"""Monitoring for the served model: form default drift, training-serving skew and outcomes by risk band."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, try_divide

from riskloom.functions import decisions
from riskloom.functions.decisions import RISK_BANDS
from riskloom.functions.features import (
    SERVING_FORMULAS,
    SKEWED_FEATURES,
    TRAINING_FORMULAS,
    with_features,
)
from riskloom.operators import scoring, summaries
from riskloom.schema import INPUTS
from riskloom.sizing import create_small_dataframe
from riskloom.sources.model_store import SavedModel

_SKEW_TOLERANCE = 1e-9


def default_profile_drift(accounts: DataFrame) -> DataFrame:
    """Compare each input's form default with the median across accounts, measuring drift in interquartile ranges."""
    quartiles = summaries.summarize(
        summaries.unpivot_columns(accounts, INPUTS),
        ["column_name"],
        summaries.QUARTILES,
    )
    schema = "column_name string, form_default double"
    defaults = create_small_dataframe(
        accounts.sparkSession, scoring.DEFAULT_PROFILE.items(), schema
    )
    return defaults.join(quartiles, "column_name", "left").selectExpr(
        "column_name",
        "form_default",
        "median",
        "try_divide(median - form_default, q3 - q1) AS drift",
    )


def training_serving_skew(applications: DataFrame) -> DataFrame:
    """Measure skew on the given applications for each feature whose training and serving formulas differ."""
    training = with_features(scoring.fill_defaults(applications), TRAINING_FORMULAS)
    combined = with_features(
        training.withColumns({f"_{name}": col(name) for name in SKEWED_FEATURES}),
        SERVING_FORMULAS,
    )
    stack_args = ", ".join(
        f"'{name}', double(_{name}), double({name})" for name in SKEWED_FEATURES
    )
    skew_stats = (
        combined.selectExpr(
            f"stack({len(SKEWED_FEATURES)}, {stack_args}) AS (feature_name, training, serving)"
        )
        .filter("training IS NOT NULL AND serving IS NOT NULL")
        .withColumn("difference", expr("abs(training - serving)"))
        .groupBy("feature_name")
        .agg(
            count("*").alias("n"),
            count_if(col("difference") > _SKEW_TOLERANCE).alias("n_differing"),
            avg("training").alias("training_mean"),
            avg("serving").alias("serving_mean"),
            avg("difference").alias("mean_abs_diff"),
            F.max("difference").alias("max_abs_diff"),
        )
    )
    feature_names = create_small_dataframe(
        applications.sparkSession, zip(SKEWED_FEATURES), "feature_name string"
    )
    return feature_names.join(skew_stats, "feature_name", "left").fillna(
        0, ["n", "n_differing"]
    )


def band_shift(applications: DataFrame, model: SavedModel) -> DataFrame:
    """Cross-tabulate risk bands under the serving and training formulas, including all nine pairs."""
    served = scoring.with_decisions(scoring.filter_scorable(applications), model)
    rescored = scoring.with_probability(
        served, model, TRAINING_FORMULAS, "training_probability"
    )
    training_band = decisions.risk_band(col("training_probability"), col("threshold"))
    shifts = rescored.groupBy(
        col("risk_band").alias("serving_band"), training_band.alias("training_band")
    ).agg(
        count("*").alias("n"),
        expr("avg(abs(probability - training_probability)) AS mean_abs_shift"),
    )
    band_pairs = create_small_dataframe(
        applications.sparkSession,
        product(RISK_BANDS, repeat=2),
        "serving_band string, training_band string",
    )
    return band_pairs.join(shifts, band_pairs.columns, "left").fillna(0, ["n"])


def band_outcomes(scored_applications: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute the application count and the default rate of matched customers for each risk band.

    Applications are pre-aggregated by customer and band to avoid join skew, so even a customer with many
    applications contributes at most three rows to the join.
    """
    customer_totals = scored_applications.groupBy(
        col("customer_id").alias("id"), "risk_band"
    ).agg(count("*").alias("n"), F.sum("probability").alias("probability_sum"))
    outcomes = (
        customer_totals.join(accounts.select("id", "label"), "id", "left")
        .groupBy("risk_band")
        .agg(
            expr("sum(n) AS n_applications"),
            expr("sum(probability_sum) / sum(n) AS mean_probability"),
            expr("sum(n) FILTER (WHERE label IS NOT NULL) AS n_matched"),
            expr("count(label) AS n_customers"),
            expr("count_if(label = 1) AS n_defaulters"),
        )
        .withColumn("default_rate", try_divide("n_defaulters", "n_customers"))
    )
    bands = create_small_dataframe(
        scored_applications.sparkSession, zip(RISK_BANDS), "risk_band string"
    )
    count_columns = ["n_applications", "n_matched", "n_customers", "n_defaulters"]
    return bands.join(outcomes, "risk_band", "left").fillna(0, count_columns)

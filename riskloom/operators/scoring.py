"""Scoring with saved models: risk bands for applications and predictions for holdout accounts."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from riskloom.functions import decisions
from riskloom.functions.features import SERVING_FORMULAS, FeatureFormulas, with_features
from riskloom.functions.formatting import format_percent
from riskloom.models.additive import AdditiveModel
from riskloom.schema import (
    BILL_COLUMNS,
    FEATURES,
    INPUTS,
    PAYMENT_COLUMNS,
    STATUS_COLUMNS,
)
from riskloom.sizing import broadcast_if_small
from riskloom.sources.model_store import SavedModel

# Default value of each application form input, representing a typical customer.
DEFAULT_PROFILE = {
    "limit_bal": 140000.0,
    "age": 34,
    **dict.fromkeys(STATUS_COLUMNS, 0),
    **dict(zip(BILL_COLUMNS, (22382.0, 21200.0, 20089.0, 19052.0, 18105.0, 17071.0))),
    **dict(zip(PAYMENT_COLUMNS, (2100.0, 2009.0, 1800.0, 1500.0, 1500.0, 1500.0))),
}

SEVERITY_INDICATORS = ("ever_severe_delq_0", "ever_severe_delq_1")
SERVING_COLUMNS = (*INPUTS, *FEATURES, *SEVERITY_INDICATORS)
DECISION_COLUMNS = (
    "threshold",
    "probability",
    "probability_text",
    "risk_band",
    "policy",
    "error",
)


def fill_defaults(applications: DataFrame) -> DataFrame:
    """Fill null inputs and thresholds with the form's defaults, and count the filled inputs in n_filled."""
    n_filled = expr(" + ".join(f"int({name} IS NULL)" for name in INPUTS))
    defaults = DEFAULT_PROFILE | {"threshold": decisions.DEFAULT_THRESHOLD}
    return applications.withColumn("n_filled", n_filled).fillna(defaults)


def with_serving_features(
    applications: DataFrame, formulas: FeatureFormulas = SERVING_FORMULAS
) -> DataFrame:
    """Fill the defaults and add the features, including a one-hot encoding of ever_severe_delq."""
    features = with_features(fill_defaults(applications).drop("n_filled"), formulas)
    severe_flag = col("ever_severe_delq")
    return features.withColumns(
        dict(zip(SEVERITY_INDICATORS, (1 - severe_flag, severe_flag)))
    )


def with_probability(
    applications: DataFrame,
    model: SavedModel,
    formulas: FeatureFormulas = SERVING_FORMULAS,
    output_column: str = "probability",
) -> DataFrame:
    """Add the predicted probability of default, leaving the other columns unchanged."""
    return _with_output(
        applications, model.transform, formulas, col("probability").alias(output_column)
    )


def with_log_odds(
    applications: DataFrame, model: SavedModel, output_column: str = "log_odds"
) -> DataFrame:
    """Add the raw score (log odds) of an additive logistic model, leaving the other columns unchanged."""
    if (
        not isinstance(model.classifier, AdditiveModel)
        or model.classifier.combine != "logistic"
    ):
        raise ValueError(f"{model.key} does not add up to log odds")
    return _with_output(
        applications,
        model.preprocessor.transform,
        SERVING_FORMULAS,
        model.classifier.raw_score().alias(output_column),
    )


def with_decisions(applications: DataFrame, model: SavedModel) -> DataFrame:
    """Add the ``DECISION_COLUMNS`` to a batch or streaming DataFrame without a shuffle.

    Applications with an out-of-range threshold or an upstream error are kept, with the error set and
    no decision.
    """
    upstream_error = (
        col("error") if "error" in applications.columns else lit(None).cast("string")
    )
    threshold = when(
        upstream_error.isNull(), coalesce("threshold", lit(decisions.DEFAULT_THRESHOLD))
    )
    error = coalesce(
        upstream_error, when(decisions.is_invalid_threshold(threshold), "bad_threshold")
    )
    scored = with_probability(
        applications.withColumns({"threshold": threshold, "error": error}), model
    )

    is_valid = isnull("error")
    probability = col("probability")
    threshold = col("threshold")
    return scored.withColumn("probability", when(is_valid, probability)).withColumns(
        {
            "probability_text": format_percent(100 * probability, 2),
            "risk_band": decisions.risk_band(probability, threshold),
            "policy": when(is_valid, decisions.lending_policy(threshold)),
        }
    )


def filter_scorable(applications: DataFrame) -> DataFrame:
    """Keep applications whose threshold ``with_decisions`` accepts: null or within range."""
    return applications.filter(
        isnull("threshold") | ~decisions.is_invalid_threshold(col("threshold"))
    )


def feature_report(applications: DataFrame, feature_dictionary: DataFrame) -> DataFrame:
    """Return one row per application and unscaled feature, with its dictionary code and display name."""
    features = with_serving_features(applications).unpivot(
        "application_id", list(FEATURES), "feature_name", "calculated_value"
    )
    enriched = features.join(broadcast_if_small(feature_dictionary), "feature_name")
    return enriched.select("application_id", "code", "display_name", "calculated_value")


def predictions(preprocessed: DataFrame, models: Sequence[SavedModel]) -> DataFrame:
    """Score preprocessed rows with models that share a preprocessor.

    Returns (feature_set, model, id, label, prediction, probability).
    """
    return _predict(preprocessed, models, lambda model, df: df)


def score_accounts(accounts: DataFrame, models: Sequence[SavedModel]) -> DataFrame:
    """Compute ``predictions`` for labelled accounts, applying each feature set's saved preprocessor."""

    def preprocess(model: SavedModel, df: DataFrame) -> DataFrame:
        internal_columns = (name for name in df.columns if name.startswith("_"))
        return model.preprocessor.transform(df.select(*internal_columns, "_account.*"))

    return _predict(
        with_features(accounts).select(struct("*").alias("_account")),
        models,
        preprocess,
    )


def _predict(
    df: DataFrame,
    models: Sequence[SavedModel],
    preprocess: Callable[[SavedModel, DataFrame], DataFrame],
) -> DataFrame:
    """Union the predictions of all models. Additive models share a single scan, one feature set at a time."""
    additive_models = [
        model for model in models if isinstance(model.classifier, AdditiveModel)
    ]
    other_models = (model for model in models if model not in additive_models)
    prediction_dfs = [
        model.classifier.transform(preprocess(model, df)).withColumns(
            _model_key_columns(model)
        )
        for model in other_models
    ]
    prediction_structs = []
    for feature_set in sorted({model.feature_set for model in additive_models}):
        models_by_column = {
            f"_raw{index}": model
            for index, model in enumerate(additive_models)
            if model.feature_set == feature_set
        }
        raw_scores = {
            name: model.classifier.raw_score()
            for name, model in models_by_column.items()
        }
        df = preprocess(next(iter(models_by_column.values())), df).withColumns(
            raw_scores
        )
        outputs = (
            _model_key_columns(model) | model.classifier.outputs(col(name))
            for name, model in models_by_column.items()
        )
        prediction_structs += (
            struct(*(value.alias(name) for name, value in output.items()))
            for output in outputs
        )
    if prediction_structs:
        prediction_dfs.append(
            df.select("id", "label", inline(array(*prediction_structs)))
        )
    columns = ("feature_set", "model", "id", "label", "prediction", "probability")
    return reduce(
        DataFrame.union,
        (prediction_df.select(*columns) for prediction_df in prediction_dfs),
    )


def _with_output(
    applications: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    formulas: FeatureFormulas,
    output: Column,
) -> DataFrame:
    aliases = {
        column: f"_kept{index}" for index, column in enumerate(applications.columns)
    }
    passthrough_exprs = (f"`{column}` AS {alias}" for column, alias in aliases.items())
    scored = transform(
        with_serving_features(
            applications.selectExpr("*", *passthrough_exprs), formulas
        )
    )
    return scored.select(
        *(col(alias).alias(column) for column, alias in aliases.items()), output
    )


def _model_key_columns(model: SavedModel) -> dict:
    return {"feature_set": lit(model.feature_set), "model": lit(model.family)}

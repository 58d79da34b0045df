"""Application scoring with the served model, plus related preprocessing, validation and monitoring queries.

``model_dir`` is the path to a single trained model's store. It defaults to the served model in ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, to_date, trunc, when

from riskloom import storage
from riskloom.functions.decisions import DEFAULT_THRESHOLD, risk_band
from riskloom.functions.features import with_features
from riskloom.models.development import DevelopmentSet
from riskloom.models.trees.boosting import LeafwiseBoosting
from riskloom.operators import drift, monitoring, reviews, scoring
from riskloom.plans import common
from riskloom.plans.common import read_applications, load_served_model
from riskloom.schema import DEMOGRAPHIC_COLUMNS, FEATURES, INPUTS
from riskloom.sizing import spread
from riskloom.sources import model_store
from riskloom.sources.messages import parse_messages
from riskloom.sources.tables import read_accounts, read_table


def fill_default_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing application values with the form defaults."""
    filled = scoring.fill_defaults(read_applications(spark, data_dir))
    return filled.select("application_id", "threshold", *INPUTS, "n_filled")


def default_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the form defaults, which represent the median customer, with the current account medians."""
    return monitoring.default_profile_drift(read_accounts(spark, data_dir))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's engineered features using the serving formulas."""
    features = scoring.with_serving_features(read_applications(spark, data_dir))
    return features.select("application_id", *FEATURES, *scoring.SEVERITY_INDICATORS)


def align_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each application's input vector using the saved preprocessor for the full feature set."""
    vector_sql = model_store.load_preprocessor(spark, data_dir, 44).vector_sql(
        scoring.SERVING_COLUMNS
    )
    features = scoring.with_serving_features(read_applications(spark, data_dir))
    return features.selectExpr("application_id", f"{vector_sql} AS inputs")


def applicant_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's unscaled features with their display names, for manual review."""
    return scoring.feature_report(
        read_applications(spark, data_dir),
        read_table(spark, data_dir, "feature_dictionary"),
    )


def validate_form_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse form messages into typed inputs or errors, writing rejected ones to ``quarantine`` with their payloads."""
    parsed = parse_messages(spread(read_table(spark, data_dir, "form_messages")))
    # Payloads can be large, so only the rejected ones are carried through the shuffle.
    pruned = parsed.withColumn("payload", when(isnotnull("error"), col("payload")))
    deduplicated = storage.checkpoint(pruned.distinct())
    rejected = deduplicated.filter("error IS NOT NULL").select(
        "message_id", "received_at", "payload", "error", "bad_field"
    )
    storage.write_table(
        rejected, f"{common.resolve_output_folder(spark, output_dir)}/quarantine"
    )
    return deduplicated.drop("received_at", "payload")


def score_applicants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each application's risk band and policy to ``decisions``, and its features to ``feature_report``."""
    folder = common.resolve_output_folder(spark, output_dir)
    model = load_served_model(spark, data_dir, model_dir)
    dictionary = read_table(spark, data_dir, "feature_dictionary")
    with storage.cached(
        read_applications(spark, data_dir).drop("submitted_at", "received_at")
    ) as applications:
        decisions = scoring.with_decisions(applications, model)
        outputs = {
            "decisions": lambda: decisions.select(
                "application_id", "customer_id", *scoring.DECISION_COLUMNS
            ),
            "feature_report": lambda: scoring.feature_report(
                scoring.filter_scorable(applications), dictionary
            ),
        }
        return common.write_tables(spark, outputs, folder)["decisions"]


def retrain_and_score_applicants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the served model family on the current accounts, save and reload the model, and write ``decisions``."""
    folder = common.resolve_output_folder(spark, output_dir)
    learner = LeafwiseBoosting(
        DevelopmentSet(common.prepared_accounts(spark, data_dir, 44), with_folds=False)
    )
    model = model_store.SavedModel(
        learner.family, 44, learner.data.preprocessor, learner.fit()
    )
    reloaded_model = model_store.load_model(
        spark, model_store.save_model(spark, model, f"{folder}/models")
    )
    scored = scoring.with_decisions(read_applications(spark, data_dir), reloaded_model)
    decisions = scored.select(
        "application_id", "threshold", "probability", "risk_band", "error"
    )
    return storage.write_table(decisions, f"{folder}/decisions")


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew for the eight features that have a separate serving formula."""
    return monitoring.training_serving_skew(read_applications(spark, data_dir))


def serving_band_shift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count the decisions that would change if scoring used the training formulas."""
    return monitoring.band_shift(
        read_applications(spark, data_dir),
        load_served_model(spark, data_dir, model_dir),
    )


def risk_band_outcomes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare predicted risk bands with the applicants' known outcomes."""
    scorable = scoring.filter_scorable(read_applications(spark, data_dir))
    decisions = scoring.with_decisions(
        scorable, load_served_model(spark, data_dir, model_dir)
    )
    return monitoring.band_outcomes(decisions, read_accounts(spark, data_dir))


def decision_reasons(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the three inputs that increase risk the most for each high-risk or manual-review application."""
    return reviews.decision_reasons(
        read_applications(spark, data_dir),
        load_served_model(spark, data_dir, model_dir),
    )


def application_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the monthly population stability index (PSI) of application inputs and scores against the accounts."""
    model = load_served_model(spark, data_dir, model_dir)

    def with_score(df: DataFrame) -> DataFrame:
        return scoring.with_log_odds(df, model).withColumn(
            "score", F.round("log_odds", 9)
        )

    accounts = spread(read_accounts(spark, data_dir)).withColumn(
        "threshold", lit(DEFAULT_THRESHOLD)
    )
    applications = read_applications(spark, data_dir).withColumn(
        "month_start", trunc(to_date("received_at"), "month")
    )
    return drift.stability_index(
        with_score(accounts),
        with_score(applications),
        (*INPUTS, "score"),
        "month_start",
    )


def portfolio_risk_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write every account's risk band to ``account_risk``, and report bands, exposure and error rates.

    Results are reported overall and by demographic field, since the models exclude these fields but may still be biased.
    """
    accounts = with_features(spread(read_accounts(spark, data_dir))).withColumn(
        "balance", col("bill_amt1")
    )
    scored = load_served_model(spark, data_dir, model_dir).transform(accounts)
    band = risk_band(col("probability"), lit(DEFAULT_THRESHOLD)).alias("risk_band")
    account_risk = scored.select(
        "id",
        *DEMOGRAPHIC_COLUMNS,
        col("balance").alias("bill_amt1"),
        "label",
        "probability",
        band,
    )
    path = f"{common.resolve_output_folder(spark, output_dir)}/account_risk"
    return reviews.segment_review(storage.write_table(account_risk, path))

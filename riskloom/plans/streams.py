"""Streaming jobs that read the input tables as file sources.

Each job processes the available files, stops, and returns its output table. Rerunning with the same ``output_dir``
processes only new files. To run a job continuously, see ``riskloom.streaming.jobs.StreamJob.start``.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.common import resolve_output_folder, load_served_model
from riskloom.sources.tables import stream_table
from riskloom.streaming import jobs


def score_applicant_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score form messages, producing one decision or error per message."""
    messages = stream_table(spark, data_dir, "form_messages")
    model = load_served_model(spark, data_dir, model_dir)
    return jobs.build_message_decisions_job(
        messages, model, _folder(spark, output_dir, "message_decisions")
    ).catch_up()


def feature_table_upsert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert sheet rows into the feature table, keeping each customer's latest delivered record."""
    sheet_rows = stream_table(spark, data_dir, "sheet_rows")
    return jobs.feature_table(
        sheet_rows, _folder(spark, output_dir, "feature_table")
    ).catch_up()


def latest_decision_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Track each customer's latest risk band."""
    applications = stream_table(spark, data_dir, "applications")
    model = load_served_model(spark, data_dir, model_dir)
    return jobs.build_latest_decisions_job(
        applications, model, _folder(spark, output_dir, "latest_decisions")
    ).catch_up()


def daily_risk_band_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Count low-risk, manual-review, high-risk and rejected applications per day."""
    applications = stream_table(spark, data_dir, "applications")
    model = load_served_model(spark, data_dir, model_dir)
    return jobs.build_daily_risk_bands_job(
        applications, model, _folder(spark, output_dir, "daily_risk_bands")
    ).catch_up()


def running_metrics_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's cumulative confusion matrix and metrics over all logged predictions."""
    scores = stream_table(spark, data_dir, "holdout_scores")
    return jobs.build_running_metrics_job(
        scores, _folder(spark, output_dir, "running_metrics")
    ).catch_up()


def _folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/streams/{job}"

"""Streaming jobs whose results are independent of arrival order, batch size and restarts.

Duplicates may arrive arbitrarily late and must still be counted only once, so there are no watermarks: every key
stays in the state store. RocksDB is used to keep that state off the executor heap.
"""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.features import with_features
from riskloom.operators import metrics, scoring
from riskloom.schema import FEATURES, FIELDS
from riskloom.sources.messages import parse_messages
from riskloom.sources.model_store import SavedModel
from riskloom.sources.sheets import DELIVERY_ORDER, parse_customers
from riskloom.streaming.upsert import UpsertTable

# State store defaults, applied only if the session does not already set them.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


class StreamJob:
    """A streaming query that appends to an output table, or upserts into it if ``keys`` are given.

    ``folder`` holds the table and the query's checkpoint. Restarting with the same folder resumes from the checkpoint.
    """

    def __init__(
        self,
        rows: DataFrame,
        folder: str,
        keys: Sequence[str] = (),
        newest_by: Sequence[str] = (),
    ):
        self._rows = rows
        self._spark = rows.sparkSession
        self._checkpoint = f"{folder}/checkpoint"
        self._path = f"{folder}/table"
        self._keyed = (
            UpsertTable(self._path, rows.schema, keys, newest_by) if keys else None
        )

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="1 minute"``."""
        writer = self._rows.writeStream.option(
            "checkpointLocation", self._checkpoint
        ).trigger(**trigger)
        if self._keyed:
            writer = writer.outputMode("update").foreachBatch(self._keyed.upsert)
        else:
            writer = writer.format("parquet").option("path", self._path)

        # A query copies the session config when it starts, so the defaults can be unset right afterwards.
        with _START_LOCK:
            missing_settings = [
                name
                for name in _STATE_SETTINGS
                if self._spark.conf.get(name, None) is None
            ]
            for name in missing_settings:
                self._spark.conf.set(name, _STATE_SETTINGS[name])
            try:
                return writer.start()
            finally:
                for name in missing_settings:
                    self._spark.conf.unset(name)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.table()

    def table(self) -> DataFrame:
        if self._keyed:
            return self._keyed.read(self._spark)
        return self._spark.read.schema(self._rows.schema).parquet(self._path)


def build_message_decisions_job(
    messages_df: DataFrame, model: SavedModel, folder: str
) -> StreamJob:
    """Build a job that validates, deduplicates and scores form messages. Rejected ones are kept with their error."""
    parsed_df = (
        parse_messages(messages_df).drop("payload").dropDuplicates(["message_id"])
    )
    decisions_df = scoring.with_decisions(parsed_df, model)
    return StreamJob(
        decisions_df.select("message_id", "received_at", *scoring.DECISION_COLUMNS),
        folder,
    )


def feature_table(sheet_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts each customer's latest delivered row and features. The output table is its only state."""
    customers_df = parse_customers(sheet_df, DELIVERY_ORDER).filter("id IS NOT NULL")
    features_df = with_features(customers_df).select(
        "id", *FIELDS, "label", *FEATURES, *DELIVERY_ORDER
    )
    return StreamJob(features_df, folder, ["id"], DELIVERY_ORDER)


def build_latest_decisions_job(
    applications_df: DataFrame, model: SavedModel, folder: str
) -> StreamJob:
    """Build a job that maintains each customer's latest decision by event time and their application counts."""
    decisions_df = _score_applications(
        scoring.filter_scorable(applications_df).filter("customer_id IS NOT NULL"),
        model,
    )
    latest_df = decisions_df.groupBy("customer_id").agg(
        F.max(struct("event_time", "application_id", "probability", "risk_band")).alias(
            "latest"
        ),
        count("*").alias("n_applications"),
        count_if(col("risk_band") == "High").alias("n_high"),
    )
    latest_columns = (
        f"latest.{name}"
        for name in ("application_id", "event_time", "probability", "risk_band")
    )
    return StreamJob(
        latest_df.select("customer_id", *latest_columns, "n_applications", "n_high"),
        folder,
        ["customer_id"],
    )


def build_daily_risk_bands_job(
    applications_df: DataFrame, model: SavedModel, folder: str
) -> StreamJob:
    """Build a job that counts applications by day and risk band. Those with an error are counted as 'Rejected'."""
    daily_totals_df = (
        _score_applications(applications_df, model)
        .groupBy(
            to_date("event_time").alias("event_day"),
            expr("coalesce(risk_band, 'Rejected') AS risk_band"),
        )
        .agg(count("*").alias("n"), avg("probability").alias("mean_probability"))
    )
    return StreamJob(daily_totals_df, folder, ["event_day", "risk_band"])


def build_running_metrics_job(scores_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains each model's confusion matrix and the metrics derived from it."""
    deduplicated_df = scores_df.drop("probability").dropDuplicates(
        [*metrics.MODEL_KEYS, "id"]
    )
    return StreamJob(
        metrics.confusion_metrics(deduplicated_df), folder, metrics.MODEL_KEYS
    )


def _score_applications(applications_df: DataFrame, model: SavedModel) -> DataFrame:
    decisions_df = scoring.with_decisions(
        applications_df.dropDuplicates(["application_id"]), model
    )
    return decisions_df.withColumn(
        "event_time", coalesce("submitted_at", "received_at")
    )

"""Input and output helpers shared by the queries."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom import storage
from riskloom.operators.preprocessing import PreparedData, prepare
from riskloom.schema import FEATURE_SETS
from riskloom.session import map_concurrently
from riskloom.sources.model_store import SERVED_MODEL, SavedModel, load_model
from riskloom.sources.tables import read_accounts, read_table

STAGES = ("train", "evaluate")


def validate_stages(stages: Iterable[str]) -> set[str]:
    stages = set(stages)
    if not stages or not stages <= set(STAGES):
        raise ValueError(f"stages must be among {STAGES}")
    return stages


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return (
        output_dir.rstrip("/") if output_dir else storage.new_temp_path(spark, "output")
    )


def write_tables(
    spark: SparkSession,
    table_builders: Mapping[str, Callable[[], DataFrame]],
    folder: str,
) -> dict[str, DataFrame]:
    """Build and write the tables concurrently, and return DataFrames over the written files, keyed by name."""
    written_dfs = map_concurrently(
        spark,
        lambda name: storage.write_table(table_builders[name](), f"{folder}/{name}"),
        table_builders,
    )
    return dict(zip(table_builders, written_dfs))


def prepared_accounts(
    spark: SparkSession, data_dir: str, feature_set: int
) -> PreparedData:
    return prepare(read_accounts(spark, data_dir), FEATURE_SETS[feature_set])


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read applications, deduplicated by application_id. Rows sharing that key are exact duplicates."""
    return read_table(spark, data_dir, "applications").dropDuplicates(
        ["application_id"]
    )


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read logged predictions, deduplicated by (feature_set, model, id). Rows sharing that key are exact duplicates."""
    return read_table(spark, data_dir, "holdout_scores").dropDuplicates(
        ["feature_set", "model", "id"]
    )


def load_served_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> SavedModel:
    """Load the model from ``model_dir`` if given, otherwise the served model from the store in ``data_dir``."""
    return (
        load_model(spark, model_dir)
        if model_dir
        else load_model(spark, data_dir, SERVED_MODEL)
    )

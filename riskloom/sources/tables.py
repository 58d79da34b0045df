"""Input table schemas and readers. Each table is a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.schema import (
    FIELD_TYPES,
    FIELDS,
    INPUTS,
    SHEET_CELLS,
    require_columns,
    with_canonical_names,
)


def _build_schema_ddl(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} {FIELD_TYPES[name]}" for name in columns)


SHEET_TEXT_SCHEMA = ", ".join(f"{cell} string" for cell in ("id", *SHEET_CELLS))

SCHEMAS = {
    "sheet_rows": f"file_name string, line_no bigint, delivered_at timestamp_ntz, {SHEET_TEXT_SCHEMA}",
    "card_accounts": f"id bigint, {_build_schema_ddl(FIELDS)}, label int",
    "applications": (
        "application_id bigint, customer_id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz, "
        f"threshold double, {_build_schema_ddl(INPUTS)}"
    ),
    "form_messages": "message_id bigint, received_at timestamp_ntz, payload string",
    "holdout_scores": (
        "id bigint, feature_set int, model string, label int, prediction int, probability double"
    ),
    "scorecards": (
        "card_id bigint, pred_thresh int, x6_t double, x1_t double, x18_t double, "
        "x6_w int, x1_w int, x18_w int"
    ),
    "feature_dictionary": "code string, feature_name string, display_name string",
    "saved_models": "model_key string, model string, feature_set int, combine string, intercept double",
    "saved_inputs": (
        "feature_set int, input_no int, input_name string, source_column string, category int, "
        "fill_value double, center double, spread double"
    ),
    "saved_weights": "model_key string, input_name string, weight double",
    "saved_nodes": (
        "model_key string, tree_no int, node_no int, input_name string, cut double, left_no int, "
        "right_no int, leaf_value double, gain double"
    ),
}

_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sheet_rows. Raises ``ValueError`` for a missing label column, which would otherwise be read as all null."""
    require_columns(spark.read.parquet(f"{data_dir}/sheet_rows.parquet"), "y")
    return read_table(spark, data_dir, "sheet_rows")


def read_accounts(
    spark: SparkSession, data_dir: str, label_column: str = "label"
) -> DataFrame:
    """Read card_accounts, accepting canonical column names, the codes X1..X23 and Y, or the sheet headers.

    Raises ``ValueError`` if the id or ``label_column`` is missing. Other missing columns are filled with nulls.
    """
    accounts_df = spark.read.parquet(f"{data_dir}/card_accounts.parquet")
    if label_column == "label":
        accounts_df = with_canonical_names(accounts_df)
    else:
        require_columns(accounts_df, label_column)
        accounts_df = with_canonical_names(
            accounts_df.withColumnRenamed(label_column, "_outcome")
        )
        accounts_df = accounts_df.drop("label").withColumnRenamed("_outcome", "label")
    require_columns(accounts_df, "id", "label")
    return accounts_df.to(StructType.fromDDL(SCHEMAS["card_accounts"]))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a streaming file source. Any backlog is processed in size-limited micro-batches."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source only accepts directories and globs. This glob matches either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")

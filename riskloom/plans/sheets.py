"""Ingest and profile delivered sheets, and build the customer feature table from them."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from riskloom import storage
from riskloom.functions.features import with_features
from riskloom.operators import correlation, profiling, sheet_audit
from riskloom.plans import common
from riskloom.schema import COLUMN_CODES, FIELDS
from riskloom.session import map_concurrently
from riskloom.sizing import (
    materialize_and_check_size,
    broadcast_if_small,
    create_small_dataframe,
    spread,
)
from riskloom.sources import sheets
from riskloom.sources.csv_exports import read_csv_sheets
from riskloom.sources.tables import read_sheet_rows

logger = logging.getLogger(__name__)


def sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sheets into typed, labelled customer records with their source file and line number."""
    return sheets.parse_customers(
        read_sheet_rows(spark, data_dir), keep=("file_name", "line_no")
    )


def sheet_column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each column code to the descriptive headers used for it in the sheets."""
    return sheet_audit.column_dictionary(read_sheet_rows(spark, data_dir))


def sheet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sheets' shape, their first row, and whether any cell is missing."""
    return sheet_audit.overview(read_sheet_rows(spark, data_dir))


def sheet_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing cells and cells that fail numeric parsing, per file and column."""
    return sheet_audit.missing_audit(read_sheet_rows(spark, data_dir))


def sheet_describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and most frequent value of each raw column."""
    return sheet_audit.describe_text(read_sheet_rows(spark, data_dir))


def import_csv_sheets(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read a folder of CSV exports and write the typed customer records to ``customers``."""
    customers = sheets.parse_customers(
        read_csv_sheets(spark, csv_dir), keep=["file_name"]
    )
    return storage.write_table(
        customers, f"{common.resolve_output_folder(spark, output_dir)}/customers"
    )


def ingest_csv_sheets(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    deliveries: str | None = None,
) -> DataFrame:
    """Build the data profile, feature table and training accounts from a folder of CSV exports.

    ``deliveries`` is a Parquet table mapping file_name to delivered_at, used to select the latest correction.
    Unlisted files fall back to their modification time. Returns record outcome counts per file.
    """
    folder = common.resolve_output_folder(spark, output_dir)
    records = read_csv_sheets(spark, csv_dir)
    if deliveries:
        manifest = (
            spark.read.parquet(deliveries)
            .groupBy("file_name")
            .agg(F.max("delivered_at").alias("listed_at"))
        )
        delivered_at = coalesce(col("listed_at").cast("timestamp_ntz"), "delivered_at")
        records = records.join(
            broadcast_if_small(manifest), "file_name", "left"
        ).withColumn("delivered_at", delivered_at)
    sheet_rows = storage.write_table(
        records.drop("listed_at"), f"{folder}/records/sheet_rows.parquet"
    )
    jobs = (sheet_profile_report, feature_table_build, accounts_from_sheets)
    map_concurrently(spark, lambda job: job(spark, f"{folder}/records", folder), jobs)
    return storage.write_table(
        sheets.record_fates(sheet_rows), f"{folder}/record_fates"
    )


def accounts_from_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sheets' customers to the ``card_accounts`` table in ``from_sheets`` for model training.

    Deduplicates to each customer's latest delivered record, and drops customers whose latest label is not 0 or 1.
    """
    latest = sheets.get_latest_customers(read_sheet_rows(spark, data_dir)).filter(
        "label IN (0, 1)"
    )
    return storage.write_table(
        latest,
        f"{common.resolve_output_folder(spark, output_dir)}/from_sheets/card_accounts.parquet",
    )


def feature_table_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the sheets, derive the 24 features, and write the 49 columns to ``feature_table``.

    The input and output shapes and the added column names are logged and written to ``feature_table_report``.
    """
    folder = common.resolve_output_folder(spark, output_dir)
    sheet_rows = read_sheet_rows(spark, data_dir)
    input_metrics = Observation()
    output_metrics = Observation()
    n_rows = count("*").alias("n_rows")
    customers = sheets.parse_customers(
        spread(sheet_rows).observe(input_metrics, n_rows)
    )
    table = storage.write_table(
        with_features(customers).observe(output_metrics, n_rows),
        f"{folder}/feature_table",
    )

    added_columns = [name for name in table.columns if name not in customers.columns]
    report = (
        input_metrics.get["n_rows"],
        len(customers.columns),
        output_metrics.get["n_rows"],
        len(table.columns),
        added_columns,
    )
    logger.info(
        "read %d sheet rows of %d cells; wrote %d rows of %d columns; added %s", *report
    )
    schema = "input_rows bigint, input_columns int, output_rows bigint, output_columns int, added_columns array<string>"
    storage.write_table(
        create_small_dataframe(spark, [report], schema),
        f"{folder}/feature_table_report",
    )
    return table


def sheet_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the data for each exploratory chart under ``profile``, and return one summary row per column code."""
    folder = f"{common.resolve_output_folder(spark, output_dir)}/profile"
    sheet_rows = read_sheet_rows(spark, data_dir)
    columns = (*FIELDS, "label")

    # Parse the text once and store it in columnar format, so each profile reads only the columns it needs.
    parsed = storage.write_table(
        sheets.parse_numeric_cells(spread(sheet_rows)), f"{folder}/numeric_cells"
    )
    labelled = parsed.withColumn("label", col("label").try_cast("int")).filter(
        "label IS NOT NULL"
    )
    indicators = profiling.risk_indicators(labelled)
    # Materialize these small aggregates because each is used by two profiles.
    quartiles, _ = materialize_and_check_size(profiling.quartiles_by_label(indicators))
    corr_stats, _ = materialize_and_check_size(
        correlation.anchor_correlation_stats(parsed, columns, ["label", "limit_bal"])
    )
    profiles = {
        "box_stats": lambda: profiling.box_stats(indicators, quartiles),
        "stats_by_label": lambda: profiling.stats_by_label(indicators, quartiles),
        "describe_columns": lambda: profiling.describe(parsed, columns),
        "density_by_label": lambda: profiling.density_by_label(labelled, "pay_amt1"),
        "correlation_matrix": lambda: correlation.correlation_matrix(parsed, columns),
        "label_correlation_rank": lambda: correlation.label_correlations(
            parsed, FIELDS, corr_stats
        ),
        "anchor_correlation_rank": lambda: correlation.anchor_correlations(
            parsed, columns, "limit_bal", corr_stats
        ),
        "class_distribution": lambda: profiling.class_distribution(labelled),
        "sheet_describe_text": lambda: sheet_audit.describe_text(sheet_rows),
        "sheet_column_dictionary": lambda: sheet_audit.column_dictionary(sheet_rows),
        "sheet_overview": lambda: sheet_audit.overview(sheet_rows),
    }
    tables = common.write_tables(spark, profiles, folder)

    label_corr = tables["label_correlation_rank"].selectExpr(
        "column_name", "abs_corr AS label_corr"
    )
    limit_corr = tables["anchor_correlation_rank"].selectExpr(
        "column_name", "abs_corr AS limit_corr"
    )
    summary = (
        tables["describe_columns"]
        .join(label_corr, "column_name", "left")
        .join(limit_corr, "column_name")
    )
    return summary.selectExpr(
        "column_name AS code",
        "n + n_missing AS n_rows",
        "n_missing",
        "mean",
        "stddev",
        "minimum",
        "median",
        "maximum",
        "IF(column_name = 'label' AND minimum < maximum, 1D, label_corr) AS label_corr",
        "limit_corr",
    ).replace({name: COLUMN_CODES[name] for name in columns}, subset="code")

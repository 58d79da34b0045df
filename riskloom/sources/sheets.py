"""Parsing of delivered spreadsheets: string columns x1..x23 and y, with header rows mixed into the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions import cells
from riskloom.operators.versions import get_latest_per_key
from riskloom.schema import COLUMN_CODES, FIELD_TYPES, FIELDS, require_columns

# Sort order for deduplication: a later record for a customer supersedes earlier ones.
DELIVERY_ORDER = ("delivered_at", "file_name", "line_no")


def filter_data_rows(sheet_df: DataFrame) -> DataFrame:
    """Drop header rows, which are detected by content and may appear at any position."""
    return sheet_df.filter(f"NOT {cells.is_header_row()}")


def filter_header_rows(sheet_df: DataFrame) -> DataFrame:
    return sheet_df.filter(cells.is_header_row())


def parse_customers(sheet_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse sheet rows into typed, labelled customer records, with the ``keep`` columns first.

    Non-numeric cells become null. Rows without a label are dropped, which also removes header rows,
    blank lines and footers.
    """
    require_columns(sheet_df, "y")
    typed_df = sheet_df.selectExpr(
        *keep,
        f"{cells.to_number('id', 'bigint')} AS id",
        *(
            f"{cells.to_number(COLUMN_CODES[name].lower(), FIELD_TYPES[name])} AS {name}"
            for name in FIELDS
        ),
        f"{cells.to_number('y', 'int')} AS label",
    )
    return typed_df.filter("label IS NOT NULL")


def get_latest_customers(sheet_df: DataFrame) -> DataFrame:
    """Apply ``parse_customers`` and deduplicate by id, keeping the most recently delivered record."""
    customers_df = parse_customers(sheet_df, DELIVERY_ORDER).filter("id IS NOT NULL")
    return get_latest_per_key(customers_df, ["id"], DELIVERY_ORDER).drop(
        *DELIVERY_ORDER
    )


def record_fates(sheet_df: DataFrame) -> DataFrame:
    """Count each file's records by ingestion outcome. Each record is assigned the first outcome that applies."""
    customers_df = parse_customers(sheet_df, DELIVERY_ORDER).select(
        *DELIVERY_ORDER, "id", "label"
    )
    latest_df = get_latest_per_key(
        customers_df.filter("id IS NOT NULL"), ["id"], DELIVERY_ORDER
    )
    has_label = f"{cells.to_number('y', 'int')} IS NOT NULL"
    record_counts_df = sheet_df.groupBy("file_name").agg(
        expr("count(*) AS n_records"),
        expr(f"count_if({has_label}) AS n_labelled"),
        expr(
            f"count({cells.to_number('id', 'bigint')}) FILTER (WHERE {has_label}) AS n_identified"
        ),
    )
    latest_counts_df = latest_df.groupBy("file_name").agg(
        expr("count(*) AS n_latest"),
        expr("count_if(label IN (0, 1)) AS n_accounts"),
        expr("count_if(label = 1) AS n_defaults"),
    )
    counts_df = record_counts_df.join(latest_counts_df, "file_name", "left").fillna(0)
    return counts_df.selectExpr(
        "file_name",
        "n_records",
        "n_records - n_labelled AS n_unlabelled",
        "n_labelled - n_identified AS n_no_id",
        "n_identified - n_latest AS n_superseded",
        "n_latest - n_accounts AS n_bad_label",
        "n_accounts",
        "n_defaults",
    )


def parse_numeric_cells(sheet_df: DataFrame) -> DataFrame:
    """Parse the fields and label of every data row as untruncated doubles, including unlabelled rows."""
    return filter_data_rows(sheet_df).selectExpr(
        *(
            f"{cells.to_number(COLUMN_CODES[name].lower())} AS {name}"
            for name in (*FIELDS, "label")
        )
    )

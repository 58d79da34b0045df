"""Data profiling of the raw input sheets as text, before any type casting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    struct,
)

from riskloom.functions import cells
from riskloom.schema import SHEET_CELLS
from riskloom.sizing import create_small_dataframe
from riskloom.sources.sheets import filter_data_rows, filter_header_rows


def column_dictionary(sheet_rows: DataFrame) -> DataFrame:
    """Return the header names found for each column code, with the number of files that use each."""
    header_names = _unpivot_cells(filter_header_rows(sheet_rows), ["file_name"]).filter(
        "text IS NOT NULL"
    )
    return header_names.groupBy("code", col("text").alias("sheet_name")).agg(
        count_distinct("file_name").alias("n_files")
    )


def overview(sheet_rows: DataFrame) -> DataFrame:
    """Return a one-row summary: file, row and column counts, whether any cell is blank, and the first data row."""
    data_rows = filter_data_rows(sheet_rows)
    first_row = (
        data_rows.orderBy("file_name", "line_no").limit(1).select(array(*SHEET_CELLS))
    )
    has_blank = expr(" OR ".join(map(cells.is_blank, SHEET_CELLS)))
    return data_rows.agg(
        count_distinct("file_name").alias("n_files"),
        count("*").alias("n_rows"),
        lit(len(SHEET_CELLS)).alias("n_columns"),
        (count_if(has_blank) > 0).alias("any_missing"),
    ).withColumn("first_row", first_row.scalar())


def missing_audit(sheet_rows: DataFrame) -> DataFrame:
    """Count blank, numeric and unparseable cells per file and column code."""
    counts = (
        _unpivot_cells(
            filter_data_rows(sheet_rows), ["file_name"], ("id", *SHEET_CELLS)
        )
        .groupBy("file_name", "code")
        .agg(
            count("*").alias("n_rows"),
            count_if(expr(cells.is_blank("text"))).alias("n_empty"),
            count_if(expr(cells.is_number("text"))).alias("n_numeric"),
        )
    )
    return counts.withColumn("n_unreadable", expr("n_rows - n_empty - n_numeric"))


def describe_text(sheet_rows: DataFrame) -> DataFrame:
    """Return the non-null count, distinct count and mode (smallest value on ties) per column code."""
    frequencies = (
        _unpivot_cells(filter_data_rows(sheet_rows))
        .filter("text IS NOT NULL")
        .groupBy("code", "text")
        .count()
    )
    zero_counts = create_small_dataframe(
        sheet_rows.sparkSession,
        [(cell.upper(), None, 0) for cell in SHEET_CELLS],
        "code string, text string, count bigint",
    )
    return (
        frequencies.unionByName(zero_counts)
        .groupBy("code")
        .agg(
            F.sum("count").alias("n"),
            count("text").alias("n_distinct"),
            min_by("text", struct(-col("count"), "text")).alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )


def _unpivot_cells(
    df: DataFrame,
    id_columns: Sequence[str] = (),
    value_columns: Sequence[str] = SHEET_CELLS,
) -> DataFrame:
    renamed = df.selectExpr(
        *id_columns, *(f"{cell} AS {cell.upper()}" for cell in value_columns)
    )
    return renamed.unpivot(list(id_columns), None, "code", "text")

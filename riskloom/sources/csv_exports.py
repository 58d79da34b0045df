"""Parallel reader for sheets exported as CSV files.

A field that starts with a quote may contain commas, line breaks and doubled quotes. Other quotes and backslashes are
literal characters. Spark reads each multiline CSV file in a single task, because an input split might begin inside a
quoted field. This module instead reads files of any size line by line, and reassembles records using a state machine
that tracks whether each line starts and ends inside a quoted field.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_csv,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    rtrim,
    trim,
    when,
)

from riskloom import storage
from riskloom.operators.running_totals import running_totals_by_range
from riskloom.schema import LABEL_HEADERS
from riskloom.sources.tables import SHEET_TEXT_SCHEMA

_FILE_COLUMNS = ["file_name", "delivered_at"]

# Spark percent-encodes the file name but leaves plus signs literal, so escape them before decoding.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
_VISIBLE_PREFIX = "sheet"

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)


def read_csv_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file in a directory, regardless of its name, as sheet rows with string cells.

    line_no is the record number after the header, and delivered_at is the file's modification time. Raises
    ``ValueError`` with the file name if a header does not end in the label column or a quoted field is unclosed.
    """
    records_df = _assemble_records(_read_lines(spark, folder)).withColumn(
        "cells", _cells("record")
    )
    return records_df.select("file_name", "line_no", "delivered_at", "cells.*")


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    def read_with_metadata(path: str, file_name_expr: str) -> DataFrame:
        return spark.read.text(path, lineSep="\n").selectExpr(
            f"{file_name_expr} AS file_name",
            "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS delivered_at",
            "_metadata.file_block_start AS split_start",
            "value AS line",
        )

    # Spark readers skip files whose names start with an underscore or a dot, so read renamed copies of those.
    hidden_files = storage.list_hidden_files(spark, folder)
    if not hidden_files:
        return read_with_metadata(folder, _FILE_NAME_EXPR)
    staging_dir = storage.new_temp_path(spark, "hidden-sheets")
    for name in hidden_files:
        storage.copy_file(
            spark, f"{folder}/{name}", f"{staging_dir}/{_VISIBLE_PREFIX}{name}"
        )
    return read_with_metadata(folder, _FILE_NAME_EXPR).union(
        read_with_metadata(
            staging_dir, f"substr({_FILE_NAME_EXPR}, {len(_VISIBLE_PREFIX) + 1})"
        )
    )


def _has_label_header() -> Column:
    """Check whether a line is a valid header. Only the few lines that contain a label column name are parsed."""
    contains_label = reduce(
        or_, (col("line").contains(header) for header in LABEL_HEADERS)
    )
    return coalesce(
        when(contains_label, trim(_cells("line")["y"]).isin(*LABEL_HEADERS)), lit(False)
    )


def _check_headers(splits_df: DataFrame) -> None:
    _raise_on_invalid_files(
        splits_df.filter("NOT has_label"), "the header of {} lacks the label column"
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into CSV records, skipping the header. Only the few multiline records are aggregated."""
    numbered_df = running_totals_by_range(
        _with_quote_states(lines_df),
        ["file_name"],
        "split_start",
        "position",
        ["starts"],
    )
    data_lines_df = numbered_df.withColumn("line_no", col("running_starts") - 1).filter(
        "line_no > 0"
    )
    # The single-line and multiline branches need the same columns, so they reuse one shuffle.
    is_multiline = expr("inside_before = 1 OR inside_after = 1")
    single_line_df = data_lines_df.filter(
        (col("starts") == 1) & ~is_multiline
    ).selectExpr(*_FILE_COLUMNS, "line_no", "line AS record")
    multiline_df = (
        data_lines_df.filter(is_multiline)
        .groupBy(*_FILE_COLUMNS, "line_no")
        .agg(
            expr(
                r"array_join(sort_array(collect_list((split_start, position, line))).line, '\n') AS record"
            )
        )
    )
    return single_line_df.union(multiline_df)


def _with_quote_states(lines_df: DataFrame) -> DataFrame:
    """Add each line's quote states, inside_before and inside_after, and whether it ``starts`` a record.

    Each line or input split is a state transition that ``sets`` the state to a constant, ``flips`` it, or leaves it
    unchanged. Each split is first reduced to a single transition, and composing these across the file gives the
    initial state of every split. Headers are validated in the same scan.
    """
    line = col("line")
    opens_quote = line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    stays_in_quote = ~line.contains('"') | concat(lit('"'), line).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    transitions_df = lines_df.withColumns(
        {
            "position": monotonically_increasing_id(),
            "sets": when(opens_quote == stays_in_quote, opens_quote.cast("int")),
            "flips": (opens_quote & ~stays_in_quote).cast("int"),
            "has_label": when(
                (col("split_start") == 0) & _is_non_empty_line(), _has_label_header()
            ),
        }
    )
    split_keys = ["file_name", "split_start"]
    split_window = Window.partitionBy(*split_keys).orderBy("position")
    file_window = Window.partitionBy("file_name").orderBy("split_start")

    split_transitions_df = (
        _accumulate_quote_effects(transitions_df, split_window)
        .groupBy(*split_keys)
        .agg(
            *(max_by(name, "position").alias(name) for name in ("sets", "flips")),
            expr(
                "min_by(has_label, position) FILTER (WHERE has_label IS NOT NULL) AS has_label"
            ),
        )
    )
    end_states_df = _accumulate_quote_effects(
        split_transitions_df, file_window
    ).withColumn("inside_after", coalesce("sets", "flips"))
    initial_states_df = storage.checkpoint(
        end_states_df.select(
            *split_keys,
            "has_label",
            lag("inside_after", default=0).over(file_window).alias("entry"),
            (
                lead("split_start").over(file_window).isNull()
                & (col("inside_after") == 1)
            ).alias("is_cut_off"),
        )
    )
    _check_headers(initial_states_df)
    _raise_on_invalid_files(
        initial_states_df.filter("is_cut_off"), "a quoted cell of {} is never closed"
    )

    line_states_df = (
        _accumulate_quote_effects(
            transitions_df.join(initial_states_df, split_keys).drop("has_label"),
            split_window,
        )
        .withColumn("inside_after", coalesce("sets", (col("entry") + col("flips")) % 2))
        .withColumn(
            "inside_before", coalesce(lag("inside_after").over(split_window), "entry")
        )
    )
    return storage.checkpoint(
        line_states_df.withColumn(
            "starts", ((col("inside_before") == 0) & _is_non_empty_line()).cast("int")
        )
    )


def _accumulate_quote_effects(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace each row's state transition with the cumulative transition up to and including that row."""
    flip_parity = F.sum("flips").over(window) % 2
    parity_df = transitions_df.withColumn("flips", flip_parity)
    last_set = last(col("sets") + col("flips"), ignorenulls=True).over(window)
    return parity_df.withColumn("sets", (last_set + col("flips")) % 2)


def _is_non_empty_line() -> Column:
    return ~col("line").isin("", "\r")


def _raise_on_invalid_files(invalid_df: DataFrame, message: str) -> None:
    (file_name,) = invalid_df.agg(F.min("file_name")).first()
    if file_name is not None:
        raise ValueError(message.format(file_name))


def _cells(record_column: str) -> Column:
    options = {"escape": '"', "multiLine": "true", "lineSep": "\n"}
    return from_csv(rtrim(record_column, lit("\r")), SHEET_TEXT_SCHEMA, options)

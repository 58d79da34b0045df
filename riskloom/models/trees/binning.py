"""Compute candidate split thresholds for trees and encode each input as a one-byte bin index."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lead, posexplode, when

from riskloom import arrays
from riskloom.functions import literals
from riskloom.functions.buckets import magnitude_bucket
from riskloom.models.development import DevelopmentSet
from riskloom.sizing import collect_bounded

MAX_BINS = 256

BINNED_COLUMNS = ("key", "label", "folds", "bins")
BINNED_SCHEMA = "key bigint, label tinyint, folds binary, bins binary"

# Standardised values closer than this differ only by rounding error and must stay in the same bin.
_MIN_GAP = 1e-10


def find_cuts(data: DevelopmentSet, n_bins: int) -> np.ndarray:
    """Return ascending cut points for each input, padded with infinity to ``n_bins`` columns.

    Low-cardinality inputs get one bin per value; others get approximately equal-frequency bins. Values are
    pre-aggregated into buckets around the input's median, which bounds the window size, uses every row, and makes
    the cut points independent of partitioning.
    """
    if not 2 <= n_bins <= MAX_BINS:
        raise ValueError(f"the number of bins must lie between 2 and {MAX_BINS}")
    medians = literals.double_array(
        item.typical_value for item in data.preprocessor.inputs
    )
    buckets = (
        data.rows.select(posexplode("inputs").alias("input", "value"))
        .withColumn("offset", expr(f"value - {medians}[input]"))
        .groupBy("input", magnitude_bucket(col("offset")).alias("bucket"))
        .agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    bucket_window = Window.partitionBy("input").orderBy("bucket")
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midrank = F.sum("size").over(bucket_window) - col("size") / 2
    bin_id = when(count("*").over(unbounded_window) <= n_bins, col("bucket")).otherwise(
        floor(midrank * n_bins / data.size)
    )
    cuts_df = (
        buckets.withColumn("bin", bin_id)
        .withColumns(
            {
                "next_bin": lead("bin").over(bucket_window),
                "next_low": lead("low").over(bucket_window),
            }
        )
        .filter(f"next_bin > bin AND next_low - high > {_MIN_GAP}")
        .groupBy("input")
        .agg(expr("sort_array(collect_list((high + next_low) / 2))"))
    )
    cuts = np.full((len(data.input_names), n_bins), np.inf)
    for input_idx, input_cuts in collect_bounded(cuts_df, "inputs"):
        cuts[input_idx, : len(input_cuts)] = input_cuts
    return cuts


def binned_rows(data: DevelopmentSet, cuts: np.ndarray) -> DataFrame:
    """Return the development rows as ``BINNED_SCHEMA``. The key is a hash of the id that seeds per-row sampling."""
    rows = data.rows.selectExpr(
        "xxhash64(id) AS key", "tinyint(label) AS label", "folds", "inputs"
    )
    return rows.mapInArrow(partial(_bin_batches, cuts), BINNED_SCHEMA)


def _bin_batches(
    cuts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = arrays.to_matrix(batch["inputs"]).T
        bins = np.column_stack(
            [
                np.searchsorted(input_cuts, column)
                for input_cuts, column in zip(cuts, columns)
            ]
        )
        packed = {
            "folds": arrays.pack_rows(arrays.to_matrix(batch["folds"])),
            "bins": arrays.pack_rows(bins.astype(np.uint8)),
        }
        yield pa.record_batch({"key": batch["key"], "label": batch["label"]} | packed)

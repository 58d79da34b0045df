"""The two scans used to compute exact summary statistics for a wide table.

Tasks compute vectorized partial aggregates per column, and Spark merges them. Unpivoting to one row per cell
would cost far more than the scan.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from riskloom import arrays
from riskloom.session import ship_library

_ROWS_PER_SORT = 2**17

# Keep six mantissa bits, so a bucket's relative width is at most 1.6%.
_DROPPED_BITS = 46

_KEYS = "column_name string, bucket bigint"
_MOMENTS_SCHEMA = f"{_KEYS}, n_rows bigint, size bigint, total double, squares double, minimum double, maximum double"


def bucket_moments(doubles_df: DataFrame) -> DataFrame:
    """Return (column_name, bucket, n_rows, size, total, variance, minimum, maximum). Nulls get a null bucket ID."""
    ship_library(doubles_df.sparkSession)
    bucket_window = Window.partitionBy("column_name", "bucket")
    mean = try_divide(
        F.sum("total").over(bucket_window), F.sum("size").over(bucket_window)
    )
    partials = doubles_df.mapInArrow(_partial_moments, _MOMENTS_SCHEMA).withColumn(
        "mean", mean
    )
    return partials.groupBy("column_name", "bucket").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "size", "total")),
        expr(
            "try_divide(sum(squares + size * pow(try_divide(total, size) - mean, 2)), sum(size)) AS variance"
        ),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
    )


def count_values_in_buckets(
    doubles_df: DataFrame, buckets: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return (column_name, bucket, value, copies) for the given buckets of each column.

    Counts are partial, so a value may appear in multiple rows.
    """
    return doubles_df.mapInArrow(
        partial(_partial_value_counts, buckets), f"{_KEYS}, value double, copies bigint"
    )


def _compute_bucket_ids(values: np.ndarray) -> np.ndarray:
    """Map values to order-preserving bucket IDs. Zero gets its own bucket."""
    if np.isnan(values).any():
        raise ValueError("NaN cannot be ranked; give missing values as null")
    return np.sign(values).astype(np.int64) * (
        (np.abs(values).view(np.int64) >> _DROPPED_BITS) + 1
    )


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch(batches, _ROWS_PER_SORT):
        for name, column in zip(batch.column_names, batch.columns):
            values = np.sort(column.drop_null().to_numpy())
            buckets, sizes = np.unique(_compute_bucket_ids(values), return_counts=True)
            offsets = sizes.cumsum() - sizes
            totals = np.add.reduceat(values, offsets)
            moments = pa.record_batch(
                {
                    "column_name": pa.repeat(name, len(buckets)),
                    "bucket": buckets,
                    "n_rows": sizes,
                    "size": sizes,
                    "total": totals,
                    "squares": np.add.reduceat(
                        np.square(values - (totals / sizes).repeat(sizes)), offsets
                    ),
                    "minimum": values[offsets],
                    "maximum": values[offsets + sizes - 1],
                }
            )
            yield moments
            if column.null_count:
                null_bucket = {
                    "column_name": name,
                    "n_rows": column.null_count,
                    "size": 0,
                }
                yield pa.RecordBatch.from_pylist([null_bucket], moments.schema)


def _partial_value_counts(
    wanted: Mapping[str, Sequence[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch(batches, _ROWS_PER_SORT):
        for name, buckets in wanted.items():
            values = batch[name].drop_null().to_numpy()
            values, counts = np.unique(
                values[np.isin(_compute_bucket_ids(values), buckets)],
                return_counts=True,
            )
            keys = {
                "column_name": pa.repeat(name, len(values)),
                "bucket": _compute_bucket_ids(values),
            }
            yield pa.record_batch(keys | {"value": values, "copies": counts})

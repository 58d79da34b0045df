"""Helpers for running NumPy code over Arrow batches of text in size-bounded slices."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskloom.session import ship_library

SLICE_BYTES = 2**20


def to_valid_utf8(col_name: str = "text") -> Column:
    """Convert the column to valid UTF-8 so that Python can decode it. Nulls become empty strings."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def append_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    inputs: Sequence[Column],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same name. Does not shuffle.

    ``compute`` takes one Arrow array per input and returns one sequence per output column. Each call receives about
    ``slice_bytes`` of the first input. Only the input columns are sent to the Python worker.
    """
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_slice(rows: pa.StructArray) -> pa.StructArray:
        columns = zip(compute(*rows.flatten()), fields, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(values, field.type) for values, field in columns], fields=fields
        )

    def compute_batch(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_slice(rows[span])
                for span in bounded_slices(rows.field(0), slice_bytes)
            ]
        )

    # Mark the UDF nondeterministic, or Catalyst would inline and re-evaluate it in every filter on its result.
    compute_udf = arrow_udf(compute_batch, return_type).asNondeterministic()
    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, compute_udf(input_struct))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in return_type.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame, transform: Callable[..., Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow``, shipping this package first so that executors do not need it installed."""
    ship_library(df.sparkSession)
    return df.mapInArrow(transform, schema)


def bounded_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> list[slice]:
    """Return slices of a string or list array, each of about ``target_size`` bytes or elements.

    A single value is never split, even if it exceeds the target size.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)[:-1]
    return [
        slice(start, stop)
        for start, stop in pairwise(
            [*run_starts(starts // target_size).tolist(), len(values)]
        )
    ]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices containing about ``slice_bytes`` bytes of the ``text`` column."""
    for batch in batches:
        for span in bounded_slices(batch["text"], slice_bytes):
            yield batch[span]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition so that no group crosses a batch boundary. The partition must be sorted by ``key``."""
    pending_group: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending_group, batch])
        last_group_start = run_starts(rows[key].to_numpy())[-1]
        pending_group = [rows[last_group_start:]]
        if last_group_start:
            yield rows[:last_group_start]
    yield from pending_group


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[list[pa.RecordBatch]]:
    """Yield each batch from ``align_batches_to_groups`` as a list with one slice per group."""
    for rows in align_batches_to_groups(batches, key):
        yield [
            rows[start:stop]
            for start, stop in pairwise(
                [*run_starts(rows[key].to_numpy()).tolist(), len(rows)]
            )
        ]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each value, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    When they fit, each value and its index are packed into one int64, because sorting those is faster.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(values, kind="stable")
    return np.sort(values.astype(np.int64) << index_bits | np.arange(len(values))) & (
        2**index_bits - 1
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)

"""Distributed aggregation of per-partition arrays, used in each pass of model training."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom import arrays
from riskloom.session import ship_library

PartialSums = Callable[[Iterator[pa.RecordBatch]], np.ndarray]
Finalizer = Callable[[np.ndarray, np.ndarray], np.ndarray]

MAX_UNSHUFFLED_BYTES = 8 * 2**20

# Sums are packed as doubles, or as narrower unsigned integers if they are counts.
_SCHEMA = "key bigint, sums binary"


class ArraySummer:
    """Runs array sum aggregations over a single DataFrame."""

    def __init__(self, rows: DataFrame):
        ship_library(rows.sparkSession)
        self.rows = rows
        self._partitions = rows.rdd.getNumPartitions()

    def total(self, partial_sums: PartialSums, shape: tuple[int, int]) -> np.ndarray:
        """Apply ``partial_sums`` to each partition and sum the resulting matrices of the given shape."""
        keys, sums = self.reduce(partial_sums, shape, lambda _, sums: sums, shape[1])
        total = np.zeros(shape)
        total[keys] = sums
        return total

    def reduce(
        self,
        partial_sums: PartialSums,
        shape: tuple[int, int],
        finish: Finalizer,
        result_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ``finish(indices, sums)`` for matrix rows with any nonzero partial sum.

        Matrix rows are shuffled by index, then summed and finalized on the executors, so only the results
        are collected. The shuffle is skipped if the partial sums are guaranteed to fit in ``MAX_UNSHUFFLED_BYTES``.
        """
        partials = self.rows.mapInArrow(
            partial(_emit_partial_sums, partial_sums), _SCHEMA
        )
        reducer = partial(_sum_and_finalize, shape[1], finish)
        if self._partitions * shape[0] * shape[1] * 8 <= MAX_UNSHUFFLED_BYTES:
            batches = list(reducer(partials.toArrow().to_batches()))
        else:
            batches = (
                partials.repartition("key")
                .mapInArrow(reducer, _SCHEMA)
                .toArrow()
                .to_batches()
            )
        if not batches:
            return np.empty(0, int), np.empty((0, result_width))
        results = pa.Table.from_batches(batches)
        return results["key"].to_numpy(), arrays.unpack(results["sums"], np.float64)


def _emit_partial_sums(
    partial_sums: PartialSums, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = partial_sums(batches)
    keys = np.flatnonzero(sums.any(axis=1))
    dtype = (
        np.min_scalar_type(sums.max(initial=0))
        if sums.dtype == np.uint32
        else np.float64
    )
    if len(keys):
        yield pa.record_batch(
            {
                "key": keys,
                "sums": arrays.pack_rows(sums.astype(dtype, copy=False)[keys]),
            }
        )


def _sum_and_finalize(
    width: int, finish: Finalizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for key, packed in zip(batch["key"].to_pylist(), batch["sums"].to_pylist()):
            sums = np.frombuffer(
                packed,
                np.float64 if len(packed) == 8 * width else f"u{len(packed) // width}",
            )
            if key not in totals:
                totals[key] = np.zeros(width)
            totals[key] += sums
    if totals:
        keys = np.fromiter(totals, np.int64)
        results = finish(keys, np.array([*totals.values()]))
        yield pa.record_batch(
            {
                "key": keys,
                "sums": arrays.pack_rows(results.astype(np.float64, copy=False)),
            }
        )

"""Aggregate counts by key by shuffling compressed blocks.

As a Spark row, an n-gram would cost about 40 bytes and a microsecond at every step. Instead, each task pre-aggregates
its records and sends each shard one columnar block, in which an n-gram takes about four bytes. Records are
hash-partitioned on the full key, so frequent words or contexts do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from riskloom.llm.batches import (
    map_batches,
    run_starts,
    stable_argsort,
    get_bytes_and_offsets,
)
from riskloom.llm.hash_arrays import downcast_unsigned, hash_to_shard
from riskloom.llm.words import hash_columns

BLOCK_SCHEMA = "shard int, block binary, is_packed boolean"
MAX_BUFFERED_RECORDS = 1_000_000

# With very many shards, blocks are too small to be worth compressing, so records are sent as raw 64-bit integers.
_MIN_RECORDS_TO_COMPRESS = 256


class Counts(NamedTuple):
    """Records stored as unsigned integer columns: the key columns and the value columns to sum."""

    keys: list[np.ndarray]
    values: list[np.ndarray]

    @property
    def size(self) -> int:
        return len(self.keys[0])


ShardFinalizer = Callable[[int, Counts], Iterable[Counts]]


def sum_by_key(parts: Sequence[Counts]) -> Counts:
    """Sum the values by key, returning one record per key in no particular order."""
    keys = [
        np.concatenate(columns)
        for columns in zip(*(part.keys for part in parts), strict=True)
    ]
    codes, unique_hashes = pd.factorize(hash_columns(keys))
    key_indices = np.empty(len(unique_hashes), np.int64)
    key_indices[codes] = np.arange(len(codes))
    values = (
        np.concatenate(columns)
        for columns in zip(*(part.values for part in parts), strict=True)
    )
    return Counts(
        [column[key_indices] for column in keys],
        [downcast_unsigned(np.bincount(codes, column)) for column in values],
    )


def to_blocks(parts: Iterable[Counts], n_shards: int) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's records in a bounded buffer and partition them into blocks by shard."""
    buffer: list[Counts] = []
    for part in parts:
        buffer.append(part)
        if sum(counts.size for counts in buffer) >= MAX_BUFFERED_RECORDS:
            yield _partition_by_shard(sum_by_key(buffer), n_shards)
            buffer = []
    if buffer:
        yield _partition_by_shard(sum_by_key(buffer), n_shards)


def reduce_blocks(
    blocks: DataFrame, n_shards: int, n_keys: int, n_values: int, finish: ShardFinalizer
) -> DataFrame:
    """Call ``finish`` with each shard's id and aggregated counts, and return its output encoded as blocks.

    Every shard is sent an empty block so that ``finish`` also runs for shards with no records.
    """
    empty_blocks = blocks.sparkSession.range(n_shards, numPartitions=1).selectExpr(
        "int(id)", "X''", "false"
    )
    by_shard = blocks.union(empty_blocks).repartitionById(n_shards, "shard")
    return map_batches(
        by_shard,
        partial(_reduce_partition, n_shards, n_keys, n_values, finish),
        BLOCK_SCHEMA,
    )


def _reduce_partition(
    n_shards: int,
    n_keys: int,
    n_values: int,
    finish: ShardFinalizer,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts: list[Counts] = []
    for batch in batches:
        shard = batch["shard"][0].as_py()
        parts += map(
            _decompress_block, batch["block"].filter(batch["is_packed"]).to_pylist()
        )
        raw_bytes, _ = get_bytes_and_offsets(
            batch["block"].filter(pc.invert(batch["is_packed"]))
        )
        columns = [
            downcast_unsigned(column)
            for column in raw_bytes.view("<u8").reshape(-1, n_keys + n_values).T
        ]
        parts.append(Counts(columns[:n_keys], columns[n_keys:]))
        if sum(part.size for part in parts[1:]) >= 2 * MAX_BUFFERED_RECORDS:
            parts = [sum_by_key(parts)]
    parts = [sum_by_key(parts)]
    yield from to_blocks(finish(shard, parts.pop()), n_shards)


def _partition_by_shard(counts: Counts, n_shards: int) -> pa.RecordBatch:
    shards = hash_to_shard(hash_columns(counts.keys), n_shards)
    order = stable_argsort(counts.keys[0])
    order = order[np.argsort(shards[order], kind="stable")]
    keys, values = ([column[order] for column in columns] for columns in counts)
    starts = run_starts(shards[order])
    bounds = np.append(starts, len(order))
    should_compress = len(order) >= _MIN_RECORDS_TO_COMPRESS * len(starts)
    if should_compress:
        compressor = zstandard.ZstdCompressor(level=1)
        parts = (
            Counts([key[a:b] for key in keys], [value[a:b] for value in values])
            for a, b in pairwise(bounds)
        )
        blocks = pa.array(
            [_compress_block(compressor, part) for part in parts], pa.binary()
        )
    else:
        records = np.stack([*keys, *values], axis=1, dtype="<u8")
        offsets = (bounds * records[0].nbytes).astype(np.int32)
        blocks = pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, pa.py_buffer(offsets), pa.py_buffer(records)],
        )
    shard_ids = shards[order[starts]].astype(np.int32)
    return pa.record_batch(
        {
            "shard": shard_ids,
            "block": blocks,
            "is_packed": np.full(len(starts), should_compress),
        }
    )


def _compress_block(compressor: zstandard.ZstdCompressor, counts: Counts) -> bytes:
    """Delta-encode the first key column, which is sorted, and compress each column's byte planes separately."""
    deltas = counts.keys[0].copy()
    deltas[1:] -= counts.keys[0][:-1]
    columns = [deltas, *counts.keys[1:], *counts.values]
    stream = compressor.compressobj(size=sum(column.nbytes for column in columns))
    chunks = [
        bytes(
            [len(counts.keys), len(columns), *(column.itemsize for column in columns)]
        )
    ]
    for column in columns:
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            chunks += stream.compress(plane.copy()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*chunks, stream.flush()])


def _decompress_block(block: bytes) -> Counts:
    n_keys, n_columns = block[:2]
    widths = list(block[2 : 2 + n_columns])
    planes = np.frombuffer(
        zstandard.decompress(block[2 + n_columns :]), np.uint8
    ).reshape(sum(widths), -1)
    by_column = np.split(planes, np.cumsum(widths[:-1]))
    columns = [
        np.stack(column_planes, axis=1).ravel().view(f"<u{len(column_planes)}")
        for column_planes in by_column
    ]
    columns[0] = np.cumsum(columns[0], dtype=columns[0].dtype)
    return Counts(columns[:n_keys], columns[n_keys:])

"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

A table is a folder with one Arrow file per shard. A shard stores only the low 32 bits of each hash, sorted within
buckets selected by the high bits, and dictionary-encodes its few distinct rows. Each entry takes about six bytes, and
the false positive rate for missing hashes is about three in a billion.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from riskloom import storage
from riskloom.llm.batches import lengths_to_offsets, run_starts, stable_argsort
from riskloom.llm.words import hash_columns

# URI schemes of storage that is mounted on every worker's local file system.
MOUNTED_SCHEMES = ("file",)

_BUCKET_BITS = 4


class Shard(NamedTuple):
    """Maps ``fingerprints[i]`` to ``rows[codes[i]]``. Row 0 is all zeros and is returned for missing hashes."""

    bucket_starts: np.ndarray
    fingerprints: np.ndarray
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, columns: Sequence[np.ndarray]) -> "Shard":
        n_buckets = 2 ** max(len(hashes).bit_length() - _BUCKET_BITS, 1)
        buckets, fingerprints = _split_hashes(hashes, n_buckets)
        order = stable_argsort(buckets << 32 | fingerprints)
        codes, unique_row_hashes = pd.factorize(hash_columns(columns))
        rows = np.zeros((len(unique_row_hashes) + 1, len(columns)), np.int64)
        for i, column in enumerate(columns):
            rows[codes + 1, i] = column
        bucket_starts = lengths_to_offsets(np.bincount(buckets, minlength=n_buckets))
        return cls(
            downcast_unsigned(bucket_starts),
            fingerprints[order],
            downcast_unsigned(codes[order] + 1),
            downcast_unsigned(rows),
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, using a vectorized binary search within its bucket."""
        if not len(self.codes):
            return self.rows[np.zeros(len(hashes), int)]
        buckets, targets = _split_hashes(hashes, len(self.bucket_starts) - 1)
        positions = self.bucket_starts.take(buckets).astype(np.int64)
        sizes = self.bucket_starts.take(buckets + 1).astype(np.int64) - positions
        last_positions = positions + sizes - 1
        for bit in reversed(range(int(sizes.max()).bit_length())):
            probes = np.minimum(positions + 2**bit, last_positions)
            positions += (probes - positions) * (
                self.fingerprints.take(probes, mode="clip") <= targets
            )
        found = (sizes > 0) & (
            self.fingerprints.take(positions, mode="clip") == targets
        )
        return self.rows.take(self.codes.take(positions, mode="clip") * found, axis=0)


@dataclass
class HashArrays:
    """A lightweight handle to a table in shared storage. Shards are memory-mapped lazily on first access."""

    folder: str
    n_shards: int
    n_columns: int
    is_mounted: bool = True
    is_published: bool = False
    _mapped: dict[int, Shard] = field(default_factory=dict, repr=False)

    @classmethod
    def create(
        cls, spark: SparkSession, purpose: str, n_shards: int, n_columns: int
    ) -> "HashArrays":
        """Create a handle to a table in a new temporary folder, without writing any shards."""
        folder = storage.qualify_path(spark, storage.new_temp_path(spark, purpose))
        return cls(
            folder, n_shards, n_columns, urlparse(folder).scheme in MOUNTED_SCHEMES
        )

    def write_shard(
        self, shard: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write a shard from within a task. The write is atomic, and idempotent across task retries."""
        arrays = Shard.build(hashes, columns)._asdict()
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, a.size], a.ravel())
                for name, a in arrays.items()
            }
        )
        file_system, folder = FileSystem.from_uri(self.folder)
        file_system.create_dir(folder)
        temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        file_system.move(temp_path, f"{folder}/{shard}.arrow")

    def publish(self, spark: SparkSession) -> None:
        """Make the completed table available for workers to memory-map.

        Remote storage cannot be memory-mapped, so in that case Spark distributes a copy to each worker.
        """
        if not (self.is_mounted or self.is_published):
            spark.sparkContext.addFile(self.folder, recursive=True)
        self.is_published = True

    def reopened(self) -> "HashArrays":
        """Return a new handle with an empty shard cache, which is released when the handle is garbage collected."""
        return replace(self, _mapped={})

    def shard(self, shard: int) -> Shard:
        if shard not in self._mapped:
            with self._open(f"{shard}.arrow") as file:
                batch = pa.ipc.open_file(file.read_buffer()).get_batch(0)
            *index, rows = (column.values.to_numpy() for column in batch.columns)
            self._mapped[shard] = Shard(*index, rows.reshape(-1, self.n_columns))
        return self._mapped[shard]

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, or all zeros if the hash is missing."""
        shards = hash_to_shard(hashes, self.n_shards)
        order = np.argsort(shards, kind="stable")
        rows = np.empty((len(hashes), self.n_columns), np.int64)
        for start, stop in pairwise([*run_starts(shards[order]), len(order)]):
            indices = order[start:stop]
            rows[indices] = self.shard(int(shards[indices[0]])).look_up(hashes[indices])
        return rows

    def _open(self, name: str) -> pa.NativeFile:
        """Memory-map the file if it is available locally, otherwise read it from remote storage."""
        folder = unquote(urlparse(self.folder).path)
        if self.is_mounted:
            return pa.memory_map(f"{folder}/{name}")
        if self.is_published:
            return pa.memory_map(f"{SparkFiles.get(folder.rpartition('/')[2])}/{name}")
        file_system, folder = FileSystem.from_uri(self.folder)
        return file_system.open_input_file(f"{folder}/{name}")


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return downcast_unsigned(
        (hashes >> np.uint64(32)).astype(np.uint32) % np.uint32(n_shards)
    )


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def _split_hashes(hashes: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> np.uint64(65 - n_buckets.bit_length())).view(
        np.int64
    ), hashes.astype(np.uint32)

"""Chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018) that generates candidates for exact comparison.

A set's tokens are the entries of its MinHash signature. Each run starts with all sets in one bucket. Each bucket
samples 1 / threshold entries on average and splits on their values, so two similar sets share at least one child
bucket in expectation. When a bucket is small or not worth splitting, its sketches (one byte per entry) are compared
by brute force. Runs repeat until a pair at the threshold collides with the target probability at the depth reached.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from riskloom.arrays import unpack
from riskloom.llm.batches import map_batches, align_batches_to_groups
from riskloom.llm.components import connected_components, local_connected_components
from riskloom.llm.scratch import Scratch
from riskloom.llm.tiles import replicate_into_tiles
from riskloom.sizing import broadcast_if_small

SIGNATURE_LENGTH = 64
_INITIAL_DEPTH = 3
# The false negative budget is split among the signature filter, the initial runs and any additional runs.
_N_FALSE_NEGATIVE_SOURCES = 3
# The large buckets of every run contain the same sets. Pooling this many blocks of them and comparing them once
# replicates each set about as often as one more level and its extra runs would.
_MAX_POOLED_BLOCKS = 16


def find_candidate_clusters(
    sets: DataFrame, threshold: float, recall: float, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Cluster ``sets`` (set_id, signature, sketch) so that similar sets share a cluster with probability ``recall``.

    Returns (node, root), mapping each set to the minimum set id in its cluster. Roots have no row of their own.
    Tasks emit only enough edges to connect their matches, never all pairs.
    """
    splitter = _BucketSplitter(
        threshold, min_signature_matches(threshold, recall), bucket_size, scratch
    )
    n_runs = required_repetitions(threshold, recall, _INITIAL_DEPTH)
    frontiers = splitter.run(sets, range(n_runs))
    # Only sets in buckets split beyond the initial depth can have lost more edges, so only they need more runs.
    depth = len(frontiers)
    while n_runs < (required_runs := required_repetitions(threshold, recall, depth)):
        deep_sets = scratch.write(
            frontiers[_INITIAL_DEPTH].select("set_id", "signature").distinct()
        )
        n_runs, depth = required_runs, max(
            depth, len(splitter.run(deep_sets, range(n_runs, required_runs)))
        )
    return connected_components(splitter.links(sets), scratch)


def min_signature_matches(threshold: float, recall: float) -> int:
    """Return the number of signature entries two sets must share to remain a candidate pair."""
    return int(
        np.searchsorted(
            np.cumsum(_signature_match_pmf(threshold)),
            (1 - recall) / _N_FALSE_NEGATIVE_SOURCES,
            side="right",
        )
    )


def required_repetitions(threshold: float, recall: float, depth: int) -> int:
    """Return the number of runs needed for pairs at the threshold to collide at ``depth`` with the target recall."""
    match_rate = np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
    collision_prob = np.ones_like(match_rate)
    for _ in range(depth):
        collision_prob = 1 - np.prod(
            [
                1 - prob * match_rate * collision_prob
                for prob in _sampling_probabilities(threshold)
            ],
            axis=0,
        )
    pmf = _signature_match_pmf(threshold)
    pmf[: min_signature_matches(threshold, recall)] = 0
    return next(
        runs
        for runs in count(1)
        if pmf[1:] @ (1 - collision_prob[1:]) ** runs
        <= (1 - recall) / _N_FALSE_NEGATIVE_SOURCES
    )


def _signature_match_pmf(similarity: float) -> np.ndarray:
    n = SIGNATURE_LENGTH
    return np.array(
        [
            math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n + 1)
        ]
    )


def _sampling_probabilities(threshold: float) -> list[float]:
    """Return the probability that a bucket samples an entry on each draw. The values sum to 1 / threshold."""
    return [min(1 / threshold - draw, 1.0) for draw in range(math.ceil(1 / threshold))]


class _BucketSplitter:
    """Splits buckets recursively and accumulates the members of the leaf buckets across runs.

    A set's child buckets are derived from its own signature, so splitting does not shuffle the sets. Only counts are
    shuffled, to find the few buckets that are still too large.
    """

    def __init__(
        self, threshold: float, min_agreements: int, bucket_size: int, scratch: Scratch
    ):
        self._threshold = threshold
        self._min_agreements = min_agreements
        self._bucket_size = bucket_size
        self._scratch = scratch
        self._small: list[DataFrame] = []
        self._large: list[DataFrame] = []
        self._links_to_pivots: list[DataFrame] = []

    def run(self, sets: DataFrame, runs: range) -> list[DataFrame]:
        """Execute the given runs together and return the members of the buckets split at each level."""
        root_paths = sequence(lit(runs.start).cast("long"), lit(runs.stop - 1))
        frontiers = [
            sets.select("set_id", "signature", explode(root_paths).alias("path"))
        ]
        while (frontier := self._split(frontiers[-1])) is not None:
            frontiers.append(frontier)
        return frontiers

    def links(self, sets: DataFrame) -> DataFrame:
        """Compare sketches within each leaf bucket and return the candidate edges, including those to pivots."""
        small_buckets = reduce(DataFrame.union, self._small).withColumn(
            "size", F.count("*").over(Window.partitionBy("path"))
        )
        members = reduce(
            DataFrame.unionByName,
            self._large,
            _with_empty_core(small_buckets.filter(col("size") > 1)),
        )
        with_sketches = members.join(sets.select("set_id", "sketch"), "set_id")

        block_counts = (
            ceil(n / self._bucket_size)
            for n in (col("size") - col("n_core"), col("n_core"))
        )
        tiles = replicate_into_tiles(
            with_sketches, "path", col("is_core"), *block_counts, "sketch"
        )
        edges = map_batches(
            tiles,
            partial(_compare_sketches, self._min_agreements),
            "node bigint, root bigint",
        )
        return reduce(DataFrame.union, self._links_to_pivots, edges)

    def _split(self, frontier: DataFrame) -> DataFrame | None:
        """Split the frontier's buckets and return the members of child buckets that need another split, if any."""
        children = _expand_to_child_buckets(frontier, self._threshold)
        large_buckets = broadcast_if_small(
            children.groupBy("path").count().filter(col("count") > self._bucket_size)
        )
        self._small.append(
            children.select("set_id", "path").join(large_buckets, "path", "left_anti")
        )
        if large_buckets.isEmpty():
            return None
        members = self._scratch.write(children.join(large_buckets, "path", "left_semi"))

        n_sets, path = members.agg(count_distinct("set_id"), F.min("path")).first()
        if n_sets <= _MAX_POOLED_BLOCKS * self._bucket_size:
            pooled = (
                members.select("set_id")
                .distinct()
                .withColumns({"path": lit(path), "size": lit(n_sets)})
            )
            self._large.append(_with_empty_core(pooled))
            return None
        return self._set_aside_alike(members)

    def _set_aside_alike(self, members: DataFrame) -> DataFrame | None:
        """Finalize buckets in which at least half the sets are core, and return the other buckets' members, if any.

        Core sets match the bucket's pivot (the set with the minimum id), so they are already connected through it.
        """
        pivots = broadcast_if_small(
            members.groupBy("path").agg(
                F.min(struct("set_id", "signature")).alias("least")
            )
        )
        matches = F.filter(
            "signature", lambda value, i: value == get("least.signature", i)
        )
        pivot_columns = {
            "pivot": col("least.set_id"),
            "is_core": size(matches) >= self._min_agreements,
        }
        flagged = self._scratch.write(
            members.join(pivots, "path").withColumns(pivot_columns).drop("least")
        )
        self._links_to_pivots.append(
            flagged.filter("is_core AND set_id != pivot").select("set_id", "pivot")
        )

        bucket_stats = flagged.groupBy("path").agg(
            F.count("*").alias("size"), count_if("is_core").alias("n_core")
        )
        dense_buckets = broadcast_if_small(
            bucket_stats.filter(2 * col("n_core") >= col("size"))
        )
        self._large.append(
            flagged.select("path", "set_id", "is_core").join(dense_buckets, "path")
        )
        remaining = flagged.join(dense_buckets, "path", "left_anti")
        return None if remaining.isEmpty() else remaining


def _with_empty_core(members: DataFrame) -> DataFrame:
    return members.withColumns({"is_core": lit(False), "n_core": lit(0)})


def _expand_to_child_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each member to its child buckets. The entries a bucket samples depend only on its path."""
    paths = []
    for draw, prob in enumerate(_sampling_probabilities(threshold)):
        draw_hash = xxhash64("path", lit(draw))
        entry_index = pmod(draw_hash, lit(SIGNATURE_LENGTH)).cast("int")
        is_sampled = shiftrightunsigned(draw_hash, 32) < prob * 2**32
        paths.append(
            when(is_sampled, xxhash64(draw_hash, get("signature", entry_index)))
        )
    children = members.select(
        "set_id", "signature", explode(array(paths)).alias("path")
    )
    return children.filter(col("path").isNotNull())


def _compare_sketches(
    min_agreements: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all sketch pairs within each tile, one row offset at a time, vectorized across tiles."""
    for batch in align_batches_to_groups(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        ids, nodes = np.unique(batch["set_id"].to_numpy(), return_inverse=True)
        sketches = unpack(batch["sketch"], np.uint8)
        rows = np.arange(len(tiles))
        rows_to_end = np.searchsorted(tiles, tiles, side="right") - np.arange(
            len(tiles)
        )
        edges = [np.empty((2, 0), np.int64)]
        for offset in range(1, rows_to_end.max()):
            rows = rows[rows_to_end[rows] > offset]
            matched = rows[
                (sketches[rows] == sketches[rows + offset]).sum(axis=1, dtype=np.uint8)
                >= min_agreements
            ]
            edges.append(nodes[[matched, matched + offset]])
        roots = ids[local_connected_components(len(ids), *np.hstack(edges))]
        yield pa.record_batch({"node": ids[roots != ids], "root": roots[roots != ids]})

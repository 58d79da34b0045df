"""An exact k-nearest-neighbour join that avoids both a cross join and collecting all rows on one node.

Reference rows are partitioned at two levels (following Lu et al. 2012). Global pivots define large regions, stored in
blocks of bounded size. Each block has local pivots that define small cells, so the cell count grows with the row count.
Spark indexes each block once and writes it to shared storage. Queries are shuffled once, into batches that share a home
block, which is searched first to get an initial radius. Each batch then reads, one at a time, the blocks that may hold
a row within that radius. No data is replicated per (query, block) pair, so disk usage is linear in the row count.

Rows carry a ``problem`` id so that many independent searches can share the same few shuffles. Searches over subsets of
the same rows, such as cross-validation folds, use views of a single index to avoid duplicating rows.
Neighbours are ordered by distance rounded to 9 decimals, then by id.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import Accumulator, Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    inline,
    lit,
    percentile,
    pmod,
    xxhash64,
)

from riskloom import arrays, storage
from riskloom.operators.neighbor_geometry import (
    SAMPLE_PER_PIVOT,
    BlockIndex,
    Cells,
    TopKNeighbors,
    AxisScaler,
    centroids,
    nearest_pivots,
    cell_search_radius,
)
from riskloom.session import ship_library, get_shuffle_partitions
from riskloom.sizing import (
    collect_arrow,
    collect_bounded,
    broadcast_if_small,
    create_small_dataframe,
)

ROWS_PER_CELL = 128
ROWS_PER_BLOCK = 32_768
QUERIES_PER_TASK = 4096
MAX_REGIONS = 8192

# Region sizes are skewed, so the target size is only this fraction of a block.
_REGION_FILL = 0.25
_CALIBRATION_QUERIES = 1000

_NEIGHBORS_TYPE = "array<struct<rounded: double, id: bigint, label: int, distance: double, reach: double>>"
_RESULT_SCHEMA = (
    f"problem int, id bigint, p int, label int, neighbors {_NEIGHBORS_TYPE}"
)
_BLOCK_KEYS = ["problem", "region", "block"]
_BLOCK_SCHEMA = "problem int, region int, block int, size int, low array<double>, high array<double>, content binary"


class IndexView(NamedTuple):
    """A filtered view of an index. Given a tag matrix, ``knows`` selects reference rows and ``asks`` selects queries."""

    knows: Callable[[np.ndarray], np.ndarray]
    asks: Callable[[np.ndarray], np.ndarray]
    scale: AxisScaler


class NeighborIndex:
    """An index over reference rows (problem, id, label, vector) for finding the ``k`` nearest neighbours.

    ``n_compared`` accumulates the number of pairwise distances computed across searches.
    """

    def __init__(
        self,
        known: DataFrame,
        k: int,
        rows_per_cell: int = ROWS_PER_CELL,
        rows_per_block: int = ROWS_PER_BLOCK,
    ):
        self._spark = known.sparkSession
        self._k = k
        self.n_compared = self._spark.sparkContext.accumulator(0)
        ship_library(self._spark)
        pivots = _choose_pivots(
            known, max(rows_per_cell, math.ceil(_REGION_FILL * rows_per_block))
        )
        all_regions = {
            problem: np.arange(len(problem_pivots))
            for problem, problem_pivots in pivots.items()
        }

        assigned_df = known.withColumn(
            "region", self._nearest_region(pivots, all_regions)
        )
        region_counts = collect_bounded(
            assigned_df.groupBy("problem", "region").count(), "regions", MAX_REGIONS
        )
        n_blocks = {
            (problem, int(region)): 1
            for problem, region_ids in all_regions.items()
            for region in region_ids
        }
        n_blocks |= {
            (problem, region): math.ceil(size / rows_per_block)
            for problem, region, size in region_counts
        }
        block_counts = [(*region_key, count) for region_key, count in n_blocks.items()]
        self._blocks = broadcast(
            create_small_dataframe(
                self._spark, block_counts, "problem int, region int, n_blocks int"
            )
        )
        regions, files, sizes = _catalog(
            _write_blocks(self._in_one_block(assigned_df), k, rows_per_cell), pivots
        )
        self._catalog = self._spark.sparkContext.broadcast((regions, files))

        # Start in a region with at least k rows if possible. A query without an initial radius would scan every block.
        starting_regions = {
            problem: [region for region in region_ids if sizes[problem, region] >= k]
            or region_ids
            for problem, region_ids in all_regions.items()
        }
        self._home_region = self._nearest_region(pivots, starting_regions)

    def search(
        self,
        queries_df: DataFrame,
        norm_orders: Sequence[int] = (2,),
        reach: float = 1.0,
    ) -> DataFrame:
        """Return (problem, id, p, label, neighbors) for queries with columns (problem, id, label, vector).

        ``norm_orders`` lists the values of p: 1 for Manhattan and 2 for Euclidean distance. A ``reach`` below 1
        searches only the regions and cells within that fraction of the radius, so it may miss neighbours.
        """
        return self._search(queries_df, norm_orders, reach, tightens=reach >= 1)

    def search_views(
        self,
        queries_df: DataFrame,
        views: Mapping[int, IndexView],
        norm_orders: Sequence[int],
        queries_per_task: int,
    ) -> DataFrame:
        """Run an exact ``search`` per view, using its key as ``problem``. All rows need a ``tags`` byte array."""
        searcher = self._searcher(norm_orders, 1.0, tightens=True)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries = pa.Table.from_batches(batches)
            for view_id, view in views.items():
                if len(
                    view_queries := queries.filter(
                        view.asks(arrays.to_matrix(queries["tags"]))
                    )
                ):
                    problem_ids = pa.array(
                        np.full(len(view_queries) * len(norm_orders), view_id, np.int32)
                    )
                    yield from searcher.search(view_queries, view).set_column(
                        0, "problem", problem_ids
                    ).to_batches()

        return self._batches(queries_df, queries_per_task).applyInArrow(
            search, _RESULT_SCHEMA
        )

    def reach_for(self, queries_df: DataFrame, recall: float) -> float:
        """Estimate the reach a Euclidean search needs to achieve the target recall, using a sample of queries."""
        sample_df = queries_df.orderBy(xxhash64("problem", "id"), "id").limit(
            _CALIBRATION_QUERIES
        )
        calibration_df = self._search(sample_df, (2,), 1.0, tightens=False)
        (reach,) = (
            calibration_df.select(inline("neighbors"))
            .agg(percentile("reach", recall))
            .first()
        )
        return 1.0 if reach is None else reach

    def _nearest_region(
        self,
        pivots: Mapping[int, np.ndarray],
        eligible_regions: Mapping[int, Sequence[int]],
    ) -> Column:
        candidates = {
            problem: (np.array(regions), pivots[problem][regions])
            for problem, regions in eligible_regions.items()
        }
        candidates_bc = self._spark.sparkContext.broadcast(candidates)

        @arrow_udf("int")
        def nearest_region(problem: pa.Array, vector: pa.Array) -> pa.Array:
            problems = problem.to_numpy()
            vectors = arrays.to_matrix(vector)
            assignments = np.zeros(len(problems), np.int32)
            for problem_id in set(problems.tolist()) & candidates_bc.value.keys():
                regions, region_pivots = candidates_bc.value[problem_id]
                assignments[problems == problem_id] = regions[
                    nearest_pivots(vectors[problems == problem_id], region_pivots)
                ]
            return pa.array(assignments)

        # Mark as nondeterministic so the optimiser does not evaluate the UDF again in an inferred null filter.
        return nearest_region.asNondeterministic()("problem", "vector")

    def _in_one_block(self, assigned_df: DataFrame) -> DataFrame:
        joined_df = assigned_df.join(self._blocks, ["problem", "region"])
        return joined_df.withColumn(
            "block", _salted_hash_bucket("block", "n_blocks")
        ).drop("n_blocks")

    def _search(
        self,
        queries_df: DataFrame,
        norm_orders: Sequence[int],
        reach: float,
        tightens: bool,
    ) -> DataFrame:
        searcher = self._searcher(norm_orders, reach, tightens)
        batches = self._batches(queries_df, QUERIES_PER_TASK)
        return batches.applyInArrow(
            lambda batch: searcher.search(batch), _RESULT_SCHEMA
        )

    def _searcher(
        self, norm_orders: Sequence[int], reach: float, tightens: bool
    ) -> "_Searcher":
        if not set(norm_orders) <= {1, 2}:
            raise ValueError("p must be 1 (Manhattan) or 2 (Euclidean)")
        return _Searcher(
            self._k, norm_orders, reach, tightens, self._catalog, self.n_compared
        )

    def _batches(self, queries_df: DataFrame, size: int) -> GroupedData:
        assigned_df = self._in_one_block(
            queries_df.withColumn("region", self._home_region)
        )
        batch_counts_df = broadcast_if_small(
            assigned_df.groupBy(*_BLOCK_KEYS).agg(
                ceil(F.count("*") / size).alias("n_batches")
            )
        )
        batched_df = assigned_df.join(batch_counts_df, _BLOCK_KEYS).withColumn(
            "batch", _salted_hash_bucket("batch", "n_batches")
        )
        return _repartition_and_group(batched_df, [*_BLOCK_KEYS, "batch"])


def _repartition_and_group(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with an explicit partition count. The tasks are CPU-bound, so data size is a poor guide."""
    spark = rows.sparkSession
    n_partitions = max(
        4 * spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return rows.repartition(n_partitions, *keys).groupBy(*keys)


def _salted_hash_bucket(salt: str, n_buckets_col: str) -> Column:
    return pmod(xxhash64("id", lit(salt)), n_buckets_col).cast("int")


def _choose_pivots(known: DataFrame, rows_per_region: int) -> dict[int, np.ndarray]:
    """Choose one pivot per ``rows_per_region`` rows, up to ``MAX_REGIONS`` in total.

    Pivots affect only search performance, not results, so fitting them on a sample is sufficient.
    """
    sizes = dict(
        collect_bounded(known.groupBy("problem").count(), "problems", MAX_REGIONS)
    )
    n_regions = {
        problem: min(math.ceil(size / rows_per_region), MAX_REGIONS // len(sizes))
        for problem, size in sizes.items()
    }
    strides = [
        (problem, max(1, size // (SAMPLE_PER_PIVOT * n_regions[problem])))
        for problem, size in sizes.items()
    ]
    sample_df = (
        known.join(
            broadcast(
                create_small_dataframe(
                    known.sparkSession, strides, "problem int, stride bigint"
                )
            ),
            "problem",
        )
        .filter(_salted_hash_bucket("pivot", "stride") == 0)
        .select("problem", xxhash64("id").alias("order"), "vector")
    )
    sample = collect_arrow(
        sample_df, "sampled rows", 4 * SAMPLE_PER_PIVOT * MAX_REGIONS
    ).sort_by("order")
    return {
        problem: centroids(
            arrays.to_matrix(sample.filter(pc.field("problem") == problem)["vector"]),
            count,
        )
        for problem, count in n_regions.items()
    }


def _write_blocks(known: DataFrame, k: int, rows_per_cell: int) -> DataFrame:
    """Index each block, write it to its own Parquet file, and return a DataFrame over the written files."""

    def index_block(rows: pa.Table) -> pa.Table:
        index = BlockIndex(rows, rows_per_cell, max_copies=k)
        low, high = index.box
        columns = {
            "size": np.int32([len(index.ids)]),
            "low": [low],
            "high": [high],
            "content": [pickle.dumps(index)],
        }
        return pa.table({name: rows[name][:1] for name in _BLOCK_KEYS} | columns)

    path = storage.new_temp_path(known.sparkSession, "neighbor-blocks")
    _repartition_and_group(known, _BLOCK_KEYS).applyInArrow(
        index_block, _BLOCK_SCHEMA
    ).write.option("maxRecordsPerFile", 1).parquet(path)
    return known.sparkSession.read.schema(_BLOCK_SCHEMA).parquet(path)


def _read_block(uri: str, view: IndexView | None) -> BlockIndex | None:
    """Load a block index, applying the view's filter and scaling if a view is given."""
    file_system, path = FileSystem.from_uri(uri)
    with pq.ParquetFile(path, filesystem=file_system) as file:
        index = pickle.loads(
            file.read(["content"], use_threads=False)["content"][0].as_buffer()
        )
    return index.among(view.knows(index.tags), view.scale) if view else index


def _catalog(
    blocks_df: DataFrame, pivots: Mapping[int, np.ndarray]
) -> tuple[dict[int, Cells], dict, dict]:
    """Return the regions per problem, and the block files and row count per (problem, region)."""
    regions = {
        problem: Cells(centers, centers.copy(), centers.copy())
        for problem, centers in pivots.items()
    }
    files, sizes = defaultdict(dict), defaultdict(int)
    block_metadata = collect_bounded(
        blocks_df.select(*_BLOCK_KEYS, "size", "low", "high", "_metadata.file_path"),
        "blocks",
    )
    for problem, region, block, size, low, high, file in sorted(block_metadata):
        cells = regions[problem]
        if sizes[problem, region]:
            low = np.minimum(low, cells.low[region])
            high = np.maximum(high, cells.high[region])
        cells.low[region], cells.high[region], files[problem, region][block] = (
            low,
            high,
            file,
        )
        sizes[problem, region] += size
    return regions, files, sizes


class _Searcher(NamedTuple):
    """Executor-side search for a batch of queries that share a home block.

    If ``tightens`` is set, each block shrinks the radius for the next. Otherwise every block is searched with the
    radius from the home block, so that reach does not depend on the order in which blocks are read.
    """

    k: int
    distances: Sequence[int]
    reach: float
    tightens: bool
    catalog: Broadcast
    n_compared: Accumulator

    def search(self, queries: pa.Table, view: IndexView | None = None) -> pa.Table:
        problem, home_region, home_block = (
            queries[name][0].as_py() for name in _BLOCK_KEYS
        )
        regions, files = self.catalog.value
        scaler = view.scale if view else AxisScaler()
        vectors = scaler.apply(arrays.to_matrix(queries["vector"]))
        searches = [
            TopKNeighbors(self.k, vectors, p, self.reach) for p in self.distances
        ]
        if (home_file := files[problem, home_region].get(home_block)) and (
            index := _read_block(home_file, view)
        ):
            for top_k in searches:
                if self.tightens:
                    top_k.radius = index.first_radius(self.k, vectors, top_k.power)
                top_k.visit(
                    index,
                    np.arange(len(vectors)),
                    np.zeros(len(vectors)),
                    tightens=True,
                )
            self.n_compared.add(index.n_compared)

        for region, probes in self._probes(regions[problem].on(scaler), searches):
            for file in files[problem, region].values():
                in_range = any(
                    top_k.reaches(query_idx, bounds).any()
                    for top_k, query_idx, bounds in probes
                )
                if (
                    file != home_file
                    and in_range
                    and (index := _read_block(file, view))
                ):
                    for top_k, query_idx, bounds in probes:
                        top_k.visit(index, query_idx, bounds, self.tightens)
                    self.n_compared.add(index.n_compared)
        return pa.concat_tables(
            _build_result_table(queries, top_k) for top_k in searches
        )

    def _probes(
        self, regions: Cells, searches: Sequence[TopKNeighbors]
    ) -> list[tuple[int, list[tuple]]]:
        """Return the regions to probe in priority order, each with (search, query indices, lower bounds) tuples."""
        probes = defaultdict(list)
        priority = defaultdict(float)
        for top_k in searches:
            radii = cell_search_radius(top_k.radius, self.reach)
            query_idx, region_idx, bounds = regions.within(
                top_k.vectors, top_k.power, radii
            )
            for region, group_idx in arrays.group_indices_by_value(region_idx):
                probes[region].append((top_k, query_idx[group_idx], bounds[group_idx]))
                priority[region] += np.count_nonzero(
                    2 * bounds[group_idx] <= radii[query_idx[group_idx]]
                )
        return sorted(probes.items(), key=lambda item: -priority[item[0]])


def _build_result_table(queries: pa.Table, top_k: TopKNeighbors) -> pa.Table:
    columns = {
        "problem": queries["problem"],
        "id": queries["id"],
        "p": np.full(len(queries), top_k.power, np.int32),
    }
    return pa.table(
        columns | {"label": queries["label"], "neighbors": top_k.to_arrow()}
    )

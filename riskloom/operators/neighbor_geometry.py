"""Task-local computation for the k-NN join: top-k search within a block and lower bounds on distances to cells."""

import copy
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom import arrays

DECIMALS = 9
SAMPLE_PER_PIVOT = 16

# Distances within this margin may still tie when rounded to 9 decimals.
_TIE_MARGIN = 2e-9

# Conservative per-dimension error bound for an approximate distance, relative to the norms of the two vectors.
_APPROX_ERROR_PER_AXIS = 1e-6

_DUAL_NORMS = {1: np.inf, 2: 2}
_CELLS_AFTER_ROUND = (1, 3, 9)
_KMEANS_ITERATIONS = 3
_TILE_ELEMENTS = 2**16

# With fewer dimensions, prefiltering queries costs as much as computing their approximate distances.
_MIN_SCREENED_AXES = 8

_NEIGHBOR_DTYPE = np.dtype(
    [
        ("rounded", float),
        ("id", np.int64),
        ("label", np.int32),
        ("distance", float),
        ("reach", float),
    ]
)


class AxisScaler(NamedTuple):
    """Per-dimension standardisation parameters."""

    center: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.center) / self.spread

    def undo(self, vectors: np.ndarray) -> np.ndarray:
        return vectors * self.spread + self.center


class Cells(NamedTuple):
    """Voronoi cells, each described by its pivot and the bounding box of its rows.

    Bounding boxes, queries and distances use ``scale``. Pivots stay in the original space used for partitioning.
    """

    pivots: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scale: AxisScaler = AxisScaler()

    def on(self, scaler: AxisScaler) -> "Cells":
        return Cells(
            self.pivots, scaler.apply(self.low), scaler.apply(self.high), scaler
        )

    def within(
        self, vectors: np.ndarray, p: int, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, cell index, distance lower bound) for pairs whose bound is within the query's radius.

        The bound is the larger of the distances to the cell's bounding box and to the hyperplane bisecting its pivot
        and the query's nearest pivot. The distance to a hyperplane is derived from the dual norm of its normal.
        """
        unscaled = self.scale.undo(vectors)
        corners = self.scale.undo(np.r_[self.low, self.high])
        extent = np.linalg.norm(
            np.abs(np.r_[self.pivots, corners]).max(axis=0) + np.abs(self.scale.center)
        )
        tolerance = 1e-12 * (np.linalg.norm(unscaled, axis=1) + extent) ** 2
        home_cells = nearest_pivots(unscaled, self.pivots)
        matches = []
        for home_cell in np.unique(home_cells):
            dual_norms = np.linalg.norm(
                (self.pivots - self.pivots[home_cell]) * self.scale.spread,
                _DUAL_NORMS[p],
                axis=1,
            )
            for tile in _iter_tiles(
                np.flatnonzero(home_cells == home_cell), 8 * len(self.pivots)
            ):
                scores = _pivot_scores(unscaled[tile], self.pivots)
                score_gaps = np.maximum(
                    scores - scores[:, [home_cell]] - tolerance[tile, None], 0
                )
                plane_distances = score_gaps / (2 * np.maximum(dual_norms, _TIE_MARGIN))
                local_idx, cell_idx = np.nonzero(plane_distances <= radii[tile, None])
                query_idx = tile[local_idx]
                box_offsets = vectors[query_idx] - np.clip(
                    vectors[query_idx], self.low[cell_idx], self.high[cell_idx]
                )
                bounds = np.maximum(
                    plane_distances[local_idx, cell_idx],
                    np.linalg.norm(box_offsets, p, axis=1),
                )
                matches.append(
                    [
                        values[bounds <= radii[query_idx]]
                        for values in (query_idx, cell_idx, bounds)
                    ]
                )
        return tuple(map(np.concatenate, zip(*matches)))


class NeighborCandidates(NamedTuple):
    """Candidate (query, block row) pairs. ``reach`` is the distance bound of the row's cell divided by the radius."""

    query: np.ndarray
    row: np.ndarray
    distance: np.ndarray
    reach: np.ndarray


class BlockIndex:
    """An index over one block of reference rows, partitioned into small cells by block-local pivots.

    Among duplicate rows, only the ``max_copies`` with the smallest ids are kept, as the rest can never be neighbours.
    Rows with ``tags`` count as duplicates only if their tags also match.
    """

    def __init__(self, table: pa.Table, rows_per_cell: int, max_copies: int):
        table = table.sort_by("id")
        _, vector_ids = arrays.distinct_rows(arrays.to_matrix(table["vector"]) + 0.0)
        tags = (
            arrays.to_matrix(table["tags"])
            if "tags" in table.column_names
            else np.empty((len(table), 0), np.int8)
        )
        keep_idx = _first_occurrence_indices(
            arrays.distinct_rows(np.column_stack([vector_ids, tags]))[1], max_copies
        )
        table = table.take(keep_idx)
        points = arrays.to_matrix(table["vector"])
        n_cells = math.ceil(len(table) / rows_per_cell)
        pivots = centroids(
            np.random.default_rng(0).permutation(points)[: SAMPLE_PER_PIVOT * n_cells],
            n_cells,
        )
        cell_idx = nearest_pivots(points, pivots)
        order = np.argsort(cell_idx, kind="stable")
        self.ids, self.labels = (
            table[name].to_numpy()[order] for name in ("id", "label")
        )
        self.tags = tags[keep_idx[order]]
        self._original = vector_ids[keep_idx[order]]
        self._max_copies = max_copies
        self._arrange(points[order], cell_idx[order], pivots, AxisScaler())

    def among(self, row_mask: np.ndarray, scaler: AxisScaler) -> "BlockIndex | None":
        """Return a rescaled index of the selected rows with the same cell assignments, or None if none are selected."""
        if not len(row_idx := np.flatnonzero(row_mask)):
            return None
        if np.bincount(self._original[row_idx]).max() > self._max_copies:
            sorted_by_id = row_idx[np.argsort(self.ids[row_idx], kind="stable")]
            row_idx = np.sort(
                sorted_by_id[
                    _first_occurrence_indices(
                        self._original[sorted_by_id], self._max_copies
                    )
                ]
            )
        subset = copy.copy(self)
        cell_idx = np.searchsorted(self._starts, row_idx, side="right") - 1
        subset.ids, subset.labels, subset.tags = (
            self.ids[row_idx],
            self.labels[row_idx],
            self.tags[row_idx],
        )
        subset._arrange(
            scaler.apply(self._points[row_idx]), cell_idx, self._cells.pivots, scaler
        )
        return subset

    def _arrange(
        self,
        points: np.ndarray,
        cell_idx: np.ndarray,
        pivots: np.ndarray,
        scaler: AxisScaler,
    ) -> None:
        nonempty_cells, sizes = np.unique(cell_idx, return_counts=True)
        self.n_compared = 0
        self._points, self._starts = points, np.r_[0, sizes.cumsum()]
        self._id_ranks = self.ids.argsort(kind="stable").argsort()
        box = (
            ufunc.reduceat(points, self._starts[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        self._cells = Cells(pivots[nonempty_cells], *box, scaler)

    @property
    def box(self) -> tuple[np.ndarray, np.ndarray]:
        return self._cells.low.min(axis=0), self._cells.high.max(axis=0)

    def first_radius(self, k: int, vectors: np.ndarray, p: int) -> np.ndarray:
        """Return an initial radius covering k rows of each query's cell, or infinity if the cell has fewer rows."""
        radius = np.full(len(vectors), np.inf)
        unscaled = self._cells.scale.undo(vectors)
        for cell, query_idx in arrays.group_indices_by_value(
            nearest_pivots(unscaled, self._cells.pivots)
        ):
            points = self._points[self._starts[cell] : self._starts[cell + 1]]
            if len(points) >= k:
                self.n_compared += len(query_idx) * len(points)
                approx_distance_fn = (
                    _approximate_manhattan(points)
                    if p == 1
                    else _approximate_euclidean(points)
                )
                for tile in _iter_tiles(query_idx, len(points)):
                    kth_distance = np.partition(
                        approx_distance_fn(vectors[tile]), k - 1, axis=1
                    )[:, k - 1]
                    radius[tile] = _add_error_margin(
                        np.fmin(np.abs(kth_distance), np.inf), vectors[tile], p
                    )
        return radius

    def nearest(
        self, k: int, vectors: np.ndarray, p: int, radius: np.ndarray, reach: float
    ) -> tuple[NeighborCandidates, np.ndarray]:
        """Return each query's k nearest rows within its radius, in sorted order, and the updated radii.

        Cells are searched nearest first, in rounds. Each round shrinks the search radius for the next.
        """
        query_idx, cell_idx, bounds = self._cells.within(
            vectors, p, cell_search_radius(radius, reach)
        )
        order = np.lexsort((bounds, query_idx))
        query_idx = query_idx[order]
        cell_idx = cell_idx[order]
        bounds = bounds[order]
        rounds = np.searchsorted(
            _CELLS_AFTER_ROUND, _ranks_within_ties(query_idx), side="right"
        )

        top_k = NeighborCandidates(
            np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0)
        )
        radius = radius.copy()
        for round_no in np.unique(rounds):
            probes = np.flatnonzero(
                (rounds == round_no)
                & (bounds <= cell_search_radius(radius, reach)[query_idx])
            )
            radius_fraction = bounds / cell_search_radius(radius, 1.0)[query_idx]
            chunks = [top_k]
            for cell, group_idx in arrays.group_indices_by_value(cell_idx[probes]):
                cell_probes = probes[group_idx]
                cell_queries, start, stop = (
                    query_idx[cell_probes],
                    *self._starts[cell : cell + 2],
                )
                points = self._points[start:stop]
                self.n_compared += len(cell_queries) * len(points)
                for local_idx, point_idx, distance in _find_candidates(
                    k, vectors[cell_queries], radius[cell_queries], p, points
                ):
                    chunks.append(
                        NeighborCandidates(
                            cell_queries[local_idx],
                            start + point_idx,
                            distance,
                            radius_fraction[cell_probes[local_idx]],
                        )
                    )
            if len(chunks) == 1:
                continue
            candidates = NeighborCandidates(*map(np.concatenate, zip(*chunks)))
            order = _argsort_candidates(candidates, self._id_ranks)
            ranks = _ranks_within_ties(candidates.query[order])
            kth_idx = order[ranks == k - 1]
            radius[candidates.query[kth_idx]] = candidates.distance[kth_idx]
            top_k = NeighborCandidates(
                *(values[order[ranks < k]] for values in candidates)
            )
        return top_k, radius


class TopKNeighbors:
    """The running k nearest neighbours of each query for one distance metric, over the blocks searched so far."""

    def __init__(self, k: int, vectors: np.ndarray, p: int, reach: float):
        self.vectors = vectors
        self.power = p
        self.radius = np.full(len(vectors), np.inf)
        self._k = k
        self._reach = reach
        self._best = _empty_neighbors(len(vectors), k)

    def reaches(self, query_idx: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return bounds <= cell_search_radius(self.radius[query_idx], self._reach)

    def visit(
        self,
        index: BlockIndex,
        query_idx: np.ndarray,
        bounds: np.ndarray,
        tightens: bool,
    ) -> None:
        """Search a block and update the top k. ``bounds`` holds each query's lower bound on the distance to it."""
        if not (in_range := self.reaches(query_idx, bounds)).any():
            return
        query_idx = query_idx[in_range]
        bounds = bounds[in_range]
        candidates, _ = index.nearest(
            self._k,
            self.vectors[query_idx],
            self.power,
            self.radius[query_idx],
            self._reach,
        )
        radius_fraction = np.maximum(
            candidates.reach,
            (bounds / cell_search_radius(self.radius[query_idx], 1.0)).astype(
                np.float32
            )[candidates.query],
        )
        fields = [
            candidates.distance.round(DECIMALS),
            index.ids[candidates.row],
            index.labels[candidates.row],
            candidates.distance,
            radius_fraction,
        ]
        updated_idx, inverse = np.unique(
            query_idx[candidates.query], return_inverse=True
        )
        top_k = _empty_neighbors(len(updated_idx), self._k)
        needs_merge = np.isfinite(self._best["distance"][updated_idx, 0])
        flat_idx = inverse * self._k + _ranks_within_ties(candidates.query)
        for name, values in zip(_NEIGHBOR_DTYPE.names, fields):
            top_k.ravel()[name][flat_idx] = values
        merged = np.hstack([self._best[updated_idx[needs_merge]], top_k[needs_merge]])
        top_k[needs_merge] = np.take_along_axis(
            merged, np.lexsort((merged["id"], merged["rounded"]))[:, : self._k], axis=1
        )
        self._best[updated_idx] = top_k
        if tightens:
            self.radius[updated_idx] = self._best["distance"][updated_idx, -1]

    def to_arrow(self) -> pa.ListArray:
        is_filled = np.isfinite(self._best["distance"])
        fields = [self._best[name][is_filled] for name in _NEIGHBOR_DTYPE.names]
        return arrays.to_list_array(
            is_filled.sum(axis=1),
            pa.StructArray.from_arrays(fields, _NEIGHBOR_DTYPE.names),
        )


def cell_search_radius(radius: np.ndarray, reach: float) -> np.ndarray:
    """Return the maximum query-to-cell distance at which a cell is searched. An infinite radius prunes nothing."""
    return (radius * (1 + 1e-12) + _TIE_MARGIN) * np.where(np.isinf(radius), 1, reach)


def centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run a few k-means iterations, which give more compact and balanced cells than random pivots."""
    pivots = np.unique(sample[:n_clusters], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        _, cell_idx, sizes = np.unique(
            nearest_pivots(sample, pivots), return_inverse=True, return_counts=True
        )
        pivots = np.column_stack(
            [np.bincount(cell_idx, coords) / sizes for coords in sample.T]
        )
    return pivots


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    tiles = _iter_tiles(np.arange(len(vectors)), len(pivots))
    return np.concatenate(
        [_pivot_scores(vectors[tile], pivots).argmin(axis=1) for tile in tiles]
    )


def _find_candidates(
    k: int, vectors: np.ndarray, radius: np.ndarray, p: int, points: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (query index, point index, exact distance) for pairs that approximate distances cannot prune."""
    if not len(query_idx := _filter_queries_by_lower_bound(vectors, radius, p, points)):
        return
    approx_distance_fn = (
        _approximate_manhattan(points) if p == 1 else _approximate_euclidean(points)
    )
    for tile in _iter_tiles(query_idx, len(points)):
        approx_distances = approx_distance_fn(vectors[tile])
        threshold = radius[tile]
        if len(points) >= k and np.isinf(threshold).any():
            threshold = np.fmin(
                threshold, np.partition(approx_distances, k - 1, axis=1)[:, k - 1]
            )
        threshold = _add_error_margin(threshold, vectors[tile], p)
        local_idx, point_idx = np.divmod(
            np.flatnonzero(~(approx_distances > threshold[:, None])), len(points)
        )
        yield tile[local_idx], point_idx, np.linalg.norm(
            vectors[tile[local_idx]] - points[point_idx], p, axis=1
        )


def _add_error_margin(threshold: np.ndarray, vectors: np.ndarray, p: int) -> np.ndarray:
    """Widen each query's distance threshold by the maximum approximation error."""
    norms = np.linalg.norm(vectors, p, axis=1)
    return (
        threshold
        + _APPROX_ERROR_PER_AXIS * (vectors.shape[1] + 2) * (2 * norms + threshold)
        + _TIE_MARGIN
    )


def _filter_queries_by_lower_bound(
    vectors: np.ndarray, radius: np.ndarray, p: int, points: np.ndarray
) -> np.ndarray:
    """Return the indices of queries that may have a point within their radius, using a single matrix product.

    Manhattan distance is bounded below by the dot product of the difference with any vector with entries in [-1, 1].
    """
    if points.shape[1] < _MIN_SCREENED_AXES or np.isinf(radius).all():
        return np.arange(len(vectors))
    center = points.mean(axis=0)
    centered_queries = vectors - center
    centered_points = points - center
    threshold = cell_search_radius(radius, 1.0)
    if p == 1:
        weights = np.clip(
            centered_queries
            / np.maximum(np.abs(centered_points).mean(axis=0), _TIE_MARGIN),
            -1,
            1,
        )
        query_terms = np.einsum("qa,qa->q", weights, centered_queries)
        pair_terms = centered_points @ weights.T
    else:
        query_terms = np.einsum("qa,qa->q", centered_queries, centered_queries)
        pair_terms = (2 * centered_points) @ centered_queries.T
        threshold = threshold**2
        pair_terms -= np.einsum("pa,pa->p", centered_points, centered_points)[:, None]
    tolerance = _APPROX_ERROR_PER_AXIS * (
        query_terms + threshold + np.abs(centered_points).max() ** p
    )
    return np.flatnonzero(
        ~(query_terms - pair_terms.max(axis=0) > threshold + tolerance)
    )


def _argsort_candidates(
    candidates: NeighborCandidates, id_ranks: np.ndarray
) -> np.ndarray:
    """Argsort by query, rounded distance and id. A composite integer key sorts several times faster than three keys."""
    distances, distance_ranks = np.unique(
        candidates.distance.round(DECIMALS), return_inverse=True
    )
    return np.argsort(
        (candidates.query * len(distances) + distance_ranks) * len(id_ranks)
        + id_ranks[candidates.row]
    )


def _empty_neighbors(n_queries: int, k: int) -> np.ndarray:
    neighbors = np.zeros((n_queries, k), _NEIGHBOR_DTYPE)
    neighbors["rounded"] = neighbors["distance"] = np.inf
    return neighbors


def _approximate_manhattan(points: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a single-precision Manhattan distance function based on |a - b| = a + b - 2 min(a, b)."""
    transposed = np.ascontiguousarray(points.T, np.float32)
    point_sums = points.sum(axis=1)

    def compute_distances(vectors: np.ndarray) -> np.ndarray:
        min_sums, buffer = np.zeros((2, len(vectors), len(points)), np.float32)
        for query_coords, point_coords in zip(vectors.T.astype(np.float32), transposed):
            min_sums += np.minimum(query_coords[:, None], point_coords, out=buffer)
        return vectors.sum(axis=1)[:, None] + point_sums - 2 * min_sums

    return compute_distances


def _approximate_euclidean(points: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a Euclidean distance function based on a matrix product, which loses some precision to cancellation."""
    squared_norms = np.square(points).sum(axis=1)
    return lambda vectors: np.sqrt(
        np.abs(
            np.square(vectors).sum(axis=1)[:, None]
            + squared_norms
            - 2 * vectors @ points.T
        )
    )


def _first_occurrence_indices(values: np.ndarray, max_occurrences: int) -> np.ndarray:
    """Return the sorted indices of the first ``max_occurrences`` occurrences of each value."""
    order = np.argsort(values, kind="stable")
    return np.sort(order[_ranks_within_ties(values[order]) < max_occurrences])


def _ranks_within_ties(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank among equal values. The input must be sorted in ascending order."""
    counts = np.bincount(sorted_values)
    return np.arange(len(sorted_values)) - (counts.cumsum() - counts).repeat(counts)


def _pivot_scores(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances to the pivots, minus each vector's squared norm."""
    return np.einsum("pa,pa->p", pivots, pivots) - 2 * vectors @ pivots.T


def _iter_tiles(row_idx: np.ndarray, n_columns: int) -> Iterator[np.ndarray]:
    """Split row indices into tiles sized so that a matrix with ``n_columns`` columns fits in the CPU cache."""
    tile_size = max(1, _TILE_ELEMENTS // n_columns)
    return (
        row_idx[start : start + tile_size]
        for start in range(0, len(row_idx), tile_size)
    )

"""Maximum inner product search using one-bit quantization with error bounds, followed by exact reranking.

Vectors are encoded once, in blocks. Each query block is compared with each index block in a task, which returns only
the top k results per query.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from riskloom import storage
from riskloom.arrays import to_matrix
from riskloom.llm.batches import map_batches
from riskloom.llm.one_bit_codes import OneBitCodes, random_rotation
from riskloom.session import ship_library, get_shuffle_partitions
from riskloom.sizing import broadcast_if_small

_BLOCK_SCHEMA = "n_dimensions int, block bigint, ids binary, vectors binary"
_CODES_SCHEMA = ", ".join(f"{name} binary" for name in OneBitCodes._fields)
_QUERY_BATCH_SIZE = 128
_VALUES_PER_BATCH = 2**18


@dataclass(frozen=True)
class SearchSettings:
    """Settings for building and searching a vector index.

    Codes use one bit per dimension and at least ``min_bits``, since the error falls with the square root of the code
    length. A vector is scored exactly if its estimate is within ``deviations`` standard deviations of the top-k
    threshold. Each block holds about ``block_values`` values.
    """

    min_bits: int = 512
    deviations: float = 3.0
    seed: int = 0
    block_values: int = 2**19


@dataclass(frozen=True)
class VectorIndex:
    """Vector index with one row per block, holding its ids, quantized codes and original vectors for reranking."""

    blocks: DataFrame
    settings: SearchSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> "VectorIndex":
        """Build an index from ``vectors`` (vec_id, embedding).

        Rows are skipped if the id is null, or if the vector is null, empty, all zeros, or contains a null or
        non-finite value. Other columns are ignored.
        """
        encode = partial(_encode_block, settings)
        blocks = _partition_into_blocks(
            vectors, settings, encode, f"{_BLOCK_SCHEMA}, {_CODES_SCHEMA}"
        )
        return cls(storage.checkpoint(blocks), settings)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` matches per query (vec_id, embedding) as query_id, one-based rank, vec_id and score.

        The score is the exact inner product in double precision, with ties broken by the smaller vec_id. A query
        matches only vectors of the same dimension and never its own id, so it may return fewer than ``k`` rows.
        Invalid queries are skipped as in ``build``, and duplicate rows count once. If either the index or ``queries``
        is empty, the result is empty.
        """
        query_blocks = storage.checkpoint(
            _partition_into_blocks(queries, self.settings, _pack_block, _BLOCK_SCHEMA)
        )
        query_side = _replicate_blocks(query_blocks, self.blocks)
        query_side = query_side.toDF(
            "n_dimensions", "partner", "query_ids", "queries", "block"
        )
        join_keys = ["n_dimensions", "block", "partner"]
        n_partitions = get_shuffle_partitions(queries.sparkSession)
        index_side = _replicate_blocks(self.blocks, query_blocks).repartition(
            n_partitions, *join_keys
        )
        tiles = index_side.join(
            query_side.repartition(n_partitions, *join_keys).hint("merge"), join_keys
        )

        schema = "query_id bigint, vec_id bigint, score double"
        candidates = map_batches(
            tiles, partial(_search_tiles, self.settings, k), schema
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        return ranked.filter(col("rank") <= k)


def _partition_into_blocks(
    vectors: DataFrame,
    settings: SearchSettings,
    pack_fn: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Partition valid vectors into blocks by dimension and id hash, and pack each block into one row."""
    ship_library(vectors.sparkSession)
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    valid = valid.select(
        size("embedding").alias("n_dimensions"), col("vec_id").cast("long"), "embedding"
    )
    # Count each vector as at least 64 values, so that the number of rows per block is also bounded.
    n_blocks = ceil(
        count("*") * greatest("n_dimensions", lit(64)) / settings.block_values
    )
    with_counts = valid.join(
        broadcast_if_small(
            valid.groupBy("n_dimensions").agg(n_blocks.alias("n_blocks"))
        ),
        "n_dimensions",
    )

    def serialize_block(rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        matrix = to_matrix(rows["embedding"]).astype(np.float64)
        order = (
            np.lexsort([*matrix.T[::-1], ids])
            if len(np.unique(ids)) < len(ids)
            else np.argsort(ids)
        )
        unique_rows = order[np.unique(ids[order], return_index=True)[1]]
        packed = {
            name: [values.tobytes()]
            for name, values in pack_fn(ids[unique_rows], matrix[unique_rows]).items()
        }
        return pa.table(
            {
                "n_dimensions": rows["n_dimensions"][:1],
                "block": rows["block"][:1],
                **packed,
            }
        )

    with_block_ids = with_counts.withColumn(
        "block", pmod(xxhash64("vec_id"), "n_blocks")
    )
    return with_block_ids.groupBy("n_dimensions", "block").applyInArrow(
        serialize_block, schema
    )


def _pack_block(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    return {"ids": ids, "vectors": vectors}


def _encode_block(
    settings: SearchSettings, ids: np.ndarray, vectors: np.ndarray
) -> dict[str, np.ndarray]:
    rotation = random_rotation(vectors.shape[1], settings.min_bits, settings.seed)
    return _pack_block(ids, vectors) | OneBitCodes.of(vectors, rotation)._asdict()


def _replicate_blocks(blocks: DataFrame, other_blocks: DataFrame) -> DataFrame:
    """Replicate each block once per ``partner``, a block in ``other_blocks`` with the same vector dimension."""
    max_block_ids = broadcast_if_small(
        other_blocks.groupBy("n_dimensions").agg(F.max("block").alias("last_partner"))
    )
    partners = explode(sequence(lit(0), "last_partner")).alias("partner")
    return blocks.join(max_block_ids, "n_dimensions").select(*blocks.columns, partners)


def _search_tiles(
    settings: SearchSettings, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        ids, query_ids = (
            np.frombuffer(tile[name], np.int64) for name in ("ids", "query_ids")
        )
        n_dimensions = tile["n_dimensions"]
        vectors, queries = (
            np.frombuffer(tile[name]).reshape(-1, n_dimensions)
            for name in ("vectors", "queries")
        )
        code_params = {
            name: np.frombuffer(tile[name]) for name in ("center", "scales", "errors")
        }
        codes = OneBitCodes(
            bits=np.frombuffer(tile["bits"], np.uint8).reshape(len(ids), -1),
            **code_params,
        )
        rotation = random_rotation(n_dimensions, settings.min_bits, settings.seed)
        signs = codes.signs()

        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            chunk = slice(start, start + _QUERY_BATCH_SIZE)
            estimates, errors = codes.estimate(queries[chunk], rotation, signs)
            estimates[query_ids[chunk, None] == ids] = -np.inf
            rows, columns, scores = _rerank(
                queries[chunk], vectors, estimates, settings.deviations * errors, k
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids[chunk][rows],
                    "vec_id": ids[columns],
                    "score": scores,
                }
            )


def _rerank(
    queries: np.ndarray,
    vectors: np.ndarray,
    estimates: np.ndarray,
    margins: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, vector index and exact score of each query's top k, excluding pairs estimated at -inf.

    The top k estimates are scored first. Their lowest exact score is the threshold that the upper bound of any other
    candidate must reach.
    """
    is_candidate = estimates > -np.inf
    if len(vectors) > k:
        estimated_top_k = np.argpartition(estimates, -k, axis=1)[:, -k:]
        scores = _inner_products(
            queries,
            vectors,
            np.repeat(np.arange(len(queries)), k),
            estimated_top_k.ravel(),
        )
        thresholds = scores.reshape(-1, k).min(axis=1, keepdims=True)
        # The tolerance preserves ties when a code's only error is floating-point rounding.
        is_candidate &= estimates + margins >= thresholds - 1e-9 * np.abs(thresholds)
        np.put_along_axis(is_candidate, estimated_top_k, True, axis=1)
    rows, columns = np.nonzero(is_candidate)
    scores = _inner_products(queries, vectors, rows, columns)
    order = np.lexsort((-scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[top_k], columns[top_k], scores[top_k]


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each (query, vector) pair.

    Each pair is summed independently and in the same order, so identical vectors get identical scores in every block.
    """
    scores = np.empty(len(rows))
    chunk_size = max(_VALUES_PER_BATCH // vectors.shape[1], 1)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = (queries[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)
    return scores

"""Cluster near-duplicate documents with a self-join on the Jaccard similarity of their word n-grams (shingles).

Identical shingle sets are deduplicated first. The chosen-path join groups the distinct sets into candidate clusters,
and exact similarities are then computed within each cluster. Matches are counted in the task that finds them, so
the table of pairs is never materialized, regardless of how many near-duplicates a document has.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from riskloom import storage
from riskloom.arrays import from_matrix, pack_rows, to_list_array
from riskloom.llm.batches import (
    append_columns,
    map_batches,
    iter_sorted_groups,
    to_valid_utf8,
)
from riskloom.llm.chosen_path import SIGNATURE_LENGTH, find_candidate_clusters
from riskloom.llm.components import connected_components, local_connected_components
from riskloom.llm.scratch import Scratch
from riskloom.llm.shingles import ShingleSets
from riskloom.llm.skew import with_group_aggregates
from riskloom.llm.tiles import replicate_into_tiles
from riskloom.sizing import broadcast_if_small

_LINKS_SCHEMA = "set_id bigint, linked_to bigint, n_links bigint"
_CENTER_SAMPLE_SIZE = 15
_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard similarity join.

    Two documents match if their sets of ``n_words``-word shingles have a similarity of at least ``threshold``. A pair
    at the threshold is found with probability ``recall``, and more similar pairs with higher probability. The other
    settings only affect performance: ``bucket_size`` is the number of sets at which a bucket stops being split, and
    ``block_sets`` and ``block_shingles`` size the blocks used for exact comparison.
    """

    n_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 512
    block_sets: int = 512
    block_shingles: int = 500_000

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")


def cluster_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster ``documents`` (doc_id, text), returning doc_id, class_id, class_size and n_links for each document.

    A cluster is a connected component of matching documents, and class_id is its smallest doc_id. n_links counts the
    documents that match this one, including exact duplicates. Every match is verified and the threshold is inclusive.
    Text is tokenized on ASCII whitespace, with only A to Z lowercased.

    Texts with fewer than ``n_words`` words match only their duplicates, and null or blank texts match nothing. Rows
    with a null id are dropped. Duplicate rows count as one document, while different texts with the same id count
    separately. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.filter(col("doc_id").isNotNull()).select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    with Scratch("jaccard-join") as scratch:
        signatures = scratch.write(
            _with_signatures(texts, settings.n_words).drop("text")
        )
        membership = signatures.select("doc_id", "set_id").distinct()
        sets = scratch.write(_distinct_sets(signatures, membership))

        clusters = find_candidate_clusters(
            sets, settings.threshold, settings.recall, settings.bucket_size, scratch
        )
        members = scratch.write(_cluster_members(clusters, sets, texts, settings))
        links = scratch.write(_verify_candidates(members, settings, scratch))

        assignments = membership.join(
            _assign_set_clusters(sets, links, scratch), "set_id", "left"
        )
        singleton_defaults = {
            "class_id": col("doc_id"),
            "class_size": lit(1),
            "n_links": lit(0),
        }
        columns = (
            coalesce(name, value).alias(name)
            for name, value in singleton_defaults.items()
        )
        return storage.checkpoint(assignments.select("doc_id", *columns))


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the rows with the smallest doc_id in each cluster, plus all rows with a null id. Columns are unchanged."""
    assignments = (
        cluster_near_duplicates(documents, settings)
        .groupBy("doc_id")
        .agg(F.max("class_id").alias("class_id"))
    )
    duplicate_ids = assignments.filter(col("class_id") != col("doc_id")).select(
        "doc_id"
    )
    return documents.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").to(
        documents.schema
    )


def _with_signatures(texts: DataFrame, n_words: int) -> DataFrame:
    def compute_signatures(batch: pa.Array) -> list:
        sets = ShingleSets.of(batch, n_words)
        signatures = sets.signatures(SIGNATURE_LENGTH)
        return [
            sets.fingerprints(),
            sets.sizes,
            from_matrix(signatures),
            pack_rows(signatures.astype(np.uint8)),
        ]

    schema = "set_id bigint, n_shingles bigint, signature array<int>, sketch binary"
    return append_columns(
        texts, compute_signatures, [to_valid_utf8()], schema, _SLICE_BYTES
    )


def _distinct_sets(signatures: DataFrame, membership: DataFrame) -> DataFrame:
    """Return each distinct non-empty shingle set with its lowest-id document and its document count."""
    first_doc = F.min(
        struct("doc_id", "text_hash", "n_shingles", "signature", "sketch")
    ).alias("first")
    sets = (
        signatures.filter(col("n_shingles") > 0)
        .groupBy("set_id")
        .agg(first_doc)
        .select("set_id", "first.*")
    )
    return sets.join(
        membership.groupBy("set_id").agg(count("*").alias("copies")), "set_id"
    )


def _cluster_members(
    clusters: DataFrame, sets: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return one representative text per clustered set. ``load`` is the fraction of a block that the set occupies."""
    nodes = clusters.select(
        explode(array("node", "root")).alias("set_id"), col("root").alias("cluster")
    )
    load = greatest(
        lit(1 / settings.block_sets), col("n_shingles") / settings.block_shingles
    )
    # Decimal sums are order-independent, so a retried task produces the same block boundaries.
    load = least(load, lit(0.5)).cast("decimal(8, 7)").alias("load")
    members = nodes.distinct().join(
        sets.select("set_id", "doc_id", "text_hash", "copies", load), "set_id"
    )
    members = with_group_aggregates(
        members,
        ["cluster"],
        ["set_id"],
        n_sets=(F.sum, lit(1)),
        all_load=(F.sum, "load"),
    )
    return texts.join(
        broadcast_if_small(members), ["doc_id", "text_hash"]
    ).dropDuplicates(["set_id"])


def _verify_candidates(
    members: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Verify candidates and return (set_id, linked_to, n_links) rows.

    ``linked_to`` is a set in the same connected component. ``n_links`` is a partial count of matching documents, to be
    summed per set.
    """
    large_clusters = scratch.write(
        _with_core(members.filter(col("all_load") > 1), settings, scratch)
    )
    small_clusters = members.filter(col("all_load") <= 1).withColumns(
        {"is_core": lit(False), "core_load": lit(0)}
    )
    block_counts = ceil(col("all_load") - col("core_load")), ceil("core_load")
    members = small_clusters.unionByName(large_clusters, allowMissingColumns=True)
    tiles = replicate_into_tiles(
        members,
        "cluster",
        col("is_core"),
        *(n.cast("long") for n in block_counts),
        "copies",
        to_valid_utf8().alias("text"),
    )
    core_links = large_clusters.filter("is_core").select(
        "set_id", "core_root", col("core_copies") - col("copies")
    )
    return map_batches(tiles, partial(_compare_tiles, settings), _LINKS_SCHEMA).union(
        core_links
    )


def _with_core(
    members: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Flag each cluster's core: the sets within half the distance threshold of the cluster center.

    The center consists of the shingles found in a majority of sampled members. Jaccard distance satisfies the triangle
    inequality, so all core sets match each other and a dense group of near-duplicates takes linear time. The choice of
    center affects only performance, never the result.
    """

    def compute_shingles(batch: pa.Array) -> list[pa.Array]:
        sets = ShingleSets.of(batch, settings.n_words)
        return [to_list_array(sets.sizes, pa.array(sets.hashes.view(np.int64)))]

    shingled = scratch.write(
        append_columns(
            members, compute_shingles, [to_valid_utf8()], "shingles array<bigint>"
        )
    )
    sample = shingled.filter(
        pmod(xxhash64("set_id"), "n_sets") < _CENTER_SAMPLE_SIZE
    ).repartition("cluster")
    shingle_counts = (
        sample.select("cluster", explode("shingles").alias("shingle"))
        .groupBy("cluster", "shingle")
        .count()
    )
    centers = (
        shingle_counts.join(
            sample.groupBy("cluster").agg(count("*").alias("n_voters")), "cluster"
        )
        .filter(2 * col("count") > col("n_voters"))
        .groupBy("cluster")
        .agg(collect_list("shingle").alias("center"))
    )
    intersection_size = size(array_intersect("shingles", "center"))
    distance = 1 - intersection_size / (
        size("shingles") + size("center") - intersection_size
    )
    is_core = col("center").isNotNull() & (
        distance < (1 - settings.threshold) / 2 - 1e-12
    )
    flagged_members = shingled.join(
        scratch.write(centers), "cluster", "left"
    ).withColumn("is_core", is_core)
    return with_group_aggregates(
        flagged_members.drop("shingles", "center"),
        ["cluster"],
        ["set_id"],
        core_load=(F.sum, when(col("is_core"), col("load")).otherwise(0)),
        core_copies=(F.sum, when(col("is_core"), col("copies"))),
        core_root=(F.min, when(col("is_core"), col("set_id"))),
    )


def _compare_tiles(
    settings: JoinSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in iter_sorted_groups(batches, "tile"):
        columns = zip(*(_compare_tile(settings, tile) for tile in tiles), strict=True)
        yield pa.record_batch(
            [np.concatenate(chunks) for chunks in columns],
            ["set_id", "linked_to", "n_links"],
        )


def _compare_tile(
    settings: JoinSettings, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, blocks, doc_counts = (
        tile[name].to_numpy() for name in ("set_id", "block", "copies")
    )
    n_left = int((blocks == blocks[0]).sum())
    right_start = 0 if tile["is_single"][0].as_py() else n_left
    similarities = ShingleSets.of(tile["text"], settings.n_words).similarities(
        slice(n_left), slice(right_start, None)
    )
    left, right = np.nonzero(similarities >= settings.threshold)
    right += right_start
    left, right = left[left < right], right[left < right]

    n_links = np.bincount(left, doc_counts[right], len(ids)) + np.bincount(
        right, doc_counts[left], len(ids)
    )
    sorted_ids, nodes = np.unique(ids, return_inverse=True)
    roots = sorted_ids[local_connected_components(len(ids), nodes[left], nodes[right])][
        nodes
    ]
    return ids[n_links > 0], roots[n_links > 0], n_links[n_links > 0].astype(np.int64)


def _assign_set_clusters(
    sets: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return class_id, class_size and n_links for each set with at least one match."""
    edges = (
        links.filter(col("linked_to") < col("set_id"))
        .select("set_id", "linked_to")
        .toDF("node", "root")
    )
    roots = connected_components(edges, scratch).withColumnRenamed("node", "set_id")
    link_counts = (
        links.groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots, "set_id", "left")
    )
    matched_sets = (
        sets.select("set_id", "doc_id", "copies")
        .join(link_counts, "set_id", "left")
        .withColumns(
            {
                "n_links": coalesce("n_links", lit(0)) + col("copies") - 1,
                "root": coalesce("root", "set_id"),
            }
        )
        .filter(col("n_links") > 0)
    )
    aggregates = {"class_id": (F.min, "doc_id"), "class_size": (F.sum, "copies")}
    return with_group_aggregates(
        matched_sets, ["root"], ["set_id"], **aggregates
    ).select("set_id", *aggregates, "n_links")

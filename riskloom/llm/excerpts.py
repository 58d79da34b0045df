"""Distributed lookups in hash arrays too large to memory-map on every worker (based on Brants et al., 2007).

Lookup requests are shuffled to the shards instead. Each bundle of texts requests each distinct hash once, so a
frequent word costs no more than a rare one. The bundle receives a subset of the table (an excerpt) that returns the
same results for those hashes as the full table.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from riskloom import storage
from riskloom.arrays import to_list_array
from riskloom.llm.batches import map_batches, run_starts
from riskloom.llm.hash_arrays import HashArrays, hash_to_shard
from riskloom.session import ship_library, get_shuffle_partitions
from riskloom.sizing import create_small_dataframe

BUNDLE_BYTES = 2**22
# A task loads one section of shards at a time: about 200 MB at the default shard size.
SHARDS_PER_SECTION = 32

_REQUEST_SCHEMA = "bundle bigint, table_no bigint, section bigint, hashes array<bigint>"
_RESPONSE_SCHEMA = f"{_REQUEST_SCHEMA}, rows array<bigint>"


class TableSubset:
    """The table entries requested by one bundle."""

    def __init__(self, responses: pa.Table):
        self._hashes = pd.Index(
            pc.list_flatten(responses["hashes"]).to_numpy().view(np.uint64)
        )
        self._rows = (
            pc.list_flatten(responses["rows"]).to_numpy().reshape(len(self._hashes), -1)
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        return self._rows[self._hashes.get_indexer(hashes)]


@dataclass(frozen=True)
class Bundles:
    """Distinct texts in groups of about ``BUNDLE_BYTES``, with their lookup results from ``n_tables`` tables.

    A bundle is a record batch with the columns ``text``, ``digest`` and ``copies`` (the occurrence count).
    """

    texts: DataFrame
    answers: DataFrame
    n_tables: int = 0

    @classmethod
    def of(cls, texts: DataFrame) -> "Bundles":
        """Group a non-null ``text`` column into bundles, deduplicating first so duplicates cannot skew their sizes."""
        distinct_texts = storage.checkpoint(
            texts.groupBy("text").agg(count("*").alias("copies"))
        )
        n_bytes = distinct_texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
        bundle_id = pmod(xxhash64("text"), lit(math.ceil(n_bytes / BUNDLE_BYTES)))
        bundled = distinct_texts.withColumns(
            {"bundle": bundle_id, "digest": digest(col("text"))}
        )
        return cls(
            bundled, create_small_dataframe(texts.sparkSession, [], _RESPONSE_SCHEMA)
        )

    def apply(
        self, func: Callable[..., Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Call ``func(bundle, *excerpts)`` on each bundle and return the rows it yields."""

        def process_bundle(texts: pa.Table, responses: pa.Table) -> pa.Table:
            excerpts = (
                TableSubset(responses.filter(pc.equal(responses["table_no"], table_no)))
                for table_no in table_numbers
            )
            return pa.Table.from_batches(
                list(func(pa.concat_batches(texts.to_batches()), *excerpts))
            )

        ship_library(self.texts.sparkSession)
        table_numbers = range(self.n_tables)
        return (
            self.texts.groupBy("bundle")
            .cogroup(self.answers.groupBy("bundle"))
            .applyInArrow(process_bundle, schema)
        )

    def fetch(
        self, tables: Sequence[HashArrays], wanted: Callable[..., Iterable[np.ndarray]]
    ) -> "Bundles":
        """Fetch a subset of each table for every bundle.

        ``wanted(bundle, *excerpts)`` must provide one non-empty array of hashes per table.
        """
        tables_by_number = dict(enumerate(tables, self.n_tables))
        requests = self.apply(
            partial(_build_lookup_requests, tables_by_number, wanted), _REQUEST_SCHEMA
        )
        # Salt the partition key so that several tasks serve each section when there are fewer sections than tasks.
        n_sections = sum(
            math.ceil(table.n_shards / SHARDS_PER_SECTION) for table in tables
        )
        salt = col("bundle") % math.ceil(
            get_shuffle_partitions(requests.sparkSession) / n_sections
        )
        partitioned = requests.repartition(
            "table_no", "section", salt
        ).sortWithinPartitions("table_no", "section")
        responses = map_batches(
            partitioned,
            partial(_serve_lookup_requests, tables_by_number),
            _RESPONSE_SCHEMA,
        )
        return Bundles(
            self.texts, self.answers.union(responses), self.n_tables + len(tables)
        )


def digest(text: Column) -> Column:
    """Return the SHA-256 digest used as the join key between bundle results and their source texts."""
    return unhex(sha2(text, 256))


def _build_lookup_requests(
    tables: dict[int, HashArrays],
    wanted: Callable,
    bundle: pa.RecordBatch,
    *excerpts: TableSubset,
) -> Iterator[pa.RecordBatch]:
    for (table_no, table), hashes in zip(
        tables.items(), wanted(bundle, *excerpts), strict=True
    ):
        hashes = pd.unique(hashes)
        sections = hash_to_shard(hashes, table.n_shards) // SHARDS_PER_SECTION
        order = np.argsort(sections, kind="stable")
        starts = run_starts(sections[order])
        yield pa.record_batch(
            {
                "bundle": np.full(len(starts), bundle["bundle"][0].as_py()),
                "table_no": np.full(len(starts), table_no),
                "section": sections[order[starts]].astype(np.int64),
                "hashes": to_list_array(
                    np.diff(starts, append=len(order)),
                    pa.array(hashes[order].view(np.int64)),
                ),
            }
        )


def _serve_lookup_requests(
    tables: dict[int, HashArrays], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=1)
    def open_table(table_no: int, _section: int) -> HashArrays:
        return tables[table_no].reopened()

    for batch in batches:
        table_numbers = batch["table_no"].to_numpy()
        sections = batch["section"].to_numpy()
        for start, stop in pairwise(
            [*run_starts(table_numbers << 32 | sections).tolist(), len(batch)]
        ):
            requests = batch[start:stop]
            table = open_table(table_numbers[start], sections[start])
            rows = table.look_up(
                requests["hashes"].flatten().to_numpy().view(np.uint64)
            )
            sizes = (
                pc.list_value_length(requests["hashes"]).to_numpy() * table.n_columns
            )
            yield requests.append_column(
                "rows", to_list_array(sizes, pa.array(rows.ravel()))
            )

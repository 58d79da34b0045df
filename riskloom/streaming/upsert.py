"""A merge-on-read Parquet table with exactly-once streaming upserts.

Parquet does not support in-place updates, and rewriting a large table for each micro-batch would be too expensive.
Instead, each batch writes a directory of changed rows, and reads deduplicate to the latest row per key. Periodically,
a batch compacts the table into a full snapshot, after which older directories are no longer read.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from riskloom import storage
from riskloom.operators.versions import get_latest_per_key

BATCHES_PER_SNAPSHOT = 32

_FOLDER_NAME = re.compile(r"(\d{12})-(snapshot|changes)")


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the latest row per key, ordered by the ``newest_by`` columns with batch ID as the tiebreaker."""

    path: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    batches_per_snapshot: int = BATCHES_PER_SNAPSHOT

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a ``foreachBatch`` micro-batch. Idempotent: a replayed batch overwrites only its own directory."""
        df = batch_df.withColumn("_batch_id", lit(batch_id).cast("long"))
        write_type = "changes"
        if batch_id % self.batches_per_snapshot == 0:
            previous_folders = self._live_folders(
                batch_df.sparkSession, before=batch_id
            )
            df = df.unionByName(self._scan(batch_df.sparkSession, previous_folders))
            write_type = "snapshot"
        self._newest(df).write.parquet(
            f"{self.path}/{batch_id:012}-{write_type}", mode="overwrite"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        folders = self._live_folders(spark)
        df = self._scan(spark, folders)
        return (self._newest(df) if len(folders) > 1 else df).drop("_batch_id")

    def _live_folders(
        self, spark: SparkSession, before: float = float("inf")
    ) -> list[str]:
        """Return the paths of the latest committed snapshot and the changes committed after it."""
        folders = []
        for name in reversed(storage.list_folder(spark, self.path)):
            match = _FOLDER_NAME.fullmatch(name)
            if (
                match
                and int(match[1]) < before
                and storage.is_complete(spark, f"{self.path}/{name}")
            ):
                folders.append(f"{self.path}/{name}")
                if match[2] == "snapshot":
                    break
        return folders

    def _scan(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        return spark.read.schema(
            StructType([*self.schema, StructField("_batch_id", LongType())])
        ).parquet(*folders)

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, (*self.newest_by, "_batch_id"))

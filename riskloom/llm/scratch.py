"""Intermediate job tables, written to shared storage so that they survive executor loss."""

from pyspark.sql import DataFrame

from riskloom import storage


class Scratch:
    """Context manager that checkpoints DataFrames to truncate their lineage and deletes the checkpoints on exit."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._tables: list[storage.IterationCheckpoint] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        while self._tables:
            self._tables.pop().discard()

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new checkpoint directory and return the DataFrame read back from it."""
        self._tables.append(storage.IterationCheckpoint(df.sparkSession, self._purpose))
        return self._tables[-1].replace(df)

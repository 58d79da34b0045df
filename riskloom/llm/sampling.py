"""Size-bounded sampling of labelled rows for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest hash of ``key``, independent of partitioning.

    Rows very unlikely to be selected are filtered out first, so that each partition does not send ``max_rows`` rows.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    candidates = df.filter(xxhash64(key) / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy(xxhash64(key), key).limit(max_rows)

"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordering by ``order_columns`` descending.

    Spark also applies the one-row window group limit before the shuffle, so hot keys do not cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_columns))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )

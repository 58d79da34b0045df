"""Per-group aggregates that use salting to handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, pmod, xxhash64

from riskloom.session import get_shuffle_partitions

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: Sequence[str], **aggs: AggregateSpec
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task.

    Each aggregate is a (function, column) pair, where the function is ``F.sum``, ``F.min`` or ``F.max``. Groups are
    salted by ``salt_by``, so only one partial aggregate per salt has to be merged. Keys must not be null.
    """
    salted = rows.withColumn(
        "salt", pmod(xxhash64(*salt_by), lit(get_shuffle_partitions(rows.sparkSession)))
    )
    partials = salted.groupBy(*keys, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    group_window = Window.partitionBy(*keys)
    merged = partials.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(merged, [*keys, "salt"]).drop("salt")

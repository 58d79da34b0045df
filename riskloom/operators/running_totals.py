"""Running totals over groups of any size.

A window partitioned by label or by model is skewed: one task processes a large share of all rows. Instead,
each group is range-partitioned and the window runs within each range. A summary table with one row per
range supplies the offset from the preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom import storage

# Largest window partition, in rows, that a single task should process.
MAX_WINDOW_ROWS = 1_000_000


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column, measures: Sequence[str]
) -> DataFrame:
    """Add ``running_<m>``, ``total_<m>`` and ``next_<m>`` for each measure, per group of non-null keys.

    The running total includes the current row, and ``next_<m>`` is the measure's value in the next row.
    ``order_by`` must be unique within a group. Range boundaries are sampled from the data, so partitions stay
    balanced regardless of skew in the keys or values.
    """
    # Range boundaries are sampled, so checkpoint to ensure both downstream reads see the same partitioning.
    partitioned = storage.checkpoint(
        df.repartitionByRange(*keys, order_by)
        .sortWithinPartitions(*keys, order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _position",
        )
    )
    if partitioned.rdd.getNumPartitions() == 1:
        totals = running_totals_of_small_groups(
            partitioned, keys, "_position", measures
        )
    else:
        totals = running_totals_by_range(
            partitioned, keys, "_range", "_position", measures
        )
    return totals.drop("_range", "_position")


def running_totals_of_small_groups(
    df: DataFrame, keys: Sequence[str], order_column: str, measures: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` with a plain window, for groups known to fit in a single task."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order_column}"
    window_exprs = []
    for name in measures:
        window_exprs += [
            f"sum({name}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS running_{name}",
            f"sum({name}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total_{name}",
            f"lead({name}) OVER ({window}) AS next_{name}",
        ]
    return df.selectExpr("*", *window_exprs)


def running_totals_by_range(
    df: DataFrame,
    keys: Sequence[str],
    range_column: str,
    order_column: str,
    measures: Sequence[str],
) -> DataFrame:
    """Compute ``running_totals`` using an existing range column.

    ``range_column`` must have bounded cardinality and be non-decreasing in ``order_column``.
    """
    range_totals = df.groupBy(*keys, range_column).agg(
        *(expr(f"sum({name}) AS {name}") for name in measures),
        *(expr(f"min_by({name}, {order_column}) AS first_{name}") for name in measures),
    )
    offset_exprs, output_columns = [], {}
    for name in measures:
        offset_exprs += [
            f"running_{name} - {name} AS _before_{name}",
            f"total_{name} AS _total_{name}",
            f"next_first_{name} AS _after_{name}",
        ]
        output_columns[f"running_{name}"] = expr(f"_before_{name} + running_{name}")
        output_columns[f"total_{name}"] = expr(f"_total_{name}")
        output_columns[f"next_{name}"] = expr(f"coalesce(next_{name}, _after_{name})")
    across_ranges = running_totals_of_small_groups(
        range_totals, keys, range_column, range_totals.columns[len(keys) + 1 :]
    )

    # The join and the window use the same keys, so the rows are shuffled only once.
    range_keys = [*keys, range_column]
    joined = df.join(across_ranges.selectExpr(*range_keys, *offset_exprs), range_keys)
    within_ranges = running_totals_of_small_groups(
        joined, range_keys, order_column, measures
    )
    return within_ranges.withColumns(output_columns).select(
        *df.columns, *output_columns
    )

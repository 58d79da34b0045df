"""Counts, moments and quantiles of grouped values.

Spark's exact ``percentile`` keeps every distinct value of a group in one task's memory. ``summarize`` computes
exact quantiles in two passes instead: the first counts the values in narrow buckets, and the second ranks only
the values in the few buckets that contain a target rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from riskloom.functions.buckets import magnitude_bucket
from riskloom.operators import column_buckets
from riskloom.operators.running_totals import (
    MAX_WINDOW_ROWS,
    running_totals,
    running_totals_of_small_groups,
)
from riskloom.sizing import (
    collect_bounded,
    materialize_and_check_size,
    create_small_dataframe,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def unpivot_columns(
    table: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into (``keep``..., column_name, value) rows, casting the values to double."""
    numeric_df = table.selectExpr(
        *keep, *(f"double(`{name}`) AS `{name}`" for name in columns)
    )
    return numeric_df.unpivot(list(keep), None, "column_name", "value")


def summarize(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact statistics of the ``value`` column per group of non-null keys.

    The result has n, n_missing, mean, squares (the sum of squared deviations), minimum, maximum and the
    named quantiles. Quantile q is interpolated linearly at position q(n - 1) of the sorted values.
    """
    bucketed = df.select(*keys, "value", magnitude_bucket(col("value")).alias("bucket"))
    bucket_stats = bucketed.groupBy(*keys, "bucket").agg(
        count("*").alias("n_rows"),
        count("value").alias("size"),
        F.sum("value").alias("total"),
        var_pop("value").alias("variance"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    moments, is_small = materialize_and_check_size(
        _moments_and_quantile_buckets(bucket_stats, keys, quantiles)
    )
    return _with_quantiles(
        moments, is_small, bucketed.withColumn("copies", lit(1)), keys, quantiles
    )


def summarize_columns(
    table: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``summarize`` statistics per column_name without unpivoting the table."""
    numeric_df = table.selectExpr(
        *(f"double(`{name}`) AS `{name}`" for name in columns)
    )
    keys = ["column_name"]
    bucket_stats = column_buckets.bucket_moments(numeric_df)
    moments, is_small = materialize_and_check_size(
        _moments_and_quantile_buckets(bucket_stats, keys, quantiles)
    )
    target_buckets = dict(
        collect_bounded(moments.select("column_name", "wanted.bucket"), "columns")
    )
    return _with_quantiles(
        moments,
        is_small,
        column_buckets.count_values_in_buckets(numeric_df, target_buckets),
        keys,
        quantiles,
    )


def _with_quantiles(
    moments: DataFrame,
    is_small: bool,
    bucketed: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Add quantiles by ranking the values in the target buckets. Rows of ``bucketed`` are weighted by ``copies``."""
    target_buckets = moments.select(*keys, "n", inline("wanted"))
    candidates = (
        bucketed.join(
            broadcast(target_buckets) if is_small else target_buckets, [*keys, "bucket"]
        )
        .groupBy(*keys, "bucket", "n", "before", "value")
        .agg(F.sum("copies").alias("size"))
    )
    if moments.filter(f"most_candidates > {MAX_WINDOW_ROWS}").isEmpty():
        ranked = running_totals_of_small_groups(
            candidates, [*keys, "bucket"], "value", ["size"]
        )
    else:
        ranked = running_totals(candidates, [*keys, "bucket"], col("value"), ["size"])
    quantile_values = (
        ranked.withColumn("before", expr("before + running_size - size"))
        .groupBy(*keys, "n")
        .agg(
            *(
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
    )
    summary = quantile_values.join(moments, [*keys, "n"]).unionByName(
        moments.filter("n = 0"), allowMissingColumns=True
    )
    return summary.drop("wanted", "most_candidates")


def summarize_approximately(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``summarize`` statistics in a single scan, with approximate quantiles and an approximate n_distinct."""
    value_hash = when(isnotnull("value"), xxhash64("value"))
    summary = df.groupBy(*keys).agg(
        count("value").alias("n"),
        count_if(isnull("value")).alias("n_missing"),
        hll_sketch_estimate(hll_sketch_agg(value_hash, _DISTINCT_SKETCH_BITS)).alias(
            "n_distinct"
        ),
        avg("value").alias("mean"),
        (var_pop("value") * count("value")).alias("squares"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        percentile_approx("value", list(quantiles.values()), SKETCH_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_columns = {
        name: get("quantiles", index) for index, name in enumerate(quantiles)
    }
    return summary.withColumns(quantile_columns).drop("quantiles")


def fill_missing_summaries(
    summary: DataFrame, columns: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Ensure every column has a summary row, even for an empty table: 0 in ``count_columns`` and null elsewhere."""
    column_names = create_small_dataframe(
        summary.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return column_names.join(summary, "column_name", "left").fillna(
        0, list(count_columns)
    )


def sample_deviation() -> Column:
    """Return the sample standard deviation of a summary row, or null for fewer than two values."""
    return expr(
        "CASE WHEN n < 2 THEN NULL WHEN minimum = maximum THEN 0D ELSE sqrt(squares / (n - 1)) END"
    )


def _moments_and_quantile_buckets(
    bucket_stats: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's moments and the buckets containing a target rank, each with its count of preceding values."""
    cumulative_window = Window.partitionBy(*keys).orderBy("bucket")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offsets = bucket_stats.withColumns(
        {
            "before": F.sum("size").over(cumulative_window) - col("size"),
            "n": F.sum("size").over(group_window),
            "mean": try_divide(
                F.sum("total").over(group_window), F.sum("size").over(group_window)
            ),
        }
    )
    is_target = " OR ".join(
        _contains_quantile_sql(side, quantile)
        for quantile in quantiles.values()
        for side in ("floor", "ceil")
    )
    return bucket_offsets.groupBy(*keys, "n", "mean").agg(
        expr("sum(n_rows - size) AS n_missing"),
        expr(
            "sum(size * (variance + pow(try_divide(total, size) - mean, 2))) AS squares"
        ),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
        expr(
            f"collect_list(struct(bucket, before)) FILTER (WHERE {is_target}) AS wanted"
        ),
        expr(
            f"max(IF(minimum < maximum, size, 1)) FILTER (WHERE {is_target}) AS most_candidates"
        ),
    )


def _contains_quantile_sql(side: str, quantile: float) -> str:
    """Build a SQL predicate testing whether the quantile's floor or ceil rank is in ``[before, before + size)``."""
    return f"{side}({quantile}D * (n - 1)) BETWEEN before AND before + size - 1"


def _interpolate_quantile(quantile: float) -> Column:
    lower, upper = (
        f"max(IF({_contains_quantile_sql(side, quantile)}, value, NULL))"
        for side in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * ({quantile}D * (n - 1) % 1)")

"""Aggregations for the exploratory charts: summary statistics, class balance, box plots and densities."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from riskloom.functions.formatting import format_percent
from riskloom.operators import summaries
from riskloom.sizing import broadcast_if_small

# The density grid extends this many bandwidths beyond the data range.
_DENSITY_MARGIN = 2

# Beyond this many bandwidths, the Gaussian kernel underflows to 0 in double precision.
_KERNEL_RADIUS = 39

_NEGLIGIBLE_DENSITY = 1e-30
_IQR_MULTIPLIER = 1.5


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    summary_df = summaries.summarize(
        summaries.unpivot_columns(df, columns), ["column_name"], summaries.QUARTILES
    )
    return summaries.fill_missing_summaries(
        summary_df, columns, ["n", "n_missing"]
    ).select(
        "column_name",
        "n",
        "n_missing",
        "mean",
        summaries.sample_deviation().alias("stddev"),
        "minimum",
        *summaries.QUARTILES,
        "maximum",
    )


def describe_approximately(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns in one scan: exact count, mean, min and max, with approximate quartiles and distinct counts."""
    values_df = summaries.unpivot_columns(df, columns)
    summary_df = summaries.summarize_approximately(
        values_df, ["column_name"], summaries.QUARTILES
    )
    return summaries.fill_missing_summaries(
        summary_df, columns, ["n", "n_distinct"]
    ).select(
        "column_name",
        "n",
        "n_distinct",
        "mean",
        "minimum",
        *summaries.QUARTILES,
        "maximum",
    )


def class_distribution(accounts_df: DataFrame) -> DataFrame:
    """Return the count and percentage of accounts for each label."""
    counts_df = accounts_df.groupBy("label").agg(count("*").alias("n"))
    distribution_df = counts_df.withColumn(
        "share_pct", 100 * col("n") / counts_df.select(F.sum("n")).scalar()
    )
    return distribution_df.withColumn("share_text", format_percent(col("share_pct"), 1))


def risk_indicators(accounts_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot credit limit (in thousands), latest status and latest payment into (label, column_name, value) rows."""
    scaled_df = accounts_df.withColumn("limit_bal", col("limit_bal") / 1000)
    return summaries.unpivot_columns(
        scaled_df, ("limit_bal", "pay_0", "pay_amt1"), (*keep, "label")
    )


def quartiles_by_label(values_df: DataFrame) -> DataFrame:
    """Compute exact summary statistics per label and column, reusable by ``stats_by_label`` and ``box_stats``."""
    return summaries.summarize(values_df, ["label", "column_name"], summaries.QUARTILES)


def stats_by_label(
    values_df: DataFrame, quartiles_df: DataFrame | None = None
) -> DataFrame:
    """Return the count, mean, median and upper quartile per label and column."""
    quartiles_df = (
        quartiles_by_label(values_df) if quartiles_df is None else quartiles_df
    )
    return quartiles_df.select("label", "column_name", "n", "mean", "median", "q3")


def box_stats(values_df: DataFrame, quartiles_df: DataFrame | None = None) -> DataFrame:
    """Compute quartiles, whiskers (min and max within the IQR fences) and outlier counts per label and column."""
    return (
        _with_fences(values_df, quartiles_df)
        .groupBy("label", "column_name", "n", *summaries.QUARTILES)
        .agg(
            expr(
                "least(q1, min(value) FILTER (WHERE value >= low_fence)) AS whisker_low"
            ),
            expr(
                "greatest(q3, max(value) FILTER (WHERE value <= high_fence)) AS whisker_high"
            ),
            expr("count_if(value < low_fence) AS n_low"),
            expr("count_if(value > high_fence) AS n_high"),
        )
    )


def box_outliers(values_df: DataFrame) -> DataFrame:
    """Return the values outside the IQR fences for their label and column, flagged as low or high."""
    outliers_df = _with_fences(values_df).filter(
        "value < low_fence OR value > high_fence"
    )
    return outliers_df.selectExpr(
        *values_df.columns, "IF(value < low_fence, 'low', 'high') AS side"
    )


def density_by_label(
    accounts_df: DataFrame, column: str, n_points: int = 100
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of the column per label, using Scott's rule for the bandwidth.

    Duplicate values are pre-aggregated, and each kernel is evaluated only at grid points within its cutoff radius.
    Labels with fewer than two distinct values are omitted.
    """
    values_df = accounts_df.select(
        "label", col(column).cast("double").alias("value")
    ).dropna()
    stats_df = values_df.groupBy("label").agg(
        count("*").alias("n"),
        expr("stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    grids_df = stats_df.filter(
        "low < high AND bandwidth > 0 AND bandwidth < double('inf')"
    ).selectExpr(
        "label",
        "n",
        "bandwidth",
        f"low - {_DENSITY_MARGIN} * bandwidth AS start",
        f"(high - low + {2 * _DENSITY_MARGIN} * bandwidth) / {n_points - 1} AS step",
    )
    grids_df = broadcast_if_small(grids_df)

    first_point, last_point = (
        f"(value - start {sign} {_KERNEL_RADIUS} * bandwidth) / step" for sign in "-+"
    )
    point_range_expr = f"sequence(int(greatest(floor({first_point}), 0)), int(least(ceil({last_point}), {n_points - 1})))"
    kernels_df = (
        values_df.groupBy("label", "value")
        .count()
        .join(grids_df, "label")
        .withColumn("point_no", explode(expr(point_range_expr)))
        .withColumn("distance", expr("(start + point_no * step - value) / bandwidth"))
        .selectExpr(
            *grids_df.columns,
            "point_no",
            "count * exp(-distance * distance / 2) AS mass",
        )
    )
    grid_points_df = grids_df.selectExpr(
        "*", f"explode(sequence(0, {n_points - 1})) AS point_no", "0D AS mass"
    )
    density = F.sum("mass") / (col("n") * col("bandwidth") * math.sqrt(2 * math.pi))
    density_df = (
        kernels_df.unionByName(grid_points_df)
        .groupBy(*grids_df.columns, "point_no")
        .agg(density.alias("density"))
    )
    return density_df.selectExpr(
        "label",
        "point_no",
        "start + point_no * step AS amount",
        f"IF(density < {_NEGLIGIBLE_DENSITY}, 0D, density) AS density",
        "bandwidth",
    )


def _with_fences(
    values_df: DataFrame, quartiles_df: DataFrame | None = None
) -> DataFrame:
    non_null_df = values_df.filter("value IS NOT NULL")
    quartiles_df = (
        quartiles_by_label(non_null_df) if quartiles_df is None else quartiles_df
    )
    fences_df = quartiles_df.selectExpr(
        "label",
        "column_name",
        "n",
        *summaries.QUARTILES,
        f"q1 - {_IQR_MULTIPLIER}D * (q3 - q1) AS low_fence",
        f"q3 + {_IQR_MULTIPLIER}D * (q3 - q1) AS high_fence",
    )
    return non_null_df.join(broadcast_if_small(fences_df), ["label", "column_name"])

"""Pearson correlations over pairwise-complete rows, where both columns have a value.

A correlation is null if there are fewer than two such rows, or if either column is constant across them.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, nanvl, row_number, try_divide

from riskloom.functions.formatting import format_decimal
from riskloom.operators import summaries
from riskloom.session import ship_library

# For the ordered pair (a, b): statistics of column a over pairwise-complete rows, and the sum of cross-products.
_MOMENTS = ("n", "mean", "squares", "products", "low", "high")


def anchor_correlation_stats(
    df: DataFrame, columns: Sequence[str], anchors: Sequence[str]
) -> DataFrame:
    """Compute n_<anchor> and abs_corr_<anchor> per column_name for each anchor column, in a single scan."""
    anchor_columns = {
        f"_anchor{i}": nanvl(col(name).cast("double"), lit(None))
        for i, name in enumerate(anchors)
    }
    unpivoted = summaries.unpivot_columns(
        df.withColumns(anchor_columns), columns, list(anchor_columns)
    ).dropna(subset="value")
    aggregates = []
    for anchor, alias in zip(anchors, anchor_columns):
        value = f"IF({alias} IS NULL, NULL, value)"
        abs_corr = f"""
            CASE WHEN min({value}) < max({value}) AND min({alias}) < max({alias})
            THEN least(abs(try_divide(covar_pop(value, {alias}), stddev_pop({value}) * stddev_pop({alias}))), 1D) END
        """
        aggregates += [
            count(alias).alias(f"n_{anchor}"),
            expr(abs_corr).alias(f"abs_corr_{anchor}"),
        ]
    return unpivoted.groupBy("column_name").agg(*aggregates)


def anchor_correlations(
    df: DataFrame,
    columns: Sequence[str],
    anchor: str,
    corr_stats: DataFrame | None = None,
) -> DataFrame:
    """Rank columns by absolute correlation with the anchor, returning (column_name, n, abs_corr, corr_rank).

    Pass the output of ``anchor_correlation_stats`` as ``corr_stats`` to avoid rescanning the input.
    """
    corr_stats = (
        anchor_correlation_stats(df, columns, [anchor])
        if corr_stats is None
        else corr_stats
    )
    anchor_stats = corr_stats.select(
        "column_name",
        *(col(f"{name}_{anchor}").alias(name) for name in ("n", "abs_corr")),
    )
    # The window holds only one row per column. Rounding treats floating-point differences as ties.
    rank_window = Window.orderBy(
        F.round("abs_corr", 9).desc_nulls_last(), "column_name"
    )
    filled_stats = summaries.fill_missing_summaries(anchor_stats, columns, ["n"])
    return filled_stats.withColumn("corr_rank", row_number().over(rank_window))


def label_correlations(
    df: DataFrame, columns: Sequence[str], corr_stats: DataFrame | None = None
) -> DataFrame:
    """Compute ``anchor_correlations`` against the label and add corr_text for display."""
    ranked = anchor_correlations(df, columns, "label", corr_stats)
    return ranked.withColumn("corr_text", format_decimal(col("abs_corr"), 4))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute (column_a, column_b, n, r) for every ordered pair of columns in a single scan.

    Hundreds of SQL aggregates would disable whole-stage code generation. Instead, each partition is reduced to
    central moments using matrix products, and Spark merges those per pair.
    """
    ship_library(df.sparkSession)
    names = list(columns)
    schema = (
        "column_a string, column_b string, n double, products double, "
        + ", ".join(
            f"{moment}_{side} double"
            for moment in ("mean", "squares", "low", "high")
            for side in "ab"
        )
    )
    doubles_df = df.selectExpr(*(f"double(`{name}`) AS `{name}`" for name in names))
    # Append an all-null row so that empty input still yields every pair. It does not affect the moments.
    padded = doubles_df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
    partials = padded.mapInArrow(
        lambda batches: _partition_moments(batches, names), schema
    )

    pair_window = Window.partitionBy("column_a", "column_b")
    for side in "ab":
        pooled_mean = try_divide(
            F.sum(expr(f"n * mean_{side}")).over(pair_window),
            F.sum("n").over(pair_window),
        )
        partials = partials.withColumn(
            f"shift_{side}", col(f"mean_{side}") - pooled_mean
        )
    norm_a, norm_b = (
        f"sqrt(sum(squares_{side} + n * shift_{side} * shift_{side}))" for side in "ab"
    )
    r = f"try_divide(sum(products + n * shift_a * shift_b), {norm_a} * {norm_b})"
    is_defined = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    upper_triangle = partials.groupBy("column_a", "column_b").agg(
        expr("bigint(sum(n)) AS n"),
        expr(
            f"IF({is_defined}, IF(column_a = column_b, 1D, greatest(least({r}, 1D), -1D)), NULL) AS r"
        ),
    )
    symmetric_pairs = "array(struct(column_a, column_b), struct(column_b AS column_a, column_a AS column_b))"
    return upper_triangle.selectExpr(
        f"inline(array_distinct({symmetric_pairs}))", "n", "r"
    )


def _partition_moments(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    moments = _moments_with_nulls(np.empty((0, len(names))))
    for batch in batches:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        has_null = np.isnan(values).any(axis=1)
        moments = _merge_moments(moments, _moments_with_nulls(values[has_null]))
        if not has_null.all():
            moments = _merge_moments(moments, _moments_without_nulls(values[~has_null]))

    a, b = np.triu_indices(len(names))
    columns = {"column_a": np.take(names, a), "column_b": np.take(names, b)}
    columns |= {moment: moments[moment][a, b] for moment in ("n", "products")}
    for moment in ("mean", "squares", "low", "high"):
        columns |= {
            f"{moment}_a": moments[moment][a, b],
            f"{moment}_b": moments[moment][b, a],
        }
    yield pa.record_batch(columns)


def _moments_without_nulls(values: np.ndarray) -> dict[str, np.ndarray]:
    mean = values.mean(axis=0)
    centred = values - mean
    products = centred.T @ centred
    column_stats = {
        "mean": mean,
        "squares": products.diagonal(),
        "low": values.min(0),
        "high": values.max(0),
    }
    return {"n": len(values), "products": products} | {
        name: stat[:, None] for name, stat in column_stats.items()
    }


def _moments_with_nulls(values: np.ndarray) -> dict[str, np.ndarray]:
    n_columns = values.shape[1]
    moments = {name: np.zeros((n_columns, n_columns)) for name in _MOMENTS}
    not_null = ~np.isnan(values)
    moments["n"] = not_null.T.astype(float) @ not_null
    moments["mean"] = (
        np.where(not_null, values, 0).T @ not_null / np.maximum(moments["n"], 1)
    )
    for b in range(n_columns):
        rows_with_b = values[not_null[:, b]]
        centred = np.where(
            np.isnan(rows_with_b), 0, rows_with_b - moments["mean"][:, b]
        )
        moments["squares"][:, b] = np.einsum("ra,ra->a", centred, centred)
        moments["products"][:, b] = np.einsum(
            "ra,ra->a", centred, rows_with_b[:, [b]] - moments["mean"][b]
        )
        moments["low"][:, b] = np.fmin.reduce(rows_with_b, axis=0, initial=np.inf)
        moments["high"][:, b] = np.fmax.reduce(rows_with_b, axis=0, initial=-np.inf)
    return moments


def _merge_moments(
    left: dict[str, np.ndarray], right: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque 1979)."""
    n = left["n"] + right["n"]
    right_weight = right["n"] / np.maximum(n, 1)
    delta = right["mean"] - left["mean"]
    return {
        "n": n,
        "mean": left["mean"] + delta * right_weight,
        "squares": left["squares"]
        + right["squares"]
        + left["n"] * right_weight * delta * delta,
        "products": left["products"]
        + right["products"]
        + left["n"] * right_weight * delta * delta.T,
        "low": np.minimum(left["low"], right["low"]),
        "high": np.maximum(left["high"], right["high"]),
    }

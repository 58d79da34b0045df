"""Distribution drift from a baseline, measured by the population stability index (PSI) over baseline deciles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    ln,
    map_from_entries,
    struct,
    transform,
    try_element_at,
)

from riskloom import storage
from riskloom.functions import literals
from riskloom.operators.running_totals import running_totals
from riskloom.operators.summaries import unpivot_columns
from riskloom.sizing import collect_bounded, create_small_dataframe

_N_QUANTILE_BINS = 10
_NULL_BIN = -1


def stability_index(
    baseline: DataFrame, observed: DataFrame, variables: Sequence[str], period: str
) -> DataFrame:
    """Return (period, variable, n, n_missing, n_bins, psi) for each period of ``observed``.

    A variable's bin edges are the baseline's distinct exact deciles, with a separate bin for nulls. Additive
    smoothing of 0.5 per bin keeps the proportions of empty bins nonzero. Each table is scanned once.
    """
    edges, baseline_counts = _baseline_bins(baseline, variables)
    binned = observed.selectExpr(
        period,
        *(f"{_bin_index_sql(name, edges[name])} AS {name}" for name in variables),
    )
    histograms = (
        binned.unpivot(period, None, "variable", "bin")
        .groupBy(period, "variable", "bin")
        .count()
        .groupBy(period, "variable")
        .agg(
            F.sum("count").alias("n"),
            map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
        )
    )
    rows = [
        (
            name,
            baseline_counts[name],
            sum(baseline_counts[name]),
            len(baseline_counts[name]),
        )
        for name in variables
    ]
    expected = create_small_dataframe(
        baseline.sparkSession,
        rows,
        "variable string, sizes array<bigint>, m bigint, n_bins int",
    )

    def get_observed_count(bin_no: Column) -> Column:
        return coalesce(try_element_at("counts", bin_no), lit(0))

    def compute_psi_term(baseline_count: Column, index: Column) -> Column:
        observed_share = (get_observed_count(index + _NULL_BIN) + 0.5) / (
            col("n") + 0.5 * col("n_bins")
        )
        expected_share = (baseline_count + 0.5) / (col("m") + 0.5 * col("n_bins"))
        return (observed_share - expected_share) * ln(observed_share / expected_share)

    psi = aggregate(
        transform("sizes", compute_psi_term), lit(0.0), lambda acc, x: acc + x
    )
    return histograms.join(broadcast(expected), "variable").select(
        period,
        "variable",
        "n",
        get_observed_count(lit(_NULL_BIN)).alias("n_missing"),
        "n_bins",
        psi.alias("psi"),
    )


def _baseline_bins(
    baseline: DataFrame, variables: Sequence[str]
) -> tuple[Mapping[str, list], Mapping[str, list]]:
    """Return each variable's bin edges and row counts per bin, with the null bin first."""
    counts = storage.checkpoint(
        unpivot_columns(baseline, variables).groupBy("column_name", "value").count()
    )
    cumulative = running_totals(
        counts.filter("value IS NOT NULL"), ["column_name"], col("value"), ["count"]
    )
    ranks = (
        f"({decile} * total_count + {_N_QUANTILE_BINS - 1}) DIV {_N_QUANTILE_BINS}"
        for decile in range(1, _N_QUANTILE_BINS)
    )
    is_edge = " OR ".join(
        f"{rank} BETWEEN running_count - count + 1 AND running_count" for rank in ranks
    )
    edge_rows = sorted(
        collect_bounded(
            cumulative.filter(is_edge).select("column_name", "value", "running_count"),
            "edges",
        )
    )
    totals = counts.groupBy(struct("column_name", isnull("value"))).sum("count")
    totals = {tuple(key): total for key, total in collect_bounded(totals, "variables")}

    edges, bin_counts = {}, {}
    for name in variables:
        edges[name] = [row.value for row in edge_rows if row.column_name == name]
        end_ranks = [
            *(row.running_count for row in edge_rows if row.column_name == name),
            totals.get((name, False), 0),
        ]
        bin_counts[name] = [
            totals.get((name, True), 0),
            *(end - start for start, end in zip([0, *end_ranks], end_ranks)),
        ]
    return edges, bin_counts


def _bin_index_sql(name: str, edges: Sequence[float]) -> str:
    edge_terms = "".join(f" + int({name} > {literals.double(edge)})" for edge in edges)
    return f"IF({name} IS NULL, {_NULL_BIN}, 0{edge_terms})"

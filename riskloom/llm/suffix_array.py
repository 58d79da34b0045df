"""Distributed suffix array and longest common prefix (LCP) construction by prefix doubling (Manber and Myers, 1993).

The input has one row per symbol in a set of strings: the ``keys`` columns, a ``position`` that increments along the
string, the 64-bit ``symbol``, the string's ``length``, and ``remaining``, the length of the suffix starting here.
Strings may share keys as long as their positions differ. The implementation uses only DataFrame functions.

A *name* at level j is the lexicographic name of a suffix's first 2^j symbols: names compare as those prefixes do.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    struct,
    when,
    zip_with,
)

from riskloom.llm.scratch import Scratch
from riskloom.session import get_shuffle_partitions
from riskloom.sizing import collect_bounded

_END_OF_STRING = -(2**63)
# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33
# Each round of probes resolves this many bits of the LCP length.
_PROBE_BITS = 5


def suffix_array(
    symbols: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add each suffix's zero-based ``rank`` and ``lcp``, the length of its common prefix with the preceding suffix.

    A suffix sorts before any longer suffix that it is a prefix of. Ties are broken by keys and position.
    """
    initial = symbols.withColumns({"name": col("symbol"), "names": array("symbol")})
    initial = scratch.write(_with_next_prefix_name(initial, keys, 1))
    max_length = initial.agg(F.max("length")).first()[0] or 0
    suffixes = _with_global_rank(
        _run_prefix_doubling(initial, keys, max_length, scratch),
        ["names", *keys, "position"],
        scratch,
    )

    pairs = scratch.write(_with_lcp_bounds(suffixes, keys))
    for level in reversed(range(0, (max_length // 2).bit_length(), _PROBE_BITS)):
        pairs = scratch.write(_narrow_lcp_bounds(pairs, suffixes, keys, level))
    return pairs.select(*symbols.columns, "rank", "lcp")


def _run_prefix_doubling(
    suffixes: DataFrame, keys: Sequence[str], max_length: int, scratch: Scratch
) -> DataFrame:
    """Compute ``names`` for each suffix's prefixes of length 1, 2, 4, ... until the whole suffix is covered.

    Fully covered strings drop out of the loop, so later iterations process only the few long strings.
    """
    finished = []
    for level in range(max(max_length - 1, 0).bit_length()):
        width = 2**level
        finished.append(suffixes.filter(col("length") <= width))
        unfinished = suffixes.filter(col("length") > width)
        pairs = (
            unfinished.select("name", "next_name")
            .distinct()
            .orderBy("name", "next_name")
        )
        # Both sides of the join are materialized, so adaptive query execution can split skewed join keys.
        name_mapping = scratch.write(
            pairs.withColumn("new_name", monotonically_increasing_id())
        )
        names = when(
            col("remaining") > width, array_append("names", col("new_name"))
        ).otherwise(col("names"))
        renamed = (
            unfinished.join(name_mapping, ["name", "next_name"])
            .withColumn("names", names)
            .drop("name")
        )
        suffixes = scratch.write(
            _with_next_prefix_name(
                renamed.withColumnRenamed("new_name", "name"), keys, 2 * width
            )
        )
    return reduce(DataFrame.unionByName, finished, suffixes).drop("name", "next_name")


def _with_next_prefix_name(
    suffixes: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    next_name = lead("name", width).over(Window.partitionBy(*keys).orderBy("position"))
    return suffixes.withColumn(
        "next_name", when(col("remaining") > width, next_name).otherwise(_END_OF_STRING)
    )


def _with_global_rank(
    df: DataFrame, order_by: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Add a global zero-based ``rank`` sorted by ``order_by``. Only partition sizes are collected to the driver."""
    numbered = scratch.write(
        df.orderBy(*order_by).withColumn("rank", monotonically_increasing_id())
    )
    partition_id = shiftright("rank", _ROW_BITS).cast("int")
    sizes = dict(
        collect_bounded(
            numbered.groupBy(partition_id).count(),
            "ranges",
            get_shuffle_partitions(df.sparkSession),
        )
    )
    cumulative_counts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offsets = expr(f"array({', '.join(f'{count}L' for count in cumulative_counts)})")
    return numbered.withColumn(
        "rank", get(offsets, partition_id) + col("rank") % 2**_ROW_BITS
    )


def _with_lcp_bounds(suffixes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the preceding suffix by rank as ``neighbor``, and derive bounds ``lcp`` and ``lcp_at_most`` from names."""
    neighbors = suffixes.select(
        (col("rank") + 1).alias("rank"),
        struct(*keys, "position").alias("neighbor"),
        col("names").alias("neighbor_names"),
        col("remaining").alias("neighbor_remaining"),
    )
    name_matches = zip_with(
        "names", coalesce("neighbor_names", array()), lambda left, right: left == right
    )
    mismatch_width = F.pow(
        lit(2), size(F.filter(name_matches, lambda is_match: is_match))
    ).cast("long")
    min_length = least("remaining", "neighbor_remaining")
    bounds = {
        "lcp": least(shiftright(mismatch_width, 1), min_length).cast("int"),
        "lcp_at_most": least(mismatch_width - 1, min_length).cast("int"),
    }
    pairs = suffixes.join(neighbors, "rank", "left").withColumns(bounds)
    return pairs.drop("names", "neighbor_names", "neighbor_remaining")


def _narrow_lcp_bounds(
    pairs: DataFrame, suffixes: DataFrame, keys: Sequence[str], level: int
) -> DataFrame:
    """Narrow the LCP bounds to less than 2^level apart by comparing that level's names past the lower bound."""
    width = 2**level
    gap = col("lcp_at_most") - col("lcp")
    probes = (
        pairs.filter(gap >= width)
        .withColumn(
            "offset", explode(sequence("lcp", col("lcp_at_most") - width, lit(width)))
        )
        .select("rank", "offset", inline(array(struct(*keys, "position"), "neighbor")))
        .withColumn("position", col("position") + col("offset"))
    )
    names = suffixes.filter(col("remaining") >= width).select(
        *keys, "position", get("names", level).alias("name")
    )
    mismatches = (
        probes.join(names, [*keys, "position"])
        .repartition("rank")
        .groupBy("rank", "offset")
        .agg((F.min("name") != F.max("name")).alias("differs"))
        .filter("differs")
        .groupBy("rank")
        .agg(F.min("offset").alias("first_difference"))
    )
    lcp = coalesce("first_difference", col("lcp_at_most") - gap % width)
    bounds = {"lcp": lcp, "lcp_at_most": least("lcp_at_most", lcp + width - 1)}
    return (
        pairs.join(mismatches, "rank", "left")
        .withColumns(bounds)
        .drop("first_difference")
    )

"""Order-preserving bucketing, used to replace a sort with an aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, ln, signum, when

_BUCKETS_PER_LOG_UNIT = 64

# Upper bound on abs(ln(abs(x))) for any finite, non-zero double x.
_LOG_RANGE = 746


def magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket id that is non-decreasing in ``value``, or null for null input.

    Buckets have a relative width of 1.6% and zero has its own, so all doubles fit in under 200,000
    buckets and a column of amounts in about a thousand, regardless of row count.
    """
    magnitude = floor((ln(F.abs(value)) + _LOG_RANGE) * _BUCKETS_PER_LOG_UNIT)
    return when(value == 0, 0).otherwise(signum(value).cast("long") * magnitude)


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    value_expr: str,
    edges_expr: str,
    max_edges: int,
    inclusive: bool = True,
) -> DataFrame:
    """Add a column counting the edges less than ``value_expr``, or less than or equal to it if ``inclusive``.

    ``edges_expr`` must be a sorted array. The binary search is unrolled into one projection per step so that it
    stays in whole-stage codegen. Null values get index 0.
    """
    comparison = "<=" if inclusive else "<"
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(max_edges.bit_length())):
        step = 2**power
        condition = (
            f"get({edges_expr}, {output_col} + {step - 1}) {comparison} {value_expr}"
        )
        df = df.withColumn(
            output_col, expr(f"IF({condition}, {output_col} + {step}, {output_col})")
        )
    return df

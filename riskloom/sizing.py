"""Row limits for collects and broadcasts, and repartitioning for small inputs."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom import storage

MAX_SMALL_ROWS = 100_000


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_ROWS
) -> list[Row]:
    """Collect parameters or statistics to the driver. Raises ``ValueError`` above ``max_rows`` instead of truncating."""
    rows = df.limit(max_rows + 1).collect()
    _check_row_limit(len(rows), description, max_rows)
    return rows


def collect_arrow(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_ROWS
) -> pa.Table:
    """Like ``collect_bounded``, but return an Arrow table."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    _check_row_limit(len(arrow_table), description, max_rows)
    return arrow_table


def materialize_and_check_size(
    df: DataFrame, max_rows: int = MAX_SMALL_ROWS
) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it has at most ``max_rows`` rows. Larger ones stay distributed."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if len(arrow_table) > max_rows:
        return storage.checkpoint(df), False
    return df.sparkSession.createDataFrame(arrow_table, df.schema), True


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it has at most ``max_rows`` rows."""
    materialized_df, is_small = materialize_and_check_size(df, max_rows)
    return broadcast(materialized_df) if is_small else materialized_df


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of parameters or statistics, held in the JVM so that reading it needs no Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def has_few_input_splits(df: DataFrame) -> bool:
    """Return whether the scan has too few files and input splits to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        0 < len(df.inputFiles()) < parallelism
        and df.rdd.getNumPartitions() <= parallelism
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Larger scans are not shuffled."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_few_input_splits(df)
        else df
    )


def _check_row_limit(n_rows: int, description: str, max_rows: int) -> None:
    if n_rows > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}, found more")

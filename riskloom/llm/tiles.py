"""Partition the pairwise comparisons within arbitrarily large groups into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from riskloom.session import get_shuffle_partitions


def replicate_into_tiles(
    members: DataFrame,
    group_key: str,
    is_core: Column,
    n_outer_blocks: Column,
    n_core_blocks: Column,
    *columns: str | Column,
) -> DataFrame:
    """Replicate members into tiles so that each pair in a group is compared once, skipping pairs of core members.

    Members are hashed into blocks by ``set_id``, with separate blocks for the core. A tile holds one or two blocks.
    Returns tile, block, is_single (a block paired with itself), set_id and ``columns``, sorted by tile and block.
    """
    row_hash = xxhash64("set_id", group_key)
    block = when(is_core, n_outer_blocks + pmod(row_hash, n_core_blocks)).otherwise(
        pmod(row_hash, n_outer_blocks)
    )
    n_partners = when(is_core, n_outer_blocks).otherwise(n_outer_blocks + n_core_blocks)
    tile = xxhash64(group_key, least("block", "partner"), greatest("block", "partner"))
    is_single = col("block") == col("partner")
    return (
        members.filter(n_partners > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            tile.alias("tile"),
            "block",
            is_single.alias("is_single"),
            "set_id",
            *columns,
        )
        .repartition(get_shuffle_partitions(members.sparkSession), "tile")
        .sortWithinPartitions("tile", "block", "set_id")
    )

"""Partitioning helpers that avoid skew where Spark's defaults would concentrate work in a few tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

# Key columns that identify a tile.
TILE_KEYS = ("_row", "_column")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before adaptive query execution (AQE) coalesces partitions."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, keys: Sequence[str] = ("series",)) -> DataFrame:
    """Repartition by ``keys`` before a step that explodes rows or is expensive per row.

    AQE sizes partitions by their input and would coalesce them into a few overloaded tasks. An explicit
    partition count prevents this.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def group_totals(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Compute ``groupBy(keys).agg(...)`` in a form that can be joined back on skewed keys.

    A window would put the whole group in one task. So would a plain aggregate and join, because AQE splits a
    skewed join only if both sides come directly from a shuffle. Grouping by a struct hides the aggregate's
    output partitioning, which forces the small side to be shuffled for the join as well.
    """
    totals = df.groupBy(struct(*keys).alias("_group")).agg(*aggregates)
    return totals.select("_group.*", *totals.columns[1:])


def assign_blocks(
    members: DataFrame, member_col: str, group_keys: Sequence[str], block_size: int
) -> DataFrame:
    """Hash each group's members into ``_blocks`` blocks of about ``block_size``; ``_block`` is the block ID."""
    block_count = ceil(count("*") / block_size).alias("_blocks")
    if group_keys:
        with_counts = members.join(
            group_totals(members, group_keys, block_count), list(group_keys)
        )
    else:
        with_counts = members.withColumn(
            "_blocks", members.select(block_count).scalar()
        )
    return with_counts.withColumn("_block", pmod(xxhash64(member_col), col("_blocks")))


def replicate_to_tiles(members: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Replicate each member to every tile (``TILE_KEYS``) that pairs its block with another block or itself.

    Each pair of blocks in a group maps to exactly one tile, which contains only those blocks.
    """
    tiled = (
        members.withColumn("_other", explode(sequence(lit(0), col("_blocks") - 1)))
        .withColumns(
            {"_row": least("_block", "_other"), "_column": greatest("_block", "_other")}
        )
        .drop("_other", "_blocks")
    )
    return repartition_by_keys(tiled, [*group_keys, *TILE_KEYS])

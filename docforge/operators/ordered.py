"""Order-dependent operators that stay bounded per task on skewed keys.

A window over a hot key (one posting can hold a tenth of all changes) would put the
whole key in one task.  These operators cut each key's ordered values into blocks of
consecutive positions, work inside blocks, and link blocks through a small table of
one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 18


def next_in_order(
    df: DataFrame, group: list[str], order: str, cols: list[str], block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Add ``next_<col>`` for each of ``cols`` from the following row of the group in
    ``order`` (null for the last row), and ``has_next``.

    ``order`` values must be distinct within a group.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / block))
    firsts = blocked.groupBy(*group, "_blk").agg(
        F.min_by(F.struct(*[F.col(c).alias(c) for c in cols]), F.col(order)).alias("_first")
    )
    following = Window.partitionBy(*group).orderBy("_blk")
    links = firsts.select(*group, "_blk", F.lead("_first").over(following).alias("_next_block"))
    inner = Window.partitionBy(*group, "_blk").orderBy(order)
    out = blocked.join(links, [*group, "_blk"])
    out = out.withColumn("_in_next", F.lead(F.struct(*[F.col(c).alias(c) for c in cols])).over(inner))
    nxt = F.coalesce(F.col("_in_next"), F.col("_next_block"))
    out = out.withColumn("_nxt", nxt)
    for c in cols:
        out = out.withColumn(f"next_{c}", F.col("_nxt")[c])
    return out.withColumn("has_next", F.col("_nxt").isNotNull()).drop("_blk", "_next_block", "_in_next", "_nxt")


def running_max_before(
    df: DataFrame, group: list[str], order: str, value: str, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Add ``_prev_max``: the maximum of ``value`` over earlier ``order`` values of the group.

    Block maxima are scanned per group (one small row per block), then each block is
    scanned on its own, seeded with the maximum of the blocks before it.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / block))
    maxima = blocked.groupBy(*group, "_blk").agg(F.max(value).alias("_bmax"))
    prior = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    seeds = maxima.select(*group, "_blk", F.max("_bmax").over(prior).alias("_seed"))
    inner = Window.partitionBy(*group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocked.join(seeds, [*group, "_blk"]).withColumn("_in", F.max(value).over(inner))
    return scanned.withColumn("_prev_max", F.greatest("_seed", "_in")).drop("_blk", "_seed", "_in")

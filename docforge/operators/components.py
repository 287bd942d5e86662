"""Connected components of an undirected graph given as an edge DataFrame.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014).  Edges are kept oriented from a node
to a smaller one; every step is a group-by and a join, so no task holds a whole
component, and the number of rounds grows with log² of the component size rather
than its diameter.  The edge set is checkpointed to the shared folder each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docforge.runtime import persist_cut


def _orient(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("u") != F.col("p"))
        .select(F.greatest("u", "p").alias("u"), F.least("u", "p").alias("p"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.unionByName(e.select(F.col("p").alias("u"), F.col("u").alias("p")))
    low = sym.groupBy("u").agg(F.min("p").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    emitted = sym.where(F.col("p") > F.col("u")).join(low, "u").select(F.col("p").alias("u"), F.col("m").alias("p"))
    return _orient(emitted)


def _small_star(e: DataFrame) -> DataFrame:
    low = e.groupBy("u").agg(F.min("p").alias("m"))
    joined = e.join(low, "u")
    moved = joined.select(F.col("p").alias("u"), F.col("m").alias("p"))
    own = low.select("u", F.col("m").alias("p"))
    return _orient(moved.unionByName(own))


def _converged(e: DataFrame) -> bool:
    # A forest of stars: every child has one parent and no parent has a parent.
    children = e.select("u").distinct()
    chained = e.select(F.col("p").alias("u")).distinct().join(children, "u").limit(1).count()
    if chained:
        return False
    return e.count() == children.count()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node on an edge; the component is its smallest node."""
    e = persist_cut(_orient(edges.select(F.col(src).alias("u"), F.col(dst).alias("p"))))
    for _ in range(max_rounds):
        e = persist_cut(_small_star(_large_star(e)))
        if _converged(e):
            break
    else:
        raise RuntimeError("connected components did not converge")
    roots = e.select(F.col("p").alias("node")).distinct().select("node", F.col("node").alias("component"))
    members = e.select(F.col("u").alias("node"), F.col("p").alias("component"))
    return members.unionByName(roots)


def component_table(edges: DataFrame, src: str = "src", dst: str = "dst", min_size: int = 2) -> DataFrame:
    """``(node, component, size)`` for components of at least ``min_size`` nodes."""
    comps = connected_components(edges, src, dst)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").where(F.col("size") >= min_size).select("node", "component", "size")


def star_edges(df: DataFrame, group: str, node: str) -> DataFrame:
    """Link every member of a group to the group's smallest member: a group of k nodes
    gives k-1 edges, never all k² pairs."""
    low = df.groupBy(group).agg(F.min(node).alias("_root"))
    return df.join(low, group).where(F.col(node) != F.col("_root")).select(
        F.col(node).alias("src"), F.col("_root").alias("dst")
    )

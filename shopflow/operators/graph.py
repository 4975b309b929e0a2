"""Connected components of an edge list by alternating star operations.

The "large star" step links every greater neighbour of a vertex to the smallest vertex around it;
the "small star" step does the same for the smaller neighbours. Each is a grouped minimum and a
join, and components shrink to stars around their smallest vertex in a few rounds, long chains
included. Rounds go on until the edges no longer change, so the result is always complete. A
vertex with very many neighbours is only joined to its own minimum, which skew splitting can spread
over tasks. Lineage is cut every round with a reliable checkpoint in the session's checkpoint
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` where component is the smallest vertex id reachable.

    Edges with a null end are left out. A vertex linked only to itself is a component of its own.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    links = _downward(ends).checkpoint()
    state = _fingerprint(links)
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        previous, state = state, _fingerprint(links)
        if state == previous:
            break
    loops = ends.where("src = dst")
    return (links.unionByName(links.select(F.col("dst").alias("src"), "dst")).unionByName(loops)
            .groupBy(F.col("src").alias("vertex")).agg(F.min("dst").alias("component")))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the greater to the smaller end."""
    return edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"),
                                            F.least("src", "dst").alias("dst")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low"))
    return both.join(lowest, "src").where("dst > src").select(
        F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("src").agg(F.min("dst").alias("low"))
    moved = links.join(lowest, "src").where("dst > low").select(
        F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(lowest.withColumnRenamed("low", "dst")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes: equal for equal sets of edges."""
    mixed = F.xxhash64("src", "dst").cast("decimal(38,0)")
    return tuple(links.agg(F.count("src"), F.sum(mixed)).first())

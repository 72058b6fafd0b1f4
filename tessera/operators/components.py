"""Connected components of edge tables too large for one machine.

Every round hangs each node below the smallest node it can see: first larger
neighbours are linked to a node's smallest neighbour (large star), then
smaller neighbours are linked to each other through it (small star).  Paths
shrink by a factor each round, so the number of rounds grows with the
logarithm of the component size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _linked_to_smallest(edges: DataFrame, neighbours: DataFrame, larger: bool) -> DataFrame:
    """Edges (u, v) from each node's neighbours to its smallest neighbour (or itself)."""
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("m"))
    smallest = smallest.select("u", F.least("u", "m").alias("m"))
    joined = neighbours.join(smallest, "u")
    if larger:
        joined = joined.where("v > u")
        return joined.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    own = smallest.select("u", F.col("m").alias("v"))
    return (joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(own).where("u <> v").distinct())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per node that has an edge: ``id`` and ``component``, its smallest reachable node.

    Edges may repeat and point either way; self-loops and edges with a null
    end are ignored.  The loop runs until nothing changes.  Each round is
    written to the reliable checkpoint folder.
    """
    links = cut_lineage(
        edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst))).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _linked_to_smallest(links, both, larger=True)
        # Each edge now points from the larger to the smaller node.
        links = cut_lineage(_linked_to_smallest(large, large, larger=False))
        # A settled graph is a set of stars: no centre hangs below another node.
        new_state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if new_state == state:
            break
        state = new_state
    centres = links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(centres)

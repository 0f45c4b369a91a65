"""Connected components of a link table by alternating star contractions.

Both contractions are a grouped minimum and a join back. The minima are written
before the join, so Spark can split the links of a node with very many neighbours
among tasks. The number of rounds grows with the logarithm of the longest path
rather than with the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingforge.llm.tables import stored


def _point_to_smallest(pairs: DataFrame) -> DataFrame:
    """For pairs (node, other), link every ``other`` with the smallest value
    among the node and its others."""
    smallest = stored(pairs.groupBy("node").agg(F.min("other").alias("least")), "smallest")
    return (pairs.join(smallest, "node")
            .select("node", "other", F.least("node", "least").alias("least")))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_point_to_smallest(both).where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct())


def _small_star(links: DataFrame) -> DataFrame:
    star = _point_to_smallest(links)
    return (star.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(star.select("node", F.col("least").alias("other")))
            .where(F.col("node") != F.col("other")).distinct())


def smallest_reachable(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` holds undirected links between non-null values of any ordered
    type; self-links and repeated links are allowed. Returns one row
    (``node``, ``root``) for each node that has a link to another one and is
    not itself the smallest; nodes without such links are absent. An empty
    table gives an empty result.
    """
    links = stored(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
        .where(F.col("node") != F.col("other")).distinct(), "links")
    state = None
    while True:
        before, state = state, tuple(links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return links.select("node", F.col("other").alias("root"))
        links = stored(_small_star(_large_star(links)), "links")

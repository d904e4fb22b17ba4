"""Connected components of a graph given as links, for any number of nodes.

Rounds of large-star and small-star steps: every node's larger neighbours,
then its smaller ones, are linked to the smallest node it knows. Links
halve their distance to the smallest node of their component, so a few
rounds suffice, and there are never more links than before. Each step's
links are written to the shared folder, so lost executors cost one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.lineage import pin


def _star(links: DataFrame) -> DataFrame:
    """Each row (node, neighbour) as (neighbour, smallest of the node and its
    neighbours). Both sides of the join are read anew, so Spark can split the
    rows of a node with very many links."""
    nearest = pin(links.groupBy("node").agg(F.min("neighbour").alias("least")))
    return links.join(nearest, "node").select(
        "node", "neighbour", F.least("node", "least").alias("least"))


def _distinct(links: DataFrame) -> DataFrame:
    return links.filter("node > neighbour").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (its first two columns, of
    one integer type) that is not the smallest of its component; component is
    the smallest node reachable. Direction, repeats and loops don't matter; a
    link with a null end links nothing."""
    a, b = links.columns[:2]
    links = pin(_distinct(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("neighbour"))
                          .filter(F.col(a).isNotNull() & F.col(b).isNotNull())))
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "neighbour").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("node").alias("id"), F.col("neighbour").alias("component"))
        before = state
        both = links.union(links.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
        large = _star(both).filter("neighbour > node").select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
        large = pin(_distinct(large))
        small = _star(large)
        links = pin(_distinct(small.select("node", F.col("least").alias("neighbour")).union(
            small.select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour")))))

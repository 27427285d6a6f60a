"""Connected components of a graph given as a table of edges.

Alternates two steps until nothing changes: every node sends its larger
neighbours, then its smaller ones, to the smallest node it knows. The graph
ends as one star per component. Smallest neighbours are found by a
pre-aggregated minimum and joined back from a written table, so a node with
very many neighbours is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.llm.tables import staged


def _nearest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, or the node itself."""
    return staged(links.groupBy("node").agg(F.min("other").alias("least")), "components")


def _oriented(pairs: DataFrame) -> DataFrame:
    """Distinct pairs of different nodes, the larger one first."""
    return (
        pairs.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .filter("node <> other")
        .distinct()
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with an edge; a component is named by its smallest node.

    Nodes are integers. Edges may repeat, point either way or join a node to
    itself; an edge with a NULL end is left out.
    """
    pairs = edges.select(F.col(left).cast("long").alias("node"), F.col(right).cast("long").alias("other")).dropna()
    alone = pairs.filter("node = other").select("node", F.col("other").alias("component"))
    links = staged(_oriented(pairs), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = both.join(_nearest(both), "node").filter("other > node")
        links = staged(_oriented(larger.select(F.col("other").alias("node"), F.least("node", "least").alias("other"))), "components")
        nearest = _nearest(links)
        smaller = links.join(nearest, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        roots = nearest.select("node", F.col("least").alias("other"))
        links = staged(_oriented(smaller.unionByName(roots)), "components")
    stars = links.select("node", F.col("other").alias("component"))
    centres = stars.select(F.col("component").alias("node"), "component")
    return stars.unionByName(centres).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))

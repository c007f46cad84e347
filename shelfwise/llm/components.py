"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.store import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links ``a``-``b``; a component is named by its smallest node.

    Rounds of two steps link each node's neighbours to the smallest among them,
    first the larger ones, then the smaller ones, until every node hangs on its
    component's smallest node.  The number of rounds grows with the logarithm
    of the longest chain, and only numbers are brought to the driver.
    """
    edges = saved(links.where("a != b").selectExpr("greatest(a, b) as u", "least(a, b) as v").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.selectExpr("u as node", "v as component").union(edges.selectExpr("v as node", "v as component").distinct())
        before = state
        both = edges.union(edges.selectExpr("v as u", "u as v"))
        # What is summed up is stored before it is joined: then a node with very many links can be split over tasks.
        smallest = saved(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "smallest")
        larger = both.where("v > u").join(smallest, "u").selectExpr("v as u", "m as v").where("u != v").distinct()
        least = saved(larger.groupBy("u").agg(F.min("v").alias("m")), "least")
        smaller = larger.join(least, "u").selectExpr("v as u", "m as v").where("u != v")
        edges = saved(smaller.union(least.selectExpr("u", "m as v")).distinct(), "links")

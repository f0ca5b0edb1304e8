"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewise.llm.tables import stored


def stars(edges: DataFrame) -> DataFrame:
    """Joins every node to the smallest node of its component.

    ``edges`` has columns a and b of one ordered type; the result has one row
    (a, b) for each node a that is not the smallest, b being the smallest.

    Nodes hand their neighbours to the smallest neighbour, first the larger
    ones, then the smaller ones, until nothing changes, which takes a number
    of rounds logarithmic in the component's size.  The smallest neighbour is
    found by a partial aggregate and joined back, so a node with very many
    neighbours is never gathered in one place.
    """
    edges = stored(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").selectExpr("b AS a", "m AS b").where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").selectExpr("b AS a", "m AS b")
                 .unionByName(least.selectExpr("a", "m AS b")).where("a <> b").distinct())
        edges = stored(small, "edges")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges
        state = found

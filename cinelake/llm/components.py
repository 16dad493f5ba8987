"""Connected groups of a graph given as a table of links.

Every node is linked to the smallest node it knows of, in alternating steps
that turn any group into a star around its smallest member. Each step is a
map-side combined minimum and a join, so a group of any size is spread over
the cluster, and the number of steps grows with the logarithm of its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cinelake.llm.tables import settle


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for every node of a link.

    Links may repeat, point either way or join a node to itself; links with a
    null end are left out.
    """
    a, b = F.col(left), F.col(right)
    edges = settle(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before = None
    while True:
        # larger neighbours move to the smallest node that their node knows
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("_u"), F.least("u", "m").alias("m"))
        moved = both.join(low, F.col("u") == F.col("_u")).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        # a node's smaller neighbours, and the node, move to the smallest of them
        low = moved.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "_u")
        near = moved.join(low, F.col("u") == F.col("_u")).where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        seen = Observation()
        totals = F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")).alias("hash")
        edges = settle(near.unionByName(low.select(F.col("_u").alias("u"), F.col("m").alias("v"))).distinct().observe(seen, *totals), "links")
        if seen.get == before:
            roots = edges.select(F.col("v").alias("u"), "v").distinct()
            return edges.unionByName(roots).select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = seen.get

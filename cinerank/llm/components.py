"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node that isn't the smallest of its component, which is
    what the component is called.

    ``links`` has two columns of one type. In each round all neighbours of a node are linked to the
    smallest of them instead (large star, then small star), until only stars are left; that takes
    about the logarithm of the longest path. The graph stays in tables. Grouped minima are joined by
    a struct of the node, so that a hub's links are shuffled anew and can be split over tasks."""
    a, b = (F.col(c) for c in links.columns)
    state = None
    stars = (links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct())
    while True:
        stars = stored(stars, "components")
        found = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
        if found == state or not found[0]:
            return stars
        state = found
        least = (stars.select("node", "component").unionByName(stars.select(F.col("component").alias("node"), F.col("component")))
                 .groupBy("node").agg(F.min("component").alias("least")).select(F.struct("node").alias("at"), "least"))
        large = (stars.withColumn("at", F.struct(F.col("component").alias("node"))).join(least, "at")
                 .select("node", F.col("least").alias("component")).distinct())
        least = large.groupBy("node").agg(F.min("component").alias("least")).select(F.struct("node").alias("at"), "least")
        small = large.withColumn("at", F.struct("node")).join(least, "at")
        stars = (small.select("node", F.col("least").alias("component"))
                 .unionByName(small.where("component <> least").select(F.col("component").alias("node"), F.col("least").alias("component")))
                 .distinct())

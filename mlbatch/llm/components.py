"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlbatch.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; self-links, repeats and either direction are fine,
    and links with a null end are ignored. Returns ``node`` and ``component``; nodes without links
    do not appear. Each round joins every node to the smallest neighbour of its neighbours, which
    shortens all paths at once, so the number of rounds grows with the logarithm of the longest.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Larger neighbours of each node move to the smallest node around it.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        outer = (
            both.where("b > a").join(low, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        )
        # Then each node keeps its smallest neighbour, and its other smaller ones are joined to that.
        low = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(low, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        ).select("e.a", "e.b").where("a <> b").distinct()
        following = saved(inner)
        change = following.exceptAll(links).limit(1).count() + links.exceptAll(following).limit(1).count()
        links = following
        if not change:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

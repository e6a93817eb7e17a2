"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that ``links`` (columns a, b) connect it to.

    Every round, each node points its neighbours and itself to the smallest node it
    knows, which halves the length of chains at least every other round.  Each
    round's links are written to shared storage; the loop ends when none changes.
    """
    known = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    while True:
        # To the smallest neighbour, from all larger ones; then the same among the smaller ones.
        both = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        ends = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(ends, "a").select(F.explode(F.array("a", "b")).alias("a"), "least")
                 .filter("a != least").select("a", F.col("least").alias("b")).distinct())
        after = stored(small, "links")
        if after.count() == known.count() and after.exceptAll(known).isEmpty():
            break
        known = after
    found = known.groupBy("a").agg(F.min("b").alias("component"))
    roots = known.select(F.col("b").alias("node")).distinct().join(
        found.select(F.col("a").alias("node")), "node", "left_anti")
    return found.withColumnRenamed("a", "node").unionByName(roots.withColumn("component", F.col("node")))

"""Reproducible weighted assignment of rows to categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The draws are split into this many spans, on which rows and categories are joined.
SPANS = 1024


def weighted_assign(rows: DataFrame, key: str, categories: DataFrame, category: str,
                    weight: str, seed: int = 0) -> DataFrame:
    """Give each row of ``rows`` one ``category`` with probability weight / total.

    The draw is a 64-bit hash of ``(seed, key)`` reduced modulo the total
    weight, so the same seed gives the same assignment on every run and on any
    cluster.  Each category owns the half-open range of draws
    ``[cumulative weight before it, cumulative weight including it)``.  Rows meet
    only the categories whose range touches their span of draws, in an equi-join.
    """
    weighted = categories.where(F.col(weight) > 0).select(
        category, F.col(weight).cast("bigint").alias("w"))
    upto = Window.orderBy(category).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = weighted.select(
        category, (F.sum("w").over(upto) - F.col("w")).alias("lo"),
        F.sum("w").over(upto).alias("hi"))
    total = weighted.select(F.sum("w")).scalar()
    span = F.greatest(F.lit(1), F.ceil(total / F.lit(SPANS))).cast("bigint")
    drawn = rows.select(key).withColumn(
        "draw", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), total)).withColumn(
        "span", F.floor(F.col("draw") / span))
    spans = ranges.withColumn("span", F.explode(F.sequence(
        F.floor(F.col("lo") / span), F.floor((F.col("hi") - 1) / span))))
    matched = drawn.join(spans, "span").where(
        (F.col("draw") >= F.col("lo")) & (F.col("draw") < F.col("hi")))
    return matched.select(key, category)

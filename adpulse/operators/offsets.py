"""Consumed offsets of message topics: ranges per batch, and stretches without gaps.

A stretch is a longest run of consecutive offsets of one partition: ``from_offset`` up
to, but not including, ``until_offset``.  A record of what was consumed grows with the
gaps between stretches, not with the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ["topic", "partition"]

#: Offsets sorted together: a partition of any length is dealt over many tasks.
BLOCK_OFFSETS = 1 << 20


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per (batch_id, topic, partition): ``[from_offset, until_offset)`` consumed.

    ``messages`` carries a ``batch_id``.  Copies of a message do not change
    the range, so no de-duplication is needed here.
    """
    return messages.groupBy("batch_id", "topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"))


def stretches(messages: DataFrame, partition: list[str] = PARTITION) -> DataFrame:
    """The stretches that the messages' offsets form; copies of a message change nothing."""
    positions = messages.select(*partition, "offset").distinct()
    block = F.floor(F.col("offset") / BLOCK_OFFSETS)
    # Consecutive offsets keep their distance to their row number.
    row = F.row_number().over(Window.partitionBy(*partition, block).orderBy("offset"))
    runs = (positions.withColumn("_block", block).withColumn("_run", F.col("offset") - row)
            .groupBy(*partition, "_block", "_run")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")))
    return merge_stretches(runs.drop("_block", "_run"), partition)


def merge_stretches(parts: DataFrame, partition: list[str] = PARTITION) -> DataFrame:
    """Join stretches that overlap or touch, so that each partition has as few as possible."""
    order = Window.partitionBy(*partition).orderBy("from_offset", "until_offset")
    reached = F.max("until_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = (F.coalesce(F.col("from_offset") > F.col("_reached"), F.lit(True))).cast("int")
    return (parts.select(*partition, "from_offset", "until_offset", reached.alias("_reached"))
            .withColumn("_stretch", F.sum(starts).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*partition, "_stretch")
            .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"))
            .drop("_stretch"))


def outside_stretches(messages: DataFrame, taken: DataFrame, partition: list[str] = PARTITION) -> DataFrame:
    """The messages whose offset lies in none of the stretches ``taken``."""
    inside = ((F.col("m.offset") >= F.col("t.from_offset")) & (F.col("m.offset") < F.col("t.until_offset")))
    for name in partition:
        inside = inside & (F.col(f"m.{name}") == F.col(f"t.{name}"))
    return messages.alias("m").join(taken.alias("t"), inside, "left_anti")

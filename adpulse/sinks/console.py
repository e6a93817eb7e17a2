"""Printing the first rows of each batch, as a console sink does."""

from __future__ import annotations

import sys
from typing import TextIO

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS = 10


def first_rows_per_batch(frame: DataFrame, n: int = DEFAULT_ROWS, batch: str = "batch_id",
                         order: list[Column] | None = None) -> DataFrame:
    """At most ``n`` rows of each batch; which ones is not defined unless ``order`` is.

    ``row_number() <= n`` lets Spark cut each batch to ``n`` rows inside every
    task before the shuffle, so a huge batch moves only ``n`` rows per task.
    """
    ranking = order if order else [F.lit(0)]
    rank = Window.partitionBy(batch).orderBy(*ranking)
    return (frame.withColumn("_row", F.row_number().over(rank))
            .where(F.col("_row") <= n).drop("_row"))


def print_batches(rows: DataFrame, out: TextIO | None = None, batch: str = "batch_id",
                  title: str = "Batch") -> None:
    """Print ``rows`` grouped by batch under a header per batch.

    ``rows`` is already cut to a few rows per batch.  Each row is rendered as
    JSON inside the JVM and the blocks are streamed to the driver one
    partition at a time.
    """
    stream = out or sys.stdout
    others = [c for c in rows.columns if c != batch]
    rule = "-------------------------------------------"
    # One text block per batch, built in the JVM: the driver receives a few
    # strings per batch instead of Python rows.
    blocks = rows.groupBy(F.col(batch).alias("_batch")).agg(
        F.concat_ws("\n", F.collect_list(F.to_json(F.struct(*others)))).alias("_text"))
    for row in blocks.orderBy("_batch").toLocalIterator(prefetchPartitions=True):
        stream.write(f"{rule}\n{title}: {row['_batch']}\n{rule}\n{row['_text']}\n")
    stream.flush()


def console_stream(frame: DataFrame, n: int = DEFAULT_ROWS, truncate: bool = False):
    """A streaming writer that prints ``n`` rows of each micro-batch (Spark's console sink)."""
    return (frame.writeStream.format("console")
            .option("numRows", n).option("truncate", str(truncate).lower()))

"""Handing every row of each micro-batch to a user writer, partition by partition.

A writer is called once per partition, on the executors, with all rows of that
partition as Arrow batches.  It passes them on to wherever it writes and gives back
the rows it took.  Spark keeps those in the table ``received``, on any file system it
can write to: only the task attempt that succeeds counts, and a micro-batch that runs
again replaces what was received for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from adpulse.streaming.epoch_tables import EpochTable

PartitionWriter = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def take_all(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A writer that has no place of its own: all rows are kept as received."""
    yield from rows


def partition_handler(writer: PartitionWriter, received: EpochTable,
                      prepare: Callable[[DataFrame, int], DataFrame]
                      ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: prepare the rows, then hand each partition to ``writer``."""
    def handle(batch: DataFrame, epoch: int) -> None:
        rows = prepare(batch, epoch).select(*received.columns)
        received.write(rows.mapInArrow(writer, received.schema), epoch)
    return handle

"""Messages delivered again in a later micro-batch, odd JSON lines, lines without statistics."""

from __future__ import annotations

import datetime as dt
import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from adpulse.sources.line_source import _seq_bounds

MESSAGES = "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"


def messages(spark, topic, offsets, text):
    start = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([(topic, 0, o, start + dt.timedelta(seconds=o), 0, None, text(o).encode())
                                  for o in offsets], MESSAGES)


def click(offset):
    return f"{1772409600000 + offset * 1000} north Town 7 3"


def test_line_bounds_of_files_without_statistics(tmp_path):
    for name, numbers, statistics in (("a", range(125), True), ("b", range(125, 250), False)):
        pq.write_table(pa.table({"seq": list(numbers)}), tmp_path / f"{name}.parquet", write_statistics=statistics)
    assert _seq_bounds(str(tmp_path)) == (0, 249)

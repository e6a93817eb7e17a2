"""Intermediate tables of the corpus operators, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import run_folder

#: Broadcasts are allowed up to this many rows of a few numbers each (tens of MB).
SMALL_ROWS = 1_000_000


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once below ``spark.checkpoint.dir`` and return the written table.

    Several later steps then read the result instead of computing it again, and a
    lost executor costs none of it.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def broadcast_if_small(table: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a *stored* table of narrow rows for broadcast if it has at most ``max_rows`` rows.

    Beyond the bound the table is returned as it is and both sides are shuffled.
    Counting a stored table reads only its file footers.
    """
    return F.broadcast(table) if table.count() <= max_rows else table

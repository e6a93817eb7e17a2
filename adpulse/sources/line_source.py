"""A user-defined streaming source of numbered text lines.

Registered by name (``line_feed``), it delivers the lines of a Parquet table
with columns ``seq`` (unique line number), ``received_at`` and ``value`` in
``seq`` order, each line once, as rows ``value, received_at``.  Offsets are
line numbers, so a restarted query continues after the last line it
committed.  Each micro-batch is split into ranges of line numbers, read in
parallel by Spark tasks with Arrow; the driver only reads row-group
statistics to learn the newest line number.

Jobs that take any stream with a ``value`` column accept it unchanged, in the
same way as the socket source it stands in for.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

SOURCE_NAME = "line_feed"
LINE_SCHEMA = "value string, received_at timestamp"


def _seq_groups(path: str) -> list[tuple[int, int, int]]:
    """Smallest and largest ``seq`` and number of lines per row group, by statistics or else by the column itself."""
    import pyarrow.compute as pc
    import pyarrow.dataset as ds

    groups = []
    for fragment in ds.dataset(path, format="parquet").get_fragments():
        for group in fragment.split_by_row_group():
            stats = group.row_groups[0].statistics.get("seq")
            if not stats:
                stats = pc.min_max(group.to_table(columns=["seq"]).column("seq")).as_py()
            if stats["min"] is not None:
                groups.append((int(stats["min"]), int(stats["max"]), group.row_groups[0].num_rows))
    return groups


def _seq_bounds(path: str) -> tuple[int, int] | None:
    """Smallest and largest ``seq``."""
    groups = _seq_groups(path)
    return (min(group[0] for group in groups), max(group[1] for group in groups)) if groups else None


class LineRange(InputPartition):
    """Lines with ``start <= seq < end``."""

    def __init__(self, start: int, end: int):
        self.start = start
        self.end = end


def _ranges(path: str, start: int, end: int, size: int) -> list[LineRange]:
    """Ranges that cover ``start`` to ``end``, as many as the lines need, however sparse their numbers are."""
    cuts = {start, end}
    for low, high, lines in _seq_groups(path):
        pieces = -(-lines // size)
        cuts.update(cut for piece in range(pieces)
                    if start < (cut := low + (high + 1 - low) * piece // pieces) < end)
    edges = sorted(cuts)
    return [LineRange(low, high) for low, high in zip(edges, edges[1:])]


def _read_range(path: str, part: LineRange) -> Iterator[tuple]:
    import pyarrow.compute as pc
    import pyarrow.dataset as ds

    data = ds.dataset(path, format="parquet").to_table(
        columns=["seq", "value", "received_at"],
        filter=(pc.field("seq") >= part.start) & (pc.field("seq") < part.end))
    data = data.sort_by("seq")
    values = data.column("value").to_pylist()
    times = data.column("received_at").to_pylist()
    for value, received in zip(values, times):
        yield (value, received)


class LineFeedStreamReader(DataSourceStreamReader):
    def __init__(self, path: str, partition_lines: int):
        self.path = path
        self.partition_lines = partition_lines

    def initialOffset(self) -> dict:
        bounds = _seq_bounds(self.path)
        return {"next": bounds[0] if bounds else 0}

    def latestOffset(self) -> dict:
        bounds = _seq_bounds(self.path)
        return {"next": bounds[1] + 1 if bounds else 0}

    def partitions(self, start: dict, end: dict) -> list[LineRange]:
        return _ranges(self.path, int(start["next"]), int(end["next"]), self.partition_lines)

    def read(self, partition: LineRange) -> Iterator[tuple]:
        return _read_range(self.path, partition)

    def commit(self, end: dict) -> None:
        pass


class LineFeedReader(DataSourceReader):
    def __init__(self, path: str, partition_lines: int):
        self.path = path
        self.partition_lines = partition_lines

    def partitions(self) -> list[LineRange]:
        bounds = _seq_bounds(self.path)
        if bounds is None:
            return []
        return _ranges(self.path, bounds[0], bounds[1] + 1, self.partition_lines)

    def read(self, partition: LineRange) -> Iterator[tuple]:
        return _read_range(self.path, partition)


class LineFeedSource(DataSource):
    """Options: ``path`` (Parquet table of numbered lines), ``partitionLines``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return LINE_SCHEMA

    def _args(self) -> tuple[str, int]:
        return self.options["path"], int(self.options.get("partitionLines", 50_000))

    def reader(self, schema) -> LineFeedReader:
        return LineFeedReader(*self._args())

    def streamReader(self, schema) -> LineFeedStreamReader:
        return LineFeedStreamReader(*self._args())


def register(spark: SparkSession) -> None:
    """Register the source so that ``format("line_feed")`` finds it."""
    spark.dataSource.register(LineFeedSource)

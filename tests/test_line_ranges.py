"""The line source deals out lines by their number, not by how far their numbers reach."""

from __future__ import annotations

from adpulse.sources.line_source import LineFeedReader


def test_sparse_line_numbers_make_few_ranges_that_hold_every_line(spark, tmp_path):
    path = str(tmp_path / "lines")
    (spark.range(0, 400, numPartitions=2).selectExpr(
        "id * 1000000 AS seq", "timestamp_seconds(id) AS received_at", "cast(id AS string) AS value")
     .write.parquet(path))
    reader = LineFeedReader(path, 50)
    ranges = reader.partitions()
    assert len(ranges) == 8
    assert [int(value) for part in ranges for value, _ in reader.read(part)] == list(range(400))

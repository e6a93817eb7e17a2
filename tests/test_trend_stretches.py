"""The trend is stored by stretches of batches with the same series."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.operators.trend import each_batch, trend_stretches


def test_a_seldom_clicked_ad_has_one_row_per_change_of_its_series(spark):
    clicks = spark.createDataFrame([(10, "a", "00:01", 2), (20, "a", "00:02", 1), (30, "b", "00:01", 1)],
                                   "batch_id bigint, adid string, hm string, count bigint")
    stretches = trend_stretches(clicks, 40, F.lit(60))
    rows = sorted((r.adid, r.batch_id, r.last_batch, [tuple(p) for p in r.series]) for r in stretches.collect())
    assert rows == [("a", 10, 19, [("00:01", 2)]), ("a", 20, 49, [("00:01", 2), ("00:02", 1)]),
                    ("a", 50, 59, [("00:02", 1)]), ("b", 30, 60, [("00:01", 1)])]
    assert each_batch(stretches).where("adid = 'a'").count() == 50

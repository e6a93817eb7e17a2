"""Click counts per day, user, area, city, ad and minute.

All counts are ``groupBy().count()``: Spark aggregates partially inside each
task before the shuffle, so a hot user or ad shrinks to one row per task and
key before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.clicks import click_day

USER_AD_KEY = ["dt", "userid", "adid"]
AREA_CITY_AD_KEY = ["dt", "area", "city", "adid"]
AD_MINUTE_KEY = ["adid", "hm"]


def _count(frame: DataFrame, keys: list[str]) -> DataFrame:
    return frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def daily_user_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (dt, userid, adid); needs a ``dt`` column."""
    return _count(clicks, USER_AD_KEY)


def daily_area_city_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (dt, area, city, adid); keys compare as exact strings."""
    return _count(clicks, AREA_CITY_AD_KEY)


def ad_minute_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (adid, hm); equal minutes of different days add up."""
    return _count(clicks, AD_MINUTE_KEY)


def late_click_counts(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Clicks whose event day differs from their arrival day, per both days.

    Needs ``dt`` and the arrival ``timestamp``.  Such clicks still count toward
    their own ``dt`` in every other output.
    """
    arrived = clicks.withColumn(
        "arrival_dt", click_day(F.unix_millis(F.col("timestamp")), tz))
    late = arrived.where(F.col("dt") != F.col("arrival_dt"))
    return _count(late, ["dt", "arrival_dt"])

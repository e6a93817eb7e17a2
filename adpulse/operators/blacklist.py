"""Blacklist filtering and the click-threshold ban loop.

The streaming job bans a user once one of their (day, user, ad) totals reaches
the threshold in a micro-batch, and drops that user's clicks from the next
micro-batch on.  The ban batch itself counts fully, bans are permanent and
cover all ads.  Because none of a user's clicks is dropped before their ban,
the ban batch can be computed from the unfiltered clicks: a running sum per
(day, user, ad) in batch order, plus the stored total, and the first batch
where a key that clicked in it reaches the threshold.  That closed form needs
no iteration over batches, so a backfill of any length is one Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.counts import USER_AD_KEY

DEFAULT_THRESHOLD = 500


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks whose ``userid`` equals no blacklisted id (exact string match).

    A left anti join; the planner broadcasts a small list and otherwise
    shuffles both sides, with adaptive execution splitting a hot user.
    """
    banned = blacklist.select("userid").where(F.col("userid").isNotNull())
    return clicks.join(banned, "userid", "left_anti")


def threshold_offenders(totals: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Distinct users with one stored (day, user, ad) total at or above ``threshold``."""
    return totals.where(F.col("count") >= threshold).select("userid").distinct()


def ban_batches(clicks: DataFrame, stored_totals: DataFrame | None = None,
                threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """First batch at which each user reaches the threshold: ``userid, banned_batch``.

    ``clicks`` holds the clicks of users not already banned, with ``batch_id``,
    ``dt``, ``userid`` and ``adid``.  ``stored_totals`` (dt, userid, adid, count)
    are the totals before the first batch.
    """
    return bans_from_batch_counts(key_batch_counts(clicks), stored_totals, threshold)


def key_batch_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (dt, userid, adid, batch_id), as ``count``."""
    return clicks.groupBy(*USER_AD_KEY, "batch_id").agg(F.count(F.lit(1)).alias("count"))


def bans_from_batch_counts(per_batch: DataFrame, stored_totals: DataFrame | None = None,
                           threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Ban batches from clicks already counted per (dt, userid, adid, batch_id)."""
    crossing = threshold_crossings(per_batch, stored_totals, threshold)
    return crossing.groupBy("userid").agg(F.min("batch_id").alias("banned_batch"))


def threshold_crossings(per_batch: DataFrame, stored_totals: DataFrame | None = None,
                        threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Batches after which a clicked key's ``total`` is at or above ``threshold``.

    Counting first means the window partition of even the hottest (day, user,
    ad) holds at most one row per batch of that day.
    """
    counts = per_batch.select(*USER_AD_KEY, "batch_id", F.col("count").alias("n"))
    if stored_totals is not None:
        # Stored totals enter the running sum as a row before every batch.
        seed = stored_totals.select(
            *USER_AD_KEY, F.lit(None).cast("bigint").alias("batch_id"),
            F.col("count").cast("bigint").alias("n"))
        counts = counts.unionByName(seed)
    upto = (Window.partitionBy(*USER_AD_KEY)
            .orderBy(F.col("batch_id").asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = counts.withColumn("total", F.sum("n").over(upto))
    return (running.where(F.col("batch_id").isNotNull() & (F.col("total") >= threshold))
            .select(*USER_AD_KEY, "batch_id", "total"))


def keep_before_ban(clicks: DataFrame, bans: DataFrame) -> DataFrame:
    """Clicks of unbanned users, and of banned users up to their ban batch."""
    joined = clicks.join(bans.select("userid", "banned_batch"), "userid", "left")
    kept = joined.where(F.col("banned_batch").isNull()
                        | (F.col("batch_id") <= F.col("banned_batch")))
    return kept.drop("banned_batch")

"""Per-minute ad trends over a sliding window of micro-batches.

The window is counted in batches (40 batches of 3 seconds are two minutes) and
selects clicks by arrival, while the minute label is the event time.  Clicks
are first reduced to one count per (batch, ad, minute); window sums are then
computed from those counts, never from raw clicks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 40

# Window ends worked on together: five minutes of 3-second batches.
BLOCK_BATCHES = 100


def series_of(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Gather (hm, count) pairs per group into a list sorted by ``hm`` as text.

    A list holds at most one entry per minute of the day (1,440), whatever the
    data volume: counts are reduced per minute before they are gathered.
    """
    pair = F.struct(F.col("hm"), F.col("count").cast("bigint").alias("count"))
    return counts.groupBy(*group_cols).agg(F.sort_array(F.collect_list(pair)).alias("series"))


def ad_minute_series(minute_counts: DataFrame) -> DataFrame:
    """One row per ad: its per-minute counts sorted by minute (``00:00`` first)."""
    return series_of(minute_counts, ["adid"])


def spread_over_windows(per_batch: DataFrame, width: int, last_batch: Column,
                        keys: list[str], first_batch: Column | None = None,
                        cluster_by: list[str] | None = None) -> DataFrame:
    """Sum ``count`` per window end n over batches n-width+1..n, for n <= ``last_batch``.

    ``per_batch`` has ``batch_id``, ``keys`` and ``count``.  Window ends run from
    the first batch with data (or ``first_batch``) to ``last_batch``, including
    ends in gaps without data, as long as their window is not empty.  With
    ``cluster_by`` the spread rows are shuffled once by window end and those
    columns, so that a later grouping by them needs no second shuffle.
    """
    if width < 1:
        raise ValueError("window width must be at least 1")
    lags = per_batch.select(
        "batch_id", *keys, "count",
        F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("lag"))
    shifted = lags.select(*keys, "count", (F.col("batch_id") + F.col("lag")).alias("end"))
    shifted = shifted.where(F.col("end") <= last_batch)
    if first_batch is not None:
        shifted = shifted.where(F.col("end") >= first_batch)
    if cluster_by:
        shifted = shifted.repartition("end", *cluster_by)
    return (shifted.groupBy(F.col("end").alias("batch_id"), *keys)
            .agg(F.sum("count").cast("bigint").alias("count")))


def batch_spells(counts: DataFrame, gap: int) -> DataFrame:
    """Per ad, its runs of batches: ``first_batch``, ``last_batch`` and the ``clicks`` in them.

    ``counts`` has ``adid``, ``batch_id`` and ``count``, and ``last_batch`` where a row stands
    for all batches up to that one.  A batch more than ``gap`` after the ad's one before
    starts another run.  An ad has one row per batch in the window, however many clicks it gets.
    """
    last = F.col("last_batch" if "last_batch" in counts.columns else "batch_id")
    per_batch = counts.groupBy("adid", "batch_id").agg(F.sum("count").alias("count"), F.max(last).alias("last_batch"))
    order = Window.partitionBy("adid").orderBy("batch_id")
    reached = F.max("last_batch").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("batch_id") - reached > gap, F.lit(True))
    return (per_batch.withColumn("starts", starts.cast("int"))
            .withColumn("spell", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("adid", "spell")
            .agg(F.min("batch_id").alias("first_batch"), F.max("last_batch").alias("last_batch"),
                 F.sum("count").cast("bigint").alias("clicks"))
            .drop("spell"))


def window_spans(per_batch: DataFrame, width: int, last_batch: Column, keys: list[str],
                 first_batch: Column | None = None, carried: DataFrame | None = None) -> DataFrame:
    """Spans of window ends (``low`` to ``high``) with the same positive window sum (``count``).

    Built from change points: a count enters the window at its batch and leaves
    ``width`` batches later, so a running sum over the change points of each key
    gives the window sum between consecutive changes.  The shuffle carries twice the
    per-batch counts, not ``width`` copies.  Ends run up to ``last_batch`` and from
    ``first_batch`` when given.

    With ``carried``, the window sums (``keys``, ``count``) at the end before
    ``first_batch``, the batches before that one are only needed where they leave the
    window: those from ``first_batch - width`` to ``last_batch - width``.
    """
    if width < 1:
        raise ValueError("window width must be at least 1")
    enters = per_batch.select(*keys, F.col("batch_id").alias("at"), F.col("count").alias("change"))
    leaves = per_batch.select(*keys, (F.col("batch_id") + width).alias("at"),
                              (-F.col("count")).alias("change"))
    if carried is not None:
        enters = enters.where(F.col("at") >= first_batch).unionByName(
            carried.select(*keys, first_batch.cast("bigint").alias("at"), F.col("count").alias("change")))
    changes = (enters.unionByName(leaves).repartition(*keys)
               .groupBy(*keys, "at").agg(F.sum("change").alias("change")))
    order = Window.partitionBy(*keys).orderBy("at")
    spans = changes.select(
        *keys, "at",
        F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("count"),
        F.lead("at").over(order).alias("next_at"))
    low = F.col("at") if first_batch is None else F.greatest(F.col("at"), first_batch)
    return (spans.select(*keys, "count", low.alias("low"),
                         F.least(F.col("next_at") - 1, last_batch).alias("high"))
            .where((F.col("count") > 0) & (F.col("low") <= F.col("high"))))


def trend_stretches(per_batch_minutes: DataFrame, width: int, last_batch: Column,
                    first_batch: Column | None = None, carried: DataFrame | None = None) -> DataFrame:
    """The trend with one row for all window ends, ``batch_id`` to ``last_batch``, that share an ad's series.

    Most ads are clicked in few batches, so their series seldom changes.  Spans are cut into
    blocks of batches and gathered by ad and block; a block holds at most one span per batch
    and minute, whatever the data volume.
    """
    spans = window_spans(per_batch_minutes, width, last_batch, ["adid", "hm"], first_batch, carried)
    start = F.col("block") * BLOCK_BATCHES
    cut = (spans.withColumn("block", F.explode(F.sequence(
               F.floor(F.col("low") / BLOCK_BATCHES), F.floor(F.col("high") / BLOCK_BATCHES))))
           .select("adid", "block", "hm", F.col("count").cast("bigint").alias("count"),
                   F.greatest("low", start).alias("low"), F.least("high", start + (BLOCK_BATCHES - 1)).alias("high")))
    blocks = cut.groupBy("adid", "block").agg(
        F.sort_array(F.collect_list(F.struct("hm", "count", "low", "high"))).alias("spans"))
    # The series changes where a span begins and after one ends.
    changes = F.array_sort(F.array_union(F.transform("spans", lambda span: span["low"]),
                                         F.transform("spans", lambda span: span["high"] + 1)))

    def series_from(at: Column) -> Column:
        holding = F.filter("spans", lambda span: (span["low"] <= at) & (span["high"] >= at))
        return F.transform(holding, lambda span: F.struct(span["hm"].alias("hm"), span["count"].alias("count")))

    stretches = blocks.withColumn("changes", changes).select("adid", F.inline(F.zip_with(
        F.slice("changes", 1, F.size("changes") - 1), F.slice("changes", 2, F.size("changes") - 1),
        lambda at, following: F.struct(at.alias("batch_id"), (following - 1).alias("last_batch"),
                                       series_from(at).alias("series")))))
    return stretches.where(F.size("series") > 0).select("batch_id", "last_batch", "adid", "series")


def each_batch(stretches: DataFrame) -> DataFrame:
    """One row per batch for rows that each stand for the batches ``batch_id`` to ``last_batch``."""
    others = [column for column in stretches.columns if column not in ("batch_id", "last_batch")]
    return stretches.select(F.explode(F.sequence("batch_id", "last_batch")).alias("batch_id"), *others)


def windowed_trend(per_batch_minutes: DataFrame, width: int, last_batch: Column,
                   first_batch: Column | None = None, carried: DataFrame | None = None) -> DataFrame:
    """Per window end and ad, the sorted per-minute counts of the window."""
    return each_batch(trend_stretches(per_batch_minutes, width, last_batch, first_batch, carried))

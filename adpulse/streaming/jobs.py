"""Streaming jobs run over stored tables: replays of a landing through the live code.

Each function takes a SparkSession and the folder of stored tables, replays
the relevant table as a stream through the same ``foreachBatch`` code the
live job runs on Kafka or a socket, processes everything available, and
returns the stored result.  State and checkpoints go to a fresh folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.clicks import arrival_batch
from adpulse.functions.text import utf8_text
from adpulse.operators.joins import broadcast_if_bounded
from adpulse.operators.offsets import offset_ranges
from adpulse.plans.tables import table_path
from adpulse.session import run_folder
from adpulse.sinks.console import first_rows_per_batch, print_batches
from adpulse.sources.messages import (
    CLICK_TOPIC,
    MESSAGE_COLUMNS,
    MESSAGE_KEY,
    MESSAGE_SCHEMA,
    arrived_since,
    distinct_messages,
    labelled_clicks,
    of_topics,
)
from adpulse.sources.streams import landing_stream, table_stream
from adpulse.streaming.ad_job import AdStreamJob
from adpulse.streaming.deliveries import Deliveries
from adpulse.streaming.epoch_tables import EpochTable
from adpulse.streaming.partition_sink import partition_handler, take_all
from adpulse.streaming.word_count import WordCountStreamJob, message_lines, text_lines

SOCKET_LINES_SCHEMA = "seq bigint, received_at timestamp, value string"


def run_ad_job(spark: SparkSession, tables: str, seeded_blacklist: bool = True,
               stored_totals: bool = True, threshold: int | None = 500,
               print_rows: int = 10) -> AdStreamJob:
    """Replay the click landing through the live ad job; returns the finished job."""
    state = run_folder(spark, "ad-job")
    job = AdStreamJob(
        spark, state,
        blacklist=table_path(tables, "black_list") if seeded_blacklist else None,
        user_ad_seed=table_path(tables, "user_ad_count") if stored_totals else None,
        area_city_seed=table_path(tables, "area_city_ad_count") if stored_totals else None,
        threshold=threshold, print_rows=print_rows)
    job.run_available(landing_stream(spark, tables, "topic_messages.parquet"),
                      f"{state}/checkpoint")
    return job


def realtime_area_city_totals(spark: SparkSession, tables: str) -> DataFrame:
    """The whole live ad job; returns the stored area-city-ad counters after it."""
    return run_ad_job(spark, tables).area_city_totals()


def live_new_bans(spark: SparkSession, tables: str) -> DataFrame:
    """Users the live ban loop bans, starting from zero totals and the seeded list."""
    return run_ad_job(spark, tables, stored_totals=False, print_rows=0).bans()


def live_fanout(spark: SparkSession, tables: str) -> DataFrame:
    """Per batch, accepted clicks and the sums of the three counter deltas."""
    return run_ad_job(spark, tables, print_rows=0).fanout()


def live_unblocked_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per batch and ad, the printed trend of clicks of users not on the seeded list."""
    return run_ad_job(spark, tables, stored_totals=False, threshold=None).trend()


def live_running_area_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Daily area-city-ad counters kept across micro-batches and restarts, without expiry.

    Every valid click counts, late ones on their own day however old.  The state holds
    a row per counter and the stretches of offsets taken, not the position of each message.
    """
    state = run_folder(spark, "running-totals")
    job = AdStreamJob(spark, state, threshold=None, with_trend=False, keep_history=False)
    job.run_available(landing_stream(spark, tables, "topic_messages.parquet"), f"{state}/checkpoint")
    return job.area_city_totals()


def _socket_word_job(spark: SparkSession, tables: str, name: str) -> WordCountStreamJob:
    state = run_folder(spark, name)
    job = WordCountStreamJob(spark, state, text_lines(arrival="received_at"))
    job.run_available(table_stream(spark, tables, SOCKET_LINES_SCHEMA,
                                   "socket_lines.parquet"), f"{state}/checkpoint")
    return job


def socket_batch_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per 3-second batch of received lines, word counts printed and stored per batch."""
    return _socket_word_job(spark, tables, "socket-word-count").counts()


def topic_word_job(spark: SparkSession, tables: str, topics: tuple[str, ...],
                   print_values: int = 0, name: str = "topic-word-count"
                   ) -> WordCountStreamJob:
    state = run_folder(spark, name)
    job = WordCountStreamJob(spark, state, message_lines(topics=topics),
                             print_values=print_values)
    job.run_available(landing_stream(spark, tables, "topic_messages.parquet"),
                      f"{state}/checkpoint")
    return job


def chatter_batch_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-batch word counts of the chatter topic; also prints raw values."""
    return topic_word_job(spark, tables, ("chatter",), print_values=10).counts()


def all_topics_live_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-batch word counts over every topic of the landing."""
    return topic_word_job(spark, tables, ("ads_log", "chatter")).counts()


def printed_lines(spark: SparkSession, tables: str, rows: int = 10) -> DataFrame:
    """The rows a console sink prints: at most ``rows`` lines of each batch."""
    state = run_folder(spark, "console")
    printed = EpochTable(spark, f"{state}/tables", "printed", "batch_id bigint, value string")
    printed.create()

    def show(frame: DataFrame, epoch: int) -> None:
        lines = frame.select(arrival_batch(F.col("received_at")).alias("batch_id"), "value")
        printed.write(first_rows_per_batch(lines, rows), epoch)
        print_batches(printed.read_epoch(epoch))

    stream = table_stream(spark, tables, SOCKET_LINES_SCHEMA, "socket_lines.parquet")
    (stream.writeStream.foreachBatch(show).option("checkpointLocation", f"{state}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return printed.read().drop("epoch")


def received_chatter_word_counts(spark: SparkSession, tables: str, readers: int = 2) -> DataFrame:
    """Per-batch word counts of the chatter topic, read by several parallel readers.

    Like the consumers of a group, each reader has its own share of the topic's partitions.
    """
    state = run_folder(spark, "group-word-count")
    shares = [landing_stream(spark, tables, "topic_messages.parquet")
              .where(F.pmod("partition", F.lit(readers)) == reader) for reader in range(readers)]
    job = WordCountStreamJob(spark, state, message_lines(topics=("chatter",)))
    job.run_available(reduce(DataFrame.unionByName, shares), f"{state}/checkpoint")
    return job.counts()


def subscribed_messages(spark: SparkSession, tables: str, topics: tuple[str, ...] = ("ads_log",),
                        since: datetime | None = None) -> DataFrame:
    """Every message of the listed topics read once through a checkpointed stream.

    Reads from the earliest message, or only what arrived from the moment ``since`` on.
    """
    state = run_folder(spark, "subscribe")
    landed = EpochTable(spark, f"{state}/tables", "messages", MESSAGE_SCHEMA)
    landed.create()
    deliveries = Deliveries(spark, f"{state}/tables")
    deliveries.create()
    stream = of_topics(landing_stream(spark, tables, "topic_messages.parquet"), topics)
    if since is not None:
        stream = arrived_since(stream, since)
    (stream.writeStream
     .foreachBatch(lambda frame, epoch: landed.write(
         distinct_messages(deliveries.take(frame, epoch)), epoch))
     .option("checkpointLocation", f"{state}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return landed.read().select(*MESSAGE_COLUMNS)


def read_listed_partitions(spark: SparkSession, stream: DataFrame, start_offsets: DataFrame,
                           state: str) -> DataFrame:
    """Run a reader of listed partitions over all that ``stream`` has; everything it consumed so far.

    ``start_offsets`` apply to the first run in the folder ``state``, which keeps them;
    later runs go on from the checkpoint.  Each micro-batch prints its offset ranges
    per topic and partition.
    """
    consumed = EpochTable(spark, f"{state}/tables", "consumed",
                          "topic string, partition int, offset bigint, value string")
    consumed.create()
    deliveries = Deliveries(spark, f"{state}/tables")
    deliveries.create()
    first_starts = f"{state}/first-start-offsets"
    start_offsets.select("topic", "partition", F.col("offset").alias("start_offset")).write.mode(
        "ignore").parquet(first_starts)
    starts = broadcast_if_bounded(spark.read.parquet(first_starts))

    def read_batch(frame: DataFrame, epoch: int) -> None:
        picked = frame.join(starts, ["topic", "partition"]).where(
            F.col("offset") >= F.col("start_offset"))
        rows = deliveries.take(picked.select(*MESSAGE_KEY, utf8_text(F.col("value")).alias("value")), epoch)
        consumed.write(distinct_messages(rows), epoch)
        ranges = offset_ranges(consumed.read_epoch(epoch).withColumn(
            "batch_id", F.lit(epoch).cast("bigint")))
        print_batches(ranges, title="Offset ranges of micro-batch")

    (stream.writeStream.foreachBatch(read_batch)
     .option("checkpointLocation", f"{state}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return consumed.read().drop("epoch")


def offset_reader_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Messages of the listed partitions from their start offsets, with positions."""
    return read_listed_partitions(
        spark, landing_stream(spark, tables, "topic_messages.parquet"),
        spark.read.parquet(table_path(tables, "start_offsets")), run_folder(spark, "offset-reader"))


CLICK_BATCH_SCHEMA = ("batch_id bigint, partition int, offset bigint, ts_ms bigint, "
                      "area string, city string, userid string, adid string")


def clicks_handed_to_writer(spark: SparkSession, tables: str) -> DataFrame:
    """Valid clicks of each micro-batch handed to a per-partition writer; what it received."""
    state = run_folder(spark, "partition-sink")
    received = EpochTable(spark, f"{state}/tables", "received", CLICK_BATCH_SCHEMA)
    received.create()
    deliveries = Deliveries(spark, f"{state}/tables")
    deliveries.create()

    def prepare(batch: DataFrame, epoch: int) -> DataFrame:
        return labelled_clicks(deliveries.take(of_topics(batch, CLICK_TOPIC), epoch), received.columns)

    stream = landing_stream(spark, tables, "topic_messages.parquet")
    (stream.writeStream.foreachBatch(partition_handler(take_all, received, prepare))
     .option("checkpointLocation", f"{state}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return received.read().drop("epoch")


def _line_feed(spark: SparkSession, tables: str) -> DataFrame:
    from adpulse.sources.line_source import SOURCE_NAME, register

    register(spark)
    return (spark.readStream.format(SOURCE_NAME)
            .option("path", table_path(tables, "socket_lines")).load())


def line_feed_values(spark: SparkSession, tables: str) -> DataFrame:
    """The lines delivered by the registered line source, read to the end."""
    state = run_folder(spark, "line-feed")
    lines = EpochTable(spark, f"{state}/tables", "lines", "value string")
    lines.create()
    (_line_feed(spark, tables).writeStream
     .foreachBatch(lambda frame, epoch: lines.write(frame.select("value"), epoch))
     .option("checkpointLocation", f"{state}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return lines.read().select("value")


def line_feed_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per-batch word counts over lines delivered by the registered line source."""
    state = run_folder(spark, "line-feed-word-count")
    job = WordCountStreamJob(spark, state, text_lines(arrival="received_at"))
    job.run_available(_line_feed(spark, tables), f"{state}/checkpoint")
    return job.counts()


OFFSET_RANGE_SCHEMA = ("batch_id bigint, topic string, partition int, from_offset bigint, "
                       "until_offset bigint")


def live_offset_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Per arrival batch, topic and partition, the offset range a stream consumed.

    Each micro-batch records its ranges in its own epoch partition; an arrival
    batch split over two micro-batches is merged when read.
    """
    state = run_folder(spark, "offset-ranges")
    ranges = EpochTable(spark, f"{state}/tables", "ranges", OFFSET_RANGE_SCHEMA)
    ranges.create()

    def record(frame: DataFrame, epoch: int) -> None:
        batches = frame.withColumn("batch_id", arrival_batch(F.col("timestamp")))
        ranges.write(offset_ranges(batches), epoch)

    (landing_stream(spark, tables, "topic_messages.parquet").writeStream
     .foreachBatch(record).option("checkpointLocation", f"{state}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return (ranges.read().groupBy("batch_id", "topic", "partition")
            .agg(F.min("from_offset").alias("from_offset"),
                 F.max("until_offset").alias("until_offset")))

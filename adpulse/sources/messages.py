"""Message-topic landings: reading, de-duplication, offsets and click parsing.

A landing holds one row per delivered message with Kafka's own columns:
``topic, partition, offset, timestamp, timestampType, key, value``.  A landing
that was restarted can hold exact copies of a message (same topic, partition
and offset); those count once.  A producer retry lands the same payload at a
new offset and counts again.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.clicks import (
    CLICK_COLUMNS,
    arrival_batch,
    click_day,
    click_fields,
    click_minute,
    click_reject_reason,
    is_click_line,
)
from adpulse.functions.text import utf8_text
from adpulse.operators.joins import broadcast_if_bounded

MESSAGE_KEY = ["topic", "partition", "offset"]
MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestampType",
                   "key", "value"]
MESSAGE_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
                  "timestampType int, key binary, value binary")
CLICK_TOPIC = "ads_log"
#: Topic and partition of heartbeats: messages without a payload that only tell the time.
HEARTBEAT_TOPIC = "_heartbeat"
HEARTBEAT_PARTITION = -1


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """A stored landing of message topics (Parquet)."""
    return spark.read.parquet(path)


def of_topics(messages: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Messages of the listed topics; the predicate reaches the Parquet scan."""
    names = [topics] if isinstance(topics, str) else list(topics)
    return messages.where(F.col("topic").isin(names))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a message are exact, and every column callers derive from a
    message is a function of it, so distinct rows are distinct messages.
    ``distinct`` plans a hash aggregate (``dropDuplicates`` on the key alone
    would keep ``first()`` of string columns and fall back to sorting).
    Callers project to the columns they need first: the shuffle then carries
    parsed fields, not raw payloads.
    """
    return messages.distinct()


def message_values(messages: DataFrame) -> DataFrame:
    """Each message's payload as UTF-8 text; key and metadata dropped."""
    return (distinct_messages(messages.select(*MESSAGE_KEY, utf8_text(F.col("value")).alias("text")))
            .select(F.col("text").alias("value")))


def from_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Messages of the listed (topic, partition) pairs at or after the start offset.

    Partitions that are not listed give nothing.  ``start_offsets`` has one row
    per partition; after a size check it is broadcast, so the landing is not
    shuffled for the join and a hot partition cannot skew it.
    """
    starts = start_offsets.select(
        "topic", "partition", F.col("offset").alias("start_offset"))
    picked = messages.join(broadcast_if_bounded(starts), ["topic", "partition"], "inner")
    picked = picked.where(F.col("offset") >= F.col("start_offset"))
    return distinct_messages(picked.select(*MESSAGE_COLUMNS))


def with_batch(messages: DataFrame, seconds: int = 3,
               arrival: str = "timestamp") -> DataFrame:
    """Add ``batch_id``: the micro-batch that an arrival time falls in."""
    return messages.withColumn("batch_id", arrival_batch(F.col(arrival), seconds))


def click_topic_lines(messages: DataFrame, topic: str | Iterable[str] = CLICK_TOPIC) -> DataFrame:
    """Messages of the click topic with the payload decoded: topic, partition, offset,
    timestamp, line."""
    return of_topics(messages, topic).select(
        "topic", "partition", "offset", "timestamp", utf8_text(F.col("value")).alias("line"))


def classify_clicks(messages: DataFrame, topic: str | Iterable[str] = CLICK_TOPIC, keep_text: bool = False) -> DataFrame:
    """Every distinct message of the click topic, parsed or quarantined.

    Columns: partition, offset, timestamp, ts_ms, area, city, userid, adid
    (null for rejects), value (the text, for rejects only unless ``keep_text``)
    and reason (null for valid clicks).  Used where one pass must feed both outputs.
    """
    lines = click_topic_lines(messages, topic).withColumn("valid", is_click_line(F.col("line")))
    valid = F.col("valid")
    fields = [F.when(valid, field).alias(field_name)
              for field, field_name in zip(click_fields(F.col("line")), CLICK_COLUMNS)]
    classified = lines.select(
        "topic", "partition", "offset", "timestamp", *fields,
        (F.col("line") if keep_text else F.when(~valid, F.col("line"))).alias("value"),
        F.when(~valid, click_reject_reason(F.col("line"))).alias("reason"))
    return distinct_messages(classified).drop("topic")


def parse_clicks(messages: DataFrame, topic: str = CLICK_TOPIC,
                 strict: bool = False) -> DataFrame:
    """Typed clicks of the click topic, one per distinct message.

    Columns: partition, offset, timestamp, ts_ms, area, city, userid, adid.
    Invalid lines are left out (see :func:`click_rejects`); with ``strict``
    the first invalid line fails the job instead.
    """
    lines = click_topic_lines(messages, topic)
    if strict:
        lines = lines.withColumn("line", F.when(
            is_click_line(F.col("line")), F.col("line")).otherwise(F.raise_error(F.concat(
                F.lit("invalid click line at partition "), F.col("partition").cast("string"),
                F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "),
                click_reject_reason(F.col("line")))).cast("string")))
    valid = lines.where(is_click_line(F.col("line")))
    typed = valid.select("topic", "partition", "offset", "timestamp", *click_fields(F.col("line")))
    return distinct_messages(typed).drop("topic")


def click_rejects(messages: DataFrame, topic: str = CLICK_TOPIC,
                  also: tuple[str, ...] = ()) -> DataFrame:
    """Click-topic messages that are not valid click lines, with the reason.

    Columns: partition, offset, value (decoded text, null stays null), reason, and
    the message columns named in ``also``.
    Together with :func:`parse_clicks` it covers every message exactly once.
    """
    lines = click_topic_lines(messages, topic)
    bad = lines.where(~is_click_line(F.col("line"))).select(
        "topic", "partition", "offset", F.col("line").alias("value"),
        click_reject_reason(F.col("line")).alias("reason"), *also)
    return distinct_messages(bad).drop("topic")


def valid_clicks(messages: DataFrame, tz: str = "UTC", seconds: int = 3,
                 topic: str = CLICK_TOPIC) -> DataFrame:
    """Fields and labels of every delivered valid click; copies of a message are still in it."""
    lines = click_topic_lines(messages, topic).where(is_click_line(F.col("line")))
    return label_clicks(lines.select("partition", "offset", "timestamp", *click_fields(F.col("line"))),
                        tz, seconds)


def labelled_clicks(messages: DataFrame, columns: Iterable[str], tz: str = "UTC",
                    seconds: int = 3, topic: str = CLICK_TOPIC) -> DataFrame:
    """The listed fields and labels of every valid click, one row per distinct message.

    Labels are added before copies are removed, so the shuffle that removes them
    carries a message's position and the listed columns, nothing else.
    """
    wanted = list(dict.fromkeys(columns))
    position = [name for name in ("partition", "offset") if name not in wanted]
    return distinct_messages(
        valid_clicks(messages, tz, seconds, topic).select(*position, *wanted)).select(*wanted)


def arrived_since(messages: DataFrame, moment: datetime) -> DataFrame:
    """Messages that arrived at or after ``moment``, for a reader that starts at the latest position."""
    return messages.where(F.col("timestamp") >= F.lit(moment))


def label_clicks(clicks: DataFrame, tz: str = "UTC", seconds: int = 3) -> DataFrame:
    """Add ``batch_id`` (arrival micro-batch), ``dt`` and ``hm`` (event day, minute)."""
    return (clicks
            .withColumn("batch_id", arrival_batch(F.col("timestamp"), seconds))
            .withColumn("dt", click_day(F.col("ts_ms"), tz))
            .withColumn("hm", click_minute(F.col("ts_ms"), tz)))

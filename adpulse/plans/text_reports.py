"""Reports over text lines and raw messages: tokens, word counts, offsets.

Each job takes a SparkSession and the folder of stored tables.  The ``*_SQL``
constants state the same results in DuckDB SQL over the tables registered as
views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.clicks import arrival_batch
from adpulse.functions.text import utf8_text
from adpulse.operators.offsets import offset_ranges
from adpulse.operators.words import tokenize, word_counts
from adpulse.plans.tables import table
from adpulse.sources.messages import (
    MESSAGE_KEY,
    distinct_messages,
    from_offsets,
    message_values,
    of_topics,
    with_batch,
)

# DuckDB: the tokens of a line split on single spaces, trailing empty tokens
# dropped (an empty line gives one empty token, a line of spaces none).
_TOKENS_SQL = """CASE WHEN {line} = '' THEN ['']
     WHEN rtrim({line}, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim({line}, ' '), ' ') END"""


def line_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """One row per token of each received line: seq, pos, token."""
    return tokenize(table(spark, tables, "socket_lines"), keep=("seq",))


LINE_TOKENS_SQL = f"""
SELECT seq, CAST(pos - 1 AS INTEGER) AS pos, tokens[pos] AS token
FROM (SELECT seq, {_TOKENS_SQL.format(line='value')} AS tokens FROM socket_lines),
     LATERAL (SELECT unnest(generate_series(1, len(tokens))) AS pos)"""


def line_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each distinct token over all received lines."""
    return word_counts(table(spark, tables, "socket_lines"))


LINE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_TOKENS_SQL.format(line='value')}) AS word FROM socket_lines)
GROUP BY word"""


def line_batch_word_counts(spark: SparkSession, tables: str, seconds: int = 3) -> DataFrame:
    """Per 3-second arrival batch of received lines, occurrences of each token."""
    lines = table(spark, tables, "socket_lines").withColumn(
        "batch_id", arrival_batch(F.col("received_at"), seconds))
    return word_counts(lines, by=("batch_id",))


LINE_BATCH_WORD_COUNTS_SQL = f"""
SELECT batch_id, word, count(*) AS count
FROM (SELECT CAST(floor(epoch_us(received_at) / 3000000.0) AS BIGINT) AS batch_id,
             unnest({_TOKENS_SQL.format(line='value')}) AS word
      FROM socket_lines)
GROUP BY batch_id, word"""


def topic_batch_word_counts(spark: SparkSession, tables: str,
                            topics: tuple[str, ...] = ("chatter",),
                            seconds: int = 3) -> DataFrame:
    """Per arrival batch of the listed topics, occurrences of each token."""
    messages = of_topics(table(spark, tables, "topic_messages"), topics)
    texts = distinct_messages(messages.select(
        *MESSAGE_KEY, arrival_batch(F.col("timestamp"), seconds).alias("batch_id"),
        utf8_text(F.col("value")).alias("value")))
    return word_counts(texts, by=("batch_id",))


def _topic_word_counts_sql(topics: tuple[str, ...]) -> str:
    listed = ", ".join(f"'{t}'" for t in topics)
    return f"""
WITH msgs AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages
    WHERE topic IN ({listed})
),
texts AS (
    SELECT CAST(floor(epoch_us("timestamp") / 3000000.0) AS BIGINT) AS batch_id,
           try(decode(value)) AS line
    FROM msgs
)
SELECT batch_id, word, count(*) AS count
FROM (SELECT batch_id, unnest({_TOKENS_SQL.format(line='line')}) AS word FROM texts)
GROUP BY batch_id, word"""


CHATTER_BATCH_WORD_COUNTS_SQL = _topic_word_counts_sql(("chatter",))


def all_topics_batch_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per arrival batch over every topic of the landing, occurrences of each token."""
    return topic_batch_word_counts(spark, tables, ("ads_log", "chatter"))


def payload_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct message's payload as UTF-8 text."""
    return message_values(table(spark, tables, "topic_messages"))


def batch_offset_ranges(spark: SparkSession, tables: str, seconds: int = 3) -> DataFrame:
    """Per arrival batch, topic and partition, the offset range consumed."""
    return offset_ranges(with_batch(table(spark, tables, "topic_messages"), seconds))


BATCH_OFFSET_RANGES_SQL = """
SELECT CAST(floor(epoch_us("timestamp") / 3000000.0) AS BIGINT) AS batch_id, topic, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM topic_messages
GROUP BY 1, topic, "partition\""""


def click_topic_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct message of the click topic, all columns unchanged."""
    return distinct_messages(of_topics(table(spark, tables, "topic_messages"), "ads_log"))


CLICK_TOPIC_MESSAGES_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", timestampType, key, value
FROM topic_messages WHERE topic = 'ads_log'"""


def messages_from_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Messages of the listed partitions at or after their start offsets."""
    return from_offsets(table(spark, tables, "topic_messages"),
                        table(spark, tables, "start_offsets"))


MESSAGES_FROM_OFFSETS_SQL = """
SELECT DISTINCT m.topic, m."partition", m."offset", m."timestamp", m.timestampType, m.key, m.value
FROM topic_messages m JOIN start_offsets s ON m.topic = s.topic AND m."partition" = s."partition"
WHERE m."offset" >= s."offset\""""


def consumed_from_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Each message consumed from the start offsets: position and decoded value."""
    picked = messages_from_offsets(spark, tables)
    return picked.select(*MESSAGE_KEY, utf8_text(F.col("value")).alias("value"))



LINE_VALUES_SQL = "SELECT value FROM socket_lines"

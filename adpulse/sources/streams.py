"""Streaming sources: Kafka topics, landed topic files, sockets.

Every job accepts any stream with Kafka's message columns (or, for text jobs,
a ``value`` column), so a live Kafka topic and a replay of its landing are
interchangeable.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.sources.messages import HEARTBEAT_PARTITION, HEARTBEAT_TOPIC, MESSAGE_COLUMNS, MESSAGE_SCHEMA


def kafka_options(bootstrap_servers: str, topics: str | Iterable[str] | None = None,
                  starting_offsets: str = "latest", assign: str | None = None,
                  group_id: str | None = None, min_partitions: int | None = None,
                  max_offsets_per_trigger: int | None = None,
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source.

    ``topics`` subscribes to a list; ``assign`` (JSON) reads listed partitions
    only.  ``starting_offsets`` is ``earliest``, ``latest`` or a JSON of
    per-partition offsets; it applies to the first run only, after which the
    checkpoint takes over.  ``min_partitions`` asks for more parallel readers
    than topic partitions.  Credentials go in ``extra`` as ``kafka.*`` options
    supplied by the caller.
    """
    options = {"kafka.bootstrap.servers": bootstrap_servers,
               "startingOffsets": starting_offsets,
               "failOnDataLoss": "false"}
    if assign is not None:
        options["assign"] = assign
    elif topics is not None:
        names = [topics] if isinstance(topics, str) else list(topics)
        options["subscribe"] = ",".join(names)
    else:
        raise ValueError("give topics or assign")
    if group_id:
        options["kafka.group.id"] = group_id
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    options.update(extra or {})
    return options


def kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A Kafka topic as a stream of message rows (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**options).load()


def start_offsets_json(rows: Iterable[tuple[str, int, int]]) -> tuple[str, str]:
    """``assign`` and ``startingOffsets`` JSON for listed (topic, partition, offset).

    The offsets are a handful of configuration rows per topic partition.
    """
    assign: dict[str, list[int]] = {}
    starts: dict[str, dict[str, int]] = {}
    for topic, partition, offset in rows:
        assign.setdefault(topic, []).append(int(partition))
        starts.setdefault(topic, {})[str(int(partition))] = int(offset)
    return json.dumps(assign, sort_keys=True), json.dumps(starts, sort_keys=True)


def landing_stream(spark: SparkSession, folder: str, files: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing of topic messages (Parquet files in ``folder``) replayed as a stream.

    New files are picked up in modification-time order; ``files`` is a glob
    on file names (for a folder shared with other tables) and
    ``max_files_per_trigger`` bounds one micro-batch.
    """
    return table_stream(spark, folder, MESSAGE_SCHEMA, files, max_files_per_trigger)


def table_stream(spark: SparkSession, folder: str, schema: str, files: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files in ``folder`` replayed as a stream of their rows."""
    reader = spark.readStream.schema(schema)
    if files:
        reader = reader.option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def with_heartbeat(messages: DataFrame) -> DataFrame:
    """A stream of messages with a heartbeat every second, so that micro-batches run while none arrive.

    The ad job needs it to go on with its trend when nobody clicks.
    """
    beats = (messages.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1)
             .load())
    return messages.select(*MESSAGE_COLUMNS).unionByName(heartbeats(beats))


def heartbeats(times: DataFrame) -> DataFrame:
    """Heartbeat messages at the ``timestamp`` of each row."""
    return times.select(
        F.lit(HEARTBEAT_TOPIC).alias("topic"), F.lit(HEARTBEAT_PARTITION).alias("partition"),
        F.unix_millis("timestamp").alias("offset"), "timestamp", F.lit(0).alias("timestampType"),
        F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"))


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP server, one ``value`` row per line.

    The socket source cannot replay, so it suits stateless per-batch jobs only.
    """
    return (spark.readStream.format("socket")
            .option("host", host).option("port", port).load())

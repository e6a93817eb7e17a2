"""Load and save jobs: JSON lines of people, files by format, counter tables.

Each job takes a SparkSession and the folder of stored tables; jobs that
write use a fresh folder under ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.blacklist import threshold_offenders
from adpulse.operators.counters import insert_if_absent
from adpulse.operators.counts import USER_AD_KEY, daily_user_ad_counts
from adpulse.plans.click_reports import LABELLED_CLICKS_SQL, clicks
from adpulse.plans.tables import table, table_path
from adpulse.session import run_folder
from adpulse.sinks.counter_store import CounterStore
from adpulse.sinks.files import write_files, write_json
from adpulse.sinks.kafka import append_to_landing, message_records
from adpulse.functions.clicks import click_line
from adpulse.sources.messages import parse_clicks
from adpulse.sources.files import json_objects, json_rejects, preview, read_files


def people(spark: SparkSession, tables: str) -> DataFrame:
    """People from the JSON lines, with the schema ``age bigint, name string``."""
    return json_objects(table(spark, tables, "people_lines"))


PEOPLE_SQL = """
SELECT CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(line, '$.age') AS BIGINT) END AS age,
       CASE WHEN json_type(line, '$.name') = 'VARCHAR'
            THEN json_extract_string(line, '$.name') END AS name
FROM people_lines
WHERE trim(line) <> ''
  AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"""


def people_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Non-empty JSON lines of people that are not JSON objects: line_no, line."""
    return json_rejects(table(spark, tables, "people_lines"), keep=("line_no",))


PEOPLE_REJECTS_SQL = """
SELECT line_no, line FROM people_lines
WHERE trim(line) <> ''
  AND NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"""


def people_json_lines(spark: SparkSession, tables: str) -> DataFrame:
    """People written back as JSON lines (null fields left out); the lines written."""
    target = f"{run_folder(spark, 'people-json')}/people"
    write_json(people(spark, tables), target)
    return spark.read.text(target).withColumnRenamed("value", "line")


def people_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """People read and written back in two equivalent ways; the lines written.

    Writes once through the JSON call and once through the format name, checks
    that both give the same lines and that writing to an existing path fails,
    and reports how many lines were rejected.
    """
    folder = run_folder(spark, "people-round-trip")
    rows = people(spark, tables)
    write_json(rows, f"{folder}/json_call")
    write_files(rows, f"{folder}/format_name", "json")
    try:
        write_json(rows, f"{folder}/json_call")
        raise RuntimeError("writing to an existing path did not fail")
    except AnalysisException:
        pass
    first = spark.read.text(f"{folder}/json_call")
    second = spark.read.text(f"{folder}/format_name")
    if first.exceptAll(second).limit(1).count() or second.exceptAll(first).limit(1).count():
        raise RuntimeError("the two write styles gave different lines")
    rejected = people_rejects(spark, tables).count()
    print(f"rejected JSON lines: {rejected}")
    return first.withColumnRenamed("value", "line")


def landing_by_format(spark: SparkSession, tables: str) -> DataFrame:
    """The message landing read as Parquet by format name."""
    return read_files(spark, table_path(tables, "topic_messages"), "parquet")


LANDING_SQL = "SELECT * FROM topic_messages"


def landing_written_back(spark: SparkSession, tables: str) -> DataFrame:
    """The message landing written as Parquet with overwrite, read back."""
    target = f"{run_folder(spark, 'landing-copy')}/messages"
    write_files(landing_by_format(spark, tables), target, "parquet", mode="overwrite")
    return read_files(spark, target, "parquet")


CATEGORIES_SQL = "SELECT id, name, category1_id FROM base_category2"


def category_preview(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """At most ``n`` rows of the second-level categories, shown and returned."""
    return preview(table(spark, tables, "base_category2"), n)


def user_ad_counts_after_merge(spark: SparkSession, tables: str, batch_id: int = 0) -> DataFrame:
    """Stored daily user-ad counters after adding the landing's counts under one batch id."""
    folder = run_folder(spark, "user-ad-merge")
    store = CounterStore(spark, folder, "user_ad_count", USER_AD_KEY,
                         seed=table(spark, tables, "user_ad_count"))
    store.apply(daily_user_ad_counts(clicks(spark, tables, USER_AD_KEY)), batch_id)
    return store.write_merged(f"{folder}/merged")


USER_AD_COUNTS_AFTER_MERGE_SQL = f"""WITH {LABELLED_CLICKS_SQL}
SELECT dt, userid, adid, CAST(sum(count) AS BIGINT) AS count FROM (
    SELECT dt, userid, adid, count FROM user_ad_count
    UNION ALL SELECT dt, userid, adid, 1 FROM labelled_clicks
) GROUP BY dt, userid, adid"""


def blacklist_with_offenders(spark: SparkSession, tables: str, threshold: int = 500) -> DataFrame:
    """The blacklist after adding users with a stored daily total at the threshold.

    Adding the same users again changes nothing; the merged table is written
    and read back.
    """
    folder = run_folder(spark, "blacklist-merge")
    existing = table(spark, tables, "black_list")
    offenders = threshold_offenders(table(spark, tables, "user_ad_count"), threshold)
    merged = insert_if_absent(existing, offenders)
    merged.write.parquet(f"{folder}/black_list_1")
    once = spark.read.parquet(f"{folder}/black_list_1")
    insert_if_absent(once, offenders).write.parquet(f"{folder}/black_list_2")
    return spark.read.parquet(f"{folder}/black_list_2").select(
        "userid", F.col("added_at").cast("timestamp"))


def published_lines(spark: SparkSession, tables: str, topic: str = "lines") -> DataFrame:
    """Received lines published as keyless messages to ``topic``; the new messages.

    Published to a stored landing of the topic; ``adpulse.sinks.kafka.publish``
    sends the same records to a broker.
    """
    folder = f"{run_folder(spark, 'publish')}/landing"
    records = message_records(table(spark, tables, "socket_lines"), topic)
    append_to_landing(records, folder)
    landed = spark.read.parquet(folder).where(F.col("topic") == topic)
    return landed.select("key", F.col("value").cast("string").alias("value"))


def published_click_lines(spark: SparkSession, tables: str, topic: str = "click_lines") -> DataFrame:
    """Valid clicks with no empty field turned back into log lines and published."""
    parsed = parse_clicks(table(spark, tables, "topic_messages"))
    fields = ["area", "city", "userid", "adid"]
    complete = parsed
    for name in fields:
        complete = complete.where(F.col(name).isNotNull() & (F.col(name) != ""))
    lines = complete.select(click_line(F.col("ts_ms"), *(F.col(n) for n in fields)).alias("value"))
    folder = f"{run_folder(spark, 'publish-clicks')}/landing"
    append_to_landing(message_records(lines, topic), folder)
    landed = spark.read.parquet(folder).where(F.col("topic") == topic)
    return landed.select("key", F.col("value").cast("string").alias("value"))


PUBLISHED_CLICK_LINES_SQL = f"""WITH {LABELLED_CLICKS_SQL}
SELECT NULL::BLOB AS key, concat_ws(' ', CAST(ts_ms AS VARCHAR), area, city, userid, adid) AS value
FROM valid_clicks
WHERE area <> '' AND city <> '' AND userid <> '' AND adid <> ''"""

PUBLISHED_LINES_SQL = "SELECT NULL::BLOB AS key, value FROM socket_lines"

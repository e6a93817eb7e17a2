"""Files, databases, counters, printing and query plans."""

from __future__ import annotations

import collections
import datetime as dt
import io
import json
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adpulse.functions.weighted import weighted_assign
from adpulse.operators.counters import add_counts, insert_if_absent
from adpulse.plans import click_reports, io_jobs, text_reports
from adpulse.plans.tables import table
from adpulse.sinks.console import first_rows_per_batch, print_batches
from adpulse.sinks.counter_store import CounterStore
from adpulse.sources.messages import MESSAGE_SCHEMA
from adpulse.sources.streams import kafka_options, landing_stream, start_offsets_json
from adpulse.streaming import jobs as live

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def derby_url() -> str:
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def landing_rows(tables: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, "topic_messages.parquet")).to_pylist()


def test_message_values_decode_like_python(spark, small_tables):
    want = collections.Counter()
    seen = set()
    for row in landing_rows(small_tables):
        key = (row["topic"], row["partition"], row["offset"])
        if key in seen:
            continue
        seen.add(key)
        value = row["value"]
        want[None if value is None else value.decode("utf-8", "replace")] += 1
    got = collections.Counter(r.value for r in text_reports.payload_texts(spark, small_tables)
                              .collect())
    assert got == want


def test_rejects_and_clicks_cover_every_click_message_once(spark, small_tables):
    keys = {(r["partition"], r["offset"]) for r in landing_rows(small_tables)
            if r["topic"] == "ads_log"}
    clicks = click_reports.parsed_clicks(spark, small_tables).select("partition", "offset")
    rejects = click_reports.rejected_click_lines(spark, small_tables)
    got = [tuple(r) for r in clicks.union(rejects.select("partition", "offset")).collect()]
    assert len(got) == len(set(got)) and set(got) == keys
    assert {r.reason for r in rejects.collect()} <= {"null_or_empty", "too_few_fields",
                                                     "bad_timestamp"}


def test_reject_summary_counts_like_python(spark, small_tables):
    import re
    want: collections.Counter = collections.Counter()
    seen = set()
    for row in landing_rows(small_tables):
        key = (row["partition"], row["offset"])
        if row["topic"] != "ads_log" or key in seen:
            continue
        seen.add(key)
        value = row["value"]
        line = None if value is None else value.decode("utf-8", "replace")
        parts = [] if line is None else line.split(" ")
        while len(parts) > 1 and parts[-1] == "":
            parts.pop()
        if line is not None and line.strip(" ") == "" and line != "":
            parts = []
        if line is None or line == "":
            reason = "null_or_empty"
        elif len(parts) < 5:
            reason = "too_few_fields"
        elif not re.fullmatch(r"[+-]?[0-9]+", parts[0]) or not (
                -(2 ** 63) <= int(parts[0]) < 2 ** 63):
            reason = "bad_timestamp"
        else:
            continue
        want[(row["timestamp"].strftime("%Y-%m-%d"), reason)] += 1
    got = {(r.arrival_dt, r.reason): r["count"]
           for r in click_reports.rejected_line_summary(spark, small_tables).collect()}
    assert got == dict(want)


def test_weighted_assignment_is_stable_and_follows_weights(spark, small_tables):
    cities = table(spark, small_tables, "city_info")
    users = spark.range(20_000).select(F.col("id").cast("string").alias("userid"))
    first = weighted_assign(users, "userid", cities, "city_id", "weight", seed=7)
    second = weighted_assign(users, "userid", cities, "city_id", "weight", seed=7)
    assert first.count() == 20_000
    assert first.exceptAll(second).count() == 0
    weights = {r.city_id: r.weight for r in cities.collect()}
    total = sum(weights.values())
    shares = {r.city_id: r["count"] / 20_000 for r in first.groupBy("city_id").count().collect()}
    for city, weight in weights.items():
        assert abs(shares.get(city, 0.0) - weight / total) < 0.01


def test_counter_store_applies_a_batch_once(spark, tmp_path):
    seed = spark.createDataFrame([("d", "u", "a", 2)], "dt string, userid string, adid string, "
                                                       "count bigint")
    delta = spark.createDataFrame([("d", "u", "a", 3), ("d", "v", "a", 1)],
                                  "dt string, userid string, adid string, count bigint")
    store = CounterStore(spark, str(tmp_path), "user_ad", ["dt", "userid", "adid"], seed)
    store.apply(delta, 5)
    store.apply(delta, 5)
    merged = {(r.userid): r["count"] for r in store.merged().collect()}
    assert merged == {"u": 5, "v": 1}
    assert {r.userid: r["count"] for r in add_counts(seed, delta, ["dt", "userid", "adid"])
            .collect()} == {"u": 5, "v": 1}


def test_counter_store_writes_a_delta_as_it_comes(spark, tmp_path):
    seed = spark.createDataFrame([("a", 1)], "userid string, count bigint")
    store = CounterStore(spark, str(tmp_path), "clicks", ["userid"], seed)
    delta = spark.createDataFrame([("a", 2), ("a", 3), ("b", 4)], "userid string, count bigint")
    for _ in range(2):  # applied again under its number, it changes nothing
        store.apply(delta, 0)
    assert store.deltas().count() == 3
    assert {tuple(row) for row in store.merged().collect()} == {("a", 6), ("b", 4)}


def test_insert_if_absent_keeps_existing_rows_once(spark):
    existing = spark.createDataFrame([("1", None), ("2", None)], "userid string, added_at timestamp")
    new = spark.createDataFrame([("2",), ("3",), ("3",)], "userid string")
    once = insert_if_absent(existing, new)
    twice = insert_if_absent(once, new)
    assert sorted(r.userid for r in twice.collect()) == ["1", "2", "3"]


def test_printing_shows_at_most_ten_rows_per_batch(spark):
    frame = spark.createDataFrame([(b, f"line {b} {i}") for b in range(3) for i in range(b * 7)],
                                  "batch_id bigint, value string")
    top = first_rows_per_batch(frame, 10)
    counts = {r.batch_id: r["count"] for r in top.groupBy("batch_id").count().collect()}
    assert counts == {1: 7, 2: 10}
    out = io.StringIO()
    print_batches(top, out)
    assert out.getvalue().count("Batch: ") == 2


def test_console_sink_prints_lines_of_each_batch(spark, small_tables, capsys):
    printed = live.printed_lines(spark, small_tables)
    lines = table(spark, small_tables, "socket_lines").select(
        (F.floor(F.unix_micros("received_at") / 3_000_000)).cast("bigint").alias("batch_id"),
        "value")
    sizes = {r.batch_id: r["count"] for r in lines.groupBy("batch_id").count().collect()}
    shown = {r.batch_id: r["count"] for r in printed.groupBy("batch_id").count().collect()}
    assert shown == {b: min(10, n) for b, n in sizes.items()}
    assert printed.exceptAll(lines).count() == 0


def test_start_offsets_apply_to_the_first_run_only(spark, tmp_path):
    def deliver(offsets):
        rows = [("t", 0, o, dt.datetime(2026, 3, 2), 0, None, b"x") for o in offsets]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(str(tmp_path / "landing"))

    def run(start):
        starts = spark.createDataFrame([("t", 0, start)], "topic string, partition int, offset long")
        found = live.read_listed_partitions(spark, landing_stream(spark, str(tmp_path / "landing")), starts,
                                            str(tmp_path / "state"))
        return sorted(r.offset for r in found.collect())

    deliver([1, 2, 3])
    assert run(2) == [2, 3]
    deliver([3, 4])
    assert run(100) == [2, 3, 4]


def test_manual_offsets_read_from_the_start_inclusive(spark, small_tables):
    starts = {(r["topic"], r["partition"]): r["offset"] for r in
              pq.read_table(os.path.join(small_tables, "start_offsets.parquet")).to_pylist()}
    want = {(r["topic"], r["partition"], r["offset"]) for r in landing_rows(small_tables)
            if (r["topic"], r["partition"]) in starts
            and r["offset"] >= starts[(r["topic"], r["partition"])]}
    got = live.offset_reader_messages(spark, small_tables)
    keys = [(r.topic, r.partition, r.offset) for r in got.collect()]
    assert len(keys) == len(set(keys)) and set(keys) == want


def test_kafka_options_and_start_offsets():
    options = kafka_options("b1:9092,b2:9092", ["ads_log", "chatter"], "earliest",
                            group_id="g", min_partitions=2)
    assert options["subscribe"] == "ads_log,chatter"
    assert options["minPartitions"] == "2" and options["kafka.group.id"] == "g"
    assign, starts = start_offsets_json([("t", 0, 2), ("t", 1, 1)])
    assert json.loads(assign) == {"t": [0, 1]}
    assert json.loads(starts) == {"t": {"0": 2, "1": 1}}


def test_preview_returns_whole_rows(spark, small_tables, capsys):
    rows = io_jobs.category_preview(spark, small_tables).collect()
    whole = {tuple(r) for r in table(spark, small_tables, "base_category2").collect()}
    assert len(rows) == 20 and {tuple(r) for r in rows} <= whole


def test_click_scan_pushes_the_topic_filter_and_prunes_columns(spark, small_tables):
    plan = click_reports.daily_user_ad_counts(spark, small_tables)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "EqualTo(topic,ads_log)" in plan
    assert "key:binary" not in plan and "timestampType" not in plan


def test_all_topic_word_counts_like_python(spark, small_tables):
    want: collections.Counter = collections.Counter()
    seen = set()
    for row in landing_rows(small_tables):
        key = (row["topic"], row["partition"], row["offset"])
        if key in seen or row["value"] is None:
            continue
        seen.add(key)
        line = row["value"].decode("utf-8", "replace")
        tokens = [""] if line == "" else line.split(" ")
        while line != "" and tokens and tokens[-1] == "":
            tokens.pop()
        batch = int(row["timestamp"].timestamp() * 1_000_000) // 3_000_000
        for token in tokens:
            want[(batch, token)] += 1
    got = {(r.batch_id, r.word): r["count"]
           for r in text_reports.topic_batch_word_counts(
               spark, small_tables, ("ads_log", "chatter")).collect()}
    assert got == dict(want)

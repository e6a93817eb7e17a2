"""Property tests: Spark expressions against small Python models."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.functions.clicks import click_day, click_line, click_minute
from adpulse.functions.text import split_on_spaces
from adpulse.sources.messages import parse_clicks

# Each example runs Spark jobs, so examples are few and failures are not shrunk.
SETTINGS = settings(max_examples=15, deadline=None, database=None,
                    phases=[Phase.explicit, Phase.generate],
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def java_split(line: str) -> list[str]:
    """``String.split(" ")``: trailing empty tokens dropped, "" gives [""]."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(st.text(alphabet="ab \t\r,é", max_size=10), min_size=1, max_size=30))
def test_split_matches_the_jvm_rule(spark, lines):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r.i: r.t for r in frame.select("i", split_on_spaces(F.col("v")).alias("t")).collect()}
    assert got == {i: java_split(v) for i, v in enumerate(lines)}


field = st.text(alphabet="abcXYZ019éø_-", min_size=1, max_size=6)
click = st.tuples(st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
                  field, field, field, field)


@SETTINGS
@given(st.lists(click, min_size=1, max_size=20))
def test_format_then_parse_gives_the_click_back(spark, clicks):
    frame = spark.createDataFrame(clicks, "ts_ms bigint, area string, city string, "
                                          "userid string, adid string")
    lines = frame.select(click_line(*(F.col(c) for c in frame.columns)).alias("line"))
    wrapped = lines.select(
        F.lit("ads_log").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        F.lit(None).cast("binary").alias("key"), F.col("line").cast("binary").alias("value"))
    back = parse_clicks(wrapped).select("ts_ms", "area", "city", "userid", "adid")
    assert collections.Counter(map(tuple, back.collect())) == collections.Counter(clicks)


@SETTINGS
@given(st.lists(st.integers(min_value=-62135596800000, max_value=253402300799999),
                min_size=1, max_size=20))
def test_day_and_minute_labels_match_python(spark, stamps):
    frame = spark.createDataFrame([(s,) for s in stamps], "ts bigint")
    got = frame.select("ts", click_day(F.col("ts")).alias("d"),
                       click_minute(F.col("ts")).alias("m")).collect()
    for row in got:
        moment = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=row.ts)
        assert row.d == f"{moment.year:04d}-{moment.month:02d}-{moment.day:02d}"
        assert row.m == moment.strftime("%H:%M")


def sequential_model(events, threshold):
    """The live job batch by batch: filter, count, then ban for later batches."""
    totals: collections.Counter = collections.Counter()
    banned: dict[str, int] = {}
    accepted = []
    for batch in sorted({e[0] for e in events}):
        rows = [e for e in events if e[0] == batch and e[2] not in banned]
        accepted.extend(rows)
        seen = set()
        for _, day, user, ad in rows:
            totals[(day, user, ad)] += 1
            seen.add((day, user, ad))
        for key in seen:
            if totals[key] >= threshold and key[1] not in banned:
                banned[key[1]] = batch
    return banned, collections.Counter(accepted)


event = st.tuples(st.integers(0, 5), st.sampled_from(["0", "1"]),
                  st.sampled_from(["u0", "u1", "u2"]), st.sampled_from(["a0", "a1"]))

"""Hand-made cases for parsing, tokens, ban timing, late clicks and midnight."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adpulse.operators.counts import AREA_CITY_AD_KEY, USER_AD_KEY
from adpulse.sources.messages import MESSAGE_SCHEMA, click_rejects, parse_clicks

# 2024-01-01 23:58:00 UTC is the start of arrival batch 568051160 (3-second batches).
BASE_BATCH = 568051160


def arrival(batch: int) -> dt.datetime:
    return dt.datetime.fromtimestamp((BASE_BATCH + batch) * 3, dt.timezone.utc).replace(
        tzinfo=None)


def messages(spark, rows):
    """Click-topic messages from (batch, payload) pairs, one offset each."""
    data = [("ads_log", 0, offset, arrival(batch), 0, None,
             payload.encode("utf-8") if isinstance(payload, str) else payload)
            for offset, (batch, payload) in enumerate(rows)]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


# Ban timing, a late click and midnight, threshold 3 (event times in the lines).
BAN_CASE = [
    (0, "1704153490000 north Tromsø u1 a1"),
    (0, "1704153500000 north Tromsø u1 a1"),
    (0, "1704153510000 south Málaga u2 a1"),
    (0, "1704153520000 south Málaga u2 a2"),
    (1, "1704153550000 north Tromsø u1 a1"),   # reaches the threshold
    (1, "1704153560000 north Tromsø u1 a1"),   # same batch, still counted
    (1, "1704153570000 south Málaga u2 a1"),   # third click of the day, over two ads
    (2, "1704153610000 north Tromsø u1 a2"),   # dropped, despite a new day and ad
    (2, "1704153620000 south Málaga u2 a1"),   # third on the ad, but over two days
    (2, "1704110400000 south Málaga u3 a1"),   # late, and kept
]

EXPECTED_USER_AD = {
    ("2024-01-01", "u1", "a1"): 4, ("2024-01-01", "u2", "a1"): 2,
    ("2024-01-01", "u2", "a2"): 1, ("2024-01-01", "u3", "a1"): 1,
    ("2024-01-02", "u2", "a1"): 1,
}
EXPECTED_AREA = {
    ("2024-01-01", "north", "Tromsø", "a1"): 4, ("2024-01-01", "south", "Málaga", "a1"): 3,
    ("2024-01-01", "south", "Málaga", "a2"): 1, ("2024-01-02", "south", "Málaga", "a1"): 1,
}
EXPECTED_LAST_TREND = {"a1": [("00:00", 1), ("12:00", 1), ("23:59", 3)]}


def _as_dict(frame, keys):
    return {tuple(r[k] for k in keys): r["count"] for r in frame.collect()}


def _last_trend(frame, last):
    rows = frame.where(F.col("batch_id") == last).collect()
    return {r["adid"]: [(p["hm"], p["count"]) for p in r["series"]] for r in rows}


# Made-up click lines: valid, shifted, short, bad timestamps, empty, null, bad bytes.
LINE_CASES = [
    ("1000 n c 01 2", None, (1000, "n", "c", "01", "2")),
    ("1000 n c 1 2 extra", None, (1000, "n", "c", "1", "2")),
    ("1000  n c 1 2", None, (1000, "", "n", "c", "1")),
    ("+7 n c 1 2", None, (7, "n", "c", "1", "2")),
    ("-7 n c 1 2", None, (-7, "n", "c", "1", "2")),
    ("0001000 n c 1 2\r", None, (1000, "n", "c", "1", "2\r")),
    ("1000 n c 1", "too_few_fields", None),
    ("1000 n c 1 ", "too_few_fields", None),
    ("1000 n c 1     ", "too_few_fields", None),
    ("x n c 1 2", "bad_timestamp", None),
    ("1.5 n c 1 2", "bad_timestamp", None),
    (" 1000 n c 1 2", "bad_timestamp", None),
    ("99999999999999999999 n c 1 2", "bad_timestamp", None),
    ("1000\n n c 1 2", "bad_timestamp", None),
    ("", "null_or_empty", None),
    (None, "null_or_empty", None),
    (b"\xff\xfe n c 1 2", "bad_timestamp", None),
]


def test_click_lines_parse_or_reject(spark):
    frame = messages(spark, [(0, line) for line, _, _ in LINE_CASES])
    parsed = {r.offset: (r.ts_ms, r.area, r.city, r.userid, r.adid)
              for r in parse_clicks(frame).collect()}
    rejected = {r.offset: r.reason for r in click_rejects(frame).collect()}
    for offset, (line, reason, fields) in enumerate(LINE_CASES):
        if reason is None:
            assert parsed[offset] == fields, line
            assert offset not in rejected
        else:
            assert rejected[offset] == reason, line
            assert offset not in parsed
    values = {r.offset: r.value for r in click_rejects(frame).collect()}
    assert values[len(LINE_CASES) - 1] == "�� n c 1 2"
    assert values[len(LINE_CASES) - 2] is None


def test_copies_count_once_and_retries_count_again(spark):
    line = "1000 n c 1 2"
    frame = messages(spark, [(0, line), (0, line)])
    copies = frame.unionByName(frame.where(F.col("offset") == 0))
    assert parse_clicks(copies).count() == 2


def test_strict_parsing_fails_on_a_bad_line(spark):
    frame = messages(spark, [(0, "1000 n c 1 2"), (0, "bad")])
    with pytest.raises(PySparkException):
        parse_clicks(frame, strict=True).collect()


TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a\t", ["a\t"]),
    ("A a,", ["A", "a,"]),
    (None, []),
]

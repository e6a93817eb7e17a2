"""Removal of repeated passages against comparing every string of the corpus."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from adpulse.llm import repeated_passages
from adpulse.llm.repeated_passages import LENGTH


def brute_force(texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    times = Counter(d[s:s + LENGTH] for d in data.values() for s in range(len(d) - LENGTH + 1))
    rows = []
    for i, d in data.items():
        gone = bytearray(len(d))
        for s in range(len(d) - LENGTH + 1):
            if times[d[s:s + LENGTH]] > 1:
                gone[s:s + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not before for before, g in zip(b"\0" + bytes(gone), gone))
        rows.append((i, len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)

    def prose(count):
        return "".join(draw.choice("abcdefgh éü.") for _ in range(count))

    passages = [prose(n) for n in (150, 390, 401, 420, 700, 1500)]
    made = {}
    for i in range(60):
        parts = [prose(draw.randint(0, 300)) for _ in range(4)]
        for _ in range(draw.randint(0, 3)):
            parts.insert(draw.randrange(len(parts)), draw.choice(passages))
        made[i] = "".join(parts)
    base = prose(2500)
    for i in range(100, 140):  # copies with edits anywhere
        copy = list(base)
        for _ in range(draw.randint(0, 6)):
            copy[draw.randrange(len(copy))] = draw.choice("XYZ")
        made[i] = "".join(copy)
    exact = "x" * 399
    return made | {200: None, 201: "", 202: exact, 203: exact + "y", 204: "z" + exact, 205: "a" * 1000, 206: "a" * 400,
                   207: "abc" * 400, 208: "ab" * 201, 209: made[3], 210: made[100] * 2}


def test_equals_comparing_all_strings(documents, texts):
    found = repeated_passages.remove_repeats(documents(texts)).drop("kept").collect()
    assert sorted(map(tuple, found)) == brute_force(texts)


def test_kept_bytes_have_the_digest(documents, texts):
    for row in repeated_passages.remove_repeats(documents({i: texts[i] for i in range(20)})).collect():
        assert len(row["kept"]) == row["n_bytes"] - row["n_removed"]
        assert hashlib.sha256(row["kept"]).hexdigest() == row["kept_sha256"]


def test_an_empty_table(documents):
    assert repeated_passages.remove_repeats(documents({})).count() == 0

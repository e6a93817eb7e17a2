"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from adpulse.llm import shingle_join
from adpulse.llm.components import components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return sorted((i, len(sets[i]), root(i)) for i in texts)


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    """Groups of edited copies of all sizes, chains of edits, shared passages and odd texts."""
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = draw.choices(vocabulary, k=60)
    made, number = {}, 0
    for copies, length, most in ((3, 40, 2), (12, 90, 5), (80, 150, 9), (45, 30, 3), (30, 400, 20), (2, 5, 1)):
        base = draw.choices(vocabulary, k=length)
        for _ in range(copies):
            made[number] = " ".join(edited(draw, base, draw.randint(0, most)))
            number += 1
    chain = draw.choices(vocabulary, k=100)
    for _ in range(40):  # each is near the one before, but far from the first
        chain = edited(draw, chain, 1)
        made[number] = "\n".join(chain)
        number += 1
    for _ in range(60):
        own = draw.choices(vocabulary, k=draw.randint(0, 100))
        made[number] = " ".join(own + passage[:draw.randint(20, 60)])
        number += 1
    made |= {900: None, 901: "", 902: " \n\t ", 903: "Three short words", 904: "three  SHORT words", 905: "É a", 906: "é a",
             907: "x " * 5000, 908: "x x x x x", 909: "a\x1cb c d e f", 910: "tail " + made[5], 911: made[5].upper()}
    return made


def test_groups_equal_those_of_all_pairs(documents, texts):
    found = shingle_join.near_duplicates(documents(texts)).collect()
    assert sorted(map(tuple, found)) == brute_force(texts)


def test_one_class_of_shingles_alone_gives_the_same_groups(documents, texts, monkeypatch):
    for rare in (0, 10**6):
        monkeypatch.setattr(shingle_join, "RARE_SETS", rare)
        found = shingle_join.near_duplicates(documents(texts)).collect()
        assert sorted(map(tuple, found)) == brute_force(texts)


def test_frequent_shingles_dealt_over_places_give_the_same_groups(documents, texts, monkeypatch):
    monkeypatch.setattr(shingle_join, "RARE_SETS", 3)
    monkeypatch.setattr(shingle_join, "PLACE_SETS", 7)
    found = shingle_join.near_duplicates(documents(texts)).collect()
    assert sorted(map(tuple, found)) == brute_force(texts)


def test_no_documents_have_no_groups(documents):
    assert shingle_join.near_duplicates(documents({})).count() == 0
    assert shingle_join.near_duplicates(documents({4: None})).collect() == [(4, 0, 4)]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(201, 200), (202, 201), (200, 202)]
    links += [(300, 300), (7, 3), (3, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)} | {i: 200 for i in range(200, 203)}
    assert found == expected

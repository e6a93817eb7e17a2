"""Source mixing and sequence packing against plain Python versions."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from adpulse.llm import sequence_packing, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        level = (total - sum(fixed.values())) / max(1, sum(weight[s] for s in free))
        above = {s: most * sizes[s] for s in free if level * weight[s] > most * sizes[s]}
        if not above:
            return fixed | {s: level * weight[s] for s in free}
        fixed |= above


@pytest.fixture(scope="module")
def sourced():
    rows = [(i, f"wörd{i} x " * (i * 7 % 50) + "\tend\n", f"s{i % 5 if i % 3 else 0}") for i in range(200)]
    return rows + [(300, None, "s1"), (301, "", "s2"), (302, "in no source", None), (303, "lone", "é"), (304, "", "zero")]


def test_mix_meets_every_target(documents, sourced):
    table = documents(sourced)
    rows = [r.asDict() | {"doc": r["document"]} for r in source_mix.allocate(table).collect()]
    assert len(rows) == len(sourced)
    sizes, taken = Counter(), Counter()
    for row in rows:
        source = row["doc"]["source"]
        size = len(WORD.findall(row["doc"]["text"] or ""))
        assert row["size"] == size
        words = row["copies"] * size + row["last_words"]
        assert 0 <= words <= 3 * size
        sizes[source] += size
        taken[source] += words
    targets = expected_targets(sizes)
    for row in rows:
        assert row["source_size"] == sizes[row["doc"]["source"]]
        assert row["target"] == pytest.approx(targets[row["doc"]["source"]])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_mixed_corpus_has_the_planned_words(documents, sourced):
    table = documents(sourced).withColumnRenamed("lang", "size")  # a name that the plan uses too
    mixed = source_mix.mix(table)
    assert mixed.columns == table.columns
    by_source = Counter()
    for row in mixed.collect():
        assert row["n_chars"] in (None, len(row["text"] or ""))
        by_source[row["source"]] += len(WORD.findall(row["text"] or ""))
    planned = Counter()
    for row in source_mix.allocate(table).collect():
        planned[row["document"]["source"]] += row["copies"] * row["size"] + row["last_words"]
    assert +by_source == +planned
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mix.mix(table).collect()))


def test_repeated_rows_and_empty_tables_can_be_mixed(documents):
    rows = [(1, "a b c d", "x")] * 5 + [(2, "e f", "y")] * 3
    shares = source_mix.allocate(documents(rows)).collect()
    assert len(shares) == 8
    taken = sum(r["copies"] * r["size"] + r["last_words"] for r in shares)
    assert 26 - 6 <= taken <= 26  # equal rows each give a whole number of words
    assert source_mix.allocate(documents({})).count() == 0
    assert source_mix.mix(documents({1: None, 2: ""})).filter("text != ''").count() == 0


def plain_best_fit(lengths, capacity):
    free, places = [], []
    for length in lengths:
        fitting = [(room, i) for i, room in enumerate(free) if room >= length]
        best = min(fitting)[1] if fitting else len(free)
        if not fitting:
            free.append(capacity)
        places.append(free[best])
        free[best] -= length
    return len(free), places


def test_best_fit_takes_the_tightest_sequence():
    random = np.random.default_rng(3)
    for capacity in (1, 7, 64, 1000):
        lengths = sorted(random.integers(1, capacity + 1, 300).tolist(), reverse=True)
        places = sequence_packing.best_fit(lengths, capacity)
        sequences, room = plain_best_fit(lengths, capacity)
        assert len({s for s, _ in places}) == sequences
        assert [capacity - offset for _, offset in places] == room


@pytest.fixture(scope="module")
def texts():
    return {1: None, 2: "", 3: "<|endoftext|> in a text", 4: "naïve ½ 東京   café's it's  two  spaces \n\n" * 900,
            5: "x", 6: " " * 120_000 + "late", 7: "tail" + "\n" * 70_000, 8: "a" * 5000} | {
        i: f"Document {i} says {i * i}. " * (i % 40) for i in range(20, 120)}


def test_packed_tokens_are_those_of_the_vocabulary(spark, documents, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    table = documents(texts)
    placed = sequence_packing.pack(table)
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for row in placed.collect():
        pieces[row["doc_id"]][row["piece"]] = row
        sequences[row["sequence_id"]].append((row["offset"], row["length"], row["doc_id"], row["start"]))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    assert pieces.keys() == texts.keys()
    for doc_id, whole in ids.items():
        at = 0
        for number in range(len(pieces[doc_id])):
            row = pieces[doc_id][number]
            assert row["start"] == at and (number == 0 or row["length"] == 1024)
            part = np.array(whole[at:at + row["length"]], "<u4").tobytes()
            assert row["ids_crc32"] == zlib.crc32(part)
            at += row["length"]
        assert at == len(whole)
    contents = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist()
                for r in sequence_packing.sequences(table, placed).collect()}
    for sequence, parts in sequences.items():
        at = 0
        for offset, length, doc_id, start in sorted(parts):
            assert offset == at
            assert contents[sequence][at:at + length] == ids[doc_id][start:start + length]
            at += length
        assert at == len(contents[sequence]) <= 1024
    total = sum(map(len, ids.values()))
    assert len(sequences) <= total / 1024 + 2


def test_an_empty_table_packs_to_nothing(documents):
    assert sequence_packing.pack(documents({})).count() == 0

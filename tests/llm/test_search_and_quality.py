"""Nearest vectors against brute force; the passage classifier on held-out texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from adpulse.llm import passage_quality, sorted_list_search


def vector_table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def brute_force(rows, k, every):
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v, _ in rows
             if v and all(x is not None and math.isfinite(x) for x in v)}
    for query in whole:
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
            yield from ((query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k]))


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(sorted_list_search, "BLOCK_ROWS", 150)
    monkeypatch.setattr(sorted_list_search, "BLOCK_QUERIES", 8)
    draw = random.Random(5)
    rows = [(i, [scale * draw.gauss(0, 0.3) for _ in range(6)], 1) for i in range(-50, 350)]
    rows += [(i, [0.5, 0.25, 0.0, 0.0, -0.5, 0.125], 2) for i in range(400, 520)]  # ties
    rows += [(600, None, 1), (620, [], 1), (640, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1),
             (660, [float("nan")] * 6, 1), (680, [float("inf")] * 6, 1), (700, [0.0] * 6, None)]
    found = sorted_list_search.nearest(vector_table(spark, rows), k=20, query_every=20)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, 20, 20))


def test_queries_stop_before_the_lists_end():
    draw = np.random.default_rng(3)
    vectors = np.floor(64 * draw.normal(0, 0.125, (2000, 64))).astype(np.int64)
    queries = vectors[::50]
    near, steps = sorted_list_search.best_scores(queries, vectors, 20)
    assert steps.max() < sorted_list_search.STEPS
    for candidates, scores in zip(near, queries @ vectors.T):
        assert set(np.flatnonzero(scores >= np.sort(scores)[-20])) <= set(candidates)
        assert len(candidates) < len(vectors) / 8


def test_few_vectors_and_none(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1), (20, [-1.0, 0.0], 1)]
    found = sorted_list_search.nearest(vector_table(spark, rows))
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, 20, 20))
    assert sorted_list_search.nearest(vector_table(spark, [])).count() == 0


def prose(draw, count):
    return " ".join("".join(draw.choice("aeioutnsrhld") for _ in range(draw.randint(2, 9))) for _ in range(count))


def made_up_texts(count):
    """Plain prose (label 1) and prose with a noisy passage somewhere (label 0)."""
    draw = random.Random(11)
    for i in range(count):
        parts = [prose(draw, 60) for _ in range(draw.randint(1, 6))]
        good = i % 3 > 0
        if not good:
            noisy = prose(draw, 80).split()
            at = draw.randrange(len(parts))
            parts[at] = draw.choice([" | ".join(noisy), "$$$ ".join(noisy), (noisy[0] + " ") * 90,
                                     "!! ".join(noisy).upper()])
        yield i, " ".join(parts), int(good)


def test_quality_is_learned_from_document_labels(spark, documents):
    made = list(made_up_texts(600))
    table = documents({i: text for i, text, _ in made} | {1000: None, 1001: "", 1002: "x" * 300_000})
    labels = spark.createDataFrame([(i, label, 0) for i, _, label in made] + [(1001, None, 0), (5000, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    model = passage_quality.learn(table, labels)
    scored = passage_quality.score(table, model).withColumn("held_out", passage_quality.held_out("doc_id"))
    rows = {r["doc_id"]: r for r in scored.collect()}
    assert len(rows) == 603 and all(0 <= r["score"] <= 1 for r in rows.values())
    assert rows[1000]["score"] == rows[1001]["score"]
    right = [(rows[i]["score"] >= 0.5) == bool(label) for i, _, label in made if rows[i]["held_out"]]
    assert len(right) > 80 and np.mean(right) > 0.93


def test_one_bad_passage_decides_a_long_document(spark, documents):
    draw = random.Random(9)
    junk = "$$$ ### 0000 @@@ |||| " * 30
    # Made-up documents of about 60 passages; the junk fills one or two of them, anywhere.
    def long_text(bad):
        parts = [prose(draw, 80) for _ in range(60)]
        return " ".join(parts[:(place := draw.randrange(60))] + [junk] * bad + parts[place:])

    labelled = [(i, long_text(i % 2), 1 - i % 2) for i in range(300)]
    table = documents({i: text for i, text, _ in labelled})
    labels = spark.createDataFrame([(i, label) for i, _, label in labelled], "doc_id long, quality int")
    scored = passage_quality.score(table, passage_quality.learn(table, labels)).withColumn(
        "held_out", passage_quality.held_out("doc_id")).where("held_out").collect()
    assert len(scored) > 40 and np.mean([(row["score"] >= 0.5) == (row["doc_id"] % 2 == 0) for row in scored]) > 0.9


def test_gradients_match_differences():
    draw = np.random.default_rng(2)
    bags = [np.abs(draw.normal(0, 0.1, (n, passage_quality.FEATURES))).astype(np.float32) for n in (1, 4, 2)]
    labels, rows, starts = np.array([1.0, 0.0, 1.0]), np.concatenate(bags), np.array([0, 1, 5])
    model = passage_quality.train(bags, labels.astype(np.float32), epochs=2, least_steps=2)
    model.weights = {k: np.asarray(v, np.float64) for k, v in model.weights.items()}

    def loss():
        p = model.scores(rows, starts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    found = model.gradients(rows, starts, labels)
    for name in "wbvuacd":
        values = model.weights[name]
        place = np.unravel_index(np.argmax(np.abs(found[name])), np.shape(found[name]))
        changed = []
        for step in (1e-4, -1e-4):
            moved = np.array(values, np.float64)
            moved[place] += step
            model.weights[name] = moved
            changed.append(loss())
        model.weights[name] = values
        assert np.isclose((changed[0] - changed[1]) / 2e-4, np.asarray(found[name])[place], rtol=1e-2, atol=1e-6), name


def test_scoring_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = passage_quality.learn(documents({1: "text"}), none)
    assert 0.2 < passage_quality.score(documents({1: "text"}), model).first()["score"] < 0.8
    assert passage_quality.score(documents({}), model).count() == 0

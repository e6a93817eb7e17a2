"""The corpus pipeline over a small made-up corpus, stage by stage."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from adpulse.llm.storage import stored


def words(draw, count):
    return " ".join("".join(draw.choice("aeioutnsrhld") for _ in range(draw.randint(2, 9))) for _ in range(count))


@pytest.fixture(scope="module")
def corpus(spark, documents, tmp_path_factory):
    """Prose, noise, near copies and made-up keys; the labels know most of the noise."""
    draw, folder = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    good = {i: words(draw, draw.randint(80, 300)) for i in range(300)}
    noise = {i: "$$$ ".join(words(draw, 200).split()) for i in range(300, 400)}
    copies = {400 + i: good[i] + " one more" for i in range(20)}
    keys = {500 + i: f'{words(draw, 100)} token = "{draw.randrange(16**30):030x}"' for i in range(10)}
    texts = good | noise | copies | keys | {600: None, 601: ""}
    table = documents([(i, text, f"src{i % 3}") for i, text in texts.items()])
    table.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder, texts


def test_every_stage_takes_effect(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, after = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), f"test-{name}")
        after[name] = docs
        assert name == "pack" or docs.columns == columns
    kept = {r["doc_id"] for r in after["quality"].collect()}
    assert not kept & set(range(300, 400)) and kept >= set(range(300)) | set(range(400, 420)) | set(range(500, 510))
    single = {r["doc_id"] for r in after["near_duplicates"].collect()}
    assert single == kept - set(range(400, 420))
    masked = {r["doc_id"]: r for r in after["secrets"].collect()}
    assert masked.keys() == single
    for doc_id, row in masked.items():
        assert (doc_id >= 500 and doc_id < 510) == ("[secret]" in (row["text"] or ""))
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
    mixed = after["mix"].collect()
    size = sum(len(re.findall(r"\S+", r["text"] or "")) for r in masked.values())
    assert abs(sum(len(re.findall(r"\S+", r["text"] or "")) for r in mixed) - size) <= 3
    assert {r["doc_id"] for r in after["pack"].collect()} == {r["doc_id"] for r in mixed}


def test_run_packs_the_corpus(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus[0])
    assert packed.agg({"length": "max"}).first()[0] <= 1024 and packed.count() > 100

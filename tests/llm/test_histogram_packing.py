"""Packing without padding, against plain tokenisation."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adpulse.llm import corpus_queries
from adpulse.llm.histogram_packing import (fillings, join_pieces, nonnegative_least_squares, pack, pack_lengths,
                                           sequences)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.integers(1, 40), st.integers(1, 5000)), max_size=300), st.sampled_from([2, 64, 2048]))
def test_every_token_once_and_no_padding(lengths, capacity):
    packed, pieces = pack_lengths(lengths, capacity), defaultdict(list)
    sizes = [sum(length for *_, length in parts) for parts in packed]
    assert all(size == capacity or size & (size - 1) == 0 for size in sizes)
    assert len(packed) <= sum(lengths) // capacity + capacity.bit_length()
    for row, start, length in (piece for parts in packed for piece in parts):
        pieces[row].append((start, length))
    assert len(pieces) == len(lengths)
    for row, parts in pieces.items():
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == lengths[row]


def test_most_documents_stay_whole():
    lengths = np.random.default_rng(2).lognormal(6, 1, 5000).astype(int) + 1
    pieces = sum(len(parts) for parts in pack_lengths(lengths.tolist()))
    assert pieces <= sum(-(-lengths // 2048)) * 1.05
    short = [(row, 0, int(length)) for row, length in enumerate(lengths) if length < 2048]
    joined = join_pieces(short, 2048)
    assert sorted(piece for parts in joined for piece in parts) == short
    assert len(joined) <= sum(length for *_, length in short) / 2048 * 1.05


def test_fillings_are_all_sums():
    assert set(fillings(5, 3)) == {(5,), (4, 1), (3, 2), (3, 1, 1), (2, 2, 1)}


def test_least_squares_meets_the_optimality_conditions():
    random = np.random.default_rng(4)
    for _ in range(20):
        matrix, target = random.standard_normal((12, 30)), random.standard_normal(12)
        matrix[:, :5] = np.abs(matrix[:, 5:10])
        x = nonnegative_least_squares(matrix, target)
        gradient = matrix.T @ (target - matrix @ x)
        assert (x >= 0).all() and gradient.max() < 1e-6 and np.abs(gradient[x > 0]).max(initial=0) < 1e-6


def test_packed_tokens_are_those_of_the_vocabulary(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = {1: None, 2: "", 3: "<|endoftext|> in a text", 4: "naïve ½ 東京   café's  two  spaces \n\n" * 900} | {
        i: f"Document {i} says {i * i}. " * (i % 90) for i in range(20, 150)}
    from pyspark.sql import functions as F

    table = documents(texts).withColumn("start", F.lit("clash")).withColumn("ids", F.lit(1))
    table.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    placed = corpus_queries.padding_free_sequences(spark, str(tmp_path)).collect()
    contents = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in sequences(
        pack(spark.read.parquet(f"{tmp_path}/documents.parquet"))).collect()}
    filled = defaultdict(int)
    for row in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        part = ids[row["doc_id"]][row["start"]:row["start"] + row["length"]]
        assert row["doc_tokens"] == len(ids[row["doc_id"]]) and len(part) == row["length"]
        assert row["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        assert row["offset"] == filled[row["sequence_id"]]
        assert contents[row["sequence_id"]][row["offset"]:row["offset"] + len(part)] == part
        filled[row["sequence_id"]] += len(part)
    assert sum(filled.values()) == sum(map(len, ids.values()))
    assert {s: len(c) for s, c in contents.items()} == filled
    assert pack(documents({})).count() == 0


@pytest.mark.parametrize("rows", [{7: "one"}, {}])
def test_tiny_tables(documents, rows):
    assert pack(documents(rows)).count() == sum(len(parts) for parts in pack_lengths([2] * len(rows)))

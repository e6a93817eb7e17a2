"""Documents with columns named like the operators' own: none is lost, changed or ambiguous."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adpulse.llm import (fuzzy_fingerprint, histogram_packing, personal_data, repeated_passages, secret_scan,
                         sequence_packing, shingle_join, source_mix, subword_model)

#: Names that the operators use for columns of their own.
NAMES = ["first_words", "last_words", "size", "words", "key", "key_range", "target", "copies", "score", "quality_score",
         "label", "passages", "bag", "places", "spans", "ids", "part", "row", "rows", "owner", "document", "start", "length",
         "component_id", "n_shingles", "shingle", "other", "next", "sequence_id", "offset", "name.with.dots"]

TEXTS = {1: "one two three four five six seven", 2: "one two three four five six seven", 3: None, 5: "",
         6: "a made-up line about rivers and towns " * 20}


@pytest.fixture(scope="module")
def wide(documents):
    return documents(TEXTS).select("*", *(F.lit("kept").alias(name) for name in NAMES))


@pytest.mark.parametrize("work", [
    fuzzy_fingerprint.compare_with_edits, histogram_packing.pack, personal_data.find_personal_data,
    repeated_passages.remove_repeats, secret_scan.find_secrets, sequence_packing.pack, shingle_join.near_duplicates,
    subword_model.score], ids=lambda work: work.__module__.split(".")[-1])
def test_results_ignore_other_columns(documents, wide, work):
    plain, clashing = work(documents(TEXTS)), work(wide)
    assert clashing.columns == plain.columns
    assert {row["doc_id"] for row in clashing.collect()} == set(TEXTS)


@pytest.mark.parametrize("work", [source_mix.mix, secret_scan.mask_secrets], ids=["mix", "mask_secrets"])
def test_documents_keep_all_columns(wide, work):
    changed = work(wide)
    assert changed.columns == wide.columns
    assert {row[name] for row in changed.collect() for name in NAMES} == {"kept"}


def test_the_quality_stage_keeps_a_score_of_the_documents(spark, wide, tmp_path):
    spark.createDataFrame([(1, 1), (6, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.keep_good(spark, wide, str(tmp_path))
    assert kept.columns == wide.columns and kept.count() <= len(TEXTS)

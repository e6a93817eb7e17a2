"""Turn raw documents into packed training sequences.

The stages run in order, each over all that the one before kept:

1. ``quality`` drops documents that the passage classifier rejects.
2. ``near_duplicates`` keeps the first document of every group of near copies.
3. ``secrets`` masks credentials; no document is dropped.
4. ``mix`` repeats or leaves out documents until every source has its share of words.
5. ``pack`` places the documents' tokens in sequences of 1,024.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import passage_quality, secret_scan, sequence_packing, shingle_join, source_mix
from adpulse.llm.corpus_queries import LEAST_QUALITY
from adpulse.llm.storage import broadcast_if_small, stored
from adpulse.plans.tables import table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the table ``labels``, finds good enough."""
    model = passage_quality.learn(docs, table(spark, sf_dir, "labels"))
    # Longer than any column of the documents, so that none is replaced.
    name = "_".join(["quality", *docs.columns])
    return passage_quality.score(docs, model, name=name).filter(F.col(f"`{name}`") >= LEAST_QUALITY).select(
        *(F.col(f"`{column}`") for column in docs.columns))


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near copies."""
    groups = shingle_join.near_duplicates(docs)
    copies = stored(groups.filter("doc_id != component_id").select("doc_id"), "near-copies")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's share of the words asks for."""
    return source_mix.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document goes in the training sequences."""
    return sequence_packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_first_of_near_duplicates),
    ("secrets", mask_credentials),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

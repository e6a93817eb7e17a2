"""Each corpus operator applied to a stored table, as functions of (spark, tables folder)."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (dataset_manifest, embedding_whitening, fuzzy_fingerprint, histogram_packing, passage_quality,
                         personal_data, repeated_passages, secret_scan, sequence_packing, shingle_join, sorted_list_search,
                         source_mix, subword_model)
from adpulse.plans.tables import table

#: Documents that score less are predicted to be bad.
LEAST_QUALITY = 0.3


def edited_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """How well fingerprints recognise a document of which a third was replaced."""
    return fuzzy_fingerprint.compare_with_edits(table(spark, tables, "documents"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.find_secrets(table(spark, tables, "documents")).drop("places")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(table(spark, tables, "documents")).drop("places")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 most similar vectors of every twentieth embedding."""
    return sorted_list_search.nearest(table(spark, tables, "embeddings"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The chance that a reader would call a document good."""
    documents = table(spark, tables, "documents")
    model = passage_quality.learn(documents, table(spark, tables, "labels"))
    return passage_quality.score(documents, model).select(
        "doc_id", passage_quality.held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def source_mix_shares(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    shares = source_mix.allocate(table(spark, tables, "documents"))
    return shares.select("document.doc_id", "size", "source_size", "target",
                         (F.col("copies") * F.col("size") + F.col("last_words")).alias("taken"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens go in sequences of 1,024."""
    return sequence_packing.pack(table(spark, tables, "documents"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return shingle_join.near_duplicates(table(spark, tables, "documents"))


def repeated_passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    return repeated_passages.remove_repeats(table(spark, tables, "documents")).drop("kept")


def text_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """How probable every document's text is, by a subword model and by word counts."""
    return subword_model.score(table(spark, tables, "documents"))


def padding_free_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens go in sequences of 2,048, none of which needs padding."""
    placed = histogram_packing.pack(table(spark, tables, "documents"))
    return placed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


#: The columns of a document that its digest covers.
MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def dataset_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's proof in a Merkle tree, tried on a copy where some texts were changed.

    In the copy, a fifth of the documents, drawn by checksum, has its letters A to Z in
    lower case.  Their proofs must fail unless that changes nothing.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    drawn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    copied = F.when(drawn, lower).otherwise(F.col("text"))
    leaves = table(spark, tables, "documents").select(
        "doc_id", "source", dataset_manifest.leaf_digest(*map(F.col, MANIFEST_COLUMNS)).alias("leaf"),
        dataset_manifest.leaf_digest(*map(F.col, MANIFEST_COLUMNS[:-1]), copied).alias("copied_leaf"))
    proved = dataset_manifest.check_proofs(dataset_manifest.prove(leaves), "copied_leaf")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
                         "folded_root", "verified")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding on the eight main components of all, scaled to unit variance."""
    return embedding_whitening.whiten(table(spark, tables, "embeddings"))

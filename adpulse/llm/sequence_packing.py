"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut so that only their first piece can be
shorter than one.  Short pieces are then packed best-fit decreasing: the longest
first, each into the open sequence that it fills most tightly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored
from adpulse.llm.vocabularies import byte_bpe_in, token_ids

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: Short pieces packed together; each group leaves about one sequence partly filled.
GROUP_PIECES = 100_000
#: Documents tokenised before their pieces are passed on.
DOCUMENTS_AT_ONCE = 500


class OpenSequences:
    """Open sequences by free space, in a segment tree over the possible amounts."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.ids: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, free: int) -> None:
        self.ids[free].append(sequence)
        self._change(free, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the sequence with the least free space that holds ``length``."""
        node = self.leaves + length
        if not self.counts[node]:
            while node > 1 and (node % 2 or not self.counts[node + 1]):
                node //= 2
            if node == 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._change(free, -1)
        return self.ids[free].pop(), free

    def _change(self, free: int, by: int) -> None:
        node = self.leaves + free
        while node:
            self.counts[node] += by
            node //= 2


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """The sequence and offset of each length; ``lengths`` must not increase."""
    places, sequences, still_open = [], 0, OpenSequences(capacity)
    for length in lengths:
        found = still_open.take_tightest(length)
        if found is None:
            found, sequences = (sequences, capacity), sequences + 1
        sequence, free = found
        places.append((sequence, capacity - free))
        if free > length:
            still_open.add(sequence, free - length)
    return places


def token_pieces(documents: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text", capacity: int = SEQUENCE_TOKENS,
                 keep_ids: bool = False) -> DataFrame:
    """The token pieces of every document, each at most ``capacity`` long.

    A document is its text's tokens and an end token; a null text counts as empty.
    ``start`` counts the document's tokens before the piece.  With ``keep_ids`` the
    tokens come along as little-endian unsigned 32-bit numbers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe_in(vocabulary)
        for batch in batches:
            for low in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                yield pieces(encoding, batch.slice(low, DOCUMENTS_AT_ONCE))

    def pieces(encoding, batch: pa.RecordBatch) -> pa.RecordBatch:
        owners, numbers, starts, lengths, checks, contents = [], [], [], [], [], []
        for row, text in enumerate(batch.column(1).to_pylist()):
            ids = np.array([*token_ids(encoding, text), END_TOKEN], "<u4")
            start, number = 0, 0
            while start < len(ids):
                end = start + (len(ids) - start - 1) % capacity + 1
                part = ids[start:end].tobytes()
                owners.append(row)
                numbers.append(number)
                starts.append(start)
                lengths.append(end - start)
                checks.append(zlib.crc32(part))
                contents.append(part if keep_ids else None)
                start, number = end, number + 1
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(numbers, pa.int32()),
             pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(checks, pa.int64()),
             pa.array(contents, pa.binary())],
            names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")
    return found if keep_ids else found.drop("ids")


def pack(documents: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id",
         text_column: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every token piece with its place: ``sequence_id`` and ``offset``.

    Full pieces are sequences of their own (negative ids).  Short pieces, at most one
    a document, are packed in groups of about ``GROUP_PIECES`` drawn by hash.
    """
    pieces = stored(token_pieces(documents, vocabulary, id_column, text_column, capacity), "token-pieces")
    full = pieces.filter(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.filter(F.col("length") < capacity)
    groups = short.count() // GROUP_PIECES + 1

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        places = best_fit(rows["length"].tolist(), capacity)
        first = int(rows["part"].iloc[0]) << 32
        return rows.drop(columns="part").assign(sequence_id=[first + s for s, _ in places],
                                                offset=[o for _, o in places])

    packed = short.withColumn("part", F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(groups))).groupBy(
        "part").applyInPandas(place, full.schema)
    return full.unionByName(packed)


def sequences(documents: DataFrame, placed: DataFrame, vocabulary: str | None = None,
              id_column: str = "doc_id", text_column: str = "text",
              capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ``ids`` as binary.

    ``placed`` comes from ``pack`` over the same documents, whose ids must be unique.
    """
    contents = token_pieces(documents, vocabulary, id_column, text_column, capacity, keep_ids=True)
    parts = placed.select("doc_id", "piece", "sequence_id", "offset").join(
        contents.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.aggregate(
        ordered, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"))

"""Context-triggered piecewise fingerprints of texts, and how alike two of them are.

A rolling hash of the last eight bytes decides where a piece of text ends, so an edit
moves only the boundaries near it.  Every piece becomes one sign.  Repeated lines may
have no boundary at all, so long pieces are cut as well.  A fingerprint
``level:signs:signs`` holds the signs for pieces of about 2**level bytes and for
pieces twice as long; two fingerprints are compared where their piece sizes meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import broadcast_if_small, stored

SIGNS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
MOST_SIGNS = 64
CONTEXT_BYTES = 8
#: With fewer signs than this, smaller pieces are taken, and the last sign covers the rest.
LEAST_SIGNS = 8
#: Pieces are cut when they are this many times as long as usual.
LONGEST_PIECE = 2
#: Fingerprints that share no run of this many signs have nothing in common.
COMMON_RUN = 5

#: Ids per group of neighbours; also the share of all ids that one task has to sort.
NEIGHBOURS = 4096
#: Bytes hashed at once, which bounds the memory of a task.
BYTES_AT_ONCE = 4_000_000

_STEP = 0x9E3779B1


def _context_hashes(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the eight bytes that end at each position."""
    hashes = data.astype(np.uint32) + np.uint32(1)
    for width in (1, 2, 4):
        earlier = hashes[:-width] * np.uint32(pow(_STEP, width, 2**32))
        hashes[width:] += earlier
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x85EBCA6B)
    hashes ^= hashes >> np.uint32(13)
    return hashes


def _ends(own: np.ndarray, level: int, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where the context ends a piece of about 2**level bytes; and the same with long pieces cut."""
    mask = np.uint32((1 << level) - 1)
    ends = np.flatnonzero((own & mask) == 0) if among is None else among[(own[among] & mask) == 0]
    longest = LONGEST_PIECE << level
    starts = np.concatenate([[-1], ends])
    cuts = np.maximum(np.diff(starts, append=len(own) - 1) - 1, 0) // longest
    if not cuts.any():
        return ends, ends
    nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts) + 1
    return ends, np.sort(np.concatenate([ends, np.repeat(starts, cuts) + nth * longest]))


def _signs(sums: np.ndarray, ends: np.ndarray, last: int) -> str:
    """One sign for each piece that ends at ``ends``, and one for what follows the last."""
    if not len(ends) or ends[-1] != last:
        ends = np.append(ends, last)
    pieces = np.diff(sums[ends + 1], prepend=sums[:1])
    return SIGNS[(pieces * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(58)].tobytes().decode()


def fingerprints(texts: list[bytes]) -> list[str]:
    """The fingerprint of each text; the empty text has ``0::``."""
    gap = bytes(CONTEXT_BYTES)
    data = np.frombuffer(gap + gap.join(texts), np.uint8)
    hashes = _context_hashes(data)
    found, start = [], 0
    for text in texts:
        start += CONTEXT_BYTES
        own = hashes[start:start + len(text)]
        start += len(text)
        if not len(own):
            found.append("0::")
            continue
        level = max(0, (len(own) // MOST_SIGNS).bit_length() - 1)
        context, ends = _ends(own, level)
        while len(ends) >= MOST_SIGNS and (level or len(own) > MOST_SIGNS):
            finer = context, ends
            context, ends = _ends(own, level + 1, context)
            if len(ends) < LEAST_SIGNS:
                context, ends = finer[0], finer[1][:MOST_SIGNS - 1]
                break
            level += 1
        coarse = _ends(own, level + 1, context)[1][:MOST_SIGNS - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own, dtype=np.uint64)])
        found.append(f"{level}:{_signs(sums, ends, len(own) - 1)}:{_signs(sums, coarse, len(own) - 1)}")
    return found


def _alike(a: Column, b: Column) -> Column:
    """Share of signs that an edit from ``a`` to ``b`` keeps; 0 without a common run."""
    longest, shortest = F.greatest(F.length(a), F.length(b)), F.least(F.length(a), F.length(b))
    run = F.greatest(F.lit(1), F.least(F.lit(COMMON_RUN), F.ceil(shortest / 2).cast("int")))
    common = F.exists(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(a) - run + 1)),
                      lambda at: F.contains(b, F.substring(a, at, run)))
    return (F.when(longest == 0, 1.0).when(shortest == 0, 0.0)
            .when(common, 1 - F.levenshtein(a, b) / longest).otherwise(0.0))


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: how alike the texts of two fingerprints are; 1 for equal fingerprints."""
    (la, fine_a, coarse_a), (lb, fine_b, coarse_b) = (
        [F.split_part(x, F.lit(":"), F.lit(i)) for i in (1, 2, 3)] for x in (a, b))
    la, lb = la.cast("int"), lb.cast("int")
    return (F.when(a == b, 1.0)
            .when(la == lb, F.greatest(_alike(fine_a, fine_b), _alike(coarse_a, coarse_b)))
            .when(la == lb + 1, _alike(fine_a, coarse_b))
            .when(la + 1 == lb, _alike(coarse_a, fine_b))
            .otherwise(0.0))


def fingerprint(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.encode() for text in batch.column(1).to_pylist()]
            prints = [p for part in _portions(texts) for p in fingerprints(part)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())],
                                             names=["doc_id", "fingerprint"])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def _portions(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, a bounded number of bytes at a time."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= BYTES_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def _following_heads(heads: DataFrame) -> DataFrame:
    """For every ``part`` the ``head`` of the part below it; for the lowest, that of the highest.

    With sparse ids there are as many parts as documents, so they are ordered in slices.
    Only the first head of each slice is ever ordered as a whole.
    """
    sliced = stored(heads.repartitionByRange(F.desc("part")).withColumn("slice", F.spark_partition_id()),
                    "neighbour-slices")
    order = Window.orderBy("slice")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = sliced.groupBy("slice").agg(F.max_by(F.struct("head"), "part").alias("first"))
    after = firsts.select("slice", F.coalesce(F.lead("first").over(order), F.first("first").over(whole)).alias("after"))
    below = F.lead(F.struct("head")).over(Window.partitionBy("slice").orderBy(F.desc("part")))
    return (sliced.withColumn("below", below).join(after, "slice")
            .select("part", F.coalesce("below", "after")["head"].alias("head")))


def with_neighbours(documents: DataFrame) -> DataFrame:
    """Group ``doc_id, text`` so that each row and the row after it are together.

    Rows run by descending ``doc_id``, null last, and start again after the last.
    The result has ``part``, ``ahead``, ``doc_id`` and ``text``; every part holds the
    ids of one range and, marked ``ahead``, a copy of the row that follows them.
    """
    part = F.coalesce(F.floor(F.col("doc_id") / NEIGHBOURS), F.lit(-(2**53)))
    heads = stored(_following_heads(documents.groupBy(part.alias("part")).agg(F.max("doc_id").alias("head"))),
                   "neighbour-heads")
    ahead = documents.join(broadcast_if_small(heads), F.col("doc_id").eqNullSafe(F.col("head")))
    return (documents.select(part.alias("part"), F.lit(False).alias("ahead"), "doc_id", "text")
            .unionByName(ahead.select("part", F.lit(True).alias("ahead"), "doc_id", "text")))


def compare_with_edits(documents: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Fingerprint every text and a version whose last third comes from its neighbour.

    The neighbour is the next document by descending id.  The result has the length
    in code points, both fingerprints, the edited text's digest, and how alike the
    text is to its edited version and to its neighbour.  A null text counts as empty.
    Rows that share an id are ordered by text.
    """
    rows = with_neighbours(documents.select(F.col(id_column).cast("long").alias("doc_id"),
                                            F.coalesce(text_column, F.lit("")).alias("text")))
    ordered = rows.repartition("part").sortWithinPartitions(
        "part", "ahead", F.desc_nulls_last("doc_id"), "text")
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, next_fingerprint string")
    compared = ordered.mapInArrow(_edited_rows, schema)
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def _edited_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows in order, each with the row after it in its part."""
    before = None  # part, ahead, doc_id, text and fingerprint of the last row so far
    for batch in batches:
        rows = list(zip(*(column.to_pylist() for column in batch.columns)))
        for low in range(0, len(rows), 500):
            some = rows[low:low + 500]
            prints = [p for part in _portions([row[3].encode() for row in some]) for p in fingerprints(part)]
            known = [before] if before else []
            known += [(*row, print_) for row, print_ in zip(some, prints)]
            pairs = [(a, b) for a, b in zip(known, known[1:]) if not a[1] and a[0] == b[0]]
            before = known[-1]
            edited = []
            for (_, _, _, text, _), (_, _, _, after, _) in pairs:
                third = len(text) // 3
                edited.append((text[:len(text) - third] + after[:third]).encode())
            yield pa.RecordBatch.from_arrays([
                pa.array([a[2] for a, _ in pairs], pa.int64()),
                pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(text).hexdigest() for text in edited], pa.string()),
                pa.array([a[4] for a, _ in pairs], pa.string()),
                pa.array([p for part in _portions(edited) for p in fingerprints(part)], pa.string()),
                pa.array([b[4] for _, b in pairs], pa.string()),
            ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                      "next_fingerprint"])

"""Exact nearest vectors by inner product, from sorted lists without random access.

Each component of the candidates is a sorted list, whose entries also carry the length of
their vector.  A query reads every list from the end that suits its sign, a step at a time.
What has been read of a candidate counts exactly.  The rest is bounded by the last value
read of each list, and by the length that is left of the candidate and of the query.  A
candidate whose upper bound is below the k-th best lower bound is out.  A query stops
reading once few candidates are left, and works out the final scores of these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import stored

SCALE = 64
#: Vectors whose lists are sorted together, and queries that read them together.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 512
#: Steps in which the lists are read; bounds are compared after each.
STEPS = 16
#: Queries that show after which step it is worth comparing bounds for all.
TRIED_QUERIES = 8


class SortedLists:
    """The components of a block of vectors as sorted lists, and the bounds they give."""

    def __init__(self, vectors: np.ndarray, slack: float):
        self.lists = np.sort(vectors, axis=0)
        self.values = np.hstack([vectors, vectors])  # read from the high end, and from the low end
        self.lengths = np.square(vectors).sum(1)
        self.slack = slack

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score of every vector, with ``depth`` entries of each list read."""
        last = np.hstack([self.lists[len(self.lists) - depth], self.lists[depth - 1]])
        width = len(last) // 2
        seen = np.hstack([self.values[:, :width] >= last[:width], self.values[:, width:] <= last[width:]])
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        kept = np.where(seen, self.values, 0)
        score = weights @ kept.T
        length_left = self.lengths - (weights != 0).astype(kept.dtype) @ np.square(kept).T
        query_left = np.square(weights) @ (~seen).astype(kept.dtype).T
        room = np.sqrt(np.maximum(length_left, 0)) * np.sqrt(query_left) + self.slack
        most = weights @ np.where(seen, 0, last).T + self.slack
        return score - room, score + np.minimum(room, most)


def best_scores(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each query, which vectors may be among its ``k`` best, and how many steps it read.

    Every vector that is missing scores less than ``k`` others, so all ties are included.
    Both arrays hold whole numbers.
    """
    rows = len(vectors)
    if rows <= k:
        return [np.arange(rows)] * len(queries), np.zeros(len(queries), int)
    kind, slack = _number_type(queries, vectors)
    queries, lists = queries.astype(kind), SortedLists(vectors.astype(kind), slack)
    few = max(4 * k, rows // STEPS)

    def candidates(asked: np.ndarray, step: int) -> np.ndarray:
        lower, upper = lists.bounds(asked, max(1, rows * step // STEPS))
        return upper >= np.partition(lower, rows - k, axis=1)[:, rows - k, None]

    # Bounds only tighten, so a query that could have stopped earlier loses nothing.
    tried = queries[:TRIED_QUERIES]
    first = next((step for step in range(1, STEPS) if 2 * (candidates(tried, step).sum(1) <= few).sum() >= len(tried)),
                 STEPS)
    found: list[np.ndarray] = [np.empty(0, int)] * len(queries)
    steps = np.full(len(queries), STEPS)
    reading = np.arange(len(queries))
    for step in range(first, STEPS + 1):
        left = candidates(queries[reading], step)
        done = (left.sum(1) <= few) | (step == STEPS)
        for place in np.flatnonzero(done):
            found[reading[place]] = np.flatnonzero(left[place])
        steps[reading[done]] = step
        reading = reading[~done]
        if not len(reading):
            break
    return found, steps


def _number_type(queries: np.ndarray, vectors: np.ndarray) -> tuple[type, float]:
    """The fastest type for bounds of these whole numbers, and how far rounding can move them."""
    largest = max(float(np.abs(numbers).max(initial=0)) for numbers in (queries, vectors))
    most = largest * largest * 4 * queries.shape[1]
    return (np.float32, 1 + most * 1e-6) if most < 2**24 else (np.float64, 1 + most * 1e-12)


def _search_blocks(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, flat, query_ids, query_flat = (column[row].values.to_numpy(zero_copy_only=False)
                                                    for column in batch.columns)
                order = np.argsort(ids, kind="stable")
                vectors = flat.reshape(len(ids), -1)[order]
                ids, queries = ids[order], query_flat.reshape(len(query_ids), -1)
                out: list[tuple[np.ndarray, ...]] = []
                # One more than asked for, since the query itself may be among them.
                for at, near in enumerate(best_scores(queries, vectors, k + 1)[0]):
                    near = near[ids[near] != query_ids[at]]
                    scores = vectors[near] @ queries[at]
                    best = np.argsort(-scores, kind="stable")[:k]
                    out.append((np.full(len(best), query_ids[at]), ids[near[best]], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)],
                                                 names=["query_id", "vec_id", "score"])
    return search


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and the components as whole numbers, ``floor(64 * x)``.

    Left out are rows without id, null or empty vectors and vectors with a null or
    non-finite component.
    """
    x = F.transform(vector_column, lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.filter(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & sound).select(
        F.col(id_column).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(SCALE * v)).alias("values"))


def nearest(vectors: DataFrame, k: int = 20, query_every: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` best other vectors of every query, best first, ties to the smaller id.

    Queries are the rows whose id is divisible by ``query_every``.  Vectors shorter
    than the longest are filled up with zeros.  Repeated ids are separate candidates.
    """
    whole = stored(whole_vectors(vectors, id_column, vector_column), "whole-vectors")
    counts = whole.agg(F.count("*"), F.max(F.size("values")), F.count_if(F.col("vec_id") % query_every == 0)).first()
    blocks, width = math.ceil(counts[0] / BLOCK_ROWS) or 1, counts[1] or 0
    values = F.concat("values", F.array_repeat(F.lit(0).cast("long"), width - F.size("values")))
    rows = whole.select("vec_id", values.alias("values"), F.xxhash64("vec_id").alias("key"))

    def packed(chosen: DataFrame, parts: int, prefix: str) -> DataFrame:
        members = F.collect_list(F.struct("vec_id", "values"))
        return chosen.groupBy(F.pmod("key", F.lit(parts)).alias("part")).agg(members.alias("members")).select(
            "part", F.col("members.vec_id").alias(f"{prefix}ids"),
            F.flatten("members.values").alias(f"{prefix}values"))

    lists = packed(rows, blocks, "")
    queries = packed(rows.filter(F.col("vec_id") % query_every == 0), math.ceil(counts[2] / BLOCK_QUERIES) or 1, "query_")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("part"), "query_ids", "query_values")
    near = (lists.join(asked.hint("shuffle_hash"), "part").select("ids", "values", "query_ids", "query_values")
            .repartition(max(blocks, whole.rdd.getNumPartitions()) * 2)
            .mapInArrow(_search_blocks(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

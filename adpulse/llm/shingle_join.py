"""Link documents whose sets of five-word shingles are nearly the same.

Every link with a Jaccard similarity of at least 80 % counts, and groups of linked
documents are found without comparing all their members:

1. Documents with one set are one node from the start.
2. Over all documents, shingles below a fixed hash are counted.  A set of which more
   than a fifth is found nowhere else has no links and is done.
3. The other sets order their shingles by frequency, rarest first.  The first shingle
   that two linked sets share then lies in the first fifth of both (the prefix).
4. Rare shingles of the prefixes are indexed singly, and sets that meet are verified.
   Frequent ones are indexed with a longer prefix, in which a pair has to share a
   combination of ``COMBINATION`` shingles.  There, sets are first compared with one
   central set per shingle.  Two sets that share only frequent shingles can't overlap
   by more than the frequent shingles they have, so most others need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.components import components
from adpulse.llm.storage import broadcast_if_small, stored

SHINGLE_WORDS = 5
#: Linked: 100 * intersection >= 80 * union.
PERCENT = 80

#: Share of all shingles that the first count covers; has to be above the fifth that may differ.
COUNTED_SHARE = 0.35
#: Shingles in more sets than this are frequent.
RARE_SETS = 20
#: Sets of one frequent shingle that are compared in one place.
PLACE_SETS = 500
#: Frequent shingles that a pair must share in its extended prefixes.
COMBINATION = 2

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
LOWER = bytes(code + 32 if 65 <= code <= 90 else code for code in range(256))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class Shingler:
    """Hashes the word shingles of texts; keeps its tables of powers between calls."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def words(self, text: bytes) -> np.ndarray:
        """A 64-bit hash of every word, A-Z taken as a-z; words end at ASCII white space."""
        data = np.frombuffer(text.translate(LOWER), np.uint8)
        solid = (data != 32) & ((data < 9) | (data > 13))
        edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
        if not len(edges):
            return np.empty(0, np.uint64)
        if len(self.up) < len(data):
            size = max(len(data), 1 << 16)
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * self.up[:len(data)])])
        starts, ends = edges[::2], edges[1::2]
        return _mixed((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def shingles(self, text: bytes) -> np.ndarray:
        """The sorted distinct hashes of all runs of five words, or of all words if there are fewer."""
        words = self.words(text)
        width = min(SHINGLE_WORDS, len(words))
        if not width:
            return words
        whole = np.full(len(words) - width + 1, width, np.uint64)
        for place in range(width):
            whole = whole * np.uint64(_BASE) + words[place:len(words) - width + 1 + place]
        return np.unique(_mixed(whole))


def _set_key(shingles: np.ndarray) -> int:
    places = _powers(_INVERSE, len(shingles))
    return int(_mixed((shingles * places).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _describe(share: float | None):
    """Rows of doc_id, text as doc_id, n_shingles, set_key and shingles (those below ``share``, or all)."""
    limit = np.uint64(int((share or 0) * 2**64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                sets = [shingler.shingles(text.encode()) for text in part.column(1).to_pylist()]
                kept = [s if share is None else s[:np.searchsorted(s, limit)] for s in sets]
                ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(ends, np.concatenate(kept).view(np.int64)),
                ], names=["doc_id", "n_shingles", "set_key", "shingles"])
    return run


def described(documents: DataFrame, share: float | None) -> DataFrame:
    return documents.select("doc_id", "text").mapInArrow(
        _describe(share), "doc_id long, n_shingles long, set_key long, shingles array<long>")


def least_overlap(a: Column, b: Column) -> Column:
    """The smallest intersection with which sets of these sizes link."""
    return F.ceil(PERCENT * (a + b) / (100 + PERCENT))


def may_differ(size: Column) -> Column:
    """How many shingles of a set can be missing in a set it links with."""
    return size - F.ceil(PERCENT * size / 100)


def sets_with_partners(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All documents with the first one that has the same set, and the sets that may have links."""
    sampled = described(documents, COUNTED_SHARE)
    whole = stored(sampled.drop("shingles"), "shingle-sets")
    nodes = whole.filter("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("node"))
    owners = sampled.select(F.explode("shingles").alias("shingle"), "set_key").groupBy("shingle").agg(
        F.min("set_key").alias("set_key"), F.max("set_key").alias("other"))
    alone = owners.filter("set_key = other").groupBy("set_key").agg(F.count("*").alias("alone"))
    nodes = stored(nodes.join(alone, "set_key", "left").withColumn(
        "open", F.coalesce("alone", F.lit(0)) <= may_differ(F.col("n_shingles"))), "distinct-sets")
    members = whole.join(nodes.select("set_key", "n_shingles", "node"), ["set_key", "n_shingles"], "left")
    return members.select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")), nodes.filter("open")


def ranked_shingles(sets: DataFrame) -> DataFrame:
    """``node, size, shingle, sets, place``: shared shingles and their place by frequency.

    Shingles of one set only come first in its order, but nothing meets there, so they
    are left out.  ``common`` counts the frequent shingles of the set.
    """
    rows = sets.select("node", F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    order = Window.partitionBy("node").orderBy(F.desc("sets"), F.desc("shingle"))
    everything = Window.partitionBy("node")
    found = rows.join(shared, "shingle").join(sets.select("node", F.col("n_shingles").alias("size")), "node")
    return (found.withColumn("place", F.col("size") - F.row_number().over(order) + 1)
            .withColumn("common", F.count_if(F.col("sets") > RARE_SETS).over(everything))
            .filter(F.col("place") <= may_differ(F.col("size")) + COMBINATION))


def may_link(combination: int) -> Column:
    """Whether a shingle can be among the first ``combination`` that two linked sets share.

    Before it, each set then has at most as many other shingles as the sizes of the two
    allow, which is fewer than its whole prefix has.
    """
    sizes = F.col("size"), F.col("size_b")
    ahead = F.greatest(F.col("place") - sizes[0], F.col("place_b") - sizes[1])
    return ((100 * F.least(*sizes) >= PERCENT * F.greatest(*sizes))
            & (ahead <= combination - least_overlap(*sizes)))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that link."""
    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"in_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("in_a", "in_b"))
    sizes = F.size("in_a"), F.size("in_b")
    return pairs.join(a, "a").join(b, "b").filter(shared >= least_overlap(*sizes)).select("a", "b")


def linked_sets(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets that are connected by links."""
    index = stored(ranked_shingles(sets), "shingle-index")
    in_prefix = F.col("place") <= may_differ(F.col("size")) + 1
    sides = [F.col(c).alias(f"{c}_b") for c in ("node", "size", "place", "common")]

    rare = index.filter(in_prefix & (F.col("sets") <= RARE_SETS))
    met = rare.join(rare.select("shingle", *sides), "shingle").filter((F.col("node") < F.col("node_b")) & may_link(1))
    links = stored(verified(met.select(F.col("node").alias("a"), F.col("node_b").alias("b")).distinct(), sets),
                   "rare-links")

    # The central set of a frequent shingle has the largest share of frequent shingles.
    frequent = index.filter(F.col("sets") > RARE_SETS)
    centres = frequent.groupBy("shingle").agg(
        F.max_by("node", F.struct(F.col("common") / F.col("size"), -F.col("node"))).alias("centre"),
        F.min("size").alias("least_size"))
    near = stored(frequent.join(broadcast_if_small(stored(centres, "central-sets")), "shingle"), "frequent-index")
    to_centre = stored(verified(near.filter("node != centre").select(
        F.col("node").alias("a"), F.col("centre").alias("b")).distinct(), sets), "centre-links")
    # Sets that share frequent shingles only overlap by `common` of either at most, which bounds the partner's size.
    most_size = F.floor(F.col("common") * (100 + PERCENT) / PERCENT) - F.col("size")
    left = (near.filter((F.col("node") != F.col("centre")) & (most_size >= F.col("least_size")))
            .join(to_centre.select(F.col("a").alias("node"), F.col("b").alias("centre")), ["node", "centre"], "left_anti")
            .select("shingle", "sets", "node", "size", "place", "common"))
    # The sets of a very frequent shingle are dealt over several places; those left over go to each.
    places = F.ceil(F.col("sets") / PLACE_SETS)
    dealt = frequent.select("shingle", *sides, F.pmod(F.xxhash64("node"), places).alias("dealt_to"))
    rest = (left.withColumn("dealt_to", F.explode(F.sequence(F.lit(0).cast("long"), places - 1)))
            .join(dealt, ["shingle", "dealt_to"])
            .filter((F.col("node") != F.col("node_b")) & may_link(COMBINATION)
                    & (F.least("common", "common_b") >= least_overlap(F.col("size"), F.col("size_b"))))
            .groupBy(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))
            .agg(F.count_distinct("shingle").alias("met")))
    combined = rest.filter(F.col("met") >= COMBINATION).select("a", "b")
    return links.unionByName(to_centre).unionByName(verified(combined, sets))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's group.

    Two documents are in one group if a chain of links joins them.  A document without
    words, or without text, has no shingles and is alone; one with fewer than five
    words has all of them as its only shingle.  Ids must be integers; rows with one id
    are taken for one document if their texts agree.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                             F.coalesce(text_column, F.lit("")).alias("text"))
    members, open_sets = sets_with_partners(texts)
    wanted = stored(open_sets.select(F.col("node").alias("doc_id"), "set_key"), "open-sets")
    sets = stored(described(texts.join(broadcast_if_small(wanted.select("doc_id")), "doc_id", "left_semi"), None)
                  .join(wanted, ["doc_id", "set_key"]).dropDuplicates(["doc_id"])
                  .select(F.col("doc_id").alias("node"), "n_shingles", "shingles"), "open-shingles")
    groups = stored(components(linked_sets(sets)), "document-groups")
    return members.join(broadcast_if_small(groups), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))

"""Remove passages that occur more than once in a corpus, to the byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts elsewhere, in
the same document or another.  The text is parsed prefix-free: a rolling hash picks
trigger strings, and every start of a string of that length belongs to the trigger
with the smallest hash near it, so equal strings have equal triggers at equal
distances.  A phrase is all that the strings of one trigger cover.

1. Phrases are grouped by what follows their trigger, which all strings of the trigger
   share.  A phrase that is alone there has no repeated string; phrases that are all
   the same repeat whole.
2. Where different phrases meet, they are compared in parts, once for each distinct
   phrase, however often it occurs: a part is the strings that start at nearly the same
   distance from the trigger.  Parts have few strings, so what they share tells more.
3. Only where different parts meet are their strings compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import SMALL_ROWS, broadcast_if_small, stored

LENGTH = 400
TRIGGER = 16
#: A trigger starts at most this far behind the start of its strings.
REACH = 144
#: All strings of a trigger hold this many bytes from it on.
FOLLOWING = LENGTH - REACH
#: Strings of one part start within so many bytes.
PART = 18
BYTES_AT_ONCE = 500_000

#: Odd factors of three independent polynomial hashes modulo 2**64: following text, phrases, strings.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class RangeHash:
    """Hashes of byte ranges of one buffer; equal ranges have equal hashes wherever they are."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, factor: int):
        up, self.down = self.powers(factor, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    @classmethod
    def powers(cls, factor: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        known = cls._powers.get(factor)
        if known is None or len(known[0]) < count:
            tables = []
            for base in (factor, pow(factor, -1, 2**64)):
                steps = np.full(max(count, BYTES_AT_ONCE), base, np.uint64)
                steps[0] = 1
                tables.append(np.multiply.accumulate(steps))
            known = cls._powers[factor] = tuple(tables)
        return known


def nearest_triggers(data: np.ndarray) -> np.ndarray:
    """For every start, the position of the smallest trigger hash from it to ``REACH`` on."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    for width in (1, 2, 4, 8):
        hashes[:-width] += hashes[width:] * np.uint64(pow(FACTORS[0], width, 2**64))
    ranked = (_mixed(hashes) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data), dtype=np.uint64)
    span = REACH + 1
    blocks = np.full((len(data) // span + 2, span), np.uint64(2**64 - 1))
    blocks.ravel()[:len(data)] = ranked
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(to_end[:len(data)], from_start[REACH:REACH + len(data)])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _portions(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in order with the number of the first, a bounded number of bytes at a time."""
    first, size = 0, 0
    for number, text in enumerate(texts):
        size += len(text)
        if size >= BYTES_AT_ONCE:
            yield first, texts[first:number + 1]
            first, size = number + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def phrases(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, first and last start, trigger, end, times, following and phrase hash of every phrase.

    In periodic text one phrase follows itself many times.  Such a run is one row, with
    the starts of its first phrase and the end of its last.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    offsets = np.cumsum(lengths) - lengths
    starts = np.maximum(lengths - LENGTH + 1, 0)
    if not starts.sum():
        return (np.empty(0, np.int64),) * 8
    owner = np.repeat(np.arange(len(texts)), starts)
    places = np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts) + offsets[owner]
    triggers = nearest_triggers(data)[places]
    first = np.flatnonzero(np.concatenate([[True], (triggers[1:] != triggers[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.append(first[1:], len(places)) - 1
    low, high, trigger, text = places[first], places[last], triggers[first], owner[first]
    following = RangeHash(data, FACTORS[0])(trigger, trigger + FOLLOWING)
    shape = (trigger - low).astype(np.uint64) * np.uint64(1024) + (high - low).astype(np.uint64)
    phrase = _mixed(RangeHash(data, FACTORS[1])(low, high + LENGTH) + shape)
    runs = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (following[1:] != following[:-1])
                                          | (phrase[1:] != phrase[:-1])]))
    times = np.diff(runs, append=len(text))
    end, shift = high[runs + times - 1] + LENGTH, offsets[text[runs]]
    return (text[runs], low[runs] - shift, high[runs] - shift, trigger[runs] - shift, end - shift, times,
            following[runs].view(np.int64), phrase[runs].view(np.int64))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in _portions([text.encode() for text in batch.column(1).to_pylist()]):
            text, *places, following, phrase = phrases(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(first + text)), *(pa.array(p.astype(np.int32)) for p in places),
                 pa.array(following), pa.array(phrase)],
                names=["doc_id", "low", "high", "trigger", "end", "times", "following", "phrase"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of the listed phrases of each text, with the hashes of all their strings.

    ``core`` is what all strings at these distances from a trigger have, ``whole`` what
    the strings of this part cover; ``place`` counts the phrase's strings before it.
    """
    for batch in batches:
        for _, text, listed in zip(*(column.to_pylist() for column in batch.columns)):
            data = np.frombuffer(text.encode(), np.uint8)
            low, high, trigger, following, phrase = (np.array([p[k] for p in listed], np.int64) for k in (
                "low", "high", "trigger", "following", "phrase"))
            owner = np.repeat(np.arange(len(listed)), high - low + 1)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1)
            starts = low[owner] + place
            part = (trigger[owner] - starts) // PART
            first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])]))
            last, of, nearest = np.append(first[1:], len(owner)) - 1, owner[first], part[first] * PART
            ranges = RangeHash(data, FACTORS[2])
            core = ranges(trigger[of] - nearest, trigger[of] - nearest - PART + 1 + LENGTH)
            shape = ((trigger[of] - starts[first]) * 1024 + last - first).astype(np.uint64)
            whole = _mixed(ranges(starts[first], starts[last] + LENGTH) + shape)
            strings = pa.ListArray.from_arrays(pa.array(np.append(first, len(owner)), pa.int32()),
                                               pa.array(ranges(starts, starts + LENGTH).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(following[of]), pa.array(phrase[of]), pa.array(place[first].astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32)), pa.array(core.view(np.int64)),
                 pa.array(whole.view(np.int64)), strings],
                names=["following", "phrase", "place", "size", "core", "whole", "strings"])


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """``doc_id, start, end``: bytes of repeated strings, in ranges that may overlap."""
    parsed = stored(documents.select("doc_id", "text").mapInArrow(
        _parse, "doc_id long, low int, high int, trigger int, end int, times int, following long, phrase long"), "phrases")
    groups = parsed.groupBy("following").agg(F.sum("times").alias("members"), F.min("phrase").alias("one"),
                                             F.max("phrase").alias("other")).filter("members > 1")
    groups = stored(groups.select("following", (F.col("one") == F.col("other")).alias("same")), "met-triggers")
    met = stored(parsed.join(broadcast_if_small(groups, 2 * SMALL_ROWS), "following"), "met-phrases")
    whole = met.filter("same").select("doc_id", F.col("low").alias("start"), "end")

    mixed = met.filter("not same")
    distinct = stored(mixed.groupBy("following", "phrase").agg(
        F.sum("times").alias("times"), F.min(F.struct("doc_id", "low", "high", "trigger")).alias("at")), "distinct-phrases")
    listed = stored(distinct.groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_list(
        F.struct("at.low", "at.high", "at.trigger", "following", "phrase")).alias("listed")), "phrase-lists")
    texts = documents.join(broadcast_if_small(listed.select("doc_id")), "doc_id", "left_semi")
    parts = stored(texts.join(listed, "doc_id").select("doc_id", "text", "listed").mapInArrow(
        _parts, "following long, phrase long, place int, size int, core long, whole long, strings array<long>"),
        "phrase-parts")
    key = ["following", "core"]
    cores = parts.groupBy(key).agg(F.count("*").alias("members"), F.min("whole").alias("one"),
                                   F.max("whole").alias("other")).filter("members > 1")
    met_parts = stored(parts.join(cores.select(*key, (F.col("one") == F.col("other")).alias("same")), key), "met-parts")
    # A phrase never holds a string twice, so a string of two phrases is repeated.
    strings = met_parts.filter("not same").select("following", "phrase", "place", F.posexplode("strings").alias("at", "string"))
    shared = strings.groupBy("following", "string").agg(
        F.min("phrase").alias("one"), F.max("phrase").alias("other")).filter("one != other")
    single = strings.join(shared.select("following", "string"), ["following", "string"], "left_semi").select(
        "following", "phrase", F.struct((F.col("place") + F.col("at")).alias("first"), F.lit(1).alias("size")).alias("some"))
    places = (met_parts.filter("same").select("following", "phrase", F.struct(F.col("place").alias("first"), "size").alias("some"))
              .unionByName(single).groupBy("following", "phrase").agg(F.collect_list("some").alias("places")))
    repeated = distinct.join(places, ["following", "phrase"], "left").select(
        "following", "phrase", F.when(F.col("times") == 1, F.coalesce("places", F.array())).alias("places"))
    ranges = mixed.join(repeated, ["following", "phrase"]).select("doc_id", F.explode(
        F.when(F.col("places").isNull(), F.array(F.struct(F.col("low").alias("start"), "end")))
        .otherwise(F.transform("places", lambda p: F.struct(
            (F.col("low") + p["first"]).alias("start"),
            (F.col("low") + p["first"] + p["size"] - 1 + LENGTH).alias("end"))))).alias("range"))
    return whole.unionByName(ranges.select("doc_id", "range.start", "range.end"))


def _merged(ranges: list[dict]) -> list[tuple[int, int]]:
    merged: list[list[int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return [tuple(m) for m in merged]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, digests, kept = [], [], [], [], []
        for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            text, runs, at, parts = text.encode(), _merged(ranges or []), 0, []
            for start, end in runs:
                parts.append(text[at:start])
                at = end
            rest = b"".join([*parts, text[at:]])
            sizes.append(len(text))
            removed.append(len(text) - len(rest))
            spans.append(len(runs))
            digests.append(hashlib.sha256(rest).hexdigest())
            kept.append(rest)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(digests, pa.string()),
             pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of every document, as bytes, and how much went.

    A null text counts as empty.  Texts shorter than a string are kept whole.  Cuts can
    fall inside a character, which is why ``kept`` is binary.  Ids must be unique
    integers; rows that share one must also share the text.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                             F.coalesce(text_column, F.lit("")).alias("text"))
    ranges = repeated_ranges(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return texts.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")

"""Pack documents into training sequences by a plan for the histogram of their lengths.

Documents are read in blocks of a few thousand sequences, within the task that reads
them, so nothing is shuffled.  In each block:

1. whole sequences are cut off documents that are longer than one;
2. the remainders are counted by length, in ``CLASSES`` classes;
3. every way to fill a sequence with at most ``MOST_PARTS`` lengths is a column of a
   matrix, and non-negative least squares finds how often to repeat each way so that
   together they use up the histogram;
4. the rounded-down repeats are filled with documents, the last two parts of a sequence
   being such that they fill it exactly, where there are such documents;
5. what is left is packed greedily, longest first;
6. sequences that still have room are evened out: the fullest are filled up by cutting
   the documents of the others.  The last tokens go into shorter sequences whose
   lengths are powers of two, so that no sequence needs padding.
"""

from __future__ import annotations

import functools
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.vocabularies import byte_bpe_in, token_ids

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
#: Length classes of the histogram, and the most documents that a planned sequence joins.
CLASSES = 64
MOST_PARTS = 4
#: Sequences planned together; a task holds the ids of so many at once, and one document more.
BLOCK_SEQUENCES = 4096
#: Pieces passed on at once.
PIECES_AT_ONCE = 4096

#: A piece of a document: its row in the block, its first token and its length.
Piece = tuple[int, int, int]


@functools.lru_cache(maxsize=4)
def fillings(whole: int, most_parts: int) -> tuple[tuple[int, ...], ...]:
    """All ways to write ``whole`` as a sum of at most ``most_parts`` numbers, largest first."""
    def split(rest: int, largest: int, parts: int) -> Iterator[tuple[int, ...]]:
        if rest == 0:
            yield ()
        elif parts:
            for first in range(min(rest, largest), (rest - 1) // parts, -1):
                for others in split(rest - first, first, parts - 1):
                    yield (first, *others)
    return tuple(split(whole, whole, most_parts))


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least ``|matrix @ x - target|``, by the active-set method."""
    x = np.zeros(matrix.shape[1])
    used = np.zeros(len(x), bool)
    slack = 1e-9 * max(1.0, float(np.abs(matrix.T @ target).max(initial=0)))
    for _ in range(3 * len(x)):
        gain = np.where(used, -np.inf, matrix.T @ (target - matrix @ x))
        if used.all() or gain.max() <= slack:
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros(len(x))
            best[used] = np.linalg.lstsq(matrix[:, used], target, rcond=None)[0]
            falling = used & (best <= 0)
            if not falling.any():
                break
            step = np.min(x[falling] / np.maximum(x[falling] - best[falling], 1e-300))
            x += step * (best - x)
            used &= x > 1e-12
            x[~used] = 0
        x = best
    return x


class Remainders:
    """Pieces not yet placed, found by the longest length that fits."""

    def __init__(self, pieces: list[Piece]):
        self.by_length: dict[int, list[Piece]] = defaultdict(list)
        for piece in pieces:
            self.by_length[piece[2]].append(piece)
        self.lengths = sorted(self.by_length)

    def longest(self, room: int) -> int:
        """The greatest length up to ``room``, or 0 if no piece is so short."""
        place = bisect_right(self.lengths, room)
        return self.lengths[place - 1] if place else 0

    def fitting(self, room: int, low: int, high: int) -> int:
        """A length from ``low`` to ``high``, if there is one that another piece completes to ``room``."""
        for length in self.lengths[bisect_left(self.lengths, low):bisect_right(self.lengths, high)]:
            if len(self.by_length.get(room - length, ())) > (2 * length == room):
                return length
        return self.longest(high)

    def take(self, length: int) -> Piece:
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            self.lengths.pop(bisect_right(self.lengths, length) - 1)
        return piece


def planned_fillings(lengths: list[int], capacity: int) -> Iterator[tuple[int, ...]]:
    """How to fill sequences with these lengths: classes of length, each as often as planned.

    Short lengths weigh less, since they also fit where the plan leaves room.
    """
    classes = min(CLASSES, capacity)
    ways = fillings(classes, MOST_PARTS)
    matrix = np.zeros((classes, len(ways)))
    for way, parts in enumerate(ways):
        for part in parts:
            matrix[part - 1, way] += 1
    histogram = np.bincount([-(-length * classes // capacity) for length in lengths], minlength=classes + 1)[1:]
    weights = np.minimum(1, 4 * np.arange(1, classes + 1) / classes)
    repeats = nonnegative_least_squares(weights[:, None] * matrix, weights * histogram)
    for way, times in zip(ways, np.floor(repeats + 1e-6).astype(int)):
        for _ in range(times):
            yield way


def join_pieces(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Sequences of at most ``capacity`` tokens made of these shorter pieces; none is cut."""
    left, sequences, classes = Remainders(pieces), [], min(CLASSES, capacity)
    for way in planned_fillings([length for *_, length in pieces], capacity):
        room, parts = capacity, []
        for missing, part in zip(reversed(range(len(way))), way):
            high = part * capacity // classes
            if missing == 1:
                length = left.fitting(room, high - capacity // classes + 1, high)
            else:
                length = left.longest(high if missing else room)
            if length:
                parts.append(left.take(length))
                room -= length
        if parts:
            sequences.append(parts)
    rooms = [capacity - sum(length for *_, length in parts) for parts in sequences]
    for number in sorted(range(len(rooms)), key=rooms.__getitem__):
        while length := left.longest(rooms[number]):
            sequences[number].append(left.take(length))
            rooms[number] -= length
    while left.lengths:
        room, parts = capacity, []
        while length := left.longest(room):
            parts.append(left.take(length))
            room -= length
        sequences.append(parts)
    return sequences


def fill_up(sequences: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """The same tokens in full sequences and a few whose lengths are different powers of two."""
    sized = sorted(((sum(length for *_, length in parts), number) for number, parts in enumerate(sequences)),
                   reverse=True)
    whole, rest = divmod(sum(size for size, _ in sized), capacity)
    kept = [(capacity - size, list(sequences[number])) for size, number in sized[:whole]]
    shorter = [(1 << bit, []) for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    # Cut from the end, where the longest donors are, so that short documents stay whole longest.
    donors = [piece for _, number in sized[whole:] for piece in sequences[number]]
    donors.sort(key=lambda piece: piece[2])
    for room, parts in [*kept, *shorter]:
        while room:
            row, start, length = donors.pop()
            parts.append((row, start, min(room, length)))
            if length > room:
                donors.append((row, start + room, length - room))
            room -= parts[-1][2]
    return [parts for _, parts in [*kept, *shorter]]


def pack_lengths(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[Piece]]:
    """Sequences for documents of these lengths, as pieces in the order they stand there."""
    whole = [[(row, start, capacity)] for row, length in enumerate(lengths)
             for start in range(0, length - capacity + 1, capacity)]
    remainders = [(row, length - length % capacity, length % capacity)
                  for row, length in enumerate(lengths) if length % capacity]
    return whole + fill_up(join_pieces(remainders, capacity), capacity)


def pack(documents: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id",
         text_column: str = "text", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place in a sequence, and its token ids.

    A document is its text's tokens and an end token; a null text counts as empty.
    Columns: ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``, little-endian unsigned 32-bit
    numbers.  Other columns are ignored, repeated rows are documents of their own, and a
    null id stays null.  ``documents`` must come from storage, not straight from a shuffle:
    a task that runs again then reads the same rows in the same order.
    """
    def pack_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sequence = byte_bpe_in(vocabulary), TaskContext.get().partitionId() << 33
        for names, documents_ids in _blocks(batches, encoding, BLOCK_SEQUENCES * capacity):
            places = []
            for parts in pack_lengths([len(ids) for ids in documents_ids], capacity):
                offset = 0
                for row, start, length in parts:
                    places.append((row, start, length, len(documents_ids[row]), sequence, offset))
                    offset += length
                sequence += 1
            for low in range(0, len(places), PIECES_AT_ONCE):
                some = places[low:low + PIECES_AT_ONCE]
                rows, *numbers = zip(*some)
                contents = [documents_ids[row][start:start + length].tobytes() for row, start, length, *_ in some]
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(rows, pa.int64())), *(pa.array(column, pa.int64()) for column in numbers),
                     pa.array(contents, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    rows = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(pack_part, f"doc_id {kind}, start long, length long, doc_tokens long, "
                                      "sequence_id long, offset long, ids binary")


def _blocks(batches: Iterator[pa.RecordBatch], encoding,
            block_tokens: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The documents' ids and tokens, in blocks that end once they hold ``block_tokens``."""
    names, tokens, held = [], [], 0
    for batch in batches:
        first = 0
        for row in range(batch.num_rows):
            tokens.append(np.array([*token_ids(encoding, batch.column(1)[row].as_py()), END_TOKEN], "<u4"))
            held += len(tokens[-1])
            if held >= block_tokens:
                yield pa.concat_arrays([*names, batch.column(0).slice(first, row + 1 - first)]), tokens
                names, tokens, held, first = [], [], 0, row + 1
        names.append(batch.column(0).slice(first))
    if tokens:
        yield pa.concat_arrays(names), tokens


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ``ids``, from the rows of ``pack``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.aggregate(
        ordered, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"))

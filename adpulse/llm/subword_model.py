"""Score texts with a small causal self-attention model over subword ids.

The model reads blocks of ``BLOCK`` tokens together with the block before, so windows
overlap and every token is scored once, from at least ``BLOCK`` earlier tokens.  It
predicts the class of the next token; a token's share within its class comes from
counts.  Classes and shares follow the token counts of all training documents.  Training
starts on a few documents, goes on over all of them in every partition at once, and ends
with the average of what the partitions learned.

Beside it stands a word-frequency score, whose counts cover every training document.
Words frequent enough that only a fixed number can exist are shipped to all tasks; the
others are counted back through a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.shingle_join import Shingler
from adpulse.llm.storage import stored
from adpulse.llm.vocabularies import byte_bpe_in, token_ids

BLOCK = 8
WIDTH = 12
CLASSES = 32
END = 50256
IDS = END + 1

#: Weights with a row for each id, and those that all ids share.
TABLES = ("query", "key", "value", "residual")
SHARED = ("place", "out", "bias")

#: Documents that give the partitions a common model to start from.
FIRST_DOCUMENTS = 2000
#: At most this many words can each make up more than 1 / FREQUENT_WORDS of the corpus.
FREQUENT_WORDS = 2_000_000
#: Few enough for their keys and values to stay in a processor's cache.
TOKENS_AT_ONCE = 8_000
FOLDS = 7

#: Row t: which of the tokens before and in the block the t-th token of the block may see.
MASK = np.where(np.arange(2 * BLOCK) <= np.arange(BLOCK)[:, None] + BLOCK, 0, -1e9).astype(np.float32)


def blocks(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs (block before and block), targets (-1: none) and the text number of every block.

    Each text is its ids and an end token; before it stand end tokens.
    """
    counts = np.array([len(ids) // BLOCK + 1 for ids in texts])
    firsts = np.cumsum(counts) - counts
    targets = np.full((counts.sum(), BLOCK), -1, np.int64)
    flat = targets.ravel()
    for first, ids in zip(firsts, texts):
        at = first * BLOCK
        flat[at:at + len(ids)] = ids
        flat[at + len(ids)] = END
    own = np.roll(np.where(flat < 0, END, flat), 1).reshape(-1, BLOCK)
    own[firsts, 0] = END
    before = np.roll(own, 1, axis=0)
    before[firsts] = END
    return np.concatenate([before, own], axis=1), targets, np.repeat(np.arange(len(texts)), counts)


@dataclass
class AttentionModel:
    """Tables of queries, keys, values and residuals by token, places, and the class layer."""

    weights: dict[str, np.ndarray]
    class_of: np.ndarray
    share: np.ndarray
    #: Sums of squared gradients, which set the size of further training steps.
    squares: dict[str, np.ndarray]

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """What a training step needs: the parts of the attention, and the classes' probabilities."""
        p, own = self.weights, inputs[:, BLOCK:]
        query, value = p["query"].take(own, axis=0), p["value"].take(inputs, axis=0)
        key = p["key"].take(inputs, axis=0)
        key += p["place"]
        attention = query @ key.transpose(0, 2, 1)
        attention += MASK
        np.exp(np.minimum(attention, 60, out=attention), out=attention)
        attention /= attention @ np.ones((2 * BLOCK, 1), np.float32)
        state = attention @ value
        state += p["residual"].take(own, axis=0)
        classes = state.reshape(-1, WIDTH) @ p["out"]
        classes += p["bias"]
        np.exp(np.minimum(classes, 60, out=classes), out=classes)
        classes /= classes @ np.ones((CLASSES, 1), np.float32)
        return query, key, value, attention, state, classes

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """The log10 probability of each target; 0 where there is none."""
        p, flat, own = self.weights, targets.ravel(), inputs[:, BLOCK:]
        # As in forward(), but normalised after the sums, which are smaller.
        attention = p["query"].take(own, axis=0) @ (p["key"].take(inputs, axis=0) + p["place"]).transpose(0, 2, 1)
        attention += MASK
        np.exp(np.minimum(attention, 60, out=attention), out=attention)
        state = attention @ p["value"].take(inputs, axis=0)
        state /= attention @ np.ones((2 * BLOCK, 1), np.float32)
        state += p["residual"].take(own, axis=0)
        logits = state.reshape(-1, WIDTH) @ p["out"]
        logits += p["bias"]
        chosen = logits[np.arange(flat.size), self.class_of[flat]]
        np.exp(np.minimum(logits, 60, out=logits), out=logits)
        found = np.minimum(chosen, 60) - np.log(logits @ np.ones(CLASSES, np.float32)) + self.share[flat]
        return np.where(flat < 0, 0, found).reshape(targets.shape) / math.log(10)

    def learn(self, texts: list, random: np.random.Generator, batch: int = 512, rate: float = 0.1) -> None:
        """Go through the blocks of the texts once, in random order."""
        inputs, targets, _ = blocks(texts)
        places = random.permutation(len(inputs))
        for low in range(0, len(places), batch):
            some = places[low:low + batch]
            self.step(inputs[some], targets[some], rate)

    def step(self, inputs: np.ndarray, targets: np.ndarray, rate: float) -> None:
        """One Adagrad step on the mean loss of the targets."""
        p, squares = self.weights, self.squares
        query, key, value, attention, state, error = self.forward(inputs)
        flat = targets.ravel()
        error[np.arange(flat.size), self.class_of[flat]] -= 1
        error *= (flat >= 0)[:, None] / np.float32(max(1, (flat >= 0).sum()))
        to_state = (error @ p["out"].T).reshape(state.shape)
        to_attention = to_state @ value.transpose(0, 2, 1)
        to_attention -= (attention * to_attention) @ np.ones((2 * BLOCK, 1), np.float32)
        to_raw = attention * to_attention
        to_key = to_raw.transpose(0, 2, 1) @ query
        dense = {"out": state.reshape(-1, WIDTH).T @ error, "bias": error.sum(0), "place": to_key.sum(0)}
        own = inputs[:, BLOCK:]
        sparse = [(own, {"query": to_raw @ key, "residual": to_state}),
                  (inputs, {"key": to_key, "value": attention.transpose(0, 2, 1) @ to_state})]
        for name, gradient in dense.items():
            squares[name] += gradient**2
            p[name] -= rate * gradient / (np.sqrt(squares[name]) + 1e-6)
        for ids, gradients in sparse:
            ids = ids.ravel().astype(np.uint16)
            order = np.argsort(ids, kind="stable")
            firsts = np.flatnonzero(np.diff(ids[order].astype(np.int64), prepend=-1))
            rows = ids[order][firsts]
            for name, gradient in gradients.items():
                total = np.add.reduceat(gradient.reshape(-1, WIDTH).take(order, axis=0), firsts)
                squared = squares[name].take(rows, axis=0) + total**2
                squares[name][rows] = squared
                p[name][rows] -= rate * total / (np.sqrt(squared) + 1e-6)


def train(texts: list, counts: np.ndarray | None = None, epochs: int = 2, seed: int = 3) -> AttentionModel:
    """Fit the model; the same texts and counts give the same model.

    ``counts`` says how often each id occurs, by default in the texts.  Classes split
    the ids, by frequency, into parts that are equally common.
    """
    if counts is None:
        counts = np.bincount([i for ids in texts for i in [*ids, END]], minlength=IDS)
    counts = counts + 0.1
    order = np.argsort(-counts, kind="stable")
    middle = np.cumsum(counts[order]) - counts[order] / 2
    class_of = np.empty(IDS, np.int64)
    class_of[order] = np.minimum(middle / counts.sum() * CLASSES, CLASSES - 1).astype(np.int64)
    share = np.log(counts / np.bincount(class_of, counts, minlength=CLASSES)[class_of])
    random = np.random.default_rng(seed)
    shapes = {k: (IDS, WIDTH) for k in TABLES} | {
        "place": (2 * BLOCK, WIDTH), "out": (WIDTH, CLASSES), "bias": (CLASSES,)}
    model = AttentionModel({k: random.normal(0, 0.1, s).astype(np.float32) for k, s in shapes.items()},
                           class_of, share.astype(np.float32), {k: np.zeros(s, np.float32) for k, s in shapes.items()})
    for _ in range(epochs if texts else 0):
        model.learn(texts, random)
    return model


def _rows(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All weights as rows of one width: one row for each id, then those that all ids share."""
    shared = np.concatenate([weights[k].ravel() for k in SHARED])
    shared = np.pad(shared, (0, -len(shared) % (len(TABLES) * WIDTH))).reshape(-1, len(TABLES) * WIDTH)
    return np.concatenate([np.concatenate([weights[k] for k in TABLES], axis=1), shared])


def _weights(rows: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The weights that ``_rows`` made ``rows`` of, in the shapes of ``like``."""
    found = {k: np.ascontiguousarray(part) for k, part in zip(TABLES, np.split(rows[:IDS], len(TABLES), axis=1))}
    shared, at = rows[IDS:].ravel(), 0
    for name in SHARED:
        found[name] = shared[at:at + like[name].size].reshape(like[name].shape)
        at += like[name].size
    return found


def train_everywhere(model: AttentionModel, training: DataFrame) -> AttentionModel:
    """Train on all texts (column ``ids``), each partition on its own, and average the changes.

    An id's change in a partition counts as often as the partition has the id, so that
    ids which few partitions have are learned as well.
    """
    start = training.sparkSession.sparkContext.broadcast(model)
    columns = [f"change{i}" for i in range(len(TABLES) * WIDTH)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = start.value
        own = AttentionModel({k: v.copy() for k, v in first.weights.items()}, first.class_of, first.share,
                             {k: v.copy() for k, v in first.squares.items()})
        random, times = np.random.default_rng(5), np.zeros(IDS, np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, 100):
                texts = [np.frombuffer(ids, np.uint16) for ids in batch.column(0).slice(low, 100).to_pylist()]
                own.learn(texts, random)
                times += np.bincount(np.concatenate(texts), minlength=IDS)
                times[END] += len(texts)
        changes = _rows(own.weights) - _rows(first.weights)
        times = np.concatenate([times, np.full(len(changes) - IDS, times.sum())])
        met = np.flatnonzero(times)
        for some in np.array_split(met, len(met) // 10_000 + 1):
            weighted = (changes[some] * times[some, None]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(times[some]), *map(pa.array, weighted.T.copy())],
                                             names=["row", "times", *columns])

    changes = training.select("ids").mapInArrow(
        run, "row long, times long, " + ", ".join(f"{c} double" for c in columns))
    summed = changes.groupBy("row").agg(*[(F.sum(c) / F.sum("times")).alias(c) for c in columns]).toPandas()
    rows = _rows(model.weights)
    rows[summed["row"].to_numpy(np.int64)] += summed[columns].to_numpy(np.float32)
    start.unpersist()
    return AttentionModel(_weights(rows, model.weights), model.class_of, model.share, {})


def held_out(id_column: str) -> Column:
    """Documents that neither the model nor the word counts learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % FOLDS == 2, F.lit(False))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash) and ``times`` over all texts, summed within each batch first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            found = [shingler.words(text.encode()) for text in batch.column(0).to_pylist()]
            words, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], names=["word", "times"])

    return texts.select("text").mapInArrow(run, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def with_ids(texts: DataFrame, vocabulary: str | None) -> DataFrame:
    """The texts with their subword ids (column ``ids``, two bytes each)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe_in(vocabulary)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                ids = [np.array(token_ids(encoding, text), np.uint16).tobytes() for text in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())],
                                                 names=["doc_id", "held_out", "text", "ids"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "held_out", "text").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, text string, ids binary")


def id_counts(texts: DataFrame) -> np.ndarray:
    """How often each subword id occurs in all texts, with one end for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(IDS, np.int64)
        for batch in batches:
            times += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint16), minlength=IDS)
            times[END] += batch.num_rows
        met = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(times[met])], names=["id", "times"])

    found = texts.select("ids").mapInArrow(run, "id long, times long").groupBy("id").agg(
        F.sum("times").alias("times")).toPandas()
    counts = np.zeros(IDS, np.int64)
    counts[found["id"].to_numpy(np.int64)] = found["times"]
    return counts


def score(documents: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Both log10 probabilities of every text: ``score`` by the model, ``base_score`` by words.

    ``n_tokens`` counts the words and one end, ``n_known`` those seen in training,
    ``train_tokens`` all of training.  A null text counts as empty.  Ids must be
    unique; rows that share one share the sum of their rare words.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), held_out(id_column).alias("held_out"),
                             F.coalesce(text_column, F.lit("")).alias("text"))
    texts = stored(with_ids(texts, vocabulary), "texts-with-ids")
    training = texts.filter("not held_out")
    counts = stored(word_counts(training), "word-counts")
    ends = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    total = words + ends
    frequent = counts.filter(F.col("times") > total / FREQUENT_WORDS).orderBy("word").toPandas()
    chosen = training.select("doc_id").orderBy(F.xxhash64(F.col("doc_id").cast("string"))).limit(FIRST_DOCUMENTS)
    first = training.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").select(
        "ids", F.xxhash64(F.col("doc_id").cast("string")).alias("place")).collect()
    first = [np.frombuffer(r["ids"], np.uint16) for r in sorted(first, key=lambda r: (r["place"], r["ids"]))]
    model = train_everywhere(train(first, id_counts(training)), training)
    known = documents.sparkSession.sparkContext.broadcast(
        (model, frequent["word"].to_numpy(np.int64), np.log10(frequent["times"].to_numpy(np.float64) + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        model, common, logs = known.value
        for batch in batches:
            for low in range(0, batch.num_rows, 100):
                part = batch.slice(low, 100)
                contents = part.column(2).to_pylist()
                sizes, seen, sums, rare = [], [], [], []
                for text in contents:
                    words = shingler.words(text.encode()).view(np.int64)
                    places = np.minimum(np.searchsorted(common, words), max(0, len(common) - 1))
                    hit = common[places] == words if len(common) else np.zeros(len(words), bool)
                    sizes.append(len(words) + 1)
                    seen.append(int(hit.sum()))
                    sums.append(float(logs[places[hit]].sum()))
                    rare.append(words[~hit])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(sizes, pa.int64()), pa.array(seen, pa.int64()),
                     pa.array(sums, pa.float64()), pa.array(model_scores(model, [np.frombuffer(ids, np.uint16) for ids in part.column(3).to_pylist()])),
                     pa.array(rare, pa.list_(pa.int64()))],
                    names=["doc_id", "held_out", "n_tokens", "seen", "sums", "score", "rare"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = stored(texts.select("doc_id", "held_out", "text", "ids").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, n_tokens long, seen long, sums double, score double, rare array<long>"),
        "scored-texts")
    others = (scored.select("doc_id", F.explode("rare").alias("word")).join(counts, "word")
              .groupBy("doc_id").agg(F.count("*").alias("more_seen"), F.sum(F.log10(F.col("times") + 1)).alias("more")))
    ends_known = int(ends > 0)
    return scored.drop("rare").join(others, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("seen") + F.coalesce("more_seen", F.lit(0)) + ends_known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("sums") + F.coalesce("more", F.lit(0.0)) + math.log10(ends + 1)
         - F.col("n_tokens") * math.log10(total + distinct + ends_known + 1)).alias("base_score"), "score")


def model_scores(model: AttentionModel, texts: list) -> np.ndarray:
    """The log10 probability of each text, a bounded number of blocks at a time."""
    inputs, targets, owner = blocks(texts)
    scores = np.zeros(len(texts))
    for low in range(0, len(inputs), TOKENS_AT_ONCE // BLOCK):
        some = slice(low, low + TOKENS_AT_ONCE // BLOCK)
        found = model.log_probabilities(inputs[some], targets[some]).sum(1, dtype=np.float64)
        scores += np.bincount(owner[some], found, minlength=len(texts))
    return scores

"""A document classifier that learns which passages matter.

Attention-based multiple-instance learning: a document is a bag of passages of which
only the whole has a label.  Every passage is encoded; gated attention weighs the
codes; the weighted sum is scored.  All parts are trained together by gradient
descent on the document labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import stored

PASSAGE_BYTES = 512
#: Texts are encoded a bounded number of passages at a time.
PASSAGES_AT_ONCE = 1024

#: Training uses at most this many labelled documents, drawn by hash, and at most so many that
#: they have this many passages in all (120 MB).  Every text is used whole.  Scoring has no bounds.
TRAINING_DOCUMENTS = 6000
TRAINING_PASSAGES = 60_000

FOLDS = 5


def _byte_classes() -> np.ndarray:
    """32 classes of bytes: vowels, letters by rarity, capitals, digits, signs, spaces, non-ASCII."""
    groups = [b"aeiou", b"tnsrhldcm", b"fpgwybvkxjqz", b"AEIOU", b"BCDFGHJKLMNPQRSTVWXYZ", b"0123456789",
              b" ", b"\n", b"\t\r\x0b\x0c", b".", b",", b"!", b"?", b":;", b"'\"`", b"()", b"[]{}", b"<>", b"/\\",
              b"|", b"$", b"%", b"&", b"#", b"*", b"@", b"=+", b"-_", b"~^"]
    classes = np.full(256, 29, np.uint16)
    for number, group in enumerate(groups):
        classes[np.frombuffer(group, np.uint8)] = number
    classes[128:192], classes[192:] = 30, 31
    return classes


CLASSES = _byte_classes()
FEATURES = 32 * 32 + 2


def encode_passages(text: bytes) -> np.ndarray:
    """A row per passage: how often byte classes follow each other, and how often words repeat.

    Passages cover the whole text; the last may be shorter.  The empty text has one
    passage without any content.
    """
    count = max(1, -(-len(text) // PASSAGE_BYTES))
    rows = np.zeros((count, FEATURES), np.float32)
    data = np.frombuffer(text, np.uint8)
    if len(data) < 2:
        return rows
    classes = CLASSES[data]
    passage = np.arange(len(data) - 1) // PASSAGE_BYTES
    pairs = np.bincount(passage * 1024 + classes[:-1] * np.int64(32) + classes[1:], minlength=count * 1024)
    sizes = np.maximum(np.bincount(passage, minlength=count), 1)[:, None]
    rows[:, :1024] = np.sqrt(pairs.reshape(count, 1024) / sizes)
    starts = np.flatnonzero(np.concatenate([[True], data[:-1] <= 32]))
    marked = (data.astype(np.int64) + 7) * (np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data))) + 3)
    words = np.add.reduceat(marked * marked, starts)
    owner = starts[1:] // PASSAGE_BYTES
    per_passage = np.maximum(np.bincount(owner, minlength=count), 1)
    rows[:, 1024] = np.bincount(owner, words[1:] == words[:-1], minlength=count) / per_passage
    rows[:, 1025] = np.minimum(per_passage / sizes[:, 0], 1.0)
    return rows


@dataclass
class PassageModel:
    """Weights of the encoder (w, b), the attention gates (v, u, a) and the score (c, d)."""

    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.weights
        codes = np.tanh(rows @ p["w"] + p["b"])
        content, gate = np.tanh(codes @ p["v"]), 1 / (1 + np.exp(-(codes @ p["u"])))
        raw = (content * gate) @ p["a"]
        lengths = np.diff(starts, append=len(rows))
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), lengths))
        attention = raw / np.repeat(np.add.reduceat(raw, starts), lengths)
        bags = np.add.reduceat(attention[:, None] * codes, starts)
        return codes, content, gate, attention, bags, bags @ p["c"] + p["d"]

    def scores(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each bag; ``starts`` has the first row of each."""
        return 1 / (1 + np.exp(-np.clip(self.forward(rows, starts)[-1].astype(np.float64), -30, 30)))

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p = self.weights
        codes, content, gate, attention, bags, logits = self.forward(rows, starts)
        lengths = np.diff(starts, append=len(rows))
        error = (1 / (1 + np.exp(-logits)) - labels) / len(labels)
        to_bags = np.repeat(error, lengths)[:, None] * p["c"]
        # Through the softmax: how far each code is from its bag's mean, in the score's direction.
        to_raw = attention * ((codes - np.repeat(bags, lengths, axis=0)) * to_bags).sum(1)
        to_content = to_raw[:, None] * p["a"] * gate * (1 - content**2)
        to_gate = to_raw[:, None] * p["a"] * content * gate * (1 - gate)
        to_codes = (attention[:, None] * to_bags + to_content @ p["v"].T + to_gate @ p["u"].T) * (1 - codes**2)
        return {"w": rows.T @ to_codes, "b": to_codes.sum(0), "v": codes.T @ to_content, "u": codes.T @ to_gate,
                "a": (content * gate).T @ to_raw, "c": bags.T @ error, "d": error.sum()}


def train(bags: list[np.ndarray], labels: np.ndarray, width: int = 24, gates: int = 12, epochs: int = 12,
          least_steps: int = 400, batch: int = 64, rate: float = 0.004, seed: int = 7) -> PassageModel:
    """Fit the model to bags of encoded passages with Adam; the same input gives the same model.

    Few bags are gone through more often, for ``least_steps`` steps in all.
    """
    random = np.random.default_rng(seed)
    shapes = {"w": (FEATURES, width), "b": (width,), "v": (width, gates), "u": (width, gates), "a": (gates,),
              "c": (width,), "d": ()}
    weights = {k: (random.normal(0, 1 / np.sqrt(s[0]), s) if len(s) > 1 or k in "ac" else np.zeros(s)).astype(np.float32)
               for k, s in shapes.items()}
    model, mean, square, step = PassageModel(weights), {k: 0.0 for k in weights}, {k: 0.0 for k in weights}, 0
    for _ in range(max(epochs, -(-least_steps * batch // len(bags))) if bags else 0):
        order = random.permutation(len(bags))
        for low in range(0, len(order), batch):
            chosen = order[low:low + batch]
            lengths = [len(bags[i]) for i in chosen]
            found = model.gradients(np.concatenate([bags[i] for i in chosen]).astype(np.float32),
                                    np.cumsum([0, *lengths[:-1]]), labels[chosen])
            step += 1
            for k, g in found.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                weights[k] = (weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (
                    np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def held_out(id_column: str) -> Column:
    """Documents whose label is never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % FOLDS == 0, F.lit(False))


def learn(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", most: int = TRAINING_DOCUMENTS,
          most_passages: int = TRAINING_PASSAGES) -> PassageModel:
    """Train on up to ``most`` labelled documents outside the held-out fold, with all their passages.

    A document that would bring the passages of all above ``most_passages`` is passed over.

    Null labels are left out.  Without any labelled document every text scores near
    a half.
    """
    chosen = (labels.filter(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & ~held_out(id_column))
              .select(F.col(id_column).alias("label_id"), F.col(label_column).cast("double").alias("label"))
              .orderBy(F.xxhash64(F.col("label_id").cast("string")), "label").limit(most))
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                passages = encode_passages(batch.column(1)[row].as_py().encode()).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), batch.column(2).slice(row, 1), pa.array([len(passages)], pa.int64()),
                     pa.array([passages.tobytes()], pa.binary())], names=["doc_id", "label", "passages", "bag"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    encoded = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id")).select("doc_id", "text", "label").mapInArrow(
        encode, f"doc_id {kind}, label double, passages long, bag binary")
    # Repeated rows share a key and count once.
    encoded = stored(encoded.withColumn("key", F.xxhash64("doc_id", "label", "bag")), "encoded-passages")
    kept, total = [], 0
    for key, passages in encoded.select("key", "passages").distinct().orderBy("key").limit(most).collect():
        if total + passages <= most_passages:
            kept.append((key,))
            total += passages
    wanted = encoded.sparkSession.createDataFrame(kept, "key long")
    rows = encoded.join(F.broadcast(wanted), "key", "left_semi").dropDuplicates(["key"]).select("doc_id", "label", "bag").collect()
    rows.sort(key=lambda row: (row["doc_id"], row["label"], row["bag"]))
    bags = [np.frombuffer(row["bag"], np.float16).reshape(-1, FEATURES) for row in rows]
    return train(bags, np.array([row["label"] for row in rows], np.float32))


def score(documents: DataFrame, model: PassageModel, text_column: str = "text", name: str = "score") -> DataFrame:
    """The documents with the chance of label 1, from the whole text alone; null counts as empty."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([model.scores(*part) for part in portions(texts)] or [np.empty(0)]))

    def portions(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bags, starts, size = [], [], 0
        for text in texts:
            bags.append(encode_passages(text.as_py().encode()))
            starts.append(size)
            size += len(bags[-1])
            if size >= PASSAGES_AT_ONCE:
                yield np.concatenate(bags), np.array(starts)
                bags, starts, size = [], [], 0
        if bags:
            yield np.concatenate(bags), np.array(starts)

    return documents.withColumn(name, F.arrow_udf(run, "double")(F.coalesce(text_column, F.lit(""))))

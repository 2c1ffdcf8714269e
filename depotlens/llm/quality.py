"""A quality classifier that weighs the passages of a text.

A text is cut into passages of some dozen words, and each is described by how it
is written: shares of capitals, digits, punctuation and symbols, word lengths,
repeated words. A small network encodes every passage, gated attention learns
from whole-text labels which passages matter, and the weighted mean of the
passages gives the text's score. The whole text counts, however long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 64
MAX_TRAINING_TEXTS = 6000  # labelled texts that the classifier is fitted on
SLICE_BYTES = 1 << 20  # text described at a time, which bounds a task's memory
HIDDEN, GATES = 16, 8
STEPS, STEP_SIZE, DECAY = 300, 0.02, 1e-4

SPACE, UPPER, LOWER, DIGIT, STOP, QUOTE, EXCLAIM, BAR, SYMBOL, WIDE, BREAK, OTHER = range(12)
N_FEATURES = 12 + 4


def _byte_classes() -> np.ndarray:
    classes = np.full(256, OTHER, np.int64)
    for letters, kind in (
        (b" \t\x0b\x0c\r", SPACE), (b"\n", BREAK), (bytes(range(65, 91)), UPPER), (bytes(range(97, 123)), LOWER),
        (b"0123456789", DIGIT), (b".,;:", STOP), (b"'\"()-", QUOTE), (b"!?", EXCLAIM), (b"|", BAR),
        (b"#$%&*+/<=>@[\\]^_`{}~", SYMBOL), (bytes(range(128, 256)), WIDE),
    ):
        classes[list(letters)] = kind
    return classes


_CLASSES = _byte_classes()


def describe(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, text by text, and the number of passages of each text (1 at least)."""
    parts, part, size = [], [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            parts.append(_describe(part))
            part, size = [], 0
    if part:
        parts.append(_describe(part))
    features, passages = zip(*parts)
    return np.concatenate(features), np.concatenate(passages)


def _describe(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    codes = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    begins = np.cumsum(sizes) - sizes
    kinds = _CLASSES[codes]
    blank = (kinds == SPACE) | (kinds == BREAK)
    starts = ~blank
    starts[1:] &= blank[:-1]
    word = np.cumsum(starts)
    before = word[begins] - starts[begins]  # words ahead of each text
    text = np.repeat(np.arange(len(texts)), sizes)
    n_words = np.append(before[1:], word[-1]) - before
    passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first = np.cumsum(passages) - passages
    passage = first[text] + np.maximum(word - before[text] - 1, 0) // PASSAGE_WORDS
    n = int(passages.sum())
    counts = np.bincount(passage * 12 + kinds, minlength=12 * n).reshape(n, 12).astype(float)
    length = counts.sum(axis=1)
    at = np.flatnonzero(starts)
    owner = passage[at]
    words = np.bincount(owner, minlength=n).astype(float)
    capital = np.bincount(owner[kinds[at] == UPPER], minlength=n)
    mixed = np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
                      ^ (codes.astype(np.uint64) << np.uint64(32)))
    ends = np.append(at[1:], len(codes)) - 1
    spelled = (mixed[ends] - mixed[at]) >> np.uint64(24) ^ owner.astype(np.uint64) << np.uint64(40)
    different = np.bincount(owner[np.unique(spelled, return_index=True)[1]], minlength=n)
    some = np.maximum(words, 1)
    extra = np.stack([np.log1p(length / some), capital / some, different / some, np.log1p(words) / 4], axis=1)
    return np.hstack([np.sqrt(counts / np.maximum(length, 1)[:, None]), extra]), passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and output layer, as plain arrays."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum(passages) - passages
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, g = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
        e = (t * g) @ w["attend"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), passages))
        a = e / np.repeat(np.add.reduceat(e, first), passages)
        z = np.add.reduceat(a[:, None] * h, first)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["out"] + w["bias"])}

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Chance of label 1 for each text."""
        if not texts:
            return np.empty(0)
        x, passages = describe(texts)
        return self.forward((x - self.mean) / self.scale, passages)["p"]


def fit(x: np.ndarray, passages: np.ndarray, labels: np.ndarray, seed: int = 11) -> AttentionModel:
    """Fit the network to whole-text labels by gradient descent with momentum and scaling."""
    rng = np.random.default_rng(seed)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - mean) / scale
    shapes = {"encode": (N_FEATURES, HIDDEN), "shift": (HIDDEN,), "content": (HIDDEN, GATES), "gate": (HIDDEN, GATES),
              "attend": (GATES,), "out": (HIDDEN,), "bias": (1,)}
    w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) * (k not in ("shift", "bias")) for k, s in shapes.items()}
    model = AttentionModel(mean, scale, w)
    first = np.cumsum(passages) - passages
    speed, size = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        r = model.forward(x, passages)
        h, t, g, a = r["h"], r["t"], r["g"], r["a"]
        d = (r["p"] - labels) / len(labels)
        dz = np.repeat(d, passages)[:, None] * w["out"]
        da = (dz * h).sum(axis=1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, first), passages))
        dt, dg = de[:, None] * w["attend"] * g * (1 - t * t), de[:, None] * w["attend"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ w["content"].T + dg @ w["gate"].T) * (1 - h * h)
        slopes = {"encode": x.T @ dh, "shift": dh.sum(axis=0), "content": h.T @ dt, "gate": h.T @ dg,
                  "attend": (t * g).T @ de, "out": r["z"].T @ d, "bias": np.array([d.sum()])}
        for k, slope in slopes.items():
            slope = slope + DECAY * w[k]
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            size[k] = 0.999 * size[k] + 0.001 * slope * slope
            w[k] -= STEP_SIZE * (speed[k] / (1 - 0.9 ** step)) / (np.sqrt(size[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_texts: int = MAX_TRAINING_TEXTS,
          id_col: str = "doc_id", text_col: str = "text") -> AttentionModel | None:
    """Fit on the labelled texts, or on ``max_texts`` of them picked by a hash of the id if there are more.

    An id with several labels counts by its mean; rows without id or label don't
    count. None if nothing is labelled.
    """
    picked = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("labelled")).agg(F.avg(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(max_texts))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, passages = describe(batch.column(1).to_pylist())
                parts = np.split(x.astype(np.float32), np.cumsum(passages)[:-1])
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([p.tobytes() for p in parts])],
                                                 names=["label", "x"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rows = (texts.join(F.broadcast(picked), F.col("id") == F.col("labelled")).select("label", "text")
            .mapInArrow(features, "label double, x binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["x"], r["label"]))  # the same start whatever the order of arrival
    x = [np.frombuffer(r["x"], np.float32).reshape(-1, N_FEATURES) for r in rows]
    return fit(np.concatenate(x).astype(float), np.array([len(p) for p in x]), np.array([r["label"] for r in rows]))


def score(docs: DataFrame, model: AttentionModel | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the chance of label 1 to every row, keeping all columns (one named ``score_col`` is replaced).

    A null text is scored like an empty one. Without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn(score_col, F.lit(0.5))

    @F.pandas_udf("double")
    def scored(texts):
        import pandas as pd
        return pd.Series(model.score([bytes(t) for t in texts]))

    return docs.withColumn(score_col, scored(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))

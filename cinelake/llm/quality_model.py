"""Text quality classifier: naive Bayes features under a linear hinge-loss model.

Each text is reduced to the n-grams that occur in it. An n-gram's indicator is
scaled by its class log-count ratio, as naive Bayes would weigh it, and a
linear model is fitted on the scaled indicators with the squared hinge loss by
dual coordinate descent. The n-grams are runs of word shapes ("Aa", "A!!",
"a###", a word that repeats the one before it): shapes tell prose from
tables, shouting and filler in any language.

The model is fitted on at most ``MAX_TRAINING_ROWS`` labelled documents, taken
in hash order of their ids; every document is scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import chunks, mix, span_hashes, split_words

MAX_TRAINING_ROWS = 20_000
FEATURES = 1 << 18
ORDERS = 3
EPOCHS = 12
COST = 0.05  # weight of a training error against the size of the weights

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = _SHAPE[128:] = 97
_SHAPE[65:91] = 65
_SHAPE[48:58] = 48
_REPEAT = np.uint64(0xD6E8FEB86659FD93)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram numbers of every text, flat, and where each text's begin. Every text has number 0."""
    w = split_words(texts)
    shape = _SHAPE[w.data]
    keep = np.ones(len(shape), bool)
    keep[1:] = shape[1:] != shape[:-1]  # a run of one class counts once
    keep[w.start] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    word = span_hashes(shape[keep], place[w.start], place[w.end])
    rows = w.rows()
    again = np.zeros(len(word), bool)
    again[1:] = (w.hash[1:] == w.hash[:-1]) & (rows[1:] == rows[:-1])
    word = np.where(again, mix(word ^ _REPEAT), word)
    codes, owners, gram = [np.zeros(len(texts), np.int64)], [np.arange(len(texts))], word
    for n in range(1, ORDERS + 1):
        if n > 1:
            gram = mix(gram[:-1] * np.uint64(31) + word[n - 1 :])
        same = rows[: len(gram)] == rows[n - 1 :]
        codes.append((gram[same] % np.uint64(FEATURES - 1)).astype(np.int64) + 1)
        owners.append(rows[: len(gram)][same])
    both = np.unique(np.concatenate(owners) * FEATURES + np.concatenate(codes))
    return both % FEATURES, np.searchsorted(both, np.arange(len(texts) + 1) * FEATURES)


class Model(NamedTuple):
    """Weights per n-gram, and the slope and offset that turn a margin into a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        margin = np.add.reduceat(self.weights[codes], first[:-1]) if len(first) > 1 else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _calibrate(margin: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits labels to margins (Newton's method)."""
    x, t = np.stack([margin, np.ones_like(margin)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ t, -30, 30)))
        hess = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        t = t + np.linalg.solve(hess, x.T @ (positive - p) - 1e-3 * t)
    return float(t[0]), float(t[1])


def fit(examples: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Model:
    """Fit the model on lists of n-gram numbers with labels 0 and 1; with one class only, its share is the score."""
    labels = np.asarray(labels, np.float64)
    if not len(examples) or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Model(np.zeros(FEATURES), 0.0, float(np.log(share / (1 - share))))
    sides = []
    for side in (1, 0):
        count = np.bincount(np.concatenate([e for e, y in zip(examples, labels) if y == side]), minlength=FEATURES) + 1.0
        sides.append(np.log(count / (np.sum(labels == side) + 2)))
    ratio = sides[0] - sides[1]
    ratio[0] = 1.0
    sign = np.where(labels == 1, 1.0, -1.0)
    cost = COST * len(labels) / (2 * np.where(labels == 1, labels.sum(), len(labels) - labels.sum()))
    values = [ratio[e] for e in examples]
    size = np.array([v @ v for v in values]) + 1 / (2 * cost)
    w, alpha, rng = np.zeros(FEATURES), np.zeros(len(labels)), np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(labels)):
            e, v = examples[i], values[i]
            slack = sign[i] * (w[e] @ v) - 1 + alpha[i] / (2 * cost[i])
            new = max(alpha[i] - slack / size[i], 0.0)
            if new != alpha[i]:
                w[e] += (new - alpha[i]) * sign[i] * v
                alpha[i] = new
    weights = w * ratio
    margin = np.array([weights[e].sum() for e in examples])
    return Model(weights, *_calibrate(margin, labels))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Model:
    """Fit on labelled documents, at most ``MAX_TRAINING_ROWS``; labels other than 0 and 1 are left out."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_key"))
        .agg(F.max(label).alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(MAX_TRAINING_ROWS)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "_text"):
                codes, first = features(part.column("_text"))
                grams = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(codes, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("_key"), part.column("_label"), grams], names=["_key", "_label", "grams"])

    rows = docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text")).join(F.broadcast(chosen), F.col("_doc") == F.col("_key"))
    found = rows.select("_key", F.col("_label").cast("int").alias("_label"), "_text").mapInArrow(run, "_key long, _label int, grams array<int>").toArrow().sort_by("_key")
    return fit([np.asarray(g.values) for g in found["grams"]], found["_label"].to_numpy())


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` (how likely the text is good) and ``predicted`` for every document, empty ones too."""
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "_text"):
                p = shared.value.score(*features(part.column("_text")))
                yield pa.RecordBatch.from_arrays([part.column("_key"), pa.array(p), pa.array((p >= 0.5).astype(np.int32))], names=["_key", "score", "predicted"])

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return rows.mapInArrow(run, f"_key {kind}, score double, predicted int").withColumnRenamed("_key", key)


def keep_good(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The documents that the model calls good, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                yield part.filter(pa.array(shared.value.score(*features(part.column(text))) >= 0.5))

    return docs.mapInArrow(run, docs.schema)

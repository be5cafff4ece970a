"""Text quality: a byte-level convolutional network in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.batches import fold_of, map_texts, sample_rows
from meridian.sources.tables import read_table

CHUNK = 384       # bytes under one max-pooling
OVERLAP = 64      # bytes that a chunk shares with the next
WIDTH = 5         # bytes under a filter
FILTERS = 16
EMBEDDING = 8
HIDDEN = 16


def chunk_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, the bounds of their overlapping chunks, and each chunk's text.

    Every byte lies in a chunk; an empty text has one chunk of padding.
    """
    parts, bounds, owner, at = [], [], [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        data += b"\0" * (WIDTH if len(data) else 2 * WIDTH)
        size = len(data) - WIDTH
        starts = np.arange(0, max(size - OVERLAP, 1), CHUNK - OVERLAP)
        bounds.append(np.stack([at + starts, at + np.minimum(starts + CHUNK, size)], axis=1))
        owner.append(np.full(len(starts), i))
        parts.append(data)
        at += len(data)
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.concatenate(bounds), np.concatenate(owner)


@dataclass
class ConvolutionModel:
    """Byte embeddings, filters over them, and a small network over the pooled activations."""

    embedding: np.ndarray     # 256 x EMBEDDING
    filters: np.ndarray       # WIDTH x EMBEDDING x FILTERS
    hidden: np.ndarray        # FILTERS + 1 x HIDDEN
    output: np.ndarray        # HIDDEN + 1
    shift: float = 0.0

    @classmethod
    def start(cls, seed: int = 5) -> ConvolutionModel:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.5, (256, EMBEDDING)), rng.normal(0, 0.3, (WIDTH, EMBEDDING, FILTERS)),
                   rng.normal(0, 0.4, (FILTERS + 1, HIDDEN)), np.zeros(HIDDEN + 1))

    def tables(self) -> np.ndarray:
        """Each filter's response to every byte at every place: WIDTH x 256 x FILTERS."""
        return (self.embedding @ self.filters).astype(np.float32)

    def pool(self, data: np.ndarray, bounds: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The greatest activation of every filter in each chunk."""
        out = np.empty((len(bounds), tables.shape[2]), dtype=np.float32)
        step = 64
        for i in range(0, len(bounds), step):
            part = bounds[i:i + step]
            low, high = part[0, 0], part[-1, 1]
            found = convolve(data[low:high + WIDTH], tables)
            at = np.append((part - low).ravel()[:-1], len(found) - 1)
            out[i:i + step] = np.maximum.reduceat(found, at, axis=0)[::2]
        return out

    def chunk_logits(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.maximum(pooled @ self.hidden[:-1] + self.hidden[-1], 0)
        return inner @ self.output[:-1] + self.output[-1], inner

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1: the logistic of the mean of a whole text's chunk scores."""
        data, bounds, owner = chunk_bytes(texts)
        logits, _ = self.chunk_logits(self.pool(data, bounds, self.tables()))
        mean = np.bincount(owner, logits) / np.bincount(owner)
        return 1 / (1 + np.exp(-np.clip(mean + self.shift, -30, 30)))


def convolve(data: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Filter responses at every byte but the last WIDTH - 1."""
    n = len(data) - WIDTH + 1
    found = tables[0].take(data[:n], axis=0)
    for k in range(1, WIDTH):
        found += tables[k].take(data[k:k + n], axis=0)
    return found


def train(texts: list[str], labels: np.ndarray, epochs: int = 6, batch: int = 16, rate: float = 0.01,
          seed: int = 5) -> ConvolutionModel:
    """Fit all layers by Adam on texts labelled 0 or 1, rarer labels weighing more."""
    model = ConvolutionModel.start(seed)
    y = labels.astype(float)
    if not len(texts):
        return model
    if y.min() == y.max():
        model.shift = 4.0 if y[0] else -4.0
        return model
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    params = [model.embedding, model.filters, model.hidden, model.output]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    rng = np.random.default_rng(seed)
    rounds = epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for lo in range(0, len(order), batch):
            step += 1
            rows = order[lo:lo + batch]
            slopes = _slopes(model, [texts[i] for i in rows], y[rows], weight[rows])
            for p, g, m, v in zip(params, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (rate * (1 - step / (rounds + 1)) * (m / (1 - 0.9 ** step))
                      / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7))
    return model


def _slopes(model: ConvolutionModel, texts: list[str], y: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Gradient of the weighted logistic loss; only the places that won a pooling carry it."""
    data, bounds, owner = chunk_bytes(texts)
    tables = model.tables()
    places = np.empty((len(bounds), FILTERS), dtype=np.int64)
    pooled = np.empty((len(bounds), FILTERS))
    for i, (a, b) in enumerate(bounds):
        found = convolve(data[a:b + WIDTH - 1], tables)
        best = found.argmax(axis=0)
        places[i], pooled[i] = a + best, found[best, np.arange(FILTERS)]
    logits, inner = model.chunk_logits(pooled)
    chunks = np.bincount(owner)
    p = 1 / (1 + np.exp(-np.clip(np.bincount(owner, logits) / chunks, -30, 30)))
    error = (weight * (p - y) / len(y) / chunks)[owner]
    d_output = np.append(error @ inner, error.sum())
    d_inner = np.outer(error, model.output[:-1]) * (inner > 0)
    d_hidden = np.vstack([pooled.T @ d_inner, d_inner.sum(axis=0)])
    d_pooled = d_inner @ model.hidden[:-1].T
    d_embedding, d_filters = np.zeros_like(model.embedding), np.zeros_like(model.filters)
    columns = np.broadcast_to(np.arange(FILTERS), places.shape)
    for k in range(WIDTH):
        d_table = np.zeros((256, FILTERS))
        np.add.at(d_table, (data[places + k], columns), d_pooled)
        d_filters[k] = model.embedding.T @ d_table
        d_embedding += d_table @ model.filters[k].T
    return [d_embedding, d_filters, d_hidden, d_output]


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = 3000,
                      label_col: str = "quality") -> ConvolutionModel:
    """Learn from at most ``rows`` labelled documents (a bounded, hashed sample)."""
    return train(*sample_rows(docs, labels, rows, label_col=label_col))


def score_quality(docs: DataFrame, model: ConvolutionModel, accept: float = 0.7) -> DataFrame:
    """Probability that each whole text is of good quality, and 1 where it reaches ``accept``.

    A null text is scored as an empty one. Repeated rows give repeated
    results; columns other than the id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(texts: list) -> dict:
        score = shared.value.probabilities([t or "" for t in texts])
        return {"score": score, "predicted": (score >= accept).astype(np.int32)}

    return map_texts(docs, "score double, predicted int", lambda: find)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from labelled rows that are not held out."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"])
    held_out = F.coalesce(fold_of("doc_id", 4) == 2, F.lit(False))
    model = fit_quality_model(docs, labels.where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")

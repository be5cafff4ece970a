"""Language identification: averaged hashed subword embeddings under a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.batches import filter_texts, fold_of, map_texts, sample_rows
from meridian.sources.tables import read_table

BUCKETS = 1 << 16
DIMENSIONS = 16
UNDETERMINED = "und"

# Letters of UTF-8 text by byte: a-z and every byte of a non-ASCII character; the rest is a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the three- and four-byte subwords of each text, and where each text ends.

    A subword lies within one word, of which the surrounding spaces count as
    first and last character. Bucket 0 stands for byte groups that cross words.
    """
    parts = [b" " + t.lower().encode("utf-8", "replace").translate(_WORD_BYTES) + b"   " for t in texts]
    x = np.frombuffer(b"".join(parts) + b"   ", dtype=np.uint8).astype(np.uint32)
    n = len(x) - 3
    a, b, c, d = x[:n], x[1:n + 1], x[2:n + 2], x[3:n + 3]
    inner = b != 32
    three = a | (b << np.uint32(8)) | (c << np.uint32(16))
    shift = np.uint32(16)
    grams = np.empty((n, 2), dtype=np.uint32)
    grams[:, 0] = ((three * np.uint32(0x9E3779B1)) >> shift) * inner
    grams[:, 1] = (((three ^ (d << np.uint32(24))) * np.uint32(0x85EBCA77)) >> shift) * (inner & (c != 32))
    return grams, np.cumsum([len(p) for p in parts])


@dataclass
class LanguageModel:
    """Subword scores for each language, a temperature and the least accepted confidence."""

    languages: list[str]
    scores: np.ndarray        # BUCKETS x languages: embeddings times softmax weights
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Calibrated probability of every language for each whole text."""
        logits = np.zeros((len(texts), len(self.languages)))
        start = 0
        while start < len(texts):      # pieces of about a megabyte; a longer text is a piece of its own
            end, size = start, 0
            while end < len(texts) and (end == start or size < 1_000_000):
                size += len(texts[end])
                end += 1
            grams, ends = subwords(texts[start:end])
            first = np.concatenate([[0], ends[:-1]])
            found = self.scores[grams[:, 0]] + self.scores[grams[:, 1]]
            total = np.add.reduceat(found, first, axis=0, dtype=np.float64)
            count = np.add.reduceat(np.count_nonzero(grams, axis=1), first)
            logits[start:end] = total / np.maximum(count, 1)[:, None]
            start = end
        return softmax(logits / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: np.ndarray, epochs: int = 6, rate: float = 4.0,
          rejected: float = 0.0005, seed: int = 7) -> LanguageModel:
    """Fit by stochastic gradient descent; every fifth text is kept apart to calibrate confidence.

    The temperature is the one under which the kept texts are likeliest. The
    threshold rejects a share ``rejected`` of the texts named correctly.
    """
    languages = sorted(set(labels.tolist()))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    rng = np.random.default_rng(seed)
    target = np.searchsorted(languages, labels)
    bags = []
    for text in texts:
        grams, _ = subwords([text])
        found, count = np.unique(grams[grams > 0], return_counts=True)
        bags.append((found, (count / max(count.sum(), 1)).astype(np.float32)))
    fit = [i for i in range(len(texts)) if i % 5 or len(texts) < 50]
    held = [i for i in range(len(texts)) if i % 5 == 0]
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fit):
            found, share = bags[i]
            mean = share @ vectors[found]
            error = softmax(mean @ weights)
            error[target[i]] -= 1
            back = weights @ error
            weights -= 0.1 * step * np.outer(mean, error)
            vectors[found] -= step * share[:, None] * back
    scores = (vectors @ weights).astype(np.float32)
    scores[0] = 0
    model = LanguageModel(languages, scores)
    logits = np.log(np.maximum(model.probabilities([texts[i] for i in held]), 1e-30))
    truth = target[held]
    loss = {t: -np.log(softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean()
            for t in np.geomspace(0.1, 4, 24)}
    model.temperature = float(min(loss, key=loss.get))
    sure = softmax(logits / model.temperature)
    right = sure.max(axis=1)[sure.argmax(axis=1) == truth]
    if len(right):
        model.threshold = float(min(np.quantile(right, rejected, method="lower"), 0.5))
    return model


def fit_language_model(docs: DataFrame, rows: int = 4000, lang_col: str = "lang") -> LanguageModel:
    """Learn from the text and language of at most ``rows`` documents (a bounded, hashed sample)."""
    return train(*sample_rows(docs, docs, rows, label_col=lang_col))


def _predictor(model: LanguageModel):
    def find(texts: list) -> dict:
        known = [t is not None and bool(model.languages) and any(map(str.isalpha, t)) for t in texts]
        sure = model.probabilities([t for t, k in zip(texts, known) if k]) if any(known) else None
        names, score, row = [], [], 0
        for k in known:
            names.append(model.languages[int(sure[row].argmax())] if k else UNDETERMINED)
            score.append(float(sure[row].max()) if k else 0.0)
            row += k
        return {"lang_pred": names, "score": score,
                "accepted": [bool(k and s >= model.threshold) for k, s in zip(known, score)]}
    return find


def identify_languages(docs: DataFrame, model: LanguageModel, extra: tuple[str, ...] = ()) -> DataFrame:
    """Language, confidence and acceptance of every whole text.

    A null text, or one without a letter, is ``und`` with score 0 and not
    accepted, as is every text when the model has learnt no language.
    Repeated rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, "lang_pred string, score double, accepted boolean",
                     lambda: _predictor(shared.value), extra=extra)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, with all their columns, whose language the model accepts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda: lambda texts: _predictor(shared.value)(texts)["accepted"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the four fifths that are not held out."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return (identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"))

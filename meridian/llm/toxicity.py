"""Toxicity: a weighted lexicon found by an Aho-Corasick automaton in folded text."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.batches import fold_of, map_texts, sample_rows
from meridian.sources.tables import read_table

# Letters of other scripts, digits and signs that pass for a Latin letter. l, 1, ! and | fold
# to i on both sides, since one sign stands for either.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "ё": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "ѕ": "s", "і": "i", "ї": "i", "ј": "j", "ԁ": "d", "ɡ": "g", "ո": "n",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i", "ß": "ss", "l": "i", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s",
    "7": "t", "8": "b", "9": "g",
}
SIGNS = {"@": "a", "$": "s", "!": "i", "|": "i", "€": "e", "£": "i"}
_SIGN = re.compile("(?<=[^\\W_])[" + re.escape("".join(SIGNS)) + "]+(?=[^\\W_])|(?<!\\S)[@$](?=[^\\W_])")
_INVISIBLE = dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])


def _letter(code: int) -> str:
    """What one character folds to: its look-alike, its base letter, itself, or a space."""
    c = chr(code).lower()
    if c in LOOK_ALIKES:
        return LOOK_ALIKES[c]
    out = "".join(LOOK_ALIKES.get(x, x) for x in unicodedata.normalize("NFKD", c).lower()
                  if not unicodedata.combining(x))
    return out if out.isalnum() else ("" if unicodedata.combining(chr(code)) else " ")


class _Folding(dict):
    def __missing__(self, code: int) -> str:
        self[code] = out = _letter(code)
        return out


_FOLD = _Folding(_INVISIBLE)
_FOLD_BYTES = bytes(ord(_letter(b)) if b < 128 else b for b in range(256))


def fold(text: str) -> str:
    """Lower-case words with look-alikes, accents and substituted digits folded, one space around each."""
    if _SIGN.search(text):
        text = _SIGN.sub(lambda m: "".join(SIGNS[c] for c in m[0]), text)
    text = text.encode().translate(_FOLD_BYTES).decode() if text.isascii() else text.translate(_FOLD)
    return f" {' '.join(text.split())} "


STEMS = (4, 5, 6)      # lengths of the word beginnings that can enter the lexicon


@dataclass
class ToxicityModel:
    """Term weights (a closing space marks a whole word, its absence a word beginning), harmless phrases and the logistic scale of the length-normalised sum."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    scale: np.ndarray = field(default_factory=lambda: np.array([-4.0, 4.0, 0.0]))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        if len(found):
            found.make_automaton()
        return found


def features(texts: list[str | None], automaton: ahocorasick.Automaton) -> np.ndarray:
    """For each text: 1, the log of its weighted matches, and that weight per hundred words.

    A match inside an exception phrase does not count.
    """
    out = np.zeros((len(texts), 3))
    for i, text in enumerate(texts):
        total = words = 0.0
        if text and len(automaton):
            folded = fold(text)
            matches = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)]
            if matches:
                words = folded.count(" ") - 1
                harmless = [(a, b) for a, b, weight in matches if weight is None]
                total = sum(w for a, b, w in matches
                            if w is not None and not any(x <= a and b <= y for x, y in harmless))
        out[i] = 1, math.log1p(total), 100 * total / (words + 20)
    return out


def terms(text: str) -> set[str]:
    """The distinct words of a text, and the beginnings of its longer words, as they stand in folded text."""
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) > n}


def train(texts: list[str], labels: np.ndarray, share: float = 0.03, odds: float = 3.0) -> ToxicityModel:
    """Learn the lexicon from texts labelled 0 or 1.

    A word or word beginning enters when at least three toxic texts, and that
    share of them, hold it, and its smoothed log odds between toxic and other
    texts exceed ``odds``. A word whose beginning is in the lexicon needs no
    entry of its own. A two-word phrase with a match becomes an exception when
    three harmless texts and no toxic one hold it.
    """
    toxic = labels.astype(int) == 1
    held = {True: Counter(), False: Counter()}
    for text, bad in zip(texts, toxic):
        held[bool(bad)].update(terms(text))
    n1, n0 = int(toxic.sum()), int((~toxic).sum())
    least = max(3, share * n1)
    weights: dict[str, float] = {}
    for term, k1 in sorted(held[True].items(), key=lambda x: (len(x[0].strip()), x[0])):
        value = math.log((k1 + 0.5) / (n1 + 1)) - math.log((held[False][term] + 0.5) / (n0 + 1))
        if k1 >= least and value > odds and not any(term[:n + 1] in weights for n in STEMS):
            weights[term] = value
    model = ToxicityModel(weights)
    phrases = {True: Counter(), False: Counter()}
    lexicon = model.automaton()
    for text, bad in zip(texts, toxic):
        folded = fold(text)
        near = set()
        for end, (size, _) in lexicon.iter(folded) if len(lexicon) else ():
            start = end - size + 1
            before = folded.rfind(" ", 0, start) if start else -1
            stop = folded.find(" ", start + 1)
            after = folded.find(" ", stop + 1)
            near |= {folded[a + 1:b] for a, b in ((before, stop), (start, after)) if a >= 0 and b > 0}
        phrases[bool(bad)].update(near)
    model.exceptions = sorted(p for p, k in phrases[False].items() if k >= 3 and not phrases[True][p])
    if n1 and n0:
        model.scale = _logistic(features(texts, model.automaton()), toxic.astype(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, steps: int = 40) -> np.ndarray:
    """Penalised logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, rows: int = 6000,
                       label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents (a bounded, hashed sample)."""
    return train(*sample_rows(docs, labels, rows, label_col=label_col))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each whole text is toxic, and 1 where it is at least a half.

    Null and empty texts are scored as texts without a match. Repeated rows
    give repeated results; columns other than the id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        found = shared.value.automaton()

        def find(texts: list) -> dict:
            score = 1 / (1 + np.exp(-np.clip(features(texts, found) @ shared.value.scale, -30, 30)))
            return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}
        return find

    return map_texts(docs, "score double, predicted int", make)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled rows that are not held out."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"])
    held_out = F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False))
    model = fit_toxicity_model(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")

"""BPE encoding and decoding through a minimal acyclic transducer of frequent words."""

from __future__ import annotations

import functools
import gc
import hashlib
import json
import mmap
import os
import re
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.batches import map_texts, slices
from meridian.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
LEXICON_WORDS = 40_000        # frequent words compiled into the transducer
MEMO_WORDS = 600_000          # encoded pieces of text that a task remembers
NO_MERGE = 1 << 40


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Vocabulary:
    """A tokenizer file for byte-level BPE with word ends: ids, merge ranks, special tokens."""

    def __init__(self, spec: str) -> None:
        parsed = json.loads(spec)
        model = parsed["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        ranked = np.array([(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs], dtype=np.int64)
        ranked = ranked.reshape(-1, 3)
        order = np.lexsort((ranked[:, 1], ranked[:, 0]))
        self.pair_keys = np.append((ranked[order, 0] << 32) | ranked[order, 1], 1 << 62)
        self.pair_ranks = np.append(order, NO_MERGE).astype(np.int64)
        self.merged = np.append(ranked[:, 2], 0)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.tokens = {i: t for t, i in {**self.ids, **self.special}.items()}
        pattern = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern).findall
        self.splitter = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        letters = byte_letters()
        self.inner = np.array([self.ids[c] for c in letters])
        self.final = np.array([self.ids[c + self.suffix] for c in letters])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, NO_MERGE for pairs that never merge."""
        key = (left << 32) | right
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_MERGE)

    def merge(self, words: list[str]) -> list[list[int]]:
        """Ids of each word: its best-ranked pair is merged, leftmost first, until none is left.

        Words of like length are merged together, one pair of each at a time.
        """
        data = [w.encode("utf-8", "replace") for w in words]
        size = np.array([len(d) for d in data], dtype=np.int64)
        out: list = [[] for _ in words]
        order = np.argsort(size, kind="stable")
        order = order[np.searchsorted(size[order], 1):]
        while len(order):
            low = size[order[0]]
            take = min(np.searchsorted(size[order], low + low // 8 + 1), max(1, 4_000_000 // int(2 * low)))
            self._merge_alike(order[:take], data, size, out)
            order = order[take:]
        return out

    def _merge_alike(self, rows: np.ndarray, data: list[bytes], size: np.ndarray, out: list) -> None:
        left = size[rows]
        width = int(left.max())
        letters = np.frombuffer(b"".join(data[i].ljust(width, b"\0") for i in rows), dtype=np.uint8)
        ids = self.inner[letters.reshape(len(rows), width)]
        line = np.arange(len(rows))
        ids[line, left - 1] = self.final[letters.reshape(len(rows), width)[line, left - 1]]
        ids[np.arange(width) >= left[:, None]] = -1
        rank = np.hstack([self.ranks(ids[:, :-1], np.maximum(ids[:, 1:], 0)), np.full((len(rows), 1), NO_MERGE)])
        rank[np.arange(1, width + 1) >= left[:, None]] = NO_MERGE
        while len(rows):
            at = rank.argmin(axis=1)
            best = rank[np.arange(len(rows)), at]
            over = best == NO_MERGE
            if over.any():
                for i, word, n in zip(rows[over].tolist(), ids[over].tolist(), left[over].tolist()):
                    out[i] = word[:n]
                more = ~over
                rows, ids, rank, left, at, best = rows[more], ids[more], rank[more], left[more], at[more], best[more]
                if not len(rows):
                    break
            line, places = np.arange(len(rows)), np.arange(ids.shape[1])
            ids[line, at] = self.merged[best]
            ids = ids[places != at[:, None] + 1].reshape(len(rows), -1)
            rank = rank[places != at[:, None]].reshape(len(rows), -1)
            left = left - 1
            after = np.minimum(at + 1, ids.shape[1] - 1)
            rank[line, at] = np.where(at + 1 < left, self.ranks(ids[line, at], np.maximum(ids[line, after], 0)),
                                      NO_MERGE)
            before = np.maximum(at - 1, 0)
            rank[line, before] = np.where(at > 0, self.ranks(ids[line, before], ids[line, at]), rank[line, before])


def normalise(text: str) -> str:
    """Canonical composition and lower case, letter by letter."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


_CONTROL = re.compile("[\x1c-\x1f]")
_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


def chunks_of(text: str) -> list[str]:
    """A normalised text cut at Unicode white space, which no token spans."""
    return [c for c in _SPACE.split(text) if c] if _CONTROL.search(text) else text.split()


class Transducer:
    """A minimal acyclic automaton of words in which equal endings are one path.

    Each arc carries the number of words that come before it from its state, so
    the sum along a path is the word's number, and the number finds the word's
    ids. All of it lies in one flat block of integers that can be memory-mapped.
    """

    def __init__(self, block: np.ndarray) -> None:
        arcs, words, ids = (int(x) for x in block[:3])
        cuts = np.cumsum([3, arcs, arcs, arcs, words + 1, ids])
        self.keys, self.targets, self.skips, self.offsets, self.ids = (
            block[a:b] for a, b in zip(cuts, cuts[1:]))

    @staticmethod
    def compile(entries: dict[str, list[int]]) -> np.ndarray:
        """The block for words and their ids."""
        words = sorted((w.encode("utf-8", "replace"), ids) for w, ids in entries.items())
        known: dict[tuple, int] = {}       # a finished state by its arcs
        sizes: list[int] = []              # words that end in or below a state
        stack: list[list] = [[False, []]]  # states on the path of the last word: final, arcs

        def close(depth: int) -> None:
            while len(stack) > depth:
                final, arcs = stack.pop()
                key = (final, *arcs)
                if key not in known:
                    known[key] = len(known)
                    sizes.append(final + sum(sizes[t] for _, t in arcs))
                if stack:
                    stack[-1][1][-1] = (stack[-1][1][-1][0], known[key])

        last = b""
        for word, _ in words:
            shared = len(os.path.commonprefix([word, last]))
            close(shared + 1)
            for byte in word[shared:]:
                stack[-1][1].append((byte, -1))
                stack.append([False, []])
            stack[-1][0] = True
            last = word
        close(0)
        keys, targets, skips = [], [], []
        for (final, *arcs), state in known.items():
            before = int(final)
            for byte, target in arcs:
                # A target's lowest bit tells whether a word may end there.
                keys.append((state << 8) | byte)
                targets.append(target)
                skips.append(before)
                before += sizes[target]
        ends = np.array([final for final, *_ in known], dtype=np.int64)
        order = np.argsort(np.array(keys, dtype=np.int64), kind="stable")
        targets = np.array(targets, dtype=np.int64)
        flat = [i for _, ids in words for i in ids]
        lengths = np.cumsum([0] + [len(ids) for _, ids in words])
        return np.concatenate([
            [len(keys), len(words), len(flat)], np.array(keys, dtype=np.int64)[order],
            ((targets << 1) | ends[targets])[order] if len(keys) else targets,
            np.array(skips, dtype=np.int64)[order], lengths, flat]).astype(np.int64)

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word, -1 for words outside the lexicon, all followed at once."""
        out = np.full(len(words), -1, dtype=np.int64)
        if not len(self.keys) or not words:
            return out
        data = [w.encode("utf-8", "replace") for w in words]
        flat = np.frombuffer(b"".join(data), dtype=np.uint8).astype(np.int64)
        size = np.array([len(d) for d in data])
        start = np.cumsum(size) - size
        row = np.flatnonzero(size)
        state = np.full(len(row), int(self.targets.max() >> 1) + 1)    # the root is the last state made
        total = np.zeros(len(row), dtype=np.int64)
        depth = 0
        while len(row):
            key = (state << 8) | flat[start[row] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            ok = self.keys[arc] == key
            row, arc = row[ok], arc[ok]
            total = total[ok] + self.skips[arc]
            target = self.targets[arc]
            depth += 1
            ends = size[row] == depth
            done = ends & (target & 1 == 1)
            out[row[done]] = total[done]
            row, state, total = row[~ends], target[~ends] >> 1, total[~ends]
        return out

    def lookup(self, words: list[str]) -> list[list[int] | None]:
        """The ids of each word, None for words outside the lexicon."""
        return [None if n < 0 else self.ids[self.offsets[n]:self.offsets[n + 1]].tolist()
                for n in self.numbers(words).tolist()]


def mapped(block: bytes) -> Transducer:
    """A transducer on a read-only memory map; its unnamed scratch file goes with the process."""
    with tempfile.TemporaryFile() as file:
        file.write(block)
        file.flush()
        return Transducer(np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), dtype=np.int64))


class Encoder:
    """Encodes texts: words from the transducer where it has them, merged exactly otherwise.

    The memo keeps the ids and the tokens of each piece between white space as
    text, joined by spaces, so that whole texts are made by joining those.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Transducer) -> None:
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.names = {i: str(i) for i in vocabulary.tokens}
        self.memo = {t: (str(i), t) for t, i in vocabulary.special.items()}
        self.passing: list[str] = []

    def learn(self, chunks: set[str]) -> None:
        """Put the given pieces of text, cut at white space, into the memo.

        When the memo is full, the pieces added last, which are the rare ones, make room.
        """
        if len(self.memo) > MEMO_WORDS:
            for chunk in self.passing:
                del self.memo[chunk]
            self.passing = []
        fresh = list(chunks.difference(self.memo))
        parts = [[c] if c.isalpha() else self.vocabulary.pieces(c) for c in fresh]
        flat = list(chain.from_iterable(parts))
        found = self.lexicon.lookup(flat)
        unseen = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(unseen, self.vocabulary.merge([flat[i] for i in unseen])):
            found[i] = ids
        known = iter(found)
        name, token = self.names.__getitem__, self.vocabulary.tokens.__getitem__
        for chunk, words in zip(fresh, parts):
            ids = next(known) if len(words) == 1 else [i for _ in words for i in next(known)]
            self.memo[chunk] = " ".join(map(name, ids)), " ".join(map(token, ids))
        if len(self.memo) > MEMO_WORDS:
            self.passing += fresh

    def segments(self, text: str) -> Iterator[list[str]]:
        """The pieces between special tokens, and each special token by itself."""
        start = 0
        for match in self.vocabulary.splitter.finditer(text) if "<|" in text else ():
            yield chunks_of(normalise(text[start:match.start()]))
            yield [match[0]]
            start = match.end()
        yield chunks_of(normalise(text[start:]))

    def render(self, texts: list[str | None]) -> list[tuple[str, str]]:
        """For each whole text, its ids and its tokens, both joined by spaces."""
        collecting = gc.isenabled()
        gc.disable()        # a batch makes many small lists and no cycles
        try:
            cut = [list(chain.from_iterable(self.segments(t or ""))) for t in texts]
            self.learn(set(chain.from_iterable(cut)))
            found = [zip(*map(self.memo.__getitem__, c)) for c in cut]
            return [(" ".join(next(f)), " ".join(next(f))) if c else ("", "") for c, f in zip(cut, found)]
        finally:
            if collecting:
                gc.enable()

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of each whole text; a null text has none."""
        return [list(map(int, ids.split())) for ids, _ in self.render(texts)]

    def decode(self, ids: list[int]) -> str:
        """The tokens of a text joined by spaces, special ones included."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, ids))


def tokenizer_spec(path: str | None = None) -> str:
    """The text of a tokenizer file: ``path``, or the word-end vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def frequent_words(docs: DataFrame, spec: str, words: int = LEXICON_WORDS, text_col: str = "text") -> list[str]:
    """The ``words`` commonest words over all documents, counted in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, held = Vocabulary(spec), Counter()

        def flush() -> pa.RecordBatch:
            totals = Counter()
            for chunk, n in held.items():
                for word in vocabulary.pieces(chunk):
                    totals[word] += n
            held.clear()
            return pa.RecordBatch.from_pydict({"word": list(totals), "n": list(totals.values())},
                                              schema=pa.schema([("word", pa.string()), ("n", pa.int64())]))

        for part in slices(batches):
            for text in part.column(0).to_pylist():
                held.update(chunks_of(normalise(text or "")))
            if len(held) > MEMO_WORDS:
                yield flush()
        yield flush()

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    top = (counted.groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(words).toArrow())
    return top.column("word").to_pylist()


def compile_lexicon(docs: DataFrame, spec: str, words: int = LEXICON_WORDS) -> bytes:
    """The transducer of the commonest words of ``docs`` with their ids, as bytes."""
    vocabulary = Vocabulary(spec)
    frequent = frequent_words(docs, spec, words)
    return Transducer.compile(dict(zip(frequent, vocabulary.merge(frequent)))).tobytes()


@functools.lru_cache(maxsize=2)
def _vocabulary(spec: str) -> Vocabulary:
    return Vocabulary(spec)


def encode_documents(docs: DataFrame, spec: str, lexicon: bytes | None = None, ids: bool = True,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Token ids of every whole text, their number, and digests of the ids and of the decoded text.

    ``lexicon`` comes from :func:`compile_lexicon`, by default over ``docs``;
    results do not depend on it. A null text is encoded as an empty one, which
    has no tokens. Repeated rows give repeated results.
    """
    block = lexicon if lexicon is not None else compile_lexicon(docs, spec)
    shared = docs.sparkSession.sparkContext.broadcast((spec, block))

    def make():
        encoder = Encoder(_vocabulary(shared.value[0]), mapped(shared.value[1]))

        def find(texts: list) -> dict:
            found = encoder.render(texts)
            out = {
                "n_tokens": [a.count(" ") + 1 if a else 0 for a, _ in found],
                "ids_sha256": [hashlib.sha256(a.encode()).hexdigest() for a, _ in found],
                "decoded_sha256": [hashlib.sha256(b.encode()).hexdigest() for _, b in found],
            }
            return {"ids": [np.array(a.split(), dtype=np.int32) for a, _ in found], **out} if ids else out
        return find

    return map_texts(docs, "ids array<int>, " * ids + "n_tokens long, ids_sha256 string, decoded_sha256 string",
                     make, extra=extra)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document under the word-end vocabulary."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return encode_documents(docs, tokenizer_spec(), ids=False)

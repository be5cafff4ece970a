"""Benchmark decontamination: one Aho-Corasick automaton over normalised test items."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.batches import filter_texts, map_texts
from meridian.sources.tables import read_table

WINDOW = 10                   # consecutive words that make a match
BLOCK_CHARS = 20_000_000      # characters of test items under one automaton

# By UTF-8 byte: digits, lower-cased letters and every non-ASCII character are kept, the rest is a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Normalised words of a text, as UTF-8; a null text has none."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def item_automaton(items: Iterable[tuple], window: int = WINDOW) -> ahocorasick.Automaton:
    """Automaton of every window of ``window`` words of the items; a shorter item is one window.

    A match yields the window's number of words and the items that hold it.
    """
    owners: dict[bytes, tuple[int, set]] = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            part = words[i:i + window]
            owners.setdefault(b" ".join(part), (len(part), set()))[1].add(item)
    found = ahocorasick.Automaton()
    for phrase, value in owners.items():
        found.add_word(f" {phrase.decode('latin-1')} ", value)
    if len(found):
        found.make_automaton()
    return found


def blocks_of(items: Iterator, chars: int = BLOCK_CHARS) -> Iterator[list[tuple]]:
    """Items in lists of about ``chars`` characters, so that one automaton stays bounded."""
    block, size = [], 0
    for item, text in items:
        block.append((item, text))
        size += len(text or "")
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_items(texts: list, automata: Iterable[ahocorasick.Automaton]) -> list[tuple]:
    """For each text: its word count, a mask of hit words (None if no hit) and the items found."""
    words = [words_of(t) for t in texts]
    joined = [(b" " + b" ".join(w) + b" ").decode("latin-1") for w in words]
    masks: list = [None] * len(texts)
    items: list[set] = [set() for _ in texts]
    for automaton in automata:
        if not len(automaton):
            continue
        for i, text in enumerate(joined):
            matches = list(automaton.iter(text))
            if not matches:
                continue
            # The closing space of the n-th word stands where n spaces precede it.
            spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), dtype=np.uint8) == 32)
            last = np.searchsorted(spaces, [end for end, _ in matches])
            mask = masks[i] if masks[i] is not None else np.zeros(len(words[i]) + 1, dtype=np.int64)
            np.add.at(mask, last - [size for _, (size, _) in matches], 1)
            np.add.at(mask, last, -1)
            masks[i] = mask
            items[i].update(*(found for _, (_, found) in matches))
    return [(len(w), None if m is None else np.cumsum(m[:-1]) > 0, s) for w, m, s in zip(words, masks, items)]


def original_spans(text: str, hit: np.ndarray) -> list[dict]:
    """Runs of hit words as character offsets (end exclusive) in the text as it was written."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    word = np.frombuffer(_WORD_BYTES, dtype=np.uint8)[data] != 32
    edge = np.diff(np.concatenate([[0], word.astype(np.int8), [0]]))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    runs = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    position = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [{"start": int(position[starts[a]]), "end": int(position[ends[b - 1]])}
            for a, b in zip(np.flatnonzero(runs == 1), np.flatnonzero(runs == -1))]


def _finder(docs: DataFrame, items: DataFrame, window: int, block_chars: int):
    """What makes, in a task, the search of a list of texts for the items."""
    context = docs.sparkSession.sparkContext
    rows = ((r[0], r[1]) for r in items.select("item_id", "text").toLocalIterator())
    blocks = [context.broadcast(pickle.dumps(block)) for block in blocks_of(rows, block_chars)]

    def make():
        kept = [item_automaton(pickle.loads(blocks[0].value), window)] if len(blocks) == 1 else None
        return lambda texts: find_items(
            texts, kept or (item_automaton(pickle.loads(b.value), window) for b in blocks))
    return make


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document: its words, the words inside any test item's window, the items and the spans.

    ``items`` has ``item_id`` and ``text``. They reach the executors in blocks
    of bounded size, each with an automaton of its own; a document is scanned
    once for each block, which is once for benchmarks of ordinary size. Null
    and empty texts have no words, and neither documents nor items without
    words match anything. Repeated rows give repeated results.
    """
    search = _finder(docs, items, window, block_chars)

    def make():
        look = search()

        def find(texts: list) -> dict:
            found = look(texts)
            return {
                "n_words": [n for n, _, _ in found],
                "n_hit": [0 if hit is None else int(hit.sum()) for _, hit, _ in found],
                "items": [sorted(map(str, s)) for _, _, s in found],
                "spans": [[] if hit is None else original_spans(t, hit) for t, (_, hit, _) in zip(texts, found)],
            }
        return find

    return map_texts(docs, "n_words long, n_hit long, items array<string>, "
                           "spans array<struct<start:long,end:long>>", make)


def keep_uncontaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                        block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents, with all their columns, that hold no window of any test item."""
    search = _finder(docs, items, window, block_chars)

    def make():
        look = search()
        return lambda texts: [hit is None for _, hit, _ in look(texts)]

    return filter_texts(docs, make)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    found = find_contamination(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                               read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")

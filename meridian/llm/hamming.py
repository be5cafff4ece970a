"""Classes of near copies by a multi-index Hamming join of b-bit MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.batches import map_texts, settle
from meridian.llm.graph import connected_components
from meridian.sources.tables import read_table

# A signature has CHUNKS x PLACES values of 16 bits. Two signatures that differ in at most 2 * CHUNKS - 1 = 15 of
# their 32 values differ in at most one value of some chunk, so they agree in a chunk with one value left out.
CHUNKS, PLACES = 8, 4
BLOCK_ROWS = 1024               # sets that a task compares with as many others,
BLOCK_SHINGLES = 2 ** 21        # and their shingles
KNOWN_WORDS = 2 ** 20           # hashes of words that a task remembers
_COLUMNS = 4096

_LOWER = bytes(range(256)).lower()
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ROUNDS = np.random.default_rng(11).integers(0, 2 ** 63, (CHUNKS * PLACES, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, worked out once for each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """The distinct hashed shingles of a text, in rising order.

    Words are cut at ASCII white space after A-Z are lower-cased. A text with
    fewer words than a shingle is one shingle; without words the set is empty.
    """
    cut = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    found = np.fromiter(map(hashes.__getitem__, cut), dtype=np.uint64, count=len(cut))
    n = min(words, len(found))
    mixed = np.full(len(found) - n + 1 if n else 0, n, dtype=np.uint64)
    for k in range(n):
        mixed = (mixed ^ found[k:k + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def index_keys(sets: list[np.ndarray]) -> np.ndarray:
    """For every non-empty set, each chunk of its signature with each of its values left out in turn.

    A value is 16 bits of the least shingle under one of the hash functions.
    Key and left-out place are packed into one number, so different keys stay
    different.
    """
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    values = np.stack([(np.minimum.reduceat(flat * a + b, starts) * _MIX) >> np.uint64(48) for a, b in _ROUNDS], axis=1)
    values = values.reshape(len(sets), CHUNKS, PLACES)
    keys = np.zeros((len(sets), CHUNKS, PLACES), dtype=np.uint64)
    for left_out in range(PLACES):
        key = (np.arange(CHUNKS, dtype=np.uint64) * np.uint64(PLACES) + np.uint64(left_out))[None, :]
        for place in range(PLACES):
            if place != left_out:
                key = (key << np.uint64(16)) | values[:, :, place]
        keys[:, :, left_out] = key
    return keys.reshape(len(sets), -1).view(np.int64)


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Exact sizes of the intersections of every set on the left with every one on the right."""
    kind = np.float32 if max(map(len, left + right)) < 2 ** 24 else np.float64      # both hold these numbers exactly
    flat = [np.concatenate(side) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    common = np.intersect1d(*flat)
    columns = []
    for side in (0, 1):
        at = np.minimum(np.searchsorted(common, flat[side]), max(len(common) - 1, 0))
        held = common[at] == flat[side] if len(common) else np.zeros(len(at), dtype=bool)
        order = np.argsort(at[held], kind="stable")
        rows[side] = rows[side][held][order]
        columns.append(at[held][order])
    out = np.zeros((len(left), len(right)), dtype=kind)
    for first in range(0, len(common), _COLUMNS):
        parts = []
        for side, sets in enumerate((left, right)):
            a, b = np.searchsorted(columns[side], [first, first + _COLUMNS])
            part = np.zeros((len(sets), min(_COLUMNS, len(common) - first)), dtype=kind)
            part[rows[side][a:b], columns[side][a:b] - first] = 1
            parts.append(part)
        out += parts[0] @ parts[1].T
    return out.astype(np.int64)


def joined_parts(linked: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The connected parts of links between rows and columns, as the rows and the columns in each."""
    open_rows, parts = linked.any(axis=1), []
    for start in np.flatnonzero(open_rows):
        if not open_rows[start]:
            continue
        rows, columns = np.zeros(linked.shape[0], bool), np.zeros(linked.shape[1], bool)
        new = np.array([start])
        while len(new):
            rows[new] = True
            reached = linked[new].any(axis=0) & ~columns
            columns |= reached
            new = np.flatnonzero(linked[:, reached].any(axis=1) & ~rows)
        open_rows &= ~rows
        parts.append((np.flatnonzero(rows), np.flatnonzero(columns)))
    return parts


def confirmed_links(docs: DataFrame, groups: DataFrame, percent: int, words: int) -> DataFrame:
    """Edges ``a``, ``b`` that join exactly the documents which links inside the groups join.

    ``groups`` has ``node``, ``component`` and ``n``, the size of the node's
    set. A group is cut into blocks by a hash of the id, as many as bound a
    task's rows and shingles, and every two blocks meet in a task. A task
    returns at most one edge for each of its documents.
    """
    sizes = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    places = groups.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("__group"), F.col("blocks").alias("__blocks"),
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("__own"))

    def cut():
        hashes = WordHashes()
        return lambda texts: {"shingles": [shingle_set(t, words, hashes).view(np.int64) for t in texts]}

    sets = map_texts(docs.select("doc_id", "text").join(places, "doc_id"), "shingles array<long>", cut,
                     extra=("__group", "__blocks", "__own"))
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        lists = table.column("shingles").combine_chunks()
        flat, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum([0, *lists.value_lengths().to_pylist()])
        own, ids = table.column("__own").to_numpy(), table.column("doc_id").to_numpy()
        sides = [np.flatnonzero(own == block) for block in (own.min(), own.max())]
        found: list = []
        if len(ids) > 1:
            one, other = ([flat[ends[i]:ends[i + 1]] for i in side] for side in sides)
            size = [np.array([len(s) for s in side]) for side in (one, other)]
            both = overlaps(one, other)
            linked = (100 * both >= percent * (size[0][:, None] + size[1][None, :] - both)) & (both > 0)
            for rows, columns in joined_parts(linked):
                members = np.unique(np.concatenate([ids[sides[0][rows]], ids[sides[1][columns]]]))
                found.append((members[1:], np.full(len(members) - 1, members[0])))
        a, b = (np.concatenate(c) for c in zip(*found)) if found else ([], [])
        return pa.table({"a": a, "b": b}, schema=schema)

    return met.groupBy("__group", F.least("__own", "other"), F.greatest("__own", "other")).applyInArrow(
        compare, "a long, b long")


def near_copies(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: each document's class of near copies.

    Two documents link when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` / 100. ``component_id`` is
    the smallest ``doc_id`` that links reach, and only that document is
    ``kept``. Signatures choose which documents are compared, full sets decide.
    All pairs whose signatures differ in at most 15 of 32 values are compared;
    a pair at a similarity of 0.8 is missed once in a million.

    Null and empty texts have no shingles, link with nothing and are kept.
    Equal sets count as one in the search. Repeated rows give repeated
    results; rows without an id have no class and are kept. Other columns are
    not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sketch():
        hashes = WordHashes()

        def find(texts: list) -> dict:
            sets = [shingle_set(t, words, hashes) for t in texts]
            full = [s for s in sets if len(s)]
            keys = iter(index_keys(full)) if full else iter(())
            return {"n": [len(s) for s in sets],
                    "x": [int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else None for s in sets],
                    "y": [int(np.add.reduce((s ^ (s >> np.uint64(31))) * _MIX).view(np.int64)) if len(s) else None
                          for s in sets],
                    "keys": [next(keys) if len(s) else None for s in sets]}
        return find

    found = settle(map_texts(docs, "n long, x long, y long, keys array<long>", sketch))
    same = ["n", "x", "y"]
    distinct = settle(found.where("n > 0 and doc_id is not null").groupBy(*same)
                      .agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys")))
    keys = distinct.select("id", F.explode("keys").alias("key"))
    first = keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b <> last").drop("last")
    met = connected_components(keys.join(first, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct())
    groups = met.join(distinct.select(F.col("id").alias("node"), "n"), "node")
    classes = connected_components(confirmed_links(docs, groups, percent, words))
    joined = (distinct.join(classes, F.col("id") == F.col("node"), "left")
              .select(*same, F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (found.drop("keys").join(joined, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def copied_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose four-word shingles agree by four fifths or more."""
    return near_copies(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), percent=80, words=4)

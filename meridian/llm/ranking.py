"""Exact ranked word search of all documents for each query text, by dual-tree search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from meridian.llm.batches import slices
from meridian.sources.tables import read_table

BLOCK_CHARS = 2 ** 20       # length of the query texts that are searched for at once
MATRIX_CELLS = 2 ** 22      # terms times documents that a task holds at once
MOST_DOCS = 512
FAN = 8                     # children of a node of documents

# Bytes of terms: digits, letters and everything beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


class Queries:
    """A block of query texts as sparse vectors over their own terms.

    They stand in an order that puts texts with the same common term together;
    a range of them is a node of the tree, described by the greatest
    coordinate that any text in it has.
    """

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        found = [(i, t) for i, t in zip(ids, map(terms_of, texts)) if t]
        self.ids = [i for i, _ in found]
        self.index = {t: n for n, t in enumerate(dict.fromkeys(t for _, terms in found for t in terms))}
        self.counts = [np.unique([self.index[t] for t in terms], return_counts=True) for _, terms in found]

    def terms_in(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of all terms of a document; those that queries have, with their occurrences."""
        words = terms_of(text)
        known = np.fromiter(map(self.index.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        return len(words), *np.unique(known[known >= 0], return_counts=True)

    def weigh(self, weights: np.ndarray, held: np.ndarray) -> None:
        """Set the coordinates from the terms' weights and order the texts by their commonest term."""
        self.held = held
        order = sorted(range(len(self.ids)), key=lambda i: self.commonest(self.counts[i][0]))
        self.ids = [self.ids[i] for i in order]
        self.vectors = [(terms, weights[terms] * n) for terms, n in (self.counts[i] for i in order)]
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def commonest(self, terms: np.ndarray) -> int:
        return int(terms[self.held[terms].argmax()]) if len(terms) else -1

    def node(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Terms of the texts in a range and the greatest coordinate for each."""
        if high - low == 1:
            return self.vectors[low]
        if (low, high) not in self.nodes:
            middle = (low + high) // 2
            parts = self.node(low, middle), self.node(middle, high)
            terms, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            most = np.zeros(len(terms), dtype=np.int64)
            np.maximum.at(most, at, np.concatenate([p[1] for p in parts]))
            self.nodes[low, high] = terms, most
        return self.nodes[low, high]


class Best:
    """The k best documents of each query so far."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * queries
        self.weakest = np.ones(queries, dtype=np.int64)         # what a score must reach

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = (np.concatenate(c) for c in zip(self.found[query], (ids, scores)))
        order = np.lexsort((ids, -scores))
        first = np.unique(ids[order], return_index=True)[1]     # repeated rows stand once
        best = order[np.sort(first)][:self.k]
        self.found[query] = ids[best], scores[best]
        if len(best) == self.k:
            self.weakest[query] = scores[best[-1]]


def search_documents(queries: Queries, ids: np.ndarray, matrix: np.ndarray, best: Best) -> None:
    """Add a batch of documents, one column of ``matrix`` each, to the queries' best.

    Both sides are trees whose nodes know their greatest coordinates. The
    product of two nodes bounds the scores of all their pairs; where it stays
    below the weakest k-th score among the node's queries, all are passed over.
    """
    levels = [matrix]
    while levels[-1].shape[1] > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, levels[-1].shape[1], FAN), axis=1))
    stack = [(0, len(queries.ids), len(levels) - 1, np.array([0]))] if queries.ids else []
    while stack:
        low, high, level, nodes = stack.pop()
        terms, most = queries.node(low, high)
        bound = most @ levels[level][np.ix_(terms, nodes)]
        keep = bound >= best.weakest[low:high].min()
        nodes = nodes[keep]
        if not len(nodes):
            continue
        if level == 0 and high - low == 1:      # single documents and a single query: the bound is the score
            best.add(low, ids[nodes], bound[keep])
            continue
        if level:
            level -= 1
            nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
            nodes = nodes[nodes < levels[level].shape[1]]
        middle = (low + high) // 2
        stack += [(a, b, level, nodes) for a, b in ((low, middle), (middle, high)) if a < b]


def _term_statistics(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms of all documents, and documents holding each query term."""
    size = len(queries.index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size + 2, dtype=np.int64)
        for part in slices(batches):
            for text in part.column(1).to_pylist():
                n, terms, _ = queries.terms_in(text)
                sums[terms] += 1
                sums[size:] += n > 0, n
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], names=["term", "n"])

    sums = np.zeros(size + 2, dtype=np.int64)
    for row in docs.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        sums[row["term"]] = row["n"]
    return int(sums[size]), int(sums[size + 1]), sums[:size]


def _best_documents(docs: DataFrame, queries: Queries, k: int, item_id: StructField) -> DataFrame:
    """``item_id, doc_id, score``: the k best documents of every task for each query of a block."""
    documents, total, held = _term_statistics(docs, queries)
    queries.weigh(np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64),
                  held)
    out = StructType([item_id, StructField("doc_id", LongType()), StructField("score", LongType())])
    rows = max(1, min(MOST_DOCS, MATRIX_CELLS // max(1, len(held))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, shape = Best(len(queries.ids), k), to_arrow_schema(out)
        for part in slices(batches, rows):
            ids = part.column(0).to_numpy()
            found = [queries.terms_in(text) for text in part.column(1).to_pylist()]
            order = sorted(range(len(found)), key=lambda i: (queries.commonest(found[i][1]), found[i][0]))
            matrix = np.zeros((len(held), len(found)), dtype=np.int64)
            for column, i in enumerate(order):
                n, terms, times = found[i]
                length = 25 + 75 * n * documents // total if total else 0
                matrix[terms, column] = 1_000_000_000 * times // (1000 * times + 8 * length)
            search_documents(queries, ids[order], matrix, best)
        for item, (ids, scores) in zip(queries.ids, best.found):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), shape.field(0).type), pa.array(ids),
                                                  pa.array(scores)], schema=shape)

    return docs.mapInArrow(run, out)


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k best documents for the words of each item, from rank 1.

    A term is a run of letters and digits or characters beyond ASCII. Its
    score in a document rises with its occurrences, falls with the document's
    length and with the number of documents that hold it; a term that an item
    repeats counts as often. All is worked out in whole numbers. Documents
    without any of an item's terms are not ranked; ties go to the smaller id.

    Null and empty texts have no terms. Rows without an id are left out;
    repeated documents count in the statistics and are ranked once, and of
    items that share an id, the one with the least text counts.

    The documents are read in place, twice for each block of items. A block
    is bounded by the length of its texts, so that what is sent to the tasks
    does not grow with the table of items.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = (items.where("item_id is not null and text is not null").groupBy("item_id").agg(F.min("text").alias("text")))
    length = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(length / BLOCK_CHARS))
    found = None
    for block in range(blocks):
        asked = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().sort_by("item_id")
        part = _best_documents(docs, Queries(*(asked.column(c).to_pylist() for c in ("item_id", "text"))), k,
                               items.schema["item_id"])
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, by the words they share."""
    return ranked_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
                            read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))

"""Exact top-k inner-product search by MaxScore over postings of vector components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.batches import settle
from meridian.sources.tables import read_table

SHARD_ROWS = 8192       # candidate vectors in one shard
QUERY_ROWS = 8192        # queries in one block; each block reads every vector once


def integer_vectors(vectors: DataFrame, scale: int = 1024, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Each vector as whole numbers, floor(scale * component).

    Vectors that are null, or hold a null or non-finite component, are left
    out, as are rows without an id.
    """
    x = F.col(vector_col).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    return (vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & ~F.coalesce(bad, F.lit(True)))
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector")))


class Shard:
    """Postings of a block of vectors: for every component, each vector's value and the range of values."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.postings = np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.postings.min(axis=1), self.postings.max(axis=1)

    def top(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own; ties go to smaller ids.

        A component adds between ``least`` and ``most`` to a score. Components
        are taken by that spread. Those at the end whose spreads together
        cannot lift the lowest score to the threshold are non-essential: their
        postings are only probed for vectors still in competition.
        """
        terms = min(len(query), len(self.postings))
        ends = np.stack([query[:terms] * self.low[:terms], query[:terms] * self.high[:terms]])
        least, most = ends.min(axis=0), ends.max(axis=0)
        order = np.argsort(least - most, kind="stable")
        rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)       # most that the terms from i on can add
        others = self.ids != own
        first = np.flatnonzero(others[:4 * k + 1])
        seed = query[:terms] @ self.postings[:terms, first]
        threshold = np.sort(seed)[-k] if len(seed) >= k else np.iinfo(np.int64).min
        # A vector with the least in the first i components and the most in the rest reaches bound i.
        bound = np.append(0, np.cumsum(least[order])) + rest
        essential = min(int((bound >= threshold).sum()), terms)
        rows = np.flatnonzero(others)
        used = order[:essential]
        score = query[used] @ self.postings[used][:, rows]
        at = essential
        while at < terms:
            if len(score) >= k:
                # The k-th best lower bound is reached by k vectors, so nothing below it can enter.
                floor = score + (least[order[at:]].sum())
                threshold = max(threshold, np.partition(floor, -k)[-k])
            keep = score + rest[at] >= threshold
            rows, score = rows[keep], score[keep]
            used = order[at:at + 8]
            score = score + query[used] @ self.postings[np.ix_(used, rows)]
            at += len(used)
        best = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows[best]], score[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; missing components at the end count as zero."""
    lists = column.to_pylist()
    out = np.zeros((len(lists), max(map(len, lists), default=0)), dtype=np.int64)
    for i, x in enumerate(lists):
        out[i, :len(x)] = x
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS,
            query_rows: int = QUERY_ROWS) -> DataFrame:
    """The k vectors with the highest inner product for each query, from 1, the query itself left out.

    Both inputs have ``vec_id`` and an integer ``vector``. Candidates and
    queries are cut into blocks of bounded size by a hash of the id; every
    block of queries meets every shard, each pair in a task of its own, and
    the shards' best are merged. A row with a query's id counts as the query
    itself. Ties go to the smaller id; fewer candidates give fewer results.
    Of rows that share an id, one counts, the one with the least vector.
    """
    sizes = vectors.agg(F.count("*")).first()[0], queries.agg(F.count("*")).first()[0]
    shards, blocks = (max(1, -(-n // rows)) for n, rows in zip(sizes, (shard_rows, query_rows)))
    vectors, queries = (rows.groupBy("vec_id").agg(F.min("vector").alias("vector")) for rows in (vectors, queries))
    number = F.xxhash64("vec_id", F.lit(1))
    left = vectors.select(F.pmod(number, F.lit(shards)).cast("int").alias("shard"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "vector")
    right = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                           F.pmod(number, F.lit(blocks)).cast("int").alias("block"), "vec_id", "vector")
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found: list = []
        if candidates.num_rows and asked.num_rows:
            shard = Shard(candidates.column("vec_id").to_numpy(), _matrix(candidates.column("vector")))
            for own, query in zip(asked.column("vec_id").to_pylist(), _matrix(asked.column("vector"))):
                ids, scores = shard.top(own, query, k)
                found.append((np.full(len(ids), own), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.table(dict(zip(schema.names, columns)), schema=schema)

    best = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, against all others."""
    vectors = settle(integer_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])))
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))

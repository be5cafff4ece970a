"""Connected components of a graph held as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from meridian.llm.batches import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for edges with ends ``a`` and ``b``.

    Each pass links every node's larger neighbours, then its smaller ones, to
    the least node it knows. Long chains halve with every pass. Nodes without
    an edge to another node do not appear.

    A pass needs four shuffles and no broadcast, since Spark's driver keeps
    track of every task and holds every broadcast table, also for small graphs.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        # Dealt by the larger end, which few edges share, so that later steps by that end need no shuffle.
        return (pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .repartition("a").distinct())

    def mark(pairs: DataFrame) -> Row:
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    stars = settle(ordered(edges))
    seen = mark(stars)
    while True:
        # A node's larger neighbours are the edges with it as smaller end; those with it as larger end hold its least one.
        least = stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        larger = ordered(stars.join(least.hint("merge"), F.col("b") == F.col("node"), "left")
                         .select("a", F.coalesce("low", "b").alias("b")))
        smaller = larger.withColumn("low", F.min("b").over(Window.partitionBy("a")))
        stars = settle(ordered(smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))))
        now = mark(stars)
        if now == seen:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        seen = now

"""The prefix tree of conversations against a plain Python version, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from meridian.llm.conversations import list_digests, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, node string, conv string"


def plain_tree(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = set()
    for start, convs in members.items():
        below = [s for s in members if s[:len(start)] == start]
        ends = sorted(c for c in convs if len(conversations[c]) == len(start))
        out.add((min(convs), len(start), min(members[start[:-1]]) if start else None, len(convs),
                 sum(len(s) == len(start) + 1 for s in below),
                 sum(not any(len(t) > len(s) and t[:len(s)] == s for t in below) for s in below),
                 sum((len(members[s]) - 1) * len(s[-1][1]) for s in below if s),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def test_tree_equals_plain_version(spark):
    rng = random.Random(4)
    conversations = {i: [(rng.choice(["user", ""]), rng.choice(["hi", "", "why?", "é" * 9])) for _ in range(rng.randrange(6))]
                     for i in range(120)}
    conversations |= {i: [("user", "same"), ("user", "same")] for i in range(200, 260)}     # many copies
    conversations[300] = [("user", f"turn {i}") for i in range(300)]                        # a long one
    rows = [(c, None if i == 0 else i, r or None, t or None, "x", "y") for c, turns in conversations.items()
            for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", "y")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    assert {tuple(r) for r in prefix_tree(turns, ids).collect()} == plain_tree(conversations)
    told = {c: t for c, t in conversations.items() if t}
    assert {tuple(r) for r in prefix_tree(turns).collect()} == plain_tree(told)


def test_tree_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(empty).count() == 0
    twice = spark.createDataFrame([(5, 1, "user", "again", "", "")] * 2, SCHEMA)      # repeated rows are repeated turns
    assert {tuple(r) for r in prefix_tree(twice).collect()} == plain_tree({5: [("user", "again")] * 2})


def test_digests_run_over_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = spark.range(100).select((F.col("id") % 3).alias("key"), F.col("id").alias("n"))
        found = {r["key"]: r["digest"] for r in list_digests(rows, "key", "n").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == {k: hashlib.sha256(",".join(str(n) for n in range(k, 100, 3)).encode()).hexdigest() for k in range(3)}

"""Ranked word search against scoring every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from meridian.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def plain_ranking(docs: dict, items: dict, k: int = 10, copies: int = 1) -> set[tuple]:
    found = {i: Counter(TERM.findall((t or "").translate(SMALL))) for i, t in docs.items()}
    n = {i: sum(c.values()) for i, c in found.items()}
    documents, total = copies * sum(v > 0 for v in n.values()), copies * sum(n.values())
    held = Counter(t for c in found.values() for t in c)
    out = set()
    for item, text in items.items():
        asked, scores = Counter(TERM.findall((text or "").translate(SMALL))), []
        for i, c in found.items():
            m = 25 + 75 * n[i] * documents // total if total else 0
            score = sum(q * math.floor(1000 * math.log((2 * documents + 2) / (2 * copies * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, q in asked.items() if t in c)
            scores += [(-score, i)] if score else []
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = [f"W{i}" for i in range(60)] + ["Über", "über", "x-y", "N°5", "the", "the", "the"]
    docs = {i: " ".join(rng.choices(words[i % 3 * 20:], k=rng.randrange(30))) for i in range(1500)}
    docs |= {2000: None, 2001: "", 2002: "?! -- \x00", 2003: "the w1 " * 20000, 2004: docs[7], 2005: docs[7]}
    items = {i: " ".join(rng.choices(words, k=1 + i % 12)) for i in range(40)}
    return docs, items | {100: None, 101: "", 102: "nowhere", 103: "the the THE"}


def tables(spark, docs, items, copies=1):
    # Columns that are not asked for, and rows without an id.
    return (spark.createDataFrame([*docs.items(), (None, "the")] * copies, "doc_id long, text string")
            .selectExpr("*", "1 AS score", "2 AS item_id").repartition(3),
            spark.createDataFrame([*items.items(), (None, "the"), *list(items.items())[:2]], "item_id int, text string"))


def test_ranking_equals_scoring_all(spark, texts):
    found = ranking.ranked_documents(*tables(spark, *texts))
    assert {tuple(r) for r in found.collect()} == plain_ranking(*texts)


def test_blocks_of_items_and_repeated_documents(spark, texts, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_CHARS", 400)
    monkeypatch.setattr(ranking, "MATRIX_CELLS", 500)
    found = ranking.ranked_documents(*tables(spark, *texts, copies=2), k=3).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_ranking(*texts, k=3, copies=2)


def test_empty_tables(spark, texts):
    docs, items = tables(spark, *texts)
    assert ranking.ranked_documents(docs.limit(0), items).count() == 0
    assert ranking.ranked_documents(docs, items.limit(0)).count() == 0

"""Classes of near copies against comparing all pairs, on made-up texts."""

from __future__ import annotations

import random

import numpy as np

from meridian.llm import hamming


def plain_classes(texts: dict, percent: int, words: int) -> dict:
    sets = {}
    for i, text in texts.items():
        cut = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        n = min(words, len(cut))
        sets[i] = {tuple(cut[k:k + n]) for k in range(len(cut) - n + 1)} if n else set()
    least = {i: i for i in texts}
    ids, changed = sorted(texts), True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] & sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return {i: (len(sets[i]), least[i], least[i] == i) for i in ids}


def made_up_texts() -> dict:
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    texts = {0: None, 1: "", 2: " \n", 3: "a b", 4: "A\tb ", 5: "a b c", 6: "É é", 7: "é é"}
    for group in range(14):
        base = rng.choices(words, k=40 + 30 * group)
        for copy in range(12):      # edits of a few words leave similarities around the threshold
            text = list(base)
            for _ in range(rng.randrange(2 + len(base) // 40)):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts[20 * group + copy + 20] = " ".join(text[copy % 3:])
    return texts


def table(spark, texts):
    rows = [(i, t, 1, 1, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, component int, __own int").repartition(4)


def classes(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_classes_equal_all_pairs(spark, monkeypatch):
    texts = made_up_texts()
    found = hamming.near_copies(table(spark, texts), percent=80, words=4)
    assert classes(found) == plain_classes(texts, 80, 4)
    monkeypatch.setattr(hamming, "BLOCK_ROWS", 4)       # groups of several blocks
    assert classes(hamming.near_copies(table(spark, texts), percent=80, words=4)) == plain_classes(texts, 80, 4)


def test_odd_tables(spark):
    assert hamming.near_copies(table(spark, {}).limit(0)).count() == 0
    long = "x y z v w " * 100_000
    rows = table(spark, {3: long, 4: long + "x", 9: "only one"})
    rows = rows.unionByName(rows).unionByName(rows.where("doc_id = 9").selectExpr(
        "cast(null as long) doc_id", "text", "n", "component", "__own"))
    found = sorted(map(tuple, hamming.near_copies(rows).collect()), key=str)
    assert found == sorted([(3, 5, 3, True), (4, 5, 3, False), (9, 1, 9, True)] * 2 + [(None, 1, None, True)], key=str)


def test_signatures_that_differ_in_fifteen_values_share_a_key():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2 ** 63, 400, dtype=np.uint64)
    sets = [np.sort(np.concatenate([base[:360], rng.integers(0, 2 ** 63, 40, dtype=np.uint64)])) for _ in range(50)]
    keys = hamming.index_keys(sets)
    assert keys.shape == (50, 32) and all(len(np.intersect1d(keys[0], k)) for k in keys)
    other = hamming.index_keys([rng.integers(0, 2 ** 63, 400, dtype=np.uint64)])
    assert not np.isin(other, keys).any()

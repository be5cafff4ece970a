"""Distributed positions, top-k and the approximate aggregates, against brute force."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from meridian.operators import approx
from meridian.operators.ordering import top_k, with_positions
from meridian.plans import taxi, weblog, words


def test_positions_match_sorted_order(spark):
    rng = random.Random(7)
    rows = [(f"w{rng.randrange(10_000):05d}-{i}", rng.randrange(50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "word string, frequency long").repartition(13)
    order = [F.col("frequency").desc(), F.col("word").asc()]
    got = sorted((r["position"], r["word"]) for r in with_positions(df, order).collect())
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, w) for i, (w, _) in enumerate(expected)]


def test_positions_of_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "k long")
    assert with_positions(empty, [F.col("k")]).count() == 0
    one = spark.createDataFrame([(5,)], "k long")
    assert [tuple(r) for r in with_positions(one, [F.col("k")]).collect()] == [(1, 5)]


def test_top_k_with_fewer_rows_than_k(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1)], "word string, frequency long")
    got = [tuple(r) for r in top_k(df, [F.col("frequency").desc(), F.col("word")], 10).collect()]
    assert got == [(1, "a", 1), (2, "b", 1)]


def test_estimated_frequencies_within_bound(spark):
    rng = random.Random(3)
    # Skewed made-up items: a few very common, a long tail of rare ones, and nulls.
    items = [f"hot{rng.randrange(5)}" if rng.random() < 0.4 else f"t{rng.randrange(4000)}"
             for _ in range(20_000)]
    df = spark.createDataFrame([(x,) for x in items + [None] * 3000], "word string").repartition(6)
    exact, tracked = Counter(items), 1000
    found = approx.approx_top(df, "word", 5, tracked).collect()
    assert {r["word"] for r in found} == {f"hot{i}" for i in range(5)}
    assert [r["position"] for r in found] == [1, 2, 3, 4, 5]
    for r in found:
        assert abs(r["frequency_estimate"] - exact[r["word"]]) <= 3.5 * len(items) / tracked
    assert approx.approx_top(df.where("false"), "word").count() == 0


def test_approx_top_words_meet_error_bounds(spark, sf_small):
    exact = sorted(((r["frequency"], r["word"]) for r in words.word_frequency(spark, sf_small).collect()),
                   key=lambda fw: (-fw[0], fw[1]))
    freq = {w: f for f, w in exact}
    n = sum(freq.values())
    f10 = exact[9][0]
    got = words.approx_top_words(spark, sf_small).collect()
    assert [r["position"] for r in got] == list(range(1, 11))
    for r in got:
        assert abs(r["frequency_estimate"] - freq[r["word"]]) <= 0.001 * n
        assert freq[r["word"]] >= f10 - 0.002 * n
    must = {w for f, w in exact if f > f10 + 0.002 * n}
    assert must <= {r["word"] for r in got}


def test_approx_distinct_counts(spark, sf_small, odd_dir):
    exact_words = words.word_frequency(spark, sf_small).count()
    est = words.approx_distinct_words(spark, sf_small).first()[0]
    assert abs(est - exact_words) <= 0.05 * exact_words
    exact_ips = weblog.count_clients(spark, odd_dir).first()[0]
    assert weblog.approx_count_clients(spark, odd_dir).first()[0] == exact_ips
    many = spark.range(0, 50_000).select(F.col("id").cast("string").alias("ip"))
    big = approx.approx_distinct(many, "ip", "n").first()[0]
    assert abs(big - 50_000) <= 0.05 * 50_000


def test_approx_percentile_rank_error(spark, sf_small):
    areas = taxi.area_profitability(spark, sf_small)
    values = {}
    for r in areas.collect():
        values.setdefault(r["hour"], []).append(r["profitability_index"])
    for r in taxi.approx_hourly_index_percentile(spark, sf_small).collect():
        vs = sorted(values[r["hour"]])
        n = len(vs)
        ranks = [i for i, v in enumerate(vs) if v == r["p995_estimate"]]
        assert ranks, r
        tol = max(1, 0.01 * n)
        assert min(abs(i - 0.995 * n) for i in ranks) <= tol + 1


def test_positions_with_a_tied_third_and_coalesced_partitions(spark):
    rng = random.Random(17)
    # Made-up counts: a third of all words share one frequency.
    rows = [(f"t{i:05d}", 1 if i % 3 == 0 else rng.randrange(2, 40)) for i in range(4000)]
    df = spark.createDataFrame(rows, "word string, frequency long").repartition(5)
    order = [F.col("frequency").asc(), F.col("word").asc()]
    expected = [(i + 1, w) for i, (w, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))]
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    try:
        got = sorted((r["position"], r["word"]) for r in with_positions(df, order).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert got == expected

"""Jobs without reference SQL, checked against plain-Python computations over the same rows."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from meridian.operators import text, trips, weblog
from meridian.operators.transliterate import SCRIPT_TABLE
from meridian.plans import taxi, words
from meridian.plans import weblog as log_jobs

_DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def _label(values: list[Decimal], n: int) -> str | None:
    if not values:
        return None
    q = Decimal("0.001")
    lo, hi = min(values).quantize(q, ROUND_HALF_UP), max(values).quantize(q, ROUND_HALF_UP)
    mean = (sum(values) / len(values)).quantize(q, ROUND_HALF_UP)
    return f"count: {n}, min: {lo}, max: {hi}, avg: {mean}"


def test_interval_labels_against_python(spark, odd_dir):
    lines = [r["line"] for r in log_jobs.raw_lines(spark, odd_dir).collect()]
    buckets: dict[str, tuple[int, list[Decimal]]] = {}
    for line in lines:
        fields = line.split()
        if len(fields) != 6:
            continue
        key = fields[0][:18]
        n, values = buckets.get(key, (0, []))
        if _DECIMAL.match(fields[5]):
            values.append(Decimal(fields[5]))
        buckets[key] = (n + 1, values)
    expected = {k: _label(v, n) for k, (n, v) in buckets.items()}
    got = {r["bucket"]: r["label"] for r in log_jobs.interval_stats_labels(spark, odd_dir).collect()}
    assert got == expected


def test_transliteration_against_python(spark, odd_dir):
    corpus = words.corpus(spark, odd_dir)
    rows = [(r["line_id"], r["line"].translate(SCRIPT_TABLE)) for r in corpus.collect()]
    python_side = spark.createDataFrame(rows, "line_id long, line string")
    expected = {tuple(r) for r in text.word_frequency(python_side).collect()}
    got = {tuple(r) for r in words.transliterated_word_frequency(spark, odd_dir).collect()}
    assert got == expected
    assert not any(re.search(r"[Ͱ-ϿЀ-ӿ가-힣]", w) for w, _ in got)


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    corpus = words.corpus(spark, odd_dir)
    one = {tuple(r) for r in text.word_frequency(corpus.repartition(1)).collect()}
    many = {tuple(r) for r in text.word_frequency(corpus.repartition(11)).collect()}
    assert one == many
    trips_df = taxi.trip_table(spark, odd_dir)
    a = {tuple(r) for r in trips.area_profitability(trips_df.repartition(1)).collect()}
    b = {tuple(r) for r in trips.area_profitability(trips_df.repartition(9, "fare_amount")).collect()}
    assert a == b
    log = log_jobs.headed_log(spark, odd_dir)
    c = {tuple(r) for r in weblog.interval_stats(log.repartition(1)).collect()}
    d = {tuple(r) for r in weblog.interval_stats(log.repartition(7, F.rand(5))).collect()}
    assert c == d

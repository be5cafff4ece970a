"""The search index and keywords of books against reference SQL, and look-ups in a written index."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meridian.operators import books as operators
from meridian.operators import text
from meridian.plans import books, words
from tests.duckdb_compare import assert_same

CASES = [(books.book_search_index, books.BOOK_SEARCH_INDEX_DUCKDB), (books.book_keywords, books.BOOK_KEYWORDS_DUCKDB),
         (words.top3_words, words.TOP3_WORDS_DUCKDB)]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    base_dir = request.getfixturevalue(scale)
    assert_same(job(spark, base_dir), sql, base_dir)


def test_look_ups_read_one_folder_and_find_all(spark, sf_small, scratch_dir):
    path = os.path.join(scratch_dir, "index")
    index = books.book_search_index(spark, sf_small, path)
    total = index.groupBy("word").agg(F.sum("frequency").alias("frequency"))
    assert total.exceptAll(words.word_frequency(spark, sf_small)).count() == 0
    top = words.top_words(spark, sf_small).first()
    found = books.look_up(spark, path, f" {top['word'].upper()}! ")
    assert found.agg(F.sum("frequency")).first()[0] == top["frequency"]
    assert "PartitionFilters: [isnotnull(bucket" in found._jdf.queryExecution().toString()
    assert books.look_up(spark, path, "no such word").count() == 0


def plain_phrases(lines, least: int = 3, least_score: float = 10.83) -> dict:
    """Frequency and score of every phrase, from ``book_lines`` rows."""
    told = defaultdict(list)
    rows = text.line_tokens(lines.withColumn("key", F.struct("book_id", "line_no", "line_id")), "key").collect()
    for r in sorted(rows, key=lambda r: [(v is not None, v) for v in r["key"]]):
        told[r["key"]["book_id"]] += r["words"] or []
    pairs = Counter(p for said in told.values() for p in zip(said, said[1:]))
    firsts, seconds, n = Counter(), Counter(), sum(pairs.values())
    for (a, b), count in pairs.items():
        firsts[a] += count
        seconds[b] += count
    expected = {}
    for (a, b), f in pairs.items():
        row, col = firsts[a], seconds[b]
        cells = [(f, row, col), (row - f, row, n - col), (col - f, n - row, col), (n - row - col + f, n - row, n - col)]
        score = 2 * sum(o * math.log(o / (r * c / n)) for o, r, c in cells if o)
        if f >= least and f > row * col / n and score >= least_score:
            expected[a, b] = (f, pytest.approx(score, rel=1e-6))
    return expected


@pytest.mark.parametrize("scale", ["sf_tiny", "odd_dir"])
def test_phrases_equal_plain_version(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    expected = plain_phrases(spark.read.parquet(f"{base_dir}/book_lines.parquet"))
    assert {(r[0], r[1]): (r[2], r[3]) for r in books.common_phrases(spark, base_dir).collect()} == expected


def test_phrases_run_across_lines_without_words(spark):
    # Made-up lines: empty and missing ones, one of punctuation, a line that comes twice, and books and places without a number.
    rows = [(1, 1, 1, "Vê o mar"), (1, 2, 2, None), (1, 3, 3, " ...  "), (1, 4, 4, "azul"), (1, 5, 5, ""), (1, 6, 6, "\u3000vê\to mar\u00a0"),
            (1, 6, 6, "\u3000vê\to mar\u00a0"), (2, None, 7, "mar azul"), (2, 1, 8, "azul"), (None, 1, 9, "o"), (None, 2, 10, "mar"), (3, 1, 11, "?")]
    lines = spark.createDataFrame(rows, "book_id long, line_no int, line_id long, line string").repartition(5)
    found = operators.phrases(lines, least=1, score=0)
    assert {(r[0], r[1]): (r[2], r[3]) for r in found.collect()} == plain_phrases(lines, 1, 0)
    assert operators.phrases(lines.where("book_id = 3")).count() == 0


def static_plan(df) -> str:
    """The plan made without adaptive execution, which shows a shared shuffle once."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.unset("spark.sql.adaptive.enabled")


def test_phrases_clean_and_count_once(spark, sf_tiny):
    plan = static_plan(books.common_phrases(spark, sf_tiny))
    assert plan.count("lower(translate(") == 1
    assert plan.count("partial_count(1)") == 1

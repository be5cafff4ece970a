"""Stages take tables whose further columns are named like those they use inside."""

from __future__ import annotations

import os

import corpus_pipeline
from pyspark.sql import functions as F

from meridian.llm import lines, similar

FURTHER = ["component", "own", "blocks", "node", "removed_lines", "a", "b", "n", "key", "low", "runs"]


def with_further(df):
    return df.withColumns({c: F.lit(7) for c in FURTHER if c not in df.columns})


def test_near_duplicates_and_passages(spark):
    words = " ".join(f"w{i}" for i in range(60))
    docs = with_further(spark.createDataFrame([(1, words), (2, words), (3, "short"), (4, None)], "doc_id long, text string"))
    kept = similar.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 3, 4}
    left = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in lines.drop_repeated_lines(docs).collect()}
    assert left == {1: (words, 0), 2: ("", 1), 3: ("short", 0), 4: (None, 0)}
    same = lines.drop_repeated_lines(docs, count=None)
    assert same.columns == docs.columns and {r["removed_lines"] for r in same.collect()} == {7}


def test_whole_pipeline(spark, sf_tiny, scratch_dir):
    docs = with_further(spark.read.parquet(os.path.join(sf_tiny, "documents.parquet")).drop("n_chars"))
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.read.parquet(os.path.join(sf_tiny, "benchmark.parquet")).write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    encoded = corpus_pipeline.run(spark, scratch_dir)
    ids = [r["doc_id"] for r in encoded.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0 < len(ids) < docs.count()
    assert set(ids) <= {r["doc_id"] for r in docs.select("doc_id").collect()}

"""Streams consume a table in two parts with a restart between them and end equal to batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from meridian.plans import taxi, words
from meridian.plans import weblog as log_jobs
from meridian.streaming import jobs
from tests.duckdb_compare import normalise, spark_rows


def split_table(spark, base_dir, name, folder, key=None):
    """Write a table as two Parquet parts; the second is added after the first run."""
    df = spark.read.parquet(f"{base_dir}/{name}.parquet")
    if key is None:
        df = df.withColumn("_k", F.monotonically_increasing_id())
        key = "_k"
    first, second = df.where(F.pmod(F.hash(key), F.lit(2)) == 0), df.where(F.pmod(F.hash(key), F.lit(2)) == 1)
    return first.drop("_k"), second.drop("_k")


def run_in_two_parts(spark, base_dir, name, start, scratch_dir, key=None):
    source = f"{scratch_dir}/source"
    first, second = split_table(spark, base_dir, name, source, key)
    first.write.parquet(f"{source}/part=1")
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/checkpoint"
    start(spark, source, out, ckpt).awaitTermination()
    second.write.parquet(f"{source}/part=2")
    start(spark, source, out, ckpt).awaitTermination()
    start(spark, source, out, ckpt).awaitTermination()
    return out


def same(a, b):
    assert normalise(spark_rows(a)) == normalise(spark_rows(b.select(*a.columns)))


def test_word_frequency_stream(spark, odd_dir, scratch_dir):
    out = run_in_two_parts(spark, odd_dir, "book_lines", jobs.start_word_frequency, scratch_dir,
                           "line_id")
    same(jobs.current_word_frequency(spark, out), words.word_frequency(spark, odd_dir))


def test_parse_lines_stream_appends_each_line_once(spark, odd_dir, scratch_dir):
    out = run_in_two_parts(spark, odd_dir, "access_lines", jobs.start_parse_access_lines,
                           scratch_dir, "line_id")
    got = spark.read.parquet(out)
    assert got.count() == got.select("line_id").distinct().count()
    same(got, log_jobs.parse_access_lines(spark, odd_dir))


def test_interval_stream_counts_late_rows(spark, odd_dir, scratch_dir):
    out = run_in_two_parts(spark, odd_dir, "access_log", jobs.start_interval_latency, scratch_dir)
    same(jobs.current_interval_latency(spark, out), log_jobs.interval_latency(spark, odd_dir))


def test_client_index_stream(spark, odd_dir, scratch_dir):
    out = run_in_two_parts(spark, odd_dir, "access_log", jobs.start_client_index, scratch_dir)
    same(jobs.current_client_index(spark, out), log_jobs.client_index(spark, odd_dir))


def test_client_count_stream(spark, odd_dir, scratch_dir):
    out = run_in_two_parts(spark, odd_dir, "access_log", jobs.start_distinct_clients, scratch_dir)
    same(jobs.current_client_count(spark, out), log_jobs.count_clients(spark, odd_dir))


def test_pickup_density_stream(spark, odd_dir, scratch_dir):
    out = run_in_two_parts(spark, odd_dir, "trips", jobs.start_pickup_density, scratch_dir)
    same(jobs.current_pickup_density(spark, out), taxi.pickup_density(spark, odd_dir))


def test_area_profitability_stream(spark, odd_dir, scratch_dir):
    out = run_in_two_parts(spark, odd_dir, "trips", jobs.start_area_totals, scratch_dir)
    same(jobs.current_area_profitability(spark, out), taxi.area_profitability(spark, odd_dir))


def test_watermarked_stream_closes_intervals(spark, odd_dir, scratch_dir):
    out = run_in_two_parts(spark, odd_dir, "access_log", jobs.start_interval_latency_watermarked,
                           scratch_dir)
    closed = spark.read.parquet(out)
    assert closed.count() == closed.select("interval_start").distinct().count()
    batch = {r["interval_start"]: r["num_requests"]
             for r in log_jobs.interval_latency(spark, odd_dir).collect()}
    for r in closed.collect():
        assert r["num_requests"] <= batch[r["interval_start"]]


def test_registered_stream_jobs_run_to_completion(spark, odd_dir):
    got = jobs.stream_count_clients(spark, odd_dir)
    assert got.first()[0] == log_jobs.count_clients(spark, odd_dir).first()[0]


def test_repeated_batch_does_not_change_current_state(spark, scratch_dir):
    from meridian.streaming.sinks import read_current
    out = f"{scratch_dir}/updates"
    rows = [("a", 1, 0), ("b", 2, 0), ("a", 1, 0), ("b", 2, 0), ("a", 5, 1)]
    spark.createDataFrame(rows, "word string, frequency long, batch_id long").write.parquet(out)
    got = sorted(tuple(r) for r in read_current(spark, out, ["word"], ["frequency"]).collect())
    assert got == [("a", 5), ("b", 2)]

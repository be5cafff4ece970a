"""Access-log parsing, interval statistics and the inverted index, on small logs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from meridian.functions.weblog import prefix_bucket, time_bucket, tumble
from meridian.operators import weblog
from meridian.plans import weblog as jobs
from meridian.sources.weblog import read_log_csv, read_raw_log

# Made-up log lines and client addresses for the tests.
HEADER = "date ipSource status method url time"
ROWS = [
    "2016-12-06T08:58:30.000+0000 10.0.0.1 200 GET /a 0.25",
    "2016-12-06T08:58:35.318+0000 10.0.0.2 200 GET /a 0.75",
    "2016-12-06T08:58:39.999+0000 10.0.0.1 200 GET /a 0.5",
    "2016-12-06T08:58:40.000+0000 10.0.0.3 200 GET /b 2.0",
    "2016-12-06T08:58:41.000+0000 10.0.0.4 200",
]
T30 = dt.datetime(2016, 12, 6, 8, 58, 30)
T40 = dt.datetime(2016, 12, 6, 8, 58, 40)


def write(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def raw_log(spark, scratch_dir):
    path = write(f"{scratch_dir}/web.log", [r.replace(" ", "\t") for r in ROWS])
    lines = read_raw_log(spark, path)
    return weblog.log_fields(weblog.complete_records(lines))


def headed_log(spark, scratch_dir):
    return read_log_csv(spark, write(f"{scratch_dir}/weblog_with_header.log", [HEADER] + ROWS))


def stats(df):
    return {r["interval_start"]: (r["num_requests"], r["avg_time"], r["min_time"], r["max_time"])
            for r in weblog.interval_stats(df).collect()}


def test_raw_log_drops_short_lines(spark, scratch_dir):
    log = raw_log(spark, scratch_dir)
    assert weblog.count_clients(log).first()[0] == 3
    assert stats(log) == {T30: (3, 0.5, 0.25, 0.75), T40: (1, 2.0, 2.0, 2.0)}


def test_headed_log_pads_short_lines(spark, scratch_dir):
    log = headed_log(spark, scratch_dir)
    assert weblog.count_clients(log).first()[0] == 4
    assert stats(log) == {T30: (3, 0.5, 0.25, 0.75), T40: (2, 2.0, 2.0, 2.0)}
    index = {(r["interval_start"], r["url"]): list(r["ips"]) for r in weblog.client_index(log).collect()}
    assert index == {(T30, "/a"): ["10.0.0.1", "10.0.0.2"], (T40, "/b"): ["10.0.0.3"],
                     (T40, None): ["10.0.0.4"]}


def test_null_ip_counts_in_distinct_list_only(spark):
    log = spark.createDataFrame([("a",), (None,), ("a",), ("A",)], "ip string")
    assert weblog.distinct_clients(log).count() == 3
    assert weblog.count_clients(log).first()[0] == 2


def test_parse_rejects_bad_fields(spark):
    lines = spark.createDataFrame([
        (1, "2016-12-06T08:58:30.000+0000\t10.0.0.1\t200\tget\t/x?q=1\t0.219\r"),
        (2, "-\t10.0.0.2\t200\tGET\t/\tfast"),
        (3, "06/Dec/2016:07:04:36\t10.0.0.3\t500\tPOST\t/y\t1e3"),
        (4, "2016-12-06T08:58:30.000+0100\t10.0.0.4\t200\tGET\t/z\t 2 "),
        (5, "2016-12-06T08:58:30.000+0000 10.0.0.5 200 GET / 0.3"),
        (6, ""),
        (7, "a\tb\tc\td\te\tf\tg"),
    ], "line_id long, line string")
    got = {r["line_id"]: r for r in weblog.parse_access_lines(lines).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1]["ts"] == T30 and got[1]["exec_time"] == 0.219 and got[1]["method"] == "get"
    assert got[2]["ts"] is None and got[2]["exec_time"] is None
    assert got[3]["ts"] is None and got[3]["exec_time"] is None
    assert got[4]["ts"] == dt.datetime(2016, 12, 6, 7, 58, 30) and got[4]["exec_time"] == 2.0


def test_three_bucketings_agree(spark, odd_dir):
    raw = jobs.raw_lines(spark, odd_dir)
    parsed = weblog.parse_access_lines(raw).where(F.col("ts").isNotNull())
    fields = weblog.complete_records(raw).select("line_id", F.get("fields", 0).alias("text"))
    both = parsed.join(fields, "line_id").select(
        tumble("ts").alias("a"), time_bucket("ts").alias("b"),
        prefix_bucket("text").alias("c"),
        F.substring(F.date_format(time_bucket("ts"), "yyyy-MM-dd'T'HH:mm:ss"), 1, 18).alias("d"))
    assert both.where((F.col("a") != F.col("b")) | (F.col("c") != F.col("d"))).count() == 0


def test_late_rows_join_their_own_interval(spark):
    log = spark.createDataFrame([
        (dt.datetime(2016, 12, 6, 10, 0, 5), "1", 1.0),
        (dt.datetime(2016, 12, 6, 12, 0, 0), "2", 2.0),
        (dt.datetime(2016, 12, 6, 10, 0, 9), "3", None),
        (None, "4", 4.0),
    ], "ts timestamp, ip string, exec_time double")
    got = stats(log)
    assert got == {dt.datetime(2016, 12, 6, 10, 0, 0): (2, 1.0, 1.0, 1.0),
                   dt.datetime(2016, 12, 6, 12, 0, 0): (1, 2.0, 2.0, 2.0)}
    total = weblog.interval_stats(log).agg(F.sum("num_requests")).first()[0]
    assert total == 3


def test_times_with_any_form_of_offset(spark):
    from meridian.functions.weblog import parse_iso_time
    seconds = {"+0000": 0, "+00:00": 0, "Z": 0, "-0130": 5400, "-01:30": 5400, "": None, "+1": None}
    df = spark.createDataFrame([(t,) for t in seconds], "t string")
    time = F.unix_seconds(parse_iso_time(F.concat(F.lit("1970-01-01T00:00:00.000"), "t")))
    assert {r[0]: r[1] for r in df.select("t", time).collect()} == seconds


def test_labels_round_half_up_from_exact_decimals(spark):
    values = ["0.0005", "0.0010", "1.2345", "x", "2.0004"]
    lines = spark.createDataFrame(
        [(i, f"2016-12-06T08:58:3{i}.000+0000 10.0.0.{i} 200 GET / {v}") for i, v in enumerate(values)]
        + [(9, "2016-12-06T08:59:01.000+0000\t10.0.0.9\t200\tGET\t/\t-")],
        "line_id long, line string")
    got = {r["bucket"]: r["label"] for r in weblog.interval_stats_labels(lines).collect()}
    nums = [Decimal(v) for v in values if v != "x"]
    mean = (sum(nums) / len(nums)).quantize(Decimal("0.001"), ROUND_HALF_UP)
    assert got["2016-12-06T08:58:3"] == f"count: 5, min: 0.001, max: 2.000, avg: {mean}"
    assert got["2016-12-06T08:59:0"] is None


def test_raw_index_keys_use_time_text(spark):
    lines = spark.createDataFrame([
        (1, "2016-12-06T08:58:31.000+0000\t10.0.0.2\t200\tGET\t/Index.html\t0.1"),
        (2, "2016-12-06T08:58:39.000+0000\t10.0.0.1\t200\tGET\t/Index.html\t0.1"),
        (3, "-\t10.0.0.1\t200\tGET\t/index.html\t0.1"),
    ], "line_id long, line string")
    got = {r["index_key"]: list(r["ips"]) for r in weblog.raw_client_index(lines).collect()}
    assert got == {"2016-12-06T08:58:3-/Index.html": ["10.0.0.1", "10.0.0.2"],
                   "--/index.html": ["10.0.0.1"]}


def test_sql_report_counts_clients(spark, odd_dir):
    count_df, index_df = jobs.client_sql_report(spark, odd_dir)
    assert count_df.first()[0] == jobs.count_clients(spark, odd_dir).first()[0]
    assert index_df.count() == jobs.client_index(spark, odd_dir).count()


def test_index_union_is_all_timed_ips(spark, odd_dir):
    index = jobs.client_index(spark, odd_dir)
    union = index.select(F.explode("ips").alias("ip")).distinct().count()
    log = jobs.headed_log(spark, odd_dir)
    timed = log.where(F.col("ts").isNotNull() & F.col("ip").isNotNull()).select("ip").distinct().count()
    assert union == timed


def test_exact_decimals_parse_and_print(spark):
    from meridian.functions.exact import decimal_key, rounded
    texts = {"12": "12.000", "12.": "12.000", ".5": "0.500", "+3.25": "3.250", "-2.0004": "-2.000",
             "1.2345678901": "1.235", " 0.0005\r": "0.001", "0.00049": "0.000", "-0.0005": "-0.001",
             "abc": None, "1e3": None, "99999999999": "99999999999.000", "": None,
             "0": "0.000", "-0.0001": "0.000", "9.9999": "10.000", "1" + "0" * 60 + ".5": "1" + "0" * 60 + ".500",
             "0.00049999999999999999999": "0.000", "-0.99950": "-1.000"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", rounded(decimal_key("t"))).collect()} == texts


def test_means_of_short_numbers_equal_those_of_any_length(spark):
    from meridian.functions.exact import billionths, billionths_text, mean_of_billionths
    texts = {"12": ("12.000000000", "4.000"), "-2.0005": ("-2.000500000", "-0.667"), ".0015": ("0.001500000", "0.001"),
             "-0.0014": ("-0.001400000", "0.000"), "+999999999.999999999": ("999999999.999999999", "333333333.333"),
             "0.0045": ("0.004500000", "0.002"), "-0.0045": ("-0.004500000", "-0.002"), "1000000000": (None, None),
             "0.0000000001": (None, None), "1e3": (None, None), "": (None, None)}
    units = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("u", billionths("t"))
    found = units.select("t", billionths_text(F.col("u")), mean_of_billionths(F.col("u"), F.lit(3)))
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == texts


def test_exact_means_near_a_boundary(spark):
    from meridian.functions.exact import decimal_key, limbs, rounded_mean
    totals = {"0.0010000000000": "0.001", "0.0009999999999": "0.000", "-0.001": "-0.001", "99999999999.5": "49999999999.750"}
    df = spark.createDataFrame([(t,) for t in totals], "t string")
    mean = rounded_mean(limbs(decimal_key("t")), F.lit(2))
    assert {r[0]: r[1] for r in df.select("t", mean).collect()} == totals


def test_labels_of_numbers_of_any_length(spark):
    rng = random.Random(9)
    buckets = [["6e19", "60000000000000000000", "60000000000000000000"], ["123456789012345678901", "1"],
               ["0.00049999999999999999999", "0.00049999999999999999999"], ["-5", "-5.5", "0"], ["-0.0004", "0.001"], ["x"]]
    for _ in range(40):
        buckets.append([rng.choice(["", "-", "+"]) + str(rng.randrange(10 ** rng.randrange(1, 30))) + rng.choice(["", ".", "."])
                        for _ in range(rng.randrange(1, 9))])
        buckets[-1] = [v + str(rng.randrange(10 ** rng.randrange(1, 30))) if v.endswith(".") else v for v in buckets[-1]]
    lines = [(i, f"{'t' * 15}{i:03d} ip 200 GET / {v}") for i, values in enumerate(buckets) for v in values]
    found = weblog.interval_stats_labels(spark.createDataFrame(lines, "line_id long, line string").repartition(3)).collect()
    expected = {}
    with localcontext() as exact:
        exact.prec = 200
        for i, values in enumerate(buckets):
            numbers = [Decimal(v) for v in values if v not in ("x", "6e19")]
            shown = [f"{n.quantize(Decimal('0.001'), ROUND_HALF_UP):f}" for n in
                     (min(numbers), max(numbers), sum(numbers) / len(numbers))] if numbers else None
            shown = shown and [s.replace("-0.000", "0.000") if s == "-0.000" else s for s in shown]
            expected[f"{'t' * 15}{i:03d}"] = shown and "count: {}, min: {}, max: {}, avg: {}".format(len(values), *shown)
    assert {r["bucket"]: r["label"] for r in found} == expected


def test_interval_times_of_any_size(spark):
    from meridian.operators.weblog import interval_stats
    rows = [(dt, x) for dt, x in (("2016-12-06 08:00:00", 1e10), ("2016-12-06 08:00:01", 3e10),
                                  ("2016-12-06 09:00:00", float("nan")))]
    log = spark.createDataFrame(rows, "ts string, exec_time double").withColumn("ts", F.col("ts").cast("timestamp"))
    got = {r["num_requests"]: r["avg_time"] for r in interval_stats(log).collect()}
    assert got[2] == 2e10 and got[1] != got[1]

"""Visits, bursts and page health: reference SQL, exact bounds and a busy client."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from meridian.operators import traffic as operators
from meridian.plans import traffic
from tests.duckdb_compare import assert_same

CASES = [(traffic.client_visits, traffic.CLIENT_VISITS_DUCKDB), (traffic.request_bursts, traffic.REQUEST_BURSTS_DUCKDB),
         (traffic.page_health, traffic.PAGE_HEALTH_DUCKDB), (traffic.related_pages, traffic.RELATED_PAGES_DUCKDB)]
START = dt.datetime(2016, 12, 6, 8, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    base_dir = request.getfixturevalue(scale)
    assert_same(job(spark, base_dir), sql, base_dir)


def test_visits_end_after_more_than_thirty_minutes(spark):
    # Made-up requests: exact pauses, ties at both ends, missing URLs, and a client with a third of all rows.
    rows = [("a", at(0), "/z"), ("a", at(0), "/b"), ("a", at(1800), None), ("a", at(3600), "/y"), ("a", at(3600), "/x"),
            ("a", at(5400.001), "/late"), ("b", at(10), None), (None, at(0), "/"), ("c", None, "/")]
    rows += [("busy", at(7 * i), f"/{i % 3}") for i in range(3000)]
    log = spark.createDataFrame(rows, "ip string, ts timestamp, url string").repartition(7)
    found = {(r[0], r[1]): tuple(r)[2:] for r in operators.client_visits(log).withColumns(
        {c: (F.unix_millis(c) - int(START.timestamp() * 1000)) / 1000 for c in ("visit_start", "visit_end")}).collect()}
    assert found == {("a", 0): (3600, 5, 4, "/b", "/x"), ("a", 5400.001): (5400.001, 1, 1, "/late", "/late"),
                     ("b", 10): (10, 1, 0, None, None), ("busy", 0): (7 * 2999, 3000, 3, "/0", "/2")}


def test_bursts_of_neighbouring_intervals(spark):
    # Made-up load: two requests in every interval, floods in 5, 6 and 8, and exactly ten times the usual load in 12.
    rows = [("usual", at(10 * i + s)) for i in range(40) for s in (0, 9.999)]
    rows += [("x", at(10 * i)) for i in (5, 6, 8) for _ in range(30)] + [(None, at(61)) for _ in range(10)]
    rows += [("y", at(120)) for _ in range(18)]
    log = spark.createDataFrame(rows, "ip string, ts timestamp").repartition(5)
    found = {(round(r[0].timestamp() - START.timestamp()), round(r[1].timestamp() - START.timestamp()), r[2]): (r[3], r[4])
             for r in operators.request_bursts(log).withColumns(
                 {c: F.to_timestamp_ltz(c) for c in ("burst_start", "burst_end")}).collect()}
    assert found == {(50, 70, "usual"): (4, 4 / 74), (50, 70, "x"): (60, 60 / 74), (50, 70, None): (10, 10 / 74),
                     (80, 90, "usual"): (2, 2 / 32), (80, 90, "x"): (30, 30 / 32)}
    assert operators.request_bursts(log.where("ip = 'usual'")).count() == 0


def plain_load(rows) -> dict:
    """Peak and mean per interval, from (microsecond, duration) pairs."""
    step, found = 10_000_000, {}
    under_way = [(at, at + lasts) for at, lasts in rows if lasts]
    for start in {at - at % step for at, _ in rows}:
        own = [(max(a, start), min(b, start + step)) for a, b in under_way if a < start + step and b > start]
        peak = max((sum(a <= m < b for a, b in own) for m, _ in own), default=0)
        found[start] = (peak, sum(b - a for a, b in own) / step)
    return found


@pytest.mark.parametrize("scale", ["sf_tiny", "odd_dir"])
def test_load_equals_plain_version(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    log = spark.read.parquet(f"{base_dir}/access_log.parquet").where("ts is not null").select(F.unix_micros("ts"), "exec_time")
    rows = [(at, round(t * 1e6) if t is not None and 0 < t < math.inf else 0) for at, t in log.collect()]
    assert found_load(traffic.server_load(spark, base_dir)) == plain_load(rows)


def found_load(df) -> dict:
    return {r[0]: (r[1], pytest.approx(r[2])) for r in df.select(F.unix_micros("interval_start"), "peak_requests", "mean_requests").collect()}


def test_load_of_long_requests(spark):
    # Made-up requests: one over many intervals and days, one that ends as another starts, and unusable times.
    rows = [(0, 200_000.0), (20, 5.0), (25, 1.0), (25, None), (40, float("nan")), (40, -1.0), (172_805, 0.25), (199_999, 9.0),
            (200_005, float("inf"))]
    log = spark.createDataFrame([(at(s), t) for s, t in rows], "ts timestamp, exec_time double")
    start = int(START.timestamp()) * 1_000_000
    plain = plain_load([(start + s * 1_000_000, round(t * 1e6) if t and 0 < t < math.inf else 0) for s, t in rows])
    assert found_load(operators.server_load(log)) == plain


def test_load_at_the_edges_of_intervals(spark):
    # Made-up requests: starts and ends on the edges of intervals, a busy moment, missing times, and intervals in which nothing runs.
    draw = random.Random(3)
    rows = [(float(draw.randrange(0, 120, 5)), draw.choice([5.0, 10.0, 20.0, 0.0, 1e-7, None])) for _ in range(60)]
    rows += [(30.0, 10.0)] * 40 + [(300.0, None), (400.0, 20.0), (420.0, 0.0), (-5.0, 5.0)]
    log = spark.createDataFrame([(at(s), t) for s, t in rows] + [(None, 3.0)], "ts timestamp, exec_time double").repartition(5)
    start = int(START.timestamp()) * 1_000_000
    plain = plain_load([(start + round(s * 1_000_000), round((t or 0) * 1e6)) for s, t in rows])
    assert found_load(operators.server_load(log)) == plain
    assert operators.server_load(log.where("ts is null")).count() == 0


def test_load_shuffles_moments_once(spark, sf_tiny):
    spark.conf.set("spark.sql.adaptive.enabled", "false")     # such a plan shows a shared shuffle once
    try:
        plan = traffic.server_load(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("Exchange hashpartitioning(at#") == 1


def plain_related(rows, top: int) -> dict:
    """The best partners of every page, from (client, URL) pairs."""
    clients = defaultdict(set)
    for ip, url in rows:
        if ip is not None and url is not None:
            clients[url.split("?")[0]].add(ip)
    found = defaultdict(list)
    for a, b in permutations(clients, 2):
        common = len(clients[a] & clients[b])
        if common:
            found[a].append((-common / len(clients[a] | clients[b]), -common, b))
    return {(a, i): (b, -common, pytest.approx(-share)) for a, best in found.items()
            for i, (share, common, b) in enumerate(sorted(best)[:top], 1)}


@pytest.mark.parametrize("wide", [1, 4, 12, 1000])
def test_related_pages_with_crawlers(spark, wide):
    # Made-up requests: two crawlers, one that skips every third page, readers of few pages, pages of one client.
    draw = random.Random(wide)
    rows = [("crawler", f"/{i}") for i in range(60)] + [("bot", f"/{i}?q={i}") for i in range(60) if i % 3]
    rows += [(f"reader{draw.randrange(40)}", f"/{int(draw.triangular(0, 45, 5))}") for _ in range(200)]
    rows += [("alone", "/alone"), ("two", "/a"), ("two", "/A"), ("two", ""), (None, "/1"), ("reader1", None), ("two", "/a?x")]
    log = spark.createDataFrame(rows, "ip string, url string").repartition(5)
    found = {(r[0], r[1]): tuple(r)[2:] for r in operators.related_pages(log, top=3, wide=wide).collect()}
    assert found == plain_related(rows, 3)
    assert operators.related_pages(log.where("false")).count() == 0

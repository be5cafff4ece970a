"""Results stay whole when one key holds a third of all rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from meridian.functions.grid import DEFAULT_GRID as G
from meridian.operators import text, trips, weblog


def test_hot_word_and_hot_client(spark):
    rng = random.Random(11)
    # Made-up corpus and log: one word and one client make up a third of the rows.
    lines = [("o " * 3 + f"w{rng.randrange(500)} w{rng.randrange(500)}").strip() for _ in range(3000)]
    corpus = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").repartition(12)
    got = {r["word"]: r["frequency"] for r in text.word_frequency(corpus).collect()}
    assert got == dict(Counter(w for s in lines for w in s.split()))

    base = dt.datetime(2016, 12, 6, 8, 0, 0)
    rows = [(base + dt.timedelta(seconds=rng.randrange(600)),
             "10.40.3.17" if i % 3 == 0 else f"10.0.{rng.randrange(4)}.{rng.randrange(256)}",
             "/health" if i % 3 == 0 else "/", 0.01 * (i % 7)) for i in range(6000)]
    log = spark.createDataFrame(rows, "ts timestamp, ip string, url string, exec_time double")
    index = {(r["interval_start"], r["url"]): list(r["ips"])
             for r in weblog.client_index(log.repartition(9)).collect()}
    expected: dict = {}
    for ts, ip, url, _ in rows:
        start = ts.replace(second=ts.second - ts.second % 10)
        expected.setdefault((start, url), set()).add(ip)
    assert index == {k: sorted(v) for k, v in expected.items()}
    assert weblog.count_clients(log).first()[0] == len({r[1] for r in rows})


def test_hot_cell(spark):
    rng = random.Random(5)
    lat, lon = (G.max_lat - 160.5 * G.lat_delta, G.min_lon + 155.5 * G.lon_delta)
    t = dt.datetime(2013, 1, 7, 8, 0)
    # Made-up trips: a third start and end in one busy cell.
    rows = []
    for i in range(3000):
        r, c = (160, 155) if i % 3 == 0 else (150 + rng.randrange(20), 150 + rng.randrange(20))
        a = (G.max_lat - (r + 0.5) * G.lat_delta, G.min_lon + (c + 0.5) * G.lon_delta)
        rows.append((t, 300, a[0], a[1], lat, lon, 10.0 + i % 5, 1.0))
    df = spark.createDataFrame(rows, (
        "pickup_datetime timestamp, trip_time_in_secs int, pickup_latitude double, "
        "pickup_longitude double, dropoff_latitude double, dropoff_longitude double, "
        "fare_amount double, tip_amount double")).repartition(7)
    density = {(r["grid_row"], r["grid_col"]): r["pickups"]
               for r in trips.pickup_density(df).collect()}
    assert density[(160, 155)] >= 1000 and sum(density.values()) == 3000
    areas = {(r["grid_row"], r["grid_col"]): r for r in trips.area_profitability(df).collect()}
    assert areas[(160, 155)]["empty_taxis"] == 3000
    assert areas[(160, 155)]["num_trips"] == density[(160, 155)]
    assert df.agg(F.count("*")).first()[0] == 3000

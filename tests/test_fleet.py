"""Jobs that follow taxis through the day, against plain Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from meridian.functions.grid import DEFAULT_GRID as G
from meridian.operators import availability, shifts
from meridian.operators.percentiles import exact_percentiles
from meridian.plans import fleet
from tests.plain_trips import EPOCH, Trip, in_bounds, plain_trips, usable

MINUTE = 60_000_000


def by_taxi(trips: list[Trip]) -> dict[str, list[Trip]]:
    found = defaultdict(list)
    for t in trips:
        found[t.medallion].append(t)
    return found


def plain_waits(trips: list[Trip]) -> dict:
    waits = defaultdict(list)
    for own in by_taxi(trips).values():
        for t in own:
            later = [o.pickup - t.dropoff for o in own if o.trip_id != t.trip_id and o.pickup >= t.dropoff]
            if later and min(later) <= 60 * MINUTE and usable(t.end):
                waits[(t.dropoff // (60 * MINUTE) % 24, *t.end)].append(min(later) / MINUTE)
    return {k: (len(v), median(v)) for k, v in waits.items()}


def plain_recent(trips: list[Trip]) -> dict:
    step, paid, empty = 15 * MINUTE, defaultdict(list), defaultdict(int)
    for t in trips:
        if t.revenue > 0:
            paid[((t.dropoff // step + 1) * step, *t.start)].append(t.revenue)
    for own in by_taxi(trips).values():
        for tick in {(t.dropoff // step + n) * step for t in own for n in (1, 2)}:
            before = [(t.dropoff, t.trip_id, t) for t in own if t.dropoff < tick]
            if before:
                at, _, last = max(before)
                if at >= tick - 30 * MINUTE and not any(
                        at <= o.pickup < tick for o in own if o.trip_id != last.trip_id):
                    empty[(tick, *last.end)] += 1
    return {k: (median(v), empty[k], median(v) / empty[k]) for k, v in paid.items() if empty[k]}


def found_waits(df) -> dict:
    return {(r["hour"], r["grid_row"], r["grid_col"]): (r["num_waits"], r["median_wait"]) for r in df.collect()}


def found_recent(df) -> dict:
    rows = df.withColumn("t", F.unix_micros("t")).collect()
    return {tuple(r)[:3]: tuple(r)[3:] for r in rows}


def same(found: dict, expected: dict) -> None:
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == tuple(v if v is None else pytest.approx(v, rel=1e-9) for v in values), key


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_jobs_equal_plain_versions(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    trips = plain_trips(base_dir)
    expected = plain_waits(trips)
    assert expected
    same(found_waits(fleet.taxi_waiting_times(spark, base_dir)), expected)
    same(found_recent(fleet.recent_area_profitability(spark, base_dir)), plain_recent(in_bounds(trips)))


def made_up(spark, trips):
    """Trips of (id, taxi, start, end) in minutes, all from cell (150, 150) to (160, 160)."""
    (a, b), (c, d) = [(G.max_lat - (i + 0.5) * G.lat_delta, G.min_lon + (i + 0.5) * G.lon_delta) for i in (150, 160)]
    start = EPOCH + dt.timedelta(days=15712)
    rows = [(i, taxi, start + dt.timedelta(minutes=p), start + dt.timedelta(minutes=q), a, b, c, d, 10.0, float(i))
            for i, taxi, p, q in trips]
    plain = [Trip(r[0], r[1], "", *((t - EPOCH) // dt.timedelta(microseconds=1) for t in r[2:4]), (150, 150), (160, 160),
                  10.0 + r[0], None) for r in rows]
    df = spark.createDataFrame(rows * 2, (      # every row has a copy
        "trip_id long, medallion string, pickup_datetime timestamp, dropoff_datetime timestamp, pickup_latitude double, "
        "pickup_longitude double, dropoff_latitude double, dropoff_longitude double, fare_amount double, tip_amount double"))
    return df.repartition(3), plain


def test_overlapping_and_coinciding_trips(spark):
    trips = [
        (1, "overlap", 0, 50), (2, "overlap", 10, 20), (3, "overlap", 55, 70),
        (4, "no length", 30, 30), (5, "no length", 40, 41),
        (6, "backwards", 90, 80), (7, "backwards", 100, 110),
        (8, "ends together", 0, 20), (9, "ends together", 5, 20), (10, "ends together", 80, 90),
        (11, "at once", 0, 15), (12, "at once", 15, 30), (13, "at once", 15, 45),
        (14, "an hour", 300, 350), (15, "an hour", 410, 420), (16, "an hour", 480.5, 500),
        (17, "over a slice", 340, 359), (18, "over a slice", 419, 430),
    ] + [(100 + i, "busy", 20 * i, 20 * i + 7 * (i % 4)) for i in range(200)]
    df, plain = made_up(spark, trips)
    same(found_waits(availability.waiting_times(df)), plain_waits(plain))
    same(found_recent(availability.recent_profitability(df)), plain_recent(plain))


def test_percentiles_of_a_large_group(spark):
    rows = [("hot", float(i % 997)) for i in range(6000)] + [("two", 1.0), ("two", 4.0), (None, 3.0), ("none", None),
                                                             ("none", float("nan"))]
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    found = {r["k"]: (r["p50"], r["p95"]) for r in exact_percentiles(df, ["k"], "v", {"p50": 50, "p95": 95}).collect()}
    expected = df.groupBy("k").agg(F.percentile(F.when(~F.isnan("v"), F.col("v")), F.lit([0.5, 0.95]))).where("k is null or k <> 'none'")
    assert found.keys() == {"hot", "two", None}
    same(found, {k: tuple(v) for k, v in expected.collect()})


def plain_shifts(trips: list[Trip]) -> dict:
    drivers, found = defaultdict(list), {}
    for t in sorted((t for t in trips if t.dropoff >= t.pickup), key=lambda t: (t.pickup, t.trip_id)):
        shifts = drivers[t.hack_license]
        if not shifts or t.pickup > max(o.dropoff for s in shifts for o in s) + 240 * MINUTE:
            shifts.append([])
        shifts[-1].append(t)
    for driver, shifts in drivers.items():
        for s in shifts:
            end, busy, reached = max(t.dropoff for t in s), 0, 0
            for t in s:
                busy += max(0, t.dropoff - max(t.pickup, reached))
                reached = max(reached, t.dropoff)
            hours, revenue = (end - s[0].pickup) / (60 * MINUTE), sum(t.revenue for t in s if t.revenue > 0)
            found[driver, s[0].pickup] = (end, len(s), revenue, revenue / hours if hours else None,
                                          busy / (60 * MINUTE) / hours if hours else None)
    return found


def found_shifts(df) -> dict:
    rows = df.withColumns({c: F.unix_micros(c) for c in ("shift_start", "shift_end")}).collect()
    return {tuple(r)[:2]: tuple(r)[2:] for r in rows}


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_shifts_equal_plain_version(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    same(found_shifts(fleet.driver_shifts(spark, base_dir)), plain_shifts(plain_trips(base_dir)))


def test_shifts_end_after_more_than_four_hours(spark):
    trips = [(1, "exact", 0, 10), (2, "exact", 250, 260), (3, "later", 0, 10), (4, "later", 250.01, 260),
             (5, "long trip", 0, 700), (6, "long trip", 30, 40), (7, "long trip", 900, 910), (8, "no length", 5, 5),
             (9, "backwards", 50, 40)] + [(100 + i, "hot", 37 * i, 37 * i + 50) for i in range(400)]
    df, plain = made_up(spark, trips)
    found = found_shifts(shifts.driver_shifts(df.withColumn("hack_license", F.col("medallion"))))
    same(found, plain_shifts([t._replace(hack_license=t.medallion) for t in plain]))
    assert len([k for k in found if k[0] == "exact"]) == 1 and len([k for k in found if k[0] == "later"]) == 2

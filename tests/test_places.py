"""Stands, forecasts, routes and advice: stated error bounds and reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from meridian.functions.grid import DEFAULT_GRID as G
from meridian.operators import forecast, stands, zones
from meridian.plans import places
from tests.duckdb_compare import assert_same
from tests.plain_trips import cell, in_bounds, plain_trips, usable

CASES = [(places.busiest_routes, places.BUSIEST_ROUTES_DUCKDB), (places.next_area_advice, places.NEXT_AREA_ADVICE_DUCKDB)]
DAY = 86_400_000_000


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    base_dir = request.getfixturevalue(scale)
    assert_same(job(spark, base_dir), sql, base_dir)


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_stands_lie_amid_their_pickups(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    rows = pq.read_table(os.path.join(base_dir, "trips.parquet")).to_pylist()
    points = [((G.max_lat - r["pickup_latitude"]) / G.lat_delta, (r["pickup_longitude"] - G.min_lon) / G.lon_delta)
              for r in rows if usable(cell(r["pickup_latitude"], r["pickup_longitude"]))
              and usable(cell(r["dropoff_latitude"], r["dropoff_longitude"]))]
    found = places.taxi_stands(spark, base_dir).orderBy("stand").collect()
    centres = [((G.max_lat - r["latitude"]) / G.lat_delta, (r["longitude"] - G.min_lon) / G.lon_delta) for r in found]
    served, total = {i: [] for i in range(len(centres))}, 0.0
    for p in points:
        near = min(range(len(centres)), key=lambda i: math.dist(p, centres[i]))
        served[near].append(p)
        total += math.dist(p, centres[near]) ** 2

    def mean(of):
        return tuple(sum(c) / len(of) for c in zip(*of))

    assert [r["stand"] for r in found] == list(range(1, 11))
    assert [r["pickups"] for r in found] == sorted((len(s) for s in served.values()), reverse=True)
    assert all(math.dist(mean(served[i]), c) <= 0.1 for i, c in enumerate(centres))
    assert total <= 0.5 * sum(math.dist(p, mean(points)) ** 2 for p in points)


def test_fewer_positions_than_stands(spark):
    points = spark.createDataFrame([(1.0, 1.0, 5), (1.0, 2.0, 1), (7.0, 7.0, 2)], "y double, x double, n long")
    assert sorted(stands.cluster(points, 10, [], 0.05)) == [(1.0, 1.0, 5), (1.0, 2.0, 1), (7.0, 7.0, 2)]
    assert stands.cluster(points.limit(0), 10, [], 0.05) == []


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_forecast_is_as_good_as_the_mean(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    trips = in_bounds(plain_trips(base_dir))
    last, first = (of(t.pickup // DAY for t in trips) for of in (max, min))
    counts = Counter((*t.start, t.pickup // (DAY // 24) % 24, t.pickup // DAY == last) for t in trips)
    found = places.pickup_forecast(spark, base_dir).collect()
    cells = {t.start for t in trips if t.pickup // DAY < last}
    assert sorted((r["grid_row"], r["grid_col"], r["hour"]) for r in found) == sorted((*c, h) for c in cells for h in range(24))
    assert all(r["pickups"] == counts[(*r[:3], True)] and r["forecast"] >= 0 for r in found)
    error = sum((r["forecast"] - r["pickups"]) ** 2 for r in found)
    assert error <= 1.05 * sum((counts[(*r[:3], False)] / (last - first) - r["pickups"]) ** 2 for r in found)


def test_forecast_without_earlier_days(spark, sf_small):
    trips = places.taxi.trip_table(spark, sf_small, ["trip_id"])
    assert forecast.pickup_forecast(trips.limit(0)).count() == 0
    assert forecast.pickup_forecast(trips.where("date(pickup_datetime) = '2013-01-07'")).count() == 0


def test_places_print_the_shortest_exact_numbers(spark, sf_small):
    found = {(r["grid_row"], r["grid_col"]): r for r in places.profitable_cell_places(spark, sf_small).collect()}
    areas = places.taxi.area_profitability(spark, sf_small).select("grid_row", "grid_col").distinct().collect()
    assert found.keys() == {tuple(a) for a in areas} and found
    for (row, col), place in found.items():
        lat, lon = 41.47718278 - (row * 0.004491556), -74.916578 + (col * 0.005986)
        assert (place["latitude"], place["longitude"]) == (lat, lon)
        assert place["map_link"].endswith(f"query={lat!r},{lon!r}")     # Python prints the fewest digits
    cell = zones.cell_places(spark, spark.createDataFrame([(176, 185)], "grid_row int, grid_col int")).first()
    assert cell["map_link"].endswith("query=40.686668924,-73.809168")


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_shared_rides_pair_neighbours(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    times = defaultdict(list)
    for t in in_bounds(plain_trips(base_dir)):
        times[(*t.start, *t.end)].append(t.pickup)
    expected = {}
    for route, pickups in times.items():
        pickups, i, saved = sorted(pickups), 0, 0
        while i + 1 < len(pickups):
            pair = pickups[i + 1] - pickups[i] <= 300_000_000
            saved, i = saved + pair, i + 1 + pair
        expected[route] = (len(pickups), saved)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in places.shared_rides(spark, base_dir).collect()} == expected


@pytest.mark.parametrize("scale", ["sf_small", "odd_dir"])
def test_outlook_equals_plain_version(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    leaving = defaultdict(list)
    for t in in_bounds(plain_trips(base_dir)):
        if t.seconds is not None and t.seconds > 60 and t.revenue > 0:
            leaving[t.start].append(t)
    ahead = {}
    for _ in range(10):
        ahead = {c: sum(t.revenue + ahead.get(t.end, 0) for t in trips) / len(trips) for c, trips in leaving.items()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in places.area_outlook(spark, base_dir).collect()}
    assert found.keys() == leaving.keys()
    for cell_, trips in leaving.items():
        first = sum(t.revenue for t in trips) / len(trips)
        assert found[cell_] == pytest.approx((len(trips), first, ahead[cell_]))

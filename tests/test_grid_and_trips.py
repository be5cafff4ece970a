"""Grid cells, landmarks and area profitability, on small made-up trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meridian.functions.grid import DEFAULT_GRID as G
from meridian.operators import trips, zones
from meridian.plans import taxi

GOLDEN = [(40.7580, -73.9855, 160, 155), (40.6413, -73.7781, 186, 190), (41.0, -74.0, 106, 153),
          (40.5, -74.5, 217, 69), (41.4, -73.2, 17, 286), (40.75, -73.95, 161, 161)]

# Made-up landmarks: two far apart, and two with cells midway between them.
LANDMARKS = [(1, "Mill", 50, 60), (2, "Quay", 80, 74), (3, "Gate", 120, 200), (4, "Tower", 126, 204)]


def landmarks(spark, rows=LANDMARKS):
    return spark.createDataFrame(rows, "ordinal int, name string, grid_row int, grid_col int")


def test_golden_cells(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in GOLDEN], "lat double, lon double")
    row, col = G.cell("lat", "lon")
    got = [tuple(r) for r in df.select(row, col).collect()]
    assert got == [(r, c) for _, _, r, c in GOLDEN]


def test_cells_of_bad_positions(spark):
    df = spark.createDataFrame([(0.0, 0.0), (None, -73.9), (40.7, None), (float("nan"), -73.9),
                                (41.4772, -74.9166), (41.48, -74.92)], "lat double, lon double")
    row, col = G.cell("lat", "lon")
    got = [tuple(r) for r in df.select(row, col).collect()]
    assert got[0][0] == 9234
    assert got[1:4] == [(None, None)] * 3
    assert got[4] == (0, 0) and got[5] == (0, 0)


def test_centres_round_trip(spark):
    cells = spark.range(0, 300).select(F.col("id").cast("int").alias("i"))
    row, col = G.cell(G.centre_lat("i"), G.centre_lon("i"))
    assert cells.where((row != F.col("i")) | (col != F.col("i"))).count() == 0


def test_map_link_digits_match_python(spark):
    links = zones.with_map_link(spark.range(0, 300).select(
        F.col("id").cast("int").alias("grid_row"), F.col("id").cast("int").alias("grid_col")))
    for r in links.collect():
        lat = G.max_lat - r["grid_row"] * G.lat_delta
        lon = G.min_lon + r["grid_col"] * G.lon_delta
        assert r["map_link"].endswith(f"query={lat:.4f},{lon:.4f}")


@pytest.mark.parametrize("cell,zone", [((80, 74), "Quay"), ((59, 60), "Mill"),
                                       ((60, 60), "Outros"), ((123, 202), "Gate")])
def test_nearest_landmark(spark, cell, zone):
    cells = spark.createDataFrame([cell], "grid_row int, grid_col int")
    assert zones.nearest_landmark(cells, landmarks(spark)).first()["zone"] == zone


def test_corner_of_a_landmark_cell(spark):
    cells = spark.createDataFrame([(50, 60)], "grid_row int, grid_col int")
    link = zones.with_map_link(cells).first()["map_link"]
    assert link.endswith("query=41.2526,-74.5574")


def test_tie_goes_to_lowest_ordinal(spark):
    reversed_list = [(5 - o, n, r, c) for o, n, r, c in LANDMARKS]
    cells = spark.createDataFrame([(123, 202)], "grid_row int, grid_col int")
    assert zones.nearest_landmark(cells, landmarks(spark, reversed_list)).first()["zone"] == "Tower"


def test_cell_zones_against_brute_force(spark):
    got = {(r["grid_row"], r["grid_col"]): r["zone"]
           for r in zones.cell_zones(spark, landmarks(spark)).collect()}
    assert len(got) == 299 * 299
    for (r, c), zone in list(got.items())[::97]:
        near = sorted((abs(r - lr) + abs(c - lc), o, n) for o, n, lr, lc in LANDMARKS)
        assert zone == (near[0][2] if near[0][0] < 10 else "Outros")


def centre(cell):
    r, c = cell
    return (G.max_lat - (r + 0.5) * G.lat_delta, G.min_lon + (c + 0.5) * G.lon_delta)


# Made-up trips between the centres of two cells.
A, B = centre((160, 155)), centre((186, 190))
T8 = dt.datetime(2013, 1, 7, 8, 15)


def sample_trips(spark):
    def trip(src, dst, secs, fare):
        return (T8, secs, src[0] if src else None, src[1] if src else None,
                dst[0] if dst else None, dst[1] if dst else None, float(fare), 0.0)
    rows = [trip(A, B, 600, 10), trip(A, B, 600, 12), trip(A, B, 600, 15), trip(A, B, 60, 100),
            trip(B, A, 600, 50), trip(B, A, 600, 50), trip(B, A, 600, 0),
            trip((0.0, 0.0), A, 600, 10), trip(A, None, 600, 10)]
    return spark.createDataFrame(rows, (
        "pickup_datetime timestamp, trip_time_in_secs int, pickup_latitude double, "
        "pickup_longitude double, dropoff_latitude double, dropoff_longitude double, "
        "fare_amount double, tip_amount double"))


def test_area_profitability_of_sample(spark):
    df = sample_trips(spark)
    assert trips.count_in_bounds(df).first()[0] == 7
    got = [tuple(r) for r in trips.area_profitability(df).collect()]
    assert got == [(8, 160, 155, 12.33, 3, 3, 4.11)]


def test_one_pass_matches_demand_join_supply(spark, odd_dir):
    df = taxi.trip_table(spark, odd_dir)
    prepared = trips.prepared_trips(df)
    joined = trips.match_supply(trips.demand(trips.valid_trips(prepared)), trips.supply(prepared))
    two_pass = trips.min_support(joined).select(
        *trips.AREA_KEYS, F.round("avg_revenue", 2).alias("avg_revenue"), "empty_taxis", "num_trips",
        F.round(F.col("avg_revenue") / F.col("empty_taxis"), 2).alias("profitability_index"))
    one_pass = trips.area_profitability(df)
    assert sorted(map(tuple, two_pass.collect())) == sorted(map(tuple, one_pass.collect()))


def test_density_sums_to_in_bounds(spark, odd_dir):
    density = taxi.pickup_density(spark, odd_dir).agg(F.sum("pickups")).first()[0]
    assert density == taxi.count_in_bounds(spark, odd_dir).first()[0]
    dense = taxi.pickup_density_map(spark, odd_dir)
    assert dense.count() == 90_000
    assert dense.agg(F.sum("pickups")).first()[0] == density


def test_surface_covers_viewport_for_hours_with_rows(spark, sf_small):
    areas = taxi.area_profitability(spark, sf_small)
    hours = {r["hour"] for r in areas.where(F.col("hour").isin(4, 8, 16, 22)).collect()}
    surf = taxi.profitability_surface(spark, sf_small)
    assert surf.count() == 5751 * len(hours)


def test_hourly_report_uses_one_area_table(spark, sf_small):
    report = taxi.hourly_report(spark, sf_small)
    hot = report.hotspots.collect()
    assert {r["hour"] for r in hot} <= {4, 8, 16, 22}
    assert all(1 <= r["rank"] <= 5 for r in hot)
    assert report.surface.count() > 0
    report.areas.unpersist()


def test_read_trip_csv_selects_by_name(spark, scratch_dir):
    path = f"{scratch_dir}/trips.csv"
    with open(path, "w") as f:
        f.write("tip_amount,medallion,pickup_datetime,trip_time_in_secs,fare_amount,"
                "dropoff_longitude,dropoff_latitude,pickup_longitude,pickup_latitude\n")
        f.write("1.5,abc,2013-01-07 08:15:00,600,10,-73.9,40.7,-73.98,40.75\n")
        f.write("x,abc,2013-01-07 09:00:00,n/a,7,,40.7,-73.98,40.75\n")
    out = f"{scratch_dir}/trips_parquet"
    taxi.convert_trip_files(spark, path, out)
    rows = spark.read.parquet(out).collect()
    assert rows[0]["tip_amount"] == 1.5 and rows[0]["trip_time_in_secs"] == 600
    assert rows[1]["tip_amount"] is None and rows[1]["trip_time_in_secs"] is None
    assert rows[1]["dropoff_longitude"] is None and rows[1]["fare_amount"] == 7.0


def test_written_area_table_reads_back(spark, odd_dir, scratch_dir):
    out = f"{scratch_dir}/areas"
    taxi.write_area_profitability(spark, odd_dir, out)
    back = spark.read.parquet(out).select(*trips.AREA_KEYS, "avg_revenue", "empty_taxis",
                                          "num_trips", "profitability_index")
    assert sorted(map(tuple, back.collect())) == sorted(
        map(tuple, taxi.area_profitability(spark, odd_dir).collect()))


def test_amounts_that_are_no_numbers_or_very_large(spark):
    df = sample_trips(spark)
    odd = df.limit(1).select(*[F.lit(float("nan")).alias(c) if c == "fare_amount" else F.col(c) for c in df.columns])
    large = df.limit(1).withColumn("fare_amount", F.lit(1e30))
    got = trips.area_profitability(df.union(odd)).first()
    assert (got["avg_revenue"], got["num_trips"]) == (12.33, 3)
    assert trips.area_profitability(df.union(large)).first()["num_trips"] == 4


def test_csv_times_are_utc_in_any_session_zone(spark, scratch_dir):
    from meridian.sources.trips import TRIP_COLUMNS, read_trips_csv
    path = f"{scratch_dir}/trips.csv"
    with open(path, "w") as file:      # made-up trips
        file.write(",".join(TRIP_COLUMNS) + "\n" + "".join(
            f"{t},600,40.7,-73.9,40.7,-73.9,10,0\n" for t in ("2013-01-07 08:15:00", "2013-01-07 08:15:00+00:00")))
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        hours = [r[0] for r in trips.trip_features(trips.assign_cells(read_trips_csv(spark, path)))
                 .select("hour").collect()]
        assert hours == [8, 8]


def test_hotspots_leave_nothing_cached(spark, sf_tiny):
    taxi.hourly_hotspots(spark, sf_tiny).collect()
    assert "InMemory" not in taxi.area_profitability(spark, sf_tiny)._jdf.queryExecution().withCachedData().toString()


def test_full_precision_link(spark):
    from meridian.functions.grid import map_link
    df = spark.createDataFrame([(40.123456789, -73.98765432101)], "lat double, lon double")
    assert df.select(map_link("lat", "lon", None)).first()[0].endswith("query=40.123456789,-73.98765432101")

"""Taxi-grid jobs over ``trips`` and ``landmarks``.

The area-hour profitability table is the centre: demand and supply per cell
and pickup hour, the support filter and the profitability index. Reports
(hot spots, rankings, percentiles, rasters) are built from it. The
``*_DUCKDB`` constants state the same results in DuckDB SQL over views named
like the tables, for testing.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.grid import DEFAULT_GRID, Grid
from meridian.operators import surface, trips, zones
from meridian.sources.tables import read_table, write_table
from meridian.sources.trips import read_trips_csv, typed_trips

TRIPS = "trips"
LANDMARKS = "landmarks"
# Hours of day of the hot-spot report and the profitability surface.
REPORT_HOURS = (4, 8, 16, 22)
# The map viewport of the profitability surface, inclusive.
VIEW_ROWS = (130, 200)
VIEW_COLS = (130, 210)


def trip_table(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The eight typed trip columns, plus ``keep`` columns carried unchanged."""
    return typed_trips(read_table(spark, base_dir, TRIPS), keep)


def landmark_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landmark list: ordinal (tie-break order), name and grid cell."""
    return read_table(spark, base_dir, LANDMARKS, ["ordinal", "name", "grid_row", "grid_col"])


def load_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight trip columns the taxi jobs use, with declared types."""
    return trip_table(spark, base_dir)


def convert_trip_files(spark: SparkSession, csv_path: str, out_path: str) -> None:
    """Read trip CSV files with a header, type the used columns, write them as Parquet."""
    write_table(read_trips_csv(spark, csv_path), out_path)


def trip_cells(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``trip_id, p_row, p_col, d_row, d_col``: pickup and drop-off cells of every trip row."""
    cells = trips.assign_cells(trip_table(spark, base_dir, ["trip_id"]), grid)
    return cells.select("trip_id", "p_row", "p_col", "d_row", "d_col")


def trip_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """``trip_id, hour, total_profit``: UTC pickup hour and fare plus tip of every trip row."""
    features = trips.trip_features(trip_table(spark, base_dir, ["trip_id"]))
    return features.select("trip_id", "hour", "total_profit")


_TRIP_OUT = ["trip_id", "p_row", "p_col", "d_row", "d_col", "hour", "trip_time_in_secs",
             "total_profit"]


def in_bounds_trips(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Trips with both cells inside the usable grid, with cells, hour, duration and profit."""
    return trips.prepared_trips(trip_table(spark, base_dir, ["trip_id"]), grid).select(*_TRIP_OUT)


def valid_trips(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """In-bounds trips longer than a minute with a positive fare plus tip."""
    prepared = trips.prepared_trips(trip_table(spark, base_dir, ["trip_id"]), grid)
    return trips.valid_trips(prepared).select(*_TRIP_OUT)


def count_in_bounds(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``in_bounds``: the number of trip rows with both cells inside the usable grid."""
    return trips.count_in_bounds(trip_table(spark, base_dir), grid)


def pickup_density(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``grid_row, grid_col, pickups``: in-bounds pickups per occupied cell, all hours."""
    return trips.pickup_density(trip_table(spark, base_dir), grid)


def pickup_density_map(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Every cell of the full grid with its pickups and ``ln(1 + pickups)``."""
    return surface.density_map(spark, pickup_density(spark, base_dir, grid), grid)


def area_demand(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``hour, grid_row, grid_col, avg_revenue, num_trips`` of valid trips per pickup cell."""
    prepared = trips.prepared_trips(trip_table(spark, base_dir), grid)
    return trips.demand(trips.valid_trips(prepared))


def area_supply(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``hour, grid_row, grid_col, empty_taxis``: in-bounds drop-offs per cell and pickup hour."""
    return trips.supply(trips.prepared_trips(trip_table(spark, base_dir), grid))


def area_profitability(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID,
                       digits: int | None = 2, cache: bool = False) -> DataFrame:
    """The area-hour table; ``cache`` keeps it for repeated reports."""
    areas = trips.area_profitability(trip_table(spark, base_dir), grid, digits=digits)
    return areas.cache() if cache else areas


def write_area_profitability(spark: SparkSession, base_dir: str, out_path: str,
                             grid: Grid = DEFAULT_GRID) -> None:
    """Compute the area-hour table from the trips table and write it as Parquet, by hour."""
    areas = area_profitability(spark, base_dir, grid)
    areas.write.mode("overwrite").partitionBy("hour").parquet(out_path)


def area_profitability_zones(spark: SparkSession, base_dir: str,
                             grid: Grid = DEFAULT_GRID) -> DataFrame:
    """The area-hour table with ``zone_data``: nearest landmark and map link, bar-joined."""
    areas = area_profitability(spark, base_dir, grid)
    return zones.with_zone_data(areas, landmark_table(spark, base_dir), grid)


def top_areas_per_hour(spark: SparkSession, base_dir: str, k: int = 5,
                       hours: tuple[int, ...] | None = None,
                       areas: DataFrame | None = None) -> DataFrame:
    """The ``k`` best cells of every hour (or of ``hours``) by the rounded index."""
    areas = areas if areas is not None else area_profitability(spark, base_dir)
    if hours is not None:
        areas = trips.at_hours(areas, hours)
    return trips.top_areas_per_hour(areas, k)


def top_areas_overall(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best area-hours of the day by the unrounded index."""
    return trips.top_areas(area_profitability(spark, base_dir, digits=None), k)


def cell_zones(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Zone, north-west corner and map link of every usable cell."""
    return zones.cell_zones(spark, landmark_table(spark, base_dir), grid)


INDEX_PERCENTILES = {"p99": 99.0, "p995": 99.5}


def hourly_index_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    """``hour, p99, p995``: exact percentiles of each hour's rounded index."""
    return surface.hourly_percentile(area_profitability(spark, base_dir), "profitability_index",
                                     INDEX_PERCENTILES)


def approx_hourly_index_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    """``hour, p995_estimate``: approximate 99.5th percentile of each hour's index."""
    return surface.approx_hourly_percentile(area_profitability(spark, base_dir),
                                            "profitability_index", 99.5, "p995_estimate")


def profitability_surface(spark: SparkSession, base_dir: str,
                          hours: tuple[int, ...] = REPORT_HOURS,
                          areas: DataFrame | None = None, fill: float | None = 0.0) -> DataFrame:
    """Viewport raster of the index for each report hour with rows, and the hour's colour cap.

    Cells without an area-hour get ``fill``. The cap is the hour's 99.5th
    percentile over the whole grid, taken before filling and cropping.
    """
    areas = areas if areas is not None else area_profitability(spark, base_dir)
    return surface.hourly_rasters(trips.at_hours(areas, hours), "profitability_index",
                                  VIEW_ROWS, VIEW_COLS, fill, cap=("index_cap", 99.5))


def profitability_surface_masked(spark: SparkSession, base_dir: str,
                                 hours: tuple[int, ...] = REPORT_HOURS) -> DataFrame:
    """The viewport surface with null where a cell has no area-hour, for blank heat-map cells."""
    return profitability_surface(spark, base_dir, hours, fill=None)


def profitability_surface_zero_masked(spark: SparkSession, base_dir: str,
                                      hours: tuple[int, ...] = REPORT_HOURS) -> DataFrame:
    """The viewport surface with null in every cell whose index is 0, be it absent or earned nothing."""
    return profitability_surface(spark, base_dir, hours).withColumn(
        "profitability_index", F.nullif("profitability_index", F.lit(0.0)))


def pickup_density_by_hour(spark: SparkSession, base_dir: str,
                           grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``hour, grid_row, grid_col, pickups``: in-bounds pickups per cell and UTC pickup hour."""
    return trips.pickup_density_by_hour(trip_table(spark, base_dir), grid)


class HourlyReport(NamedTuple):
    """The hot-spot table and the profitability surface of the report hours.

    ``areas`` is the cached area-hour table both are built from; call
    ``areas.unpersist()`` once both have been written.
    """
    hotspots: DataFrame
    surface: DataFrame
    areas: DataFrame


def hourly_report(spark: SparkSession, base_dir: str, hours: tuple[int, ...] = REPORT_HOURS,
                  k: int = 5, grid: Grid = DEFAULT_GRID) -> HourlyReport:
    """Hot-spot table and profitability surface of the report hours, from one cached area table."""
    areas = area_profitability(spark, base_dir, grid, cache=True)
    return HourlyReport(hourly_hotspots(spark, base_dir, hours, k, grid, areas),
                        profitability_surface(spark, base_dir, hours, areas), areas)


def hourly_hotspots(spark: SparkSession, base_dir: str, hours: tuple[int, ...] = REPORT_HOURS,
                    k: int = 5, grid: Grid = DEFAULT_GRID, areas: DataFrame | None = None) -> DataFrame:
    """The ``k`` most profitable cells at each report hour, with zone and map link."""
    areas = areas if areas is not None else area_profitability(spark, base_dir, grid)
    top = top_areas_per_hour(spark, base_dir, k, hours, areas)
    labelled = zones.with_map_link(zones.nearest_landmark(top, landmark_table(spark, base_dir)), grid)
    return labelled.select("hour", "rank", "grid_row", "grid_col", "avg_revenue", "empty_taxis",
                           "num_trips", "profitability_index", "zone", "map_link")


# DuckDB statements of the same results, over views named like the tables.
_CELLS_DUCKDB = """
SELECT *,
  CASE WHEN isfinite(pickup_latitude) AND isfinite(pickup_longitude)
       THEN trunc((41.47718278e0 - pickup_latitude) / 0.004491556e0)::INTEGER END AS p_row,
  CASE WHEN isfinite(pickup_latitude) AND isfinite(pickup_longitude)
       THEN trunc((pickup_longitude - -74.916578e0) / 0.005986e0)::INTEGER END AS p_col,
  CASE WHEN isfinite(dropoff_latitude) AND isfinite(dropoff_longitude)
       THEN trunc((41.47718278e0 - dropoff_latitude) / 0.004491556e0)::INTEGER END AS d_row,
  CASE WHEN isfinite(dropoff_latitude) AND isfinite(dropoff_longitude)
       THEN trunc((dropoff_longitude - -74.916578e0) / 0.005986e0)::INTEGER END AS d_col,
  ((epoch_us(pickup_datetime) // 3600000000) % 24)::INTEGER AS hour,
  fare_amount + tip_amount AS total_profit
FROM trips
"""

_IN_BOUNDS_DUCKDB = f"""
SELECT * FROM ({_CELLS_DUCKDB})
WHERE p_row BETWEEN 1 AND 299 AND p_col BETWEEN 1 AND 299
  AND d_row BETWEEN 1 AND 299 AND d_col BETWEEN 1 AND 299
"""

_ROUND2 = "round(({x})::VARCHAR::DECIMAL(38,20), 2)::DOUBLE"
_MEAN = "sum(round(total_profit * 1e6)::BIGINT)::DOUBLE / 1e6 / count(*)"


def _areas_duckdb(rounded: bool) -> str:
    revenue = "revenue"
    index = "revenue / empty_taxis"
    if rounded:
        revenue, index = _ROUND2.replace("{x}", revenue), _ROUND2.replace("{x}", index)
    return f"""
SELECT d.hour, d.grid_row, d.grid_col, {revenue} AS avg_revenue, s.empty_taxis, d.num_trips,
       {index} AS profitability_index
FROM (SELECT hour, p_row AS grid_row, p_col AS grid_col, {_MEAN} AS revenue, count(*)::BIGINT AS num_trips
      FROM ({_IN_BOUNDS_DUCKDB}) WHERE trip_time_in_secs > 60 AND total_profit > 0 GROUP BY 1, 2, 3) d
JOIN (SELECT hour, d_row AS grid_row, d_col AS grid_col, count(*)::BIGINT AS empty_taxis
      FROM ({_IN_BOUNDS_DUCKDB}) GROUP BY 1, 2, 3) s
  USING (hour, grid_row, grid_col)
WHERE d.num_trips >= 3 AND s.empty_taxis >= 3
"""


AREA_PROFITABILITY_DUCKDB = _areas_duckdb(True)

COUNT_IN_BOUNDS_DUCKDB = f"SELECT count(*)::BIGINT AS in_bounds FROM ({_IN_BOUNDS_DUCKDB})"

PICKUP_DENSITY_DUCKDB = f"""
SELECT p_row AS grid_row, p_col AS grid_col, count(*)::BIGINT AS pickups
FROM ({_IN_BOUNDS_DUCKDB}) GROUP BY 1, 2
"""

AREA_DEMAND_DUCKDB = f"""
SELECT hour, p_row AS grid_row, p_col AS grid_col, {_MEAN} AS avg_revenue, count(*)::BIGINT AS num_trips
FROM ({_IN_BOUNDS_DUCKDB}) WHERE trip_time_in_secs > 60 AND total_profit > 0 GROUP BY 1, 2, 3
"""

AREA_SUPPLY_DUCKDB = f"""
SELECT hour, d_row AS grid_row, d_col AS grid_col, count(*)::BIGINT AS empty_taxis
FROM ({_IN_BOUNDS_DUCKDB}) GROUP BY 1, 2, 3
"""

TRIP_CELLS_DUCKDB = f"SELECT trip_id, p_row, p_col, d_row, d_col FROM ({_CELLS_DUCKDB})"
TRIP_FEATURES_DUCKDB = f"SELECT trip_id, hour, total_profit FROM ({_CELLS_DUCKDB})"
IN_BOUNDS_TRIPS_DUCKDB = (f"SELECT trip_id, p_row, p_col, d_row, d_col, hour, trip_time_in_secs, "
                          f"total_profit FROM ({_IN_BOUNDS_DUCKDB})")
VALID_TRIPS_DUCKDB = IN_BOUNDS_TRIPS_DUCKDB + " WHERE trip_time_in_secs > 60 AND total_profit > 0"

TOP_AREAS_PER_HOUR_DUCKDB = f"""
SELECT hour, rank::INTEGER AS rank, grid_row, grid_col, avg_revenue, empty_taxis, num_trips,
       profitability_index
FROM (SELECT *, row_number() OVER (PARTITION BY hour
                                   ORDER BY profitability_index DESC, grid_row, grid_col) AS rank
      FROM ({AREA_PROFITABILITY_DUCKDB}))
WHERE rank <= 5
"""

TOP_AREAS_OVERALL_DUCKDB = f"""
SELECT rank::INTEGER AS rank, hour, grid_row, grid_col, avg_revenue, empty_taxis, num_trips,
       profitability_index
FROM (SELECT *, row_number() OVER (ORDER BY profitability_index DESC, hour, grid_row, grid_col) AS rank
      FROM ({_areas_duckdb(False)}))
WHERE rank <= 5
"""

HOURLY_INDEX_PERCENTILE_DUCKDB = f"""
SELECT hour, quantile_cont(profitability_index, 0.99) AS p99,
       quantile_cont(profitability_index, 0.995) AS p995
FROM ({AREA_PROFITABILITY_DUCKDB}) GROUP BY hour
"""

_ZONES_DUCKDB = """
SELECT r AS grid_row, c AS grid_col,
       coalesce((SELECT name FROM landmarks l
                 WHERE abs(l.grid_row - r) + abs(l.grid_col - c) < 10
                 ORDER BY abs(l.grid_row - r) + abs(l.grid_col - c), ordinal LIMIT 1), 'Outros') AS zone
FROM range(1, 300) t1(r), range(1, 300) t2(c)
"""

_LINK = ("'https://www.google.com/maps/search/?api=1&query=' || printf('%.4f', {lat}) || ',' "
         "|| printf('%.4f', {lon})")
_CORNER_LAT = "(41.47718278e0 - grid_row * 0.004491556e0)"
_CORNER_LON = "(-74.916578e0 + grid_col * 0.005986e0)"

CELL_ZONES_DUCKDB = f"""
SELECT grid_row::INTEGER AS grid_row, grid_col::INTEGER AS grid_col, zone,
       {_CORNER_LAT} AS corner_lat, {_CORNER_LON} AS corner_lon,
       {_LINK.format(lat=_CORNER_LAT, lon=_CORNER_LON)} AS map_link
FROM ({_ZONES_DUCKDB})
"""

HOURLY_HOTSPOTS_DUCKDB = f"""
SELECT t.hour, t.rank, t.grid_row, t.grid_col, t.avg_revenue, t.empty_taxis, t.num_trips,
       t.profitability_index, z.zone, z.map_link
FROM ({TOP_AREAS_PER_HOUR_DUCKDB}) t JOIN ({CELL_ZONES_DUCKDB}) z USING (grid_row, grid_col)
WHERE t.hour IN (4, 8, 16, 22)
"""

AREA_PROFITABILITY_ZONES_DUCKDB = f"""
SELECT a.*, z.zone || '|' || z.map_link AS zone_data
FROM ({AREA_PROFITABILITY_DUCKDB}) a JOIN ({CELL_ZONES_DUCKDB}) z USING (grid_row, grid_col)
"""

_SURFACE_DUCKDB = f"""
WITH a AS (SELECT * FROM ({AREA_PROFITABILITY_DUCKDB}) WHERE hour IN (4, 8, 16, 22)),
     caps AS (SELECT hour, quantile_cont(profitability_index, 0.995) AS index_cap FROM a GROUP BY hour)
SELECT caps.hour::INTEGER AS hour, r::INTEGER AS grid_row, c::INTEGER AS grid_col,
       {{value}} AS profitability_index, caps.index_cap
FROM caps, range(130, 201) t1(r), range(130, 211) t2(c)
LEFT JOIN a ON a.hour = caps.hour AND a.grid_row = r AND a.grid_col = c
"""
PROFITABILITY_SURFACE_DUCKDB = _SURFACE_DUCKDB.replace("{value}",
                                                      "coalesce(a.profitability_index, 0.0)")

PICKUP_DENSITY_MAP_DUCKDB = f"""
SELECT r::INTEGER AS grid_row, c::INTEGER AS grid_col, coalesce(d.pickups, 0)::BIGINT AS pickups,
       ln(1 + coalesce(d.pickups, 0)) AS log_pickups
FROM range(0, 300) t1(r), range(0, 300) t2(c)
LEFT JOIN ({PICKUP_DENSITY_DUCKDB}) d ON d.grid_row = r AND d.grid_col = c
"""

LOAD_TRIPS_DUCKDB = """
SELECT make_timestamp(epoch_us(pickup_datetime)) AS pickup_datetime, trip_time_in_secs,
       pickup_latitude, pickup_longitude, dropoff_latitude,
       dropoff_longitude, fare_amount, tip_amount FROM trips
"""

PROFITABILITY_SURFACE_ZERO_MASKED_DUCKDB = _SURFACE_DUCKDB.replace("{value}", "nullif(a.profitability_index, 0.0)")
PROFITABILITY_SURFACE_MASKED_DUCKDB = _SURFACE_DUCKDB.replace("{value}", "a.profitability_index")

PICKUP_DENSITY_BY_HOUR_DUCKDB = f"""
SELECT hour, p_row AS grid_row, p_col AS grid_col, count(*)::BIGINT AS pickups
FROM ({_IN_BOUNDS_DUCKDB}) GROUP BY 1, 2, 3
"""

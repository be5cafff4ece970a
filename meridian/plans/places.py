"""Jobs over ``trips`` about places: stands, routes, forecasts and advice for drivers.

The ``*_DUCKDB`` constants state the same results in DuckDB SQL over views
named like the tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.functions.grid import DEFAULT_GRID, Grid
from meridian.operators import forecast, routes, stands, zones
from meridian.plans import taxi


def taxi_stands(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Ten taxi stands, as close as possible to where passengers are picked up."""
    return stands.taxi_stands(spark, taxi.trip_table(spark, base_dir), grid=grid)


def pickup_forecast(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """The last day's pickups per area and hour beside what the days before let expect."""
    return forecast.pickup_forecast(taxi.trip_table(spark, base_dir, ["trip_id"]), grid)


def busiest_routes(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """The ten most travelled routes of every hour, with place names."""
    return routes.busiest_routes(taxi.trip_table(spark, base_dir, ["trip_id"]), taxi.landmark_table(spark, base_dir), grid=grid)


def next_area_advice(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Where to go after a drop-off: the most profitable area within reach."""
    return routes.next_area_advice(taxi.trip_table(spark, base_dir), grid)


def profitable_cell_places(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Exact corner and map link of every cell that is profitable at some hour."""
    return zones.cell_places(spark, taxi.area_profitability(spark, base_dir, grid), grid)


def shared_rides(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """How many trips of each route could be saved if passengers shared a taxi."""
    return routes.shared_rides(taxi.trip_table(spark, base_dir, ["trip_id"]), grid=grid)


def area_outlook(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """What a driver who starts in an area can expect to earn over the next ten trips."""
    return routes.area_outlook(taxi.trip_table(spark, base_dir, ["trip_id"]), grid=grid)


BUSIEST_ROUTES_DUCKDB = f"""
WITH t AS (SELECT DISTINCT trip_id, hour, p_row, p_col, d_row, d_col FROM ({taxi.IN_BOUNDS_TRIPS_DUCKDB})),
     n AS (SELECT hour, p_row, p_col, d_row, d_col, count(*) AS num_trips FROM t GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY num_trips DESC, p_row, p_col, d_row, d_col) AS rank FROM n)
SELECT hour, rank, p_row, p_col, d_row, d_col, num_trips, a.zone AS from_zone, b.zone AS to_zone
FROM r JOIN ({taxi.CELL_ZONES_DUCKDB}) a ON a.grid_row = p_row AND a.grid_col = p_col
JOIN ({taxi.CELL_ZONES_DUCKDB}) b ON b.grid_row = d_row AND b.grid_col = d_col WHERE rank <= 10
"""

NEXT_AREA_ADVICE_DUCKDB = f"""
WITH a AS ({taxi.AREA_PROFITABILITY_DUCKDB}), s AS ({taxi.AREA_SUPPLY_DUCKDB}),
     m AS (SELECT s.hour, s.grid_row, s.grid_col, a.grid_row AS next_row, a.grid_col AS next_col,
                  abs(s.grid_row - a.grid_row) + abs(s.grid_col - a.grid_col) AS distance, a.profitability_index
           FROM s LEFT JOIN a ON s.hour = a.hour AND abs(s.grid_row - a.grid_row) + abs(s.grid_col - a.grid_col) < 10)
SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY hour, grid_row, grid_col
                                           ORDER BY profitability_index DESC, distance, next_row, next_col) = 1
"""

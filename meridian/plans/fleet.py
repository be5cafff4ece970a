"""Jobs over ``trips`` that follow single taxis and drivers through the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.functions.grid import DEFAULT_GRID, Grid
from meridian.operators import availability, shifts
from meridian.plans.taxi import trip_table

_TAXI = ["trip_id", "medallion", "dropoff_datetime"]


def taxi_waiting_times(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """How long taxis wait for their next fare, by the cell and hour of the drop-off."""
    return availability.waiting_times(trip_table(spark, base_dir, _TAXI), grid)


def recent_area_profitability(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """What each area earns at every quarter hour, for each taxi that stands empty there."""
    return availability.recent_profitability(trip_table(spark, base_dir, _TAXI), grid)


def driver_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every driver's shifts with trips, revenue and the share of time with a passenger."""
    return shifts.driver_shifts(trip_table(spark, base_dir, ["trip_id", "hack_license", "dropoff_datetime"]))

"""Nearest-landmark zones of grid cells.

A landmark reaches the cells at Manhattan distance below ``radius``: a
diamond of at most ``2 r^2 - 2 r + 1`` cells (181 for ``r = 10``). Expanding
each landmark into its diamond with generators turns the nearest-landmark
search into an equi-join on the cell, with no theta or cross join; the
expansion grows with the landmark list, not with the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.grid import DEFAULT_GRID, MAP_SEARCH_URL, Grid, map_link, zone_data

# Zone name of cells that no landmark reaches ("others").
DEFAULT_ZONE = "Outros"


def landmark_reach(landmarks: DataFrame, radius: int = 10) -> DataFrame:
    """``grid_row, grid_col, ordinal, name, distance`` for every cell each landmark reaches."""
    span = radius - 1
    dr = F.explode(F.sequence(F.lit(-span), F.lit(span))).alias("dr")
    with_dr = landmarks.select("ordinal", "name", "grid_row", "grid_col", dr)
    rest = F.lit(span) - F.abs(F.col("dr"))
    dc = F.explode(F.sequence(-rest, rest)).alias("dc")
    cells = with_dr.select("*", dc)
    return cells.select(
        (F.col("grid_row") + F.col("dr")).alias("grid_row"),
        (F.col("grid_col") + F.col("dc")).alias("grid_col"),
        "ordinal", "name",
        (F.abs(F.col("dr")) + F.abs(F.col("dc"))).alias("distance"),
    )


def nearest_zones(landmarks: DataFrame, radius: int = 10) -> DataFrame:
    """``grid_row, grid_col, zone`` for the cells within reach of some landmark.

    The nearest landmark wins; equal distances go to the lowest ordinal.
    """
    return (landmark_reach(landmarks, radius)
            .groupBy("grid_row", "grid_col")
            .agg(F.min_by("name", F.struct("distance", "ordinal")).alias("zone")))


def nearest_landmark(cells: DataFrame, landmarks: DataFrame, radius: int = 10,
                     default: str = DEFAULT_ZONE) -> DataFrame:
    """Add ``zone`` to rows with ``grid_row, grid_col``; cells out of reach get ``default``."""
    zones = nearest_zones(landmarks, radius)
    return (cells.join(zones, ["grid_row", "grid_col"], "left")
            .select(*cells.columns, F.coalesce(F.col("zone"), F.lit(default)).alias("zone")))


def with_map_link(cells: DataFrame, grid: Grid = DEFAULT_GRID, digits: int = 4) -> DataFrame:
    """Add ``map_link`` pointing at each cell's north-west corner."""
    return cells.withColumn("map_link", map_link(grid.corner_lat("grid_row"),
                                                 grid.corner_lon("grid_col"), digits))


def with_zone_data(cells: DataFrame, landmarks: DataFrame, grid: Grid = DEFAULT_GRID,
                   radius: int = 10) -> DataFrame:
    """Add ``zone_data``: zone name and map link joined by a vertical bar."""
    labelled = with_map_link(nearest_landmark(cells, landmarks, radius), grid)
    return (labelled.withColumn("zone_data", zone_data("zone", "map_link"))
            .drop("zone", "map_link"))


def exact_text(value: float) -> str:
    """A coordinate in plain notation with the fewest digits that read back as the same number."""
    return np.format_float_positional(value, trim="-")


def cell_places(spark: SparkSession, cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``grid_row, grid_col, latitude, longitude, map_link`` of distinct cells, at full precision.

    A grid has few rows and columns, so the corners' texts are made once for
    each of them and joined; Java's own text of a number can be longer.
    """
    lines = [(i, grid.max_lat - i * grid.lat_delta, grid.min_lon + i * grid.lon_delta) for i in range(grid.size)]
    corners = spark.createDataFrame([(i, lat, exact_text(lat), lon, exact_text(lon)) for i, lat, lon in lines],
                                    "i int, latitude double, lat string, longitude double, lon string")
    rows = corners.select(F.col("i").alias("grid_row"), "latitude", "lat")
    cols = corners.select(F.col("i").alias("grid_col"), "longitude", "lon")
    return (cells.select("grid_row", "grid_col").distinct().join(F.broadcast(rows), "grid_row").join(F.broadcast(cols), "grid_col")
            .select("grid_row", "grid_col", "latitude", "longitude",
                    F.concat(F.lit(MAP_SEARCH_URL), "lat", F.lit(","), "lon").alias("map_link")))


def usable_cells(spark: SparkSession, grid: Grid = DEFAULT_GRID, first: int | None = None,
                 last: int | None = None) -> DataFrame:
    """``grid_row, grid_col`` for every cell with both indices in ``first..last``."""
    from meridian.operators.surface import box_cells

    lo = grid.first if first is None else first
    hi = grid.last if last is None else last
    return box_cells(spark, (lo, hi), (lo, hi))


def cell_zones(spark: SparkSession, landmarks: DataFrame, grid: Grid = DEFAULT_GRID,
               radius: int = 10) -> DataFrame:
    """``grid_row, grid_col, zone, corner_lat, corner_lon, map_link`` for every usable cell."""
    cells = nearest_landmark(usable_cells(spark, grid), landmarks, radius)
    return with_map_link(
        cells.select("grid_row", "grid_col", "zone",
                     grid.corner_lat("grid_row").alias("corner_lat"),
                     grid.corner_lon("grid_col").alias("corner_lon")),
        grid)

"""Dense rasters and percentiles over grid cells.

A raster is a long-form DataFrame ``grid_row, grid_col, value`` with every
cell of a box present. The box is generated with ``range`` and ``sequence``
and left-joined to the sparse values; its size is set by the grid, not by the
data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.grid import DEFAULT_GRID, Grid, log_density


def box_cells(spark: SparkSession, rows: tuple[int, int], cols: tuple[int, int]) -> DataFrame:
    """``grid_row, grid_col`` for every cell of an inclusive box."""
    return (spark.range(rows[0], rows[1] + 1).select(F.col("id").cast("int").alias("grid_row"))
            .select("grid_row", F.explode(F.sequence(F.lit(cols[0]), F.lit(cols[1]))).alias("grid_col")))


def crop(cells: DataFrame, rows: tuple[int, int], cols: tuple[int, int]) -> DataFrame:
    """Cells inside an inclusive box of rows and columns."""
    return cells.where(F.col("grid_row").between(*rows) & F.col("grid_col").between(*cols))


def rasterize(spark: SparkSession, values: DataFrame, value: str, fill=0,
              rows: tuple[int, int] = (0, DEFAULT_GRID.size - 1),
              cols: tuple[int, int] = (0, DEFAULT_GRID.size - 1),
              mask_zero: bool = False) -> DataFrame:
    """Every cell of the box with ``value`` from ``values`` (keyed by cell), ``fill`` where absent."""
    filled = F.coalesce(F.col(value), F.lit(fill))
    if mask_zero:
        filled = F.nullif(filled, F.lit(0))
    return (box_cells(spark, rows, cols)
            .join(crop(values, rows, cols).select("grid_row", "grid_col", value),
                  ["grid_row", "grid_col"], "left")
            .select("grid_row", "grid_col", filled.alias(value)))


def hourly_rasters(areas: DataFrame, value: str, rows: tuple[int, int], cols: tuple[int, int],
                   fill: float | None = 0.0, cap: tuple[str, float] | None = None) -> DataFrame:
    """Per hour present in ``areas``: every cell of the box with ``value``, ``fill`` where absent.

    One aggregation by hour gathers the box's values into a map keyed by
    cell offset (at most one entry per box cell) and, with ``cap = (name,
    percent)``, the hour's exact percentile of ``value`` over all its cells,
    inside the box or not. The box is then generated from that single row per
    hour, so the area table is read once and no join is needed. An hour
    without rows gets no raster.
    """
    width = cols[1] - cols[0] + 1
    size = (rows[1] - rows[0] + 1) * width
    inside = F.col("grid_row").between(*rows) & F.col("grid_col").between(*cols)
    offset = (F.col("grid_row") - rows[0]) * width + (F.col("grid_col") - cols[0])
    entry = F.when(inside, F.struct(offset.alias("k"), F.col(value).alias("v")))
    aggs = [F.map_from_entries(F.collect_list(entry)).alias("_cells")]
    extra = []
    if cap is not None:
        aggs.append(F.percentile(F.col(value), cap[1] / 100.0).alias(cap[0]))
        extra = [cap[0]]

    def cell(i: Column) -> Column:
        return F.struct(
            (F.floor(i / width) + rows[0]).cast("int").alias("grid_row"),
            (i % width + cols[0]).cast("int").alias("grid_col"),
            F.coalesce(F.try_element_at(F.col("_cells"), i), F.lit(fill)).cast("double").alias(value),
        )

    cells = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), cell)
    return areas.groupBy("hour").agg(*aggs).select("hour", F.inline(cells), *extra)


def hourly_percentile(areas: DataFrame, value: str, percentages: dict[str, float]) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` per hour over occupied cells.

    Each hour holds at most one value per cell, so a group's buffer is
    bounded by the grid whatever the data size.
    """
    return areas.groupBy("hour").agg(*[
        F.percentile(F.col(value), p / 100.0).alias(name) for name, p in percentages.items()
    ])


def approx_hourly_percentile(areas: DataFrame, value: str, p: float, name: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate percentile per hour; rank error about ``n / accuracy``."""
    return areas.groupBy("hour").agg(
        F.percentile_approx(F.col(value), p / 100.0, accuracy).alias(name))


def density_map(spark: SparkSession, density: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``grid_row, grid_col, pickups, log_pickups`` for every cell ``0..size-1`` squared."""
    whole = (0, grid.size - 1)
    raster = rasterize(spark, density, "pickups", 0, whole, whole)
    return raster.select("grid_row", "grid_col", F.col("pickups").cast("long").alias("pickups"),
                         log_density("pickups").alias("log_pickups"))


__all__ = ["box_cells", "crop", "rasterize", "hourly_rasters", "hourly_percentile",
           "approx_hourly_percentile", "density_map"]

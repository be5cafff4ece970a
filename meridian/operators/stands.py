"""Places for taxi stands: a clustering of pickup positions that runs as Spark aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.grid import DEFAULT_GRID, Grid
from meridian.operators.trips import assign_cells, in_bounds
from meridian.session import checkpoint_root

Centre = tuple[float, float]


def _distances(centres: list[Centre]) -> Column:
    """Squared distances of a point ``y, x`` from every centre."""
    return F.array(*[(F.col("y") - y) * (F.col("y") - y) + (F.col("x") - x) * (F.col("x") - x) for y, x in centres])


def _farthest(points: DataFrame, centres: list[Centre]) -> Centre | None:
    """The point that adds most to the sum of squared distances; none if every point is a centre."""
    cost = F.col("n") * F.array_min(_distances(centres)) if centres else F.col("n").cast("double")
    found = (points.select("y", "x", cost.alias("cost")).where("cost > 0")
             .orderBy(F.desc("cost"), "y", "x").limit(1).collect())
    return (found[0]["y"], found[0]["x"]) if found else None


def cluster(points: DataFrame, k: int, centres: list[Centre], tolerance: float) -> list[tuple[float, float, int]]:
    """``k`` centres ``y, x`` and their weights, each within ``tolerance`` of the mean of its points.

    ``points`` has ``y, x`` and a weight ``n``. Every pass sends each point to
    its nearest centre and moves the centres to the means; only the ``k``
    means reach the driver. Missing or deserted centres are placed on the
    point that is served worst. Fewer points than ``k`` give one centre each.
    """
    while True:
        while len(centres) < k:
            new = _farthest(points, centres)
            if new is None:
                break
            centres = [*centres, new]
        if not centres:
            return []
        distances = _distances(centres)
        means = (points.groupBy((F.array_position(distances, F.array_min(distances)) - 1).cast("int").alias("centre"))
                 .agg((F.sum(F.col("n") * F.col("y")) / F.sum("n")).alias("y"),
                      (F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("x"), F.sum("n").alias("n"))
                 .orderBy("centre").collect())
        moved = [((m["y"] - y) ** 2 + (m["x"] - x) ** 2) ** 0.5 for m in means for y, x in [centres[m["centre"]]]]
        if len(means) == len(centres) and max(moved) <= tolerance:
            return [(*centres[m["centre"]], m["n"]) for m in means]
        centres = [(m["y"], m["x"]) for m in means]


def taxi_stands(spark: SparkSession, trips: DataFrame, k: int = 10, grid: Grid = DEFAULT_GRID,
                tolerance: float = 0.05) -> DataFrame:
    """``stand, latitude, longitude, pickups``: ``k`` stands close to where passengers are picked up.

    Distances are in cells. The stands are first settled among the mean
    positions of the cells, whose number the grid bounds, and then moved by
    all positions until each lies within ``tolerance`` of its pickups' mean.
    """
    checkpoint_root(spark)
    positions = (in_bounds(assign_cells(trips, grid), grid)
                 .groupBy("p_row", "p_col", ((F.lit(grid.max_lat) - F.col("pickup_latitude")) / grid.lat_delta).alias("y"),
                          ((F.col("pickup_longitude") - grid.min_lon) / grid.lon_delta).alias("x"))
                 .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    mean = {c: (F.sum(F.col("n") * F.col(c)) / F.sum("n")).alias(c) for c in "yx"}
    cells = positions.groupBy("p_row", "p_col").agg(mean["y"], mean["x"], F.sum("n").alias("n")).checkpoint()
    start = [(y, x) for y, x, _ in cluster(cells, k, [], tolerance)]
    found = [(grid.max_lat - y * grid.lat_delta, grid.min_lon + x * grid.lon_delta, n)
             for y, x, n in cluster(positions, k, start, tolerance)]
    stands = spark.createDataFrame(found, "latitude double, longitude double, pickups long")
    order = Window.orderBy(F.desc("pickups"), "latitude", "longitude")       # over k rows
    return stands.select(F.row_number().over(order).alias("stand"), "latitude", "longitude", "pickups")

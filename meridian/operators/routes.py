"""Where trips lead, and where a driver should go next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.grid import DEFAULT_GRID, Grid, hour_of_day
from meridian.operators.trips import (AREA_KEYS, area_totals, assign_cells, in_bounds, prepared_trips, score_areas,
                                      valid_trips)
from meridian.operators.zones import nearest_landmark
from meridian.session import checkpoint_root

ROUTE = ["p_row", "p_col", "d_row", "d_col"]


def distinct_routes(trips: DataFrame, keep: list[str], grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``trip_id``, the route of cells and ``keep`` of every in-bounds trip; rows of one ``trip_id`` are copies."""
    return in_bounds(assign_cells(trips, grid), grid).select("trip_id", *ROUTE, *keep).dropDuplicates(["trip_id"])


def busiest_routes(trips: DataFrame, landmarks: DataFrame, k: int = 10, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``hour, rank``, the route, ``num_trips, from_zone, to_zone``: each hour's ``k`` most travelled routes.

    A route leads from one cell to another or back to the same one. Ties go to
    the lower cells. Each task keeps only its ``k`` best routes of an hour
    before they are gathered by hour, and only those get place names.
    """
    counts = (distinct_routes(trips.withColumn("hour", hour_of_day("pickup_datetime")), ["hour"], grid)
              .groupBy("hour", *ROUTE).agg(F.count(F.lit(1)).alias("num_trips")))
    order = Window.partitionBy("hour").orderBy(F.desc("num_trips"), *ROUTE)
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    for row, col, zone in (("p_row", "p_col", "from_zone"), ("d_row", "d_col", "to_zone")):
        named = nearest_landmark(top.withColumns({"grid_row": F.col(row), "grid_col": F.col(col)}), landmarks)
        top = named.drop("grid_row", "grid_col").withColumnRenamed("zone", zone)
    return top.select("hour", "rank", *ROUTE, "num_trips", "from_zone", "to_zone")


def next_area_advice(trips: DataFrame, grid: Grid = DEFAULT_GRID, radius: int = 10) -> DataFrame:
    """The most profitable area within reach of every drop-off area, by hour.

    ``hour, grid_row, grid_col`` are the cells where trips end; ``next_row,
    next_col, distance, profitability_index`` the best area of that hour at a
    Manhattan distance below ``radius``, null if there is none. Ties go to the
    nearer area, then to the lower row and column.

    Each profitable area is spread over the cells that reach it, a number set
    by the radius, and every cell keeps the best that arrives.
    """
    totals = area_totals(prepared_trips(trips, grid))
    targets = score_areas(totals.where((F.col("num_trips") > 0) & (F.col("empty_taxis") > 0)))
    span = radius - 1
    spread = (targets.withColumn("dr", F.explode(F.sequence(F.lit(-span), F.lit(span))))
              .withColumn("dc", F.explode(F.sequence(F.abs("dr") - span, span - F.abs("dr")))))
    best = F.max(F.struct("profitability_index", (-F.abs("dr") - F.abs("dc")).alias("near"),
                          (-F.col("grid_row")).alias("row"), (-F.col("grid_col")).alias("col")))
    reached = spread.groupBy("hour", (F.col("grid_row") + F.col("dr")).alias("from_row"),
                             (F.col("grid_col") + F.col("dc")).alias("from_col")).agg(best.alias("best"))
    starts = totals.where(F.col("empty_taxis") > 0).select(*AREA_KEYS)
    return (starts.join(reached.select("hour", F.col("from_row").alias("grid_row"), F.col("from_col").alias("grid_col"), "best"),
                        AREA_KEYS, "left")
            .select(*AREA_KEYS, (-F.col("best.row")).alias("next_row"), (-F.col("best.col")).alias("next_col"),
                    (-F.col("best.near")).alias("distance"), F.col("best.profitability_index").alias("profitability_index")))


def shared_rides(trips: DataFrame, minutes: int = 5, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """The route, ``num_trips`` and ``saved_trips``: how many pairs of trips could have shared a taxi.

    Two trips of a route can share if their pickups lie at most ``minutes``
    apart, and each trip with one other only. In a run of trips that each
    follow the one before in that time, neighbours can always pair up, so half
    the run is saved, rounded down.

    Trips within the same ``minutes`` by the clock are in one run and are
    combined first, so that a busy route leaves few rows to put in order.
    """
    span = minutes * 60_000_000
    time = F.unix_micros("pickup_datetime")
    steps = (distinct_routes(trips.withColumn("at", time), ["at"], grid)
             .groupBy(*ROUTE, (F.col("at") - F.pmod("at", F.lit(span))).alias("step"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last")))
    order = Window.partitionBy(*ROUTE).orderBy("step")
    begins = F.when(F.coalesce(F.col("first") - F.lag("last").over(order) > span, F.lit(True)), F.col("step"))
    return (steps.withColumn("begins", begins).withColumn("run", F.last("begins", ignorenulls=True).over(order))
            .groupBy(*ROUTE, "run").agg(F.sum("n").alias("n"))
            .groupBy(*ROUTE).agg(F.sum("n").alias("num_trips"), F.sum(F.floor(F.col("n") / 2)).alias("saved_trips")))


def area_outlook(trips: DataFrame, steps: int = 10, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``grid_row, grid_col, num_trips, next_trip, next_ten_trips``: what the next trips from an area will earn.

    A driver gets any of the trips picked up in the cell, each equally likely,
    and goes on from where it ends, for ``steps`` trips or until a cell without
    pickups. The trips are first summed up by pairs of cells; each further step
    is a join of these sums with the expectations so far, one row for a cell.
    """
    checkpoint_root(trips.sparkSession)
    valid = valid_trips(prepared_trips(trips, grid)).select("trip_id", *ROUTE, "total_profit").dropDuplicates(["trip_id"])
    pairs = valid.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("n"), F.sum("total_profit").alias("earned")).checkpoint()
    start = ["p_row", "p_col"]
    areas = (pairs.groupBy(*start).agg(F.sum("n").alias("num_trips"), (F.sum("earned") / F.sum("n")).alias("next_trip"))
             .checkpoint())
    outlook = areas.withColumn("ahead", F.col("next_trip"))
    for _ in range(steps - 1):
        reached = outlook.select(F.col("p_row").alias("d_row"), F.col("p_col").alias("d_col"), "ahead")
        later = (pairs.join(reached, ["d_row", "d_col"]).groupBy(*start).agg(F.sum(F.col("n") * F.col("ahead")).alias("later")))
        outlook = (areas.join(later, start, "left").withColumn(
            "ahead", F.col("next_trip") + F.coalesce("later", F.lit(0.0)) / F.col("num_trips")).drop("later").checkpoint())
    return outlook.select(F.col("p_row").alias("grid_row"), F.col("p_col").alias("grid_col"), "num_trips", "next_trip",
                          F.col("ahead").alias("next_ten_trips"))

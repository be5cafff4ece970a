"""A forecast of the next day's pickups, learnt from the days before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.grid import DEFAULT_GRID, Grid, hour_of_day
from meridian.operators.trips import assign_cells, in_bounds
from meridian.session import checkpoint_root

DAY = 86_400_000_000
CELL = ["grid_row", "grid_col"]
# How many days' worth the usual course of the day may count against a cell's own hours.
STRENGTHS = (0.0, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0)


def daily_pickups(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``day, hour, grid_row, grid_col, n`` of in-bounds trips, each ``trip_id`` once; days since the epoch."""
    time = F.unix_micros("pickup_datetime")
    return (in_bounds(assign_cells(trips, grid), grid)
            .select("trip_id", ((time - F.pmod(time, F.lit(DAY))) / F.lit(DAY)).cast("int").alias("day"),
                    hour_of_day("pickup_datetime").alias("hour"), F.col("p_row").alias("grid_row"),
                    F.col("p_col").alias("grid_col")).distinct()
            .groupBy("day", "hour", *CELL).agg(F.count(F.lit(1)).alias("n")))


def _forecast(past: Column, days: int, strength: float) -> Column:
    """Pickups of a cell's hour in one day, from its sum over ``days`` days.

    A cell's own mean is mixed with what its daily pickups would be at this
    hour if they were spread over the day like those of all cells.
    """
    cell, hour = (F.sum(past).over(Window.partitionBy(*keys)) for keys in (CELL, ["hour"]))
    # The rows of one hour are at most the cells of the grid; each cell has all hours.
    city = F.sum("_city").over(Window.partitionBy(*CELL))
    usual = F.when(city > 0, cell * hour / city).otherwise(0.0)
    return (past + F.lit(strength) * usual / F.lit(float(days))) / F.lit(days + strength)


def pickup_forecast(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``grid_row, grid_col, hour, pickups, forecast`` for the last day in the table.

    One row for each hour of every cell with an earlier pickup. Only earlier
    days shape the forecast: the day before the last one decides how much the
    usual course of the day counts against the cell's own hours.
    """
    checkpoint_root(trips.sparkSession)
    daily = daily_pickups(trips, grid).checkpoint()
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    first, last = first or 0, last or 0
    days = last - first

    def on(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    sums = daily.groupBy(*CELL, "hour").agg(
        on(F.col("day") < last).alias("past"), on(F.col("day") == last - 1).alias("eve"), on(F.col("day") == last).alias("pickups"))
    hours = (daily.where(F.col("day") < last).select(*CELL).distinct()
             .select(*CELL, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    table = hours.join(sums, [*CELL, "hour"], "left").fillna(0, ["past", "eve", "pickups"])

    def expected(past: Column, days: int, strengths: dict[str, float]) -> DataFrame:
        city = table.withColumn("_city", F.sum(past).over(Window.partitionBy("hour")))
        return city.select("*", *[_forecast(past, days, s).alias(name) for name, s in strengths.items()])

    strength = STRENGTHS[0]
    if days > 1:
        names = {f"s{i}": s for i, s in enumerate(STRENGTHS)}
        tried = expected(F.col("past") - F.col("eve"), days - 1, names)
        errors = tried.agg(*[F.sum(F.pow(F.col(n) - F.col("eve"), 2)).alias(n) for n in names]).first()
        strength = min((errors[n], s) for n, s in names.items())[1]
    return expected(F.col("past"), max(days, 1), {"forecast": strength}).select(*CELL, "hour", "pickups", "forecast")

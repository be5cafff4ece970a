"""When taxis stand empty: what happens to a taxi after each drop-off.

A taxi's pickups and drop-offs form one stream of events. Trips may overlap
and a trip may end where it began, so the next trip of a taxi is looked up
among the events and not taken from the next row. Streams are cut into slices
of time that repeat the beginning of the slice behind them: a busy taxi is
spread over many tasks, and nothing within the horizon is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.grid import DEFAULT_GRID, Grid, hour_of_day
from meridian.operators.percentiles import exact_percentiles
from meridian.operators.trips import assign_cells, in_bounds

MINUTE = 60_000_000     # microseconds
SLICE = 360 * MINUTE


def after_dropoff(trips: DataFrame, horizon: int, keep: list[str]) -> DataFrame:
    """Each trip once, with what its taxi did next.

    ``trips`` has ``trip_id, medallion, pickup_datetime, dropoff_datetime`` and
    the columns ``keep``; rows of one ``trip_id`` are copies. The result has
    ``keep``, and in microseconds since the epoch ``dropoff``, ``next_pickup``,
    the earliest start of another trip of the taxi at or after the drop-off,
    and ``next_dropoff``, the end of the trip that ended next (of trips that
    end together, the one with the higher id ends last). Later than
    ``horizon`` microseconds after the drop-off they may be null.
    """
    carried = F.struct(*keep) if keep else F.struct(F.lit(0).alias("_none"))

    def event(time: Column, starts: bool, asked: Column, part: Column) -> Column:
        return F.struct(part.alias("part"), time.alias("at"), F.lit(starts).alias("starts"), asked.alias("asked"))

    def events(column: str, starts: bool) -> list[Column]:
        time = F.unix_micros(column)
        part = F.floor(time / F.lit(SLICE))
        part = F.when(part * SLICE > time, part - 1).otherwise(part)       # the quotient may have been rounded up
        repeated = time - part * SLICE <= horizon
        return [event(time, starts, F.lit(not starts), part),
                F.when(repeated, event(time, starts, F.lit(False), part - 1))]

    both = F.filter(F.array(*events("pickup_datetime", True), *events("dropoff_datetime", False)), lambda e: e.isNotNull())
    stream = (trips.select("medallion", "trip_id", carried.alias("carried"), F.inline(both))
              .where(F.col("at").isNotNull()).repartition("medallion", "part")
              .dropDuplicates(["medallion", "part", "trip_id", "starts"]))
    # From the latest event back; pickups at the moment of a drop-off come after it.
    back = Window.partitionBy("medallion", "part").orderBy(F.desc("at"), F.desc("starts"), F.desc("trip_id"))
    later = back.rowsBetween(Window.unboundedPreceding, -1)
    pickup = F.when(F.col("starts"), F.struct("at", "trip_id", F.col("following")))
    dropoff = F.when(~F.col("starts"), F.col("at"))
    known = (stream.withColumn("following", F.last(F.when(F.col("starts"), F.col("at")), ignorenulls=True).over(later))
             .withColumns({"pickup": F.last(pickup, ignorenulls=True).over(later),
                           "next_dropoff": F.last(dropoff, ignorenulls=True).over(later)}))
    own = F.col("pickup.trip_id") == F.col("trip_id")
    return known.where("asked").select(
        *[F.col(f"carried.{c}").alias(c) for c in keep], F.col("at").alias("dropoff"),
        F.when(own, F.col("pickup.following")).otherwise(F.col("pickup.at")).alias("next_pickup"), "next_dropoff")


def waiting_times(trips: DataFrame, grid: Grid = DEFAULT_GRID, longest: int = 60) -> DataFrame:
    """``hour, grid_row, grid_col, num_waits, median_wait``: minutes to the next fare after a drop-off.

    Grouped by the drop-off's cell and UTC hour of day. A wait of more than
    ``longest`` minutes is a break and does not count.
    """
    cells = assign_cells(trips, grid).withColumn("hour", hour_of_day("dropoff_datetime"))
    # The usable cells only; where the trip began does not matter, but every trip can end a wait.
    usable = grid.usable("d_row") & grid.usable("d_col")
    waits = (after_dropoff(cells, longest * MINUTE, ["hour", "d_row", "d_col"])
             .withColumn("wait", F.col("next_pickup") - F.col("dropoff"))
             .where(usable & (F.col("wait") <= longest * MINUTE))
             .select("hour", F.col("d_row").alias("grid_row"), F.col("d_col").alias("grid_col"),
                     (F.col("wait") / F.lit(float(MINUTE))).alias("wait")))
    return exact_percentiles(waits, ["hour", "grid_row", "grid_col"], "wait", {"median_wait": 50}, count="num_waits")


def recent_profitability(trips: DataFrame, grid: Grid = DEFAULT_GRID, step: int = 15, idle: int = 30) -> DataFrame:
    """``t, grid_row, grid_col, median_revenue, empty_taxis, profitability_index`` every ``step`` minutes.

    At each ``t``, the median fare plus tip of in-bounds trips that began in
    the cell and ended in the ``step`` minutes before, and the taxis that
    stand empty there: their latest drop-off was in the cell, at most ``idle``
    minutes ago, and they have not started another trip. Cells without a
    median or without an empty taxi have no row.
    """
    tick = step * MINUTE
    cells = in_bounds(assign_cells(trips, grid), grid).withColumn("revenue", F.col("fare_amount") + F.col("tip_amount"))
    ended = after_dropoff(cells, idle * MINUTE, ["p_row", "p_col", "d_row", "d_col", "revenue"])
    first = F.col("dropoff") - F.pmod("dropoff", F.lit(tick)) + tick
    last = F.least(F.col("dropoff") + idle * MINUTE, "next_pickup", "next_dropoff")     # skips nulls
    paid = F.when((F.col("revenue") > 0) & ~F.isnan("revenue"), F.array(F.struct(
        first.alias("t"), F.col("p_row").alias("grid_row"), F.col("p_col").alias("grid_col"), "revenue",
        F.lit(0).alias("empty"))))
    stands = F.transform(F.sequence(F.lit(0), F.lit(idle // step)), lambda i: F.when(first + i * tick <= last, F.struct(
        (first + i * tick).alias("t"), F.col("d_row").alias("grid_row"), F.col("d_col").alias("grid_col"),
        F.lit(None).cast("double").alias("revenue"), F.lit(1).alias("empty"))))
    stands = F.filter(stands, lambda s: s.isNotNull())
    # A group holds the trips that ended within one step, so its median's buffer is small.
    return (ended.select(F.inline(F.concat(F.coalesce(paid, F.slice(stands, 1, 0)), stands)))
            .groupBy("t", "grid_row", "grid_col")
            .agg(F.median("revenue").alias("median_revenue"), F.sum("empty").alias("empty_taxis"))
            .where(F.col("median_revenue").isNotNull() & (F.col("empty_taxis") > 0))
            .select(F.timestamp_micros("t").alias("t"), "grid_row", "grid_col", "median_revenue", "empty_taxis",
                    (F.col("median_revenue") / F.col("empty_taxis")).alias("profitability_index")))

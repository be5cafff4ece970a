"""What drivers earn per hour worked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.running import running_before

HOUR = 3_600_000_000        # microseconds
SLICE = 24 * HOUR


def driver_shifts(trips: DataFrame, pause: int = 4) -> DataFrame:
    """Each driver's shifts: ``hack_license, shift_start, shift_end, num_trips, revenue, revenue_per_hour, busy_share``.

    A shift begins with a pickup more than ``pause`` hours after the latest
    drop-off of all earlier trips. Trips may overlap; ``busy_share`` is the
    part of the shift with at least one trip under way. Revenue sums positive
    fares plus tips. Both shares are null for a shift without length. Rows of
    one ``trip_id`` are copies; trips that end before they begin are left out.
    """
    revenue = F.col("fare_amount") + F.col("tip_amount")
    single = (trips.select("trip_id", "hack_license", F.unix_micros("pickup_datetime").alias("start"),
                           F.unix_micros("dropoff_datetime").alias("end"),
                           F.when((revenue > 0) & ~F.isnan(revenue), revenue).otherwise(0.0).alias("revenue"))
              .where("end >= start").dropDuplicates(["trip_id"])
              .withColumn("part", F.col("start") - F.pmod("start", F.lit(SLICE))))
    order = ["start", "trip_id"]
    followed = running_before(single, ["hack_license"], "part", order, "end", "latest", F.max, F.greatest)
    # A trip adds the time in which no earlier one was under way.
    busy = F.greatest(F.col("end") - F.greatest("start", "latest"), F.lit(0))
    begins = F.when(F.coalesce(F.col("start") > F.col("latest") + pause * HOUR, F.lit(True)), F.col("start"))
    marked = followed.withColumns({"busy": busy, "begins": begins})
    shifts = running_before(marked, ["hack_license"], "part", order, "begins", "begun", F.max, F.greatest)
    hours = (F.col("shift_end") - F.col("shift_start")) / F.lit(float(HOUR))
    worked = F.when(hours > 0, hours)
    return (shifts.groupBy("hack_license", F.coalesce("begins", "begun").alias("shift_start"))
            .agg(F.max("end").alias("shift_end"), F.count(F.lit(1)).alias("num_trips"), F.sum("revenue").alias("revenue"),
                 F.sum("busy").alias("busy"))
            .select("hack_license", F.timestamp_micros("shift_start").alias("shift_start"),
                    F.timestamp_micros("shift_end").alias("shift_end"), "num_trips", "revenue",
                    F.try_divide("revenue", worked).alias("revenue_per_hour"),
                    F.try_divide(F.col("busy") / F.lit(float(HOUR)), worked).alias("busy_share")))

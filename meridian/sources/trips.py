"""Taxi trip records: CSV files with a header, or a table, narrowed to typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The columns the taxi jobs use, with their declared types.
TRIP_COLUMNS = {
    "pickup_datetime": "timestamp",
    "trip_time_in_secs": "int",
    "pickup_latitude": "double",
    "pickup_longitude": "double",
    "dropoff_latitude": "double",
    "dropoff_longitude": "double",
    "fare_amount": "double",
    "tip_amount": "double",
}


def typed_trips(trips: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Select the trip columns by name and give them their declared types.

    A value that cannot be read as its type becomes null instead of failing
    the job. ``keep`` names further columns to carry unchanged, such as an id.
    """
    extra = [F.col(c) for c in (keep or [])]
    typed = [F.col(name).try_cast(kind).alias(name) for name, kind in TRIP_COLUMNS.items()]
    return trips.select(*extra, *typed)


def read_trips_csv(spark: SparkSession, path: str, keep: list[str] | None = None) -> DataFrame:
    """Read gzip or plain CSV trip files with a header, whatever their column order.

    Columns are read as text and typed by :func:`typed_trips`, so no schema
    inference pass over the data is needed. Times without a zone are UTC,
    whatever the session's time zone. Gzip files are not splittable:
    convert them to Parquet once with :func:`meridian.sources.tables.write_table`.
    """
    raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    time = F.trim("pickup_datetime")
    zoned = (F.when(time.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.concat(time, F.lit(" 00:00:00Z")))
             .when(time.rlike(r"[0-9]:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$") & ~time.rlike(r"[+-][0-9]{1,2}:[0-9]{2}$"),
                   F.concat(time, F.lit("Z"))).otherwise(time))
    raw = raw.withColumn("pickup_datetime", zoned)
    return typed_trips(raw, keep)

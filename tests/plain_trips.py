"""Trips as plain Python rows, for tests that work results out one by one."""

from __future__ import annotations

import datetime as dt
import math
import os
from typing import NamedTuple

import pyarrow.parquet as pq

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


class Trip(NamedTuple):
    trip_id: int
    medallion: str
    hack_license: str
    pickup: int             # microseconds since the epoch
    dropoff: int
    start: tuple | None     # cell
    end: tuple | None
    revenue: float
    seconds: int | None


def cell(lat, lon) -> tuple | None:
    if lat is None or lon is None or not math.isfinite(lat) or not math.isfinite(lon):
        return None
    return int((41.47718278 - lat) / 0.004491556), int((lon - -74.916578) / 0.005986)


def usable(place: tuple | None) -> bool:
    return place is not None and all(1 <= i <= 299 for i in place)


def micros(time: dt.datetime) -> int:
    return (time.astimezone(UTC) - EPOCH) // dt.timedelta(microseconds=1)


def plain_trips(base_dir: str) -> list[Trip]:
    """Every trip once."""
    rows = pq.read_table(os.path.join(base_dir, "trips.parquet")).to_pylist()
    found = {r["trip_id"]: Trip(
        r["trip_id"], r["medallion"], r["hack_license"], micros(r["pickup_datetime"]), micros(r["dropoff_datetime"]),
        cell(r["pickup_latitude"], r["pickup_longitude"]), cell(r["dropoff_latitude"], r["dropoff_longitude"]),
        r["fare_amount"] + r["tip_amount"], r["trip_time_in_secs"]) for r in rows}
    return list(found.values())


def in_bounds(trips: list[Trip]) -> list[Trip]:
    return [t for t in trips if usable(t.start) and usable(t.end)]

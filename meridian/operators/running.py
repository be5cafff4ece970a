"""Running totals over keys of any size.

A window over a key puts all of its rows into one task. Here rows also have a
``slice``, a coarse step of their order: each slice is followed by itself, and
one row for each slice carries the totals on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_before(rows: DataFrame, keys: list[str], part: str, order: list[str], value: str, name: str,
                   total: Callable[[Column], Column], merge: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with ``name``, the ``total`` of ``value`` over all earlier rows of the same ``keys``; null if none.

    ``part`` must rise with ``order``. ``merge`` joins the totals of two sets
    of rows; either may be null. ``keys`` and ``part`` hold no nulls.
    """
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(*keys, part).agg(total(F.col(value)).alias("_part"))
             .withColumn("_before", total(F.col("_part")).over(earlier)).drop("_part"))
    return (rows.join(parts, [*keys, part])
            .withColumn(name, merge(F.col("_before"), total(F.col(value)).over(inside))).drop("_before"))

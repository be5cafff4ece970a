"""Orderings with explicit positions, computed without a single-task window.

A position column lets an ordered result be stored, compared and joined like
any table. For a top-k the ordered rows are few, so a window over them is
cheap. For a full ordering a plain ``row_number()`` over an unpartitioned
window would pull every row into one task, so :func:`with_positions` ranges
the rows over many tasks and adds per-partition offsets instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import checkpoint_root

_PART, _ROW, _BASE = "_position_part", "_position_row", "_position_base"


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position",
          start: int = 1) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from ``start``.

    ``orderBy`` followed by ``limit`` plans as a distributed top-k
    (``TakeOrderedAndProject``); the numbering then runs over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    numbered = head.withColumn(name, (F.row_number().over(Window.orderBy(*order))
                                      + F.lit(start - 1)).cast("int"))
    return numbered.select(name, *df.columns)


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Every row with its 1-based position in ``order``, as a ``bigint`` column.

    The rows are range-partitioned on the order and sorted within each
    partition; each row is tagged with its partition and its place inside it,
    and the tagged rows are checkpointed so both passes below see the same
    partitioning. The per-partition counts (one row per partition) give each
    partition's offset, which is broadcast back. ``order`` should be a total
    order, or rows that tie may be numbered in any order among themselves.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_ROW),
    ).checkpoint(eager=True)
    # One row per partition: a proven small side for the broadcast below.
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias(_BASE),
    ).fillna(0, subset=[_BASE])
    inside = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), _PART)
            .select((F.col(_BASE) + inside + F.lit(1)).alias(name), *df.columns))

"""Approximate aggregates with stated error bounds.

* :func:`approx_distinct` - a theta sketch, exact while the values are few.
* :func:`approx_top` - a frequent-items sketch. Every task keeps one of bounded
  size, whatever its vocabulary, and the sketches are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.operators.ordering import top_k


def approx_distinct(df: DataFrame, col: str, name: str, log_size: int = 14) -> DataFrame:
    """One row ``name``: estimated distinct non-null values of ``col``.

    The sketch keeps up to ``2 ** log_size`` hashes. Fewer values are counted
    exactly; beyond them the relative standard error is ``2 ** (-log_size / 2)``.
    """
    return df.agg(F.expr(f"theta_sketch_estimate(theta_sketch_agg(`{col}`, {log_size}))").cast("long").alias(name))


def approx_top(items: DataFrame, col: str, n: int = 10, tracked: int = 100_000,
               name: str = "frequency_estimate") -> DataFrame:
    """``position, col, name``: the ``n`` items with the largest estimated frequencies.

    With ``tracked`` items in a sketch, estimates are within ``3.5 * N / tracked``
    of the true counts of ``N`` items; rarer items than that may be missing.
    Ties go to the smaller item by code point. Null items are ignored.
    """
    found = (items.where(F.col(col).isNotNull())
             .agg(F.expr(f"approx_top_k(`{col}`, {min(2 * n, tracked)}, {tracked})").alias("found"))
             .select(F.inline("found")).select(F.col("item").alias(col), F.col("count").alias(name)))
    return top_k(found, [F.col(name).desc(), F.col(col).asc()], n)

"""Exact percentiles of groups of any size.

Spark's ``percentile`` keeps a group's distinct values in one buffer. Here the
values are counted, sorted over many tasks and numbered through, so that the
values at the wanted ranks can be picked wherever they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import checkpoint_root


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, percents: dict[str, float],
                      count: str | None = None) -> DataFrame:
    """``keys`` and one column for each percentile of ``value``, linearly interpolated.

    ``percents`` maps the columns' names to percentages. With n sorted values
    v0 to v(n-1), percentile p stands at place (n - 1) * p / 100. Null and NaN
    values are left out; groups without others have no row. Keys may be null.
    ``count`` names a column for the number of values.
    """
    checkpoint_root(rows.sparkSession)
    named = [f"_key{i}" for i in range(len(keys))]
    counted = (rows.select(*[F.col(k).alias(n) for k, n in zip(keys, named)], F.col(value).cast("double").alias("_value"))
               .where(F.col("_value").isNotNull() & ~F.isnan("_value"))
               .groupBy(*named, "_value").agg(F.count(F.lit(1)).alias("_n")))
    order = [*named, "_value"]
    # Checkpointed, so that both readers below see the same partitions.
    ranged = (counted.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
              .checkpoint())
    # A group's values lie in neighbouring partitions; one row for each tells how many stand before it.
    earlier = Window.partitionBy(*named).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy(*named, "_part").agg(F.sum("_n").alias("_rows"))
             .withColumns({"_before": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)),
                           "_total": F.sum("_rows").over(Window.partitionBy(*named))}))
    right = parts.select(*[F.col(n).alias(f"{n}r") for n in named], F.col("_part").alias("_partr"), "_before", "_total")
    same = F.col("_part") == F.col("_partr")
    for n in named:
        same &= F.col(n).eqNullSafe(F.col(f"{n}r"))
    inside = Window.partitionBy(*named, "_part").orderBy("_value")
    placed = (ranged.join(right, same).withColumn("_end", F.col("_before") + F.sum("_n").over(inside))
              .withColumn("_start", F.col("_end") - F.col("_n")))

    def place(percent: float) -> Column:
        return (F.col("_total") - 1) * F.lit(float(percent)) / F.lit(100.0)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("_start") <= rank) & (rank < F.col("_end")), F.col("_value")))

    picked = [F.max("_total").alias("_total")]
    out = [F.col("_total").alias(count)] if count else []
    for i, (name, percent) in enumerate(percents.items()):
        low = F.floor(place(percent))
        picked += [value_at(low).alias(f"_low{i}"), value_at(low + 1).alias(f"_high{i}")]
        share = place(percent) - low
        out.append(F.when(share == 0, F.col(f"_low{i}")).otherwise(
            F.col(f"_low{i}") + share * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(name))
    return (placed.groupBy(*named).agg(*picked)
            .select(*[F.col(n).alias(k) for k, n in zip(keys, named)], *out))

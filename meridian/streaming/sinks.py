"""Sinks for streaming results, and readers of their current state.

:func:`start_upsert` runs an aggregation in ``update`` mode: each micro-batch
appends only the keys it changed, tagged with its batch id. Nothing is ever
overwritten or deleted. A batch that is retried after a failure is recomputed
from the same checkpointed offsets and state, so it appends the same values
again, and :func:`read_current`, which keeps the row of the highest batch id
per key, gives the same result with or without the repeat. Every row thus
counts exactly once. :func:`start_append` uses Spark's file sink, whose commit
log makes appends exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_upsert(updates: DataFrame, out_path: str, checkpoint: str, name: str | None = None,
                 available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start a streaming aggregation whose changed rows are appended to ``out_path``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(out_path)

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def read_current(spark: SparkSession, out_path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The latest value of every key written by :func:`start_upsert`."""
    updates = spark.read.parquet(out_path)
    latest = F.max_by(F.struct(*columns), F.col(BATCH)).alias("_latest")
    return (updates.groupBy(*keys).agg(latest)
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns]))


def start_append(rows: DataFrame, out_path: str, checkpoint: str, name: str | None = None,
                 available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start a stream appending its rows to a Parquet table at ``out_path``."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()

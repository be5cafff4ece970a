"""Access-log readers: raw text lines, and the headed space-separated form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Typed schema of the headed log; the file's header names map onto it by position.
ACCESS_LOG_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("ip", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("exec_time", T.DoubleType()),
])


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per raw log line: ``line``. Parse with ``operators.weblog.parse_access_lines``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_log_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 sep: str = " ") -> DataFrame:
    """A headed, space-separated log with declared types.

    Short lines are padded with nulls and unparsable values become null
    (``PERMISSIVE`` mode), as the headed log's consumers expect. Times are
    ISO 8601 with milliseconds and an offset.
    """
    return (spark.read.schema(schema or ACCESS_LOG_SCHEMA)
            .option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSZ")
            .csv(path))

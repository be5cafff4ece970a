"""Parquet tables in a folder, one ``NAME.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Read one table; selecting ``columns`` prunes the Parquet scan to them.

    A table stored as one row group is read by one task. ``partitions`` deals
    its rows out anew, at the price of a shuffle; by default none is made.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    df = df.select(*columns) if columns else df
    return df.repartition(partitions) if partitions else df


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a result as a Parquet table."""
    df.write.mode(mode).parquet(path)

"""SQL access: temporary views over DataFrames and the cleaning function by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.functions.text import clean_text_sql

CLEAN_FUNCTION = "clean_line"


def register_views(**tables: DataFrame) -> None:
    """Make each DataFrame queryable in SQL under its keyword name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_clean_function(spark: SparkSession, name: str = CLEAN_FUNCTION) -> str:
    """Register the line cleaning as a SQL function ``name(line)``.

    It is a SQL-bodied function, so Spark inlines its expression: no Python
    worker is involved. Spark does not allow such a function inside a
    generator, so clean in an inner ``SELECT`` and split or explode outside it.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING) RETURNS STRING "
        f"RETURN {clean_text_sql('line')}"
    )
    return name

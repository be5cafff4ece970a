"""Text corpora: files of lines, or a text column split into lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: ``line``.

    Line ends are ``\\n``, ``\\r\\n`` or ``\\r``; large files are split into
    tasks by Spark's text reader.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")


def document_lines(documents: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Split each document's text at every newline: ``id_col, line_no, line``.

    A null text gives no lines. Line numbers start at 1.
    """
    pieces = F.posexplode(F.split(F.col(text_col), "\n", -1))
    return (documents.select(F.col(id_col), pieces)
            .select(F.col(id_col), (F.col("pos") + 1).alias("line_no"),
                    F.col("col").alias("line")))

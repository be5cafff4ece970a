"""Token counts of documents in flat token files, found by scanning for end-of-document ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.batches import settle

BLOCK_TOKENS = 4_000_000


def read_range(path: str, start: int, size: int) -> bytes:
    """Part of a file in any store that Arrow can open."""
    store, name = fs.FileSystem.from_uri(path if "://" in path or ":" not in path
                                         else path.replace(":", "://", 1))
    with store.open_input_file(name) as file:
        return file.read_at(size, start)


def count_file_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2,
                      block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the flat token files in ``folder``.

    A file is a run of unsigned little-endian ids of ``width`` bytes in which
    ``separator`` ends each document; it has no index. Returns the file's
    name, the document's number in it from 0, the position of its first token
    and its number of tokens without the separator.

    Files are cut into blocks that are scanned independently, whichever file
    they belong to. A block only knows the separators within it; a running
    maximum and sum over one small row per block then give each block the last
    separator before it and the number of documents so far. Two separators in
    a row enclose an empty document. Tokens after the last separator are a
    document that the end of the file closes. Bytes that do not fill a token
    at the end are ignored, and an empty file has no documents.
    """
    files = (spark.read.format("binaryFile").load(folder).select("path", "length")
             .withColumn("tokens", F.floor(F.col("length") / width)).where("tokens > 0"))
    blocks = files.select("path", "tokens", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("start"))
    # One block a partition is a few megabytes: rows are dealt out evenly over the cluster.
    blocks = blocks.repartition("path", "start")
    kind = np.dtype(f"<u{width}")
    shape = pa.schema([("path", pa.string()), ("start", pa.int64()), ("ends", pa.list_(pa.int64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                count = min(block_tokens, row["tokens"] - row["start"])
                found = np.frombuffer(read_range(row["path"], row["start"] * width, count * width), dtype=kind)
                ends = np.flatnonzero(found == separator) + row["start"]
                if row["start"] + count == row["tokens"] and found[-1] != separator:
                    ends = np.append(ends, row["tokens"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["start"]]),
                     pa.array([ends], type=pa.list_(pa.int64()))], schema=shape)

    scanned = settle(blocks.mapInArrow(scan, "path string, start long, ends array<long>"))
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    carried = (scanned.select("path", "start", F.array_max("ends").alias("last"), F.size("ends").alias("n"))
               .select("path", "start", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("number")))
    return (scanned.join(carried, ["path", "start"])
            .select("path", "number", F.arrays_zip(
                F.expr("slice(concat(array(last), ends), 1, size(ends))").alias("previous"),
                "ends").alias("found"))
            .select(F.substring_index("path", "/", -1).alias("file"), "number", F.posexplode("found"))
            .select("file", (F.col("number") + F.col("pos")).alias("document"),
                    (F.col("col.previous") + 1).alias("start"),
                    (F.col("col.ends") - F.col("col.previous") - 1).alias("n_tokens")))

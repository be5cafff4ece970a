"""Shared plumbing: Arrow-batched text functions, bounded training samples, checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from meridian.session import checkpoint_root

SLICE_ROWS = 512


def map_texts(docs: DataFrame, schema: str, make: Callable[[], Callable[[list], dict]],
              id_col: str = "doc_id", text_col: str = "text", extra: Sequence[str] = ()) -> DataFrame:
    """One output row per document: its id, ``extra`` columns and what a function finds in its text.

    ``make`` runs once per task and returns a function from a list of texts
    (None for null) to a dict of equally long columns, named as in ``schema``.
    Other columns of ``docs`` are not read.
    """
    kept = [id_col, *extra]
    names = [f.name for f in _parse_datatype_string(schema)]
    out = StructType([docs.schema[c] for c in kept] + list(_parse_datatype_string(schema)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, shape = make(), to_arrow_schema(out)
        for part in slices(batches):
            columns = part.columns[:len(kept)]
            found = find(part.column(len(kept)).to_pylist())
            arrays = [pa.array(found[n], type=shape.field(n).type) for n in names]
            yield pa.RecordBatch.from_arrays(
                [c.cast(shape.field(i).type) for i, c in enumerate(columns)] + arrays, schema=shape)

    return docs.select(*kept, F.col(text_col).cast("string").alias("__text")).mapInArrow(run, out)


def filter_texts(docs: DataFrame, make: Callable[[], Callable[[list], list]],
                 text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes a test of a list of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = make()
        for part in slices(batches):
            texts = part.column(part.schema.get_field_index(text_col)).to_pylist()
            yield part.filter(pa.array(keep(texts), type=pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Smaller pieces of each batch, so that Python holds few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def fold_of(id_col: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def sample_rows(docs: DataFrame, labels: DataFrame, rows: int, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "label") -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``rows`` labelled documents, chosen by a hash of the id.

    Only ids and labels are ranked; the whole texts of the chosen ids are
    then read with a broadcast of at most ``rows`` ids.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("__id"), F.col(label_col).alias("__label"))
              .orderBy(F.xxhash64("__id"), "__id").limit(rows))
    found = (docs.where(F.col(text_col).isNotNull())
             .select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
             .join(F.broadcast(chosen), "__id").select("__id", "__text", "__label")
             .limit(rows).toArrow().sort_by([("__id", "ascending"), ("__text", "ascending")]))
    return found.column("__text").to_pylist(), np.array(found.column("__label").to_pylist())


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder: its lineage ends there and lost executors cost nothing."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()

"""Word-frequency jobs over a document table ``documents(doc_id, text, ...)``.

Each document's text is split into lines at newlines, then cleaned and
counted like any corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.functions.text import WHITESPACE_CLASS, clean_text_duckdb
from meridian.operators import text
from meridian.sources.tables import read_table
from meridian.sources.text import document_lines

DOCUMENTS = "documents"


def lines(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Lines of every document; ``partitions`` as in :func:`read_table`."""
    return document_lines(read_table(spark, base_dir, DOCUMENTS, ["doc_id", "text"], partitions))


def documents_word_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default word count over every line of every document."""
    return text.word_frequency(lines(spark, base_dir))


def documents_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """``position, word, frequency`` of the ten commonest document words."""
    return text.top_words(documents_word_frequency(spark, base_dir), 10)


_CLEAN = clean_text_duckdb("line")
DOCUMENTS_WORD_FREQUENCY_DUCKDB = f"""
SELECT word, count(*)::BIGINT AS frequency
FROM (SELECT unnest(list_filter(regexp_split_to_array(clean, '{WHITESPACE_CLASS}+'),
                                lambda x: x <> '')) AS word
      FROM (SELECT {_CLEAN} AS clean
            FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL)))
GROUP BY word
"""

DOCUMENTS_TOP_WORDS_DUCKDB = f"""
SELECT position::INTEGER AS position, word, frequency FROM (
  SELECT row_number() OVER (ORDER BY frequency DESC, word) AS position, word, frequency
  FROM ({DOCUMENTS_WORD_FREQUENCY_DUCKDB})) WHERE position <= 10
"""

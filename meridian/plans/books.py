"""Jobs over ``book_lines`` that tell its books apart: a search index and keywords.

The ``*_DUCKDB`` constants state the same results in DuckDB SQL over views
named like the tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.text import WHITESPACE_CLASS, clean_text, clean_text_duckdb
from meridian.operators import books
from meridian.plans.words import CORPUS
from meridian.session import run_folder
from meridian.sources.tables import read_table

BUCKETS = 64


def book_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus lines with the book and line number they stand in."""
    return read_table(spark, base_dir, CORPUS, ["book_id", "line_no", "line"])


def write_search_index(lines: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Write the search index as a Parquet table in folders ``bucket=N``, chosen by a hash of the word.

    Within a file words are in order, so a look-up reads one folder and, by
    the files' statistics, few row groups of it.
    """
    index = books.search_index(lines).withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int"))
    (index.repartition("bucket", F.pmod(F.xxhash64("book_id"), F.lit(8)))       # common words stand in many books
     .sortWithinPartitions("bucket", "word", "book_id").write.partitionBy("bucket").parquet(path))


def look_up(spark: SparkSession, path: str, word: str, buckets: int = BUCKETS) -> DataFrame:
    """``word, book_id, frequency, line_nos`` of one word, cleaned as the corpus was, from a written index."""
    clean, bucket = spark.range(1).select(clean_text(F.lit(word)).alias("word")).select(
        "word", F.pmod(F.xxhash64("word"), F.lit(buckets))).first()
    return spark.read.parquet(path).where((F.col("bucket") == bucket) & (F.col("word") == clean)).drop("bucket")


def book_search_index(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """In which books and on which lines every word stands, read from the table written for look-ups.

    Without ``path`` the table goes to a new folder below the checkpoint folder.
    """
    path = path or run_folder(spark, "search-index")
    write_search_index(book_lines(spark, base_dir), path)
    return spark.read.parquet(path).drop("bucket")


def book_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that set each book apart from the others."""
    return books.keywords(book_lines(spark, base_dir))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of words that follow each other far more often than by chance."""
    return books.phrases(read_table(spark, base_dir, CORPUS, ["book_id", "line_no", "line_id", "line"]))


_WORDS_DUCKDB = f"""
SELECT book_id, line_no, unnest(list_filter(regexp_split_to_array(clean, '{WHITESPACE_CLASS}+'), lambda x: x <> '')) AS word
FROM (SELECT book_id, line_no, {clean_text_duckdb("line")} AS clean FROM book_lines)
"""

BOOK_SEARCH_INDEX_DUCKDB = f"""
SELECT word, book_id, count(*) AS frequency, list_sort(list(DISTINCT line_no)) AS line_nos
FROM ({_WORDS_DUCKDB}) GROUP BY word, book_id
"""

BOOK_KEYWORDS_DUCKDB = f"""
WITH c AS (SELECT book_id, word, count(*) AS frequency FROM ({_WORDS_DUCKDB}) GROUP BY ALL),
     s AS (SELECT book_id, word, frequency,
                  round(frequency * ln((SELECT count(DISTINCT book_id) FROM c) / count(*) OVER (PARTITION BY word)), 6) AS score
           FROM c)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY score DESC, word) AS rank, word, frequency, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""

"""Word-frequency jobs over a corpus table ``book_lines(line_id, book_id, line_no, line)``.

Each job takes the folder holding the tables and returns a DataFrame; none
collects data to the driver. The ``*_DUCKDB`` constants state the same
results in DuckDB SQL over views named like the tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.text import WHITESPACE_CLASS, clean_text_duckdb
from meridian.operators import approx, text
from meridian.operators.transliterate import transliterate
from meridian.sources.sql import register_clean_function, register_views
from meridian.sources.tables import read_table, write_table
from meridian.sources.text import read_lines

CORPUS = "book_lines"


def corpus(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """The corpus lines; ``partitions`` as in :func:`read_table`."""
    return read_table(spark, base_dir, CORPUS, ["line_id", "line"], partitions)


def word_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned words split at white-space runs, counted over every line."""
    return text.word_frequency(corpus(spark, base_dir))


def word_frequency_space_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned lines split at each single space; empty words count."""
    return text.word_frequency(corpus(spark, base_dir), mode="space")


def word_frequency_min_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space-split counts over raw lines of at least two characters."""
    return text.word_frequency(corpus(spark, base_dir), mode="space", min_length=2)


def word_frequency_uncleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw pieces of lines of at least two characters, split at single spaces, uncleaned."""
    return text.word_frequency(corpus(spark, base_dir), mode="space", min_length=2, clean=False)


WORD_FREQUENCY_SQL = """
SELECT word, count(*) AS frequency
FROM (SELECT explode(split(clean, ' ', -1)) AS word
      FROM (SELECT {function}(line) AS clean FROM {view}))
GROUP BY word
"""


def word_frequency_sql(spark: SparkSession, base_dir: str, view: str = "corpus_lines") -> DataFrame:
    """The space-split count as one SQL statement over a view, cleaning by a named function."""
    register_views(**{view: corpus(spark, base_dir)})
    function = register_clean_function(spark)
    return spark.sql(WORD_FREQUENCY_SQL.format(function=function, view=view))


def count_words_in_files(spark: SparkSession, text_path: str, out_path: str,
                         mode: str = "whitespace") -> None:
    """Read text files as lines, count their words and write the counts as a Parquet table."""
    write_table(text.word_frequency(read_lines(spark, text_path), mode=mode), out_path)


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """``position, word, frequency`` of the ten commonest words."""
    return text.top_words(word_frequency(spark, base_dir), 10)


def top3_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """``position, word, frequency`` of the three commonest words."""
    return text.top_words(word_frequency(spark, base_dir), 3)


def last_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """``position, word, frequency`` of the ten alphabetically last words."""
    return text.last_words(word_frequency(spark, base_dir), 10)


def ranked_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """``rank, word, frequency``: zero-based ranks of the ten commonest words."""
    return text.ranked_words(word_frequency(spark, base_dir), 10)


def words_alphabetical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word with its count and its position from A to Z (by code point)."""
    return text.order_words(word_frequency(spark, base_dir), "word", True)


def words_reverse_alphabetical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word with its count and its position from Z to A (by code point)."""
    return text.order_words(word_frequency(spark, base_dir), "word", False)


def words_rarest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word with its count and its position from rarest to commonest."""
    return text.order_words(word_frequency(spark, base_dir), "frequency", True)


def words_commonest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every word with its count and its position from commonest to rarest."""
    return text.order_words(word_frequency(spark, base_dir), "frequency", False)


def word_counts_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the word count, each with its full frequency."""
    return word_frequency(spark, base_dir).limit(n)


def corpus_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """``num_lines, num_words, num_distinct`` of the corpus under the default cleaning."""
    return text.corpus_summary(corpus(spark, base_dir))


def clean_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, clean``: every line folded, stripped of punctuation, lower-cased and trimmed."""
    return text.clean_lines(corpus(spark, base_dir))


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, line, words``: every raw line with the ordered list of its cleaned words."""
    return text.line_tokens(corpus(spark, base_dir))


def word_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, position, word``: one row per word occurrence."""
    return text.word_occurrences(corpus(spark, base_dir))


def long_enough_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, line``: raw lines of at least two characters."""
    return text.drop_short_lines(corpus(spark, base_dir), 2)


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct cleaned words (theta sketch, about 1% standard error)."""
    return approx.approx_distinct(text.words(corpus(spark, base_dir)), "word", "distinct_words_estimate")


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten commonest words from mergeable sketches; estimates are within 0.0035% of all words."""
    return approx.approx_top(text.words(corpus(spark, base_dir)), "word", 10)


def transliterated_word_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts after writing Greek, Cyrillic and Hangul in Latin letters, then cleaning."""
    lines = corpus(spark, base_dir)
    return text.word_frequency(lines.withColumn("line", transliterate(F.col("line"))))


# DuckDB statements of the same results, over views named like the tables.
_CLEAN = clean_text_duckdb("line")
_WS_SPLIT = f"list_filter(regexp_split_to_array(clean, '{WHITESPACE_CLASS}+'), lambda x: x <> '')"

WORD_FREQUENCY_DUCKDB = f"""
SELECT word, count(*)::BIGINT AS frequency
FROM (SELECT unnest({_WS_SPLIT}) AS word FROM (SELECT {_CLEAN} AS clean FROM book_lines))
GROUP BY word
"""

WORD_FREQUENCY_SPACE_SPLIT_DUCKDB = f"""
SELECT word, count(*)::BIGINT AS frequency
FROM (SELECT unnest(string_split(clean, ' ')) AS word FROM (SELECT {_CLEAN} AS clean FROM book_lines))
GROUP BY word
"""

WORD_FREQUENCY_MIN_LENGTH_DUCKDB = f"""
SELECT word, count(*)::BIGINT AS frequency
FROM (SELECT unnest(string_split(clean, ' ')) AS word
      FROM (SELECT {_CLEAN} AS clean FROM book_lines WHERE length(line) >= 2))
GROUP BY word
"""

WORD_FREQUENCY_UNCLEANED_DUCKDB = """
SELECT word, count(*)::BIGINT AS frequency
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM book_lines WHERE length(line) >= 2)
GROUP BY word
"""

TOP_WORDS_DUCKDB = f"""
SELECT position::INTEGER AS position, word, frequency FROM (
  SELECT row_number() OVER (ORDER BY frequency DESC, word) AS position, word, frequency
  FROM ({WORD_FREQUENCY_DUCKDB})) WHERE position <= 10
"""

LAST_WORDS_DUCKDB = f"""
SELECT position::INTEGER AS position, word, frequency FROM (
  SELECT row_number() OVER (ORDER BY word DESC) AS position, word, frequency
  FROM ({WORD_FREQUENCY_DUCKDB})) WHERE position <= 10
"""

RANKED_WORDS_DUCKDB = f"""
SELECT (position - 1)::INTEGER AS rank, word, frequency FROM (
  SELECT row_number() OVER (ORDER BY frequency DESC, word) AS position, word, frequency
  FROM ({WORD_FREQUENCY_DUCKDB})) WHERE position <= 10
"""


def _ordered_duckdb(order: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {order})::BIGINT AS position, word, frequency
FROM ({WORD_FREQUENCY_DUCKDB})
"""


WORDS_ALPHABETICAL_DUCKDB = _ordered_duckdb("word")
WORDS_REVERSE_ALPHABETICAL_DUCKDB = _ordered_duckdb("word DESC")
WORDS_RAREST_FIRST_DUCKDB = _ordered_duckdb("frequency, word")
WORDS_COMMONEST_FIRST_DUCKDB = _ordered_duckdb("frequency DESC, word")

CORPUS_SUMMARY_DUCKDB = f"""
SELECT (SELECT count(*) FROM book_lines)::BIGINT AS num_lines,
       sum(frequency)::BIGINT AS num_words, count(*)::BIGINT AS num_distinct
FROM ({WORD_FREQUENCY_DUCKDB})
"""

CLEAN_LINES_DUCKDB = f"SELECT line_id, {_CLEAN} AS clean FROM book_lines"

LINE_TOKENS_DUCKDB = f"""
SELECT line_id, line, {_WS_SPLIT} AS words FROM (SELECT line_id, line, {_CLEAN} AS clean FROM book_lines)
"""

WORD_OCCURRENCES_DUCKDB = f"""
SELECT line_id, generate_subscripts(words, 1)::INTEGER AS position, unnest(words) AS word
FROM (SELECT line_id, {_WS_SPLIT} AS words FROM (SELECT line_id, {_CLEAN} AS clean FROM book_lines))
"""

LONG_ENOUGH_LINES_DUCKDB = "SELECT line_id, line FROM book_lines WHERE length(line) >= 2"

TOP3_WORDS_DUCKDB = f"SELECT * FROM ({TOP_WORDS_DUCKDB}) WHERE position <= 3"

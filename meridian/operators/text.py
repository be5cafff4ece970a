"""Operators over a corpus of lines: filters, tokens, word counts and orderings.

A corpus is any DataFrame with a string column ``line`` (and usually a
``line_id``). Word counting is one ``groupBy`` with map-side partial
aggregation, so frequent words are combined before the shuffle and the
shuffle carries at most one row per distinct word per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.text import clean_text, tokenize
from meridian.operators.ordering import top_k, with_positions


def drop_short_lines(lines: DataFrame, min_length: int = 0, col: str = "line") -> DataFrame:
    """Keep raw lines of at least ``min_length`` characters (code points), before cleaning."""
    if min_length <= 0:
        return lines
    return lines.where(F.length(col) >= min_length)


def clean_lines(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """``key, clean``: each line folded, stripped of punctuation, lower-cased and trimmed."""
    return lines.select(key, clean_text("line").alias("clean"))


def line_words(lines: DataFrame, mode: str = "whitespace", clean: bool = True) -> Column:
    """The word array of each line, after cleaning unless ``clean`` is false."""
    text = clean_text("line") if clean else F.col("line")
    return tokenize(text, mode)


def line_tokens(lines: DataFrame, key: str = "line_id", mode: str = "whitespace") -> DataFrame:
    """``key, line, words``: the raw line with the ordered list of its cleaned words."""
    return lines.select(key, "line", line_words(lines, mode).alias("words"))


def words(lines: DataFrame, mode: str = "whitespace", clean: bool = True) -> DataFrame:
    """One row per word occurrence: ``word``."""
    return lines.select(F.explode(line_words(lines, mode, clean)).alias("word"))


def word_occurrences(lines: DataFrame, key: str = "line_id",
                     mode: str = "whitespace") -> DataFrame:
    """``key, position, word``: one row per word, positions 1..n within the line."""
    return (lines.select(key, F.posexplode(line_words(lines, mode)))
            .select(key, (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("col").alias("word")))


def word_counts(word_rows: DataFrame) -> DataFrame:
    """``word, frequency``: occurrences per distinct word."""
    return word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))


def word_frequency(lines: DataFrame, mode: str = "whitespace", min_length: int = 0,
                   clean: bool = True) -> DataFrame:
    """Word counts of a corpus: filter raw lines, clean, split, count."""
    return word_counts(words(drop_short_lines(lines, min_length), mode, clean))


def word_order(by: str = "frequency", ascending: bool = False) -> list[Column]:
    """A total order of a word count, by word or by frequency (ties broken by word)."""
    if by == "word":
        return [F.col("word").asc() if ascending else F.col("word").desc()]
    if by == "frequency":
        freq = F.col("frequency").asc() if ascending else F.col("frequency").desc()
        return [freq, F.col("word").asc()]
    raise ValueError(f"unknown word order {by!r}")


def order_words(counts: DataFrame, by: str = "frequency", ascending: bool = False) -> DataFrame:
    """All words with a ``position`` column, by word or by frequency."""
    return with_positions(counts, word_order(by, ascending))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """``position, word, frequency`` of the ``k`` commonest words."""
    return top_k(counts, word_order("frequency", False), k)


def last_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """``position, word, frequency`` of the ``k`` alphabetically last words."""
    return top_k(counts, word_order("word", False), k)


def ranked_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """``rank, word, frequency``: zero-based ranks of the ``k`` commonest words."""
    return top_k(counts, word_order("frequency", False), k, name="rank", start=0)


def corpus_summary(lines: DataFrame, mode: str = "whitespace") -> DataFrame:
    """``num_lines, num_words, num_distinct`` in one aggregation.

    Lines without words keep one row through ``posexplode_outer`` so that the
    line count comes from the same pass as the word counts.
    """
    exploded = lines.select(F.posexplode_outer(line_words(lines, mode)))
    first_of_line = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.agg(
        F.count(F.when(first_of_line, 1)).alias("num_lines"),
        F.count("col").alias("num_words"),
        F.count_distinct("col").alias("num_distinct"),
    )

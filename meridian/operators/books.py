"""Operators over books, corpora whose lines have a ``book_id`` and a ``line_no``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.text import line_words


def search_index(lines: DataFrame) -> DataFrame:
    """``word, book_id, frequency, line_nos``: where every cleaned word stands.

    ``line_nos`` lists the lines that hold the word, each once and in rising
    order. Occurrences are first combined by line, so a common word moves one
    row for each of its lines, and its entries are dealt out by book.
    """
    found = lines.select("book_id", "line_no", F.explode(line_words(lines)).alias("word"))
    return (found.groupBy("word", "book_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("word", "book_id")
            .agg(F.sum("n").alias("frequency"), F.array_sort(F.collect_list("line_no")).alias("line_nos")))


def keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """``book_id, rank, word, frequency, score``: the ``k`` words that mark each book.

    A word scores its occurrences times ln(N / n), rounded to 6 decimals: N
    books have words, n of them this one. Words of every book score 0 and are
    left out. Ties go to the smaller word.
    """
    counts = (lines.select("book_id", F.explode(line_words(lines)).alias("word"))
              .groupBy("word", "book_id").agg(F.count(F.lit(1)).alias("frequency")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    books = counts.agg(F.count_distinct("book_id")).scalar()
    score = F.round(F.col("frequency") * F.log(books / F.col("held")), 6)
    order = Window.partitionBy("book_id").orderBy(F.desc("score"), "word")
    return (counts.join(spread, "word").withColumn("score", score).where(F.col("score") > 0)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("book_id", "rank", "word", "frequency", "score"))


def phrases(lines: DataFrame, least: int = 3, score: float = 10.83) -> DataFrame:
    """``first_word, second_word, frequency, score``: pairs of words that follow each other more than by chance.

    A book's words follow each other across line ends, ordered by ``line_no``
    and ``line_id``, but not across books. ``score`` is the log-likelihood
    ratio of the pair against independent words; pairs below ``least``
    occurrences, below the given score or rarer than chance are left out.
    """
    # Words hold no spaces, so a line's words move to its book as one text. Lines without words are left out
    # only there: a filter further down would clean every line a second time.
    found = lines.select("book_id", "line_no", "line_id", F.array_join(line_words(lines), " ").alias("text"))
    with_words = F.col("text") != ""
    earlier = Window.partitionBy("book_id").orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, -1)
    last_word = F.last(F.when(with_words, F.substring_index("text", " ", -1)), ignorenulls=True).over(earlier)
    # The last word of the lines before joins the words, so each line yields the pairs that end in it.
    joined = found.withColumn("before", last_word).where(with_words).select(
        F.split(F.concat_ws(" ", "before", "text"), " ").alias("words"))
    # No word is null. The joins below ask for that too; said here, it lets all totals read the same shuffled counts.
    pairs = (joined.select(F.explode(F.arrays_zip(
        F.slice("words", 1, F.size("words") - 1).alias("a"), F.slice("words", 2, F.size("words")).alias("b"))).alias("pair"))
        .select(F.col("pair.a").alias("first_word"), F.col("pair.b").alias("second_word"))
        .where(F.col("first_word").isNotNull() & F.col("second_word").isNotNull())
        .groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("frequency")))
    firsts = pairs.groupBy("first_word").agg(F.sum("frequency").alias("row"))
    seconds = pairs.groupBy("second_word").agg(F.sum("frequency").alias("col"))
    total = firsts.agg(F.sum("row").cast("double")).scalar()
    table = (pairs.where(F.col("frequency") >= least).join(firsts, "first_word").join(seconds, "second_word")
             .withColumn("n", total))
    f, row, col, n = (F.col(c).cast("double") for c in ("frequency", "row", "col", "n"))

    def part(observed: Column, in_row: Column, in_col: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / (in_row * in_col / n))).otherwise(0.0)

    ratio = 2 * (part(f, row, col) + part(row - f, row, n - col) + part(col - f, n - row, col)
                 + part(n - row - col + f, n - row, n - col))
    return (table.where(f > row * col / n).withColumn("score", ratio).where(F.col("score") >= score)
            .select("first_word", "second_word", "frequency", "score"))

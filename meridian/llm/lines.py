"""Deletion of passages that repeat earlier ones, found by winnowing over word hashes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm.batches import settle
from meridian.sources.tables import read_table

MIN_WORDS = 50

# Blanks, words and line feeds. A piece is a word with the blanks around it and the line feed behind it, or an
# empty line; all characters stay in the pieces.
_PIECE = r"[ \t\r]*+(?:[^ \t\r\n]++[ \t\r]*+\n?+|\n|\z)"
_WORD = r"[^ \t\r\n]"
# Where a line or a sentence begins inside a text.
_CUT = r"(?<=[\n \t\r])(?:(?<=\n)|(?<=[.!?].)|(?=\p{Lu}(?!\p{Lu})))"


def _word_hashes(text: Column | str) -> Column:
    """The hash of every word; words are what stands between spaces, tabs and line ends."""
    for blank in "\n\t\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.transform(F.array_remove(F.split(text, " "), ""), lambda word: F.xxhash64(word))


def _sliding(rows: DataFrame, source: str, target: str, width: int, combine: Callable[..., Column]) -> DataFrame:
    """``rows`` with an array ``target`` of what ``combine`` makes of every ``width`` neighbours in ``source``.

    Each step combines up to four results of the step before, which may overlap.
    """
    done = 1
    rows = rows.withColumn(target, F.col(source))
    while done < width:
        wide = min(4 * done, width)
        offsets = sorted({*range(done, wide - done, done), wide - done})
        head = F.slice(target, 1, F.greatest(F.size(target) - offsets[-1], F.lit(0)))
        rows = rows.withColumn(target, F.transform(head, lambda x, i: combine(
            x, *[F.get(target, i + n) for n in offsets])))
        done = wide
    return rows


def _may_hold(docs: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``docs`` with ``__held``, false only where ``key`` is not in the column ``key`` of ``keys``.

    The keys set bits in a map of at most 8 MB, however many there are, so
    that most documents without a match need not be shuffled for a join.
    """
    bit = F.pmod(key, F.lit(2 ** 26)) + 1
    bits = (keys.select(F.col("key").alias(key))
            .select(F.bitmap_bucket_number(bit).alias("__bucket"), F.bitmap_bit_position(bit).alias("at"))
            .groupBy("__bucket").agg(F.bitmap_construct_agg("at").alias("__bits")))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.get(F.reverse(F.split(F.lpad(F.bin(byte), 8, "0"), "")), (at % 8).cast("int")) == "1"
    return (docs.withColumn("__bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(bits), "__bucket", "left")
            .withColumn("__held", F.coalesce(held, F.lit(False))).drop("__bucket", "__bits"))


def _stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """Every window of ``min_words`` words, in stretches of neighbours that share their least gram.

    ``first`` and ``last`` are the places of the first words of a stretch's
    windows, ``whole`` is the hash of all its words, and ``loops`` says that
    ``gram`` occurs in it more than once. Equal windows have equal grams.
    """
    size = max(1, min_words // 6)
    grams = min_words - size + 1            # in one window

    def start(gram: Column, i: Column) -> Column:
        return F.when(~F.get("least", i - 1).eqNullSafe(gram), i)

    def stretch(first: Column, i: Column) -> Column:
        last = F.coalesce(F.get("starts", i + 1), F.size("least")) - 1
        gram = F.get("least", first)
        others = F.array_remove(F.slice("grams", first + 1, last - first + grams), gram)
        return F.struct(gram.alias("gram"), F.xxhash64(F.slice("hashes", first + 1, last - first + min_words)).alias("whole"),
                        (F.size(others) < last - first + grams - 1).alias("loops"), first.alias("first"), last.alias("last"))

    rows = docs.select("key", "doc_id", _word_hashes("text").alias("hashes"))
    rows = _sliding(_sliding(rows, "hashes", "grams", size, F.xxhash64), "grams", "least", grams, F.least)
    return (rows.withColumn("starts", F.filter(F.transform("least", start), lambda i: i.isNotNull()))
            # Outer, as the plain form adds a filter that works out all of the above twice.
            .select("key", "doc_id", F.inline_outer(F.transform("starts", stretch))).where("gram is not null"))


def _later(rows: DataFrame, *same: str) -> DataFrame:
    """The rows that are not the first with their values of ``same``, by document and then place."""
    place = F.struct("doc_id", "key", "first")
    origin = (rows.groupBy(*same).agg(F.min(place).alias("origin"), F.max(place).alias("end"))
              .where("origin <> end").drop("end"))
    return rows.join(origin, [*same]).where(place != F.col("origin"))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per distinct document, the ranges of words that repeat an earlier passage.

    A word belongs to one if any window of ``min_words`` words around it has
    occurred before. Stretches that are equal as a whole are settled by their
    hash. Where stretches share only their gram, or a stretch can repeat
    itself, the first copy of each is looked at window by window. So the work
    grows with the text and not with the square of a passage's copies, and no
    earlier copy is missed.
    """
    stretches = settle(_stretches(docs, min_words))
    shared = (stretches.groupBy("gram").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"))
              .where("n > 1").drop("n"))
    met = settle(stretches.join(shared, "gram", "left").where("mixed is not null or loops"))
    copies = _later(met, "gram", "whole").select("key", "doc_id", "first", "last")
    unclear = (met.where("mixed or loops").groupBy("gram", "whole")
               .agg(F.min(F.struct("doc_id", "key", "first", "last")).alias("at")).select("at.*")
               .groupBy("key", "doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans")))
    unclear = settle(unclear)
    source = (_may_hold(docs, "key", unclear).where("__held")
              .select(F.col("key").alias("from_key"), F.col("doc_id").alias("from_doc"), "text"))
    windows = (unclear.join(source, (F.col("key") == F.col("from_key")) & F.col("doc_id").eqNullSafe(F.col("from_doc")))
               .select("key", "doc_id", "spans", _word_hashes("text").alias("hashes"))
               .select("key", "doc_id", "hashes", F.explode("spans").alias("span"))
               .select("key", "doc_id", F.inline_outer(F.transform(
                   F.sequence("span.first", "span.last"), lambda i: F.struct(
                       i.alias("first"), F.xxhash64(F.slice("hashes", i + 1, min_words)).alias("window"))))))
    again = _later(settle(windows), "window").select("key", "doc_id", "first", F.col("first").alias("last"))
    order = Window.partitionBy("key", "doc_id").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (copies.unionByName(again).withColumn("last", F.col("last") + min_words - 1)
            .withColumn("apart", F.coalesce(F.col("first") > reach + 1, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("apart").over(order))
            .groupBy("key", "doc_id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("key", "doc_id").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs")))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, count: str | None = "removed_lines") -> DataFrame:
    """``docs`` with every passage deleted that repeats an earlier one, and ``count``, their number.

    A passage is a run of at least ``min_words`` words; it may begin and end
    anywhere in a line, and white space between words does not matter.
    The column ``count`` holds the lines deleted whole or in part, or sentences
    where lines hold several; it replaces a column of that name, and None
    leaves it out. A sentence ends behind ``.``, ``!`` or ``?`` or
    before a capital. Documents are ordered by ``doc_id``, and the first copy
    of a passage always stays, also within a document. Null, empty and
    unrepeated texts are unchanged, as are all other columns. Rows with equal
    id and text count as one document and get the same result.
    """
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    runs = repeated_runs(keyed.where("text is not null").select(F.col("__key").alias("key"), "doc_id", "text"),
                         min_words)
    runs = settle(runs)
    sorted_out = _may_hold(keyed, "__key", runs)
    runs = runs.select(F.col("key").alias("__run_key"), F.col("doc_id").alias("__run_doc"),
                       F.col("runs").alias("__runs"))
    joined = sorted_out.where("__held").join(runs, (F.col("__key") == F.col("__run_key"))
                        & F.col("doc_id").eqNullSafe(F.col("__run_doc")), "left")
    places = F.filter(F.transform("__pieces", lambda piece, i: F.when(piece.rlike(_WORD), i)), lambda i: i.isNotNull())
    # Piece places of the deleted runs, between two that stand for the ends of the text.
    gone = F.concat(F.array(F.struct(F.lit(-1).alias("first"), F.lit(-1).alias("last"))),
                    F.transform("__runs", lambda r: F.struct(F.get("__places", r["first"]).alias("first"),
                                                             F.get("__places", r["last"]).alias("last"))),
                    F.array(F.struct(F.size("__pieces").alias("first"), F.size("__pieces").alias("last"))))

    def part(first: Column, end: Column) -> Column:
        return F.array_join(F.slice("__pieces", first + 1, end - first), "")

    def ends_line(place: Column) -> Column:
        return F.endswith(F.get("__pieces", place), F.lit("\n"))

    def kept(run: Column, i: Column) -> Column:
        """What stands between a run and the next, after the line feed of a line that keeps its beginning."""
        inside = (run["first"] > 0) & ends_line(run["last"]) & ~ends_line(run["first"] - 1)
        return F.concat(F.when(inside, "\n").otherwise(""), part(run["last"] + 1, F.get("__gone", i + 1)["first"]))

    joint = F.array_join(F.transform(F.slice("__gone", 1, F.size("__gone") - 1), kept), "")
    # A text whose last lines went ends without a line feed, as before.
    joint = F.when(F.endswith("text", F.lit("\n")), joint).otherwise(F.regexp_replace(joint, r"\n\z", ""))
    text = F.when(F.col("__runs").isNull(), F.col("text")).otherwise(joint)
    lines = F.aggregate(F.slice("__gone", 2, F.size("__gone") - 2), F.lit(0), lambda n, run: n + F.size(
        F.filter(F.split(part(run["first"], run["last"] + 1), _CUT), lambda line: line.rlike(_WORD))))
    removed = F.when(F.col("__runs").isNull(), 0).otherwise(lines)
    cut = (joined.withColumn("__pieces", F.when(F.col("__runs").isNotNull(), F.regexp_extract_all(
        "text", F.lit(_PIECE), F.lit(0)))).withColumn("__places", places).withColumn("__gone", gone))
    kept_columns = [c for c in docs.columns if c != count]
    cut = cut.select(*[text.alias("text") if c == "text" else F.col(c) for c in kept_columns],
                     *([removed.alias(count)] if count else []))
    return cut.unionAll(sorted_out.where("not __held").select(*kept_columns, *([F.lit(0).alias(count)] if count else [])))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of fifty words or more that repeat earlier ones."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))

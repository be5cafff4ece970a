"""Cleaning, tokenising and counting words, on small hand-made corpora."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from meridian.functions.text import clean_text
from meridian.operators import text
from meridian.plans import words
from meridian.sources.sql import register_clean_function

SAMPLE = ["«Olá», disse-lhe  o João.", "", "o", "OLÁ - o Straße", "o\tJoão"]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id long, line string")


def counts(df):
    return {r["word"]: r["frequency"] for r in df.collect()}


def test_whitespace_mode(spark):
    got = counts(text.word_frequency(lines_df(spark, SAMPLE)))
    assert got == {"o": 4, "joao": 2, "ola": 2, "disselhe": 1, "strasse": 1}


def test_space_mode_counts_empty_words(spark):
    got = counts(text.word_frequency(lines_df(spark, SAMPLE), mode="space"))
    assert got == {"": 3, "o": 3, "ola": 2, "disselhe": 1, "joao": 1, "o\tjoao": 1, "strasse": 1}


def test_space_mode_after_dropping_short_lines(spark):
    got = counts(text.word_frequency(lines_df(spark, SAMPLE), mode="space", min_length=2))
    assert got == {"": 2, "o": 2, "ola": 2, "disselhe": 1, "joao": 1, "o\tjoao": 1, "strasse": 1}


def test_uncleaned_pieces_keep_case_and_punctuation(spark):
    got = counts(text.word_frequency(lines_df(spark, ["Casa casa,", "  "]), mode="space",
                                     min_length=2, clean=False))
    assert got == {"Casa": 1, "casa,": 1, "": 3}


@pytest.mark.parametrize("raw,clean", [
    ("ﬁnal ÆON œuvre ø", "final aeon oeuvre o"),
    ("café café", "cafe cafe"),
    (" \t Ελληνικά Кириллица\r", "ελληνικά кириллица"),
    ("“quoted” — dash… ‘single’ – «x»", "quoted  dash single  x"),
    ("İstanbul ÇÃ ß ẞ", "istanbul ca ss ss"),
    ("$100 + <tag> = 5% §2 🙂", "100  tag  5 §2 🙂"),
])
def test_clean_text_cases(spark, raw, clean):
    got = spark.createDataFrame([(raw,)], "line string").select(clean_text("line")).first()[0]
    assert got == clean


def test_cleaning_laws_on_odd_corpus(spark, odd_dir):
    cleaned = words.clean_lines(spark, odd_dir)
    again = cleaned.select(clean_text("clean").alias("again"), "clean")
    assert again.where(F.col("again") != F.col("clean")).count() == 0
    bad_edges = cleaned.where(F.col("clean").rlike(r"^\s|\s$"))
    assert bad_edges.count() == 0
    assert cleaned.where(F.col("clean").rlike("[A-Z]")).count() == 0


def test_sql_function_matches_column_cleaning(spark, odd_dir):
    name = register_clean_function(spark)
    corpus = words.corpus(spark, odd_dir)
    both = corpus.select(clean_text("line").alias("a"), F.expr(f"{name}(line)").alias("b"))
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_frequencies_sum_to_words_and_match_occurrences(spark, odd_dir):
    freq = words.word_frequency(spark, odd_dir)
    occ = words.word_occurrences(spark, odd_dir)
    summary = words.corpus_summary(spark, odd_dir).first()
    assert freq.agg(F.sum("frequency")).first()[0] == occ.count() == summary["num_words"]
    assert freq.count() == summary["num_distinct"]
    assert summary["num_lines"] == words.corpus(spark, odd_dir).count()
    by_word = counts(occ.groupBy("word").agg(F.count("*").alias("frequency")))
    assert by_word == counts(freq)


def test_space_pieces_are_spaces_plus_one(spark, odd_dir):
    corpus = words.corpus(spark, odd_dir)
    cleaned = corpus.select(clean_text("line").alias("c"))
    spaces = F.length("c") - F.length(F.replace("c", F.lit(" "), F.lit("")))
    expected = cleaned.agg(F.sum(spaces + 1)).first()[0]
    total = words.word_frequency_space_split(spark, odd_dir).agg(F.sum("frequency")).first()[0]
    assert total == expected


def test_word_order_of_line_does_not_matter(spark):
    a = counts(text.word_frequency(lines_df(spark, ["b a c", "a"])))
    b = counts(text.word_frequency(lines_df(spark, ["c a b", "A"])))
    assert a == b


def test_top_and_last_words_against_python(spark, odd_dir):
    freq = counts(words.word_frequency(spark, odd_dir))
    top = [(r["position"], r["word"], r["frequency"]) for r in words.top_words(spark, odd_dir).collect()]
    expected = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert sorted(top) == [(i + 1, w, f) for i, (w, f) in enumerate(expected)]
    last = [(r["position"], r["word"]) for r in words.last_words(spark, odd_dir).collect()]
    assert sorted(last) == [(i + 1, w) for i, w in enumerate(sorted(freq, reverse=True)[:10])]
    ranks = sorted((r["rank"], r["word"]) for r in words.ranked_words(spark, odd_dir).collect())
    assert ranks == [(i, w) for i, (w, _) in enumerate(expected)]


def test_preview_rows_are_real_counts(spark, odd_dir):
    freq = counts(words.word_frequency(spark, odd_dir))
    preview = words.word_counts_preview(spark, odd_dir).collect()
    assert len(preview) == min(20, len(freq))
    assert len({r["word"] for r in preview}) == len(preview)
    assert all(freq[r["word"]] == r["frequency"] for r in preview)


def test_transliteration_writes_other_scripts_in_latin(spark):
    df = lines_df(spark, ["Кириллица и Ελληνικά", "데이터 日本"])
    got = counts(text.word_frequency(df.withColumn("line", words.transliterate(F.col("line")))))
    assert got == {"kirillitsa": 1, "i": 1, "ellinika": 1, "deiteo": 1, "日本": 1}


def test_document_lines_split_at_newlines(spark):
    from meridian.sources.text import document_lines
    docs = spark.createDataFrame([(1, "a b\nc\n"), (2, None)], "doc_id long, text string")
    got = sorted(tuple(r) for r in document_lines(docs).collect())
    assert got == [(1, 1, "a b"), (1, 2, "c"), (1, 3, "")]


def test_read_lines_round_trip(spark, scratch_dir):
    path = f"{scratch_dir}/book.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(SAMPLE) + "\n")
    out = f"{scratch_dir}/counts"
    words.count_words_in_files(spark, path, out)
    assert counts(spark.read.parquet(out)) == {"o": 4, "joao": 2, "ola": 2, "disselhe": 1,
                                               "strasse": 1}


def test_every_folded_letter_cleans_to_its_small_spelling(spark):
    from meridian.functions.text import FOLD_MULTI, FOLD_SINGLE
    table = {**FOLD_SINGLE, **FOLD_MULTI}
    df = spark.createDataFrame([(ch,) for ch in table], "line string")
    got = dict(zip(table, (r[0] for r in df.select(clean_text("line")).collect())))
    assert got == {ch: spelled.lower() for ch, spelled in table.items()}


def test_signs_and_dotted_letters_fold_once(spark):
    from meridian.functions.text import clean_text
    df = spark.createDataFrame([("\u212b \u212a \u0140 \u0149",)], "line string")
    once = df.select(clean_text("line").alias("line"))
    assert once.first()[0] == "a k l n"
    assert once.select(clean_text("line")).first()[0] == "a k l n"


def test_accents_of_other_scripts_stay(spark):
    import unicodedata
    from meridian.functions.text import ascii_fold, clean_text_sql
    cases = {"И\u0306од": "и\u0306од", unicodedata.normalize("NFD", "Élève ñandú"): "eleve nandu",
             "a\u0301\u0323b": "ab", "ά \u0301": "ά \u0301", "e\u0301 и\u0306": "e и\u0306"}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    found = df.select("t", clean_text("t"), F.expr(clean_text_sql("t")), F.lower(ascii_fold(F.col("t")))).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {t: (c, c, c) for t, c in cases.items()}

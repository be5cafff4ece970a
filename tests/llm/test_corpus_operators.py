"""Corpus operators against plain Python versions, round trips and held-out accuracy.

All texts and labels here are made up for the tests; unless said otherwise they
include null and empty texts, repeated rows and a column that is not asked for.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meridian.llm import (bpe, contamination, language, lines, personal, quality, search, separators,
                          similar, toxicity)
from meridian.llm.graph import connected_components

SCHEMA = "doc_id long, text string, lang string, n int"


def table(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, 0) for i, t in enumerate(texts)], SCHEMA)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_search_equals_sorting_all_products(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(300)]
    rows += [(300, rows[7][1]), (301, rows[7][1]), (302, None), (303, [1.0, None]), (304, [float("nan")] * 6)]
    vectors = search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = search.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=5, shard_rows=64, query_rows=2).collect()
    whole = {i: np.floor(1024 * np.array(v)).astype(np.int64) for i, v in rows[:302]}
    expected = set()
    for q in (0, 100, 200, 300):
        best = sorted(((-int(whole[q] @ v), i) for i, v in whole.items() if i != q))[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    assert search.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_search_counts_repeated_rows_once(spark):
    rows = [(i, [i % 7, i % 5, 1]) for i in range(40)]
    single, double = (spark.createDataFrame(r, "vec_id long, vector array<bigint>") for r in (rows, rows * 2 + [(0, [9, 9, 9])]))
    asked = "vec_id % 10 = 0"
    found = search.nearest(double, double.where(asked), shard_rows=16, query_rows=2).collect()
    assert sorted(found) == sorted(search.nearest(single, single.where(asked)).collect()) and len(found) == 40


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n ", "a b", "A  b", "one", "one"]
    for _ in range(12):
        base = rng.choices(words, k=60)
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for at in rng.sample(range(60), edits):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    for percent, size in ((90, 3), (80, 5), (50, 1)):
        sets = []
        for t in texts:
            w = (t or "").lower().split()
            sets.append({tuple(w[i:i + size]) for i in range(max(len(w) - size, 0) + 1)} if w else set())
        least = list(range(len(texts)))
        for _ in texts:         # labels spread until nothing changes
            for a, x in enumerate(sets):
                for b, y in enumerate(sets):
                    if x and 100 * len(x & y) >= percent * len(x | y):
                        least[a] = min(least[a], least[b])
        found = by_id(similar.similar_documents(table(spark, texts), percent, size), "n_shingles", "component_id")
        assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, least))}


@pytest.mark.parametrize("percent,size", [(90, 3), (80, 5)])
def test_documents_that_overlap_in_part_do_not_chain_into_one_group(spark, percent, size):
    # Made-up texts: each shares half of its words with the next one, and the last two are near copies.
    words = [f"w{i}" for i in range(3100)]
    texts = [" ".join(words[i:i + 100]) for i in range(0, 3000, 50)]
    texts.append(texts[-1] + " end")
    rule, rows = similar.Threshold(percent), []
    for i, s in enumerate(similar.shingle_sets(texts, size)):
        rows.append((i, len(s), s[:rule.sampled(len(s))].view("int64").tolist(), similar.signature(s).tobytes()))
    sets = spark.createDataFrame(rows, "id long, n long, low array<long>, bits binary")
    groups = similar.candidate_groups(sets.drop("bits"), sets.drop("low"), rule)
    assert {tuple(r) for r in groups.select("node", "component").collect()} == {(59, 59), (60, 59)}


def test_shingles_tell_every_two_words_apart():
    # Made-up words: some hold zero characters, some are very long, some differ only in their last letter.
    words = ["x", "x\0", "\0x", "é", "\xa0", *("q" * n for n in (7, 8, 9, 16, 17, 63, 64, 65, 66, 100_000)),
             "q" * 64 + "r", "q" * 99_999 + "r"]
    sets = similar.shingle_sets([" ".join(words), *words, "\t".join(words).upper() + "\r\n", None, " \v\f"], 1)
    assert [len(s) for s in sets] == [len(words)] + [1] * len(words) + [len(words), 0, 0]
    assert sorted(int(s[0]) for s in sets[1:-3]) == sets[0].tolist()


def test_signatures_in_several_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_ROWS", 4)
    monkeypatch.setattr(similar, "BATCH_ROWS", 100)
    # Made-up texts: forty near copies of one text, each with a word of its own.
    texts = [" ".join(f"w{i}" for i in range(100)) + f" own{copy}" for copy in range(40)]
    found = by_id(similar.similar_documents(table(spark, texts), 90, 3), "n_shingles", "component_id")
    assert found == {i: (99, 0) for i in range(40)}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 20 for i in range(20, 41)} | {i: 100 for i in range(100, 130)}


def test_components_of_finished_stars_take_few_jobs(spark):
    edges = spark.createDataFrame([(i // 10 * 10, i) for i in range(200)], "a long, b long")
    spark.sparkContext.setJobGroup("finished stars", "components of stars")
    try:
        found = connected_components(edges)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("finished stars")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {r.node: r.component for r in found.collect()} == {i: i // 10 * 10 for i in range(200)}
    assert 0 < len(jobs) <= 14


def test_repeated_passages_are_deleted_after_their_first_copy(spark):
    passage = "\n".join(" ".join(f"p{i}x{j}" for j in range(20)) for i in range(4))
    single = " ".join(f"s{j}" for j in range(55))
    texts = [f"start\n{passage}\nend", f"other\n{passage} \n\nlast", f"{single}\nmine", f"yours\n{single}",
             "short line\nshort line", f"{single}\n{single}", None, "", "start\nend"]
    found = by_id(lines.drop_repeated_lines(table(spark, texts)), "text", "removed_lines")
    expected = [texts[0], "other\n\nlast", texts[2], "yours", texts[4], "", None, "", texts[8]]
    assert found == {i: (t, n) for i, (t, n) in enumerate(zip(expected, [0, 4, 0, 1, 0, 2, 0, 0, 0]))}
    assert lines.drop_repeated_lines(table(spark, texts).limit(0)).count() == 0


def test_repeated_passages_inside_lines_and_in_periodic_texts(spark):
    passage = " ".join(f"Begin a{i} b{i}, c{i} d{i} e{i} f{i} end." for i in range(7))
    short = passage[:len(passage) // 2]
    texts = [f"one two {passage} three four", f"Other words before {passage} and after\nlast {short}",
             "To " * 3000, f"clean {short}"]
    found = by_id(lines.drop_repeated_lines(table(spark, texts)), "text")
    assert found[0] == texts[0] and found[3] == texts[3]
    assert found[1] == f"Other words before and after\nlast {short}"
    assert found[2] == "To "


def words_left(texts, size=50):
    """Words that stay when every window of words that occurred before goes, in plain Python."""
    seen, left = set(), []
    for text in texts:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            gone |= set(range(i, i + size)) if window in seen else set()
            seen.add(window)
        left.append([w for i, w in enumerate(words) if i not in gone])
    return left


def test_repeated_passages_may_begin_and_end_inside_sentences(spark):
    rng = random.Random(5)
    source = [f"w{rng.randrange(3000)}" for _ in range(4000)]
    texts = [" ".join(source[:700])]
    for _ in range(150):        # passages around the limit, without sentence ends or capitals
        at, length = rng.randrange(3900), rng.choice((20, 48, 49, 50, 51, 52, 60, 90))
        texts.append(" ".join([*(f"n{rng.random()}" for _ in range(rng.randrange(9))), *source[at:at + length], "x",
                               *source[at // 2:at // 2 + length], "a b c " * rng.choice((0, 30))]))
    found = by_id(lines.drop_repeated_lines(table(spark, texts)), "text")
    assert [found[i].split() for i in range(len(texts))] == words_left(texts)
    whole = " ".join(f"v{i}" for i in range(50))
    found = by_id(lines.drop_repeated_lines(table(spark, [whole, f"Mine {whole}\nnext", f"a {whole} b."])), "text")
    assert found == {0: whole, 1: "Mine \nnext", 2: "a b."}


def test_passages_around_frequent_lines_are_found(spark):
    common = [" ".join(f"c{n}x{j}" for j in range(30)) + "." for n in range(6)]
    texts = [f"Start here.\n{line}\nDone." for line in common]
    for i in range(60):
        sides = [" ".join(f"{side}{i}x{j}" for j in range(14)) for side in "lr"]
        texts += [f"{sides[0]}.\n{common[i % 6]}\n{sides[1]}."] * 2
    found = by_id(lines.drop_repeated_lines(table(spark, texts)), "text")
    assert found == {i: "" if i > 6 and i % 2 else t for i, t in enumerate(texts)}


def test_repeated_passages_in_texts_with_carriage_returns(spark):
    passage = "".join(f"Line {i} has {' '.join(f'r{i}x{j}' for j in range(12))}.\r\n" for i in range(5))
    texts = [f"First.\r\n{passage}Last.\r\n", f"My own.\r\nWords here!\r\n{passage}Stay too.\r\n",
             passage.replace("\r", "")]
    found = by_id(lines.drop_repeated_lines(table(spark, texts)), "text", "removed_lines")
    assert found == {0: (texts[0], 0), 1: ("My own.\r\nWords here!\r\nStay too.\r\n", 5), 2: ("", 5)}


def test_personal_data_offsets_count_characters(spark):
    # Invented addresses and numbers.
    texts = ["é🙂 ann@mail.example.com", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111-1111 1111 and 4111",
             "call +1 (930) 555-2361.", None, "", "1" * 30_000, "x" * 30_000]
    found = personal.find_personal_data(table(spark, texts))
    assert by_id(found.withColumn("s", personal.spans_text(F.col("strict"))), "s") == dict(enumerate([
        "email:3:23", "email:0:5,email:5:11", "ip:0:7,ip:8:15", "card:0:19", "phone:5:22", "", "", "", ""]))


def test_phone_numbers_without_country_code_are_found_however_many(spark):
    # Invented numbers, half of them without a country code, and number lists that are too short for one.
    texts = [f"call {'+1 ' if i % 2 else ''}(930) 555-{2000 + i} today, 12 34 {10 + i % 90}" for i in range(400)]
    found = by_id(personal.find_personal_data(table(spark, texts)).withColumn(
        "s", personal.spans_text(F.concat("strict", "added"))), "s")
    assert found == {i: "phone:5:22" if i % 2 else "phone:5:19" for i in range(400)}


def test_boosted_trees_leave_rare_formats_alone():
    row = dict.fromkeys(personal.FEATURES, 0)
    model = personal.boost([row | {"kind": 3, "valid": 1, "n": 400, "hits": 400}, row | {"kind": 3, "n": 300, "hits": 1},
                            row | {"kind": 2, "valid": 1, "n": 1, "hits": 0}])
    assert model.score(row | {"kind": 3, "valid": 1}) >= model.threshold > model.score(row | {"kind": 3})
    assert personal.boost([]).threshold == float("inf")


def test_contamination_counts_words_inside_windows(spark):
    item = " ".join(f"q{i}" for i in range(14))
    items = spark.createDataFrame([("a", item), ("b", "Only, THREE words"), ("c", None), ("d", "!?")],
                                  "item_id string, text string")
    texts = [f"Ü x {item.upper().replace(' ', ', ')}! y", " ".join(f"q{i}" for i in range(9)), "only three-words; z",
             None, "", "lonely three words"]
    want = [(17, 14, ["a"]), (9, 0, []), (4, 3, ["b"]), (0, 0, []), (0, 0, []), (3, 0, [])]
    for chars in (10, 10_000):          # several automata, and one
        found = contamination.find_contamination(table(spark, texts), items, block_chars=chars)
        assert by_id(found, "n_words", "n_hit", "items") == dict(enumerate(want))
    assert [texts[0][s.start:s.end][:2] for s in by_id(found, "spans")[0]] == ["Q0"]
    assert contamination.keep_uncontaminated(table(spark, texts), items).count() == 4


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    texts = ["It's  HERE, we'll\tgo", "<|endoftext|>Hi<|startoftext|>", "İstanbul ΣΑΣ é Å ½", "日本語 🙂", "x" * 5000,
             "a\x1cb\x85c", "", " ", None, "It's  HERE, we'll\tgo"]
    found = bpe.encode_documents(table(spark, texts), bpe.tokenizer_spec(path))
    assert by_id(found, "ids") == {i: library.encode(t or "", add_special_tokens=False).ids
                                   for i, t in enumerate(texts)}


def test_transducer_shares_endings_and_finds_every_word():
    entries = {w: [i, i + 1] for i, w in enumerate(["walking", "talking", "walk", "talk", "é", "walked"])}
    lexicon = bpe.mapped(bpe.Transducer.compile(entries).tobytes())
    assert lexicon.lookup([*entries, "wal", "walkings", ""]) == [*entries.values(), None, None, None]
    assert len(lexicon.keys) < sum(len(w.encode()) for w in entries)
    assert bpe.mapped(bpe.Transducer.compile({}).tobytes()).lookup(["a"]) == [None]


@pytest.mark.parametrize("block", [1, 3, 100])
def test_separator_scan_stitches_blocks(spark, scratch_dir, block):
    files = {"a": [5, 6, 9, 9, 7, 9], "b": [9, 1, 2, 3, 4, 5, 6, 9, 8], "c": []}
    for name, ids in files.items():
        with open(os.path.join(scratch_dir, name), "wb") as file:
            file.write(np.array(ids, dtype="<u2").tobytes())
    found = separators.count_file_tokens(spark, scratch_dir, separator=9, block_tokens=block)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 1), ("b", 0, 0, 0), ("b", 1, 1, 6), ("b", 2, 8, 1)]


def test_classifiers_on_held_out_documents(spark, sf_small):
    languages = language.document_languages(spark, sf_small).where("held_out").toPandas()
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang").toPandas()
    both = languages.merge(docs, on="doc_id")
    assert (both.lang_pred == both.lang).mean() > 0.95 and both.accepted.mean() > 0.98
    labels = spark.read.parquet(f"{sf_small}/labels.parquet").toPandas()
    for job, label in ((toxicity.document_toxicity, "toxic"), (quality.document_quality, "quality")):
        both = job(spark, sf_small).where("held_out").toPandas().merge(labels, on="doc_id")
        assert (both.predicted == both[label]).mean() > 0.85


def test_classifiers_with_odd_rows(spark):
    texts = [None, "", "123 !?", "some words here"]
    model = language.train(["the cat sat"] * 30 + ["der hund lief"] * 30, np.array(["en"] * 30 + ["de"] * 30))
    found = by_id(language.identify_languages(table(spark, texts), model), "lang_pred", "score")
    assert [found[i] for i in range(3)] == [("und", 0.0)] * 3 and found[3][0] in ("en", "de")
    bad = toxicity.train(["nice day"] * 40 + ["you lout"] * 40, np.array([0] * 40 + [1] * 40))
    scores = by_id(toxicity.score_toxicity(table(spark, [*texts, "such a l0ut", "ѕuch a lоut"]), bad), "predicted")
    assert scores == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1, 5: 1}
    score = by_id(quality.score_quality(table(spark, texts), quality.train([], np.array([]))), "score")
    assert all(0 <= s <= 1 for s in score.values())
    empty = language.train([], np.array([]))
    assert set(by_id(language.identify_languages(table(spark, texts), empty), "lang_pred").values()) == {"und"}

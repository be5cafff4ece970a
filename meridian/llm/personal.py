"""Personal data: patterns propose spans, boosted trees judge those that the strict patterns miss."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.batches import settle
from meridian.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Strict patterns. Possessive repetition and a start that is not inside a run of the same
# characters, unless right after a match, keep the search linear on long runs.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold before a pattern is tried on it.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}

# Looser forms: written-out signs, bracketed dots, grouped numbers, numbers without a country code.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]{1,63}"
             r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![A-Za-z0-9.])[0-9]{1,3}(?:[\[(]?\.[\])]?[0-9]{1,3}){3}(?![A-Za-z0-9])",
    "card": r"(?<![A-Za-z0-9])[0-9]{4}(?:[\x20./-]{0,2}[0-9]{2,6}){2,4}(?![A-Za-z0-9])",
    "phone": r"(?<![A-Za-z0-9])(?:\([0-9]{1,5}\)|[0-9]{2,5})[\x20./-]{1,2}[0-9]{2,4}(?:[\x20./-][0-9]{2,4}){1,3}"
             r"(?![A-Za-z0-9])",
}
LOOSE_HINTS = {"email": r"@|[\[(]at[\])]", "ip": r"[0-9][\[(]?\.[\])]?[0-9]", "card": "[0-9]{4}",
               "phone": r"[0-9][)\x20./-]{1,3}[0-9]"}
# Words that announce personal data, as they stand before it.
CONTEXT = r"(?i)(mail|phone|tel|fax|call|mobile|cell|contact|kontakt|card|visa|karte|carte|tarjeta|addr|host|\bip)\W*\w*\W*$"

FEATURES = ("kind", "digits", "groups", "brackets", "valid", "context")


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a digit string satisfies the Luhn checksum."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The check that a strict match of ``kind`` must pass."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return F.regexp_replace(value, r"[\[()\]]", "").rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        digits = digits_of(value)
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits_of(value)).between(9, 15)
    return F.lit(True)


SPAN = "struct<start:bigint,end:bigint,value:string,before:string>"


def matches(text: Column, pattern: str, hint: str, keep: Callable[[Column], Column]) -> Column:
    """The non-overlapping matches of a pattern that ``keep`` accepts, with the characters before each.

    The text is cut at the matches; the lengths of pieces and matches add up to
    the offsets, which count characters, ``end`` exclusive.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("piece"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["piece"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"),
                        F.right(part["piece"], F.lit(24)).alias("before"))
        found = F.when(part["value"].isNotNull() & keep(part["value"]),
                       F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))
    return F.when(text.rlike(hint), F.aggregate(parts, start, step, lambda end: end["found"])).otherwise(none)


def strict_spans(text: Column) -> Column:
    """All strict matches by kind."""
    return F.struct(*[matches(text, STRICT[k], HINTS[k], partial(is_valid, k)).alias(k) for k in KINDS])


def loose_spans(text: Column) -> Column:
    """All loose candidates by kind; they overlap strict matches and each other."""
    return F.struct(*[matches(text, LOOSE[k], LOOSE_HINTS[k], lambda v: F.lit(True)).alias(k) for k in KINDS])


def described(found: DataFrame) -> DataFrame:
    """One row per candidate: its features, whole numbers of a few values each, and whether a strict match
    of its kind overlaps it."""
    def of_kind(number: int, kind: str) -> Column:
        return F.transform(F.col(f"loose.{kind}"), lambda c: F.struct(
            F.lit(number).alias("kind"), c["start"].alias("start"), c["end"].alias("end"),
            c["value"].alias("value"), c["before"].alias("before"),
            is_valid(kind, c["value"]).cast("int").alias("valid"),
            F.exists(F.col(f"strict.{kind}"), lambda b: touches(b, c)).cast("int").alias("strict")))

    kinds = [of_kind(i, k) for i, k in enumerate(KINDS)]
    digits = F.length(digits_of(F.col("c.value")))
    groups = F.size(F.split(F.trim(F.regexp_replace("c.value", "[^A-Za-z0-9]+", " ")), " "))
    return (found.select("row", F.explode(F.concat(*kinds)).alias("c"))
            .select("row", "c.start", "c.end", "c.strict", "c.kind",
                    F.least(F.floor(digits / 3), F.lit(7)).cast("int").alias("digits"),
                    F.least(groups, F.lit(6)).alias("groups"),
                    F.col("c.value").rlike(r"[\[()\]]").cast("int").alias("brackets"), "c.valid",
                    F.col("c.before").rlike(CONTEXT).cast("int").alias("context")))


@dataclass
class BoostedTrees:
    """Additive trees of depth two over small whole-number features, and the least score that redacts."""

    base: float = 0.0
    trees: list[tuple] = field(default_factory=list)     # (feature, cut, feature, cut, four leaf values)
    threshold: float = math.inf

    def score(self, row: dict) -> float:
        return self.base + sum(leaf[2 * (row[a] > x) + (row[b] > y)] for a, x, b, y, leaf in self.trees)

    def column(self) -> Column:
        """The same score as an expression."""
        total = F.lit(self.base)
        for a, x, b, y, leaf in self.trees:
            total = total + F.when(F.col(a) > x, F.when(F.col(b) > y, leaf[3]).otherwise(leaf[2])).otherwise(
                F.when(F.col(b) > y, leaf[1]).otherwise(leaf[0]))
        return total


def boost(table: list[dict], rounds: int = 12, rate: float = 0.5, doubt: float = 2.0,
          precision: float = 0.95) -> BoostedTrees:
    """Fit trees to a table of feature patterns with counts ``n`` and ``hits`` of strict matches.

    Every pattern also gets ``doubt`` imagined misses, so that rare and unseen
    formats stay unredacted. The threshold is the lowest score above which at
    least ``precision`` of all candidates, imagined ones included, are hits.
    """
    rows = [r | {"n": r["n"] + doubt} for r in table]
    model = BoostedTrees()
    if not sum(r["hits"] for r in rows):
        return model
    cuts = [(f, v) for f in FEATURES for v in sorted({r[f] for r in rows})[:-1]] or [("kind", len(KINDS))]
    share = sum(r["hits"] for r in rows) / sum(r["n"] for r in rows)
    model.base = math.log(share / (1 - share))
    score = [model.base] * len(rows)
    for _ in range(rounds):
        p = [1 / (1 + math.exp(-s)) for s in score]
        slope = [r["hits"] - r["n"] * q for r, q in zip(rows, p)]
        curve = [r["n"] * q * (1 - q) for r, q in zip(rows, p)]
        best = None
        for i, (a, x) in enumerate(cuts):
            for b, y in cuts[i:]:
                sums = [[0.0, 1.0] for _ in range(4)]
                for r, g, h in zip(rows, slope, curve):
                    leaf = sums[2 * (r[a] > x) + (r[b] > y)]
                    leaf[0] += g
                    leaf[1] += h
                gain = sum(g * g / h for g, h in sums)
                if best is None or gain > best[0]:
                    best = gain, (a, x, b, y, [rate * g / h for g, h in sums])
        model.trees.append(best[1])
        a, x, b, y, leaf = best[1]
        score = [s + leaf[2 * (r[a] > x) + (r[b] > y)] for s, r in zip(score, rows)]
    n = hits = 0.0
    for s, r in sorted(zip(score, rows), key=lambda z: -z[0]):
        n, hits = n + r["n"], hits + r["hits"]
        if hits >= precision * n:
            model.threshold = s - 1e-9
    return model


def numbered(number: int, kind: str) -> Column:
    """The strict spans of one kind, with the kind's number."""
    return F.transform(f"strict.{kind}", lambda s: F.struct(
        F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def touches(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def longer(a: Column, b: Column) -> Column:
    """Whether ``a`` is longer, or as long and earlier, or else of the earlier kind."""
    def rank(s: Column) -> Column:
        return F.struct(s["end"] - s["start"], -s["start"], -s["kind"])
    return rank(a) > rank(b)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document, the arrays ``strict`` and ``added`` of spans (kind number, start, end).

    Strict patterns give spans that always stay. Loose patterns propose more
    candidates, many of them overlapping. The boosted trees learn from all
    candidates of ``docs``, counted by feature pattern in a table whose size
    the features bound, which of them look like strict matches; every kind has
    its own trees and threshold. Candidates that fail the checks of their kind
    are the misses. One that passes but has no strict match may well be
    personal data, so it counts neither way. Accepted
    candidates that touch no strict span are added, the longest of
    overlapping ones. A null or empty text has no spans. Repeated rows give
    repeated results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = settle(docs.select("doc_id", strict_spans(text).alias("strict"), loose_spans(text).alias("loose"))
                   .withColumn("row", F.xxhash64("doc_id", "strict", "loose")))
    candidates = described(found.where(" or ".join(f"size(loose.{k}) > 0" for k in KINDS)))
    known = F.greatest("strict", 1 - F.col("valid"))
    table = candidates.groupBy(*FEATURES).agg(F.sum(known).alias("n"), F.sum("strict").alias("hits")).collect()
    table = sorted((r.asDict() for r in table), key=lambda r: [r[f] for f in FEATURES])
    accepted = F.lit(False)
    for i in range(len(KINDS)):
        model = boost([r for r in table if r["kind"] == i])
        accepted = F.when(F.col("kind") == i, model.column() >= F.lit(model.threshold)).otherwise(accepted)
    strict = F.concat(*[numbered(i, k) for i, k in enumerate(KINDS)])
    added = (candidates.where(accepted).where("strict = 0")
             .groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more")))
    free = F.filter(F.coalesce("more", F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")),
                    lambda a: ~F.exists("strict", lambda b: touches(a, b)))
    return (found.select("doc_id", "row", strict.alias("strict")).join(added, "row", "left")
            .select("doc_id", "strict", free.alias("free"))
            .select("doc_id", "strict", F.filter("free", lambda a: ~F.exists(
                "free", lambda b: touches(a, b) & longer(b, a))).alias("added")))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, joined by commas."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of strict spans, their digest and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    def count(number: int) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == number)).cast("long")

    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("strict")), 256).alias("base_sha256"),
                        spans_text(F.concat("strict", "added")).alias("spans"))

"""Operators over access logs: parsing, distinct clients, interval statistics, inverted index.

A raw log is a DataFrame with ``line`` (and ``line_id``); a typed log has
``ts, ip, status, method, url, exec_time``. Every aggregation here is
mergeable (count, sum, min, max, set union), so Spark combines map-side
before shuffling and a hot client or URL does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.exact import LIMB, billionths, billionths_text, decimal_key, limbs, mean_of_billionths, rounded_mean
from meridian.functions.text import WHITESPACE_CLASS, strip_space
from meridian.functions.weblog import (
    fixed_point,
    index_key,
    mean_from_fixed_point,
    parse_decimal,
    parse_iso_time,
    prefix_bucket,
    stats_label,
    tumble,
)
from meridian.operators.ordering import top_k, with_positions

FIELD_COUNT = 6
LOG_COLUMNS = ["ts", "ip", "status", "method", "url", "exec_time"]


def split_fields(line: Column | str, sep: str = "tab") -> Column:
    """Fields of a raw line: at every tab, or at runs of white space like ``str.split()``."""
    c = F.col(line) if isinstance(line, str) else line
    if sep == "tab":
        return F.split(c, "\t", -1)
    if sep == "whitespace":
        return F.array_remove(F.split(strip_space(c), WHITESPACE_CLASS + "+", -1), "")
    raise ValueError(f"unknown separator {sep!r}")


def complete_records(lines: DataFrame, sep: str = "tab", n: int = FIELD_COUNT) -> DataFrame:
    """Lines with exactly ``n`` fields, with the field array as ``fields``."""
    return (lines.withColumn("fields", split_fields("line", sep))
            .where(F.size("fields") == n))


def log_fields(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed request records from complete field arrays.

    Field 0 is the ISO time (null if unparsable), 1 the IP, 2 the status,
    3 the method, 4 the URL, 5 the execution time in seconds (null unless a
    decimal number).
    """
    f = F.col("fields")
    return records.select(
        *(keep or []),
        parse_iso_time(F.get(f, 0)).alias("ts"),
        F.get(f, 1).alias("ip"),
        F.get(f, 2).alias("status"),
        F.get(f, 3).alias("method"),
        F.get(f, 4).alias("url"),
        parse_decimal(F.get(f, 5)).alias("exec_time"),
    )


def parse_access_lines(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """Raw tab-separated lines to typed records, dropping lines without six fields."""
    return log_fields(complete_records(lines, "tab"), keep=[key])


def distinct_clients(log: DataFrame) -> DataFrame:
    """One row per distinct ``ip``, a null ip included once."""
    return log.select("ip").distinct()


def count_clients(log: DataFrame) -> DataFrame:
    """``total_ips``: the exact number of distinct non-null IPs."""
    return log.agg(F.count_distinct("ip").alias("total_ips"))


def interval_stats(log: DataFrame, seconds: int = 10) -> DataFrame:
    """``interval_start, num_requests, avg_time, min_time, max_time`` per tumbling interval.

    Rows without a time fall in no interval. ``num_requests`` counts every
    row; the time statistics ignore null execution times. Execution times are
    summed in fixed point, so the mean does not depend on row order.
    """
    return finish_interval_stats(
        log.where(F.col("ts").isNotNull())
        .groupBy(tumble("ts", seconds).alias("interval_start"))
        .agg(*interval_partials())
    )


def interval_partials() -> list[Column]:
    """Mergeable aggregates behind :func:`interval_stats`."""
    return [
        F.count(F.lit(1)).alias("num_requests"),
        F.sum(fixed_point("exec_time")).alias("_time_units"),
        F.count("exec_time").alias("_timed"),
        F.min("exec_time").alias("min_time"),
        F.max("exec_time").alias("max_time"),
    ]


def finish_interval_stats(partials: DataFrame) -> DataFrame:
    """Turn the mergeable sums of :func:`interval_partials` into the statistics columns."""
    return partials.select(
        "interval_start", "num_requests",
        mean_from_fixed_point(F.col("_time_units"), F.col("_timed")).alias("avg_time"),
        "min_time", "max_time",
    )


def order_intervals(stats: DataFrame, k: int | None = None) -> DataFrame:
    """Chronological intervals with a ``position``; with ``k``, only the first ``k``."""
    order = [F.col("interval_start").asc()]
    if k is not None:
        return top_k(stats, order, k)
    return with_positions(stats, order)


def client_index(log: DataFrame, seconds: int = 10) -> DataFrame:
    """``interval_start, url, ips``: sorted distinct non-null IPs per interval and URL.

    A null URL forms its own group. Sets are built with ``collect_set``,
    which deduplicates map-side before the shuffle.
    """
    return (log.where(F.col("ts").isNotNull())
            .groupBy(tumble("ts", seconds).alias("interval_start"), "url")
            .agg(F.sort_array(F.collect_set("ip")).alias("ips")))


def order_index(index: DataFrame, interval_asc: bool = True, url_asc: bool = True) -> DataFrame:
    """The inverted index with a ``position``, null URLs first in ascending order."""
    interval = F.col("interval_start").asc() if interval_asc else F.col("interval_start").desc()
    url = F.col("url").asc_nulls_first() if url_asc else F.col("url").desc_nulls_last()
    return with_positions(index, [interval, url])


def raw_client_count(lines: DataFrame) -> DataFrame:
    """``total_ips``: distinct field-1 texts among complete tab-separated lines."""
    return (complete_records(lines, "tab")
            .agg(F.count_distinct(F.get(F.col("fields"), 1)).alias("total_ips")))


def raw_interval_stats(lines: DataFrame, seconds: int = 10) -> DataFrame:
    """Interval statistics straight from raw tab-separated lines."""
    return interval_stats(parse_access_lines(lines).drop("line_id"), seconds)


def raw_client_index(lines: DataFrame, length: int = 18) -> DataFrame:
    """``index_key, ips``: IP sets keyed by time-text prefix and URL, from raw lines.

    Times need not parse; the key is built from the text as written.
    """
    f = F.col("fields")
    return (complete_records(lines, "tab")
            .groupBy(index_key(prefix_bucket(F.get(f, 0), length), F.get(f, 4)).alias("index_key"))
            .agg(F.sort_array(F.collect_set(F.get(f, 1))).alias("ips")))


def interval_stats_labels(lines: DataFrame, length: int = 18, digits: int = 3) -> DataFrame:
    """``bucket, label`` per time-text prefix, from lines split at white-space runs.

    The label is ``count: N, min: X, max: Y, avg: Z``: N counts the bucket's
    complete lines; X, Y, Z come from the field-5 values that are decimal
    numbers, of any length, rounded half up and printed with ``digits``
    decimals. A bucket without such values has a null label.

    Values of at most nine digits on either side of the point are combined as
    whole billionths. Longer ones are counted by value and their digits summed
    in groups of nine; only buckets that hold any pay for that.
    """
    f = F.col("fields")
    # Read through a generator, as a plain filter would split every line twice.
    whole_line = F.when(F.size(f) == FIELD_COUNT, F.array(F.struct(
        prefix_bucket(F.get(f, 0), length).alias("bucket"), F.get(f, 5).alias("value"))))
    values = (lines.select(split_fields("line", "whitespace").alias("fields")).select(F.inline(whole_line))
              .withColumn("units", billionths("value"))
              .withColumn("long", F.when(F.col("units").isNull(), decimal_key("value"))))
    counted = values.groupBy("bucket", "long").agg(
        F.count(F.lit(1)).alias("n"), F.count("units").alias("short"), F.min("units").alias("low"), F.max("units").alias("high"),
        F.sum(F.call_function("div", "units", F.lit(LIMB))).alias("whole"), F.sum(F.col("units") % LIMB).alias("fraction"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0         # a long value gives one row for each group of digits
    sums = (counted.select("*", F.posexplode_outer(F.when(F.col("long").isNotNull(), limbs("long"))))
            .groupBy("bucket", F.col("col.place").alias("place"))
            .agg(F.sum(F.when(first, F.col("n"))).alias("n"), F.sum(F.when(first & F.col("long").isNotNull(), F.col("n"))).alias("longs"),
                 F.sum("short").alias("shorts"), F.min("low").alias("low"), F.max("high").alias("high"),
                 F.max("whole").alias("whole"), F.max("fraction").alias("fraction"),
                 F.min("long").alias("long_low"), F.max("long").alias("long_high"), F.sum(F.col("col.value") * F.col("n")).alias("value")))
    place = F.when(F.col("place").isNotNull(), F.struct("place", "value"))
    parts = (sums.groupBy("bucket")
             .agg(F.sum("n").alias("n"), F.coalesce(F.sum("longs"), F.lit(0)).alias("longs"),
                  F.sum(F.when(F.col("place").isNull(), F.col("shorts"))).alias("shorts"),
                  *[F.max(c).alias(c) for c in ("low", "high", "whole", "fraction", "long_high")], F.min("long_low").alias("long_low"),
                  F.collect_list(place).alias("sums")))

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    total = F.col("whole").cast("decimal(28,0)") * LIMB + F.col("fraction")
    short = stats_label(F.col("n"), *[mean_of_billionths(sum_, count, digits) for sum_, count in (
        (F.col("low"), one), (F.col("high"), one), (total, F.col("shorts")))])
    low, high = (decimal_key(billionths_text(F.col(c))) for c in ("low", "high"))
    all_sums = F.concat("sums", F.array(*[F.struct(F.lit(at).alias("place"), F.coalesce(c, none).alias("value"))
                                          for at, c in ((-1, F.col("fraction")), (0, F.col("whole")))]))
    numbers = F.concat(
        F.transform(F.array(F.least("long_low", low), F.greatest("long_high", high)),
                    lambda key: F.struct(limbs(key).alias("sums"), one.alias("count"))),
        F.array(F.struct(all_sums.alias("sums"), (F.col("longs") + F.coalesce("shorts", none)).alias("count"))))
    shown = F.transform(numbers, lambda number: rounded_mean(number["sums"], number["count"], digits))
    long = F.get(F.transform(F.array(shown), lambda texts: stats_label(F.col("n"), *[F.get(texts, i) for i in range(3)])), 0)
    return parts.select("bucket", F.when(F.col("longs") > 0, long).when(F.col("shorts") > 0, short).alias("label"))

"""How clients use a site and how the server bears it: visits, bursts and page health.

The inputs have the columns of a typed log (``ts, ip, status, url,
exec_time``). Requests are combined before they are gathered by client or
page, so one busy client or page does not fill a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.weblog import time_bucket
from meridian.operators.ordering import with_positions
from meridian.operators.partners import similar_sets
from meridian.operators.percentiles import exact_percentiles
from meridian.operators.running import running_before


def page_path(url: Column | str) -> Column:
    """The part of a URL before its first ``?``."""
    return F.substring_index(url, "?", 1)


def client_visits(log: DataFrame, pause: int = 30) -> DataFrame:
    """``ip, visit_start, visit_end, num_requests, num_urls, entry_url, exit_url``, one row per visit.

    A request at most ``pause`` minutes after the client's one before belongs
    to the same visit. The entry and exit URLs come from the earliest and the
    latest request with a URL; at the same time the smallest URL counts.

    Requests of one client within the same ``pause`` minutes by the clock are
    never apart, so they are first combined for each URL. What is left to be
    put in order is one row per client and such stretch of time.
    """
    stretches = (log.where(F.col("ts").isNotNull() & F.col("ip").isNotNull())
                 .groupBy("ip", time_bucket("ts", 60 * pause).alias("stretch"), "url")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")))
    order = Window.partitionBy("ip").orderBy("stretch")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begins = F.when(F.coalesce(gap > 60_000_000 * pause, F.lit(True)), F.col("first"))
    starts = (stretches.groupBy("ip", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("begins", begins)
              .select("ip", "stretch", F.last("begins", ignorenulls=True).over(order).alias("visit_start")))
    pages = (stretches.join(starts, ["ip", "stretch"]).groupBy("ip", "visit_start", "url")
             .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))
    with_url = F.col("url").isNotNull()
    entry = F.min(F.when(with_url, F.struct(F.unix_micros("first").alias("at"), "url")))
    exit_ = F.min(F.when(with_url, F.struct((-F.unix_micros("last")).alias("at"), "url")))
    return (pages.groupBy("ip", "visit_start")
            .agg(F.max("last").alias("visit_end"), F.sum("n").alias("num_requests"), F.count("url").alias("num_urls"),
                 entry.alias("entry"), exit_.alias("exit"))
            .select("ip", "visit_start", "visit_end", "num_requests", "num_urls",
                    F.col("entry.url").alias("entry_url"), F.col("exit.url").alias("exit_url")))


def request_bursts(log: DataFrame, seconds: int = 10, factor: int = 10) -> DataFrame:
    """``burst_start, burst_end, ip, num_requests, share``: who sent the requests that flooded the server.

    An interval is flooded if it has more than ``factor`` times the median
    number of requests of all intervals with any. Flooded intervals without a
    gap are one burst; ``share`` is a client's part of its requests. Requests
    without an IP are one client.
    """
    seen = log.where(F.col("ts").isNotNull())
    load = seen.groupBy(time_bucket("ts", seconds).alias("start")).agg(F.count(F.lit(1)).alias("n"))
    usual = load.agg(F.median("n")).scalar()        # the median's buffer holds each different number once
    flooded = load.where(F.col("n") > usual * factor)
    # Neighbours are as many intervals apart as places, so they agree in the difference of the two.
    step = seconds * 1_000_000
    numbered = with_positions(flooded, [F.col("start").asc()])
    numbered = numbered.withColumn("run", F.unix_micros("start") / F.lit(step) - F.col("position"))
    bursts = numbered.groupBy("run").agg(F.min("start").alias("burst_start"), F.max("start").alias("latest"), F.sum("n").alias("total"))
    places = numbered.select("start", "run").join(bursts, "run").drop("run")
    sent = (seen.withColumn("start", time_bucket("ts", seconds)).join(places, "start")
            .groupBy("burst_start", "latest", "total", "ip").agg(F.count(F.lit(1)).alias("num_requests")))
    end = F.timestamp_micros(F.unix_micros("latest") + step)
    return sent.select("burst_start", end.alias("burst_end"), "ip", "num_requests",
                       (F.col("num_requests") / F.col("total")).alias("share"))


def page_health(log: DataFrame) -> DataFrame:
    """``path, num_requests, client_errors, server_errors, median_time, p95_time`` of every page.

    A page is its URL without the query. Errors are statuses of exactly three
    digits that begin with 4 and 5. The percentiles of the execution time are
    exact and interpolated; null and NaN times are left out.
    """
    pages = log.where(F.col("url").isNotNull()).withColumn("path", page_path("url"))

    def errors(first: int) -> Column:
        return F.count(F.when(F.col("status").rlike(rf"\A{first}[0-9]{{2}}\z"), 1))

    counts = pages.groupBy("path").agg(F.count(F.lit(1)).alias("num_requests"), errors(4).alias("client_errors"),
                                       errors(5).alias("server_errors"))
    times = exact_percentiles(pages, ["path"], "exec_time", {"median_time": 50, "p95_time": 95})
    return counts.join(times, "path", "left")


def server_load(log: DataFrame, seconds: int = 10) -> DataFrame:
    """``interval_start, peak_requests, mean_requests``: requests in progress in every interval with a request.

    A request is in progress from ``ts`` for ``exec_time`` seconds, to the
    microsecond; one without a positive, finite time never is. Starts and ends
    are summed by moment and followed within each interval; what is under way
    at an interval's start is carried on by one row for each interval and day.
    """
    step = seconds * 1_000_000
    time = F.col("exec_time")
    lasts = F.when((time > 0) & (time < 1e12), F.round(time * 1_000_000).cast("long"))     # false for NaN
    seen = log.where(F.col("ts").isNotNull()).select(F.unix_micros("ts").alias("at"), F.when(lasts > 0, lasts).alias("lasts"))

    def cut(at: str, width: int) -> Column:
        return F.col(at) - F.pmod(at, F.lit(width))

    # A request that is never in progress changes nothing, but its interval is asked for like the others.
    in_progress = F.col("lasts").isNotNull()
    changes = (seen.select(F.inline(F.array(
        F.struct(F.when(in_progress, F.col("at")).otherwise(cut("at", step)).alias("at"), F.when(in_progress, 1).otherwise(0).alias("change")),
        F.struct((F.col("at") + F.col("lasts")).alias("at"), F.lit(-1).alias("change")))))
        .where(F.col("at").isNotNull()))
    sums = (changes.groupBy(cut("at", step).alias("start")).agg(F.sum("change").alias("change"), (F.max("change") >= 0).alias("asked"))
            .withColumns({"day": cut("start", 8640 * step), "all": F.lit(0)}))
    before = running_before(sums, ["all"], "day", ["start"], "change", "before", F.sum,
                            lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).where("asked").select("start", "before")
    # Within an interval, only what is added to the requests under way at its start is followed.
    moments = changes.groupBy("at").agg(F.sum("change").alias("change")).withColumn("start", cut("at", step))
    added = (moments.withColumn("added", F.sum("change").over(Window.partitionBy("start").orderBy("at")))
             .groupBy("start").agg(F.max("added").alias("most"), F.min("at").alias("first"),
                                   F.sum(F.col("change") * (F.col("start") + step - F.col("at"))).alias("time")))
    at_start = F.when(F.col("first") > F.col("start"), F.lit(0).cast("long"))       # else ``most`` includes that moment
    return (added.join(before, "start")
            .select(F.timestamp_micros("start").alias("interval_start"),
                    (F.col("before") + F.greatest("most", at_start)).alias("peak_requests"),
                    ((F.col("before") * step + F.col("time")) / F.lit(float(step))).alias("mean_requests")))


def related_pages(log: DataFrame, top: int = 10, wide: int = 8192) -> DataFrame:
    """``path, rank, related_path, common_clients, similarity``: the pages most used by the same clients.

    ``similarity`` is the clients of both pages divided by those of either.
    Ties go to more common clients, then to the smaller path. Only pages with
    a common client are listed, and rows without IP or URL are ignored.

    Pages are compared in blocks about ``wide`` pages wide, so that the pairs
    of pages which a crawler makes are counted in memory and never written.
    """
    used = log.where(F.col("ip").isNotNull() & F.col("url").isNotNull()).select("ip", page_path("url").alias("path"))
    pages = with_positions(used.select("path").distinct(), [F.col("path")], "id")
    pairs = used.join(pages, "path").select("id", F.xxhash64("ip").alias("member")).distinct()
    found = similar_sets(pairs, -(-pages.count() // wide), top)
    return (found.join(pages, "id").join(pages.select(F.col("id").alias("other"), F.col("path").alias("related_path")), "other")
            .select("path", "rank", "related_path", F.col("common").alias("common_clients"), "similarity"))

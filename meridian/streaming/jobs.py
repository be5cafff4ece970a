"""Streaming jobs: the batch jobs' results kept current over tables read as streams.

Each job has a ``start_*`` function that starts the stream from a source
path into an output folder with a checkpoint folder, and a ``current_*``
function that reads the result as it stands. ``max_files_per_trigger`` bounds
a micro-batch, so that a large backlog is worked off in steps. Restarting a ``start_*`` call
with the same checkpoint resumes from the saved offsets and state. The
``stream_*`` functions run a job over a folder of tables until everything
available is consumed, in a new run folder under ``spark.checkpoint.dir``,
and return the result.

Aggregations carry no watermark unless stated: late rows, however late,
still update their group, and the state grows with the number of groups
(intervals, words, cells), not with the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meridian.functions.weblog import tumble
from meridian.operators import text, trips, weblog
from meridian.session import run_folder
from meridian.sources.tables import table_path
from meridian.sources.trips import typed_trips
from meridian.streaming.sinks import read_current, start_append, start_upsert
from meridian.streaming.sources import stream_table


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _read(spark: SparkSession, path: str, schema: str,
          reader: Callable[[], DataFrame]) -> DataFrame:
    """The stream's output, or an empty table of ``schema`` if nothing was written yet."""
    if _exists(spark, path):
        return reader()
    return spark.createDataFrame([], schema)


def run_until_caught_up(start: Callable[[str, str], StreamingQuery], spark: SparkSession,
                        name: str) -> str:
    """Run ``start(out, checkpoint)`` in a new run folder until all input is consumed."""
    folder = run_folder(spark, name)
    query = start(f"{folder}/out", f"{folder}/checkpoint")
    query.awaitTermination()
    return f"{folder}/out"


# Word counts --------------------------------------------------------------------------

WORD_SCHEMA = "word string, frequency bigint"


def start_word_frequency(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         **trigger) -> StreamingQuery:
    """Start counting words of the corpus table at ``source`` as its files arrive."""
    lines = stream_table(spark, source, max_files_per_trigger).select("line_id", "line")
    return start_upsert(text.word_frequency(lines), out, checkpoint, **trigger)


def current_word_frequency(spark: SparkSession, out: str) -> DataFrame:
    """The word counts as they stand in the output of :func:`start_word_frequency`."""
    return _read(spark, out, WORD_SCHEMA,
                 lambda: read_current(spark, out, ["word"], ["frequency"]))


def stream_word_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running default word counts over ``book_lines`` read as a stream."""
    source = table_path(sf_dir, "book_lines")
    out = run_until_caught_up(lambda o, c: start_word_frequency(spark, source, o, c), spark,
                              "stream_word_frequency")
    return current_word_frequency(spark, out)


# Access log -----------------------------------------------------------------------------

PARSED_SCHEMA = ("line_id bigint, ts timestamp, ip string, status string, method string, "
                 "url string, exec_time double")
INTERVAL_SCHEMA = ("interval_start timestamp, num_requests bigint, avg_time double, "
                   "min_time double, max_time double")
INDEX_SCHEMA = "interval_start timestamp, url string, ips array<string>"


def start_parse_access_lines(spark: SparkSession, source: str, out: str, checkpoint: str,
                             max_files_per_trigger: int | None = None,
                             **trigger) -> StreamingQuery:
    """Start appending typed records of complete raw lines as their files arrive."""
    lines = stream_table(spark, source, max_files_per_trigger).select("line_id", "line")
    return start_append(weblog.parse_access_lines(lines), out, checkpoint, **trigger)


def stream_parse_access_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed records of complete raw lines, appended exactly once as lines arrive."""
    source = table_path(sf_dir, "access_lines")
    out = run_until_caught_up(lambda o, c: start_parse_access_lines(spark, source, o, c), spark,
                              "stream_parse_access_lines")
    return _read(spark, out, PARSED_SCHEMA, lambda: spark.read.parquet(out))


def _interval_groups(log: DataFrame, seconds: int) -> DataFrame:
    return (log.where(F.col("ts").isNotNull())
            .groupBy(tumble("ts", seconds).alias("interval_start"))
            .agg(*weblog.interval_partials()))


_INTERVAL_PARTS = ["num_requests", "_time_units", "_timed", "min_time", "max_time"]


def start_interval_latency(spark: SparkSession, source: str, out: str, checkpoint: str,
                           seconds: int = 10, max_files_per_trigger: int | None = None,
                           **trigger) -> StreamingQuery:
    """Start keeping the 10-second statistics of the log at ``source`` current."""
    log = stream_table(spark, source, max_files_per_trigger).select("ts", "exec_time")
    return start_upsert(_interval_groups(log, seconds), out, checkpoint, **trigger)


def current_interval_latency(spark: SparkSession, out: str) -> DataFrame:
    """The interval statistics as they stand in the output of :func:`start_interval_latency`."""
    return _read(spark, out, INTERVAL_SCHEMA, lambda: weblog.finish_interval_stats(
        read_current(spark, out, ["interval_start"], _INTERVAL_PARTS)))


def stream_interval_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running 10-second statistics; late rows still update their own interval."""
    source = table_path(sf_dir, "access_log")
    out = run_until_caught_up(lambda o, c: start_interval_latency(spark, source, o, c), spark,
                              "stream_interval_latency")
    return current_interval_latency(spark, out)


def start_interval_latency_watermarked(spark: SparkSession, source: str, out: str,
                                       checkpoint: str, lateness: str = "1 hour",
                                       seconds: int = 10, max_files_per_trigger: int | None = None,
                                       **trigger) -> StreamingQuery:
    """Intervals are emitted once, when the watermark (latest time minus ``lateness``) passes them.

    Rows later than the bound are dropped, and the state holds only the open
    intervals.
    """
    log = stream_table(spark, source, max_files_per_trigger).select("ts", "exec_time").where(F.col("ts").isNotNull())
    closed = (log.withWatermark("ts", lateness)
              .groupBy(F.window("ts", f"{seconds} seconds").alias("interval"))
              .agg(*weblog.interval_partials())
              .select(F.col("interval.start").alias("interval_start"), *_INTERVAL_PARTS))
    return start_append(weblog.finish_interval_stats(closed), out, checkpoint, **trigger)


def stream_interval_latency_watermarked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closed 10-second intervals of the log, with rows over an hour late dropped."""
    source = table_path(sf_dir, "access_log")
    out = run_until_caught_up(
        lambda o, c: start_interval_latency_watermarked(spark, source, o, c), spark,
        "stream_interval_latency_watermarked")
    return _read(spark, out, INTERVAL_SCHEMA, lambda: spark.read.parquet(out))


def start_client_index(spark: SparkSession, source: str, out: str, checkpoint: str,
                       seconds: int = 10, max_files_per_trigger: int | None = None,
                       **trigger) -> StreamingQuery:
    """Start keeping the interval-URL inverted index of the log at ``source`` current."""
    log = stream_table(spark, source, max_files_per_trigger).select("ts", "ip", "url").where(F.col("ts").isNotNull())
    sets = (log.groupBy(tumble("ts", seconds).alias("interval_start"), "url")
            .agg(F.collect_set("ip").alias("ips")))
    return start_upsert(sets, out, checkpoint, **trigger)


def current_client_index(spark: SparkSession, out: str) -> DataFrame:
    """The inverted index as it stands, IP lists sorted."""
    return _read(spark, out, INDEX_SCHEMA, lambda: read_current(
        spark, out, ["interval_start", "url"], ["ips"]).withColumn("ips", F.sort_array("ips")))


def stream_client_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The interval-URL inverted index, with late rows joining their interval's set."""
    source = table_path(sf_dir, "access_log")
    out = run_until_caught_up(lambda o, c: start_client_index(spark, source, o, c), spark,
                              "stream_client_index")
    return current_client_index(spark, out)


def start_distinct_clients(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           **trigger) -> StreamingQuery:
    """Append each IP the first time it is seen; the state remembers every IP seen."""
    ips = stream_table(spark, source, max_files_per_trigger).select("ip").where(F.col("ip").isNotNull())
    return start_append(ips.dropDuplicates(["ip"]), out, checkpoint, **trigger)


def current_client_count(spark: SparkSession, out: str) -> DataFrame:
    """``total_ips``: the number of distinct IPs seen so far."""
    seen = _read(spark, out, "ip string", lambda: spark.read.parquet(out))
    return seen.agg(F.count(F.lit(1)).alias("total_ips"))


def stream_count_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running exact number of distinct non-null IPs."""
    source = table_path(sf_dir, "access_log")
    out = run_until_caught_up(lambda o, c: start_distinct_clients(spark, source, o, c), spark,
                              "stream_count_clients")
    return current_client_count(spark, out)


# Trips ------------------------------------------------------------------------------------

DENSITY_SCHEMA = "grid_row int, grid_col int, pickups bigint"
AREA_SCHEMA = ("hour int, grid_row int, grid_col int, avg_revenue double, empty_taxis bigint, "
               "num_trips bigint, profitability_index double")


def start_pickup_density(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         **trigger) -> StreamingQuery:
    """Start keeping in-bounds pickups per cell of the trips at ``source`` current."""
    return start_upsert(trips.pickup_density(typed_trips(stream_table(spark, source, max_files_per_trigger))), out,
                        checkpoint, **trigger)


def current_pickup_density(spark: SparkSession, out: str) -> DataFrame:
    """The pickup counts per cell as they stand."""
    return _read(spark, out, DENSITY_SCHEMA,
                 lambda: read_current(spark, out, ["grid_row", "grid_col"], ["pickups"]))


def stream_pickup_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running in-bounds pickups per cell; late trip records still count."""
    source = table_path(sf_dir, "trips")
    out = run_until_caught_up(lambda o, c: start_pickup_density(spark, source, o, c), spark,
                              "stream_pickup_density")
    return current_pickup_density(spark, out)


_AREA_PARTS = ["num_trips", "_revenue_units", "empty_taxis"]


def start_area_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      **trigger) -> StreamingQuery:
    """Demand and supply sums per area-hour from one streaming aggregation."""
    prepared = trips.prepared_trips(typed_trips(stream_table(spark, source, max_files_per_trigger)))
    return start_upsert(trips.area_totals(prepared), out, checkpoint, **trigger)


def current_area_profitability(spark: SparkSession, out: str) -> DataFrame:
    """The area-hour table computed from the demand and supply sums as they stand."""
    def finish() -> DataFrame:
        totals = read_current(spark, out, trips.AREA_KEYS, _AREA_PARTS)
        both_sides = (F.col("num_trips") > 0) & (F.col("empty_taxis") > 0)
        return trips.score_areas(totals.where(both_sides))
    return _read(spark, out, AREA_SCHEMA, finish)


def stream_area_profitability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The area-hour table kept current as trip records arrive, late ones included."""
    source = table_path(sf_dir, "trips")
    out = run_until_caught_up(lambda o, c: start_area_totals(spark, source, o, c), spark,
                              "stream_area_profitability")
    return current_area_profitability(spark, out)

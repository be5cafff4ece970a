"""Access-log jobs over ``access_lines(line_id, line)`` (raw) and ``access_log`` (headed, typed).

The ``*_DUCKDB`` constants state the same results in DuckDB SQL over views
named like the tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.functions.text import WHITESPACE_CLASS
from meridian.functions.weblog import DECIMAL_PATTERN
from meridian.operators import approx, weblog
from meridian.sources.sql import register_views
from meridian.sources.tables import read_table, write_table
from meridian.sources.weblog import read_raw_log

RAW_LOG = "access_lines"
HEADED_LOG = "access_log"


def raw_lines(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Raw log lines; ``partitions`` as in :func:`read_table`."""
    return read_table(spark, base_dir, RAW_LOG, ["line_id", "line"], partitions)


def headed_log(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The headed, typed access log, optionally narrowed to ``columns``."""
    return read_table(spark, base_dir, HEADED_LOG, columns)


def parse_access_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed request records of the complete raw lines."""
    return weblog.parse_access_lines(raw_lines(spark, base_dir))


def parse_log_files(spark: SparkSession, text_path: str, out_path: str) -> None:
    """Read raw log text files, keep complete lines and write typed records as Parquet.

    Text files carry no line ids, so records are written without one.
    """
    records = weblog.log_fields(weblog.complete_records(read_raw_log(spark, text_path)))
    write_table(records, out_path)


def distinct_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct client IP, a null IP included once."""
    return weblog.distinct_clients(headed_log(spark, base_dir, ["ip"]))


def count_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """``total_ips``: the exact number of distinct non-null client IPs."""
    return weblog.count_clients(headed_log(spark, base_dir, ["ip"]))


def count_clients_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """``total_ips``: distinct IP texts among complete raw lines."""
    return weblog.raw_client_count(raw_lines(spark, base_dir))


def approx_count_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct IPs (theta sketch, about 1% standard error; exact while they are few)."""
    return approx.approx_distinct(headed_log(spark, base_dir, ["ip"]), "ip", "total_ips_estimate")


def interval_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request count and mean, minimum and maximum execution time per 10-second interval."""
    return weblog.interval_stats(headed_log(spark, base_dir, ["ts", "exec_time"]))


def interval_latency_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10-second statistics computed straight from complete raw lines."""
    return weblog.raw_interval_stats(raw_lines(spark, base_dir))


def interval_stats_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """``bucket, label``: text statistics per 18-character time prefix."""
    return weblog.interval_stats_labels(raw_lines(spark, base_dir))


def first_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten earliest intervals with their statistics and positions 1-10."""
    return weblog.order_intervals(interval_latency(spark, base_dir), 10)


def client_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """``interval_start, url, ips``: sorted distinct IPs per 10-second interval and URL."""
    return weblog.client_index(headed_log(spark, base_dir, ["ts", "ip", "url"]))


def client_index_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """``index_key, ips``: IP sets keyed by time-text prefix and URL, from raw lines."""
    return weblog.raw_client_index(raw_lines(spark, base_dir))


def client_index_latest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inverted index from the latest interval back, URLs A to Z, with positions."""
    return weblog.order_index(client_index(spark, base_dir), interval_asc=False, url_asc=True)


def client_index_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inverted index from the earliest interval on, URLs A to Z, with positions."""
    return weblog.order_index(client_index(spark, base_dir), interval_asc=True, url_asc=True)


def client_index_reversed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inverted index from the latest interval back, URLs Z to A, with positions."""
    return weblog.order_index(client_index(spark, base_dir), interval_asc=False, url_asc=False)


def intervals_chronological(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every interval's latency statistics in time order, with positions."""
    return weblog.order_intervals(interval_latency(spark, base_dir))


INTERVAL_LATENCY_SQL = """
SELECT window.start AS interval_start,
       count(*) AS num_requests,
       CASE WHEN count(exec_time) > 0
            THEN CAST(sum(round(exec_time * 1e9)) AS DOUBLE) / 1e9 / count(exec_time)
       END AS avg_time,
       min(exec_time) AS min_time,
       max(exec_time) AS max_time
FROM {view}
WHERE ts IS NOT NULL
GROUP BY window(ts, '10 seconds')
"""

CLIENT_INDEX_SQL = """
SELECT window.start AS interval_start, url, sort_array(collect_set(ip)) AS ips
FROM {view}
WHERE ts IS NOT NULL
GROUP BY window(ts, '10 seconds'), url
"""

COUNT_CLIENTS_SQL = "SELECT count(DISTINCT ip) AS total_ips FROM {view}"


def interval_latency_sql(spark: SparkSession, base_dir: str, view: str = "weblog") -> DataFrame:
    """Interval statistics as one SQL statement over the log registered as a view."""
    register_views(**{view: headed_log(spark, base_dir)})
    return spark.sql(INTERVAL_LATENCY_SQL.format(view=view))


def client_sql_report(spark: SparkSession, base_dir: str,
                      view: str = "weblog") -> tuple[DataFrame, DataFrame]:
    """Distinct-client count and inverted index, each one SQL statement over the log view."""
    register_views(**{view: headed_log(spark, base_dir)})
    return (spark.sql(COUNT_CLIENTS_SQL.format(view=view)),
            spark.sql(CLIENT_INDEX_SQL.format(view=view)))


def interval_clients_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inverted index from :func:`client_sql_report`."""
    return client_sql_report(spark, base_dir)[1]


# DuckDB statements of the same results, over views named like the tables.
_EXEC = f"regexp_replace(f[6], '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"
_PARSED_DUCKDB = f"""
SELECT line_id,
       make_timestamp(epoch_us(try_strptime(f[1], '%Y-%m-%dT%H:%M:%S.%g%z'))) AS ts,
       f[2] AS ip, f[3] AS status, f[4] AS method, f[5] AS url,
       CASE WHEN regexp_matches({_EXEC}, '{DECIMAL_PATTERN}') THEN TRY_CAST({_EXEC} AS DOUBLE) END
         AS exec_time
FROM (SELECT line_id, string_split(line, chr(9)) AS f FROM access_lines)
WHERE len(f) = 6
"""

PARSE_ACCESS_LINES_DUCKDB = _PARSED_DUCKDB

_BUCKET = "make_timestamp((epoch_us(ts) // 10000000) * 10000000)"


def _interval_stats_duckdb(source: str) -> str:
    return f"""
SELECT {_BUCKET} AS interval_start, count(*)::BIGINT AS num_requests,
       CASE WHEN count(exec_time) > 0
            THEN sum(round(exec_time * 1e9)::BIGINT)::DOUBLE / 1e9 / count(exec_time) END AS avg_time,
       min(exec_time) AS min_time, max(exec_time) AS max_time
FROM ({source}) WHERE ts IS NOT NULL GROUP BY 1
"""


INTERVAL_LATENCY_DUCKDB = _interval_stats_duckdb("SELECT ts, exec_time FROM access_log")
INTERVAL_LATENCY_SQL_DUCKDB = INTERVAL_LATENCY_DUCKDB
INTERVAL_LATENCY_RAW_DUCKDB = _interval_stats_duckdb(_PARSED_DUCKDB)

FIRST_INTERVALS_DUCKDB = f"""
SELECT row_number() OVER (ORDER BY interval_start)::INTEGER AS position, *
FROM ({INTERVAL_LATENCY_DUCKDB}) ORDER BY interval_start LIMIT 10
"""

DISTINCT_CLIENTS_DUCKDB = "SELECT DISTINCT ip FROM access_log"
COUNT_CLIENTS_DUCKDB = "SELECT count(DISTINCT ip)::BIGINT AS total_ips FROM access_log"
COUNT_CLIENTS_RAW_DUCKDB = f"SELECT count(DISTINCT ip)::BIGINT AS total_ips FROM ({_PARSED_DUCKDB})"

CLIENT_INDEX_DUCKDB = f"""
SELECT {_BUCKET} AS interval_start, url,
       coalesce(list_sort(list_distinct(list(ip) FILTER (WHERE ip IS NOT NULL))), []::VARCHAR[]) AS ips
FROM access_log WHERE ts IS NOT NULL GROUP BY 1, 2
"""
INTERVAL_CLIENTS_SQL_DUCKDB = CLIENT_INDEX_DUCKDB

CLIENT_INDEX_LATEST_FIRST_DUCKDB = f"""
SELECT row_number() OVER (ORDER BY interval_start DESC, url ASC NULLS FIRST)::BIGINT AS position, *
FROM ({CLIENT_INDEX_DUCKDB})
"""

CLIENT_INDEX_RAW_DUCKDB = """
SELECT substr(f[1], 1, 18) || '-' || f[5] AS index_key, list_sort(list_distinct(list(f[2]))) AS ips
FROM (SELECT string_split(line, chr(9)) AS f FROM access_lines) WHERE len(f) = 6 GROUP BY 1
"""

CLIENT_INDEX_ORDERED_DUCKDB = f"""
SELECT row_number() OVER (ORDER BY interval_start ASC, url ASC NULLS FIRST)::BIGINT AS position, *
FROM ({CLIENT_INDEX_DUCKDB})
"""

CLIENT_INDEX_REVERSED_DUCKDB = f"""
SELECT row_number() OVER (ORDER BY interval_start DESC, url DESC NULLS LAST)::BIGINT AS position, *
FROM ({CLIENT_INDEX_DUCKDB})
"""

INTERVALS_CHRONOLOGICAL_DUCKDB = f"""
SELECT row_number() OVER (ORDER BY interval_start)::BIGINT AS position, *
FROM ({INTERVAL_LATENCY_DUCKDB})
"""

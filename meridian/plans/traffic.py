"""Jobs over ``access_log`` about visitors, related pages, floods of requests and slow pages.

The ``*_DUCKDB`` constants state the same results in DuckDB SQL over views
named like the tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import traffic
from meridian.plans.weblog import headed_log


def client_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's visits: length, requests, pages, entry and exit."""
    return traffic.client_visits(headed_log(spark, base_dir, ["ts", "ip", "url"]))


def request_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The periods in which requests flooded the server, and each client's part in them."""
    return traffic.request_bursts(headed_log(spark, base_dir, ["ts", "ip"]))


def page_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, errors and response times of every page."""
    return traffic.page_health(headed_log(spark, base_dir, ["url", "status", "exec_time"]))


def server_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests in progress at the same time, at the peak and on average, every ten seconds."""
    return traffic.server_load(headed_log(spark, base_dir, ["ts", "exec_time"]))


def related_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every page, the ten pages most used by the same clients: what to suggest to its readers."""
    return traffic.related_pages(headed_log(spark, base_dir, ["ip", "url"]))


CLIENT_VISITS_DUCKDB = """
WITH r AS (SELECT ip, ts, url, lag(ts) OVER (PARTITION BY ip ORDER BY ts) AS before
           FROM access_log WHERE ts IS NOT NULL AND ip IS NOT NULL),
     v AS (SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                     OVER (PARTITION BY ip ORDER BY ts) AS visit FROM r)
SELECT ip, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS num_requests, count(DISTINCT url) AS num_urls,
       first(url ORDER BY ts, url) FILTER (url IS NOT NULL) AS entry_url,
       first(url ORDER BY ts DESC, url) FILTER (url IS NOT NULL) AS exit_url
FROM v GROUP BY ip, visit
"""

REQUEST_BURSTS_DUCKDB = """
WITH r AS (SELECT epoch_us(ts) // 10000000 AS i, ip FROM access_log WHERE ts IS NOT NULL),
     n AS (SELECT i, count(*) AS n FROM r GROUP BY i),
     f AS (SELECT i, i - row_number() OVER (ORDER BY i) AS run FROM n WHERE n > 10 * (SELECT median(n) FROM n)),
     b AS (SELECT run, min(i) AS low, max(i) + 1 AS high FROM f GROUP BY run)
SELECT make_timestamp(low * 10000000) AS burst_start, make_timestamp(high * 10000000) AS burst_end, ip,
       count(*) AS num_requests, count(*) / sum(count(*)) OVER (PARTITION BY low) AS share
FROM r JOIN b ON i >= low AND i < high GROUP BY low, high, ip
"""

PAGE_HEALTH_DUCKDB = """
SELECT string_split(url, '?')[1] AS path, count(*) AS num_requests,
       count(*) FILTER (regexp_full_match(status, '4[0-9][0-9]')) AS client_errors,
       count(*) FILTER (regexp_full_match(status, '5[0-9][0-9]')) AS server_errors,
       quantile_cont(exec_time, 0.5) FILTER (NOT isnan(exec_time)) AS median_time,
       quantile_cont(exec_time, 0.95) FILTER (NOT isnan(exec_time)) AS p95_time
FROM access_log WHERE url IS NOT NULL GROUP BY 1
"""

RELATED_PAGES_DUCKDB = """
WITH u AS (SELECT DISTINCT ip, string_split(url, '?')[1] AS path FROM access_log WHERE ip IS NOT NULL AND url IS NOT NULL),
     n AS (SELECT path, count(*) AS clients FROM u GROUP BY path),
     c AS (SELECT a.path, b.path AS related_path, count(*) AS common_clients
           FROM u a JOIN u b ON a.ip = b.ip AND a.path <> b.path GROUP BY a.path, b.path),
     s AS (SELECT c.*, common_clients / (n.clients + m.clients - common_clients) AS similarity
           FROM c JOIN n ON n.path = c.path JOIN n m ON m.path = c.related_path),
     r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY similarity DESC, common_clients DESC, related_path) AS rank
           FROM s)
SELECT path, rank, related_path, common_clients, similarity FROM r WHERE rank <= 10
"""

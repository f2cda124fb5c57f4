"""Blob-store request-log jobs over a folder of input tables (``store_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattframe.operators import keyed_store as KS
from wattframe.session import ensure_utc
from wattframe.sources.tables import read_table


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "store_requests")


def statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with their response status (bodies are not needed for the metrics)."""
    return KS.statuses(_requests(spark, folder).drop("body"))


def keyed_store_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's response status and body, replayed in seq order."""
    return KS.replay(_requests(spark, folder)).select("seq", "bucket_key", "method", "status", "response_body")


def keyed_store_snapshot(spark: SparkSession, folder: str, as_of: int | None = None) -> DataFrame:
    """The keys and values left after the last request, or after request ``as_of``."""
    return KS.snapshot(_requests(spark, folder), as_of)


def keyed_store_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every value the store ever held and the span of requests it was current for, to restore any past state."""
    return KS.versions(_requests(spark, folder))


def request_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and duration sum and mean per ten-second bucket, path, method and status."""
    return KS.duration_metrics(statuses(spark, folder))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per status and ten-second bucket."""
    return KS.status_counts(statuses(spark, folder))


def endpoint_error_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of 5xx responses per path and method."""
    return KS.endpoint_error_share(statuses(spark, folder))


def request_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate hourly duration percentiles per path, method and status."""
    return KS.duration_quantiles(statuses(spark, folder))


# --- Reference SQL (DuckDB dialect) -----------------------------------------------
# Each constant states, over the raw input tables registered as views under
# their table names (session time zone UTC), what the job of the same name
# returns.  The tests run both and compare.

_REPLAY = """
p AS (
  SELECT *, last_value(CASE WHEN method IN ('PUT', 'DELETE') THEN seq END IGNORE NULLS)
              OVER (PARTITION BY bucket_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_seq
  FROM store_requests
),
replayed AS (
  SELECT p.seq, p.ts, p.path, p.bucket_key, p.method, p.duration_s,
         CAST(CASE WHEN p.bucket_key IS NULL THEN 200
                   WHEN p.method = 'GET' THEN CASE WHEN q.method = 'PUT' THEN 200 ELSE 404 END
                   WHEN p.method = 'PUT' THEN 200
                   WHEN p.method = 'DELETE' THEN CASE WHEN q.method = 'PUT' THEN 500 ELSE 400 END END AS INTEGER) AS status,
         CASE WHEN p.bucket_key IS NOT NULL AND p.method = 'GET' AND q.method = 'PUT' THEN coalesce(q.body, ''::BLOB) END AS response_body
  FROM p LEFT JOIN store_requests q ON q.seq = p.prev_seq
)"""

KEYED_STORE_REPLAY = "WITH " + _REPLAY + """
SELECT seq, bucket_key, method, status, response_body FROM replayed"""

KEYED_STORE_SNAPSHOT = """
SELECT bucket_key, coalesce(body, ''::BLOB) AS value, seq AS last_seq
FROM store_requests
WHERE bucket_key IS NOT NULL AND method IN ('PUT', 'DELETE')
QUALIFY row_number() OVER (PARTITION BY bucket_key ORDER BY seq DESC) = 1 AND method = 'PUT'"""

KEYED_STORE_VERSIONS = """
WITH w AS (
  SELECT bucket_key, coalesce(body, ''::BLOB) AS value, method, seq AS from_seq,
         lead(seq) OVER (PARTITION BY bucket_key ORDER BY seq) AS to_seq
  FROM store_requests WHERE bucket_key IS NOT NULL AND method IN ('PUT', 'DELETE')
)
SELECT bucket_key, value, from_seq, to_seq FROM w WHERE method = 'PUT'"""

REQUEST_DURATION = "WITH " + _REPLAY + """
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 10000000) AS BIGINT) * 10000000) AS window_start, path, method, status,
       count(*) AS requests, sum(duration_s) AS duration_sum, avg(duration_s) AS duration_mean
FROM replayed GROUP BY 1, 2, 3, 4"""

STATUS_COUNTS = "WITH " + _REPLAY + """
SELECT make_timestamp(CAST(floor(epoch_us(ts) / 10000000) AS BIGINT) * 10000000) AS window_start, status, count(*) AS requests
FROM replayed GROUP BY 1, 2"""

ENDPOINT_ERROR_SHARE = "WITH " + _REPLAY + """
SELECT path, method, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors_5xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_share
FROM replayed GROUP BY 1, 2"""

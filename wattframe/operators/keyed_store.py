"""The keyed blob store, replayed from its request log.

Requests take effect in ``seq`` order.  GET returns 200 and the stored bytes
or 404; PUT stores the body (null counts as empty) and returns 200; DELETE
removes a present key and returns ``delete_ok_status`` (500, as the service
does) or 400 when the key is absent.  Requests without a key (the metrics
route) return 200 and change nothing.

Each request only needs the last write (PUT or DELETE) of its key before it.
That look-back runs per (key, seq bucket) with the last write of earlier
buckets carried in, so a key holding a large share of the log still spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.functions.ordered import last_non_null_before
from wattframe.functions.timeparse import floor_to_seconds

DEFAULT_SEQ_BUCKET = 100_000


def _write(method: str = "method"):
    """The write a request leaves behind: presence after it and its seq (bodies stay out of the window)."""
    is_write = F.col(method).isin("PUT", "DELETE")
    return F.when(is_write, F.struct((F.col(method) == F.lit("PUT")).alias("present"), F.col("seq").alias("write_seq")))


def _with_status(requests: DataFrame, delete_ok_status: int, seq_bucket: int) -> DataFrame:
    with_prev = last_non_null_before(
        requests, ["bucket_key"], "seq", _write(), F.floor(F.col("seq") / F.lit(seq_bucket)), "_prev"
    )
    present = F.coalesce(F.col("_prev.present"), F.lit(False))
    m = F.col("method")
    status = (
        F.when(F.col("bucket_key").isNull(), 200)
        .when(m == "GET", F.when(present, 200).otherwise(404))
        .when(m == "PUT", 200)
        .when(m == "DELETE", F.when(present, delete_ok_status).otherwise(400))
    )
    needs_body = F.col("bucket_key").isNotNull() & (m == "GET") & present
    keyed = with_prev.withColumns({
        "status": status.cast("int"),
        "_needs": needs_body,
        "_body_key": F.when(needs_body, F.col("_prev.write_seq")).otherwise(F.col("seq")),
    }).drop("_prev")
    return keyed


def statuses(requests: DataFrame, delete_ok_status: int = 500, seq_bucket: int = DEFAULT_SEQ_BUCKET) -> DataFrame:
    """Every request with its response ``status`` (no bodies); other input columns are kept."""
    return _with_status(requests, delete_ok_status, seq_bucket).drop("_needs", "_body_key")


def replay(requests: DataFrame, delete_ok_status: int = 500, seq_bucket: int = DEFAULT_SEQ_BUCKET) -> DataFrame:
    """Every request with its response ``status`` and ``response_body``; other input columns are kept.

    The look-back carries only (present, seq of the last write).  The body of
    a successful GET is then fetched from its PUT by an equi-join on the
    unique ``seq``; rows that need no body join on their own seq with a flag
    that never matches, so no join key is null or hot.
    """
    keyed = _with_status(requests, delete_ok_status, seq_bucket)
    bodies = requests.where(F.col("method") == "PUT").select(
        F.lit(True).alias("_needs"), F.col("seq").alias("_body_key"),
        F.coalesce(F.col("body"), F.lit(b"").cast("binary")).alias("response_body"),
    )
    return keyed.join(bodies, ["_needs", "_body_key"], "left").drop("_needs", "_body_key")


def snapshot(requests: DataFrame, as_of: int | None = None) -> DataFrame:
    """Keys present after the last request, or after request ``as_of``, with the bytes and seq of their last PUT.

    One partial-aggregatable ``max_by`` per key, so a hot key costs one
    running maximum per task rather than a sort of all its rows.
    """
    writes = requests.where(F.col("bucket_key").isNotNull() & F.col("method").isin("PUT", "DELETE"))
    if as_of is not None:
        writes = writes.where(F.col("seq") <= as_of)
    last = writes.groupBy("bucket_key").agg(
        F.max_by(F.struct("method", F.coalesce(F.col("body"), F.lit(b"").cast("binary")).alias("value"), "seq"), F.col("seq")).alias("w")
    )
    return last.where(F.col("w.method") == "PUT").select("bucket_key", F.col("w.value").alias("value"), F.col("w.seq").alias("last_seq"))


def versions(requests: DataFrame, seq_bucket: int = DEFAULT_SEQ_BUCKET) -> DataFrame:
    """Every value ever put, with the ``seq`` from which and the one until which it was current (null: it still is).

    The next write is looked up by range of ``seq``, like statuses are, and
    without bodies, which are fetched by the unique ``seq`` at the end.
    """
    writes = requests.where(F.col("bucket_key").isNotNull() & F.col("method").isin("PUT", "DELETE"))
    backwards = writes.select("bucket_key", "method", "seq", (-F.col("seq")).alias("_back"))
    ended = last_non_null_before(backwards, ["bucket_key"], "_back", F.col("seq"), F.floor(F.col("_back") / F.lit(seq_bucket)), "to_seq")
    bodies = writes.where(F.col("method") == "PUT").select("seq", F.coalesce(F.col("body"), F.lit(b"").cast("binary")).alias("value"))
    return ended.where(F.col("method") == "PUT").join(bodies, "seq").select("bucket_key", "value", F.col("seq").alias("from_seq"), "to_seq")


def duration_metrics(statuses: DataFrame, every_seconds: int = 10) -> DataFrame:
    """Requests, duration sum and mean per time bucket, path, method and status."""
    return statuses.groupBy(
        floor_to_seconds(F.col("ts"), every_seconds).alias("window_start"), "path", "method", "status"
    ).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("duration_s").alias("duration_sum"), F.avg("duration_s").alias("duration_mean")
    )


def status_counts(statuses: DataFrame, every_seconds: int = 10) -> DataFrame:
    return statuses.groupBy(floor_to_seconds(F.col("ts"), every_seconds).alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("requests")
    )


def endpoint_error_share(statuses: DataFrame) -> DataFrame:
    errors = F.count_if(F.col("status").between(500, 599))
    return statuses.groupBy("path", "method").agg(F.count(F.lit(1)).alias("requests"), errors.alias("errors_5xx")).withColumn(
        "error_share", F.col("errors_5xx") / F.col("requests")
    )


def duration_quantiles(statuses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate hourly p50, p95, p99 of durations (mergeable sketches) with exact request counts."""
    q = F.percentile_approx("duration_s", [0.5, 0.95, 0.99], accuracy)
    return statuses.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "path", "method", "status").agg(
        F.count(F.lit(1)).alias("requests"), q.alias("_q")
    ).select("hour_start", "path", "method", "status", "requests",
             F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))

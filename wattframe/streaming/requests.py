"""Request metrics kept current from the blob store's request log, read as a stream.

A response's status depends on the last write of its key before it in ``seq``
order, while files may arrive in any order.  Each micro-batch therefore adds
its requests to a table by range of ``seq``, and works out the metrics again
from the earliest range that it touches, starting from the keys' state before
it.  In a log that arrives in order that is the last range or two; a late file
costs the ranges after it.  Every micro-batch writes its own folders, so one
that is replayed after a restart replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattframe.functions.timeparse import floor_to_seconds
from wattframe.operators import keyed_store as KS
from wattframe.sources.tables import is_directory

_FOLDERS = "batch_id bigint, seq_bucket bigint"
SCHEMAS = {
    "requests": f"seq bigint, ts timestamp, path string, method string, bucket_key string, duration_s double, {_FOLDERS}",
    "writes": f"bucket_key string, seq bigint, method string, {_FOLDERS}",
    "states": f"bucket_key string, seq bigint, method string, {_FOLDERS}",
    "metrics": f"window_start timestamp, path string, method string, status int, requests bigint, duration_sum double, duration_n bigint, {_FOLDERS}",
}


def _read(spark: SparkSession, table: str, part: str, upto: int | None = None) -> DataFrame:
    """A part of the stored table, without what micro-batches after ``upto`` wrote."""
    rows = spark.read.schema(SCHEMAS[part]).parquet(f"{table}/{part}")
    return rows if upto is None else rows.where(F.col("batch_id") <= upto)


def _last_writes(rows: DataFrame, *within: str) -> DataFrame:
    """The last PUT or DELETE of every key."""
    writes = rows.where(F.col("bucket_key").isNotNull() & F.col("method").isin("PUT", "DELETE"))
    return writes.groupBy("bucket_key", *within).agg(F.max_by("method", "seq").alias("method"), F.max("seq").alias("seq"))


def _state_before(spark: SparkSession, table: str, seq_bucket: int | None, batch_id: int) -> DataFrame:
    """The last write of every key in the ranges before ``seq_bucket``, from the newest usable snapshot on."""
    writes = _read(spark, table, "writes", batch_id)
    if is_directory(spark, f"{table}/states"):
        states = _read(spark, table, "states", batch_id - 1).where(F.col("seq_bucket") <= F.lit(seq_bucket))
        newest = states.agg(F.max(F.struct("batch_id", "seq_bucket"))).first()[0]
        if newest is not None:
            later = (F.col("seq_bucket") >= newest["seq_bucket"]) | (F.col("batch_id") > newest["batch_id"])
            snapshot = states.where((F.col("batch_id") == newest["batch_id"]) & (F.col("seq_bucket") == newest["seq_bucket"]))
            # a snapshot holds what lies before its range
            writes = writes.where(later).unionByName(snapshot.withColumn("seq_bucket", F.col("seq_bucket") - 1))
    return _last_writes(writes.where(F.col("seq_bucket") < F.lit(seq_bucket)))


def add_requests(batch: DataFrame, batch_id: int, table: str, every_seconds: int = 10, seq_bucket: int = KS.DEFAULT_SEQ_BUCKET) -> None:
    """Add a micro-batch of requests to ``table`` and bring its metrics up to date."""
    spark = batch.sparkSession

    def write(rows: DataFrame, part: str) -> None:
        rows.write.mode("overwrite").partitionBy("seq_bucket").parquet(f"{table}/{part}/batch_id={int(batch_id)}")

    names = ["seq", "ts", "path", "method", "bucket_key", "duration_s"]
    write(batch.select(*names, F.floor(F.col("seq") / seq_bucket).alias("seq_bucket")), "requests")
    stored = _read(spark, table, "requests", batch_id)
    new = stored.where(F.col("batch_id") == batch_id)
    write(_last_writes(new, "seq_bucket"), "writes")
    first = new.agg(F.min("seq_bucket")).first()[0]
    touched = stored.where(F.col("seq_bucket") >= F.lit(first)).select(*names, "seq_bucket")
    rows = touched.unionByName(_state_before(spark, table, first, batch_id), allowMissingColumns=True)
    statuses = KS.statuses(rows, seq_bucket=seq_bucket).where(F.col("seq_bucket").isNotNull())
    window = floor_to_seconds(F.col("ts"), every_seconds).alias("window_start")
    metrics = statuses.groupBy("seq_bucket", window, "path", "method", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("duration_s").alias("duration_sum"), F.count("duration_s").alias("duration_n")
    )
    write(metrics, "metrics")


def stream_request_metrics(requests: DataFrame, table: str, checkpoint: str, every_seconds: int = 10, seq_bucket: int = KS.DEFAULT_SEQ_BUCKET,
                           available_now: bool = False, interval: str = "10 seconds", snapshot_every: int = 100) -> StreamingQuery:
    """Keep the duration metrics in ``table`` current from a stream of requests with unique ``seq``.

    Every so many micro-batches the keys' state is stored, so that what a micro-batch reads doesn't grow with the log.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_requests(batch, batch_id, table, every_seconds, seq_bucket)
        if (batch_id + 1) % snapshot_every == 0:
            snapshot_state(batch.sparkSession, table)

    writer = requests.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def metrics_table(spark: SparkSession, table: str) -> DataFrame:
    """The duration metrics: of every range of ``seq``, what the last micro-batch that touched it wrote."""
    parts = _read(spark, table, "metrics")
    newest = parts.groupBy("seq_bucket").agg(F.max("batch_id").alias("batch_id"))
    return parts.join(newest, ["seq_bucket", "batch_id"]).groupBy("window_start", "path", "method", "status").agg(
        F.sum("requests").cast("long").alias("requests"), F.sum("duration_sum").alias("duration_sum"),
        F.try_divide(F.sum("duration_sum"), F.sum("duration_n")).alias("duration_mean"),
    )


def snapshot_state(spark: SparkSession, table: str) -> None:
    """Store every key's state before the newest range, so that later micro-batches skip older writes.

    Run it between micro-batches.
    """
    last = _read(spark, table, "writes").agg(F.max("batch_id").alias("batch"), F.max("seq_bucket").alias("bucket")).first()
    if last["batch"] is not None:
        state = _state_before(spark, table, last["bucket"], last["batch"])
        state.write.mode("overwrite").parquet(f"{table}/states/batch_id={last['batch']}/seq_bucket={last['bucket']}")

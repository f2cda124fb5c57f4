"""Streaming flow totals from the per-second feed.

Each micro-batch adds its partial hourly sums to a table, one folder per
batch id (overwritten if the batch is replayed after a restart), partitioned
by date.  Hourly and daily totals are sums over those partials, so late
messages count however late they arrive and in whatever order files come.

Exact repeats have the same arrival time, so a ledger keeps a digest of every
message by arrival date, and a micro-batch reads only its own dates of it.
The stream itself keeps no state, however long it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattframe.operators import flows as FL
from wattframe.sources.tables import is_directory
from wattframe.streaming import partials as P

LEDGER_SCHEMA = "arrival_ts timestamp, digest string, arrival_date date, batch_id bigint"
PARTIAL_SCHEMA = (
    "hour_start timestamp, messages bigint, "
    + ", ".join(f"{c} double" for c in FL.FLOW_COLUMNS)
    + ", batch_id bigint, date date"
)


def write_hourly_partial(batch: DataFrame, batch_id: int, table: str) -> None:
    """Write one micro-batch's hourly sums; a replayed batch overwrites its own folder."""
    hourly = FL.hourly_sums(batch).withColumn("date", F.to_date("hour_start"))
    hourly.write.mode("overwrite").partitionBy("date").parquet(f"{table}/batch_id={int(batch_id)}")


def first_seen(batch: DataFrame, batch_id: int, ledger: str) -> DataFrame:
    """Messages of a micro-batch that neither it nor an earlier one had before; records them in ``ledger``.

    The ledger lies by arrival date and batch.  A replayed batch looks only at
    earlier ones and overwrites what it wrote itself, so it gives the same messages again.
    """
    spark = batch.sparkSession
    key = ["arrival_date", "arrival_ts", "digest"]
    rows = batch.withColumns({"arrival_date": F.to_date("arrival_ts"), "digest": F.sha2("payload", 256)}).dropDuplicates(key)
    dates = [r[0] for r in batch.select(F.to_date("arrival_ts")).distinct().collect()]
    folders = [folder for folder in (f"{ledger}/arrival_date={date}" for date in dates) if is_directory(spark, folder)]
    if folders:
        seen = spark.read.option("basePath", ledger).schema(LEDGER_SCHEMA).parquet(*folders)
        rows = rows.join(seen.where(F.col("batch_id") < batch_id), key, "left_anti")
    entries = rows.select(*key, F.lit(batch_id).cast("bigint").alias("batch_id")).hint("rebalance", "arrival_date")
    entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_date", "batch_id").parquet(ledger)
    return rows.drop("arrival_date", "digest")


def stream_flow_hourly(messages: DataFrame, table: str, checkpoint: str,
                       available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Append per-batch hourly partial sums of the parsed feed to ``table``; ``<table>.ledger`` holds the messages counted."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid, _ = FL.parse_flow_messages(first_seen(batch, batch_id, f"{table.rstrip('/')}.ledger"), repeats=False)
        write_hourly_partial(valid, batch_id, table)

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _combine(parts: DataFrame) -> DataFrame:
    """Fold partial hourly rows into totals (the date column follows the hour)."""
    return parts.groupBy("hour_start", "date").agg(
        F.sum("messages").cast("long").alias("messages"), *[F.sum(c).alias(c) for c in FL.FLOW_COLUMNS]
    )


def hourly_table(spark: SparkSession, table: str) -> DataFrame:
    """Hourly totals over the newest compacted snapshot and the partial sums written after it."""
    return P.read_current(spark, table, PARTIAL_SCHEMA, _combine).select("hour_start", "messages", *FL.FLOW_COLUMNS)


def compact_hourly(spark: SparkSession, table: str) -> int | None:
    """Snapshot the hourly totals so readers skip the older per-batch folders."""
    return P.compact(spark, table, PARTIAL_SCHEMA, _combine)


def daily_table(spark: SparkSession, table: str, tz: str = FL.ZURICH) -> DataFrame:
    return FL.daily_from_hourly(hourly_table(spark, table), tz)

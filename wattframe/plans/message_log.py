"""The parsed message log: each message is parsed once and kept for every job that reads sensor data.

The parsed lines are stored by event date, so a query for a few days reads only
those.  ``parsed_log`` first parses the log's files that came since the last
call.  Batches are kept in a ``medallion.Store`` under their run id:

    lines/          classified landing lines, event_date=...
    landing_files/  number of lines and of bad lines per landing file
    log_files/      the log's files that a batch parsed; written last, it commits the batch
"""

from __future__ import annotations

import hashlib
import threading
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.sizing import broadcast_if_small, spread_small_scan
from wattframe.operators import readings as R
from wattframe.plans.medallion import Store
from wattframe.session import checkpoint_root, ensure_utc
from wattframe.sources.tables import read_table, table_path

_refresh = threading.Lock()  # jobs of one application take turns to bring its store up to date


class ParsedLog(NamedTuple):
    """Classified landing lines, and the landing files with counts of their lines and bad lines."""

    lines: DataFrame
    files: DataFrame


def own_store(spark: SparkSession, folder: str) -> Store:
    """This application's store for the log under ``folder``, in the shared checkpoint folder."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return Store(f"{checkpoint_root(spark).rstrip('/')}/message-log-{spark.sparkContext.applicationId}-{name}")


def refresh(spark: SparkSession, folder: str, store: Store) -> tuple[int, int]:
    """Parse what was added to the log; returns the first and the last batch that make it up.

    If a file that was parsed has changed or gone, the whole log is parsed anew.
    """
    now = spark.read.format("binaryFile").load(table_path(folder, "sensor_messages")).select("path", "modificationTime", "length")
    known = store.read(spark, "log_files")
    last, since = known.agg(F.max(F.struct("run_id", "since")).alias("last")).select("last.*").first()
    last, since = last or 0, since or 1
    parsed, file = known.where(F.col("run_id") >= since), ["path", "modificationTime", "length"]
    if not parsed.join(now, file, "left_anti").isEmpty():
        since, parsed = last + 1, parsed.limit(0)
    new = now.join(parsed, file, "left_anti")
    oldest = new.agg(F.min("modificationTime")).first()[0]
    if oldest is None:
        return since, last
    batch = last + 1
    messages = read_table(spark, folder, "sensor_messages").select("arrival_ts", "payload", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("changed"))
    added = messages.where(F.col("changed") >= F.lit(oldest)).join(broadcast_if_small(new.select("path")), "path", "left_semi")
    lines = R.classify_lines(R.landed_docs(spread_small_scan(added)))
    store.write_run(lines.withColumn("event_date", F.to_date("timestamp")), "lines", batch, partition_by="event_date")
    store.write_run(R.file_counts(store.read(spark, "lines").where(F.col("run_id") == batch)), "landing_files", batch)
    store.write_run(new.withColumn("since", F.lit(since)), "log_files", batch)
    return since, batch


def parsed_log(spark: SparkSession, folder: str, store: Store | None = None) -> ParsedLog:
    """The message log under ``folder`` as it is now, parsed.

    Give a ``store`` to keep the parsed log beyond the application; only one application may bring it up to date at a time.
    """
    ensure_utc(spark)
    store = store or own_store(spark, folder)
    with _refresh:
        since, last = refresh(spark, folder, store)
    lines, files = (store.read(spark, table).where(F.col("run_id").between(since, last)).drop("run_id") for table in ("lines", "landing_files"))
    return ParsedLog(lines, files.groupBy("file_name").agg(*[F.sum(c).alias(c) for c in ("lines", *R.REJECT_REASONS)]))

"""Exact de-duplication as a stream whose memory lives on disk and never expires.

Every arriving text is looked up by digest in keyed state.  The state keeps
the digest, the smallest identifier seen with it and where that text is
stored, for as long as the stream lives, in RocksDB on the executors' disks
with its log in the checkpoint folder.  A hit alone proves nothing: the full
texts behind it are compared before a document counts as a copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.common import broadcast_up_to, stored, stored_with_path
from wattframe.session import scratch_path

DIGESTS = "digest string, id bigint, locator string, n bigint"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # no space set aside for each of many partitions
    # an executor's partitions share this memory, and give it back soon after the stream ends
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "100",
    "spark.sql.streaming.stateStore.maintenanceInterval": "10s",
}


def normalized(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold ``settings`` for a while; a stream keeps those that it was started with."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def remember_digests(arrivals: DataFrame, out: str, checkpoint: str) -> None:
    """Run a stream of (digest, id, locator) rows to its present end.

    The state of a digest is its number of rows and the smallest id with its
    locator.  There is no watermark, so nothing is ever forgotten.  Every batch
    writes the digests that it touched to a folder of its own under ``out``,
    which a repeated batch overwrites.  Copies collapse in each task before
    rows are sent, so a text that makes up a third of the corpus costs one task
    no more than another.
    """
    state = arrivals.groupBy("digest").agg(F.min(F.struct("id", "locator")).alias("first"), F.count("*").alias("n"))

    def write(batch: DataFrame, number: int) -> None:
        batch.select("digest", "first.id", "first.locator", "n").write.mode("overwrite").parquet(f"{out}/batch={number}")

    with session_settings(arrivals.sparkSession, STATE_SETTINGS):
        stream = state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    stream.awaitTermination()


def latest_digests(spark: SparkSession, out: str) -> DataFrame:
    """The state as the last batches left it; a digest's count only grows and its first id only falls."""
    batches = spark.read.schema(f"{DIGESTS}, batch int").parquet(out)
    return batches.groupBy("digest").agg(F.min(F.struct("id", "locator")).alias("first"), F.max("n").alias("n")).select("digest", "first.*", "n")


def confirmed_groups(arrivals: DataFrame, entries: DataFrame, digests: DataFrame) -> DataFrame:
    """Compare the full texts of all documents whose digest came more than once.

    Gives a row for every distinct text among them.  Grouping by the text itself
    compares every byte; copies collapse in each task before they are sent.
    """
    hits = entries.join(broadcast_up_to(digests.where("n > 1")), "digest", "left_semi").select("id", "digest", "locator")
    texts = arrivals.join(broadcast_up_to(stored(hits, "hits")), "id")
    groups = texts.groupBy("digest", "body").agg(F.min(F.struct("id", "locator")).alias("first"), F.count("*").alias("group_size"))
    return groups.select("digest", sha256(F.col("body")).alias("text_sha256"), F.col("first.id").alias("keep_id"), F.col("first.locator").alias("keep_locator"), "group_size")


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000) -> DataFrame:
    """For every row of ``docs``: ``key``, keep_id, group_size, kept, text_sha256 and keep_locator (the file that holds keep_id).

    Texts are equal if they are the same after white space is normalized; null
    is empty, and all empty texts are equal.  Of equal texts the row with the
    smallest key stays, which must be a unique integer; rows without one are
    left out.  An empty table gives an empty result.  Texts that share a digest
    but differ stay apart.
    """
    spark = docs.sparkSession
    arrivals = docs.select(F.col(key).cast("bigint").alias("id"), normalized(F.col(text)).alias("body")).where("id is not null")
    hashed = arrivals.select("id", digest(F.col("body")).alias("digest"), sha256(F.col("body")).alias("text_sha256"), F.input_file_name().alias("locator"))
    entries, log = stored_with_path(hashed, "arrivals")
    digests = spark.createDataFrame([], DIGESTS)
    if not entries.isEmpty():
        out = scratch_path(spark, "digests")
        stream = spark.readStream.schema(hashed.schema).option("maxFilesPerTrigger", files_per_batch).parquet(log)
        remember_digests(stream, out, scratch_path(spark, "dedup-state"))
        digests = stored(latest_digests(spark, out), "state")
    groups = stored(confirmed_groups(arrivals, entries, digests), "copies")
    joined = entries.join(broadcast_up_to(groups), ["digest", "text_sha256"], "left")
    keep = F.coalesce("keep_id", "id")
    return joined.select(
        F.col("id").alias(key), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        (keep == F.col("id")).alias("kept"), "text_sha256", F.coalesce("keep_locator", "locator").alias("keep_locator"),
    )

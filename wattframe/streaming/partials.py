"""Tables of per-micro-batch partial sums, and their compaction.

A stream job appends its partial sums under ``<table>/batch_id=N`` (replayed
batches overwrite their own folder).  Over a long run that is one folder per
micro-batch, so ``compact`` writes the totals up to the newest batch into
``<table>.compacted/upto=N``.  Readers take the newest snapshot and only the
partial folders after it, which partition pruning skips at listing time.
Nothing is deleted; old partial folders can be expired by retention.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wattframe.sources.tables import is_directory


def _snapshot_root(table: str) -> str:
    return f"{table.rstrip('/')}.compacted"


def latest_snapshot(spark: SparkSession, table: str) -> int | None:
    """Newest batch id covered by a compacted snapshot, or None."""
    root = _snapshot_root(table)
    if not is_directory(spark, root):
        return None
    try:
        return spark.read.parquet(root).agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None


def read_current(spark: SparkSession, table: str, schema: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Totals over the newest snapshot and the partial sums written after it.

    ``schema`` is the partial rows' schema (with ``batch_id``); ``combine``
    folds partial rows (and snapshot rows, which have the same columns) into
    totals, so it must be associative, as sums and counts are.
    """
    upto = latest_snapshot(spark, table)
    parts = spark.read.schema(schema).parquet(table)
    if upto is None:
        return combine(parts)
    snap = spark.read.schema(schema.replace("batch_id bigint", "upto bigint")).parquet(_snapshot_root(table))
    snap = snap.where(F.col("upto") == upto).drop("upto").withColumn("batch_id", F.lit(upto).cast("bigint"))
    fresh = parts.where(F.col("batch_id") > upto)
    return combine(snap.unionByName(fresh.select(*snap.columns)))


def compact(spark: SparkSession, table: str, schema: str, combine: Callable[[DataFrame], DataFrame]) -> int | None:
    """Write the current totals as a snapshot up to the newest batch; returns that batch id."""
    newest = spark.read.schema(schema).parquet(table).agg(F.max("batch_id")).first()[0]
    if newest is None or newest == latest_snapshot(spark, table):
        return newest
    totals = read_current(spark, table, schema, combine).withColumn("batch_id", F.lit(newest).cast("bigint"))
    snap_cols = [c.split()[0] for c in schema.split(",")]
    totals.select(*[c.strip() for c in snap_cols if c.strip() != "batch_id"]).write.mode("overwrite").parquet(
        f"{_snapshot_root(table)}/upto={int(newest)}"
    )
    return newest

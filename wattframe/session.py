"""Session helpers: time zone, checkpoint folder and scratch space.

All jobs in this package compute calendar fields (minutes, hours, UTC days) in
UTC, so the session time zone is pinned to UTC before a job runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def builder(app_name: str = "wattframe", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for.

    AQE stays on so shuffles coalesce and skewed joins split at run time.
    Streaming state (de-duplication keys, per-key store presence) lives in
    RocksDB so it can outgrow executor memory.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.filterPushdown", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        b = b.master(master)
    return b


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; minute, hour and day keys depend on it."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session.  When it is unset in a local run
    (or a test), a folder under the system temp directory is created and
    registered; on a cluster a machine-local folder would be invisible to the
    executors, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        conf_dir = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"wattframe-ckpt-{uuid.uuid4().hex[:8]}")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root, for tables a job writes and reads back."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"

"""Series export: one folder per signal, rows sorted by time within each signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
SERIES_SCHEMA = "ts timestamp, value double, signal_id bigint"


def export_series(series: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write ``signal_id, ts, value`` rows partitioned by signal, each partition's files in time order.

    A range repartition on (signal_id, ts) gives every task one contiguous
    slice of a signal's time line, so files in a folder never interleave and
    a busy signal still spreads over several tasks.
    """
    if fmt not in ("csv", "json", "parquet"):
        raise ValueError("fmt must be csv, json or parquet")
    ordered = series.select("signal_id", "ts", "value").repartitionByRange("signal_id", "ts").sortWithinPartitions("signal_id", "ts")
    writer = ordered.write.mode("overwrite").partitionBy("signal_id")
    if fmt == "csv":
        writer.option("header", "true").option("timestampFormat", CSV_TIMESTAMP).csv(path)
    elif fmt == "json":
        writer.option("timestampFormat", CSV_TIMESTAMP).json(path)
    else:
        writer.parquet(path)


def read_series(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read an export back as ``signal_id, ts, value``."""
    reader = spark.read.schema(SERIES_SCHEMA)
    if fmt == "csv":
        df = reader.option("header", "true").option("timestampFormat", CSV_TIMESTAMP).csv(path)
    elif fmt == "json":
        df = reader.option("timestampFormat", CSV_TIMESTAMP).json(path)
    else:
        df = reader.parquet(path)
    return df.select("signal_id", "ts", "value")

"""Input tables of the platform, read with explicit schemas.

Each raw input is one Parquet table (a file or a folder of files) named after
the table under a common folder.  Schemas are fixed here so that a new file
with an unexpected type fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "sensor_messages": "arrival_ts timestamp, topic string, payload binary",
    "sensor_registry": "sensor_id string, spec string",
    "flow_hourly": (
        "Datetime string, AT_CH_MWh double, DE_CH_MWh double, FR_CH_MWh double, IT_CH_MWh double, "
        "CH_AT_MWh double, CH_DE_MWh double, CH_FR_MWh double, CH_IT_MWh double, Nettoimport double"
    ),
    "flow_messages": "arrival_ts timestamp, payload binary",
    "assets": "AssetID string, Latitude string, Longitude string, descri string",
    "signals": "SignalGId string, SignalId string, SignalName string, AssetId string, Unit string",
    "measurements": "signal_id bigint, ts timestamp, value double",
    "community_members": "community string, user_key string, zip string",
    "store_requests": (
        "seq bigint, ts timestamp, method string, path string, bucket_key string, "
        "body binary, duration_s double"
    ),
    "zones": "zone_id bigint, zone_name string, ring array<struct<x: double, y: double>>",
    "zone_responses": "lookup_id bigint, lon double, lat double, fetched_at timestamp, body string",
    "population_grid": "cell_x bigint, cell_y bigint, population bigint",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read input table ``name`` as a stream of the files under its path.

    A table stored as one file is streamed from its folder with a file-name
    filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def read_flow_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly flow file as CSV with a header, using the flow table's fixed schema."""
    return spark.read.schema(SCHEMAS["flow_hourly"]).option("header", "true").option("mode", "PERMISSIVE").csv(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, replacing what is at ``path``; returns the table as it was written."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

"""Jobs over the series of all sources: sensors, grid signals and cross-border flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.operators import grid_model as M
from wattframe.operators import series as T
from wattframe.operators.flows import FLOW_COLUMNS
from wattframe.plans import asset_jobs, flow_jobs, sensor_jobs
from wattframe.session import scratch_path
from wattframe.sources.tables import read_table, write_table


def series_units(spark: SparkSession, folder: str) -> DataFrame:
    """The units that the registry, the signal dump and the names of the flow measures state: ``source, series_id, unit``."""
    sensors = sensor_jobs.registry(spark, folder).select(F.lit("sensor").alias("source"), F.col("sensor_id").alias("series_id"), "unit")
    signals = asset_jobs.signals(spark, folder).select(F.lit("signal").alias("source"), F.col("signal_id").cast("string").alias("series_id"), "unit")
    flows = spark.range(1).select(F.lit("flow").alias("source"), F.explode(F.lit(list(FLOW_COLUMNS))).alias("series_id"), F.lit("MWh").alias("unit"))
    return sensors.unionByName(signals).unionByName(flows)


def publish_series(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write all points to ``out/points``, a folder a source, and the catalogue to ``out/series``; returns the catalogue."""
    measurements = M.typed_measurements(read_table(spark, folder, "measurements"))
    sources = T.sensor_points(sensor_jobs.silver(spark, folder)), T.signal_points(measurements), T.flow_points(flow_jobs.flow_history(spark, folder))
    points = write_table(T.all_points(*sources), f"{out}/points", partition_by="source")
    return write_table(T.series_catalog(points, series_units(spark, folder)), f"{out}/series")


def time_series_store(spark: SparkSession, folder: str) -> DataFrame:
    """Publish readings, signals and flows as one long table; returns the catalogue of its series."""
    return publish_series(spark, folder, scratch_path(spark, "series"))

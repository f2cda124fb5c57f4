"""One long table of time series from all sources, and a catalogue of the series in it.

A point has a ``source``, the ``series_id`` within it, a time and a value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.functions.sizing import broadcast_if_small
from wattframe.operators.flows import FLOW_COLUMNS


def sensor_points(silver: DataFrame) -> DataFrame:
    """Sensor readings as points; repeated readings stay."""
    return silver.select(F.lit("sensor").alias("source"), F.col("sensor_id").alias("series_id"), F.col("timestamp").alias("ts"), "value")


def signal_points(measurements: DataFrame) -> DataFrame:
    """Distinct measurements of grid signals as points."""
    return measurements.select(F.lit("signal").alias("source"), F.col("signal_id").cast("string").alias("series_id"), "ts", "value")


def flow_points(flows: DataFrame) -> DataFrame:
    """Hourly flows as points, a series for every measure."""
    long = flows.unpivot("ts", list(FLOW_COLUMNS), "series_id", "value")
    return long.select(F.lit("flow").alias("source"), "series_id", "ts", "value")


def all_points(*sources: DataFrame) -> DataFrame:
    """The points of all ``sources`` that have a number as their value."""
    return reduce(DataFrame.unionByName, sources).where(F.col("value").isNotNull() & ~F.isnan("value"))


def agreed_units(units: DataFrame) -> DataFrame:
    """The unit of every series in ``units`` (source, series_id, unit); null where several contradict each other."""
    lowest, highest = F.min("unit"), F.max("unit")
    return units.groupBy("source", "series_id").agg(F.when(lowest == highest, lowest).alias("unit"))


def series_catalog(points: DataFrame, units: DataFrame) -> DataFrame:
    """Every series with its unit, number of points, time span and range of values.

    Points are summed up per task before they are sent on, so a series that
    holds a large part of all points reaches its group as a few rows.
    """
    series = points.groupBy("source", "series_id").agg(
        F.count(F.lit(1)).alias("points"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
    named = series.join(broadcast_if_small(agreed_units(units)), ["source", "series_id"], "left")
    return named.select("source", "series_id", "unit", "points", "first_ts", "last_ts", "min_value", "max_value")

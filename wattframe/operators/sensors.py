"""Sensor analytics over silver readings, bronze rows and the sensor registry."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.functions import json_values as J
from wattframe.functions.ordered import previous_row_value
from wattframe.functions.sizing import broadcast_if_small
from wattframe.functions.timeparse import seconds_between

# Sensor range used when the registry gives no usable one (minimum, maximum).
DEFAULT_RANGE = (0.0, 100.0)
REGISTRY_COLUMNS = ("sensor_id", "lat", "lng", "unit", "type", "range_min", "range_max", "description")


def read_sensor_registry(raw: DataFrame, default_range: tuple[float, float] = DEFAULT_RANGE) -> DataFrame:
    """One typed row per registry entry (``sensor_id string, spec string``).

    ``range`` is used when it is an array of exactly two numbers; otherwise the
    default range applies.  Text is kept as decoded from JSON.  Narrow.
    """
    doc = J.strict_parse_json(F.col("spec"))
    rng_ok = (
        F.coalesce(J.field_type(F.col("_doc"), "$.range").startswith("ARRAY"), F.lit(False))
        & (F.array_size(F.try_variant_get(F.col("_doc"), "$.range", "array<variant>")) == 2)
        & J.is_number_type(J.field_type(F.col("_doc"), "$.range[0]"))
        & J.is_number_type(J.field_type(F.col("_doc"), "$.range[1]"))
    )
    return raw.withColumn("_doc", doc).select(
        "sensor_id",
        J.json_number(F.col("_doc"), "$.lat").alias("lat"),
        J.json_number(F.col("_doc"), "$.lng").alias("lng"),
        J.json_text(F.col("_doc"), "$.unit").alias("unit"),
        J.json_text(F.col("_doc"), "$.type").alias("type"),
        F.when(rng_ok, F.try_variant_get(F.col("_doc"), "$.range[0]", "double")).otherwise(F.lit(default_range[0])).alias("range_min"),
        F.when(rng_ok, F.try_variant_get(F.col("_doc"), "$.range[1]", "double")).otherwise(F.lit(default_range[1])).alias("range_max"),
        J.json_text(F.col("_doc"), "$.description").alias("description"),
    )


def enrich_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach unit, type, place and range to each reading; unregistered sensors get nulls.

    The registry side is broadcast when its measured size allows.
    """
    reg = registry.select("sensor_id", "unit", "type", "lat", "lng", "range_min", "range_max")
    return readings.join(broadcast_if_small(reg), "sensor_id", "left").select(
        "sensor_id", "timestamp", "value", "unit", "type", "lat", "lng", "range_min", "range_max"
    )


def sensor_history(silver: DataFrame, sensor_ids: Sequence[str], start: datetime | str, end: datetime | str | None = None) -> DataFrame:
    """Readings of the chosen sensors with start <= timestamp < end (no upper bound when end is None).

    Plain filters, so they reach the Parquet scan.  A table stored by
    ``event_date`` is read for the days asked for only.
    """
    first = F.lit(start).cast("timestamp")
    cond = F.col("sensor_id").isin(list(sensor_ids)) & (F.col("timestamp") >= first)
    by_date = "event_date" in silver.columns
    if by_date:
        cond = cond & (F.col("event_date") >= F.to_date(first))
    if end is not None:
        last = F.lit(end).cast("timestamp")
        cond = cond & (F.col("timestamp") < last)
        if by_date:
            cond = cond & (F.col("event_date") <= F.to_date(last))
    return silver.where(cond).select("sensor_id", "timestamp", "value")


def out_of_range(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings of registered sensors outside [range_min, range_max], with the excess."""
    reg = broadcast_if_small(registry.select("sensor_id", "range_min", "range_max"))
    v = F.col("value")
    return (
        silver.join(reg, "sensor_id", "inner")
        .where((v < F.col("range_min")) | (v > F.col("range_max")))
        .select(
            "sensor_id", "timestamp", "value", "range_min", "range_max",
            F.when(v > F.col("range_max"), v - F.col("range_max")).otherwise(v - F.col("range_min")).alias("excess"),
        )
    )


def data_catalog(silver: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per sensor in the registry or in silver: metadata, time span, count and value range.

    Readings are aggregated per sensor first (map-side partial aggregation),
    so the full outer join sees one row per sensor on each side.
    """
    stats = silver.groupBy("sensor_id").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    reg = registry.select("sensor_id", "type", "unit", "description", F.lit(True).alias("_reg"))
    return reg.join(stats, "sensor_id", "full_outer").select(
        "sensor_id",
        F.coalesce("_reg", F.lit(False)).alias("registered"),
        "type", "unit", "description", "first_ts", "last_ts",
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        "min_value", "max_value",
    )


def landing_day(file_name: Column) -> Column:
    """UTC date of a landing file's arrival minute (msgs_yyyyMMdd_HHmm.json)."""
    return F.to_date(F.regexp_extract(file_name, r"msgs_(\d{8})_\d{4}", 1), "yyyyMMdd")


def quality_indicator(bronze: DataFrame, registry: DataFrame, expected_per_day: int = 86_400,
                      default_range: tuple[float, float] = DEFAULT_RANGE) -> DataFrame:
    """Per sensor and arrival day: shares of null, negative, out-of-range and duplicate rows, and completeness.

    Completeness counts distinct whole seconds with a reading on that day
    against the cadence (one per second by default).

    Rows are grouped once by (sensor, day, timestamp, value), with a map-side
    combine, and every share is derived from those groups; distinct seconds
    come from a second, much smaller grouping.  This avoids expanding the raw
    rows once per distinct aggregate.
    """
    reg = broadcast_if_small(registry.select("sensor_id", "range_min", "range_max"))
    v = F.col("value")
    lo = F.coalesce(F.col("range_min"), F.lit(default_range[0]))
    hi = F.coalesce(F.col("range_max"), F.lit(default_range[1]))
    groups = (
        bronze.where(F.col("sensor_id").isNotNull())
        .withColumn("day", landing_day(F.col("file_name")))
        .groupBy("sensor_id", "day", "timestamp", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(reg, "sensor_id", "left")
    )
    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))

    per_day = groups.groupBy("sensor_id", "day").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        weighted(F.col("timestamp").isNull() | v.isNull() | F.isnan(v)).alias("_null"),
        weighted(v < 0).alias("_neg"),
        weighted(~F.isnan(v) & ((v < lo) | (v > hi))).alias("_oor"),
    )
    seconds = (
        groups.where(F.to_date("timestamp") == F.col("day"))
        .select("sensor_id", "day", F.date_trunc("second", "timestamp").alias("_s"))
        .distinct()
        .groupBy("sensor_id", "day")
        .agg(F.count(F.lit(1)).alias("_seconds"))
    )
    n = F.col("rows").cast("double")
    return per_day.join(seconds, ["sensor_id", "day"], "left").select(
        "sensor_id", "day", F.col("rows").cast("long").alias("rows"),
        (F.col("_null") / n).alias("null_share"),
        (F.col("_neg") / n).alias("negative_share"),
        (F.col("_oor") / n).alias("out_of_range_share"),
        ((F.col("rows") - F.col("_distinct")) / n).alias("duplicate_share"),
        (F.coalesce(F.col("_seconds"), F.lit(0)) / F.lit(float(expected_per_day))).alias("completeness"),
    )


def silence_gaps(silver: DataFrame, min_gap_seconds: float = 600.0, bucket_seconds: int = 60) -> DataFrame:
    """Periods longer than ``min_gap_seconds`` between consecutive distinct readings of a sensor.

    Timestamps are bucketed by ``bucket_seconds`` so that a busy sensor is
    spread over many tasks (one minute of its readings per window partition);
    the previous timestamp of a bucket's first row is carried in from the
    sensor's previous non-empty bucket, through a summary of one row per
    sensor and bucket.
    """
    ts = silver.select("sensor_id", "timestamp").distinct()
    bucket = F.floor(F.unix_seconds("timestamp") / F.lit(bucket_seconds))
    with_prev = previous_row_value(ts, ["sensor_id"], "timestamp", bucket, "gap_start")
    gap = seconds_between(F.col("timestamp"), F.col("gap_start"))
    return with_prev.where(F.col("gap_start").isNotNull() & (gap > F.lit(min_gap_seconds))).select(
        "sensor_id", "gap_start", F.col("timestamp").alias("gap_end"), gap.alias("gap_seconds")
    )


def hourly_stats(silver: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum per sensor and UTC hour."""
    return silver.groupBy("sensor_id", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def daily_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median and 95th percentile per sensor (mergeable sketches, no per-group sort)."""
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (
        silver.groupBy("sensor_id", F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("sensor_id", "day", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def latest_value(silver: DataFrame) -> DataFrame:
    """Most recent reading per sensor; the greatest value wins a tie on time."""
    return (
        silver.groupBy("sensor_id")
        .agg(F.max(F.struct("timestamp", "value")).alias("_last"))
        .select("sensor_id", "_last.timestamp", "_last.value")
    )


def arrival_lag(classified_messages: DataFrame, late_after_seconds: float = 120.0) -> DataFrame:
    """Arrival delay per sensor and event day, from good lines with id and time.

    Input: classified landing lines that kept ``arrival_ts``.
    """
    good = classified_messages.where(
        F.col("reason").isNull() & F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull()
    ).withColumn("_lag", seconds_between(F.col("arrival_ts"), F.col("timestamp")))
    return good.groupBy("sensor_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("_lag").alias("mean_lag_s"),
        F.max("_lag").alias("max_lag_s"),
        (F.count_if(F.col("_lag") > F.lit(late_after_seconds)) / F.count(F.lit(1))).alias("late_share"),
    )


def type_daily(silver: DataFrame, gold: DataFrame, registry: DataFrame) -> DataFrame:
    """Sensors, readings, sensor-minutes and value range per UTC day, type and unit.

    Both tables are first reduced to a row per sensor and day.  The mean weighs
    every sensor-minute alike, however many readings it has.
    """
    readings = silver.groupBy("sensor_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    minutes = gold.groupBy("sensor_id", F.to_date("minute_window").alias("day")).agg(
        F.count(F.lit(1)).alias("minutes"), F.sum("avg_temperature").alias("total")
    )
    known = registry.select("sensor_id", "type", "unit")
    return readings.join(minutes, ["sensor_id", "day"]).join(known, "sensor_id", "left").groupBy("day", "type", "unit").agg(
        F.count(F.lit(1)).alias("sensors"), F.sum("readings").alias("readings"), F.min("low").alias("min_value"), F.max("high").alias("max_value"),
        F.sum("minutes").alias("sensor_minutes"), (F.sum("total") / F.sum("minutes")).alias("mean_value"),
    )

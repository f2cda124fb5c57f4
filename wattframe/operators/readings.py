"""Sensor messages -> landing lines -> bronze -> silver -> gold.

These are the pure DataFrame steps of the sensor medallion.  The stateful
batch job that stores each layer with its ledgers is in
``wattframe.plans.medallion``; the streaming one in ``wattframe.streaming``.

Rules of the pipeline:

* A landing file is cut by UTC *arrival* minute and named
  ``msgs_yyyyMMdd_HHmm.json``; each line holds one normalized message.
* One bad line rejects its whole landing file (``on_error='file'``); the
  rejected files are reported with counts per reason.
* Silver keeps complete rows with a non-negative, non-NaN value; duplicates
  and values above a sensor's range stay.
* Gold is a mean and row count per sensor and UTC minute.  In the
  incremental job the first cycle that sees a (sensor, minute) seals it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.functions import json_values as J
from wattframe.functions.sizing import broadcast_if_small, fence
from wattframe.functions.timeparse import floor_to_seconds, naive_utc_timestamp

# Landing file name of an arrival minute, e.g. msgs_20260202_1015.json (UTC).
LANDING_NAME_FORMAT = "'msgs_'yyyyMMdd_HHmm'.json'"
RECEIPT_SCHEMA = "arrival_minute timestamp, received bigint, dropped bigint, json_strings bigint"
# Reasons a landing line is bad, in the order they are tested.
REJECT_REASONS = ("not_object", "bad_dt", "bad_value")


def landing_file_name(arrival_ts: Column) -> Column:
    """Landing file of a message: its UTC arrival minute as msgs_yyyyMMdd_HHmm.json."""
    return F.date_format(arrival_ts, LANDING_NAME_FORMAT)


def file_minute() -> Column:
    """The arrival minute that column ``file_name`` stands for."""
    return F.to_timestamp("file_name", LANDING_NAME_FORMAT)


def landed_docs(messages: DataFrame) -> DataFrame:
    """Normalize raw messages into landing documents.

    Input: ``arrival_ts timestamp, payload binary``.  Output keeps
    ``arrival_ts`` and adds ``file_name`` and ``doc`` (VARIANT): the message
    parsed as strict JSON, or its trimmed text as a JSON string.  Payloads
    that are not valid UTF-8 are dropped.  Narrow (no shuffle).
    """
    text = F.col("payload").cast("string")
    return messages.where(F.is_valid_utf8(text)).select("arrival_ts", J.trim_space(text).alias("_text")).select(
        "arrival_ts",
        landing_file_name(F.col("arrival_ts")).alias("file_name"),
        J.message_doc(F.col("_text")).alias("doc"),
    )


def receipts(messages: DataFrame) -> DataFrame:
    """Messages received per arrival minute, those dropped as not UTF-8, and those that are JSON strings themselves.

    Only text that begins as a JSON string is parsed.
    """
    read = fence(messages.select(minute_of(F.col("arrival_ts")).alias("arrival_minute"), J.trim_space(J.utf8_text(F.col("payload"))).alias("text")))
    json_string = F.when(F.col("text").startswith('"'), J.strict_parse_json(F.col("text")).isNotNull())
    return read.groupBy("arrival_minute").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("text").isNull()).alias("dropped"),
        F.count_if(json_string).alias("json_strings"),
    )


def landed_lines(messages: DataFrame) -> DataFrame:
    """Landing lines (``arrival_ts, file_name, line``): each document written compactly on one line."""
    return landed_docs(messages).select("arrival_ts", "file_name", F.to_json("doc").alias("line"))


def lines_to_docs(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse the lines of landing files read back from storage; blank lines are skipped."""
    return lines.where(F.col(line_col).rlike(r"\S")).withColumn(
        "doc", J.message_doc(F.col(line_col))
    ).drop(line_col)


def classify_lines(docs: DataFrame) -> DataFrame:
    """Turn landing documents (column ``doc``) into reading fields and a reject reason.

    Adds ``reason`` (null for a good line, else the first of not_object,
    bad_dt, bad_value that applies) and ``sensor_id``, ``timestamp``,
    ``value``, and drops ``doc``.  A missing or null field is not bad; it
    gives a null column.

    Each field is taken out of the document once, and the decisions are made
    in later projections, which keeps the generated code small.
    """
    fields = docs.withColumns({f"_{name}": F.variant_get("doc", f"$.{name}", "variant") for name in ("dt", "value", "id")})
    has_field = F.col("_dt").isNotNull() | F.col("_value").isNotNull() | F.col("_id").isNotNull()
    typed = fields.withColumns(
        {
            "_object": F.when(has_field, F.lit(True)).otherwise(J.is_object(F.col("doc"))),
            "_t_dt": F.schema_of_variant("_dt"),
            "_t_value": F.schema_of_variant("_value"),
        }
    ).drop("doc")
    t_dt = F.col("_t_dt")
    micros = F.when(J.is_integer_type(J.field_type(F.col("_dt"), "$.micros")), F.try_variant_get("_dt", "$.micros", "bigint"))
    dt_ts = (
        F.when(t_dt == F.lit("STRING"), naive_utc_timestamp(F.try_variant_get("_dt", "$", "string")))
        .when(t_dt.startswith("OBJECT"), F.timestamp_micros(micros))
    )
    with_ts = typed.withColumn("timestamp", dt_ts)
    bad_dt = J.is_present(t_dt) & F.col("timestamp").isNull()
    is_number = J.is_number_type(F.col("_t_value"))
    reason = (
        F.when(~F.col("_object"), F.lit("not_object"))
        .when(bad_dt, F.lit("bad_dt"))
        .when(J.is_present(F.col("_t_value")) & ~is_number, F.lit("bad_value"))
    )
    return fence(with_ts.withColumns(
        {
            "reason": reason,
            "sensor_id": F.try_variant_get("_id", "$", "string"),
            "value": F.when(is_number, F.try_variant_get("_value", "$", "double")),
        }
    ).drop("_object", "_t_dt", "_t_value", "_dt", "_value", "_id"))


def file_counts(classified: DataFrame) -> DataFrame:
    """The number of lines of every landing file, and of its bad lines by reason.

    Aggregates by file with a map-side partial aggregation, so the shuffle
    carries one row per file and task, not per line.
    """
    counts = [F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REJECT_REASONS]
    return classified.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), *counts)


def has_bad_lines() -> Column:
    """Whether a row of ``file_counts`` has bad lines."""
    return sum((F.col(r) for r in REJECT_REASONS), F.lit(0)) > 0


def file_rejects(classified: DataFrame) -> DataFrame:
    """One row per landing file with at least one bad line, with counts by reason."""
    return file_counts(classified).where(has_bad_lines())


def drop_rejected_files(classified: DataFrame, rejects: DataFrame, on_error: str = "file") -> DataFrame:
    """Keep the lines of accepted files (``on_error='file'``) or just the good lines (``'row'``).

    The reject list has one row per bad file, so it is broadcast when its
    measured size allows and joined by shuffle otherwise.
    """
    if on_error == "row":
        return classified.where(F.col("reason").isNull())
    if on_error != "file":
        raise ValueError("on_error must be 'file' or 'row'")
    bad = broadcast_if_small(rejects.select("file_name"))
    return classified.join(bad, "file_name", "left_anti")


BRONZE_COLUMNS = ("sensor_id", "timestamp", "value", "file_name")
SILVER_COLUMNS = ("sensor_id", "timestamp", "value")


def bronze_rows(lines: DataFrame, on_error: str = "file") -> DataFrame:
    """Bronze rows of landing lines read back from storage (``file_name, line`` plus any extra columns)."""
    classified = classify_lines(lines_to_docs(lines))
    accepted = drop_rejected_files(classified, file_rejects(classified), on_error)
    return accepted


def clean_readings(bronze: DataFrame, min_value: float = 0.0) -> DataFrame:
    """Silver readings: non-null id, time and value, value not NaN and at least ``min_value``.

    Narrow filter; Catalyst pushes the null and range tests into a Parquet scan.
    """
    v = F.col("value")
    return bronze.where(
        F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull() & v.isNotNull() & ~F.isnan(v) & (v >= F.lit(min_value))
    )


def minute_of(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def resample_mean(silver: DataFrame, value_name: str = "avg_temperature", every_seconds: int = 60) -> DataFrame:
    """Mean and row count per sensor and period (one UTC minute by default); empty periods give no row.

    Periods start at multiples of ``every_seconds`` since 1970-01-01 UTC.
    Two-phase hash aggregation: partial sums per task, then one shuffle on
    (sensor, period), whose key space is wide even for one busy sensor.
    """
    period = minute_of(F.col("timestamp")) if every_seconds == 60 else floor_to_seconds(F.col("timestamp"), every_seconds)
    return silver.groupBy("sensor_id", period.alias("minute_window")).agg(
        F.avg("value").alias(value_name),
        F.count(F.lit(1)).cast("int").alias("records_per_minute"),
    )


def cycle_of_file_minute(file_minute: Column, first_minute: Column | str, every_minutes: int = 2, buffer_minutes: int = 2) -> Column:
    """Index k >= 1 of the cycle that first loads the landing file of ``file_minute``.

    Cycles run at ``first_minute + every * k``.  A file for minute m is last
    changed at m + 1 minute and is due once it is ``buffer`` minutes old, so
    it is loaded by the first cycle at or after m + 1 + buffer.
    """
    first = F.col(first_minute) if isinstance(first_minute, str) else first_minute
    minutes_after = (F.unix_seconds(file_minute) - F.unix_seconds(first)) / F.lit(60)
    due = minutes_after + F.lit(1 + buffer_minutes)
    return F.greatest(F.lit(1), F.ceil(due / F.lit(every_minutes))).cast("long")


def sealed_and_full_minutes(silver_with_cycle: DataFrame) -> DataFrame:
    """Per (sensor, minute): the row sealed by its first cycle, and the row over all readings.

    Input: silver readings with a ``cycle`` column.  The first aggregation
    (per sensor, minute and cycle) shrinks the data with a map-side combine;
    the second runs on those partial rows only.
    """
    per_cycle = silver_with_cycle.groupBy(
        "sensor_id", minute_of(F.col("timestamp")).alias("minute_window"), "cycle"
    ).agg(F.sum("value").alias("s"), F.count(F.lit(1)).alias("n"))
    first = F.min_by(F.struct("s", "n"), F.col("cycle"))
    return per_cycle.groupBy("sensor_id", "minute_window").agg(
        first.alias("sealed"), F.sum("s").alias("full_sum"), F.sum("n").alias("full_n")
    )


def sealed_gold(silver_with_cycle: DataFrame) -> DataFrame:
    """Gold rows as fixed by the first cycle to load a reading for each (sensor, minute)."""
    agg = sealed_and_full_minutes(silver_with_cycle)
    return agg.select(
        "sensor_id",
        "minute_window",
        (F.col("sealed.s") / F.col("sealed.n")).alias("avg_temperature"),
        F.col("sealed.n").cast("int").alias("records_per_minute"),
    )


def late_rows(silver_with_cycle: DataFrame) -> DataFrame:
    """Sensor-minutes whose sealed gold row misses readings that reached silver later."""
    agg = sealed_and_full_minutes(silver_with_cycle)
    sealed_n = F.col("sealed.n").cast("int")
    full_n = F.col("full_n").cast("int")
    return agg.where(F.col("full_n") > F.col("sealed.n")).select(
        "sensor_id",
        "minute_window",
        sealed_n.alias("sealed_count"),
        (F.col("sealed.s") / F.col("sealed.n")).alias("sealed_avg"),
        full_n.alias("full_count"),
        (F.col("full_sum") / F.col("full_n")).alias("full_avg"),
        (full_n - sealed_n).alias("missed"),
    )


def gold_view(gold: DataFrame, view_name: str | None = "gold_minutes") -> DataFrame:
    """Gold with the minute as microsecond text, ordered by minute then sensor.

    Registers ``view_name`` as a temp view when given.  The sort is a range
    partitioned global sort; it is the product here, not an intermediate step.
    """
    out = gold.select(
        "sensor_id",
        F.date_format("minute_window", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("minute_window"),
        "avg_temperature",
        "records_per_minute",
    ).orderBy("minute_window", "sensor_id")
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


# --- ledger steps of the incremental medallion ------------------------------------

def unprocessed_rows(bronze: DataFrame, ledger: DataFrame, key: str = "path") -> DataFrame:
    """Bronze rows whose landing file is not yet in the silver ledger (size-checked broadcast of the ledger)."""
    return bronze.join(broadcast_if_small(ledger.select(key).distinct()), key, "left_anti")


def new_file_entries(bronze_files: DataFrame, ledger: DataFrame, now, key: str = "path") -> DataFrame:
    """Ledger entries, stamped ``now``, for files not yet recorded (even files without a valid row)."""
    fresh = bronze_files.select(key).distinct().join(broadcast_if_small(ledger.select(key).distinct()), key, "left_anti")
    return fresh.withColumn("processed_at", F.lit(now).cast("timestamp"))


def unsealed_rows(silver: DataFrame, sealed: DataFrame) -> DataFrame:
    """Silver rows whose (sensor, minute) is not yet sealed.

    Both sides carry ``event_date``, the partition column of the minute
    ledger, so only the ledger dates touched by the new rows are read.
    """
    keyed = silver.withColumn("minute_window", minute_of(F.col("timestamp")))
    return keyed.join(sealed.select("event_date", "sensor_id", "minute_window"), ["event_date", "sensor_id", "minute_window"], "left_anti")


def new_minute_entries(gold: DataFrame) -> DataFrame:
    """The distinct (sensor, minute) keys a gold batch seals, with their event date."""
    return gold.select("sensor_id", "minute_window", F.to_date("minute_window").alias("event_date")).distinct()

"""Sensor jobs over a folder of input tables (``sensor_messages``, ``sensor_registry``).

Each job takes ``(spark, folder)`` and returns a DataFrame.  The landing step
is computed in place (message -> landing file name and normalized line).  Each
message is parsed once, by the first job that needs it (``message_log``).
``wattframe.plans.medallion`` and ``wattframe.streaming`` run the same steps
against landing files on storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.operators import readings as R
from wattframe.operators import sensors as S
from wattframe.functions.sizing import broadcast_if_small
from wattframe.plans import medallion as MD
from wattframe.plans.message_log import ParsedLog, parsed_log
from wattframe.session import ensure_utc, scratch_path
from wattframe.sources.tables import read_table, write_table

def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw message log."""
    ensure_utc(spark)
    return read_table(spark, folder, "sensor_messages")


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows: the lines of landing files without a bad line."""
    log = parsed_log(spark, folder)
    return R.drop_rejected_files(log.lines, log.files.where(R.has_bad_lines()))


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver readings of the message log."""
    return R.clean_readings(bronze(spark, folder))


def registry(spark: SparkSession, folder: str) -> DataFrame:
    """The typed sensor registry."""
    ensure_utc(spark)
    return S.read_sensor_registry(read_table(spark, folder, "sensor_registry"))


def silver_with_cycle(spark: SparkSession, folder: str, every_minutes: int = 2, buffer_minutes: int = 2) -> DataFrame:
    """Silver readings tagged with the replayed cycle that loads their landing file.

    Cycles run every ``every_minutes`` from the first landing minute; a file
    is due ``buffer_minutes`` after its minute ends.  The first minute is one
    scalar, fetched with a single aggregate.
    """
    first = parsed_log(spark, folder).files.agg(F.min(R.file_minute())).first()[0]
    cycle = R.cycle_of_file_minute(R.minute_of(F.col("arrival_ts")), F.lit(first).cast("timestamp"), every_minutes, buffer_minutes)
    return silver(spark, folder).withColumn("cycle", cycle)


# --- landing and bronze -------------------------------------------------------

def load_log(
    spark: SparkSession, folder: str, store: MD.Store, now: datetime | None = None, by_cycle: bool = False, layer: str = "gold", log: ParsedLog | None = None
) -> int:
    """Bring a stored medallion up to date with the message log in one run, as far as ``layer``; returns the run id.

    Takes the landing files that the store's ledger does not list, among them
    those rejected before, and with ``now`` only files at least two minutes
    old.  Of the parsed lines only the time that these files span is read.
    ``by_cycle`` seals gold as two-minute cycles would have.  ``log`` saves
    looking for new messages again.
    """
    run_id, log = store.next_run_id(spark), log or parsed_log(spark, folder)
    files = log.files.withColumns({"minute": R.file_minute(), "path": F.col("file_name")})
    cycle = None
    if by_cycle:
        first = F.lit(files.agg(F.min("minute")).first()[0]).cast("timestamp")
        cycle = R.cycle_of_file_minute(R.file_minute(), first, 2, 2)
    if now is not None:
        files = files.where(F.col("minute") + F.expr("INTERVAL 3 MINUTES") <= F.lit(now).cast("timestamp"))
    due = R.unprocessed_rows(files, store.committed(spark, "bronze_files"))
    loaded_at = now or datetime.now(timezone.utc).replace(tzinfo=None)
    store.write_run(due.where(R.has_bad_lines()).select("file_name", "lines", *R.REJECT_REASONS), "rejects", run_id)
    store.write_run(due.where(~R.has_bad_lines()).select("path", F.lit(loaded_at).cast("timestamp").alias("processed_at")), "bronze_files", run_id)
    taken = store.read(spark, "bronze_files").where(F.col("run_id") == run_id).select(F.col("path").alias("file_name"), "path")
    begin, end = (F.lit(x).cast("timestamp") for x in taken.agg(F.min(R.file_minute()), F.max(R.file_minute())).first())
    lines = log.lines.where((F.col("arrival_ts") >= begin) & (F.col("arrival_ts") < end + F.expr("INTERVAL 1 MINUTE")))
    store.write_run(lines.join(broadcast_if_small(taken), "file_name").select("sensor_id", "timestamp", "value", "file_name", "path"), "bronze", run_id)
    MD.finish_run(spark, store, run_id, loaded_at, cycle, layer)
    return run_id


def _stored_log(spark: SparkSession, folder: str, by_cycle: bool = False, layer: str = "gold") -> MD.Store:
    """A new stored medallion that holds the whole message log, as far as ``layer``."""
    store = MD.Store(scratch_path(spark, "medallion"))
    load_log(spark, folder, store, by_cycle=by_cycle, layer=layer)
    return store


def sensor_incremental_load(
    spark: SparkSession, folder: str, start: datetime = datetime(2026, 2, 3), interval: timedelta = timedelta(days=1), store_root: str | None = None
) -> DataFrame:
    """Work off the message backlog in scheduled runs against one lasting store, and report on each run.

    Runs take place at ``start`` and every ``interval`` after it, until one
    finds all landing files due, and then once more; that run loads nothing.
    A file is due two minutes after its arrival minute ends.
    """
    store = MD.Store(store_root or scratch_path(spark, "medallion"))
    log = parsed_log(spark, folder)
    newest = log.files.agg(F.max(F.unix_seconds(R.file_minute()))).first()[0]
    all_due = datetime(1970, 1, 1) + timedelta(seconds=newest or 0, minutes=3)
    runs = max(0, -((start - all_due) // interval)) + 2
    for run in range(runs):
        load_log(spark, folder, store, now=start + run * interval, log=log)
    return MD.run_report(spark, store)


def recover_rejects(spark: SparkSession, folder: str, store: MD.Store, now: datetime | None = None) -> int:
    """Load the good lines of the landing files that ``store`` has rejected so far; returns the run id.

    Bad lines are set aside in the store's quarantine, with their file and
    reason.  The files enter the ledger, so they are not loaded again, and gold
    gains rows only for minutes that it lacks.
    """
    run_id, log = store.next_run_id(spark), parsed_log(spark, folder)
    now = now or datetime.now(timezone.utc).replace(tzinfo=None)
    rejected = store.committed(spark, "rejects").select(F.col("file_name").alias("path")).distinct()
    due = R.unprocessed_rows(rejected, store.committed(spark, "bronze_files"))
    store.write_run(due.withColumn("processed_at", F.lit(now).cast("timestamp")), "bronze_files", run_id)
    taken = store.read(spark, "bronze_files").where(F.col("run_id") == run_id).select(F.col("path").alias("file_name"), "path")
    files = broadcast_if_small(taken)
    # the parsed log does not keep the text of the lines
    texts = R.landed_docs(messages(spark, folder)).join(files, "file_name", "left_semi").withColumn("line", F.to_json("doc"))
    store.write_run(R.classify_lines(texts).where("reason is not null").select("file_name", "reason", "line"), "quarantine", run_id)
    good = log.lines.where(F.col("reason").isNull()).join(files, "file_name")
    store.write_run(good.select("sensor_id", "timestamp", "value", "file_name", "path"), "bronze", run_id)
    MD.finish_run(spark, store, run_id, now)
    return run_id


def sensor_reject_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the readings lost with rejected landing files: how many per sensor and minute, and whether gold had that minute."""
    store = _stored_log(spark, folder)
    return MD.recovered_minutes(spark, store, recover_rejects(spark, folder, store))


def landing_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files rejected whole by the bronze load, with counts of bad lines by reason, written as a side table."""
    return publish_landing_rejects(spark, folder, scratch_path(spark, "landing-rejects"))


def sensor_bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bronze table: every line of every landing file without a bad line."""
    return _stored_log(spark, folder, layer="bronze").committed(spark, "bronze").select(*R.BRONZE_COLUMNS)


def sensor_silver_refine(spark: SparkSession, folder: str) -> DataFrame:
    """The stored silver table: complete, non-negative, numeric bronze rows without the file name."""
    return _stored_log(spark, folder, layer="silver").committed(spark, "silver").select(*R.SILVER_COLUMNS)


def sensor_gold_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """The stored gold table of a single run: mean and count per sensor and UTC minute over all silver readings."""
    return MD.gold_table(spark, _stored_log(spark, folder).root)


def sensor_medallion_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """The stored gold table as two-minute cycles over the message history seal it."""
    return MD.gold_table(spark, _stored_log(spark, folder, by_cycle=True).root)


def gold_minute_view(spark: SparkSession, folder: str) -> DataFrame:
    """The sealed gold table with the minute as microsecond text, ordered, published as view ``gold_minutes``."""
    return R.gold_view(sensor_medallion_cycle(spark, folder), "gold_minutes")


def sensor_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor-minutes whose sealed row misses readings that reached silver in later cycles."""
    return R.late_rows(silver_with_cycle(spark, folder))


# --- registry and analytics ----------------------------------------------------

def sensor_registry_load(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per registered sensor, with the default range where none is usable; also stored as received."""
    return publish_registry(spark, folder, scratch_path(spark, "registry"))


def enrich_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Silver readings with their sensor's unit, type, place and range."""
    return S.enrich_readings(silver(spark, folder), registry(spark, folder))


def sensor_history(
    spark: SparkSession,
    folder: str,
    sensor_ids: Sequence[str] = ("tmp-00-00000",),
    start: datetime | str = "2026-02-05 00:00:00",
    end: datetime | str | None = "2026-02-06 00:00:00",
) -> DataFrame:
    """Silver readings of chosen sensors in [start, end)."""
    return S.sensor_history(silver(spark, folder), sensor_ids, start, end)


def sensor_data_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every sensor in the registry or in silver, with metadata, time span, count and value range."""
    return S.data_catalog(silver(spark, folder), registry(spark, folder))


def sensor_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality shares and completeness per sensor and arrival day."""
    return S.quality_indicator(bronze(spark, folder), registry(spark, folder))


def sensor_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Silver readings outside their registered sensor's range, with the excess."""
    return S.out_of_range(silver(spark, folder), registry(spark, folder))


def sensor_silence_gaps(spark: SparkSession, folder: str, min_gap_seconds: float = 600.0) -> DataFrame:
    """Periods longer than ``min_gap_seconds`` without a silver reading, per sensor."""
    return S.silence_gaps(silver(spark, folder), min_gap_seconds)


def sensor_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly count, mean, minimum and maximum per sensor."""
    return S.hourly_stats(silver(spark, folder))


def sensor_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily median and 95th percentile per sensor."""
    return S.daily_quantiles(silver(spark, folder))


def sensor_latest_value(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent silver reading per sensor."""
    return S.latest_value(silver(spark, folder))


def sensor_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delay per sensor and event day, to size buffers and watermarks."""
    return S.arrival_lag(parsed_log(spark, folder).lines)


def sensor_type_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the kinds of sensor day by day, from the stored silver and gold tables."""
    store = _stored_log(spark, folder)
    return S.type_daily(store.committed(spark, "silver"), store.committed(spark, "gold"), registry(spark, folder))


def publish_registry(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Store the registry as received (``out/raw``) and typed (``out/typed``); returns the typed table."""
    ensure_utc(spark)
    write_table(read_table(spark, folder, "sensor_registry"), f"{out}/raw")
    return write_table(registry(spark, folder).select(*S.REGISTRY_COLUMNS), f"{out}/typed")


def publish_landing_rejects(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the landing files the bronze load rejects, with counts by reason, to a side table; returns it."""
    return write_table(parsed_log(spark, folder).files.where(R.has_bad_lines()), out)

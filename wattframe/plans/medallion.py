"""The incremental sensor medallion on storage: bronze, silver and gold with their ledgers.

Layout under ``store``: one folder per table, each written in ``run_id=N``
partitions.

    bronze/         sensor_id, timestamp, value, file_name, path
    bronze_files/   path, processed_at           (file ledger of bronze)
    rejects/        file_name, lines, not_object, bad_dt, bad_value
    quarantine/     file_name, reason, line      (bad lines of recovered files)
    silver/         sensor_id, timestamp, value, event_date=...
    silver_files/   path, processed_at           (file ledger of silver)
    gold/           sensor_id, minute_window, avg_temperature, records_per_minute, event_date=...
    gold_minutes/   sensor_id, minute_window, event_date   (minute ledger)
    runs/           run_id, finished_at          (commit marker, written last)

A run overwrites only its own ``run_id`` folders and reads earlier runs
only, so a crashed run is simply rerun with the same id and leaves no
duplicate rows.  The first run that sees a (sensor, minute) seals its gold
row; later readings of that minute reach silver but never gold.
Rejected files do not enter the ledger and are retried every run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wattframe.functions.sizing import broadcast_if_small
from wattframe.operators import readings as R
from wattframe.sources import landing as L

SCHEMAS = {
    "bronze": "sensor_id string, timestamp timestamp, value double, file_name string, path string, run_id int",
    "bronze_files": "path string, processed_at timestamp, run_id int",
    "rejects": "file_name string, lines bigint, not_object bigint, bad_dt bigint, bad_value bigint, run_id int",
    "quarantine": "file_name string, reason string, line string, run_id int",
    "silver": "sensor_id string, timestamp timestamp, value double, run_id int, event_date date",
    "silver_files": "path string, processed_at timestamp, run_id int",
    "gold": "sensor_id string, minute_window timestamp, avg_temperature double, records_per_minute int, run_id int, event_date date",
    "gold_minutes": "sensor_id string, minute_window timestamp, run_id int, event_date date",
    "runs": "finished_at timestamp, run_id int",
    # the parsed message log, see message_log
    "lines": "arrival_ts timestamp, file_name string, timestamp timestamp, reason string, sensor_id string, value double, run_id int, event_date date",
    "landing_files": "file_name string, lines bigint, not_object bigint, bad_dt bigint, bad_value bigint, run_id int",
    "log_files": "path string, modificationTime timestamp, length bigint, since int, run_id int",
}


@dataclass(frozen=True)
class Store:
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, spark: SparkSession, table: str, before_run: int | None = None) -> DataFrame:
        """Rows of ``table`` from runs before ``before_run`` (all runs when None)."""
        try:
            df = spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
        except AnalysisException:
            df = spark.createDataFrame([], SCHEMAS[table])
        if before_run is not None:
            df = df.where(F.col("run_id") < before_run)
        return df

    def committed(self, spark: SparkSession, table: str) -> DataFrame:
        """Rows of ``table`` from finished runs; what a running or broken run has written stays hidden."""
        return self.read(spark, table).join(broadcast_if_small(self.read(spark, "runs").select("run_id")), "run_id", "left_semi")

    def last_run(self, spark: SparkSession, table: str, before_run: int) -> int:
        """The last run before ``before_run`` that wrote rows to ``table``, 0 if none did."""
        return self.read(spark, table, before_run).agg(F.max("run_id")).first()[0] or 0

    def write_run(self, df: DataFrame, table: str, run_id: int, partition_by: str | None = None) -> None:
        """Write a run's rows of ``table``.

        Partitioned rows are dealt out by partition first, with large
        partitions split and small ones together, so the number of files
        follows the data and not tasks times partitions.
        """
        writer = (df.hint("rebalance", partition_by) if partition_by else df).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.path(table)}/run_id={run_id}")

    def next_run_id(self, spark: SparkSession) -> int:
        last = self.read(spark, "runs").agg(F.max("run_id")).first()[0]
        return 1 if last is None else int(last) + 1


def load_bronze(lines: DataFrame, store: Store, run_id: int, now: datetime) -> None:
    """Bronze step: reject whole landing files with a bad line, append the rest, record loaded files.

    A landing file is its ``file_name`` (one arrival minute), which the
    writer may have split over several physical parts; one bad line in any
    part rejects every part of that file in this run.  The ledger records
    the physical parts that loaded, so parts appended later still load.
    """
    classified = R.classify_lines(R.lines_to_docs(lines)).persist()
    store_bronze(classified, store, run_id, now)
    classified.unpersist()


def store_bronze(classified: DataFrame, store: Store, run_id: int, now: datetime) -> None:
    """Write the bronze rows, rejects and file ledger of classified lines (``file_name, path`` and reading fields)."""
    store.write_run(R.file_rejects(classified), "rejects", run_id)
    bad = store.read(classified.sparkSession, "rejects").where(F.col("run_id") == run_id).select("file_name")
    accepted = classified.join(broadcast_if_small(bad), "file_name", "left_anti")
    store.write_run(accepted.select("sensor_id", "timestamp", "value", "file_name", "path"), "bronze", run_id)
    files = accepted.select("path").distinct().withColumn("processed_at", F.lit(now).cast("timestamp"))
    store.write_run(files, "bronze_files", run_id)


def refine_silver(spark: SparkSession, store: Store, run_id: int, now: datetime, min_value: float = 0.0) -> None:
    """Silver step: clean bronze rows of files not yet in the silver ledger; record every such file.

    Earlier runs may have stopped at bronze, so all runs since the last refined one are looked at.
    """
    done = store.read(spark, "silver_files", before_run=run_id).select("path")
    fresh = F.col("run_id").between(store.last_run(spark, "silver_files", run_id) + 1, run_id)
    bronze = store.read(spark, "bronze").where(fresh).drop("run_id")
    todo = R.unprocessed_rows(bronze, done)
    silver = R.clean_readings(todo, min_value).select(*R.SILVER_COLUMNS).withColumn("event_date", F.to_date("timestamp"))
    store.write_run(silver, "silver", run_id, partition_by="event_date")
    loaded = store.read(spark, "bronze_files").where(fresh)
    store.write_run(R.new_file_entries(loaded, done, now), "silver_files", run_id)


def seal_gold(spark: SparkSession, store: Store, run_id: int, cycle: Column | None = None) -> None:
    """Gold step: aggregate silver rows since the last run that sealed, for minutes not sealed yet, then seal them.

    The minute ledger grows with history, and Spark does not prune partitions
    through an anti-join, so the ledger is read only for the event dates this
    run touches (a few calendar days, fetched as a short list).

    A run that catches up on many landing files can seal as the regular cycles
    would have: ``cycle`` then gives the cycle of a bronze row's landing file.
    """
    fresh_runs = F.col("run_id").between(store.last_run(spark, "gold_minutes", run_id) + 1, run_id)
    if cycle is None:
        new_rows = store.read(spark, "silver").where(fresh_runs).drop("run_id")
    else:
        bronze = store.read(spark, "bronze").where(fresh_runs).drop("run_id")
        new_rows = R.clean_readings(bronze).withColumns({"event_date": F.to_date("timestamp"), "cycle": cycle})
    dates = [r[0] for r in new_rows.select("event_date").distinct().collect()]
    sealed = store.read(spark, "gold_minutes", before_run=run_id).drop("run_id").where(F.col("event_date").isin(dates))
    fresh = R.unsealed_rows(new_rows, sealed)
    gold = (R.resample_mean(fresh) if cycle is None else R.sealed_gold(fresh)).withColumn("event_date", F.to_date("minute_window"))
    store.write_run(gold, "gold", run_id, partition_by="event_date")
    written = store.read(spark, "gold").where(F.col("run_id") == run_id)
    store.write_run(R.new_minute_entries(written), "gold_minutes", run_id, partition_by="event_date")


def run_increment(spark: SparkSession, landing: str, store_root: str, now: datetime, run_id: int | None = None,
                  buffer_seconds: int = 120, glob: str = "*.txt") -> int:
    """One landing -> bronze -> silver -> gold pass over files due at ``now``; returns the run id.

    A pass with no new file leaves every table unchanged (its run folders are empty).
    """
    store = Store(store_root)
    run_id = store.next_run_id(spark) if run_id is None else run_id
    ledger = store.read(spark, "bronze_files", before_run=run_id)
    run_lines(spark, L.read_pending(spark, landing, ledger, now, buffer_seconds, glob), store, run_id, now)
    return run_id


def run_lines(spark: SparkSession, lines: DataFrame, store: Store, run_id: int, now: datetime) -> None:
    """Run the three steps for a batch of landing lines (``file_name, path, line``) and commit the run."""
    load_bronze(lines, store, run_id, now)
    finish_run(spark, store, run_id, now)


def finish_run(spark: SparkSession, store: Store, run_id: int, now: datetime, cycle: Column | None = None, layer: str = "gold") -> None:
    """Carry bronze rows on as far as ``layer`` (bronze, silver or gold), and commit the run.

    Later runs take up what was not carried on.
    """
    if layer in ("silver", "gold"):
        refine_silver(spark, store, run_id, now)
    if layer == "gold":
        seal_gold(spark, store, run_id, cycle)
    marker = spark.range(1).select(F.lit(now).cast("timestamp").alias("finished_at"))
    store.write_run(marker, "runs", run_id)


def recovered_minutes(spark: SparkSession, store: Store, run_id: int) -> DataFrame:
    """Per sensor and minute the readings that run ``run_id`` added to silver, and whether gold had that minute before."""
    readings = R.resample_mean(store.read(spark, "silver").where(F.col("run_id") == run_id), "recovered_avg")
    filled = store.read(spark, "gold").where(F.col("run_id") == run_id).select("sensor_id", "minute_window", F.lit(False).alias("had_row"))
    return readings.join(filled, ["sensor_id", "minute_window"], "left").select(
        "sensor_id", "minute_window", F.col("records_per_minute").cast("bigint").alias("recovered"), "recovered_avg",
        F.coalesce("had_row", F.lit(True)).alias("in_gold"),
    )


def run_report(spark: SparkSession, store: Store) -> DataFrame:
    """What each finished run found due, loaded, rejected, added and sealed; a run that loaded nothing has its row too."""
    count = F.count(F.lit(1))
    tables = {
        "bronze_files": [count.alias("files_loaded")],
        "rejects": [count.alias("files_rejected")],
        "bronze": [count.alias("bronze_rows")],
        "silver": [count.alias("silver_rows")],
        "gold": [count.alias("gold_rows"), F.sum("records_per_minute").alias("sealed_readings")],
    }
    report = store.read(spark, "runs")
    for table, counts in tables.items():
        report = report.join(store.read(spark, table).groupBy("run_id").agg(*counts), "run_id", "left")
    return report.na.fill(0).select(
        F.col("finished_at").alias("run_at"), (F.col("files_loaded") + F.col("files_rejected")).alias("files_due"), "files_loaded", "files_rejected",
        "bronze_rows", "silver_rows", "gold_rows", (F.col("silver_rows") - F.col("sealed_readings")).alias("late_readings"),
    )


def gold_table(spark: SparkSession, store_root: str) -> DataFrame:
    return Store(store_root).committed(spark, "gold").select("sensor_id", "minute_window", "avg_temperature", "records_per_minute")

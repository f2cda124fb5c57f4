"""Jobs that write their tables: outputs land where promised and read back whole."""

import os
import shutil

from pyspark.sql import functions as F

from wattframe.operators import flows, readings
from wattframe.plans import asset_jobs, flow_jobs, medallion, member_jobs, sensor_jobs


def test_publish_jobs(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    out = os.path.join(scratch, "out")
    flow_jobs.publish_flow_messages(spark, folder, f"{out}/feed")
    asset_jobs.publish_grid_model(spark, folder, f"{out}/grid")
    asset_jobs.publish_zone_results(spark, folder, f"{out}/zones")
    member_jobs.publish_member_directory(spark, folder, f"{out}/members")
    sensor_jobs.publish_registry(spark, folder, f"{out}/registry")
    sensor_jobs.publish_landing_rejects(spark, folder, f"{out}/rejects")
    assert spark.read.parquet(f"{out}/feed/hourly").count() == flow_jobs.flow_message_hourly(spark, folder).count()
    assert spark.read.parquet(f"{out}/grid/report").count() == asset_jobs.grid_model_import(spark, folder).count()
    assert spark.read.parquet(f"{out}/members").count() == member_jobs.member_directory(spark, folder).count()
    assert spark.read.parquet(f"{out}/registry/raw").count() == spark.read.parquet(f"{out}/registry/typed").count()


def test_flow_csv_round_trip(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    csv = os.path.join(scratch, "flows_csv")
    spark.read.parquet(os.path.join(folder, "flow_hourly.parquet")).write.option("header", "true").csv(csv)
    out = os.path.join(scratch, "typed")
    flow_jobs.load_flow_csv(spark, csv, out)
    typed = spark.read.parquet(f"{out}/flows")
    assert typed.count() == flow_jobs.flow_csv_load(spark, folder).count()
    assert typed.where(F.col("ts").isNull()).count() == 0


def test_sensor_jobs_cache_nothing_and_see_files_added_from_outside(spark, data_dir, scratch):
    table = os.path.join(scratch, "sensor_messages.parquet")
    os.makedirs(table)
    shutil.copy(os.path.join(data_dir, "sf0.001", "sensor_messages.parquet"), os.path.join(table, "a.parquet"))
    before = sensor_jobs.sensor_silver_refine(spark, scratch).count()
    shutil.copy(os.path.join(data_dir, "sf0.001", "sensor_messages.parquet"), os.path.join(table, "b.parquet"))
    assert sensor_jobs.sensor_silver_refine(spark, scratch).count() == 2 * before > 0
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def rows(df):
    return sorted(map(str, df.collect()))


def test_log_load_takes_each_landing_file_once(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    store = medallion.Store(os.path.join(scratch, "store"))
    tables = ("bronze", "bronze_files", "silver", "silver_files", "gold", "gold_minutes")
    middle = sensor_jobs.messages(spark, folder).agg(F.expr("timestamp_micros(CAST((min(unix_micros(arrival_ts)) + max(unix_micros(arrival_ts))) / 2 AS BIGINT))")).first()[0]
    sensor_jobs.load_log(spark, folder, store, now=middle)
    early = {t: store.committed(spark, t).count() for t in tables}
    sensor_jobs.load_log(spark, folder, store)
    full = {t: store.committed(spark, t).count() for t in tables}
    assert all(0 < early[t] < full[t] for t in tables)
    sensor_jobs.load_log(spark, folder, store)
    assert {t: store.committed(spark, t).count() for t in tables} == full
    assert rows(store.committed(spark, "silver").select(*readings.SILVER_COLUMNS)) == rows(sensor_jobs.silver(spark, folder).select(*readings.SILVER_COLUMNS))
    rejects = store.committed(spark, "rejects").drop("run_id").distinct()
    assert rows(rejects) == rows(sensor_jobs.landing_file_rejects(spark, folder).select(*rejects.columns))
    assert store.committed(spark, "bronze").join(rejects, "file_name").isEmpty()


def test_stored_gold_is_sealed_by_cycle(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    by_cycle = readings.sealed_gold(sensor_jobs.silver_with_cycle(spark, folder))
    got = sensor_jobs.sensor_medallion_cycle(spark, folder)
    keys = ["sensor_id", "minute_window", "records_per_minute"]
    assert rows(got.select(*keys)) == rows(by_cycle.select(*keys))
    assert rows(sensor_jobs.sensor_gold_minutes(spark, folder).select(*keys)) == rows(readings.resample_mean(sensor_jobs.silver(spark, folder)).select(*keys))


def test_flow_history_takes_feed_hours_only_where_the_file_has_none(spark):
    hour = "timestamp '2026-02-02 0%d:00:00'"
    zeros = ", ".join(f"CAST(%s AS double) AS {c}" for c in flows.FLOW_COLUMNS)

    def table(name, values):
        rows = [f"SELECT {hour % h} AS {name}, " + zeros.replace("%s", v) for h, v in values]
        return spark.sql(" UNION ALL ".join(rows))

    merged = flows.merge_sources(table("ts", [(1, "NULL"), (2, "5"), (2, "6")]), table("hour_start", [(1, "7"), (2, "8"), (3, "9")]))
    assert sorted((r.ts.hour, r.source, r.AT_CH_MWh or 0) for r in merged.collect()) == [(1, "file", 0), (2, "file", 5), (2, "file", 6), (3, "feed", 9)]


def test_sensor_types_by_day_add_up(spark, data_dir):
    """Readings of all types are the silver readings; sensor-minutes and their mean follow from gold."""
    folder = os.path.join(data_dir, "odd")
    days = sensor_jobs.sensor_type_daily(spark, folder).toPandas()
    gold = sensor_jobs.sensor_gold_minutes(spark, folder).toPandas()
    assert days["readings"].sum() == gold["records_per_minute"].sum() > 0
    assert days["sensor_minutes"].sum() == len(gold)
    assert abs((days["mean_value"] * days["sensor_minutes"]).sum() - gold["avg_temperature"].sum()) < 1e-6 * len(gold)
    assert not days.duplicated(["day", "type", "unit"]).any()

"""The parsed message log and the scheduled runs that load it, against a plain-Python statement of both."""

import glob
import os
import shutil
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import sensor_reference as reference
from wattframe.plans import medallion, sensor_jobs
from wattframe.plans.message_log import parsed_log


def runs_by_hand(folder, start, interval):
    """One row a run: time, files due, loaded and rejected, bronze and silver rows, sealed sensor-minutes, late readings."""
    files = defaultdict(list)
    for _, name, doc in reference.landed(folder):
        files[name].append(reference.classify(doc))
    due_at = {name: datetime.strptime(name, "msgs_%Y%m%d_%H%M.json") + timedelta(minutes=3) for name in files}
    loaded, sealed, out, run_at, last = set(), set(), [], start, False
    while True:
        due = [f for f in files if f not in loaded and due_at[f] <= run_at]
        good = [f for f in due if not any(reason for reason, *_ in files[f])]
        bronze = [line for f in good for line in files[f]]
        pairs = [(i, t.replace(second=0, microsecond=0)) for _, i, t, v in bronze if None not in (i, t, v) and v >= 0]
        late = sum(pair in sealed for pair in pairs)
        out.append((run_at, len(due), len(good), len(due) - len(good), len(bronze), len(pairs), len(set(pairs) - sealed), late))
        loaded.update(good)
        sealed.update(pairs)
        if last:
            return out
        last = max(due_at.values()) <= run_at
        run_at += interval


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_scheduled_runs_load_every_file_once(spark, data_dir, scratch, table):
    folder, start, interval = os.path.join(data_dir, table), datetime(2026, 2, 4, 12), timedelta(days=4)
    report = sensor_jobs.sensor_incremental_load(spark, folder, start, interval, scratch).orderBy("run_at").collect()
    assert [tuple(r) for r in report] == runs_by_hand(folder, start, interval)
    assert report[-1]["files_loaded"] == report[-1]["gold_rows"] == 0 < report[-1]["files_rejected"]
    store = medallion.Store(scratch)
    assert store.committed(spark, "silver").count() == sensor_jobs.silver(spark, folder).count()
    # a date's readings are in one file for each run that brought some, however many tasks wrote them
    silver = store.committed(spark, "silver")
    assert len(glob.glob(f"{scratch}/silver/run_id=*/event_date=*/*.parquet")) == silver.select("run_id", "event_date").distinct().count()


def test_only_new_files_of_the_log_are_parsed(spark, data_dir, scratch):
    folder, store = os.path.join(scratch, "tables"), medallion.Store(os.path.join(scratch, "store"))
    log = os.path.join(folder, "sensor_messages.parquet")
    os.makedirs(log)
    source = os.path.join(data_dir, "sf0.001", "sensor_messages.parquet")
    parsed = lambda: sorted((r["run_id"], os.path.basename(r["path"]), r["since"]) for r in store.read(spark, "log_files").collect())

    shutil.copy(source, f"{log}/a.parquet")
    once = parsed_log(spark, folder, store).lines.count()
    assert parsed_log(spark, folder, store).lines.count() == once > 0
    assert parsed() == [(1, "a.parquet", 1)]

    shutil.copy(source, f"{log}/b.parquet")
    os.utime(f"{log}/b.parquet", (1, 1))  # older than what is parsed already
    both = parsed_log(spark, folder, store)
    assert both.lines.count() == 2 * once == both.files.agg(F.sum("lines")).first()[0]
    assert parsed() == [(1, "a.parquet", 1), (2, "b.parquet", 1)]

    os.utime(f"{log}/a.parquet", (2, 2))  # as if it had been written again
    assert parsed_log(spark, folder, store).lines.count() == 2 * once
    assert parsed() == [(1, "a.parquet", 1), (2, "b.parquet", 1), (3, "a.parquet", 3), (3, "b.parquet", 3)]


def test_a_sensors_history_reads_only_its_days(spark, data_dir):
    history = sensor_jobs.sensor_history(spark, os.path.join(data_dir, "sf0.001"), start="2026-02-05", end="2026-02-07")
    partitions = history._jdf.queryExecution().executedPlan().toString().split("PartitionFilters:")[1].split("]")[0]
    assert "(event_date" in partitions


def test_layers_are_loaded_on_demand(spark, data_dir, scratch):
    folder, store = os.path.join(data_dir, "sf0.001"), medallion.Store(scratch)
    sensor_jobs.load_log(spark, folder, store, layer="bronze")
    assert store.committed(spark, "bronze").count() > 0
    assert not os.path.exists(store.path("silver"))
    sensor_jobs.load_log(spark, folder, store, layer="silver")
    assert store.committed(spark, "silver").count() == sensor_jobs.silver(spark, folder).count()
    assert not os.path.exists(store.path("gold"))
    sensor_jobs.load_log(spark, folder, store)
    assert store.committed(spark, "gold").agg(F.sum("records_per_minute")).first()[0] == store.committed(spark, "silver").count()

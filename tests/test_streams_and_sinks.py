"""Sinks and streams write to fresh folders; results are read back and checked."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wattframe.operators import readings as R
from wattframe.plans import medallion as M
from wattframe.sources import export as X
from wattframe.streaming import flows as SF
from wattframe.streaming import requests as SR
from wattframe.operators import flows as FL
from wattframe.operators import keyed_store as KS

MSG_SCHEMA = "arrival_ts timestamp, payload binary"
T0 = datetime(2026, 2, 2, 10, 0)


def _messages(n=400, seed=1):
    """Made-up sensor messages over about ten minutes, some late, some bad."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        arrival = T0 + timedelta(seconds=1.5 * i)
        event = arrival - timedelta(seconds=rnd.choice([0.2, 0.5, 90, 200]))
        sensor = rnd.choice(["a", "a", "a", "b", "c"])
        value = rnd.choice([1, 5, 20, -3, 7.5])
        body = f'{{"id":"{sensor}","dt":"{event.isoformat()}","value":{value}}}'
        if i == 37:
            body = "oops"
        rows.append((arrival, body.encode()))
    return rows


def _write_as_files(folder, lines_rows):
    by_file = {}
    for r in lines_rows:
        by_file.setdefault(r.file_name, []).append(r.line)
    for name, lines in by_file.items():
        p = os.path.join(folder, name)
        with open(p, "w") as fh:
            fh.write("\n".join(lines) + "\n")
        minute = datetime.strptime(name, "msgs_%Y%m%d_%H%M.json")
        mtime = (minute + timedelta(minutes=1) - datetime(1970, 1, 1)).total_seconds()
        os.utime(p, (mtime, mtime))
    return sorted(by_file)


def test_cycle_replay_equals_stored_cycles(spark, scratch):
    msgs = spark.createDataFrame(_messages(), MSG_SCHEMA)
    lines = R.landed_lines(msgs)
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    os.makedirs(landing)
    names = _write_as_files(landing, lines.collect())
    first = datetime.strptime(names[0], "msgs_%Y%m%d_%H%M.json")
    last = datetime.strptime(names[-1], "msgs_%Y%m%d_%H%M.json")
    k = 1
    while first + timedelta(minutes=2 * k) < last + timedelta(minutes=5):
        M.run_increment(spark, landing, store, first + timedelta(minutes=2 * k), glob="*.json")
        k += 1
    stored = sorted((r.sensor_id, r.minute_window, round(r.avg_temperature, 9), r.records_per_minute) for r in M.gold_table(spark, store).collect())

    cl = R.classify_lines(R.landed_docs(msgs))
    accepted = R.drop_rejected_files(cl, R.file_rejects(cl))
    cycle = R.cycle_of_file_minute(R.minute_of(F.col("arrival_ts")), F.lit(first).cast("timestamp"))
    replay = R.sealed_gold(R.clean_readings(accepted).withColumn("cycle", cycle))
    replayed = sorted((r.sensor_id, r.minute_window, round(r.avg_temperature, 9), r.records_per_minute) for r in replay.collect())
    assert stored == replayed
    assert len(replayed) > 0
    full = R.resample_mean(R.clean_readings(accepted))
    late = R.late_rows(R.clean_readings(accepted).withColumn("cycle", cycle))
    assert late.count() > 0
    assert full.count() == replay.count()


def test_flow_stream_counts_each_message_once(spark, scratch):
    rnd = random.Random(2)
    rows = []
    for i in range(300):
        ts = T0 + timedelta(seconds=20 * i)
        payload = '{"Datetime": "%s", "AT_CH_kWh": %s, "CH_IT_kWh": 2.0, "Nettoimport": 1.0}' % (ts.isoformat(), rnd.choice([1.0, 3.0]))
        rows.append((ts + timedelta(seconds=1), payload.encode()))
    rows += rows[:20]  # exact repeats
    src = os.path.join(scratch, "src")
    for i in range(0, len(rows), 80):
        spark.createDataFrame(rows[i:i + 80], "arrival_ts timestamp, payload binary").coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema("arrival_ts timestamp, payload binary").option("maxFilesPerTrigger", 1).parquet(src)
    table, ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "ckpt")
    SF.stream_flow_hourly(stream, table, ckpt, available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in SF.daily_table(spark, table).collect())
    valid, _ = FL.parse_flow_messages(spark.createDataFrame(rows, "arrival_ts timestamp, payload binary"))
    want = sorted(tuple(r) for r in FL.daily_from_hourly(FL.hourly_sums(valid)).collect())
    assert len(got) == len(want) == 1
    assert got[0][1] == 300 and want[0][1] == 300
    assert not os.path.exists(os.path.join(ckpt, "state"))
    # the last micro-batch again, as after a crash before it was committed, and an old message as a new one
    last = spark.createDataFrame(rows[-20:] + rows[:1], "arrival_ts timestamp, payload binary")
    assert SF.first_seen(last, 99, f"{table}.ledger").count() == 0
    assert SF.first_seen(last, 0, f"{table}.ledger").count() == 20


def test_request_metrics_stream_matches_batch(spark, scratch):
    rnd = random.Random(11)
    rows = []
    for i in range(240):
        m = rnd.choice(["GET", "PUT", "DELETE"])
        k = rnd.choice(["hot", "hot", "x", "y", None])
        rows.append((i, T0 + timedelta(seconds=3 * i), m if k else "GET", "/api/buckets/<id>" if k else "/metrics", k,
                     b"v" if m == "PUT" else None, rnd.choice([0.01, None, 0.2])))
    schema = "seq bigint, ts timestamp, method string, path string, bucket_key string, body binary, duration_s double"
    src = os.path.join(scratch, "src")
    for i in range(0, 240, 60):
        spark.createDataFrame(rows[i:i + 60], schema).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    table, ckpt = os.path.join(scratch, "metrics"), os.path.join(scratch, "ckpt")
    SR.stream_request_metrics(stream, table, ckpt, available_now=True).awaitTermination()
    got = sorted((r.window_start, r.path, r.method, r.status, r.requests, r.duration_sum) for r in SR.metrics_table(spark, table).collect())
    batch = KS.duration_metrics(KS.replay(spark.createDataFrame(rows, schema)))
    want = sorted((r.window_start, r.path, r.method, r.status, r.requests, r.duration_sum) for r in batch.collect())
    assert got == want


def test_series_export_round_trip(spark, scratch):
    rows = [(1, datetime(2026, 2, 3, 0, 0, i), float(i)) for i in range(30)] + [(2, datetime(2026, 2, 3), float("nan")), (2, datetime(2026, 2, 4), None)]
    series = spark.createDataFrame(rows, "signal_id bigint, ts timestamp, value double")
    for fmt in ("csv", "json", "parquet"):
        path = os.path.join(scratch, f"export-{fmt}")
        X.export_series(series, path, fmt)
        back = X.read_series(spark, path, fmt).collect()
        assert len(back) == len(rows)
        assert sorted(f for f in os.listdir(path) if f.startswith("signal_id=")) == ["signal_id=1", "signal_id=2"]
    folder = os.path.join(scratch, "export-csv", "signal_id=1")
    first_file = sorted(f for f in os.listdir(folder) if f.endswith(".csv"))[0]
    with open(os.path.join(folder, first_file)) as fh:
        head = fh.read().splitlines()
    assert head[0] == "ts,value"
    assert head[1].startswith("2026-02-03T00:00:00.000000Z")


def test_resample_period(spark):
    rows = [("s", T0 + timedelta(seconds=i), float(i)) for i in range(0, 600, 30)]
    silver = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp, value double")
    got = sorted((r.minute_window, r.records_per_minute) for r in R.resample_mean(silver, every_seconds=300).collect())
    assert got == [(T0, 10), (T0 + timedelta(minutes=5), 10)]


def test_streams_restart_without_double_counting(spark, scratch):
    rnd = random.Random(13)
    flow_rows, req_rows = [], []
    for i in range(200):
        ts = T0 + timedelta(seconds=45 * i)
        flow_rows.append((ts + timedelta(seconds=2), ('{"Datetime": "%s", "DE_CH_kWh": %s, "CH_FR_kWh": 1.5, "Nettoimport": 0.5}' % (ts.isoformat(), rnd.choice([1.0, 4.0]))).encode()))
        m = rnd.choice(["GET", "PUT", "DELETE"])
        k = rnd.choice(["hot", "hot", "k1", "k2"])
        req_rows.append((i, ts, m, "/api/buckets/<id>", k, b"x" if m == "PUT" else None, rnd.choice([0.01, 0.02])))
    flow_schema = "arrival_ts timestamp, payload binary"
    req_schema = "seq bigint, ts timestamp, method string, path string, bucket_key string, body binary, duration_s double"
    fsrc, rsrc = os.path.join(scratch, "fsrc"), os.path.join(scratch, "rsrc")
    ftable, fckpt = os.path.join(scratch, "fhourly"), os.path.join(scratch, "fckpt")
    rtable, rckpt = os.path.join(scratch, "rmetrics"), os.path.join(scratch, "rckpt")

    def add(lo, hi):
        spark.createDataFrame(flow_rows[lo:hi], flow_schema).coalesce(1).write.mode("append").parquet(fsrc)
        spark.createDataFrame(req_rows[lo:hi], req_schema).coalesce(1).write.mode("append").parquet(rsrc)

    def run():
        fs = spark.readStream.schema(flow_schema).option("maxFilesPerTrigger", 1).parquet(fsrc)
        SF.stream_flow_hourly(fs, ftable, fckpt, available_now=True).awaitTermination()
        rs = spark.readStream.schema(req_schema).option("maxFilesPerTrigger", 1).parquet(rsrc)
        SR.stream_request_metrics(rs, rtable, rckpt, available_now=True).awaitTermination()

    add(0, 60)
    add(60, 120)
    run()
    add(120, 200)
    run()
    run()
    valid, _ = FL.parse_flow_messages(spark.createDataFrame(flow_rows, flow_schema))
    want_f = sorted((r.hour_start, r.messages, round(r.DE_CH_MWh, 9)) for r in FL.hourly_sums(valid).collect())
    got_f = sorted((r.hour_start, r.messages, round(r.DE_CH_MWh, 9)) for r in SF.hourly_table(spark, ftable).collect())
    assert got_f == want_f
    want_r = sorted((r.window_start, r.method, r.status, r.requests) for r in KS.duration_metrics(KS.replay(spark.createDataFrame(req_rows, req_schema))).collect())
    got_r = sorted((r.window_start, r.method, r.status, r.requests) for r in SR.metrics_table(spark, rtable).collect())
    assert got_r == want_r


def test_compaction_keeps_totals(spark, scratch):
    rows = []
    for i in range(150):
        ts = T0 + timedelta(seconds=61 * i)
        rows.append((ts, ('{"Datetime": "%s", "AT_CH_kWh": %d, "Nettoimport": 1.0}' % (ts.isoformat(), i % 7)).encode()))
    schema = "arrival_ts timestamp, payload binary"
    src, table, ckpt = os.path.join(scratch, "src"), os.path.join(scratch, "hourly"), os.path.join(scratch, "ckpt")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        SF.stream_flow_hourly(stream, table, ckpt, available_now=True).awaitTermination()

    def totals():
        return sorted((r.hour_start, r.messages, round(r.AT_CH_MWh, 9)) for r in SF.hourly_table(spark, table).collect())

    for lo in (0, 50):
        spark.createDataFrame(rows[lo:lo + 50], schema).coalesce(1).write.mode("append").parquet(src)
    run()
    before = totals()
    first = SF.compact_hourly(spark, table)
    assert first is not None
    assert totals() == before
    spark.createDataFrame(rows[100:], schema).coalesce(1).write.mode("append").parquet(src)
    run()
    valid, _ = FL.parse_flow_messages(spark.createDataFrame(rows, schema))
    want = sorted((r.hour_start, r.messages, round(r.AT_CH_MWh, 9)) for r in FL.hourly_sums(valid).collect())
    assert totals() == want
    assert SF.compact_hourly(spark, table) > first
    assert totals() == want


def test_export_files_are_in_time_order(spark, scratch):
    rnd = random.Random(8)
    rows = [(s, T0 + timedelta(seconds=rnd.randrange(100000)), float(i)) for i in range(600) for s in (1, 2) if rnd.random() < 0.5]
    series = spark.createDataFrame(rows, "signal_id bigint, ts timestamp, value double").repartition(7)
    path = os.path.join(scratch, "export")
    X.export_series(series, path, "csv")
    for folder in sorted(f for f in os.listdir(path) if f.startswith("signal_id=")):
        stamps = []
        for name in sorted(f for f in os.listdir(os.path.join(path, folder)) if f.endswith(".csv")):
            with open(os.path.join(path, folder, name)) as fh:
                stamps += [line.split(",")[0] for line in fh.read().splitlines()[1:]]
        assert stamps == sorted(stamps) and len(stamps) > 0


def test_gold_view_order_and_text(spark):
    gold = spark.createDataFrame(
        [("b", T0, 1.0, 1), ("a", T0 + timedelta(minutes=1), 2.0, 2), ("a", T0, 3.0, 3)],
        "sensor_id string, minute_window timestamp, avg_temperature double, records_per_minute int",
    )
    rows = R.gold_view(gold, "gold_minutes_test").collect()
    assert [(r.minute_window, r.sensor_id) for r in rows] == [
        ("2026-02-02 10:00:00.000000", "a"), ("2026-02-02 10:00:00.000000", "b"), ("2026-02-02 10:01:00.000000", "a")]
    assert spark.table("gold_minutes_test").count() == 3


def test_replayed_micro_batches_do_not_double_count(spark, scratch):
    flows = spark.createDataFrame(
        [(T0 + timedelta(minutes=i), 1.0 * i, 2.0, 3.0, 4.0, 0.0, 0.0, 0.0, 0.0, 1.0) for i in range(90)],
        "ts timestamp, " + ", ".join(f"{c} double" for c in FL.FLOW_COLUMNS),
    )
    table = os.path.join(scratch, "hourly")
    SF.write_hourly_partial(flows.where("ts < '2026-02-02 10:45:00'"), 0, table)
    SF.write_hourly_partial(flows.where("ts >= '2026-02-02 10:45:00'"), 1, table)
    SF.write_hourly_partial(flows.where("ts >= '2026-02-02 10:45:00'"), 1, table)  # a retried batch
    got = sorted((r.hour_start, r.messages, r.AT_CH_MWh) for r in SF.hourly_table(spark, table).collect())
    assert got == sorted((r.hour_start, r.messages, r.AT_CH_MWh) for r in FL.hourly_sums(flows).collect())

    requests = spark.createDataFrame(
        [(i, T0 + timedelta(seconds=i), "/metrics", "GET", None, 0.5) for i in range(30)],
        "seq bigint, ts timestamp, path string, method string, bucket_key string, duration_s double",
    )
    mtable = os.path.join(scratch, "metrics")
    SR.add_requests(requests, 0, mtable)
    SR.add_requests(requests, 0, mtable)  # a retried batch
    assert sum(r.requests for r in SR.metrics_table(spark, mtable).collect()) == 30


@pytest.mark.parametrize("subset", ["odd", "sf0.001"])
def test_request_metrics_do_not_depend_on_the_order_of_files(spark, scratch, data_dir, subset):
    """Requests dealt at random over four files, one a trigger, give the batch metrics, with restarts and snapshots between."""
    requests = spark.read.parquet(os.path.join(data_dir, subset, "store_requests.parquet"))
    src, table, ckpt = (os.path.join(scratch, n) for n in ("src", "metrics", "ckpt"))
    for part in (2, 0, 3, 1):
        requests.where(F.pmod(F.hash("seq"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(requests.schema).option("maxFilesPerTrigger", 1).parquet(src)
        if part != 2:
            SR.stream_request_metrics(stream, table, ckpt, seq_bucket=97, available_now=True, snapshot_every=1).awaitTermination()
            assert os.path.isdir(os.path.join(table, "states"))

    def rows(metrics):
        return sorted((r.window_start, r.path, r.method, r.status, r.requests, round(r.duration_sum or 0, 6)) for r in metrics.collect())

    assert rows(SR.metrics_table(spark, table)) == rows(KS.duration_metrics(KS.statuses(requests)))


@pytest.mark.parametrize("subset", ["odd", "sf0.001"])
def test_flow_stream_counts_files_that_arrive_out_of_order(spark, scratch, data_dir, subset):
    """Messages dealt at random over four files, one a trigger, total the same as in one batch, also after a restart."""
    schema = "arrival_ts timestamp, payload binary"
    messages = spark.read.schema(schema).parquet(os.path.join(data_dir, subset, "flow_messages.parquet"))
    src, table, ckpt = (os.path.join(scratch, n) for n in ("src", "hourly", "ckpt"))
    for part in range(4):
        dealt = messages.where(F.pmod(F.hash("payload", "arrival_ts") + F.lit(part), F.lit(4)) == 0)
        dealt.union(dealt.limit(5)).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        if part % 2:
            SF.stream_flow_hourly(stream, table, ckpt, available_now=True).awaitTermination()
    valid, _ = FL.parse_flow_messages(messages)
    want = {r["hour_start"]: r["messages"] for r in FL.hourly_sums(valid).collect()}
    assert {r["hour_start"]: r["messages"] for r in SF.hourly_table(spark, table).collect()} == want


def _parses_after_dealing(plan):
    """Whether a plan, printed from its last step to its first, parses JSON only after it deals rows by ranges."""
    last, dealt, first = plan.lower().partition("repartitionbyexpression")
    return bool(dealt) and "variant_get" in last and "variant_get" not in first

"""Sensor jobs against the plain-Python statement of the pipeline on the small and the odd tables."""

import json
import math
import os

import pytest

from tests.sensor_reference import classify, pipeline
from wattframe.plans import medallion as MD
from wattframe.plans import sensor_jobs as J


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return folder, pipeline(folder)


def _close(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def _canon(v):
    """JSON value in a form where 1 and 1.0 compare equal and key order does not matter."""
    if isinstance(v, dict):
        return tuple(sorted((k, _canon(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_canon(x) for x in v)
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return (type(v).__name__, v)
    return ("num", float(v))


def test_rejects(spark, case):
    folder, ref = case
    got = {r.file_name: (r.lines, r.not_object, r.bad_dt, r.bad_value) for r in J.landing_file_rejects(spark, folder).collect()}
    assert got == ref["rejects"]


def test_bronze_and_silver(spark, case):
    folder, ref = case
    got = sorted((r.sensor_id or "", str(r.timestamp), repr(r.value), r.file_name) for r in J.sensor_bronze_load(spark, folder).collect())
    want = sorted((s or "", str(t), repr(v), f) for s, t, v, f, _ in ref["bronze"])
    assert got == want
    got_s = sorted((r.sensor_id, str(r.timestamp), r.value) for r in J.sensor_silver_refine(spark, folder).collect())
    assert got_s == sorted((s, str(t), v) for s, t, v, _, _ in ref["silver"])


def test_gold_and_sealed(spark, case):
    folder, ref = case
    gold = {(r.sensor_id, r.minute_window): (r.avg_temperature, r.records_per_minute) for r in J.sensor_gold_minutes(spark, folder).collect()}
    assert gold.keys() == ref["gold"].keys()
    assert all(_close(gold[k][0], ref["gold"][k][0]) and gold[k][1] == ref["gold"][k][1] for k in gold)
    sealed = {(r.sensor_id, r.minute_window): (r.avg_temperature, r.records_per_minute) for r in J.sensor_medallion_cycle(spark, folder).collect()}
    assert sealed.keys() == ref["sealed"].keys()
    assert all(_close(sealed[k][0], ref["sealed"][k][0]) and sealed[k][1] == ref["sealed"][k][1] for k in sealed)
    late = {(r.sensor_id, r.minute_window): r.missed for r in J.sensor_late_rows(spark, folder).collect()}
    want_late = {k: ref["gold"][k][1] - ref["sealed"][k][1] for k in ref["gold"] if ref["gold"][k][1] > ref["sealed"][k][1]}
    assert late == want_late


def test_recovery_of_rejected_files(spark, case, scratch):
    folder, ref = case
    lines = [(name, *classify(doc)) for _, name, doc in ref["lines"] if name in ref["rejects"]]
    want = {}
    for name, reason, sensor, ts, value in lines:
        if reason is None and None not in (sensor, ts, value) and value >= 0:
            want.setdefault((sensor, ts.replace(second=0, microsecond=0)), []).append(value)
    store = MD.Store(scratch)
    J.load_log(spark, folder, store)
    before = {(r.sensor_id, r.minute_window): r.avg_temperature for r in MD.gold_table(spark, store.root).collect()}
    run = J.recover_rejects(spark, folder, store)
    rows = {(r.sensor_id, r.minute_window): r for r in MD.recovered_minutes(spark, store, run).collect()}
    assert rows.keys() == want.keys()
    for key, values in want.items():
        assert (rows[key].recovered, rows[key].in_gold) == (len(values), key in ref["gold"])
        assert _close(rows[key].recovered_avg, math.fsum(values) / len(values))
    gold = {(r.sensor_id, r.minute_window): r.avg_temperature for r in MD.gold_table(spark, store.root).collect()}
    assert gold == before | {k: r.recovered_avg for k, r in rows.items() if not r.in_gold}
    assert store.committed(spark, "silver").count() == len(ref["silver"]) + sum(map(len, want.values()))
    aside = sorted((r.file_name, r.reason) for r in store.committed(spark, "quarantine").collect())
    assert aside == sorted((name, reason) for name, reason, *_ in lines if reason)
    again = J.recover_rejects(spark, folder, store)
    assert all(store.read(spark, t).where(f"run_id = {again}").isEmpty() for t in ("bronze", "silver", "gold", "quarantine", "bronze_files"))

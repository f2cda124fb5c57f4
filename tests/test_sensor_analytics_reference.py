"""Sensor analytics against plain Python over the plain-Python silver readings."""

import math
import os
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.python_reference import rows
from tests.sensor_reference import NotStrict, classify, landed, pipeline, strict_json
from wattframe.plans import sensor_jobs as J


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return folder, pipeline(folder), registry(folder)


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def registry(folder):
    out = {}
    for r in rows(folder, "sensor_registry"):
        try:
            spec = strict_json(r["spec"])
        except (ValueError, NotStrict):
            spec = None
        spec = spec if isinstance(spec, dict) else {}
        rng = spec.get("range")
        ok = isinstance(rng, list) and len(rng) == 2 and all(_num(x) is not None for x in rng)

        def text(k):
            return spec.get(k) if isinstance(spec.get(k), str) else None

        out[r["sensor_id"]] = (_num(spec.get("lat")), _num(spec.get("lng")), text("unit"), text("type"),
                               float(rng[0]) if ok else 0.0, float(rng[1]) if ok else 100.0, text("description"))
    return out


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_registry(spark, case):
    folder, _, reg = case
    got = {r.sensor_id: (r.lat, r.lng, r.unit, r.type, r.range_min, r.range_max, r.description) for r in J.sensor_registry_load(spark, folder).collect()}
    assert got == reg


def test_enrich_and_out_of_range(spark, case):
    folder, ref, reg = case
    got = sorted((r.sensor_id, str(r.timestamp), r.value, r.unit, r.range_max) for r in J.enrich_readings(spark, folder).collect())
    want = sorted((s, str(t), v, reg[s][2] if s in reg else None, reg[s][5] if s in reg else None) for s, t, v, _, _ in ref["silver"])
    assert got == want
    got_o = sorted((r.sensor_id, str(r.timestamp), r.value, r.excess) for r in J.sensor_out_of_range(spark, folder).collect())
    want_o = []
    for s, t, v, _, _ in ref["silver"]:
        if s in reg:
            lo, hi = reg[s][4], reg[s][5]
            if v < lo or v > hi:
                want_o.append((s, str(t), v, v - hi if v > hi else v - lo))
    assert got_o == sorted(want_o)


def test_catalog_hourly_latest(spark, case):
    folder, ref, reg = case
    by_sensor = defaultdict(list)
    for s, t, v, _, _ in ref["silver"]:
        by_sensor[s].append((t, v))
    cat = {r.sensor_id: r for r in J.sensor_data_catalog(spark, folder).collect()}
    assert set(cat) == set(by_sensor) | set(reg)
    for s, r in cat.items():
        pts = by_sensor.get(s, [])
        assert r.registered == (s in reg) and r.readings == len(pts)
        if pts:
            assert (r.first_ts, r.last_ts) == (min(p[0] for p in pts), max(p[0] for p in pts))
            assert (r.min_value, r.max_value) == (min(p[1] for p in pts), max(p[1] for p in pts))
    hourly = defaultdict(list)
    for s, pts in by_sensor.items():
        for t, v in pts:
            hourly[(s, t.replace(minute=0, second=0, microsecond=0))].append(v)
    got_h = {(r.sensor_id, r.hour_start): (r.readings, r.mean_value, r.min_value, r.max_value) for r in J.sensor_hourly_stats(spark, folder).collect()}
    assert got_h.keys() == hourly.keys()
    for k, vs in hourly.items():
        n, mean, lo, hi = got_h[k]
        assert n == len(vs) and _close(mean, sum(vs) / len(vs)) and (lo, hi) == (min(vs), max(vs))
    latest = {r.sensor_id: (r.timestamp, r.value) for r in J.sensor_latest_value(spark, folder).collect()}
    assert latest == {s: max(pts) for s, pts in by_sensor.items()}


def test_quantiles_within_rank_tolerance(spark, case):
    folder, ref, _ = case
    per_day = defaultdict(list)
    for s, t, v, _, _ in ref["silver"]:
        per_day[(s, t.date())].append(v)
    got = {(r.sensor_id, r.day): r for r in J.sensor_value_quantiles(spark, folder).collect()}
    assert got.keys() == per_day.keys()
    for k, vs in per_day.items():
        vs = sorted(vs)
        n = len(vs)
        assert got[k].readings == n
        for q, val in ((0.5, got[k].p50), (0.95, got[k].p95)):
            lo, hi = max(1, math.floor(n * (q - 0.01))), min(n, math.ceil(n * (q + 0.01)))
            assert val in vs[lo - 1:hi], (k, q, val)


def test_arrival_lag(spark, case):
    folder, _, _ = case
    groups = defaultdict(list)
    for arrival, _, doc in landed(folder):
        reason, sid, ts, _ = classify(doc)
        if reason is None and sid is not None and ts is not None:
            groups[(sid, ts.date())].append((arrival - ts).total_seconds())
    got = {(r.sensor_id, r.day): (r.messages, r.mean_lag_s, r.max_lag_s, r.late_share) for r in J.sensor_arrival_lag(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for k, lags in groups.items():
        n, mean, mx, late = got[k]
        assert n == len(lags) and _close(mean, sum(lags) / n) and _close(mx, max(lags))
        assert _close(late, sum(1 for x in lags if x > 120) / n)


def test_silence_gaps(spark, case):
    folder, ref, _ = case
    ts = defaultdict(set)
    for s, t, _, _, _ in ref["silver"]:
        ts[s].add(t)
    want = set()
    for s, stamps in ts.items():
        st = sorted(stamps)
        want |= {(s, a, b) for a, b in zip(st, st[1:]) if b - a > timedelta(minutes=10)}
    got = {(r.sensor_id, r.gap_start, r.gap_end) for r in J.sensor_silence_gaps(spark, folder).collect()}
    assert got == want


def test_history(spark, case):
    folder, ref, _ = case
    from datetime import datetime
    lo, hi = datetime(2026, 2, 5), datetime(2026, 2, 6)
    want = sorted((s, t, v) for s, t, v, _, _ in ref["silver"] if s == "tmp-00-00000" and lo <= t < hi)
    got = sorted((r.sensor_id, r.timestamp, r.value) for r in J.sensor_history(spark, folder).collect())
    assert got == want


def test_quality_daily(spark, case):
    from datetime import datetime as dt

    folder, ref, reg = case
    groups = defaultdict(list)
    for sid, ts, v, fname, _ in ref["bronze"]:
        if sid is not None:
            groups[(sid, dt.strptime(fname[5:13], "%Y%m%d").date())].append((ts, v))
    got = {(r.sensor_id, r.day): r for r in J.sensor_quality_daily(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for (sid, day), g in groups.items():
        lo, hi = (reg[sid][4], reg[sid][5]) if sid in reg else (0.0, 100.0)
        n = len(g)
        r = got[(sid, day)]
        assert r.rows == n
        assert _close(r.null_share, sum(1 for t, v in g if t is None or v is None or math.isnan(v)) / n)
        assert _close(r.negative_share, sum(1 for _, v in g if v is not None and v < 0) / n)
        assert _close(r.out_of_range_share, sum(1 for _, v in g if v is not None and (v < lo or v > hi)) / n)
        assert _close(r.duplicate_share, (n - len(set(g))) / n)
        seconds = {t.replace(microsecond=0) for t, _ in g if t is not None and t.date() == day}
        assert _close(r.completeness, len(seconds) / 86400)

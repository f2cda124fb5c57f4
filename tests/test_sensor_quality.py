"""Sensor data-quality scores against a plain Python computation on small made-up bronze rows."""

import math
import random
from datetime import datetime, timedelta

from wattframe.operators import sensors as S

BRONZE = "sensor_id string, timestamp timestamp, value double, file_name string"


def _brute(rows, ranges):
    groups = {}
    for sid, ts, v, f in rows:
        if sid is None:
            continue
        day = datetime.strptime(f[5:13], "%Y%m%d").date()
        groups.setdefault((sid, day), []).append((ts, v))
    out = {}
    for (sid, day), g in groups.items():
        lo, hi = ranges.get(sid, (0.0, 100.0))
        n = len(g)
        nulls = sum(1 for ts, v in g if ts is None or v is None or (isinstance(v, float) and math.isnan(v)))
        neg = sum(1 for _, v in g if v is not None and v < 0)
        oor = sum(1 for _, v in g if v is not None and not math.isnan(v) and (v < lo or v > hi))
        distinct = len(set(g))
        secs = {ts.replace(microsecond=0) for ts, _ in g if ts is not None and ts.date() == day}
        out[(sid, day)] = (n, nulls / n, neg / n, oor / n, (n - distinct) / n, len(secs) / 86400)
    return out


def test_quality_matches_brute_force(spark):
    rnd = random.Random(21)
    t0 = datetime(2026, 2, 2, 23, 50)
    rows = []
    for i in range(600):
        arrival = t0 + timedelta(seconds=3 * i)
        ts = None if rnd.random() < 0.05 else arrival - timedelta(seconds=rnd.choice([0.3, 0.3, 700]))
        v = rnd.choice([None, -2.0, 0.0, 12.5, 45.0, 46.0, 150.0, 12.5])
        sid = rnd.choice(["a", "a", "b", "unregistered", None])
        rows.append((sid, ts, v, arrival.strftime("msgs_%Y%m%d_%H%M.json")))
    rows += rows[:30]
    registry = spark.createDataFrame([("a", 0.0, 45.0), ("b", 10.0, 20.0)], "sensor_id string, range_min double, range_max double")
    got = {(r.sensor_id, r.day): (r.rows, r.null_share, r.negative_share, r.out_of_range_share, r.duplicate_share, r.completeness)
           for r in S.quality_indicator(spark.createDataFrame(rows, BRONZE), registry).collect()}
    want = _brute(rows, {"a": (0.0, 45.0), "b": (10.0, 20.0)})
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        for a, b in zip(got[k][1:], want[k][1:]):
            assert math.isclose(a, b, abs_tol=1e-12), (k, got[k], want[k])


def test_catalog_covers_registry_and_silver(spark):
    silver = spark.createDataFrame(
        [("a", datetime(2026, 2, 2), 1.0), ("a", datetime(2026, 2, 3), 5.0), ("x", datetime(2026, 2, 4), 2.0)],
        "sensor_id string, timestamp timestamp, value double",
    )
    registry = spark.createDataFrame([("a", "t", "C", "d"), ("b", "t", "C", None)], "sensor_id string, type string, unit string, description string")
    got = {r.sensor_id: (r.registered, r.readings, r.min_value, r.max_value) for r in S.data_catalog(silver, registry).collect()}
    assert got == {"a": (True, 2, 1.0, 5.0), "b": (True, 0, None, None), "x": (False, 1, 2.0, 2.0)}

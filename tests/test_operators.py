"""Hand-worked cases and brute-force checks of the operators on small inputs built here."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wattframe.functions.timeparse import naive_utc_timestamp
from wattframe.operators import flows as FL
from wattframe.operators import geo as G
from wattframe.operators import keyed_store as KS
from wattframe.operators import members as MB
from wattframe.operators import readings as R
from wattframe.operators import sensors as S

REQ_SCHEMA = "seq bigint, ts timestamp, method string, path string, bucket_key string, body binary, duration_s double"
T0 = datetime(2026, 2, 2)


def _requests(spark, ops):
    rows = [(i, T0 + timedelta(seconds=i), m, "/api/buckets/<id>", k, b, 0.01) for i, (m, k, b) in enumerate(ops)]
    return spark.createDataFrame(rows, REQ_SCHEMA)


@pytest.mark.parametrize(
    "ops,last_status,last_body",
    [
        ([("GET", "1", None)], 404, None),
        ([("PUT", "1", b"hello"), ("GET", "1", None)], 200, b"hello"),
        ([("PUT", "1", b"hello")], 200, None),
        ([("DELETE", "1", None)], 400, None),
        ([("PUT", "1", b"hello"), ("DELETE", "1", None)], 500, None),
    ],
)
def test_keyed_store_cases(spark, ops, last_status, last_body):
    out = KS.replay(_requests(spark, ops)).orderBy("seq").collect()[-1]
    assert out.status == last_status
    assert (bytes(out.response_body) if out.response_body is not None else None) == last_body


def _brute_replay(ops):
    store, out = {}, []
    for m, k, b in ops:
        if k is None:
            out.append((200, None))
        elif m == "GET":
            out.append((200, store[k]) if k in store else (404, None))
        elif m == "PUT":
            store[k] = b if b is not None else b""
            out.append((200, None))
        else:
            out.append((500, None) if store.pop(k, None) is not None else (400, None))
    return out, store


def test_replay_across_small_buckets_matches_brute_force(spark):
    # a made-up request log with one hot key, keys differing only in case, and binary bodies
    rnd = random.Random(7)
    keys = ["hot"] * 6 + ["a", "b", "B", None]
    ops = [(rnd.choice(["GET", "GET", "PUT", "DELETE"]), rnd.choice(keys), rnd.choice([b"x", b"", None, b"\xff\x00"])) for _ in range(300)]
    want, final = _brute_replay(ops)
    df = _requests(spark, ops)
    got = KS.replay(df, seq_bucket=7).orderBy("seq").collect()
    assert [(r.status, bytes(r.response_body) if r.response_body is not None else None) for r in got] == want
    snap = {r.bucket_key: bytes(r.value) for r in KS.snapshot(df).collect()}
    assert snap == final
    middle = df.orderBy("seq").limit(150).agg(F.max("seq")).first()[0]
    earlier = {r.bucket_key: bytes(r.value) for r in KS.snapshot(df, as_of=middle).collect()}
    assert earlier == _brute_replay(ops[:150])[1]


def _members(spark, sets):
    rows = [(c, f" User{u} " if u % 2 else f"user{u}", "8000") for c, us in sets.items() for u in us]
    return spark.createDataFrame(rows, "community string, user_key string, zip string")


def test_overlap_example(spark):
    m = _members(spark, {"A": [1, 2, 3], "B": [2, 3, 4], "C": [3, 5]})
    t = MB.total_overlap(m).collect()[0]
    assert (t.communities, t.users_in_all, t.users_total, t.percent) == (3, 1, 5, 20.0)
    pairs = {(r.community_a, r.community_b): (r.shared_users, r.union_users, r.percent) for r in MB.pairwise_overlap(m).collect()}
    assert pairs == {("A", "B"): (2, 4, 50.0), ("A", "C"): (1, 4, 25.0), ("B", "C"): (1, 4, 25.0)}


def test_pairs_without_overlap_appear(spark):
    m = _members(spark, {"A": [1], "B": [2], "C": [3]})
    assert sorted(r.shared_users for r in MB.pairwise_overlap(m).collect()) == [0, 0, 0]


def test_top_zip_counts_users_once(spark):
    rows = [("A", "u1", " 8000"), ("B", "U1 ", "8000"), ("A", "u2", "8001"), ("A", "u3", ""), ("A", "u4", None)]
    m = spark.createDataFrame(rows, "community string, user_key string, zip string")
    assert [(r.rank, r.zip, r.users) for r in MB.top_zip_codes(m, 10).collect()] == [(1, "8000", 1), (2, "8001", 1)]


def test_balance_periods_example(spark):
    rows = [(date(2024, 1, 1) + timedelta(days=i), v) for i, v in enumerate([5.0, 3.0, -2.0, 0.0, 4.0])]
    net = spark.createDataFrame(rows, "day date, net_mwh double")
    got = sorted((r.start_day, r.state, r.days) for r in FL.balance_periods(net).collect())
    assert [(s, d) for _, s, d in got] == [("import", 2), ("export", 1), ("balanced", 1), ("import", 1)]


def test_missing_day_ends_a_run(spark):
    rows = [(date(2024, 1, 1), 1.0), (date(2024, 1, 3), 1.0), (date(2024, 1, 4), None), (date(2024, 1, 5), 2.0)]
    net = spark.createDataFrame(rows, "day date, net_mwh double")
    assert sorted(r.days for r in FL.balance_periods(net).collect()) == [1, 1, 1]


def test_clock_change_days(spark):
    start = datetime(2024, 3, 29)
    hours = [start + timedelta(hours=h) for h in range(24 * 250)]
    rows = [(h, *([1.0] + [0.0] * 7), 1.0) for h in hours]
    flows = spark.createDataFrame(rows, "ts timestamp, " + ", ".join(f"{c} double" for c in FL.FLOW_COLUMNS))
    daily = {r.day: r.hours for r in FL.daily_totals(flows).collect()}
    assert daily[date(2024, 3, 31)] == 23
    assert daily[date(2024, 10, 27)] == 25
    roll = {(r.grain, r.period_start): r.AT_CH_MWh for r in FL.rollup(flows).collect()}
    assert roll[("week", date(2024, 4, 1))] == 168.0
    assert roll[("month", date(2024, 4, 1))] == 720.0


def test_forecast_continues_a_line(spark):
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(40)]
    net = spark.createDataFrame([(d, 10.0 + 2.0 * i) for i, d in enumerate(days)], "day date, net_mwh double")
    got = sorted((r.horizon, r.forecast_mwh) for r in FL.forecast_net_import(net).collect())
    assert [h for h, _ in got] == list(range(1, 8))
    for h, f in got:
        assert f == pytest.approx(10.0 + 2.0 * (39 + h))


def test_threshold_outliers_example(spark):
    rows = [(1, T0, 50.0), (1, T0 + timedelta(days=1), 20.0), (1, T0 + timedelta(days=2), float("nan")), (1, T0, 50.0)]
    from wattframe.operators import grid_model as M

    m = spark.createDataFrame(rows, "signal_id bigint, ts timestamp, value double")
    got = M.threshold_outliers(m, 1, 20.0).collect()
    assert [(r.date, r.value, r.error) for r in got] == [("02-02-2026", 50.0, 30.0)]


def test_landing_normalization(spark):
    # made-up payloads: invalid UTF-8, non-JSON text, NaN and repeated keys on purpose
    rows = [(T0, b'{ "a": 1 }'), (T0, b"oops"), (T0, b"\xff"), (T0, b'{"v":NaN}'), (T0, b'{"a":1,"a":2}'), (T0, b"  \n"), (T0, b"42")]
    msgs = spark.createDataFrame(rows, "arrival_ts timestamp, payload binary")
    lines = [r.line for r in R.landed_lines(msgs).collect()]
    assert lines == ['{"a":1}', '"oops"', '"{\\"v\\":NaN}"', '"{\\"a\\":1,\\"a\\":2}"', '""', "42"]
    names = {r.file_name for r in R.landed_lines(msgs).collect()}
    assert names == {"msgs_20260202_0000.json"}


def test_line_reasons(spark):
    # made-up landing lines covering each reject reason and the accepted forms
    lines = [
        ('{"id":"a","dt":"2026-02-02T00:00:01","value":1}', None),
        ('{"id":"a","dt":"2026-02-02T00:00:01.5","value":1.5}', None),
        ('{"id":"a","dt":{"micros":1770000000000000},"value":2}', None),
        ('{"id":null,"dt":null,"value":null}', None),
        ("{}", None),
        ('"oops"', "not_object"),
        ("[1,2]", "not_object"),
        ('{"id":"a","dt":"yesterday","value":1}', "bad_dt"),
        ('{"id":"a","dt":"2026-02-30T00:00:00","value":1}', "bad_dt"),
        ('{"id":"a","dt":1770000000,"value":1}', "bad_dt"),
        ('{"id":"a","dt":{"micros":1.5},"value":1}', "bad_dt"),
        ('{"id":"a","dt":"2026-02-02T00:00:01","value":"3"}', "bad_value"),
        ('{"id":"a","dt":"yesterday","value":"3"}', "bad_dt"),
    ]
    df = spark.createDataFrame([("f", t) for t, _ in lines], "file_name string, line string")
    got = [r.reason for r in R.classify_lines(R.lines_to_docs(df)).collect()]
    assert got == [want for _, want in lines]


def test_naive_timestamp_is_strict(spark):
    df = spark.createDataFrame([("2026-02-02T10:00:00.123456",), ("1704",), ("12:30",), ("2026-02-02 10:00:00",)], "t string")
    got = [r[0] for r in df.select(naive_utc_timestamp(F.col("t"))).collect()]
    assert got[0] == datetime(2026, 2, 2, 10, 0, 0, 123456)
    assert got[1:] == [None, None, None]


def test_silence_gaps_match_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for sensor in ("hot", "cold"):
        t = T0
        for _ in range(400 if sensor == "hot" else 40):
            t += timedelta(seconds=rnd.choice([30, 60, 400, 700, 1500]))
            rows.append((sensor, t, 1.0))
            if rnd.random() < 0.1:
                rows.append((sensor, t, 2.0))
    silver = spark.createDataFrame(rows, "sensor_id string, timestamp timestamp, value double")
    got = sorted((r.sensor_id, r.gap_start, r.gap_end) for r in S.silence_gaps(silver, 600.0, bucket_seconds=900).collect())
    want = []
    for sensor in ("hot", "cold"):
        ts = sorted({t for s, t, _ in rows if s == sensor})
        want += [(sensor, a, b) for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > 600]
    assert got == sorted(want)


def test_point_in_ring_matches_brute_force(spark):
    ring = [(0.0, 0.0), (4.0, 0.0), (4.0, 3.0), (2.0, 1.0), (0.0, 3.0)]

    def inside(x, y):
        c, n = False, len(ring)
        for i in range(n):
            (xa, ya), (xb, yb) = ring[i], ring[(i + 1) % n]
            if (ya > y) != (yb > y) and x < (xb - xa) * (y - ya) / (yb - ya) + xa:
                c = not c
        return c

    rnd = random.Random(5)
    pts = [(i, round(rnd.uniform(-1, 5), 3), round(rnd.uniform(-1, 4), 3)) for i in range(300)]
    zones = spark.createDataFrame(
        [(1, "z", [{"x": x, "y": y} for x, y in ring]), (2, "closed", [{"x": x, "y": y} for x, y in ring + [ring[0]]]),
         (3, "line", [{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 1.0}]), (4, "none", None)],
        "zone_id bigint, zone_name string, ring array<struct<x: double, y: double>>",
    )
    points = spark.createDataFrame(pts, "asset_id bigint, longitude double, latitude double").select("asset_id", "latitude", "longitude")
    got = {}
    for r in G.zones_at_points(points, zones, cell_deg=1.0).collect():
        got.setdefault(r.asset_id, set())
        if r.zone_id is not None:
            got[r.asset_id].add(r.zone_id)
    for i, x, y in pts:
        assert got[i] == ({1, 2} if inside(x, y) else set()), (x, y)


def test_iso_duration(spark):
    df = spark.createDataFrame([("P0DT06H",), ("P10DT00H",), ("PT48H",), ("P2D",), ("10 days",), ("P",)], "t string")
    got = [r[0] for r in df.select(G.iso_duration(F.col("t"))).collect()]
    assert got == [timedelta(hours=6), timedelta(days=10), timedelta(hours=48), timedelta(days=2), None, None]


def test_registry_ranges(spark):
    rows = [
        ("s1", '{"lat": 46.1, "lng": 8.2, "unit": "C", "type": "temperature", "range": [0, 45], "description": "K\\u00fchlraum"}'),
        ("s2", '{"lat": "x", "range": [1, 2, 3]}'),
        ("s3", '{"range": null, "unit": 5}'),
        ("s4", '{"range": ["a", 1]}'),
    ]
    reg = {r.sensor_id: r for r in S.read_sensor_registry(spark.createDataFrame(rows, "sensor_id string, spec string")).collect()}
    assert (reg["s1"].range_min, reg["s1"].range_max, reg["s1"].description, reg["s1"].lat) == (0.0, 45.0, "Kühlraum", 46.1)
    assert (reg["s2"].range_min, reg["s2"].range_max, reg["s2"].lat) == (0.0, 100.0, None)
    assert (reg["s3"].range_max, reg["s3"].unit) == (100.0, None)
    assert reg["s4"].range_max == 100.0


def test_overlap_matches_python_sets(spark):
    rnd = random.Random(17)
    communities = ["Riverlight", "Solaria", "Windmere", "Quiet"]
    rows, sets = [], {c: set() for c in communities}
    for _ in range(400):
        c = rnd.choice(communities[:3])
        u = rnd.randrange(60)
        # the same made-up user written with other case or padding
        key = rnd.choice([f"u{u}@x.example", f"U{u}@X.example", f"  u{u}@x.example "])
        rows.append((c, key, rnd.choice(["8000", " 8001", "", None])))
        sets[c].add(f"u{u}@x.example")
    rows.append(("Quiet", "solo@x.example", None))
    sets["Quiet"].add("solo@x.example")
    m = spark.createDataFrame(rows, "community string, user_key string, zip string")
    everyone = set().union(*sets.values())
    in_all = set.intersection(*sets.values())
    t = MB.total_overlap(m).collect()[0]
    assert (t.communities, t.users_in_all, t.users_total) == (4, len(in_all), len(everyone))
    got = {(r.community_a, r.community_b): (r.shared_users, r.union_users) for r in MB.pairwise_overlap(m).collect()}
    want = {(a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a in communities for b in communities if a < b}
    assert got == want


def test_row_level_rejection_keeps_good_lines(spark):
    # made-up landing lines: one file with a bad line, one clean file
    lines = [("f1", '{"id":"a","dt":"2026-02-02T00:00:01","value":1}'), ("f1", '"oops"'), ("f2", '{"id":"b","dt":"2026-02-02T00:00:02","value":2}')]
    df = spark.createDataFrame(lines, "file_name string, line string")
    cl = R.classify_lines(R.lines_to_docs(df))
    by_file = sorted(r.sensor_id for r in R.drop_rejected_files(cl, R.file_rejects(cl), "file").collect())
    by_row = sorted(r.sensor_id for r in R.drop_rejected_files(cl, R.file_rejects(cl), "row").collect())
    assert by_file == ["b"] and by_row == ["a", "b"]


def test_correlation_with_a_custom_factor(spark):
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(30)]
    net = spark.createDataFrame([(d, 2.0 * i, 5.0, 2.0 * i - 5.0) for i, d in enumerate(days)],
                                "day date, imports_mwh double, exports_mwh double, net_mwh double")
    factors = spark.createDataFrame([(d, "trend", float(i)) for i, d in enumerate(days)], "day date, factor string, value double")
    got = {r.measure: (r.days, r.correlation) for r in FL.correlate_with_factors(net, factors).collect()}
    assert got["imports_mwh"][0] == 30 and got["imports_mwh"][1] == pytest.approx(1.0)
    assert got["exports_mwh"][1] is None

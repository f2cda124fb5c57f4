"""Jobs against plain-Python statements on the small and the odd tables."""

import math
import os
from collections import defaultdict
from datetime import timedelta

import pytest

from tests import python_reference as P
from wattframe.plans import asset_jobs, flow_jobs, store_jobs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_flow_message_hourly(spark, folder):
    want = P.flow_message_hourly(folder)
    got = {r.hour_start: r for r in flow_jobs.flow_message_hourly(spark, folder).collect()}
    assert got.keys() == want.keys()
    for h, (n, sums) in want.items():
        assert got[h].messages == n
        for c in ("AT_CH_MWh", "CH_IT_MWh", "Nettoimport"):
            assert _close(got[h][c], sums.get(c, 0.0))


def test_forecast_and_backtest(spark, folder):
    net = {r.day: r.net_mwh for r in flow_jobs.daily_net_balance(spark, folder).collect() if r.net_mwh is not None}
    days = {r.day for r in flow_jobs.daily_net_balance(spark, folder).collect()}
    last = max(net)
    want = P.forecast_from(net, last)
    got = sorted((r.day, r.horizon, r.forecast_mwh) for r in flow_jobs.forecast_net_import(spark, folder).collect())
    assert [(d, h) for d, h, _ in got] == [(d, h) for d, h, _ in want]
    assert all(math.isclose(a[2], b[2], rel_tol=1e-6, abs_tol=1e-6) for a, b in zip(got, want))
    back = {(r.origin, r.horizon): r for r in flow_jobs.net_import_forecast_backtest(spark, folder).collect()}
    origins = [o for o in days if sum(1 for i in range(28) if o - timedelta(days=i) in net) >= 14]
    assert {o for o, _ in back} == set(origins)
    for o in sorted(origins)[::37]:
        for day, h, f in P.forecast_from(net, o):
            r = back[(o, h)]
            assert r.day == day and math.isclose(r.forecast_mwh, f, rel_tol=1e-6, abs_tol=1e-6)
            assert _close(r.actual_mwh, net.get(day))


def test_zones_at_assets(spark, folder):
    want = P.zones_at_assets(folder)
    got = {}
    for r in asset_jobs.zones_at_assets(spark, folder).collect():
        got.setdefault((r.asset_id, r.latitude, r.longitude), [])
        if r.zone_id is not None:
            got[(r.asset_id, r.latitude, r.longitude)].append(r.zone_id)
    assert {k: sorted(v) for k, v in got.items()} == want
    report = {(r.asset_id, r.latitude, r.longitude): (r.zone_count, list(r.zone_ids)) for r in asset_jobs.asset_flight_report(spark, folder).collect()}
    assert report == {k: (len(v), v) for k, v in want.items()}


def test_zone_results_flatten(spark, folder):
    want = sorted(P.zone_results(folder), key=repr)
    got = sorted((tuple(r) for r in asset_jobs.zone_results_flatten(spark, folder).collect()), key=repr)
    assert got == want


def test_grid_model_import(spark, folder):
    got = {(r.entity, r.issue, r.key): r.rows for r in asset_jobs.grid_model_import(spark, folder).collect()}
    assert got == P.grid_report(folder)


def test_asset_signal_catalog(spark, folder):
    got = {r.asset_id: (r.asset_name, r.signals, r.measurements, r.first_ts, r.last_ts) for r in asset_jobs.asset_signal_catalog(spark, folder).collect()}
    assert got == P.asset_catalog(folder)


def test_signal_daily_outliers(spark, folder):
    got = {(r.signal_id, r.date): (r.unit, r.value, r.error) for r in asset_jobs.signal_daily_outliers(spark, folder).collect()}
    want = P.daily_outliers(folder, asset_jobs.UNIT_THRESHOLDS)
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and _close(got[k][1], want[k][1]) and _close(got[k][2], want[k][2]) for k in got)


def test_flow_hour_gaps(spark, folder):
    got = {r.ts: (r.day, r.local_time, r.issue, r.rows) for r in flow_jobs.flow_hour_gaps(spark, folder).collect()}
    assert got == P.hour_gaps(folder)


def test_flow_correlation(spark, folder):
    net = flow_jobs.daily_net_balance(spark, folder).collect()
    want = P.winter_correlation(net)
    for r in flow_jobs.flow_correlation(spark, folder).collect():
        n, c = want[r.measure]
        assert r.factor == "winter" and r.days == n
        assert (r.correlation is None and c is None) or math.isclose(r.correlation, c, rel_tol=1e-6, abs_tol=1e-9)


def test_request_duration_quantiles(spark, folder):
    groups = defaultdict(list)
    counts = defaultdict(int)
    for _, ts, path, method, status, d in P.store_statuses(folder):
        key = (ts.replace(minute=0, second=0, microsecond=0), path, method, status)
        counts[key] += 1
        if d is not None:
            groups[key].append(d)
    got = {(r.hour_start, r.path, r.method, r.status): r for r in store_jobs.request_duration_quantiles(spark, folder).collect()}
    assert got.keys() == counts.keys()
    for k, r in got.items():
        assert r.requests == counts[k]
        vs = sorted(groups.get(k, []))
        n = len(vs)
        for q, val in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            if n == 0:
                assert val is None
                continue
            lo, hi = max(1, math.floor(n * (q - 0.01))), min(n, math.ceil(n * (q + 0.01)))
            assert val in vs[lo - 1:hi], (k, q, val)


def test_parse_flow_messages_rows(spark, folder):
    cols = ("AT_CH_MWh", "DE_CH_MWh", "FR_CH_MWh", "IT_CH_MWh", "CH_AT_MWh", "CH_DE_MWh", "CH_FR_MWh", "CH_IT_MWh", "Nettoimport")
    want = sorted((ts, tuple(vals[c] for c in cols)) for ts, vals in P.parsed_flow_messages(folder))
    got = sorted((r.ts, tuple(r[c] for c in cols)) for r in flow_jobs.parse_flow_messages(spark, folder).collect())
    assert len(got) == len(want)
    for (ta, va), (tb, vb) in zip(got, want):
        assert ta == tb
        assert all(_close(a, b) for a, b in zip(va, vb))

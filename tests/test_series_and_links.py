"""The catalogue of all series, and links to the nearest place, against plain Python."""

import math
import os
import random
from collections import defaultdict

import pytest

from tests.python_reference import typed_measurements
from wattframe.operators import geo, series
from wattframe.plans import asset_jobs, flow_jobs, sensor_jobs, series_jobs


def distance(a, b):
    (p, l), (q, m) = (map(math.radians, x) for x in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_place_equals_all_distances(spark):
    rng = random.Random(2)
    near = lambda: (46 + rng.random() / 50, 8 + rng.random() / 50)
    anywhere = lambda: (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
    targets = [near() for _ in range(300)] + [anywhere() for _ in range(40)] + [(10.0, 180.0), (10.0, -180.0), (90.0, 5.0), (90.0, 70.0), (91.0, 0.0)]
    places = [near() for _ in range(60)] + [anywhere() for _ in range(200)] + [(10.0, 179.9), (10.0, -179.9), (89.9, -100.0), (-46.0, -172.0), targets[0], (0.0, 0.0)]
    to = geo.on_sphere(spark.createDataFrame([(i, *t) for i, t in enumerate(targets)] * 2, "target bigint, lat double, lng double"))
    given = spark.createDataFrame(places + [places[0], (None, 1.0), (95.0, 1.0)], "lat double, lng double")
    rows = geo.nearest_places(given, to, geo.cell_tree(to)).collect()
    assert len(rows) == len(set(places))
    for r in rows:
        apart = [distance((r.lat, r.lng), t) for t in targets[:-1]]
        assert r.distance_km == pytest.approx(min(apart), abs=1e-5)
        assert r.target == next(i for i, d in enumerate(apart) if d <= min(apart) + 1e-6)


def test_no_place_and_no_target(spark):
    none = geo.on_sphere(spark.createDataFrame([], "target bigint, lat double, lng double"))
    some = spark.createDataFrame([(1.0, 2.0)], "lat double, lng double")
    assert geo.nearest_places(some, none, geo.cell_tree(none)).collect() == []


@pytest.mark.parametrize("subset", ["sf0.001", "odd"])
def test_every_sensor_is_linked_once(spark, data_dir, subset):
    folder = os.path.join(data_dir, subset)
    points = [(r.latitude, r.longitude) for r in geo.asset_points(asset_jobs.assets(spark, folder)).collect()]
    links = {r.sensor_id: r.distance_km for r in asset_jobs.sensor_asset_links(spark, folder).collect()}
    sensors = sensor_jobs.registry(spark, folder).collect()
    assert len(links) == len(sensors)
    for s in sensors:
        if s.lat is None or s.lng is None:
            assert links[s.sensor_id] is None
        else:
            assert links[s.sensor_id] == pytest.approx(min(distance((s.lat, s.lng), p) for p in points), abs=1e-5)


def test_units_that_contradict_each_other(spark):
    rows = [("a", "1", "kV"), ("a", "1", "kV"), ("a", "1", None), ("a", "2", "kV"), ("a", "2", "kv"), ("b", "1", None)]
    units = series.agreed_units(spark.createDataFrame(rows, "source string, series_id string, unit string"))
    assert {tuple(r) for r in units.collect()} == {("a", "1", "kV"), ("a", "2", None), ("b", "1", None)}


@pytest.mark.parametrize("subset", ["sf0.001", "odd"])
def test_series_catalogue_equals_plain_counts(spark, data_dir, subset):
    folder, points, units = os.path.join(data_dir, subset), defaultdict(list), defaultdict(set)
    for r in sensor_jobs.sensor_silver_refine(spark, folder).collect():
        points["sensor", r.sensor_id].append((r.timestamp, r.value))
    for m in set(typed_measurements(folder)):
        signal, ts, value = m
        if value is not None and value == value and value != "nan":
            points["signal", None if signal is None else str(signal)].append((ts.replace(tzinfo=None), value))
    for r in flow_jobs.flow_history(spark, folder).collect():
        for name in series_jobs.FLOW_COLUMNS:
            if r[name] is not None:
                points["flow", name].append((r.ts, r[name]))
            units["flow", name].add("MWh")
    for r in sensor_jobs.registry(spark, folder).collect():
        units["sensor", r.sensor_id].add(r.unit)
    for r in asset_jobs.signals(spark, folder).collect():
        units["signal", str(r.signal_id)].add(r.unit)
    got = {(r.source, r.series_id): r for r in series_jobs.time_series_store(spark, folder).collect()}
    assert got.keys() == points.keys()
    for key, own in points.items():
        known = units[key] - {None}
        values = [v for _, v in own]
        assert (got[key].points, got[key].unit) == (len(own), known.pop() if len(known) == 1 else None)
        assert (got[key].min_value, got[key].max_value) == (min(values), max(values))
        assert (got[key].first_ts, got[key].last_ts) == (min(t for t, _ in own), max(t for t, _ in own))

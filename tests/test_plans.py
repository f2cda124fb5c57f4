"""Physical plans of the batch jobs: no cartesian products, no Python evaluation, filters at the scan."""

import inspect
import os
from collections import defaultdict
from datetime import timedelta

import pytest

from wattframe.plans import asset_jobs, flow_jobs, member_jobs, sensor_jobs, series_jobs, store_jobs

JOB_MODULES = (sensor_jobs, flow_jobs, asset_jobs, member_jobs, store_jobs, series_jobs)
HELPERS = {"messages", "bronze", "silver", "registry", "silver_with_cycle", "release", "recover_rejects",
           "typed_flows", "daily", "parsed_messages", "assets", "signals", "statuses", "series_units",
           "sensor_incremental_load"}  # a series of runs, whose result only counts what they stored


def _jobs():
    for mod in JOB_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in HELPERS or name.startswith(("publish_", "load_")):
                continue
            yield f"{mod.__name__.rsplit('.', 1)[1]}.{name}", fn


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", list(_jobs()), ids=[n for n, _ in _jobs()])
def test_no_cartesian_or_python(spark, data_dir, name, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, f"{name}: {node}"


def test_filters_reach_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(asset_jobs.measurements_for_signal(spark, folder))
    assert "PushedFilters: [IsNotNull(signal_id), IsNotNull(ts), EqualTo(signal_id,1)" in plan
    series = _plan(asset_jobs.select_series(spark, folder))
    assert "GreaterThanOrEqual(ts," in series and "LessThan(ts," in series


def test_rollup_days_add_up_to_weeks_and_months(spark, data_dir):
    rows = flow_jobs.flow_rollup(spark, os.path.join(data_dir, "sf0.001")).collect()
    days = {r.period_start: r for r in rows if r.grain == "day"}
    sums = defaultdict(float)
    for d, r in days.items():
        week = d - timedelta(days=d.weekday())
        sums[("week", week)] += r.DE_CH_MWh or 0.0
        sums[("month", d.replace(day=1))] += r.DE_CH_MWh or 0.0
    for r in rows:
        if r.grain != "day":
            assert abs(sums[(r.grain, r.period_start)] - (r.DE_CH_MWh or 0.0)) < 1e-6 * max(1.0, abs(r.DE_CH_MWh or 0.0))
    daily = {r.day: r.DE_CH_MWh for r in flow_jobs.flow_daily_totals(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert {d: r.DE_CH_MWh for d, r in days.items()} == pytest.approx(daily)

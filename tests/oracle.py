"""Compare a Spark job with reference SQL run by DuckDB over the same input tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "sensor_messages", "sensor_registry", "flow_hourly", "flow_messages", "assets", "signals", "measurements",
    "community_members", "store_requests", "zones", "zone_responses", "population_grid",
)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, list):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.timedelta):
        return ("td", v.total_seconds())
    if v is None:
        return ("null",)
    return ("v", v)


def _order_key(row):
    """Sort key that ignores float noise below the fourth decimal."""
    return repr(tuple(("f", round(x[1], 4)) if x[0] == "f" else x for x in row))


def normalize(rows, columns):
    return sorted((tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(columns)) for r in rows), key=_order_key)


def assert_same(spark_df, folder: str, sql: str):
    cols, drows = duck_rows(folder, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    srows = [tuple(r) for r in spark_df.collect()]
    got, want = normalize(srows, cols), normalize(drows, cols)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert _close(a, b), (a, b)


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x[0] == "f" and y[0] == "f":
            if not math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True

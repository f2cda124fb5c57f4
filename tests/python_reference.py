"""Plain-Python statements of several jobs, used to check the Spark versions on small tables."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow.parquet as pq

from tests.sensor_reference import NotStrict, strict_json

ZURICH = ZoneInfo("Europe/Zurich")
IMPORTS = ("AT_CH", "DE_CH", "FR_CH", "IT_CH")
EXPORTS = ("CH_AT", "CH_DE", "CH_FR", "CH_IT")
NAIVE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
DURATION = re.compile(r"^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?$")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _utc(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _parse(text):
    try:
        return strict_json(text)
    except (ValueError, NotStrict, RecursionError):
        return None


def _number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


# --- flow messages ------------------------------------------------------------------

def parsed_flow_messages(folder: str):
    seen, out = set(), []
    for r in rows(folder, "flow_messages"):
        key = (r["arrival_ts"], r["payload"])
        if key in seen:
            continue
        seen.add(key)
        try:
            text = r["payload"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        doc = _parse(text)
        if not isinstance(doc, dict) or not isinstance(doc.get("Datetime"), str) or not NAIVE.match(doc["Datetime"]):
            continue
        d = doc["Datetime"]
        try:
            ts = datetime.strptime(d, "%Y-%m-%dT%H:%M:%S.%f" if "." in d else "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            continue
        vals = {f"{c}_MWh": (_number(doc.get(f"{c}_kWh")) / 1000 if _number(doc.get(f"{c}_kWh")) is not None else None) for c in IMPORTS + EXPORTS}
        n = _number(doc.get("Nettoimport"))
        vals["Nettoimport"] = n / 1000 if n is not None else None
        out.append((ts, vals))
    return out


def flow_message_hourly(folder: str):
    hours = defaultdict(lambda: [0, defaultdict(float)])
    for ts, vals in parsed_flow_messages(folder):
        h = hours[ts.replace(minute=0, second=0, microsecond=0)]
        h[0] += 1
        for k, v in vals.items():
            if v is not None:
                h[1][k] += v
    return hours


def flow_stream_daily(folder: str):
    days = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for ts, vals in parsed_flow_messages(folder):
        day = ts.replace(tzinfo=timezone.utc).astimezone(ZURICH).date()
        d = days[day]
        d[0] += 1
        d[1] += sum(vals[f"{c}_MWh"] or 0.0 for c in IMPORTS)
        d[2] += sum(vals[f"{c}_MWh"] or 0.0 for c in EXPORTS)
        d[3] += vals["Nettoimport"] or 0.0
    return days


# --- forecasts --------------------------------------------------------------------------

def forecast_from(net: dict[date, float], origin: date, horizon: int = 7, lookback: int = 28):
    span = lookback - 1
    train = [(d, net[d]) for d in (origin - timedelta(days=span - i) for i in range(lookback)) if d in net]
    x = np.array([(d - (origin - timedelta(days=span))).days for d, _ in train], dtype=float)
    y = np.array([v for _, v in train])
    if len(train) > 1 and np.ptp(x) > 0:
        b, a = np.polyfit(x, y, 1)
    else:
        b, a = 0.0, float(y.mean())
    resid = defaultdict(list)
    for (d, v), xi in zip(train, x):
        resid[d.weekday()].append(v - (a + b * xi))
    out = []
    for h in range(1, horizon + 1):
        day = origin + timedelta(days=h)
        r = resid.get(day.weekday())
        out.append((day, h, a + b * (span + h) + (sum(r) / len(r) if r else 0.0)))
    return out


# --- zones ---------------------------------------------------------------------------------

def _inside(x, y, ring):
    pts = [(p["x"], p["y"]) for p in ring]
    c, n = False, len(pts)
    for i in range(n):
        (xa, ya), (xb, yb) = pts[i], pts[(i + 1) % n]
        if (ya > y) != (yb > y) and x < (xb - xa) * (y - ya) / (yb - ya) + xa:
            c = not c
    return c


def asset_points(folder: str):
    def integer(t):
        t = (t or "").strip(" ")
        return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None

    def decimal(t):
        t = (t or "").strip(" ")
        return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None

    pts = set()
    for r in rows(folder, "assets"):
        a, lat, lon = integer(r["AssetID"]), decimal(r["Latitude"]), decimal(r["Longitude"])
        if a is not None and lat is not None and lon is not None:
            pts.add((a, lat, lon))
    return pts


def zones_at_assets(folder: str):
    zones = [z for z in rows(folder, "zones") if z["ring"] is not None and len({(p["x"], p["y"]) for p in z["ring"]}) >= 3]
    out = {}
    for a, lat, lon in asset_points(folder):
        out[(a, lat, lon)] = sorted(z["zone_id"] for z in zones if _inside(lon, lat, z["ring"]))
    return out


# --- zone responses ------------------------------------------------------------------------

def _duration(t):
    if not isinstance(t, str):
        return None
    m = DURATION.match(t)
    if not m or t == "P" or t.endswith("T"):
        return None
    d, h, mi, s = (m.group(i) for i in range(1, 5))
    return timedelta(days=int(d or 0), hours=int(h or 0), minutes=int(mi or 0), seconds=float(s or 0))


def _int_text(v):
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v.strip(" ")):
        return int(v.strip(" "))
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return None


def zone_results(folder: str, lang: str = "en"):
    out = []
    for r in rows(folder, "zone_responses"):
        doc = _parse(r["body"])
        if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
            continue
        for z in doc["results"]:
            z = z if isinstance(z, dict) else {}
            a = z.get("attributes") if isinstance(z.get("attributes"), dict) else {}

            def text(k):
                v = a.get(k)
                return v if isinstance(v, str) else None

            def first(k):
                v = a.get(k)
                return v[0] if isinstance(v, list) and v and isinstance(v[0], str) else None

            tp = a.get("time_permanent")
            out.append((
                r["lookup_id"], _int_text(z.get("featureId")), text(f"zone_name_{lang}"), text(f"zone_restriction_{lang}"),
                text(f"zone_message_{lang}"), first(f"auth_name_{lang}"), _int_text(a.get("air_vol_lower_limit")),
                _int_text(a.get("air_vol_upper_limit")), (tp == "Yes") if isinstance(tp, str) else None,
                _duration(first("auth_intervalbefore")),
            ))
    return out


# --- grid model ------------------------------------------------------------------------------

def _int(t):
    t = (t or "").strip(" ") if isinstance(t, str) or t is None else t
    return int(t) if isinstance(t, str) and re.fullmatch(r"[+-]?[0-9]+", t) else None


def _dec(t):
    t = (t or "").strip(" ")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None


def typed_assets(folder):
    return [(_int(r["AssetID"]), _dec(r["Latitude"]) if r["Latitude"] is not None else None,
             _dec(r["Longitude"]) if r["Longitude"] is not None else None, r["descri"]) for r in rows(folder, "assets")]


def typed_signals(folder):
    return [(_int(r["SignalId"]), r["SignalGId"], r["SignalName"], _int(r["AssetId"]), r["Unit"]) for r in rows(folder, "signals")]


def _mkey(r):
    v = r["value"]
    return (r["signal_id"], _utc(r["ts"]), "nan" if isinstance(v, float) and math.isnan(v) else v)


def typed_measurements(folder):
    return [_mkey(r) for r in rows(folder, "measurements")]


def grid_report(folder):
    a_raw, s_raw, m_raw = typed_assets(folder), typed_signals(folder), typed_measurements(folder)
    a, s, m = set(a_raw), set(s_raw), set(m_raw)
    out = {}

    def put(entity, issue, key, n):
        if n > 0:
            out[(entity, issue, key)] = n

    put("asset", "repeated_rows", None, len(a_raw) - len(a))
    put("signal", "repeated_rows", None, len(s_raw) - len(s))
    put("measurement", "repeated_rows", None, len(m_raw) - len(m))
    put("asset", "bad_key", None, sum(1 for r in a if r[0] is None))
    put("signal", "bad_key", None, sum(1 for r in s if r[0] is None))
    put("measurement", "bad_key", None, sum(1 for r in m if r[0] is None))
    for entity, rows_ in (("asset", a), ("signal", s)):
        counts = defaultdict(int)
        for r in rows_:
            if r[0] is not None:
                counts[r[0]] += 1
        for k, n in counts.items():
            if n > 1:
                put(entity, "duplicate_key", str(k), n)
    bad = defaultdict(int)
    for r in a:
        if r[0] is not None and (r[1] is None or r[2] is None):
            bad[r[0]] += 1
    for k, n in bad.items():
        put("asset", "bad_coordinate", str(k), n)
    asset_ids = {r[0] for r in a if r[0] is not None}
    orphans = defaultdict(int)
    for r in s:
        if r[3] is None or r[3] not in asset_ids:
            orphans[r[0]] += 1
    for k, n in orphans.items():
        put("signal", "orphan", str(k) if k is not None else None, n)
    signal_ids = {r[0] for r in s if r[0] is not None}
    morph = defaultdict(int)
    for r in m:
        if r[0] not in signal_ids:
            morph[r[0]] += 1
    for k, n in morph.items():
        put("measurement", "orphan", str(k), n)
    return out


def asset_catalog(folder):
    a, s, m = set(typed_assets(folder)), set(typed_signals(folder)), set(typed_measurements(folder))
    names = defaultdict(list)
    for r in a:
        if r[0] is not None:
            names[r[0]].append(r[3])
    sig_of = defaultdict(set)
    for r in s:
        if r[0] is not None and r[3] is not None:
            sig_of[r[3]].add(r[0])
    per_sig = defaultdict(list)
    for r in m:
        per_sig[r[0]].append(r[1])
    out = {}
    for aid, descs in names.items():
        ts = [t for sid in sig_of.get(aid, ()) for t in per_sig.get(sid, [])]
        nn = [d for d in descs if d is not None]
        out[aid] = (min(nn) if nn else None, len(sig_of.get(aid, ())), len(ts), min(ts) if ts else None, max(ts) if ts else None)
    return out


def daily_outliers(folder, thresholds):
    s = set(typed_signals(folder))
    units = defaultdict(set)
    for r in s:
        if r[0] is not None and r[4] is not None:
            units[r[0]].add(r[4])
    vals = defaultdict(list)
    for sid, ts, v in set(typed_measurements(folder)):
        if v is not None and v != "nan":
            vals[(sid, ts.date())].append(v)
    out = {}
    for (sid, day), vs in vals.items():
        u = units.get(sid)
        if not u or len(u) != 1:
            continue
        unit = next(iter(u))
        if unit not in thresholds:
            continue
        mean = sum(vs) / len(vs)
        if mean > thresholds[unit]:
            out[(sid, day.strftime("%d-%m-%Y"))] = (unit, mean, mean - thresholds[unit])
    return out


# --- flow file -------------------------------------------------------------------------------

def typed_flows(folder):
    out = set()
    for r in rows(folder, "flow_hourly"):
        d = r["Datetime"]
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})", d):
            continue
        try:
            ts = datetime.fromisoformat(d.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
        except ValueError:
            continue
        out.add((ts,) + tuple(r[c] for c in r if c != "Datetime"))
    return out


def hour_gaps(folder):
    flows = typed_flows(folder)
    per_ts = defaultdict(int)
    for f in flows:
        per_ts[f[0]] += 1
    lo, hi = min(per_ts), max(per_ts)
    out = {}
    t = lo.replace(minute=0, second=0, microsecond=0)
    while t <= hi:
        if t not in per_ts:
            out[t] = ("missing", 0)
        t += timedelta(hours=1)
    for ts, n in per_ts.items():
        if n > 1:
            out[ts] = ("conflicting", n)
    return {ts: (ts.replace(tzinfo=timezone.utc).astimezone(ZURICH).date(),
                 ts.replace(tzinfo=timezone.utc).astimezone(ZURICH).isoformat(), issue, n) for ts, (issue, n) in out.items()}


def winter_correlation(net_rows):
    out = {}
    for m in ("imports_mwh", "exports_mwh", "net_mwh"):
        pairs = [(getattr(r, m), 1.0 if r.day.month in (12, 1, 2) else 0.0) for r in net_rows if getattr(r, m) is not None]
        x = np.array([p[0] for p in pairs])
        w = np.array([p[1] for p in pairs])
        corr = None
        if len(pairs) > 1 and x.std() > 0 and w.std() > 0:
            corr = float(np.corrcoef(x, w)[0, 1])
        out[m] = (len(pairs), corr)
    return out


# --- blob store -----------------------------------------------------------------------------

def store_statuses(folder):
    """(seq, ts, path, method, status, duration_s) per request, replayed in seq order."""
    present, out = set(), []
    for r in sorted(rows(folder, "store_requests"), key=lambda r: r["seq"]):
        k, m = r["bucket_key"], r["method"]
        if k is None:
            status = 200
        elif m == "GET":
            status = 200 if k in present else 404
        elif m == "PUT":
            present.add(k)
            status = 200
        else:
            status = 500 if k in present else 400
            present.discard(k)
        out.append((r["seq"], _utc(r["ts"]), r["path"], m, status, r["duration_s"]))
    return out

"""A plain-Python statement of the sensor pipeline, used to check the Spark jobs on small tables."""

from __future__ import annotations

import json
import math
import os
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

NAIVE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
EPOCH = datetime(1970, 1, 1)


class NotStrict(ValueError):
    pass


def _no_constants(name):
    raise NotStrict(name)


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise NotStrict("repeated key")
    return dict(pairs)


def strict_json(text: str):
    return json.loads(text, parse_constant=_no_constants, object_pairs_hook=_no_repeats)


def landed(folder: str):
    """(arrival, file_name, value) per UTF-8 message; value is the parsed document or the trimmed text."""
    table = pq.read_table(os.path.join(folder, "sensor_messages.parquet"), columns=["arrival_ts", "payload"]).to_pylist()
    out = []
    for row in table:
        try:
            text = row["payload"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        text = text.strip()
        try:
            doc = strict_json(text)
        except (ValueError, RecursionError):
            doc = text
        arrival = row["arrival_ts"].replace(tzinfo=None)
        out.append((arrival, arrival.strftime("msgs_%Y%m%d_%H%M.json"), doc))
    return out


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _timestamp(dt):
    if isinstance(dt, str) and NAIVE.match(dt):
        fmt = "%Y-%m-%dT%H:%M:%S.%f" if "." in dt else "%Y-%m-%dT%H:%M:%S"
        try:
            return datetime.strptime(dt, fmt)
        except ValueError:
            return None
    if isinstance(dt, dict) and isinstance(dt.get("micros"), int) and not isinstance(dt.get("micros"), bool):
        return EPOCH + timedelta(microseconds=dt["micros"])
    return None


def classify(doc):
    """(reason, sensor_id, timestamp, value) of one landing document."""
    if not isinstance(doc, dict):
        return "not_object", None, None, None
    dt = doc.get("dt")
    ts = _timestamp(dt) if dt is not None else None
    if dt is not None and ts is None:
        return "bad_dt", None, None, None
    value = doc.get("value")
    if value is not None and not _is_number(value):
        return "bad_value", None, None, None
    sid = doc.get("id")
    return None, (str(sid) if sid is not None else None), ts, (float(value) if value is not None else None)


def pipeline(folder: str):
    lines = landed(folder)
    per_file = defaultdict(list)
    for arrival, name, doc in lines:
        per_file[name].append((arrival, classify(doc)))
    rejects = {}
    bronze = []
    for name, rows in per_file.items():
        reasons = [c[0] for _, c in rows]
        if any(reasons):
            rejects[name] = (len(rows), reasons.count("not_object"), reasons.count("bad_dt"), reasons.count("bad_value"))
        else:
            bronze += [(c[1], c[2], c[3], name, arrival) for arrival, c in rows]
    silver = [b for b in bronze if b[0] is not None and b[1] is not None and b[2] is not None and not math.isnan(b[2]) and b[2] >= 0]
    first = min(arrival for arrival, _, _ in lines).replace(second=0, microsecond=0)

    def cycle(arrival):
        m = arrival.replace(second=0, microsecond=0)
        return max(1, math.ceil(((m - first).total_seconds() / 60 + 3) / 2))

    full, by_cycle = defaultdict(list), defaultdict(lambda: defaultdict(list))
    for sid, ts, v, _, arrival in silver:
        key = (sid, ts.replace(second=0, microsecond=0))
        full[key].append(v)
        by_cycle[key][cycle(arrival)].append(v)
    gold = {k: (sum(v) / len(v), len(v)) for k, v in full.items()}
    sealed = {}
    for k, cycles in by_cycle.items():
        vals = cycles[min(cycles)]
        sealed[k] = (sum(vals) / len(vals), len(vals))
    return {"lines": lines, "rejects": rejects, "bronze": bronze, "silver": silver, "gold": gold, "sealed": sealed}

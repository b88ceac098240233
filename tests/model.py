"""A plain-Python, one-record-at-a-time model of the twin rules.

Tests compare the Spark jobs with it on small inputs.  It is written for
clarity, not speed, and follows the rules as stated in the library's
docstrings record by record.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\Z")
DAY = 86_400_000_000
MINUTE = 60_000_000


def _no_constants(name):
    raise ValueError(name)


def decode(payload):
    """(state dict, error) for a payload text."""
    if payload is None:
        return None, "null_payload"
    try:
        obj = json.loads(payload, parse_constant=_no_constants)
    except ValueError:
        return None, "malformed_json"
    if not isinstance(obj, dict):
        return None, "malformed_json"
    ts = obj.get("timestamp")
    if ts is not None and not isinstance(ts, str):
        ts = json.dumps(ts, separators=(",", ":"))
    w = obj.get("wind_speed_mph")
    if w is None or w == "":
        wind = None
    elif isinstance(w, bool) or isinstance(w, (dict, list)):
        return None, "bad_number"
    elif isinstance(w, (int, float)):
        wind = float(w)
    elif isinstance(w, str) and (DECIMAL.match(w) or w == "NaN"):
        wind = float(w)
    else:
        return None, "bad_number"
    out = {"timestamp": ts, "wind_speed_mph": wind}
    for field, allowed in (("power", ("ON", "OFF")), ("type", ("DESIRED", "REPORTED"))):
        v = obj.get(field)
        if v is None or v == "":
            out[field] = None
        elif isinstance(v, str) and v in allowed:
            out[field] = v
        else:
            return None, "bad_enum"
    return out, None


def dangerous(channel, state, threshold=65.0):
    w = state["wind_speed_mph"]
    return (channel == "reported" and w is not None and not math.isnan(w)
            and w > threshold and state["power"] == "ON")


def check(record, threshold=65.0):
    """Record dict (channel, seq, device_key, record_ts, payload) ->
    (state, reason, dangerous)."""
    state, err = decode(record["payload"])
    if err:
        return None, err, False
    danger = dangerous(record["channel"], state, threshold)
    if record["channel"] == "reported" and state["wind_speed_mph"] is None:
        return state, "missing_wind", False
    if record["device_key"] is None and not danger:
        return state, "null_key", False
    return state, None, danger


def instant_us(text):
    if text is None or not ISO.match(text):
        return None
    body = text[:-1]
    frac = 0
    if "." in body:
        body, f = body.split(".")
        frac = int((f + "000000")[:6])
    try:
        t = dt.datetime.strptime(body, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(t.timestamp()) * 1_000_000 + frac


def ts_us(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def twin_run(inputs, ttl_days=None, period_minutes=5, initial=None):
    """Apply twin inputs (dicts with device_key, seq, channel, record_ts and
    a ``state`` dict) key by key in seq order.

    Returns (updates, final) where updates are (input, desired, reported)
    and final maps key -> [desired, reported, last_input].
    ``initial`` maps key -> (desired, reported, restored_at).
    """
    period = period_minutes * MINUTE
    ttl = None if ttl_days is None else int(round(ttl_days * DAY))
    by_key = {}
    for rec in inputs:
        by_key.setdefault(rec["device_key"], []).append(rec)
    updates, final = [], {}
    keys = set(by_key) | set(initial or {})
    for key in keys:
        recs = sorted({r["seq"]: r for r in by_key.get(key, [])}.values(), key=lambda r: r["seq"])
        d = r = None
        t_prev = None
        if initial and key in initial:
            d, r, restored = initial[key]
            t_prev = ts_us(restored)
        last = None
        for rec in recs:
            t = ts_us(rec["record_ts"])
            if ttl is not None and t_prev is not None and r is not None:
                s = t - (t % period)
                p = instant_us(r["timestamp"])
                if s > t_prev and p is not None and s - p >= ttl:
                    d = r = None
            typ = rec["state"]["type"]
            if typ == "DESIRED":
                d = rec["state"]
            elif typ == "REPORTED":
                r = rec["state"]
            if d is not None and r is not None:
                updates.append((rec, d, r))
            t_prev = t
            last = rec
        final[key] = [d, r, last, t_prev]
    return updates, final

"""Shared helpers of the tests: loading tables for the plain-Python model
and comparing Spark rows with model rows."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq

from tests import model

FIELDS = ("timestamp", "wind_speed_mph", "power", "type")


def table_dir(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name)


def load_records(folder: str):
    """All records of both feeds as dicts, one per distinct seq."""
    out = {}
    for channel in ("reported", "desired"):
        rows = pq.read_table(os.path.join(folder, f"{channel}_events.parquet")).to_pylist()
        for row in rows:
            row["channel"] = channel
            out[row["seq"]] = row
    return [out[k] for k in sorted(out)]


def checked_records(folder: str):
    """Records with ``state``, ``reason`` and ``dangerous`` from the model."""
    out = []
    for rec in load_records(folder):
        state, reason, danger = model.check(rec)
        out.append({**rec, "state": state, "reason": reason, "dangerous": danger})
    return out


def twin_inputs(folder: str):
    return [r for r in checked_records(folder) if r["reason"] is None
            and (r["channel"] == "desired" or not r["dangerous"])]


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and v is not None and hasattr(v, "year"):
        return model.ts_us(v) if hasattr(v, "hour") else v
    return v


def state_tuple(state):
    if state is None:
        return (None,) * 4
    return tuple(norm(state[f]) for f in FIELDS)


def rows_as_tuples(rows, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in rows), key=repr)

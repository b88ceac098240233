"""Reports on the fleet as a whole, against the plain-Python model of the rules."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import model
from tests.helpers import checked_records, load_records
from twinstate.operators import routing
from twinstate.operators.scan import plan_chunking
from twinstate.plans import reports
from twinstate.plans.tables import Tables

LIMITS = (20.0, 45.0, 65.0, 65.0, 1000.0)


def test_wind_limits_replay_the_dataflow(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    want = set()
    for limit in LIMITS:
        inputs, alerts = [], []
        for record in load_records(folder):
            state, reason, danger = model.check(record, limit)
            if reason is None:
                (alerts if danger else inputs).append({**record, "state": state})
        turbines = {r["device_key"] for r in alerts} - {None}
        want.add((limit, len(alerts), len(turbines), len(model.twin_run(inputs)[0])))
    assert {tuple(r) for r in reports.wind_limit_study(spark, folder, LIMITS).collect()} == want
    t = Tables(spark, folder)
    chunks = plan_chunking(t.raw.select("device_key", "seq"), "seq", 20)
    assert not chunks.single
    assert {tuple(r) for r in routing.wind_limit_study(t.raw, LIMITS, chunking=chunks).collect()} == want


def test_running_turbines_follow_every_span(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    readings = defaultdict(list)
    for r in checked_records(folder):
        if r["reason"] is None and r["channel"] == "reported" and r["device_key"] is not None:
            readings[r["device_key"]].append((model.ts_us(r["record_ts"]), r["seq"], r["state"]["power"]))
    spans = []
    for rows in readings.values():
        rows.sort(key=lambda r: r[:2])
        spans += [(a[0], b[0]) for a, b in zip(rows, rows[1:]) if a[2] == "ON" and a[0] < b[0]]
    hour = 60 * model.MINUTE
    times = [t for rows in readings.values() for t, _, _ in rows]
    want = {}
    for start in range(min(times) // hour * hour, max(times) + 1, hour):
        inside = [s for s in spans if s[0] < start + hour and s[1] > start]
        instants = {start} | {t for s in inside for t in s if start <= t < start + hour}
        running = [sum(a <= t < b for a, b in inside) for t in instants]
        total = sum(min(b, start + hour) - max(a, start) for a, b in inside)
        want[start] = (min(running), max(running), pytest.approx(total / hour))
    got = reports.fleet_running_turbines(spark, folder).select(F.unix_micros("hour_start"), "min_running", "max_running", "avg_running")
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
